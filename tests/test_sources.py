import datetime as dt

from pyspark.sql import functions as F

from culturelake.operators import particles, sheets, weather
from culturelake.sources.files import file_inventory

UTC = dt.timezone.utc
LANDED = "path string, size_bytes bigint, modified_at timestamp"


def test_particle_lines(spark):
    # Made-up export lines for the test, including a replacement character and junk tokens.
    lines = [
        "# header comment", "  # a b", "2024-03-01T08:00:00 P1 12.5 5.2 0.3", "2024-03-01T08:00:01\tP2\t-1",
        "t P3 1e3", "t P4 1.2.3", "t P5", "", "   ", "t P6 NaN", "t� P7 7", "t P8 7. " + "x" * 500,
    ]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no int, line string")
    got = [(r.line_no, r.timestamp, r.particle_id, r.area) for r in particles.parse_particle_lines(df).orderBy("line_no").collect()]
    assert got == [
        (2, "#", "a", 0.0), (3, "2024-03-01T08:00:00", "P1", 12.5), (4, "2024-03-01T08:00:01", "P2", 0.0),
        (5, "t", "P3", 0.0), (6, "t", "P4", 0.0), (10, "t", "P6", 0.0), (11, "t", "P7", 7.0), (12, "t", "P8", 7.0),
    ]


def test_particle_file_discovery_uses_folder_time(spark):
    def t(d):
        return dt.datetime(2024, 3, d, tzinfo=UTC)

    listing = spark.createDataFrame(
        [
            ("flowcam/pt/1.02/a.lst", 10, t(1)), ("flowcam/pt/1.02/b.txt", 10, t(9)),
            ("flowcam/algae health/3.7/c.LST", 10, t(9)), ("flowcam/other/1.02/d.lst", 10, t(9)),
            ("flowcam/nano/misc/e.lst", 0, t(9)), ("flowcam/TW/2.05/f.lst.tmp", 10, t(9)),
        ],
        LANDED,
    )
    files = particles.files_in_window(particles.particle_files(listing), F.lit(t(10)), 3)
    assert sorted(r.file_path for r in files.collect()) == ["flowcam/algae health/3.7/c.LST", "flowcam/pt/1.02/a.lst"]


def payload(pid, fetched, times, temps, **other):
    arrays = {k: other.get(k, [1.0] * len(times)) for k, _ in weather.HOURLY_FIELDS}
    arrays["temperature_2m"] = temps
    return (pid, "Tel Arvona", 30.0, 34.0, "historical", fetched, {"time": times, **arrays})


PAYLOAD = (
    "payload_id bigint, city string, latitude double, longitude double, data_type string, fetch_timestamp timestamp, "
    "hourly struct<time: array<string>, shortwave_radiation: array<double>, direct_normal_irradiance: array<double>, "
    "temperature_2m: array<double>, relative_humidity_2m: array<double>, windspeed_10m: array<double>, cloudcover: array<double>>"
)


def test_weather_rejects_and_latest_fetch(spark):
    # Made-up payloads for the test: overlapping fetches, a short array and an empty payload.
    early, late = dt.datetime(2024, 3, 2, tzinfo=UTC), dt.datetime(2024, 3, 3, tzinfo=UTC)
    rows = [
        payload(1, early, ["2024-03-01T00:00", "2024-03-01T01:00"], [10.0, 11.0]),
        payload(2, late, ["2024-03-01T01:00"], [21.0]),
        payload(3, late, ["2024-03-01T01:00"], [31.0]),
        payload(4, late, ["2024-03-01T02:00", "2024-03-01T03:00"], [1.0]),
        payload(5, late, [], []),
    ]
    df = spark.createDataFrame(rows, PAYLOAD)
    hourly, rejects = weather.hourly_weather(df, "historical")
    assert [(r.payload_id, r.reason) for r in rejects.collect()] == [(4, "arrays of unequal length")]
    assert hourly.count() == 4
    latest = weather.latest_fetch(hourly, ["city", "latitude", "longitude", "timestamp"])
    got = sorted((r.timestamp.hour, r.payload_id, r.temperature) for r in latest.collect())
    assert got == [(0, 1, 10.0), (1, 3, 31.0)]
    daily = weather.fact_weather_daily(df).first()
    assert daily.weather_date == dt.date(2024, 3, 1) and daily.temperature_celsius == (10.0 + 31.0) / 2


def test_weather_missing_array_is_rejected(spark):
    row = payload(9, dt.datetime(2024, 3, 2, tzinfo=UTC), ["2024-03-01T00:00"], [1.0])
    hourly_struct = dict(row[6], cloudcover=None)
    df = spark.createDataFrame([row[:6] + (hourly_struct,)], PAYLOAD)
    _, rejects = weather.split_payloads(df)
    assert rejects.first().reason == "missing arrays: cloudcover"


SHEET = "path string, sheet string, sheet_index int, row_no int, cells array<string>"


def test_growth_fact_finds_columns_by_trimmed_header(spark):
    # Made-up sheet rows for the test, with padded headers, an error text and an impossible date.
    rows = [
        ("drive/growth/w.xlsx", "TPU3", 2, 1, ["Reactor", " Date ", "total count", "Growth rate "]),
        ("drive/growth/w.xlsx", "TPU3", 2, 2, ["3.01", "01/03/2024", " 1.5e6 ", "0.25"]),
        ("drive/growth/w.xlsx", "TPU3", 2, 3, ["3.01", "45352", "#DIV/0!"]),
        ("drive/growth/w.xlsx", "TPU3", 2, 4, ["3.01", "31/02/2024", "7", "0.1"]),
        ("drive/growth/w.xlsx", "Summary", 5, 2, ["x", "2024-03-01", "1", "1"]),
        ("drive/ops/w.xlsx", "TPU2", 1, 2, ["x", "2024-03-01", "1", "1"]),
    ]
    got = sheets.fact_growth(spark.createDataFrame(rows, SHEET)).collect()
    assert sorted((tuple(r) for r in got), key=str) == [(dt.date(2024, 3, 1), 3, 0.25, 1.5e6), (dt.date(2024, 3, 1), 3, None, None)]


def test_harvest_discovery_and_fact(spark):
    m = dt.datetime(2024, 3, 1, tzinfo=UTC)
    listing = spark.createDataFrame(
        [
            ("drive/harvest_room/a.xlsx", 10, m), ("drive/harvest_room/sub/b.xlsx", 10, m),
            ("drive/ops/Harvest Log.XLSX", 10, m), ("drive/harvest_room/empty.xlsx", 0, m),
            ("drive/harvest_room/c.xlsx.bak", 10, m), ("drive/ops/summary.xlsx", 10, m),
        ],
        LANDED,
    )
    assert sorted(r.path for r in sheets.harvest_workbooks(listing).collect()) == [
        "drive/harvest_room/a.xlsx", "drive/ops/Harvest Log.XLSX",
    ]
    rows = [
        ("drive/harvest_room/a.xlsx", "Sheet1", 1, 1, ["תאריך", " TPU", "נפח קציר (L)", "איכות"]),
        ("drive/harvest_room/a.xlsx", "Sheet1", 1, 2, ["2024-03-01", "TPU-3", " 120 ", "A"]),
        ("drive/harvest_room/a.xlsx", "Sheet1", 1, 3, ["2024-03-02", "n/a", "1", "B"]),
        ("drive/harvest_room/a.xlsx", "Sheet1", 1, 4, ["TBD", "4", "1", "B"]),
        ("drive/harvest_room/sub/b.xlsx", "Sheet1", 1, 2, ["2024-03-01", "5", "1", "C"]),
    ]
    fact = sheets.fact_harvest(spark.createDataFrame(rows, SHEET), listing)
    assert [tuple(r) for r in fact.collect()] == [(dt.date(2024, 3, 1), 3, 120.0, "A")]
    lacking = sheets.missing_required_columns(spark.createDataFrame(rows, SHEET), listing).first()
    assert (lacking.path, lacking.missing, lacking.severity) == ("drive/harvest_room/a.xlsx", ["reactor"], "warning")


def test_file_inventory_ages(spark):
    listing = spark.createDataFrame(
        [("a/x", 5, dt.datetime(2024, 3, 1, 12, tzinfo=UTC)), ("a/y", 0, dt.datetime(2024, 3, 1, tzinfo=UTC)),
         ("a/z", 5, dt.datetime(2024, 4, 2, 13, tzinfo=UTC)), ("b/w", 5, dt.datetime(2024, 1, 1, tzinfo=UTC))],
        LANDED,
    )
    got = sorted(tuple(r) for r in file_inventory(listing, F.lit(dt.datetime(2024, 4, 2, 12, tzinfo=UTC)), "a/").collect())
    assert got == [("a/x", 5, 32, True), ("a/z", 5, -1, False)]


def test_sensor_unpivot_keeps_nulls_and_strict_casts(spark):
    import pytest

    from culturelake.operators import sensors

    wide = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 0, 0), 1.0, 20.0, 50.0, 60.0, 22.0, None, 7.0),
         (dt.datetime(2024, 3, 1, 0, 20), 1.0, 20.0, 50.0, 60.0, 23.0, 1.0, 8.0)],
        "DateTime timestamp_ntz, LightSensor double, Tank50_Temp double, Tank50_Conductivity double, "
        "Tank50_Level double, tpu_2_reactor_07_temp double, tpu3_pump double, TPU6_ph double",
    )
    long = sensors.unpivot_sensors(wide)
    assert long.count() == 6
    tags = {(r.parameter_name, r.tpu, r.reactor) for r in long.collect()}
    assert tags == {("tpu_2_reactor_07_temp", "2", "07"), ("tpu3_pump", "3", "1"), ("TPU6_ph", "1", "1")}
    bad = spark.createDataFrame([("2024-03-01 00:00:00", "x")], "DateTime string, tpu1_do string")
    with pytest.raises(Exception):
        sensors.cast_sensor_columns(bad).collect()


def test_harvest_rows_without_a_header_row_stay(spark):
    m = dt.datetime(2024, 3, 1, tzinfo=UTC)
    listing = spark.createDataFrame([("drive/harvest_room/x.xlsx", 10, m)], LANDED)
    # Made-up sheet for the test: its header row was lost.
    rows = spark.createDataFrame([("drive/harvest_room/x.xlsx", "Sheet1", 1, 2, ["2024-03-01", "3"])], SHEET)
    records = sheets.harvest_records(rows, listing, F.lit("2024-09-01")).collect()
    assert len(records) == 1 and records[0].date is None and records[0].source_file == "drive/harvest_room/x.xlsx"
    assert sheets.fact_harvest(rows, listing).count() == 0


def test_sensor_alerts(spark):
    from culturelake.quality.alerts import sensor_alerts

    base = dt.datetime(2024, 3, 1)
    # Made-up scans for the test: a 20-minute grid, one sentinel, a two-hour gap and a conflicting repeat.
    times = [base + dt.timedelta(minutes=20 * i) for i in range(10)] + [base + dt.timedelta(minutes=300 + 20 * i) for i in range(5)]
    rows = [(t, 1.0, 20.0, 50.0, 60.0, 22.0, 7.0) for t in times]
    rows[3] = (times[3], 1.0, 20.0, 50.0, 60.0, -9999.0, 7.0)
    rows.append((times[5], 1.0, 20.0, 50.0, 60.0, 23.5, 7.0))
    wide = spark.createDataFrame(
        rows, "DateTime timestamp_ntz, LightSensor double, Tank50_Temp double, Tank50_Conductivity double, "
        "Tank50_Level double, tpu_1_reactor_01_temp double, tpu1_ph double",
    )
    got = sorted((r.alert_type, r.DateTime, r.parameter_name) for r in sensor_alerts(wide).collect())
    assert got == [
        ("conflicting_repeat", times[5], None),
        ("outage", times[10], None),
        ("sentinel_value", times[3], "tpu_1_reactor_01_temp"),
    ]
