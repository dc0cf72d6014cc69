import datetime as dt

from pyspark.sql import functions as F

from culturelake.functions.bands import density_band3, density_band5, freshness_status, harvest_grade, load_status
from culturelake.functions.calendar import calendar_parts, hour_start, partition_parts, utc_date
from culturelake.functions.values import first_int, regex_group_or, strip_text, text_to_date, text_to_double
from culturelake.operators.sensors import REACTOR_TAG, TPU_TAG, sensor_tag


def column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_density_band5_is_right_closed(spark):
    values = [-0.1, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 3.1, None]
    got = column(spark, values, "double", density_band5)
    assert got == [None, "Very Low", "Very Low", "Low", "Medium", "High", "Very High", None, None]


def test_density_band3_defaults_to_low(spark):
    got = column(spark, [0.79, 0.8, 1.49, 1.5, None], "double", density_band3)
    assert got == ["Low", "Medium", "Medium", "High", "Low"]


def test_harvest_grade(spark):
    got = column(spark, [8.0, 6.0, 4.0, 3.9, None], "double", harvest_grade)
    assert got == ["Excellent", "Good", "Fair", "Poor", "Poor"]


def test_freshness_and_load_status(spark):
    ages = [59 * 60, 3600, 86400, None]
    assert column(spark, ages, "bigint", freshness_status) == ["Fresh", "Stale", "Very Stale", "Very Stale"]
    day = 86400
    assert column(spark, [2 * day, 3 * day, 7 * day, 8 * day], "bigint", load_status) == ["pass", "warn", "warn", "error"]


def test_calendar_parts_iso_week_and_monday_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_parts(F.col("d")).items()]).collect()
    assert [(r.year, r.week_of_year, r.day_of_week) for r in rows] == [(2024, 1, 0), (2024, 1, 0), (2024, 1, 6)]


def test_partition_parts_are_padded(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 7, 0),)], "t timestamp_ntz")
    row = df.select(*[c.alias(n) for n, c in partition_parts(F.col("t"), with_hour=True).items()]).first()
    assert (row.year, row.month, row.day, row.hour) == ("2024", "03", "05", "07")


def test_hour_start_keeps_zone_free_type(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 7, 59, 59, 999999),)], "t timestamp_ntz")
    out = df.select(hour_start(F.col("t")).alias("h"))
    assert dict(out.dtypes)["h"] == "timestamp_ntz"
    assert out.first().h == dt.datetime(2024, 3, 5, 7, 0)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jerusalem")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 3, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_text_to_date_formats(spark):
    values = ["2024-03-01", " 2024-03-01 00:00:00 ", "01/03/2024", "45352", "31/02/2024", "2024-02-31", "??", "TBD", "2024-3-1", None]
    got = column(spark, values, "string", text_to_date)
    march_first = dt.date(2024, 3, 1)
    assert got == [march_first] * 4 + [None] * 6


def test_text_to_double(spark):
    values = [" 12.5 ", "1e3", "-2.5E-2", ".5", "n/a", "#DIV/0!", "NaN", "Infinity", "", None]
    assert column(spark, values, "string", text_to_double) == [12.5, 1000.0, -0.025, 0.5, None, None, None, None, None, None]


def test_strip_text_removes_tabs_and_unicode_spaces(spark):
    assert column(spark, ["\t a b  ", "x"], "string", strip_text) == ["a b", "x"]


def test_first_int(spark):
    assert column(spark, ["TPU3", "3", "tpu 3", "TPU-3", "x", "99999999999", None], "string", first_int) == [
        3, 3, 3, 3, None, None, None,
    ]


def test_folder_ids(spark):
    folders = ["1.02", "3.7", "12.345", "misc", "4-3"]
    tpu = column(spark, folders, "string", lambda c: regex_group_or(c, r"(\d+)\.", "unknown"))
    reactor = column(spark, folders, "string", lambda c: regex_group_or(c, r"\.(\d{2})", "unknown"))
    assert list(zip(tpu, reactor)) == [("1", "02"), ("3", "unknown"), ("12", "34"), ("unknown", "unknown"), ("unknown", "unknown")]


def test_sensor_tags():
    names = ["tpu_2_reactor_07_temp", "tpu3_ph", "TPU3_ph", "plant_air_temp"]
    assert [(sensor_tag(n, TPU_TAG), sensor_tag(n, REACTOR_TAG)) for n in names] == [
        ("2", "07"), ("3", "1"), ("1", "1"), ("1", "1"),
    ]


def test_local_times_ignore_the_session_zone(spark):
    from culturelake.functions.values import local_minute_time

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # 02:00 on 2024-03-10 does not exist in Los Angeles; as a farm-local wall time it stays.
        got = column(spark, ["2024-03-10T02:00", "2024-02-30T00:00", "junk"], "string", local_minute_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2024, 3, 10, 2, 0), None, None]


def test_normalize_header(spark):
    from culturelake.operators.sheets import GROWTH_HEADERS, normalize_header

    # The Hebrew word is a made-up header without a dictionary entry.
    got = column(spark, [" Dia (ESD) ", "Wet  Mass (g)", "מילה", "% גדילה ביום רגיל"], "string",
                 lambda c: normalize_header(c, GROWTH_HEADERS))
    assert got == ["dia_esd", "wet_mass_g", "מילה", "daily_growth_percentage"]
