"""Jobs run again into the same folder replace what they wrote and return only their own run."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from culturelake.operators import sheets
from culturelake.plans import ingest, lake
from culturelake.sinks import tables, writers
from culturelake.streaming import incremental
from culturelake.tables import DENSITY_READINGS, SENSOR_WIDE, read_table


def test_landing_an_empty_batch_replaces_the_old_one(spark, small_dir, tmp_path):
    day = read_table(spark, small_dir, DENSITY_READINGS).agg(F.max(F.to_date("ingested_at"))).first()[0]
    first = lake.land_raw_csv(spark, small_dir, str(day), str(tmp_path / "out")).count()
    assert first > 0 and lake.land_raw_csv(spark, small_dir, str(day), str(tmp_path / "out")).count() == first
    read_table(spark, small_dir, DENSITY_READINGS).limit(0).write.parquet(str(tmp_path / "empty" / f"{DENSITY_READINGS}.parquet"))
    assert lake.land_raw_csv(spark, str(tmp_path / "empty"), str(day), str(tmp_path / "out")).count() == 0


def test_backfill_returns_only_its_window(spark, small_dir, tmp_path):
    last = read_table(spark, small_dir, SENSOR_WIDE).agg(F.max("DateTime")).first()[0].date()
    assert ingest.backfill_sensor_days(spark, small_dir, str(last), 3, str(tmp_path)).count() > 0
    assert ingest.backfill_sensor_days(spark, small_dir, str(last + dt.timedelta(9)), 3, str(tmp_path)).count() == 0


def test_a_later_window_keeps_rows_of_shared_partitions(spark, tmp_path):
    # Made-up files of two folders that name no TPU or reactor, changed on one day.
    paths = ["flowcam/pt/first/a.lst", "flowcam/pt/second/b.lst"]
    files = [(path, 10, dt.datetime(2024, 5, 2, hour, tzinfo=dt.timezone.utc)) for path, hour in zip(paths, (8, 20))]
    spark.createDataFrame(files, "path string, size_bytes long, modified_at timestamp").write.parquet(str(tmp_path / "in" / "landed_files.parquet"))
    lines = [(path, 1, "2024-05-01T10:00:00 1 20.5") for path in paths]
    spark.createDataFrame(lines, "file_path string, line_no int, line string").write.parquet(str(tmp_path / "in" / "particle_lines.parquet"))
    out = str(tmp_path / "out")
    run = lambda as_of: {r.file_path for r in ingest.ingest_particle_files(spark, str(tmp_path / "in"), as_of, 1, out).collect()}
    assert run("2024-05-02 23:00:00") == set(paths)
    assert run("2024-05-03 12:00:00") == {paths[1]}
    assert {r.file_path for r in spark.read.parquet(out).collect()} == set(paths)


def test_a_corrected_reactor_is_stored_once(spark, tmp_path):
    made = dt.datetime(2024, 5, 1, 8)
    row = lambda id, day, reactor: (id, "b.csv", made, dt.date(2024, 5, day), 1, reactor, 0.5, made)
    tables = {"first": [row(1, 1, 7), row(2, 1, 9), row(3, 2, 7)], "second": [row(1, 1, 8), row(2, 1, 9)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, lake.DENSITY_SCHEMA).write.parquet(str(tmp_path / name / f"{DENSITY_READINGS}.parquet"))
        got = lake.write_medallion_layer(spark, str(tmp_path / name), str(tmp_path / "lake"))
    assert sorted((r.reading_id, r.date.day, r.reactor_id) for r in got.collect()) == [(1, 1, "08"), (2, 1, "09"), (3, 2, "07")]
    bronze = spark.read.option("header", "true").csv(str(tmp_path / "lake" / "bronze" / "flowcam"))
    assert sorted((r.reading_id, r.reactor) for r in bronze.collect()) == [("1", 8), ("2", 9), ("3", 7)]


@pytest.mark.parametrize("job", [ingest.ingest_harvest_workbooks, ingest.ingest_growth_workbooks])
def test_snapshots_return_one_run_date(spark, small_dir, tmp_path, job):
    first = job(spark, small_dir, "2024-09-01", str(tmp_path)).count()
    assert job(spark, small_dir, "2024-09-02", str(tmp_path)).count() == first > 0


def test_weather_jobs_share_a_folder(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    ingest.ingest_weather_history(spark, odd_dir, out)
    rejects = spark.read.schema("payload_id long").parquet(f"{out}/rejects").count()
    ingest.ingest_weather_history(spark, odd_dir, out)
    assert spark.read.schema("payload_id long").parquet(f"{out}/rejects").count() == rejects
    types = {r.data_type for r in ingest.ingest_weather_forecast(spark, odd_dir, out).select("data_type").distinct().collect()}
    assert types == {"forecast"}


def test_csv_keeps_spaces_and_empty_text(spark, tmp_path):
    df = spark.createDataFrame([("  padded ", 1), ("", 2), (None, None)], "text string, number int")
    writers.write_csv(df, str(tmp_path / "csv"))
    assert sorted(writers.read_csv(spark, str(tmp_path / "csv"), df.schema).collect(), key=str) == sorted(df.collect(), key=str)


def test_two_appends_double_the_table(spark, small_dir):
    once = lake.load_frame_to_table(spark, small_dir, "append", "appended_facts").count()
    assert lake.load_frame_to_table(spark, small_dir, "append", "appended_facts").count() == 2 * once


def test_a_failed_change_leaves_the_table_readable(spark):
    spark.range(5).write.mode("overwrite").saveAsTable("changed_rows")
    with pytest.raises(Exception):
        tables.update(spark, "changed_rows", {"id": "raise_error('stop')"}, "id = 3")
    assert spark.table("changed_rows").count() == 5
    tables.delete(spark, "changed_rows", "id = 3")
    assert spark.table("changed_rows").count() == 4


def test_a_file_listed_late_lands_once(spark, tmp_path):
    path = "flowcam/pt/3.07/a.lst"
    line = spark.createDataFrame([(path, 1, "2024-05-01T10:00:00 1 20.5")], incremental.PARTICLE_LINE_SCHEMA)
    line.write.parquet(str(tmp_path / "landing"))
    listing = spark.createDataFrame([(path, 10, dt.datetime(2024, 5, 2))], "path string, size_bytes long, modified_at timestamp")
    listed = [listing.limit(0), listing, listing]
    run = lambda files: incremental.ingest_particles(spark, str(tmp_path / "landing"), lambda: files, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    counts = []
    for files in listed:
        run(files)
        counts.append(spark.read.schema("line_no int").option("recursiveFileLookup", "true").parquet(str(tmp_path / "sink")).count())
    assert counts == [0, 1, 1]


def test_a_repeated_batch_keeps_its_decision(spark, tmp_path):
    """A batch that stopped before its commit is repeated after its file was listed."""
    listing = spark.createDataFrame([("flowcam/pt/3.07/a.lst", 10, dt.datetime(2024, 5, 2))], "path string, size_bytes long, modified_at timestamp")
    line = spark.createDataFrame([("flowcam/pt/3.07/a.lst", 1, "2024-05-01T10:00:00 1 20.5")], incremental.PARTICLE_LINE_SCHEMA)
    line.write.parquet(str(tmp_path / "landing"))
    run = lambda files: incremental.ingest_particles(spark, str(tmp_path / "landing"), files, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    run(listing.limit(0))
    for log in (tmp_path / "checkpoint" / "commits").iterdir():
        log.unlink()  # as if the run had stopped before it could commit
    for _ in range(3):
        run(listing)
        assert spark.read.schema("line_no int").option("recursiveFileLookup", "true").parquet(str(tmp_path / "sink")).count() <= 1
    assert spark.read.schema("line_no int").option("recursiveFileLookup", "true").parquet(str(tmp_path / "sink")).count() == 1


def test_a_continuous_job_delivers_late_files(spark, tmp_path):
    path, listed = "flowcam/pt/3.07/a.lst", []
    columns = "path string, size_bytes long, modified_at timestamp"
    spark.createDataFrame([(path, 1, "2024-05-01T10:00:00 1 20.5")], incremental.PARTICLE_LINE_SCHEMA).write.parquet(str(tmp_path / "landing"))
    sink = lambda: spark.read.schema("line_no int").option("recursiveFileLookup", "true").parquet(str(tmp_path / "sink")).count()
    query = incremental.ingest_particles(
        spark, str(tmp_path / "landing"), lambda: spark.createDataFrame(listed, columns), str(tmp_path / "sink"), str(tmp_path / "checkpoint"), "1 second"
    )
    try:
        deadline = time.monotonic() + 90
        while time.monotonic() < deadline and not (tmp_path / "sink" / "arrival=batch_0" / "_SUCCESS").exists():
            time.sleep(0.5)
        assert sink() == 0
        listed.append((path, 10, dt.datetime(2024, 5, 2)))
        while time.monotonic() < deadline and sink() == 0:
            time.sleep(0.5)
    finally:
        query.stop()
    assert sink() == 1


def test_an_empty_header_cell_hides_no_missing_column(spark):
    files = spark.createDataFrame([("drive/harvest_room/a.xlsx", 10, dt.datetime(2024, 5, 2))], "path string, size_bytes long, modified_at timestamp")
    rows = spark.createDataFrame([("drive/harvest_room/a.xlsx", "Sheet1", 1, 1, ["TPU", None, "x"])], "path string, sheet string, sheet_index int, row_no int, cells array<string>")
    assert [r.missing for r in sheets.missing_required_columns(rows, files).collect()] == [["reactor"]]
