import datetime as dt
from collections import Counter

from culturelake.plans.lake import DENSITY_SCHEMA
from culturelake.session import fresh_dir
from culturelake.streaming import incremental


def readings(spark, day, n, start_id):
    rows = [
        (start_id + i, f"landing/density/{day}/b.csv", dt.datetime(2024, 3, day, 8, i), dt.date(2024, 3, day), 1, 1, 0.5 + i / 100,
         dt.datetime(2024, 3, day, 23, 30, tzinfo=dt.timezone.utc))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, DENSITY_SCHEMA)


def test_restarts_take_every_row_once(spark):
    root = fresh_dir(spark, "stream")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"
    first = readings(spark, 1, 5, 0).unionByName(readings(spark, 1, 2, 0))  # repeated rows stay repeated
    first.write.mode("append").parquet(landing)
    incremental.ingest_density(spark, landing, sink, checkpoint, DENSITY_SCHEMA)
    incremental.ingest_density(spark, landing, sink, checkpoint, DENSITY_SCHEMA)  # nothing new
    second = readings(spark, 2, 4, 100)
    second.write.mode("append").parquet(landing)
    incremental.ingest_density(spark, landing, sink, checkpoint, DENSITY_SCHEMA)
    got = spark.read.parquet(sink)
    expected = first.unionByName(second)
    assert Counter(tuple(r) for r in got.drop("load_date").select(*DENSITY_SCHEMA.fieldNames()).collect()) == Counter(
        tuple(r) for r in expected.collect()
    )
    assert sorted(r.load_date for r in got.select("load_date").distinct().collect()) == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_particle_stream_parses_qualifying_files(spark):
    root = fresh_dir(spark, "particles")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"
    listing = spark.createDataFrame(
        [("flowcam/pt/1.02/a.lst", 10, dt.datetime(2024, 3, 1, 23, tzinfo=dt.timezone.utc)),
         ("flowcam/pt/1.02/b.txt", 10, dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc))],
        "path string, size_bytes bigint, modified_at timestamp",
    )
    lines = spark.createDataFrame(
        [("flowcam/pt/1.02/a.lst", 1, "# c"), ("flowcam/pt/1.02/a.lst", 2, "t P1 2.5"), ("flowcam/pt/1.02/b.txt", 1, "t P2 1")],
        incremental.PARTICLE_LINE_SCHEMA,
    )
    lines.write.mode("append").parquet(landing)
    incremental.ingest_particles(spark, landing, listing, sink, checkpoint)
    incremental.ingest_particles(spark, landing, listing, sink, checkpoint)
    got = spark.read.parquet(sink).collect()
    assert [(r.file_path, r.line_no, r.area, r.tpu_id, r.reactor_id, r.processing_date) for r in got] == [
        ("flowcam/pt/1.02/a.lst", 2, 2.5, "1", "02", dt.date(2024, 3, 1))
    ]


def test_continuous_mode_picks_up_new_batches(spark):
    root = fresh_dir(spark, "stream_continuous")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"
    readings(spark, 3, 3, 0).write.mode("append").parquet(landing)
    query = incremental.ingest_density(spark, landing, sink, checkpoint, DENSITY_SCHEMA, processing_time="1 second")
    try:
        query.processAllAvailable()
        readings(spark, 4, 2, 50).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(sink)
    assert got.count() == 5
    assert sorted(r.load_date for r in got.select("load_date").distinct().collect()) == [dt.date(2024, 3, 3), dt.date(2024, 3, 4)]
