import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from culturelake.plans import lake
from culturelake.session import fresh_dir, settings
from culturelake.sinks import tables, writers
from culturelake.sources.lake import read_lake_range, read_text_csv


def test_rerun_replaces_only_touched_partitions(spark):
    path = fresh_dir(spark, "rerun")
    first = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "day string, v int")
    writers.write_partitioned(first, path, ["day"])
    writers.write_partitioned(spark.createDataFrame([("B", 30)], "day string, v int"), path, ["day"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("day", "v").collect())
    assert got == [("A", 1), ("A", 2), ("B", 30)]


def test_hot_partition_value_spreads_over_tasks(spark):
    df = spark.range(200_000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 40).cast("string")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    path, size = fresh_dir(spark, "hot"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        writers.write_partitioned(df, path, ["k"])
    finally:
        spark.conf.set(size, before)
    files = spark.read.parquet(path).select("k", F.input_file_name().alias("file")).distinct().groupBy("k").count().collect()
    files = {r.k: r["count"] for r in files}
    assert files["hot"] > 2 and len(files) == 41 and spark.read.parquet(path).count() == 200_000


def test_small_partitions_take_one_file_each(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 8).select((F.col("id") % 50).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k", "spark.sql.shuffle.partitions": "2"}):
        writers.write_partitioned(df, str(tmp_path / "t"), ["k"])
    files = [p for p in (tmp_path / "t").rglob("*") if p.is_file() and p.name != "_SUCCESS"]
    assert len(files) == 50 and {p.suffix for p in files} == {".parquet"}
    assert spark.read.parquet(str(tmp_path / "t")).count() == 40_000


def test_partitioned_writes_shuffle_once(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    plan = writers.spread_by_keys(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_csv_round_trip_keeps_awkward_text(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("t", T.TimestampNTZType()), T.StructField("x", T.DoubleType())])
    # Made-up rows for the test: commas, quotes, line breaks, NULLs and NaN.
    rows = [(1, 'a, "quoted" value', dt.datetime(2024, 3, 1, 6, 27, 52, 394123), 1.5),
            (2, "two\nlines", None, float("nan")), (3, None, dt.datetime(2024, 3, 2), None), (3, None, dt.datetime(2024, 3, 2), None)]
    df = spark.createDataFrame(rows, schema)
    path = fresh_dir(spark, "csv")
    writers.write_csv(df, path)
    back = writers.read_csv(spark, path, schema)
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, df.collect()), key=str)


def test_large_exports_take_more_files(spark, tmp_path):
    rows = 2 * writers.ROWS_PER_CSV_FILE + 1
    writers.write_csv(spark.range(rows).coalesce(1), str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert writers.read_csv(spark, str(tmp_path / "csv"), T.StructType([T.StructField("id", T.LongType())])).distinct().count() == rows


def test_table_load_modes(spark):
    location = fresh_dir(spark, "tables")
    df = spark.createDataFrame([(1,), (2,)], "v int")
    writers.load_to_table(df, "t_modes", "replace", location)
    writers.load_to_table(df, "t_modes", "append")
    assert spark.table("t_modes").count() == 4
    writers.load_to_table(df, "t_modes", "replace", location)
    assert spark.table("t_modes").count() == 2
    with pytest.raises(Exception):
        writers.load_to_table(df, "t_modes", "fail")


def test_update_and_delete_switch_the_whole_table(spark):
    location = fresh_dir(spark, "tables")
    spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "k int, v double").createOrReplaceTempView("_src")
    tables.execute(spark, f"CREATE TABLE t_mut USING parquet LOCATION '{location}/v0' AS SELECT * FROM _src")
    tables.delete(spark, "t_mut", "v > :limit", params={"limit": 2.0}, location=f"{location}/v1")
    assert sorted(r.k for r in spark.table("t_mut").collect()) == [1, 2]  # a NULL predicate keeps its row
    tables.update(spark, "t_mut", {"v": "v * 10"}, "k = :k", params={"k": 1}, location=f"{location}/v2")
    assert sorted(tuple(r) for r in spark.table("t_mut").collect()) == [(1, 10.0), (2, None)]


def test_read_text_csv_binds_by_header_name(spark, tmp_path):
    folder = tmp_path / "batches"
    folder.mkdir()
    (folder / "a.csv").write_text("date,tpu,reactor,algae_density\n2024-03-01,1,2,0.5\n2024-03-02,,3,\n")
    (folder / "b.csv").write_text("algae_density,reactor,tpu,date,operator\n1.25,7,2,2024-03-03,op1\n")
    df = read_text_csv(spark, str(folder))
    got = sorted((r.date, r.tpu, r.reactor, r.algae_density, r.operator) for r in df.collect())
    assert got == [("2024-03-01", "1", "2", "0.5", None), ("2024-03-02", None, "3", None, None),
                   ("2024-03-03", "2", "7", "1.25", "op1")]


def test_small_csv_files_bring_their_headers(spark, tmp_path):
    for i, header in enumerate(("date,tpu,reactor,algae_density", "reactor,date,algae_density,tpu")):
        (tmp_path / f"{i}.csv").write_text(f"{header}\n1,2,3,4\n")
    df = read_text_csv(spark, str(tmp_path))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert sorted(r.date for r in df.collect()) == ["1", "2"]


def test_small_and_large_csv_files_load_together(spark, tmp_path):
    size = "spark.sql.files.maxPartitionBytes"
    (tmp_path / "large.csv").write_text("date,tpu,reactor,algae_density\n" + "2024-05-01,1,2,0.5\n" * 5000)
    (tmp_path / "small.csv").write_text("\ufeffreactor,date,algae_density,tpu\r\n7,2024-05-02,NaN,3\r\n\r\n", newline="")
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("reactor", T.IntegerType()), T.StructField("algae_density", T.DoubleType())])
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        table = lake.load_csv_to_table(spark, str(tmp_path), "mixed_sizes", schema, "replace", fresh_dir(spark, "tables"))
    finally:
        spark.conf.set(size, before)
    assert {tuple(r) for r in table.groupBy(*table.columns).count().collect()} == {
        (dt.date(2024, 5, 1), 2, 0.5, 5000), (dt.date(2024, 5, 2), 7, None, 1)
    }


def test_large_csv_files_are_split(spark, tmp_path):
    size = "spark.sql.files.maxPartitionBytes"
    for name, header in (("a", "date,tpu,reactor,algae_density"), ("b", "reactor,date,algae_density,tpu")):
        (tmp_path / f"{name}.csv").write_text(header + "\n" + "".join(f'{i},"{i}, ""x""",,{i}\r\n' for i in range(5000)))
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        df = read_text_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 2 and df.count() == 10_000
        assert df.where("date = tpu").count() == 0
        assert {(r.date, r.tpu, r.reactor, r.algae_density) for r in df.where("algae_density = '7' OR tpu = '7'").collect()} == {
            ("7", '7, "x"', None, "7"), ('7, "x"', "7", "7", None)
        }
    finally:
        spark.conf.set(size, before)


def test_read_text_csv_requires_columns(spark, tmp_path):
    (tmp_path / "c.csv").write_text("date,tpu\n2024-03-01,1\n")
    with pytest.raises(ValueError, match="Missing required columns"):
        read_text_csv(spark, str(tmp_path / "c.csv"))


def test_lake_range_prunes_partitions(spark):
    path = fresh_dir(spark, "range")
    df = spark.createDataFrame([(dt.date(2024, 3, d), d) for d in range(1, 11)] + [(None, 0)], "date date, v int")
    writers.write_partitioned(df, path, ["date"])
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("date", T.DateType())])
    rows = read_lake_range(spark, path, schema, "date", "2024-03-03", "2024-03-06")
    assert sorted(r.v for r in rows.collect()) == [3, 4, 5]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
