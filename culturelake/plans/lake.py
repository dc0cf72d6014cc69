"""Lake jobs: exports, landing, table loads, medallion layers and range reads.

Jobs that write take an output folder; when none is given they write into a
new folder under the shared work folder named by ``spark.checkpoint.dir``.
Each returns what it wrote, read back, so the result can be checked against
the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from culturelake.functions.values import utc_instant
from culturelake.operators import density
from culturelake.session import fresh_dir
from culturelake.sinks import writers
from culturelake.sources.lake import read_lake_range as _read_range
from culturelake.sources.lake import read_text_csv
from culturelake.tables import DENSITY_READINGS, read_table

DENSITY_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("measured_at", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("tpu", T.IntegerType()),
        T.StructField("reactor", T.IntegerType()),
        T.StructField("algae_density", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
LANDED_SCHEMA = T.StructType([*DENSITY_SCHEMA.fields, T.StructField("load_date", T.DateType())])
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("measured_at", T.TimestampNTZType()),
        T.StructField("algae_density", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("tpu_id", T.StringType()),
        T.StructField("reactor_id", T.StringType()),
    ]
)
SILVER_COLUMNS = ["reading_id", "source_file", "measured_at", "date", "tpu_id", "reactor_id", "algae_density", "ingested_at"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


def export_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export density readings as CSV with a header and read the folder back typed."""
    path = _out(spark, out_dir, "export_csv")
    writers.write_csv(read_table(spark, base_dir, DENSITY_READINGS), path)
    return writers.read_csv(spark, path, DENSITY_SCHEMA)


def land_raw_csv(
    spark: SparkSession, base_dir: str, run_date: str = "2024-06-15", out_dir: str | None = None, table: str = DENSITY_READINGS
) -> DataFrame:
    """Land the density rows loaded on ``run_date`` (UTC) unchanged as CSV under
    ``load_date=<run_date>``; landing the same date again replaces only that folder."""
    root = _out(spark, out_dir, "landing")
    rows = read_table(spark, base_dir, table)
    start = utc_instant(f"{run_date} 00:00:00")
    batch = rows.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 24 HOURS")))
    # The date's whole folder is written, so an empty batch replaces an earlier one too.
    folder = f"{root}/load_date={run_date}"
    writers.write_csv(batch, folder, mode="overwrite")
    landed = writers.read_csv(spark, folder, DENSITY_SCHEMA)
    return landed.withColumn("load_date", F.lit(run_date).cast("date"))


def load_frame_to_table(
    spark: SparkSession, base_dir: str, mode: str = "replace", table: str | None = None, location: str | None = None
) -> DataFrame:
    """Load the daily density fact into a named table and return the table's contents."""
    appends = mode == "append" and table is not None and spark.catalog.tableExists(table)
    location = location if appends else _out(spark, location, "tables")  # a table that exists stays where it is
    name = table or "fact_density_daily_" + location.rstrip("/").rsplit("/", 1)[-1][:12]
    writers.load_to_table(density.fact_density_daily(read_table(spark, base_dir, DENSITY_READINGS)), name, mode, location)
    return spark.table(name)


def _dates_losing_reactors(silver: DataFrame, stored: str) -> list:
    """Dates in ``silver`` that are stored with reactors it no longer has."""
    spark, keys = silver.sparkSession, ["date", "tpu_id", "reactor_id"]
    if not writers.path_exists(spark, stored):
        return []
    now = silver.select(*keys).distinct()
    before = spark.read.schema(SILVER_SCHEMA).parquet(stored).select(*keys).distinct()
    rewritten = before.join(now.select("date").distinct(), "date", "left_semi")
    return [r.date for r in rewritten.join(now, keys, "left_anti").select("date").distinct().collect()]


def write_medallion_layer(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write readings to bronze (gzip CSV by date, TPU, reactor), silver (Snappy
    Parquet by date and 2-digit padded ids) and gold (the TPU daily summary by
    date); return the silver layer read back.

    A date that is written again is replaced whole: a reading corrected to another
    reactor leaves nothing under the old one.  Other dates stay.
    """
    root = _out(spark, out_dir, "lake")
    raw = read_table(spark, base_dir, DENSITY_READINGS).where(
        F.col("date").isNotNull() & F.col("tpu").isNotNull() & F.col("reactor").isNotNull()
    )
    silver = raw.withColumns(
        {"tpu_id": F.format_string("%02d", "tpu"), "reactor_id": F.format_string("%02d", "reactor")}
    ).drop("tpu", "reactor")
    # Silver is written after bronze, so that a stopped run finds the same dates again.
    whole = _dates_losing_reactors(silver, f"{root}/silver/flowcam")
    writers.write_partitioned(
        raw, f"{root}/bronze/flowcam", ["date", "tpu", "reactor"], fmt="csv",
        options={**writers.CSV_OPTIONS, "compression": "gzip"}, whole=whole, together=["date", "tpu"],
    )
    writers.write_partitioned(
        silver, f"{root}/silver/flowcam", ["date", "tpu_id", "reactor_id"], options={"compression": "snappy"}, whole=whole,
        together=["date", "tpu_id"],
    )
    gold = density.tpu_daily_density(density.fact_density_daily(raw)).withColumnRenamed("measurement_date", "date")
    writers.write_partitioned(gold, f"{root}/gold/tpu_daily_density", ["date"])
    back = spark.read.schema(SILVER_SCHEMA).parquet(f"{root}/silver/flowcam")
    return back.select(*SILVER_COLUMNS)


def read_lake_range(
    spark: SparkSession, base_dir: str, from_date: str = "2024-06-01", to_date: str = "2024-07-01", out_dir: str | None = None
) -> DataFrame:
    """Lay density readings out by date in the lake, then read ``[from_date, to_date)``."""
    root = _out(spark, out_dir, "readings_by_date")
    writers.write_partitioned(read_table(spark, base_dir, DENSITY_READINGS), root, ["date"])
    rows = _read_range(spark, root, DENSITY_SCHEMA, "date", from_date, to_date)
    return rows.select(*DENSITY_SCHEMA.fieldNames())


def load_csv_to_table(
    spark: SparkSession,
    path: str,
    table: str,
    schema: T.StructType = DENSITY_SCHEMA,
    mode: str = "replace",
    location: str | None = None,
) -> DataFrame:
    """Load landed CSV batches (headers may differ in order) into a named table.

    Columns are bound by header name and typed as the table declares; NaN
    doubles load as NULL and no row index column is added.  ``mode`` is
    ``replace``, ``append`` or ``fail``.  Returns the table.
    """
    text = read_text_csv(spark, path)
    typed = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        typed.append(c.alias(field.name))
    writers.load_to_table(text.select(*typed), table, mode, location)
    return spark.table(table)


EXPORT_CSV_SQL = "SELECT * FROM density_readings"
READ_LAKE_RANGE_SQL = "SELECT * FROM density_readings WHERE date >= DATE '{from_date}' AND date < DATE '{to_date}'"
LAND_RAW_CSV_SQL = """
SELECT *, DATE '{run_date}' AS load_date FROM density_readings
WHERE CAST(timezone('UTC', ingested_at) AS DATE) = DATE '{run_date}'
"""
MEDALLION_SILVER_SQL = """
SELECT reading_id, source_file, measured_at, date, printf('%02d', tpu) AS tpu_id,
       printf('%02d', reactor) AS reactor_id, algae_density, ingested_at
FROM density_readings WHERE date IS NOT NULL AND tpu IS NOT NULL AND reactor IS NOT NULL
"""
