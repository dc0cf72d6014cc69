"""Ingestion jobs: landed feeds to bronze lake partitions.

Each job reads the landed tables, shapes them with the library's operators
and writes bronze with the dynamic-overwrite writer, so a rerun replaces only
the partitions it covers.  Each returns the bronze rows it wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from culturelake.functions.values import utc_instant
from culturelake.functions.calendar import partition_parts, utc_date
from culturelake.operators import particles, sensors, sheets, weather
from culturelake.session import fresh_dir
from culturelake.sinks import writers
from culturelake.tables import LANDED_FILES, PARTICLE_LINES, SENSOR_WIDE, SHEET_ROWS, WEATHER_PAYLOADS, read_table

log = logging.getLogger(__name__)

# A window that covers the whole season of the landed tables.
SEASON_END = "2024-08-31"
SEASON_DAYS = 200
PARTICLE_AS_OF = "2024-10-01 00:00:00"
PARTICLE_SEASON_DAYS = 215


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


def backfill_sensor_days(
    spark: SparkSession, base_dir: str, as_of: str = SEASON_END, n_days: int = SEASON_DAYS, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the sensor scans of the ``n_days`` days ending ``as_of`` and write
    them to bronze by event year, month and day; days without scans stay untouched."""
    root = _out(spark, out_dir, "bronze_scada")
    wide = read_table(spark, base_dir, SENSOR_WIDE)
    day = F.col("DateTime").cast("date")
    end = F.lit(as_of).cast("date")
    window = wide.where((day >= F.date_sub(end, n_days - 1)) & (day <= end))
    long = sensors.unpivot_sensors(window)
    writers.write_partitioned(long, root, ["year", "month", "day"])
    schema = T.StructType(
        [T.StructField(n, t) for n, t in zip(long.columns, [f.dataType for f in long.schema.fields])]
    )
    back = spark.read.schema(schema).parquet(root)
    read = F.col("DateTime").cast("date")
    return back.where((read >= F.date_sub(end, n_days - 1)) & (read <= end)).select(*long.columns)


def _write_weather(spark: SparkSession, hourly: DataFrame, rejects: DataFrame, root: str, data_type: str) -> DataFrame:
    writers.write_partitioned(hourly, f"{root}/hourly", ["data_type", "year", "month", "day"])
    dated = rejects.withColumn("fetch_day", utc_date(F.col("fetch_timestamp")))
    writers.write_partitioned(dated, f"{root}/rejects", ["data_type", "fetch_day"])
    back = spark.read.schema(hourly.schema).parquet(f"{root}/hourly")
    return back.where(F.col("data_type") == data_type).select(*hourly.columns)


def ingest_weather_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Historical payloads to hourly bronze rows by data type and event day; bad
    payloads go to ``rejects`` with a reason."""
    root = _out(spark, out_dir, "bronze_weather")
    hourly, rejects = weather.hourly_weather(read_table(spark, base_dir, WEATHER_PAYLOADS), "historical")
    return _write_weather(spark, hourly, rejects, root, "historical")


def ingest_weather_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast payloads to hourly bronze rows, keeping per site and hour the latest fetch."""
    root = _out(spark, out_dir, "bronze_weather")
    hourly, rejects = weather.hourly_weather(read_table(spark, base_dir, WEATHER_PAYLOADS), "forecast")
    latest = weather.latest_fetch(hourly, ["city", "latitude", "longitude", "timestamp"])
    return _write_weather(spark, latest, rejects, root, "forecast")


PARTICLE_COLUMNS = [
    "file_path", "line_no", "timestamp", "particle_id", "area", "algae_type", "tpu_id", "reactor_id", "processing_date",
]


def ingest_particle_files(
    spark: SparkSession,
    base_dir: str,
    as_of: str = PARTICLE_AS_OF,
    days_back: int = PARTICLE_SEASON_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse the particle files whose folder changed in the look-back window and
    write them to bronze by algae type, year, month, day, TPU and reactor.

    Folders can share a partition.  Each partition that the window touches is written with all
    its files, also those outside the window; only the window's rows are returned.
    """
    root = _out(spark, out_dir, "bronze_particles")
    files = particles.particle_files(read_table(spark, base_dir, LANDED_FILES))
    window = particles.files_in_window(files, utc_instant(as_of), days_back)
    rows = particles.particle_rows(
        read_table(spark, base_dir, PARTICLE_LINES), particles.files_sharing_partitions(files, window)
    )
    keys = ["algae", "year", "month", "day", "tpu", "reactor"]
    writers.write_partitioned(particles.particle_partitions(rows), root, keys)
    schema = T.StructType([*rows.schema.fields, *[T.StructField(k, T.StringType()) for k in keys]])
    asked = window.select("file_path", utc_date(F.col("folder_time")).alias("processing_date")).distinct()
    back = spark.read.schema(schema).parquet(root)
    return back.join(asked, ["file_path", "processing_date"], "left_semi").select(*PARTICLE_COLUMNS)


def _snapshot(spark: SparkSession, root: str, written: DataFrame, run_date: str) -> DataFrame:
    """The rows of one run date, found by their partitions."""
    year, month, day = run_date.split("-")
    parts = {"run_year": int(year), "run_month": int(month), "run_day": int(day)}
    back = spark.read.schema(written.schema).parquet(root)
    return back.where(" AND ".join(f"CAST({name} AS INT) = {value}" for name, value in parts.items()))


def ingest_harvest_workbooks(spark: SparkSession, base_dir: str, run_date: str = "2024-09-01", out_dir: str | None = None) -> DataFrame:
    """First sheets of the harvest workbooks to a bronze snapshot of the run date.

    Every workbook lacking a tpu or reactor column is listed under ``_warnings``; their
    count and the folder are logged.
    """
    root = _out(spark, out_dir, "bronze_harvest")
    rows, files = read_table(spark, base_dir, SHEET_ROWS), read_table(spark, base_dir, LANDED_FILES)
    warnings = f"{root}/_warnings/run_date={run_date}"
    sheets.missing_required_columns(rows, files).write.mode("overwrite").parquet(warnings)
    lacking = spark.read.parquet(warnings).count()
    if lacking:
        log.warning("%d harvest workbooks lack a required column; see %s", lacking, warnings)
    records = sheets.harvest_records(rows, files, F.lit(run_date))
    snap = records.withColumns(partition_parts(F.col("processing_date"), prefix="run_"))
    writers.write_partitioned(snap, root, ["run_year", "run_month", "run_day"])
    return _snapshot(spark, root, snap, run_date).select(*records.columns)


def ingest_growth_workbooks(spark: SparkSession, base_dir: str, run_date: str = "2024-09-01", out_dir: str | None = None) -> DataFrame:
    """TPU2-TPU5 growth sheets to a bronze snapshot by TPU and run date."""
    root = _out(spark, out_dir, "bronze_growth")
    records = sheets.growth_records(read_table(spark, base_dir, SHEET_ROWS), F.lit(run_date))
    snap = records.withColumns(partition_parts(F.col("processing_date"), prefix="run_")).withColumn(
        "sheet_tpu", F.col("tpu")
    )
    writers.write_partitioned(snap, root, ["sheet_tpu", "run_year", "run_month", "run_day"])
    return _snapshot(spark, root, snap, run_date).select(*records.columns)


BACKFILL_SENSOR_DAYS_SQL = """
WITH w AS (
  SELECT * FROM sensor_wide
  WHERE CAST(DateTime AS DATE) BETWEEN DATE '{as_of}' - INTERVAL {n_minus_1} DAY AND DATE '{as_of}'
), long AS (
  SELECT * FROM w UNPIVOT INCLUDE NULLS (ParameterValue FOR parameter_name IN
      (COLUMNS(* EXCLUDE (DateTime, LightSensor, Tank50_Temp, Tank50_Conductivity, Tank50_Level))))
)
SELECT DateTime, LightSensor, Tank50_Temp, Tank50_Conductivity, Tank50_Level, parameter_name, ParameterValue,
       coalesce(nullif(regexp_extract(parameter_name, 'tpu_?(\\d+)', 1), ''), '1') AS tpu,
       coalesce(nullif(regexp_extract(parameter_name, 'reactor_?(\\d+)', 1), ''), '1') AS reactor,
       strftime(DateTime, '%Y') AS year, strftime(DateTime, '%m') AS month, strftime(DateTime, '%d') AS day
FROM long
"""
