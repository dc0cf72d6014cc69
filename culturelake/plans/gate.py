"""The quality gate of a daily load and the declared data tests of the marts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culturelake.functions.values import utc_instant
from culturelake.operators import density, sensors, sheets
from culturelake.plans import warehouse
from culturelake.quality import checks, sources
from culturelake.session import fresh_dir
from culturelake.tables import DENSITY_READINGS, LANDED_FILES, SENSOR_WIDE, SHEET_ROWS, read_table

SUITE_NAME = "flowcam_checkpoint"


class GateFailed(RuntimeError):
    """Raised to stop downstream steps when a batch fails its suite."""


def load_batch(readings: DataFrame, run_date: str) -> DataFrame:
    """Rows whose ingested_at falls on ``run_date`` in UTC."""
    start = utc_instant(f"{run_date} 00:00:00")
    return readings.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 24 HOURS")))


def record_suite(batch: DataFrame, results_dir: str, run_name: str | None = None) -> DataFrame:
    """Run the density suite on ``batch``, append it to the results table under a
    timestamped run name and return this run's stored rows."""
    run = run_name or f"{SUITE_NAME}_{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}"
    suite = checks.density_suite(batch).select(
        F.lit(run).alias("run_name"), F.current_timestamp().alias("checked_at"), "*"
    )
    suite.write.mode("append").partitionBy("run_name").parquet(results_dir)
    stored = batch.sparkSession.read.parquet(results_dir).where(F.col("run_name") == run)
    return stored.select("check_name", "unexpected_count", "success")


def gate_passed(results: DataFrame) -> bool:
    """True when every check succeeded (an empty suite passes)."""
    return results.where(~F.col("success")).limit(1).count() == 0


def quality_gate(spark: SparkSession, base_dir: str, run_date: str = "2024-06-15", results_dir: str | None = None) -> DataFrame:
    """Check one load date's density batch and record the results; one row per check."""
    results_dir = results_dir or fresh_dir(spark, "quality_results")
    batch = load_batch(read_table(spark, base_dir, DENSITY_READINGS), run_date)
    return record_suite(batch, results_dir)


def enforce(results: DataFrame) -> None:
    """Stop downstream steps when any check failed."""
    if not gate_passed(results):
        failed = [r["check_name"] for r in results.where(~F.col("success")).collect()]
        raise GateFailed(f"quality gate failed: {', '.join(failed)}")


def declared_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """Failing row counts of the declared tests over stored marts.

    ``tables`` maps mart names to DataFrames (all seven marts).  Not-null tests
    of one table share one aggregate.
    """
    not_null = {
        "fact_density_daily": ["measurement_date", "tpu_id", "reactor_id", "avg_algae_density", "density_category"],
        "tpu_daily_density": ["measurement_date", "tpu_id", "avg_density_tpu"],
        "fact_sensor_daily": ["measurement_date", "tpu_id", "parameter_name", "avg_value"],
        "fact_weather_daily": ["weather_date", "temperature_celsius", "humidity_percentage", "solar_radiation"],
        "fact_growth": ["measurement_date", "tpu_id", "daily_growth_rate", "biomass_density"],
        "fact_harvest": ["harvest_date", "tpu_id", "volume_harvested_liters", "quality_grade"],
        "dim_tpu": ["tpu_id", "tpu_name"],
    }
    parts = []
    for table, cols in not_null.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            agg.select(
                F.inline(
                    F.array(
                        *[F.struct(F.lit(f"not_null:{table}.{c}").alias("test_name"), F.col(c).alias("failing_rows")) for c in cols]
                    )
                )
            )
        )

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(name).alias("test_name"), "failing_rows")

    parts.append(counted("unique:dim_tpu.tpu_id", checks.check_unique(tables["dim_tpu"], "tpu_id")))
    parts.append(
        counted(
            "unique_combination:fact_density_daily",
            checks.check_unique_combination(tables["fact_density_daily"], list(density.DAILY_KEYS)),
        )
    )
    parts.append(
        counted(
            "unique_combination:fact_sensor_daily",
            checks.check_unique_combination(tables["fact_sensor_daily"], ["measurement_date", "tpu_id", "parameter_name"]),
        )
    )
    parts.append(
        counted(
            "accepted_values:fact_density_daily.density_category",
            checks.check_accepted_values(tables["fact_density_daily"], "density_category", ["Low", "Medium", "High"]),
        )
    )
    for table, col, lo, hi in (
        ("fact_density_daily", "avg_algae_density", 0, 5),
        ("tpu_daily_density", "avg_density_tpu", 0, 5),
        ("fact_sensor_daily", "avg_value", 0, 1_000_000),
    ):
        parts.append(counted(f"accepted_range:{table}.{col}", checks.check_accepted_range(tables[table], col, lo, hi)))
    children = {n: tables[n] for n in ("fact_density_daily", "fact_sensor_daily", "fact_growth", "fact_harvest")}
    rel = checks.check_relationships(children, tables["dim_tpu"])
    for name in children:
        parts.append(
            rel.where(F.col("fact_name") == name)
            .agg(F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("failing_rows"))
            .select(F.lit(f"relationships:{name}.tpu_id").alias("test_name"), "failing_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))


def screen_sources(spark: SparkSession, base_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Test the five raw sources for missing values; one row per source and tested column.

    Every failing row is stored once under ``rejects_dir``, in a folder per source, with the
    columns it lacks.  A repeated run replaces the folders.
    """
    root = rejects_dir or fresh_dir(spark, "rejects")
    sheet_rows, wide = read_table(spark, base_dir, SHEET_ROWS), read_table(spark, base_dir, SENSOR_WIDE)
    rows = {
        "flowcam_raw_data": read_table(spark, base_dir, DENSITY_READINGS),
        "scada_raw_data": sensors.unpivot_sensors(wide).select("DateTime", "tpu", "reactor", "parameter_name", "ParameterValue"),
        "weather_data": warehouse.fact_weather_daily(spark, base_dir),
        "growth_tracking_data": sheets.typed_growth_rows(sheet_rows),
        "harvest_data": sheets.typed_harvest_rows(sheet_rows, read_table(spark, base_dir, LANDED_FILES)),
    }
    for name, tested in sources.SOURCE_TESTS.items():
        failing = sources.failing_rows(rows[name], tested).withColumn("source_name", F.lit(name))
        failing.write.mode("overwrite").parquet(f"{root}/{name}")
    return reduce(DataFrame.unionByName, [sources.count_failures(name, rows[name], tested) for name, tested in sources.SOURCE_TESTS.items()])


QUALITY_GATE_SQL = """
WITH b AS (SELECT * FROM density_readings WHERE CAST(timezone('UTC', ingested_at) AS DATE) = DATE '{run_date}'),
c AS (
  SELECT 'required_columns' AS check_name, CAST(0 AS BIGINT) AS unexpected_count
  UNION ALL SELECT 'tpu_range', count(*) FILTER (WHERE tpu < 1 OR tpu > 10) FROM b
  UNION ALL SELECT 'reactor_range', count(*) FILTER (WHERE reactor < 1 OR reactor > 20) FROM b
  UNION ALL SELECT 'density_range', count(*) FILTER (WHERE NOT isnan(algae_density) AND (algae_density < 0 OR algae_density > 3)) FROM b
)
SELECT check_name, unexpected_count, unexpected_count = 0 AS success FROM c
"""
