"""Daily refresh: land, load, gate, rebuild the marts and test them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culturelake.plans import gate, lake, marts
from culturelake.session import fresh_dir
from culturelake.sinks import writers
from culturelake.tables import DENSITY_EXPORTS


def run_declared_tests(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Test the raw sources, rebuild the marts, and report every declared test's failing row count."""
    screened = gate.screen_sources(spark, base_dir).select(
        F.concat(F.lit("not_null:"), "source_name", F.lit("."), "column_name").alias("test_name"),
        F.col("failed_count").alias("failing_rows"),
        F.when(F.col("failed_count") == 0, "pass").otherwise("fail").alias("status"),
    )
    built = marts.build_marts(spark, base_dir, warehouse_dir)
    built.collect()
    return screened.unionByName(gate.declared_tests({name: spark.table(marts.qualified(spark, name)) for name in marts.MART_TABLES}))


def daily_refresh(spark: SparkSession, base_dir: str, run_date: str = "2024-08-16", work: str | None = None) -> DataFrame:
    """For one run date: land the density history exported for it as CSV, load it into the raw
    readings table, gate it, rebuild the marts from that table and run their declared tests.

    A failed gate stops the run before the marts are touched.  Returns one row
    per step: step, status and detail.
    """
    root = work or fresh_dir(spark, "daily_refresh")
    landed = lake.land_raw_csv(spark, base_dir, run_date, out_dir=f"{root}/landing", table=DENSITY_EXPORTS)
    # The raw table keeps every load, one partition per load date; reloading a
    # date replaces only its partition, so a rerun never doubles rows.
    raw_dir = f"{root}/raw/flowcam_raw"
    writers.write_partitioned(landed, raw_dir, ["load_date"])
    raw = spark.read.schema(lake.LANDED_SCHEMA).parquet(raw_dir)
    batch = raw.where(F.col("load_date") == F.lit(run_date).cast("date")).drop("load_date")
    loaded = batch.count()
    results = gate.record_suite(batch, f"{root}/quality_results")
    steps = [("land", "done", f"run_date={run_date}"), ("load", "done", f"{loaded} rows for {run_date}")]
    if not gate.gate_passed(results):
        failed = [r["check_name"] for r in results.where(~F.col("success")).collect()]
        steps.append(("gate", "failed", ", ".join(failed)))
        steps.append(("build_marts", "skipped", "gate failed"))
    else:
        steps.append(("gate", "passed", ""))
        built = marts.build_marts(spark, base_dir, f"{root}/marts", raw)
        steps.append(("build_marts", "done", f"{built.count()} tables"))
        tests = gate.declared_tests({name: spark.table(marts.qualified(spark, name)) for name in marts.MART_TABLES})
        n_failed = tests.where(F.col("status") == "fail").count()
        steps.append(("declared_tests", "passed" if n_failed == 0 else "failed", f"{n_failed} failing tests"))
    return spark.createDataFrame(steps, "step string, status string, detail string")
