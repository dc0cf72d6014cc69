import pytest
from pyspark.sql import functions as F

from culturelake.functions.calendar import utc_date
from culturelake.operators import density
from culturelake.plans import gate, marts, refresh
from culturelake.quality import sources
from culturelake.session import fresh_dir
from culturelake.tables import DENSITY_EXPORTS, DENSITY_READINGS, read_table


def test_marts_rebuild_replaces_every_table(spark, small_dir):
    root = fresh_dir(spark, "marts")
    first = {r.table_name: r.row_count for r in marts.build_marts(spark, small_dir, root).collect()}
    second = {r.table_name: r.row_count for r in marts.build_marts(spark, small_dir, root).collect()}
    assert first == second and set(first) == set(marts.MART_TABLES)
    assert spark.table(marts.qualified(spark, "tpu_daily_density")).count() == first["tpu_daily_density"]


def test_failed_gate_stops_before_the_marts(spark, small_dir):
    readings = read_table(spark, small_dir, DENSITY_READINGS)
    day = readings.where(F.col("tpu") > 10).select(utc_date(F.col("ingested_at")).alias("d")).first().d.isoformat()
    results = gate.quality_gate(spark, small_dir, day)
    assert not gate.gate_passed(results)
    with pytest.raises(gate.GateFailed):
        gate.enforce(results)
    # The history exported for 15 August holds ids out of range.
    steps = {r.step: r.status for r in refresh.daily_refresh(spark, small_dir, "2024-08-15").collect()}
    assert steps["gate"] == "failed" and steps["build_marts"] == "skipped"


def test_gate_results_are_appended_per_run(spark, small_dir):
    path = fresh_dir(spark, "results")
    batch = gate.load_batch(read_table(spark, small_dir, DENSITY_READINGS), "2024-06-15")
    gate.record_suite(batch, path, "run_a")
    gate.record_suite(batch, path, "run_b")
    stored = spark.read.parquet(path)
    assert sorted(r.run_name for r in stored.select("run_name").distinct().collect()) == ["run_a", "run_b"]
    assert stored.count() == 8


def test_empty_batch_passes(spark, small_dir):
    batch = gate.load_batch(read_table(spark, small_dir, DENSITY_READINGS), "1999-01-01")
    assert gate.gate_passed(gate.record_suite(batch, fresh_dir(spark, "results")))


def test_rerunning_a_day_replaces_its_raw_load(spark, small_dir):
    work = fresh_dir(spark, "refresh")
    first = {r.step: r.detail for r in refresh.daily_refresh(spark, small_dir, "2024-08-16", work).collect()}
    second = {r.step: r.detail for r in refresh.daily_refresh(spark, small_dir, "2024-08-16", work).collect()}
    assert first["load"] == second["load"]
    other = {r.step: r.detail for r in refresh.daily_refresh(spark, small_dir, "2024-08-17", work).collect()}
    raw = spark.read.parquet(f"{work}/raw/flowcam_raw")
    assert raw.select("load_date").distinct().count() == 2
    assert other["land"] == "run_date=2024-08-17"


def test_a_clean_day_reaches_the_marts(spark, small_dir):
    """The marts hold what was loaded, and only that."""
    work = fresh_dir(spark, "refresh")
    steps = {r.step: r.status for r in refresh.daily_refresh(spark, small_dir, "2024-08-16", work).collect()}
    assert steps["gate"] == "passed" and steps["build_marts"] == "done"
    batch = gate.load_batch(read_table(spark, small_dir, DENSITY_EXPORTS), "2024-08-16")
    want, got = density.fact_density_daily(batch), spark.table(marts.qualified(spark, "fact_density_daily"))
    assert want.count() > 0 and want.exceptAll(got).count() == 0 == got.exceptAll(want).count()


def test_every_source_test_is_reported(spark, small_dir, tmp_path):
    found = {(r.source_name, r.column_name): r for r in gate.screen_sources(spark, small_dir, str(tmp_path)).collect()}
    assert len(found) == 20
    for source in sources.SOURCE_TESTS:
        rejects = spark.read.parquet(str(tmp_path / source))
        failed = {r.c: r["count"] for r in rejects.select(F.explode("failed_columns").alias("c")).groupBy("c").count().collect()}
        assert failed == {column: r.failed_count for (name, column), r in found.items() if name == source and r.failed_count}
    density_rows = read_table(spark, small_dir, DENSITY_READINGS)
    assert found["flowcam_raw_data", "algae_density"].failed_count == density_rows.where("algae_density IS NULL OR isnan(algae_density)").count() > 0
