"""Physical plans: pushed filters, partial aggregation and no Python on the hot path."""

import pytest

from culturelake.plans import density_files, reports, warehouse


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_fact_combines_before_the_shuffle(spark, small_dir):
    plan = physical(warehouse.fact_density_daily(spark, small_dir))
    assert "partial_max" in plan
    assert "PushedFilters: [IsNotNull(date), IsNotNull(tpu), IsNotNull(reactor)]" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical(warehouse.tpu_daily_density(spark, small_dir))
    assert "ReadSchema: struct<date:date,tpu:int,reactor:int,algae_density:double>" in plan


def test_look_back_windows_do_not_use_a_key_alone(spark, small_dir):
    plan = physical(density_files.process_density_files(spark, small_dir))
    assert "hashpartitioning(tpu#" in plan and "_hour" in plan


@pytest.mark.parametrize(
    "job",
    [warehouse.fact_sensor_daily, warehouse.fact_harvest, warehouse.fact_growth, reports.sensor_alerts,
     reports.completeness_report, density_files.process_density_files],
)
def test_no_python_udfs(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
