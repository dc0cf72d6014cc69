import datetime as dt

import pytest

from culturelake.operators import analytics

FACT = "measurement_date date, tpu_id int, reactor_id int, avg_algae_density double, density_category string"


@pytest.fixture()
def fact(spark):
    rows = [(dt.date(2024, 3, d), t, r, v, "Low") for d, t, r, v in [
        (1, 1, 1, 0.5), (1, 1, 2, None), (1, 2, 1, 1.5), (2, 1, 1, 0.5), (2, 2, 1, 2.0), (3, 1, 1, None),
    ]]
    return spark.createDataFrame(rows, FACT)


def keys(df):
    return [(r.measurement_date.day, r.tpu_id, r.reactor_id) for r in df.collect()]


def test_default_order_and_pages(fact):
    assert keys(analytics.browse_readings(fact, limit=2)) == [(1, 1, 1), (1, 1, 2)]
    assert keys(analytics.browse_readings(fact, limit=2, page_no=2)) == [(1, 2, 1), (2, 1, 1)]
    assert keys(analytics.browse_readings(fact, limit=2, page_no=2, offset=5)) == [(3, 1, 1)]
    assert keys(analytics.browse_readings(fact, limit=2, page_no=9)) == []


def test_nulls_last_ascending_first_descending(fact):
    asc = keys(analytics.browse_readings(fact, sort_by="avg_algae_density"))
    assert asc == [(1, 1, 1), (2, 1, 1), (1, 2, 1), (2, 2, 1), (1, 1, 2), (3, 1, 1)]
    desc = keys(analytics.browse_readings(fact, sort_by="avg_algae_density", sort_order="desc"))
    assert desc == [(1, 1, 2), (3, 1, 1), (2, 2, 1), (1, 2, 1), (1, 1, 1), (2, 1, 1)]


def test_filters(fact):
    got = keys(analytics.browse_readings(fact, start_date="2024-03-02", end_date="2024-03-03", tpu_id=1, reactor_id=1))
    assert got == [(2, 1, 1), (3, 1, 1)]


def test_rejects_bad_requests(fact):
    with pytest.raises(ValueError):
        analytics.browse_readings(fact, limit=1001)
    with pytest.raises(ValueError):
        analytics.browse_readings(fact, sort_by="nope")
    with pytest.raises(ValueError):
        analytics.browse_readings(fact, sort_order="up")


def test_page_is_planned_as_top_k(fact):
    plan = analytics.browse_readings(fact, limit=3, page_no=2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_one_parameter_reads_one_sensor_column(spark, small_dir):
    from culturelake.operators import analytics, sensors
    from culturelake.plans import reports

    wide = spark.read.parquet(f"{small_dir}/sensor_wide.parquet")
    name = sensors.sensor_columns(wide)[3]
    page = reports.browse_sensor_readings(spark, small_dir, parameter_name=name)
    scan = page._jdf.queryExecution().executedPlan().toString().split("ReadSchema: ")[1]
    assert name in scan and scan.split(">")[0].count(":") == 2
    assert page.collect() == analytics.browse_sensor_readings(sensors.sensor_readings(wide), parameter_name=name).collect()
    assert reports.browse_sensor_readings(spark, small_dir, parameter_name="none such").count() == 0
