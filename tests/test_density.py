import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from culturelake.operators import density
from culturelake.operators.windows import previous_in_order
from culturelake.plans.density_files import process_readings
from culturelake.quality import checks

D = dt.date
RAW = "reading_id bigint, source_file string, measured_at timestamp_ntz, date date, tpu int, reactor int, algae_density double, ingested_at timestamp"


def raw(spark, rows):
    """Readings from (date, tpu, reactor, density) tuples; ids and times follow row order."""
    full = [
        (i, "landing/density/test.csv", dt.datetime(2024, 1, 1, 8, 0) + dt.timedelta(minutes=i), d, t, r, x,
         dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc))
        for i, (d, t, r, x) in enumerate(rows)
    ]
    return spark.createDataFrame(full, RAW)


def test_validate_valid_rows(spark):
    report = checks.validate_density(raw(spark, [(D(2024, 1, 1), 1, 1, 1.2), (D(2024, 1, 2), 2, 2, 1.5)])).first()
    assert report.is_valid and report.errors == [] and report.warnings == []
    assert (report.row_count, report.column_count) == (2, 8)


def test_validate_missing_columns_is_an_error(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), 1)], "date date, tpu int")
    report = checks.validate_density(df).first()
    assert not report.is_valid
    assert report.errors == ["Missing required columns: ['reactor', 'algae_density']"]
    assert report.warnings == []


def test_validate_bad_values_only_warn(spark):
    df = raw(spark, [(D(2024, 1, 1), 1, 1, 1.2), (None, 15, 25, 5.0), (D(2024, 1, 1), None, 3, float("nan"))])
    report = checks.validate_density(df).first()
    assert report.is_valid
    assert report.warnings == [
        "1 invalid dates found",
        "1 invalid TPU values found",
        "1 TPU values out of range",
        "1 reactor values out of range",
        "1 invalid density values found",
        "1 density values out of range",
    ]


def test_clean_keeps_valid_rows_and_inclusive_bounds(spark):
    rows = [(D(2024, 1, 1), 1, 1, 1.2), (None, 2, 2, 5.0), (D(2024, 1, 3), 3, 3, 1.5), (D(2024, 1, 4), 10, 20, 0.0),
            (D(2024, 1, 5), 1, 1, 3.0), (D(2024, 1, 6), 1, 1, 3.01), (D(2024, 1, 7), 1, 1, float("nan")),
            (D(2024, 1, 8), 0, 1, 1.0), (D(2024, 1, 9), 1, 21, 1.0)]
    kept = density.clean_density(raw(spark, rows)).select("date").orderBy("date").collect()
    assert [r.date for r in kept] == [D(2024, 1, 1), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5)]


def test_clean_parses_text_columns(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "1", "1", "0"), ("2024-01-01", "1.5", "1", "1.0"), ("bad", "1", "1", "1"), ("2024-01-01", "1", "1", "1d")],
        "date string, tpu string, reactor string, algae_density string",
    )
    assert density.clean_density(df).count() == 1


def test_enrich_changes_and_calendar(spark):
    rows = [(D(2024, 1, 1), 1, 1, 1.0), (D(2024, 1, 2), 1, 1, 0.0), (D(2024, 1, 5), 1, 1, 0.5), (D(2024, 1, 2), 2, 2, 1.5)]
    out = {(r.tpu, r.date): r for r in density.enrich_density(density.clean_density(raw(spark, rows))).collect()}
    first, second, third = out[(1, D(2024, 1, 1))], out[(1, D(2024, 1, 2))], out[(1, D(2024, 1, 5))]
    assert (first.density_change, first.density_change_pct) == (None, None)
    assert (second.density_change, second.density_change_pct) == (-1.0, -100.0)
    assert (third.density_change, third.density_change_pct) == (0.5, None)
    assert (first.day_of_week, first.week_of_year, first.density_category) == (0, 1, "Low")
    other = out[(2, D(2024, 1, 2))]
    assert other.density_change is None and other.density_category == "Medium"


def test_process_readings_stops_on_missing_columns(spark):
    with pytest.raises(ValueError, match="Missing required columns"):
        process_readings(spark.createDataFrame([(D(2024, 1, 1), 1)], "date date, tpu int"))


def test_daily_stats(spark):
    rows = [(D(2024, 1, 1), 1, 1, 1.2), (D(2024, 1, 1), 1, 1, 1.4), (D(2024, 1, 2), 1, 1, 1.6),
            (D(2024, 1, 3), 1, 1, None), (None, 1, 1, 9.0)]
    got = {r.date: r for r in density.density_daily_stats(raw(spark, rows)).collect()}
    a, b, c = got[D(2024, 1, 1)], got[D(2024, 1, 2)], got[D(2024, 1, 3)]
    assert (a.avg_density, a.min_density, a.max_density, a.std_density, a.measurement_count) == (1.3, 1.2, 1.4, 0.1414, 2)
    assert (b.avg_density, b.std_density, b.measurement_count) == (1.6, None, 1)
    assert (c.avg_density, c.measurement_count) == (None, 0)
    assert len(got) == 3


def test_fact_keeps_highest_reading_and_tpu_mean_weights_reactors_once(spark):
    rows = [(D(2024, 1, 1), 1, 1, 1.2), (D(2024, 1, 1), 1, 1, 1.4), (D(2024, 1, 1), 1, 1, float("nan")),
            (D(2024, 1, 1), 1, 2, 0.6), (D(2024, 1, 1), 1, 3, None), (D(2024, 1, 1), 99, 40, 7.0)]
    fact = density.fact_density_daily(raw(spark, rows))
    got = {(r.tpu_id, r.reactor_id): (r.avg_algae_density, r.density_category) for r in fact.collect()}
    assert got == {(1, 1): (1.4, "Medium"), (1, 2): (0.6, "Low"), (1, 3): (None, "Low"), (99, 40): (7.0, "High")}
    tpu = {r.tpu_id: r.avg_density_tpu for r in density.tpu_daily_density(fact).collect()}
    assert tpu[1] == pytest.approx(1.0) and tpu[99] == 7.0


def test_dedupe_rows_keeps_first_in_order(spark):
    df = spark.createDataFrame([(1, 1.2), (1, 1.4), (2, 0.5)], "k int, v double")
    kept = density.dedupe_rows(df, ["k"], [F.col("v").desc_nulls_last()])
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 1.4), (2, 0.5)]


def test_previous_in_order_equals_plain_lag_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        hot = rng.random() < 0.5  # half of all rows on one key
        key = 0 if hot else rng.randrange(1, 6)
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        rows.append((key, ts, i, rng.random()))
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int, v double")
    fast = previous_in_order(
        df, ["k"], ["t", "id"], "v", [("_day", F.col("t").cast("date")), ("_h", F.hour("t"))], out="p"
    )
    plain = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(fast.select("id", "p").collect()) == sorted(plain.select("id", "p").collect())


def test_daily_agg_after_dedupe_counts_one_record(spark):
    staged = density.stage_density(raw(spark, [(D(2024, 1, 1), 1, 1, 1.2), (D(2024, 1, 1), 1, 1, 1.4)]), keep=["reading_id"])
    kept = density.dedupe_rows(staged, list(density.DAILY_KEYS), [F.col("algae_density").desc_nulls_last(), F.col("reading_id")])
    row = density.density_daily_agg(kept).first()
    assert (row.avg_algae_density, row.min_algae_density, row.max_algae_density, row.records_cnt) == (1.4, 1.4, 1.4, 1)
    assert density.density_daily_agg(staged).first().records_cnt == 2


def test_filters_do_not_parse_text_again(spark):
    text = spark.createDataFrame([("2024-05-01", " 3 ", "4.0", "0.5"), ("2024-05-01", "3.5", "4", "0.5")], "date string, tpu string, reactor string, algae_density string")
    clean = density.clean_density(text)
    assert [(str(r.date), r.tpu, r.reactor, r.algae_density) for r in clean.collect()] == [("2024-05-01", 3, 4, 0.5)]
    filters = [line for line in clean._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)
