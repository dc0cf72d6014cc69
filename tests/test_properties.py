"""Properties over generated readings, odd values included."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from culturelake.operators import density

RAW = "reading_id bigint, source_file string, measured_at timestamp_ntz, date date, tpu int, reactor int, algae_density double, ingested_at timestamp"

readings = st.lists(
    st.tuples(
        st.one_of(st.none(), st.dates(dt.date(2024, 3, 1), dt.date(2024, 3, 4))),
        st.one_of(st.none(), st.sampled_from([0, 1, 2, 11, 99])),
        st.one_of(st.none(), st.sampled_from([1, 7, 21])),
        st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-0.5, 0.0, 0.5, 1.5, 3.0, 3.5]),
                  st.floats(0, 3, allow_nan=False)),
    ),
    min_size=0,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    full = [
        (i, "f.csv", dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i), d, t, r, x, dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc))
        for i, (d, t, r, x) in enumerate(rows)
    ]
    return spark.createDataFrame(full, RAW)


def rows_of(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=str)


@SETTINGS
@given(readings)
def test_cleaning_is_idempotent(spark, rows):
    clean = density.clean_density(frame(spark, rows))
    assert rows_of(density.clean_density(clean)) == rows_of(clean)


@SETTINGS
@given(readings)
def test_facts_ignore_input_partitioning(spark, rows):
    df = frame(spark, rows)
    assert rows_of(density.fact_density_daily(df)) == rows_of(density.fact_density_daily(df.repartition(7)))
    stats = density.density_daily_stats(df.repartition(5, "tpu"))
    assert rows_of(stats) == rows_of(density.density_daily_stats(df.coalesce(1)))


@SETTINGS
@given(readings)
def test_flagship_equals_brute_force(spark, rows):
    best = {}
    for d, t, r, x in rows:
        if d is None or t is None or r is None:
            continue
        x = None if x is None or math.isnan(x) else x
        key = (d, t, r)
        if key not in best or (x is not None and (best[key] is None or x > best[key])):
            best[key] = x
    per_tpu = defaultdict(list)
    for (d, t, _), x in best.items():
        per_tpu[(d, t)].append(x)
    expected = {k: (sum(v for v in xs if v is not None) / len([v for v in xs if v is not None])
                    if any(v is not None for v in xs) else None) for k, xs in per_tpu.items()}
    got = {(r.measurement_date, r.tpu_id): r.avg_density_tpu
           for r in density.tpu_daily_density(density.fact_density_daily(frame(spark, rows))).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (got[k] is None and v is None) or math.isclose(got[k], v, rel_tol=1e-12, abs_tol=1e-12)


@SETTINGS
@given(readings)
def test_dedupe_is_idempotent(spark, rows):
    from pyspark.sql import functions as F

    staged = density.stage_density(frame(spark, rows), keep=["reading_id"])
    order = [F.col("algae_density").desc_nulls_last(), F.col("reading_id")]
    once = density.dedupe_rows(staged, list(density.DAILY_KEYS), order)
    assert rows_of(density.dedupe_rows(once, list(density.DAILY_KEYS), order)) == rows_of(once)
