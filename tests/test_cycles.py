"""Growth cycles, their drivers, particle sizes and period comparisons against plain Python; all values are made up."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from culturelake.operators import comparisons, cycles, particle_sizes

DAY = dt.date(2023, 12, 20)


def series(seed=3):
    """Daily densities of two reactors over several months, with gaps, harvests and equal peaks."""
    chance, rows = random.Random(seed), []
    for reactor in (1, 2):
        value = 0.4
        for offset in range(150):
            if chance.random() < 0.15:
                continue
            value = 0.3 if value > 2 or chance.random() < 0.05 else value * chance.choice([1.0, 1.1, 1.2])
            rows.append((DAY + dt.timedelta(offset), 1, reactor, 0.0 if offset == 40 else value))
    return rows


def plain_cycles(rows):
    for reactor in (1, 2):
        found, previous = [], None
        for date, _, _, value in sorted(r for r in rows if r[2] == reactor):
            if previous is None or previous * 0.75 - value >= 1e-9:
                found.append([])
            found[-1].append((date, value))
            previous = value
        for number, days in enumerate(found, 1):
            peak = max(v for _, v in days)
            when = next(d for d, v in days if v > peak - 1e-9)
            length, first = (when - days[0][0]).days, days[0][1]
            rate = math.log(peak / first) / length if length and first else None
            yield 1, reactor, number, days[0][0], days[-1][0], len(days), first, peak, when, rate, math.log(2) / rate if rate else None


def test_cycles_equal_a_plain_loop(spark):
    rows = series()
    daily = spark.createDataFrame(rows, "measurement_date date, tpu_id int, reactor_id int, density double")
    got = sorted(map(tuple, cycles.growth_cycles(daily).collect()))
    want = sorted(plain_cycles(rows))
    assert len(got) == len(want) > 10
    assert [tuple(r[:9]) for r in got] == [r[:9] for r in want]
    assert all(a[i] == pytest.approx(b[i]) for a, b in zip(got, want) for i in (9, 10))


def test_offsets_do_not_change_correlations(spark):
    chance = random.Random(1)
    rows = [(*r, chance.random() if chance.random() < 0.8 else None) for r in series()]
    features = spark.createDataFrame(rows, "feature_date date, tpu_id int, reactor_id int, density double, x double").withColumns(
        {"shifted": F.col("x") + 1_000_000, "scaled": F.col("x") * 1e-9, "same": F.lit(7.1), "absent": F.lit(None).cast("double")}
    )
    got = {r.factor: r for r in cycles.growth_drivers(features, ["x", "shifted", "scaled", "same", "absent"]).collect()}
    of_cycle = {}
    for _, reactor, number, start, end, *_ in plain_cycles(rows_without_factor := [r[:4] for r in rows]):
        of_cycle |= {(reactor, start + dt.timedelta(i)): number for i in range((end - start).days + 1)}
    value = {(r[2], r[0]): r[3] for r in rows_without_factor}
    pairs = [
        (r[4], value[after] / r[3] - 1)
        for r in rows
        if r[4] is not None and r[3] and (after := (r[2], r[0] + dt.timedelta(1))) in value and of_cycle[after] == of_cycle[r[2], r[0]]
    ]
    assert got["x"].pair_count == len(pairs) and got["x"].correlation == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1])
    assert got["shifted"].correlation == pytest.approx(got["x"].correlation, abs=1e-7)
    assert got["scaled"].correlation == pytest.approx(got["x"].correlation)
    assert got["same"].correlation is None and (got["absent"].pair_count, got["absent"].correlation) == (0, None)


def test_percentiles_equal_numpy_with_one_large_group(spark):
    chance = np.random.default_rng(5)
    groups = {"pt": np.round(chance.lognormal(3, 1, 20_000), 2), "TS": np.array([5.0]), "TW": np.array([1e-3, 2e6]), "nano": np.repeat([2.0, 3.0], [700, 300])}
    rows = [(kind, "2024-05-01T10:00", float(area)) for kind, areas in groups.items() for area in areas]
    rows += [("pt", "2024-05-01T10:00", 0.0), ("pt", "2024-02-31T10:00", 4.0), ("pt", "soon", 4.0)]
    frame = spark.createDataFrame(rows, "algae_type string, timestamp string, area double").withColumns({"tpu_id": F.lit("1"), "reactor_id": F.lit("unknown")})
    got = {r.algae_type: r for r in particle_sizes.size_distribution(particle_sizes.count_areas(frame)).collect()}
    assert got.keys() == groups.keys()
    for kind, areas in groups.items():
        areas = areas[areas > 0]
        assert got[kind].particle_count == len(areas)
        assert [got[kind].p10_area, got[kind].median_area, got[kind].p90_area] == pytest.approx(list(np.percentile(areas, [10, 50, 90])), rel=1e-12)
        assert got[kind].mean_diameter == pytest.approx((2 * np.sqrt(areas / np.pi)).mean())


def test_periods_with_absent_tpus(spark):
    day = lambda n: dt.date(2024, 5, n)
    daily = [(day(10), 1, 1, 1.0), (day(9), 1, 2, 2.0), (day(5), 1, 1, 1.0), (day(10), 2, 1, 1.5), (day(9), 3, 1, 0.5), (day(6), 3, 1, 0.0), (day(4), 3, 1, 9.0), (day(1), 6, 1, 1.0)]
    harvests = [(day(10), 4, 5.0), (day(10), 4, 5.0), (day(4), 4, 4.0), (day(8), 5, None), (day(11), 7, 1.0)]
    got = comparisons.compare_periods(
        spark.createDataFrame(daily, "measurement_date date, tpu_id int, reactor_id int, density double"),
        spark.createDataFrame(harvests, "harvest_date date, tpu_id int, volume_harvested_liters double"),
        F.lit(day(10)), n=3,
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, 1.5, 1.0, 50.0, 1, None, None, None),
        (2, 1.5, None, None, 1, None, None, None),
        (3, 0.5, 0.0, None, 3, None, None, None),
        (4, None, None, None, None, 10.0, None, None),
        (5, None, None, None, None, None, None, None),
    ]
