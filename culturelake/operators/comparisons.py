"""Each TPU's density and harvest in one period against the period before and the other TPUs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_pct(now: str, before: str) -> Column:
    """Percent change; NULL if either is NULL or the earlier value is 0."""
    return F.try_divide(F.col(now) - F.col(before), F.col(before)) * 100


def compare_periods(daily: DataFrame, harvests: DataFrame, as_of: Column, n: int = 30) -> DataFrame:
    """One row per TPU with a daily density or a harvest in the ``n`` days up to ``as_of`` or the ``n`` days before.

    ``daily`` has one density per reactor and day, ``harvests`` the harvest fact.  Both periods
    come from one aggregate per feed.  TPUs with equal densities share a rank.
    """
    middle, start = F.date_sub(as_of, n), F.date_sub(as_of, 2 * n)

    def both(rows: DataFrame, date: str, value: str, f, name: str) -> DataFrame:
        day = F.col(date)
        return rows.where((day > start) & (day <= as_of)).groupBy("tpu_id").agg(
            f(F.when(day > middle, F.col(value))).alias(name), f(F.when(day <= middle, F.col(value))).alias(f"previous_{name}")
        )

    density = both(daily, "measurement_date", "density", F.avg, "density")
    harvested = both(harvests, "harvest_date", "volume_harvested_liters", F.sum, "harvested_liters")
    order = Window.orderBy(F.col("density").desc_nulls_last())  # over one row per TPU
    return density.join(harvested, "tpu_id", "full").select(
        "tpu_id",
        "density",
        "previous_density",
        change_pct("density", "previous_density").alias("density_change_pct"),
        F.when(F.col("density").isNotNull(), F.rank().over(order)).alias("density_rank"),
        "harvested_liters",
        "previous_harvested_liters",
        change_pct("harvested_liters", "previous_harvested_liters").alias("harvest_change_pct"),
    )


# Reference SQL; fill {daily_sql} and {harvest_sql} with that of the daily densities and the harvest fact, and {n}.
COMPARE_PERIODS_SQL = """
WITH d AS ({daily_sql}), h AS ({harvest_sql}), e AS (SELECT max(measurement_date) AS e FROM d),
a AS (
  SELECT tpu_id, avg(density) FILTER (WHERE measurement_date > e - {n}) AS density,
         avg(density) FILTER (WHERE measurement_date <= e - {n}) AS previous_density
  FROM d, e WHERE measurement_date > e - 2 * {n} AND measurement_date <= e GROUP BY tpu_id
), b AS (
  SELECT tpu_id, sum(volume_harvested_liters) FILTER (WHERE harvest_date > e - {n}) AS harvested_liters,
         sum(volume_harvested_liters) FILTER (WHERE harvest_date <= e - {n}) AS previous_harvested_liters
  FROM h, e WHERE harvest_date > e - 2 * {n} AND harvest_date <= e GROUP BY tpu_id
), j AS (SELECT * FROM a FULL JOIN b USING (tpu_id))
SELECT tpu_id, density, previous_density, (density - previous_density) / nullif(previous_density, 0) * 100 AS density_change_pct,
       CASE WHEN density IS NOT NULL THEN 1 + (SELECT count(*) FROM j o WHERE o.density > j.density) END AS density_rank,
       harvested_liters, previous_harvested_liters,
       (harvested_liters - previous_harvested_liters) / nullif(previous_harvested_liters, 0) * 100 AS harvest_change_pct
FROM j
"""
