"""Operational KPIs: TPU performance per month and sensor-feed uptime per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culturelake.functions.calendar import hour_start
from culturelake.operators.windows import previous_in_order


def tpu_performance(density_fact: DataFrame, harvest_fact: DataFrame) -> DataFrame:
    """Per TPU and month: measured reactor-days, mean daily density, the share of
    reactor-days in the High band, and the month's harvests and harvested litres.

    A month with harvests but no density (or the reverse) still appears, with
    NULL for what it lacks.
    """
    month = F.trunc("measurement_date", "month")
    density = density_fact.groupBy("tpu_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reactor_days"),
        F.avg("avg_algae_density").alias("mean_density"),
        (F.count_if(F.col("density_category") == "High") / F.count(F.lit(1))).alias("high_share"),
    )
    harvest = harvest_fact.groupBy("tpu_id", F.trunc("harvest_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("harvests"),
        F.sum("volume_harvested_liters").alias("harvested_liters"),
    )
    return density.join(harvest, ["tpu_id", "month"], "full").select(
        "tpu_id", "month", "reactor_days", "mean_density", "high_share", "harvests", "harvested_liters"
    )


def reactor_efficiency(density_fact: DataFrame) -> DataFrame:
    """Per reactor over all measured days: measured days, mean daily density, the
    share of days in the High band and the least-squares density trend per day
    (NULL with fewer than two measured days)."""
    x = F.datediff("measurement_date", F.lit("1970-01-01").cast("date")).cast("double")
    return (
        density_fact.withColumn("_x", x)
        .groupBy("tpu_id", "reactor_id")
        .agg(
            F.count(F.lit(1)).alias("measured_days"),
            F.avg("avg_algae_density").alias("mean_density"),
            (F.count_if(F.col("density_category") == "High") / F.count(F.lit(1))).alias("high_share"),
            F.regr_slope("avg_algae_density", "_x").alias("density_trend_per_day"),
        )
    )


def scan_interval_seconds(wide: DataFrame) -> DataFrame:
    """One row: the most common gap in seconds between consecutive distinct scan times."""
    times = wide.where(F.col("DateTime").isNotNull()).select("DateTime").distinct()
    gaps = previous_in_order(
        times, [], ["DateTime"], "DateTime",
        [("_day", F.col("DateTime").cast("date")), ("_hour", hour_start(F.col("DateTime")))], out="_prev",
    ).select(F.timestamp_diff("SECOND", F.col("_prev"), F.col("DateTime")).alias("gap"))
    counted = gaps.where(F.col("gap").isNotNull()).groupBy("gap").agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.max_by("gap", F.struct("n", F.negative("gap"))).alias("interval_seconds"))


def sensor_uptime(wide: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last scan: distinct scans, the scans
    the regular grid expects (86,400 s over the most common gap), and uptime_pct,
    above 100 on days with extra scans.  Days without any scan appear with 0 scans and 0 %."""
    interval = scan_interval_seconds(wide).scalar()
    scans = wide.where(F.col("DateTime").isNotNull()).groupBy(F.col("DateTime").cast("date").alias("day")).agg(
        F.count_distinct("DateTime").alias("scans")
    )
    span = scans.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    expected = F.lit(86400.0) / interval
    return (
        days.join(scans, "day", "left")
        .select("day", F.coalesce("scans", F.lit(0)).alias("scans"), expected.alias("expected_scans"))
        .withColumn("uptime_pct", F.col("scans") / F.col("expected_scans") * F.lit(100.0))
    )


TPU_PERFORMANCE_SQL = """
WITH f AS ({fact_sql}), h AS ({harvest_sql}),
d AS (
  SELECT tpu_id, CAST(date_trunc('month', measurement_date) AS DATE) AS month, count(*) AS reactor_days,
         avg(avg_algae_density) AS mean_density,
         count(*) FILTER (WHERE density_category = 'High') / count(*) AS high_share
  FROM f GROUP BY ALL
), v AS (
  SELECT tpu_id, CAST(date_trunc('month', harvest_date) AS DATE) AS month, count(*) AS harvests,
         sum(volume_harvested_liters) AS harvested_liters
  FROM h GROUP BY ALL
)
SELECT coalesce(d.tpu_id, v.tpu_id) AS tpu_id, coalesce(d.month, v.month) AS month, reactor_days, mean_density,
       high_share, harvests, harvested_liters
FROM d FULL JOIN v ON d.tpu_id = v.tpu_id AND d.month = v.month
"""

REACTOR_EFFICIENCY_SQL = """
WITH f AS ({fact_sql}),
r AS (
  SELECT tpu_id, reactor_id, count(*) AS measured_days, avg(avg_algae_density) AS mean_density,
         count(*) FILTER (WHERE density_category = 'High') / count(*) AS high_share,
         regr_slope(avg_algae_density, CAST(date_diff('day', DATE '1970-01-01', measurement_date) AS DOUBLE)) AS s
  FROM f GROUP BY tpu_id, reactor_id
)
SELECT tpu_id, reactor_id, measured_days, mean_density, high_share,
       CASE WHEN isnan(s) THEN NULL ELSE s END AS density_trend_per_day
FROM r
"""

SENSOR_UPTIME_SQL = """
WITH t AS (SELECT DISTINCT DateTime FROM sensor_wide WHERE DateTime IS NOT NULL),
g AS (SELECT date_diff('second', lag(DateTime) OVER (ORDER BY DateTime), DateTime) AS gap FROM t),
m AS (SELECT gap FROM g WHERE gap IS NOT NULL GROUP BY gap ORDER BY count(*) DESC, gap ASC LIMIT 1),
s AS (SELECT CAST(DateTime AS DATE) AS day, count(*) AS scans FROM t GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT d.day, coalesce(s.scans, 0) AS scans, 86400.0 / (SELECT gap FROM m) AS expected_scans,
       coalesce(s.scans, 0) / (86400.0 / (SELECT gap FROM m)) * 100.0 AS uptime_pct
FROM d LEFT JOIN s USING (day)
"""
