"""Growth cycles between harvests, and what goes with growth inside them.

A harvest shows as a sharp drop of a reactor's daily density.  Cycles are numbered by a
running count of drops: within each month of a reactor by a window, across months by a
second, much smaller window over the months' totals, so a long series isn't one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culturelake.operators.windows import previous_in_order

REACTOR = ("tpu_id", "reactor_id")
#: Daily densities are means; closer than this they count as equal.
TOLERANCE = 1e-9
#: Relative error that a mean may carry.
ROUNDING = 1e-13


def month_of(date: Column) -> Column:
    """The months since year 0, which rise with the date."""
    return F.year(date) * 12 + F.month(date)


def number_cycles(daily: DataFrame, drop_pct: float = 25, date: str = "measurement_date") -> DataFrame:
    """Add ``cycle_no``: from 1 per reactor, the next number at each daily density more than
    ``drop_pct`` percent below the reactor's previous one, whatever the date gap."""
    previous = previous_in_order(daily, REACTOR, [date], "density", [("_month", month_of(F.col(date)))], "_previous")
    drop = F.col("_previous") * (1 - drop_pct / 100) - F.col("density") >= TOLERANCE
    marked = previous.withColumns({"_starts": F.coalesce(drop, F.lit(False)).cast("int"), "_month": month_of(F.col(date))})
    by_month = Window.partitionBy(*REACTOR, "_month").orderBy(date)
    before = Window.partitionBy(*REACTOR).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = marked.groupBy(*REACTOR, "_month").agg(F.sum("_starts").alias("_in_month"))
    earlier = months.select(*REACTOR, "_month", F.coalesce(F.sum("_in_month").over(before), F.lit(0)).alias("_earlier"))
    numbered = marked.withColumn("_so_far", F.sum("_starts").over(by_month)).join(earlier, [*REACTOR, "_month"])
    number = (1 + F.col("_earlier") + F.col("_so_far")).cast("int")
    return numbered.withColumn("cycle_no", number).select(*daily.columns, "cycle_no")


def growth_cycles(daily: DataFrame, drop_pct: float = 25) -> DataFrame:
    """One row per growth cycle of daily densities (measurement_date, tpu_id, reactor_id, density).

    ``growth_rate`` is the exponential rate a day from the first density to the first day
    within ``TOLERANCE`` of the peak; it and ``doubling_days`` are NULL if that is the first
    day or the first density is 0.
    """
    keys = [*REACTOR, "cycle_no"]
    numbered = number_cycles(daily, drop_pct)
    cycles = numbered.groupBy(*keys).agg(
        F.min("measurement_date").alias("start_date"),
        F.max("measurement_date").alias("end_date"),
        F.count(F.lit(1)).alias("measured_days"),
        F.min_by("density", "measurement_date").alias("start_density"),
        F.max("density").alias("peak_density"),
    )
    peaks = numbered.join(cycles.select(*keys, "peak_density"), keys).where(F.col("density") > F.col("peak_density") - TOLERANCE)
    dated = cycles.join(peaks.groupBy(*keys).agg(F.min("measurement_date").alias("peak_date")), keys)
    days = F.datediff("peak_date", "start_date")
    rate = F.when((days > 0) & (F.col("start_density") > 0), F.log(F.col("peak_density") / F.col("start_density")) / days)
    return dated.withColumn("growth_rate", rate).select(
        *keys, "start_date", "end_date", "measured_days", "start_density", "peak_density", "peak_date", "growth_rate",
        F.try_divide(F.log(F.lit(2.0)), F.col("growth_rate")).alias("doubling_days"),
    )


def next_day_growth(features: DataFrame, drop_pct: float = 25) -> DataFrame:
    """Feature rows whose reactor has a density on the next date in the same cycle, with the relative ``growth`` to it."""
    numbered = number_cycles(features, drop_pct, "feature_date")
    keys = [*REACTOR, "cycle_no", "feature_date"]
    following = numbered.select(*REACTOR, "cycle_no", F.date_sub("feature_date", 1).alias("feature_date"), F.col("density").alias("_next"))
    pairs = numbered.where("density > 0").join(following, keys)
    return pairs.withColumn("growth", F.col("_next") / F.col("density") - 1).drop("_next")


def growth_drivers(features: DataFrame, factors: Sequence[str], drop_pct: float = 25) -> DataFrame:
    """Pearson correlation of each factor with the growth to the next day, one row per factor.

    Both are centred on their means before they are multiplied, so a factor with a large
    offset loses no precision.  The correlation is NULL with fewer than two pairs, or if
    either side never changes.
    """
    wide = next_day_growth(features, drop_pct)
    named = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("value")) for f in factors]))
    pairs = wide.select("growth", named).where("value IS NOT NULL")
    spans = pairs.groupBy("factor").agg(
        F.count(F.lit(1)).alias("pair_count"), *[f(c).alias(f"{name}_{c}") for c in ("value", "growth") for name, f in (("low", F.min), ("high", F.max))]
    )
    # Means of equal readings differ in their last digits; a span as narrow as that is no change.
    largest = F.greatest(F.abs("low_value"), F.abs("high_value"))
    varies = (F.col("high_value") - F.col("low_value") > ROUNDING * largest) & (F.col("high_growth") - F.col("low_growth") > ROUNDING * (1 + F.abs("high_growth")))
    centred = pairs.join(F.broadcast(spans), "factor")  # one row per factor
    result = centred.groupBy("factor").agg(
        F.first("pair_count").alias("pair_count"),
        F.corr(F.when(varies, F.col("value") - F.col("low_value")), F.col("growth") - F.col("low_growth")).alias("correlation"),
    )
    every = features.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in factors])).alias("factor"))
    bounded = F.when(F.col("correlation").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("correlation"))))
    return every.join(result, "factor", "left").select("factor", F.coalesce("pair_count", F.lit(0)).cast("long").alias("pair_count"), bounded.alias("correlation"))


# Reference SQL; fill {daily_sql} with that of the daily densities and {drop_pct}.
_NUMBERED_SQL = """
p AS (SELECT *, lag(density) OVER (PARTITION BY tpu_id, reactor_id ORDER BY measurement_date) AS prev FROM d),
n AS (
  SELECT *, CAST(1 + sum(CASE WHEN prev * (1 - {drop_pct} / 100.0) - density >= 1e-9 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY tpu_id, reactor_id ORDER BY measurement_date) AS INTEGER) AS cycle_no
  FROM p
)
"""
GROWTH_CYCLES_SQL = "WITH d AS ({daily_sql}), " + _NUMBERED_SQL + """
, m AS (SELECT *, max(density) OVER (PARTITION BY tpu_id, reactor_id, cycle_no) AS peak FROM n),
c AS (
  SELECT tpu_id, reactor_id, cycle_no, min(measurement_date) AS start_date, max(measurement_date) AS end_date,
         count(*) AS measured_days, arg_min(density, measurement_date) AS start_density, max(density) AS peak_density,
         min(measurement_date) FILTER (WHERE density > peak - 1e-9) AS peak_date
  FROM m GROUP BY ALL
), r AS (
  SELECT *, CASE WHEN peak_date > start_date AND start_density > 0
                 THEN ln(peak_density / start_density) / (peak_date - start_date) END AS growth_rate
  FROM c
)
SELECT *, ln(2) / growth_rate AS doubling_days FROM r
"""
# Fill {features_sql} with the SQL of the feature table.
GROWTH_DRIVERS_SQL = "WITH f AS ({features_sql}), d AS (SELECT *, feature_date AS measurement_date FROM f), " + _NUMBERED_SQL + """
, pairs AS (
  SELECT a.*, b.density / a.density - 1 AS growth
  FROM n a JOIN n b ON b.tpu_id = a.tpu_id AND b.reactor_id = a.reactor_id AND b.cycle_no = a.cycle_no
                   AND b.measurement_date = a.measurement_date + 1
  WHERE a.density > 0
), names AS (
  SELECT unnest(['temp', 'ph', 'level', 'pump', 'dissolved_oxygen', 'air_temperature', 'air_humidity', 'solar_radiation',
                 'growth_rate', 'biomass_density']) AS factor
), long AS (
  SELECT growth, factor, v FROM pairs
  UNPIVOT (v FOR factor IN (temp, ph, level, pump, dissolved_oxygen, air_temperature, air_humidity, solar_radiation,
                            growth_rate, biomass_density))
)
SELECT factor, count(v) AS pair_count, CASE WHEN count(v) > 1 AND max(v) > min(v) AND max(growth) > min(growth) THEN corr(v, growth) END AS correlation
FROM names LEFT JOIN long USING (factor) GROUP BY factor
"""
