"""Density readings: staging, daily facts, statistics, cleaning and enrichment.

Readings arrive with repeated deliveries, NaN and NULL densities and ids outside
the valid ranges.  The warehouse path (:func:`stage_density`,
:func:`fact_density_daily`, :func:`tpu_daily_density`) keeps out-of-range values
and deduplicates per reactor and day; the library path (:func:`clean_density`,
:func:`enrich_density`) filters to valid ranges and derives calendar parts,
a five-band category and the change from the reactor's previous reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culturelake.functions.bands import density_band3, density_band5
from culturelake.functions.calendar import calendar_parts, hour_start
from culturelake.functions.values import null_nan, text_to_date, text_to_double, with_computed
from culturelake.operators.windows import previous_in_order

REQUIRED_COLUMNS = ("date", "tpu", "reactor", "algae_density")
# Valid ranges, inclusive.
TPU_RANGE = (1, 10)
REACTOR_RANGE = (1, 20)
DENSITY_RANGE = (0.0, 3.0)
DAILY_KEYS = ("measurement_date", "tpu_id", "reactor_id")


def stage_density(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and type readings; drop rows without a date, TPU or reactor.

    NaN densities become NULL.  NULL and out-of-range densities stay.  ``keep``
    carries further columns through unchanged.
    """
    return raw.where(
        F.col("date").isNotNull() & F.col("tpu").isNotNull() & F.col("reactor").isNotNull()
    ).select(
        F.col("date").cast("date").alias("measurement_date"),
        F.col("tpu").cast("int").alias("tpu_id"),
        F.col("reactor").cast("int").alias("reactor_id"),
        null_nan(F.col("algae_density").cast("double")).alias("algae_density"),
        *keep,
    )


def dedupe_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order`` (a general top-1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def reactor_daily_density(staged: DataFrame) -> DataFrame:
    """One density per reactor and day: the day's highest reading, NULLs last.

    Keeping the highest reading per key and reading off its density is the
    maximum of the key's densities, so it runs as a partial aggregate: each
    task combines its rows before the shuffle, and a hot reactor never
    concentrates raw rows in one task.
    """
    return staged.groupBy(*DAILY_KEYS).agg(F.max("algae_density").alias("avg_algae_density"))


def density_daily_agg(records: DataFrame) -> DataFrame:
    """Per (measurement_date, tpu_id, reactor_id) of staged or deduplicated rows:
    mean, minimum and maximum density and records_cnt, the number of rows."""
    return records.groupBy(*DAILY_KEYS).agg(
        F.avg("algae_density").alias("avg_algae_density"),
        F.min("algae_density").alias("min_algae_density"),
        F.max("algae_density").alias("max_algae_density"),
        F.count(F.lit(1)).alias("records_cnt"),
    )


def fact_density_daily(raw: DataFrame) -> DataFrame:
    """Daily density fact: per (measurement_date, tpu_id, reactor_id), the kept
    reading's density and its three-band category."""
    daily = reactor_daily_density(stage_density(raw))
    return daily.withColumn("density_category", density_band3(F.col("avg_algae_density")))


def tpu_daily_density(fact: DataFrame) -> DataFrame:
    """Per (measurement_date, tpu_id), the unweighted mean of reactor-day densities."""
    return fact.groupBy("measurement_date", "tpu_id").agg(
        F.avg("avg_algae_density").alias("avg_density_tpu")
    )


def density_daily_stats(raw: DataFrame, digits: int | None = 4) -> DataFrame:
    """Per (date, tpu, reactor): mean, min, max, sample standard deviation and count
    of the non-null densities, over every reading (repeats included).

    ``digits`` rounds half to even; ``None`` keeps full precision.
    """
    d = null_nan(F.col("algae_density").cast("double"))
    stats = (
        raw.where(F.col("date").isNotNull() & F.col("tpu").isNotNull() & F.col("reactor").isNotNull())
        .withColumn("_d", d)
        .groupBy("date", "tpu", "reactor")
        .agg(
            F.avg("_d").alias("avg_density"),
            F.min("_d").alias("min_density"),
            F.max("_d").alias("max_density"),
            F.stddev_samp("_d").alias("std_density"),
            F.count("_d").alias("measurement_count"),
        )
    )
    if digits is None:
        return stats
    return stats.withColumns(
        {c: F.bround(c, digits) for c in ("avg_density", "min_density", "max_density", "std_density")}
    )


def coerce_density_columns(df: DataFrame) -> DataFrame:
    """Type the four required columns leniently; unreadable values become NULL.

    Text columns (as read from CSV) are parsed; typed columns are kept.  A
    fractional TPU or reactor id is treated as unreadable.
    """
    types = dict(df.dtypes)
    out = {}
    if types.get("date") == "string":
        out["date"] = text_to_date(F.col("date"))
    for name in ("tpu", "reactor"):
        if types.get(name) == "string":
            out[name] = text_to_double(F.col(name))
    if types.get("algae_density") == "string":
        out["algae_density"] = text_to_double(F.col("algae_density"))
    typed = with_computed(df, out) if out else df
    whole = {name: F.when(F.col(name) == F.floor(name), F.col(name).try_cast("int")) for name in ("tpu", "reactor") if name in out}
    density = {"algae_density": null_nan(F.col("algae_density").cast("double"))} if "algae_density" in types else {}
    return typed.withColumns({**whole, **density})


def clean_density(df: DataFrame) -> DataFrame:
    """Keep readings whose date, TPU, reactor and density are present and in range.

    Bounds are inclusive; repeated rows stay.
    """
    typed = coerce_density_columns(df)
    return typed.where(
        F.col("date").isNotNull()
        & F.col("tpu").between(*TPU_RANGE)
        & F.col("reactor").between(*REACTOR_RANGE)
        & F.col("algae_density").between(*DENSITY_RANGE)
    )


def enrich_density(clean: DataFrame) -> DataFrame:
    """Calendar parts, the five-band category and the change from the reactor's
    previous reading (by date, measured_at, reading_id, density; any date gap).

    The look-back is split per reactor, day and hour so a hot reactor is spread
    over many tasks (see :func:`previous_in_order`).
    """
    order = ["date", "measured_at", "reading_id", "algae_density"]
    with_prev = previous_in_order(
        clean,
        partition_by=["tpu", "reactor"],
        order_by=order,
        value="algae_density",
        bucket_by=[("_day", F.col("date")), ("_hour", hour_start(F.col("measured_at")))],
        out="_prev",
    )
    d, prev = F.col("algae_density"), F.col("_prev")
    return with_prev.select(
        "reading_id",
        "date",
        "tpu",
        "reactor",
        "algae_density",
        *[c.alias(n) for n, c in calendar_parts(F.col("date")).items()],
        density_band5(d).alias("density_category"),
        (d - prev).alias("density_change"),
        ((F.try_divide(d, prev) - F.lit(1.0)) * F.lit(100.0)).alias("density_change_pct"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).
FACT_DENSITY_DAILY_SQL = """
WITH staged AS (
  SELECT date AS measurement_date, tpu AS tpu_id, reactor AS reactor_id,
         CASE WHEN isnan(algae_density) THEN NULL ELSE algae_density END AS d
  FROM density_readings
  WHERE date IS NOT NULL AND tpu IS NOT NULL AND reactor IS NOT NULL
), daily AS (
  SELECT measurement_date, tpu_id, reactor_id, max(d) AS avg_algae_density
  FROM staged GROUP BY measurement_date, tpu_id, reactor_id
)
SELECT measurement_date, tpu_id, reactor_id, avg_algae_density,
       CASE WHEN avg_algae_density >= 1.5 THEN 'High'
            WHEN avg_algae_density >= 0.8 THEN 'Medium' ELSE 'Low' END AS density_category
FROM daily
"""

TPU_DAILY_DENSITY_SQL = f"""
WITH fact AS ({FACT_DENSITY_DAILY_SQL})
SELECT measurement_date, tpu_id, avg(avg_algae_density) AS avg_density_tpu
FROM fact GROUP BY measurement_date, tpu_id
"""

DENSITY_DAILY_STATS_SQL = """
WITH r AS (
  SELECT date, tpu, reactor,
         CASE WHEN isnan(algae_density) THEN NULL ELSE algae_density END AS d
  FROM density_readings
  WHERE date IS NOT NULL AND tpu IS NOT NULL AND reactor IS NOT NULL
)
SELECT date, tpu, reactor,
       round_even(avg(d), 4) AS avg_density, round_even(min(d), 4) AS min_density,
       round_even(max(d), 4) AS max_density, round_even(stddev_samp(d), 4) AS std_density,
       count(d) AS measurement_count
FROM r GROUP BY date, tpu, reactor
"""

PROCESSED_DENSITY_SQL = """
WITH c AS (
  SELECT reading_id, date, tpu, reactor, algae_density, measured_at
  FROM density_readings
  WHERE date IS NOT NULL AND tpu BETWEEN 1 AND 10 AND reactor BETWEEN 1 AND 20
    AND NOT isnan(algae_density) AND algae_density BETWEEN 0 AND 3
), p AS (
  SELECT *, lag(algae_density) OVER (PARTITION BY tpu, reactor
             ORDER BY date, measured_at, reading_id, algae_density) AS prev
  FROM c
)
SELECT reading_id, date, tpu, reactor, algae_density,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(week(date) AS INTEGER) AS week_of_year,
       CASE WHEN algae_density >= 0 AND algae_density <= 0.5 THEN 'Very Low'
            WHEN algae_density > 0.5 AND algae_density <= 1 THEN 'Low'
            WHEN algae_density > 1 AND algae_density <= 1.5 THEN 'Medium'
            WHEN algae_density > 1.5 AND algae_density <= 2 THEN 'High'
            WHEN algae_density > 2 AND algae_density <= 3 THEN 'Very High' END AS density_category,
       algae_density - prev AS density_change,
       (algae_density / nullif(prev, 0) - 1) * 100 AS density_change_pct
FROM p
"""
