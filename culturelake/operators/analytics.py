"""Analytics over the daily facts: trends, growth, weather impact, harvest grades
and paged serving of readings.

Every look-back takes an explicit ``as_of`` so results do not depend on the
wall clock; windows have a lower bound only, as the reports define them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culturelake.functions.bands import harvest_grade
from culturelake.functions.values import null_nan

MAX_PAGE_SIZE = 1000


def since_days(as_of: Column, days: int) -> Column:
    """Midnight of ``days`` days before the calendar day of ``as_of``, as a date."""
    return F.date_sub(as_of.cast("date"), days)


def density_trend(raw: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Facility-wide mean density and reading count per day, before deduplication."""
    since = since_days(as_of, days).cast("timestamp_ntz")
    rows = raw.where(
        F.col("date").isNotNull()
        & F.col("tpu").isNotNull()
        & F.col("reactor").isNotNull()
        & (F.col("measured_at") >= since)
    )
    return rows.groupBy(F.col("measured_at").cast("date").alias("measurement_date")).agg(
        F.avg(null_nan(F.col("algae_density"))).alias("avg_density"),
        F.count(F.lit(1)).alias("measurement_count"),
    )


def growth_rate(fact: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Day-over-day change of each reactor's daily density within the window.

    The previous value is the reactor's previous row in date order, whatever
    the gap; each reactor's series (one row per day) is windowed on its own.
    """
    rows = fact.where(F.col("measurement_date") >= since_days(as_of, days))
    w = Window.partitionBy("tpu_id", "reactor_id").orderBy("measurement_date")
    with_prev = rows.select(
        "measurement_date", "tpu_id", "reactor_id",
        F.col("avg_algae_density").alias("cell_density"), F.lag("avg_algae_density").over(w).alias("prev_density"),
    )
    return with_prev.withColumn(
        "growth_rate_pct",
        F.try_divide(F.col("cell_density") - F.col("prev_density"), F.col("prev_density")) * F.lit(100.0),
    )


def weather_impact(weather_fact: DataFrame, density_fact: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Recent daily weather left-joined on the date to every reactor-day density."""
    weather = weather_fact.where(F.col("weather_date") >= since_days(as_of, days)).select(
        F.col("weather_date").alias("measurement_date"),
        F.col("temperature_celsius").alias("avg_temperature"),
        F.col("humidity_percentage").alias("avg_humidity"),
    )
    dens = density_fact.select("measurement_date", F.col("avg_algae_density").alias("avg_density"))
    return weather.join(dens, on="measurement_date", how="left").select(
        "measurement_date", "avg_temperature", "avg_humidity", "avg_density"
    )


def harvest_quality(scores: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Harvest rows of the window graded by quality score, newest first."""
    rows = scores.where(F.col("harvest_date") >= since_days(as_of, days))
    return rows.select(
        "harvest_date", "total_biomass", "quality_score", harvest_grade(F.col("quality_score")).alias("quality_grade")
    ).orderBy(F.col("harvest_date").desc())


def daily_production_volume(harvest_fact: DataFrame) -> DataFrame:
    """Total harvested volume, harvest count and TPU count per harvest day."""
    return harvest_fact.groupBy("harvest_date").agg(
        F.sum("volume_harvested_liters").alias("total_volume_liters"),
        F.count(F.lit(1)).alias("harvest_count"),
        F.countDistinct("tpu_id").alias("tpu_count"),
    )


def page(
    df: DataFrame,
    sort_by: str,
    sort_order: str,
    tie_break: Sequence[str],
    page_no: int = 1,
    limit: int = 100,
    offset: int | None = None,
) -> DataFrame:
    """One page of ``df`` ordered by ``sort_by`` then ``tie_break`` ascending.

    NULLs sort last ascending and first descending.  ``offset`` replaces
    ``(page_no - 1) * limit``; ``limit`` may not exceed 1,000.  Planned as a
    top-k (take-ordered) rather than a full sort.
    """
    if sort_by not in df.columns:
        raise ValueError(f"cannot sort by {sort_by!r}; choose one of {df.columns}")
    if sort_order not in ("asc", "desc"):
        raise ValueError("sort_order must be 'asc' or 'desc'")
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE_SIZE}")
    if page_no < 1:
        raise ValueError("page must be at least 1")
    skip = (page_no - 1) * limit if offset is None else offset
    if skip < 0:
        raise ValueError("offset may not be negative")
    first = F.col(sort_by).asc_nulls_last() if sort_order == "asc" else F.col(sort_by).desc_nulls_first()
    ordered = df.orderBy(first, *[F.col(c).asc_nulls_last() for c in tie_break])
    return ordered.offset(skip).limit(limit) if skip else ordered.limit(limit)


def browse_readings(
    fact: DataFrame,
    start_date=None,
    end_date=None,
    tpu_id: int | None = None,
    reactor_id: int | None = None,
    sort_by: str = "measurement_date",
    sort_order: str = "asc",
    page_no: int = 1,
    limit: int = 100,
    offset: int | None = None,
) -> DataFrame:
    """One page of daily reactor densities after optional filters."""
    rows = fact
    if start_date is not None:
        rows = rows.where(F.col("measurement_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        rows = rows.where(F.col("measurement_date") <= F.lit(end_date).cast("date"))
    if tpu_id is not None:
        rows = rows.where(F.col("tpu_id") == tpu_id)
    if reactor_id is not None:
        rows = rows.where(F.col("reactor_id") == reactor_id)
    return page(rows, sort_by, sort_order, ["measurement_date", "tpu_id", "reactor_id"], page_no, limit, offset)


def browse_sensor_readings(
    readings: DataFrame,
    start_date=None,
    end_date=None,
    tpu_id: int | None = None,
    parameter_name: str | None = None,
    sort_by: str = "timestamp",
    sort_order: str = "asc",
    page_no: int = 1,
    limit: int = 100,
    offset: int | None = None,
) -> DataFrame:
    """One page of long sensor readings after optional filters."""
    rows = readings
    day = F.col("timestamp").cast("date")
    if start_date is not None:
        rows = rows.where(day >= F.lit(start_date).cast("date"))
    if end_date is not None:
        rows = rows.where(day <= F.lit(end_date).cast("date"))
    if tpu_id is not None:
        rows = rows.where(F.col("tpu_id") == tpu_id)
    if parameter_name is not None:
        rows = rows.where(F.col("parameter_name") == parameter_name)
    return page(rows, sort_by, sort_order, ["timestamp", "tpu_id", "parameter_name", "value"], page_no, limit, offset)


DENSITY_TREND_SQL = """
SELECT CAST(measured_at AS DATE) AS measurement_date,
       avg(CASE WHEN isnan(algae_density) THEN NULL ELSE algae_density END) AS avg_density,
       count(*) AS measurement_count
FROM density_readings
WHERE date IS NOT NULL AND tpu IS NOT NULL AND reactor IS NOT NULL
  AND measured_at >= CAST(DATE '{as_of_date}' - INTERVAL {days} DAY AS TIMESTAMP)
GROUP BY 1
"""

GROWTH_RATE_SQL = """
WITH f AS ({fact_sql})
SELECT measurement_date, tpu_id, reactor_id, avg_algae_density AS cell_density,
       lag(avg_algae_density) OVER (PARTITION BY tpu_id, reactor_id ORDER BY measurement_date) AS prev_density,
       (avg_algae_density - prev_density) / nullif(prev_density, 0) * 100 AS growth_rate_pct
FROM f WHERE measurement_date >= DATE '{as_of_date}' - INTERVAL {days} DAY
"""

WEATHER_IMPACT_SQL = """
WITH w AS ({weather_sql}), f AS ({fact_sql})
SELECT w.weather_date AS measurement_date, w.temperature_celsius AS avg_temperature,
       w.humidity_percentage AS avg_humidity, f.avg_algae_density AS avg_density
FROM w LEFT JOIN f ON f.measurement_date = w.weather_date
WHERE w.weather_date >= DATE '{as_of_date}' - INTERVAL {days} DAY
"""

DAILY_PRODUCTION_VOLUME_SQL = """
WITH h AS ({harvest_sql})
SELECT harvest_date, sum(volume_harvested_liters) AS total_volume_liters,
       count(*) AS harvest_count, count(DISTINCT tpu_id) AS tpu_count
FROM h GROUP BY harvest_date
"""
