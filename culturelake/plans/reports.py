"""Report and data-quality jobs over the landed tables.

Look-backs are pinned by an explicit ``as_of``; ``DEFAULT_AS_OF`` is the first
instant after the covered season, so the reports describe its last weeks.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culturelake.functions.values import utc_instant
from culturelake.operators import analytics, comparisons, cycles, density, dims, features, forecast, kpis
from culturelake.operators import particle_sizes, particles, sensors, sheets, status
from culturelake.plans import summaries, warehouse
from culturelake.quality import alerts, checks
from culturelake.session import fresh_dir
from culturelake.sinks import tables
from culturelake.sources import files, sql
from culturelake.tables import (
    DENSITY_READINGS,
    LANDED_FILES,
    PARTICLE_LINES,
    SENSOR_WIDE,
    SHEET_ROWS,
    WEATHER_PAYLOADS,
    read_table,
)

DEFAULT_AS_OF = "2024-09-01 00:00:00"


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def density_trend(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Facility-wide daily mean density and reading count over the last ``days`` days."""
    return analytics.density_trend(read_table(spark, base_dir, DENSITY_READINGS), _ts(as_of), days)


def growth_rate(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Day-over-day change of each reactor's daily density over the last ``days`` days."""
    return analytics.growth_rate(warehouse.fact_density_daily(spark, base_dir), _ts(as_of), days)


def weather_impact(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Recent daily weather joined to the reactor densities of the same date."""
    return analytics.weather_impact(
        warehouse.fact_weather_daily(spark, base_dir), warehouse.fact_density_daily(spark, base_dir), _ts(as_of), days
    )


def sensor_hourly_metrics(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Hourly mean temperature, pH and dissolved oxygen over the last ``days`` days."""
    since = analytics.since_days(_ts(as_of), days).cast("timestamp_ntz")
    return sensors.sensor_hourly_metrics(read_table(spark, base_dir, SENSOR_WIDE), since)


def harvest_quality(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Harvests of the last ``days`` days graded by quality score, newest first."""
    scores = sheets.harvest_scores(read_table(spark, base_dir, SHEET_ROWS), read_table(spark, base_dir, LANDED_FILES))
    return analytics.harvest_quality(scores, _ts(as_of), days)


def daily_production_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvested volume, harvest count and TPU count per harvest day."""
    return analytics.daily_production_volume(warehouse.fact_harvest(spark, base_dir))


def browse_readings(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """One page of daily reactor densities (see :func:`analytics.browse_readings`)."""
    return analytics.browse_readings(warehouse.fact_density_daily(spark, base_dir), **params)


def browse_sensor_readings(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """One page of long sensor readings (see :func:`analytics.browse_sensor_readings`)."""
    wide = read_table(spark, base_dir, SENSOR_WIDE)
    if (name := params.get("parameter_name")) is not None:  # only that sensor's column is read
        wide = wide.select("DateTime", *[sensors.quote(c) for c in sensors.sensor_columns(wide) if c == name])
    readings = sensors.sensor_readings(wide)
    return analytics.browse_sensor_readings(readings, **params)


def validate_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation report of all density readings."""
    return checks.validate_density(read_table(spark, base_dir, DENSITY_READINGS))


def completeness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record and non-null counts of the density and sensor sources."""
    return checks.completeness_report(
        read_table(spark, base_dir, DENSITY_READINGS), read_table(spark, base_dir, SENSOR_WIDE)
    )


def range_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value profile of density and of sensor temperature."""
    return checks.range_profile(read_table(spark, base_dir, DENSITY_READINGS), read_table(spark, base_dir, SENSOR_WIDE))


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (timestamp, density) pairs of density readings."""
    return checks.duplicate_report(read_table(spark, base_dir, DENSITY_READINGS))


def freshness_report(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest record time, its age and a freshness status per source."""
    return checks.freshness_report(
        read_table(spark, base_dir, DENSITY_READINGS), read_table(spark, base_dir, SENSOR_WIDE), _ts(as_of)
    )


def consistency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, density records against distinct timestamps."""
    return checks.consistency_report(read_table(spark, base_dir, DENSITY_READINGS))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density rows with a NULL in a declared required column."""
    return checks.check_not_null(
        read_table(spark, base_dir, DENSITY_READINGS),
        density.REQUIRED_COLUMNS,
        ["reading_id", "measured_at", "source_file"],
    )


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading ids of the density source that occur more than once."""
    return checks.check_unique(read_table(spark, base_dir, DENSITY_READINGS), "reading_id")


def check_unique_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactor readings repeated at the same instant."""
    return checks.check_unique_combination(
        read_table(spark, base_dir, DENSITY_READINGS), ["measured_at", "tpu", "reactor"]
    )


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density categories of the daily fact outside Low, Medium and High."""
    return checks.check_accepted_values(
        warehouse.fact_density_daily(spark, base_dir), "density_category", ["Low", "Medium", "High"]
    )


def check_accepted_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily density means outside 0-5 and daily sensor means outside 0-1,000,000."""
    return checks.density_sensor_ranges(
        warehouse.fact_density_daily(spark, base_dir), warehouse.fact_sensor_daily(spark, base_dir)
    )


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """TPU ids of the four facts missing from the TPU dimension."""
    children = {
        "fact_density_daily": warehouse.fact_density_daily(spark, base_dir),
        "fact_sensor_daily": warehouse.fact_sensor_daily(spark, base_dir),
        "fact_growth": warehouse.fact_growth(spark, base_dir),
        "fact_harvest": warehouse.fact_harvest(spark, base_dir),
    }
    # The dimension is built from the same fact plans, so their exchanges are reused.
    return checks.check_relationships(children, dims.dim_tpu(list(children.values())))


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvest workbooks whose first sheet lacks the tpu or reactor column."""
    return sheets.missing_required_columns(
        read_table(spark, base_dir, SHEET_ROWS), read_table(spark, base_dir, LANDED_FILES)
    )


def source_freshness(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age of each source's newest load time: pass, warn after 2 days, error after 7."""
    tables = {
        "density": read_table(spark, base_dir, DENSITY_READINGS),
        "weather": read_table(spark, base_dir, WEATHER_PAYLOADS),
        "files": read_table(spark, base_dir, LANDED_FILES),
    }
    loads = {"density": F.col("ingested_at"), "weather": F.col("fetch_timestamp"), "files": F.col("modified_at")}
    return checks.source_freshness(loads, tables, utc_instant(as_of))


def file_inventory(spark: SparkSession, base_dir: str, prefix: str = "", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Landed files under ``prefix`` with size and whole-day age; empty files left out."""
    return files.file_inventory(read_table(spark, base_dir, LANDED_FILES), utc_instant(as_of), prefix)


def partition_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed folder: counts, size distribution, clutter and missing days."""
    return files.partition_health(read_table(spark, base_dir, LANDED_FILES))


def sensor_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentinel readings, outages and conflicting repeats of the sensor feed."""
    return alerts.sensor_alerts(read_table(spark, base_dir, SENSOR_WIDE))


def equipment_status(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Each sensor's latest valid reading, its age and the scans missed since."""
    return status.equipment_status(read_table(spark, base_dir, SENSOR_WIDE), _ts(as_of) if as_of else None)


def weather_outlook(spark: SparkSession, base_dir: str, as_of: str = "2024-08-19 12:30") -> DataFrame:
    """Current conditions and daily forecast of every weather site."""
    return status.weather_outlook(read_table(spark, base_dir, WEATHER_PAYLOADS), as_of)


def sql_query(
    spark: SparkSession,
    base_dir: str,
    query: str = (
        "SELECT d.tpu_id, t.tpu_name, count(*) AS reactor_days, avg(d.avg_algae_density) AS mean_density "
        "FROM fact_density_daily d JOIN dim_tpu t ON t.tpu_id = d.tpu_id "
        "WHERE d.measurement_date >= :since GROUP BY d.tpu_id, t.tpu_name"
    ),
    params: dict | None = None,
) -> DataFrame:
    """Run a caller's SELECT with named parameters over the warehouse models."""
    views = {
        "fact_density_daily": warehouse.fact_density_daily(spark, base_dir),
        "tpu_daily_density": warehouse.tpu_daily_density(spark, base_dir),
        "fact_sensor_daily": warehouse.fact_sensor_daily(spark, base_dir),
        "fact_weather_daily": warehouse.fact_weather_daily(spark, base_dir),
        "fact_growth": warehouse.fact_growth(spark, base_dir),
        "fact_harvest": warehouse.fact_harvest(spark, base_dir),
        "dim_tpu": warehouse.dim_tpu(spark, base_dir),
    }
    return sql.query_over(spark, views, query, params if params is not None else {"since": datetime.date(2024, 6, 1)})


def mutate_table(spark: SparkSession, base_dir: str, threshold: float = 1.2, since: str = "2024-08-01") -> DataFrame:
    """Create a working copy of the daily density fact up to ``since``, insert the later days, delete
    reactor-days without a density, re-band High from ``threshold`` and return the table."""
    location = fresh_dir(spark, "tables")
    table = "density_bands_" + location.rsplit("/", 1)[-1][:12]
    source = "_density_source_" + table.rsplit("_", 1)[-1]
    warehouse.fact_density_daily(spark, base_dir).createOrReplaceTempView(source)
    day = {"since": datetime.date.fromisoformat(since)}
    try:
        tables.execute(
            spark, f"CREATE TABLE {table} USING parquet LOCATION '{location}/v0' AS SELECT * FROM {source} WHERE measurement_date < :since", day
        )
        tables.execute(spark, f"INSERT INTO {table} SELECT * FROM {source} WHERE measurement_date >= :since", day)
    finally:
        spark.catalog.dropTempView(source)
    tables.delete(spark, table, "avg_algae_density IS NULL", location=f"{location}/v1")
    tables.update(
        spark, table, {"density_category": "'High'"}, "avg_algae_density >= :threshold",
        params={"threshold": threshold}, location=f"{location}/v2",
    )
    return spark.table(table)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder, so that what reads it several times doesn't go back to the raw feeds."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _daily_densities(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(features.daily_densities(read_table(spark, base_dir, DENSITY_READINGS)), "daily_densities")


def growth_cycles(spark: SparkSession, base_dir: str, drop_pct: float = 25) -> DataFrame:
    """Each reactor's growth cycles between harvests: length, peak density and growth rate."""
    return cycles.growth_cycles(_daily_densities(spark, base_dir), drop_pct)


def growth_drivers(spark: SparkSession, base_dir: str, drop_pct: float = 25) -> DataFrame:
    """How strongly each process, weather and growth-log factor goes with growth to the next day."""
    return cycles.growth_drivers(summaries.build_feature_table(spark, base_dir), features.FACTORS, drop_pct)


def particle_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily particle counts and exact area percentiles per algae type and reactor, over all export files."""
    files = particles.particle_files(read_table(spark, base_dir, LANDED_FILES))
    rows = particles.particle_rows(read_table(spark, base_dir, PARTICLE_LINES), files)
    return particle_sizes.size_distribution(_stored(particle_sizes.count_areas(rows), "particle_areas"))


def compare_periods(spark: SparkSession, base_dir: str, as_of: str | None = None, n: int = 30) -> DataFrame:
    """Each TPU's density and harvest in the ``n`` days up to ``as_of`` (default: the newest day
    with a density) against the ``n`` days before, and its rank among the TPUs."""
    daily = _daily_densities(spark, base_dir)
    end = as_of or daily.agg(F.max("measurement_date")).first()[0]
    return comparisons.compare_periods(daily, warehouse.fact_harvest(spark, base_dir), F.lit(end).cast("date"), n)


def _clean_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return density.clean_density(read_table(spark, base_dir, DENSITY_READINGS))


def predict_density(spark: SparkSession, base_dir: str, cutoff: str = "2024-08-01") -> DataFrame:
    """Gradient-boosted predictions of each TPU's daily mean of valid readings from the days
    before, up to the day after its newest reading; days from ``cutoff`` on are held out.  The feature table is written to the shared
    work folder first, so the many passes of training read one small table
    instead of recomputing it from the raw feeds."""
    features = forecast.density_features(
        forecast.clean_tpu_density(_clean_readings(spark, base_dir)),
        warehouse.fact_sensor_daily(spark, base_dir),
        warehouse.fact_weather_daily(spark, base_dir),
        warehouse.fact_growth(spark, base_dir),
    )
    return forecast.predict_density(_stored(features, "density_features"), F.lit(cutoff).cast("date"))


def predict_harvest_time(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Each reactor's recent trend of valid daily density and predicted harvest day."""
    daily = forecast.clean_daily_density(_clean_readings(spark, base_dir))
    return forecast.harvest_time(daily, _ts(as_of), days)


def tpu_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per TPU and month: reactor-days, mean density, High-band share and harvested volume."""
    return kpis.tpu_performance(warehouse.fact_density_daily(spark, base_dir), warehouse.fact_harvest(spark, base_dir))


def reactor_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reactor: measured days, mean density, High-band share and season trend."""
    return kpis.reactor_efficiency(warehouse.fact_density_daily(spark, base_dir))


def sensor_uptime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: sensor scans against the scans the regular grid expects."""
    return kpis.sensor_uptime(read_table(spark, base_dir, SENSOR_WIDE))
