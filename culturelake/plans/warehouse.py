"""Warehouse jobs: daily facts, the TPU summary and the dimensions.

Each job takes a session and the folder holding the landed tables and returns
the model as a DataFrame; :mod:`culturelake.plans.marts` stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from culturelake.operators import density, dims, sensors, sheets, weather
from culturelake.tables import (
    DENSITY_READINGS,
    LANDED_FILES,
    SENSOR_WIDE,
    SHEET_ROWS,
    WEATHER_PAYLOADS,
    read_table,
)


def fact_density_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reactor's deduplicated daily density with its three-band category."""
    return density.fact_density_daily(read_table(spark, base_dir, DENSITY_READINGS))


def tpu_daily_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each TPU's mean density per day over its reactors' daily densities."""
    return density.tpu_daily_density(fact_density_daily(spark, base_dir))


def density_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reactor and day, statistics over all readings, rounded to 4 places."""
    return density.density_daily_stats(read_table(spark, base_dir, DENSITY_READINGS))


def fact_sensor_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean of each sensor parameter per TPU."""
    return sensors.fact_sensor_daily(read_table(spark, base_dir, SENSOR_WIDE))


def fact_weather_daily(spark: SparkSession, base_dir: str, site: str = weather.FARM_SITE) -> DataFrame:
    """Daily weather of the farm's site from historical hourly data."""
    return weather.fact_weather_daily(read_table(spark, base_dir, WEATHER_PAYLOADS), site)


def fact_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth tracking rows of the TPU2-TPU5 sheets."""
    return sheets.fact_growth(read_table(spark, base_dir, SHEET_ROWS))


def fact_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvest records of the discovered harvest workbooks."""
    return sheets.fact_harvest(read_table(spark, base_dir, SHEET_ROWS), read_table(spark, base_dir, LANDED_FILES))


def dim_tpu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every TPU id of the density, sensor, growth and harvest facts."""
    return dims.dim_tpu(
        [
            fact_density_daily(spark, base_dir),
            fact_sensor_daily(spark, base_dir),
            fact_growth(spark, base_dir),
            fact_harvest(spark, base_dir),
        ]
    )


def dim_reactor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reactor seen in the daily density fact, with its active span."""
    return dims.dim_reactor(fact_density_daily(spark, base_dir))
