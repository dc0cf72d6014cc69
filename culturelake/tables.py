"""Names and loading of the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DENSITY_READINGS = "density_readings"
PARTICLE_LINES = "particle_lines"
SENSOR_WIDE = "sensor_wide"
WEATHER_PAYLOADS = "weather_payloads"
SHEET_ROWS = "sheet_rows"
LANDED_FILES = "landed_files"
#: Density history exported for each daily run, with the columns of the density readings.
DENSITY_EXPORTS = "density_exports"

LANDED_TABLES = (
    DENSITY_READINGS,
    PARTICLE_LINES,
    SENSOR_WIDE,
    WEATHER_PAYLOADS,
    SHEET_ROWS,
    LANDED_FILES,
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
