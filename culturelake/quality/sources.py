"""Declared not-null tests of the raw sources, before anything is built from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tested columns of each source, by the source's own names and those of the rows that hold them.
SOURCE_TESTS = {
    "flowcam_raw_data": {"date": "date", "tpu": "tpu", "reactor": "reactor", "algae_density": "algae_density"},
    "scada_raw_data": {"datetime": "DateTime", "tpu": "tpu", "parameter_name": "parameter_name", "value": "ParameterValue"},
    "weather_data": {
        "date": "weather_date", "temperature": "temperature_celsius", "humidity": "humidity_percentage", "solar_radiation": "solar_radiation",
    },
    "growth_tracking_data": {"date": "measurement_date", "tpu": "tpu_id", "growth_rate": "daily_growth_rate", "biomass_density": "biomass_density"},
    "harvest_data": {
        "harvest_date": "harvest_date", "tpu": "tpu_id", "volume_harvested": "volume_harvested_liters", "quality_grade": "quality_grade",
    },
}


def _absent(rows: DataFrame, column: str) -> Column:
    """NULL, or NaN in a column of numbers."""
    c = F.col(column)
    return c.isNull() | F.isnan(c) if dict(rows.dtypes)[column] in ("double", "float") else c.isNull()


def failing_rows(rows: DataFrame, tested: Mapping[str, str]) -> DataFrame:
    """Rows that lack a tested column, each once, with the names of all columns they lack."""
    failed = F.array_compact(F.array(*[F.when(_absent(rows, column), name) for name, column in tested.items()]))
    return rows.withColumn("failed_columns", failed).where(F.size("failed_columns") > 0)


def count_failures(source: str, rows: DataFrame, tested: Mapping[str, str]) -> DataFrame:
    """Per tested column: the source's rows and those that lack it, from one aggregate."""
    counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(_absent(rows, c)).alias(f"_{name}") for name, c in tested.items()])
    each = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_{name}").alias("failed_count")) for name in tested])
    return counts.select(F.lit(source).alias("source_name"), "row_count", F.inline(each)).select("source_name", "column_name", "row_count", "failed_count")
