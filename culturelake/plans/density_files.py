"""Validate, clean and enrich density readings in one job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from culturelake.operators import density
from culturelake.quality import checks
from culturelake.tables import DENSITY_READINGS, read_table

log = logging.getLogger(__name__)


def process_readings(readings: DataFrame) -> DataFrame:
    """Validation first (stops on missing required columns; warnings only log),
    then cleaning and enrichment."""
    report = checks.validate_density(readings).first()
    if report["errors"]:
        raise ValueError("; ".join(report["errors"]))
    for warning in report["warnings"]:
        log.warning("density readings: %s", warning)
    return density.enrich_density(density.clean_density(readings))


def process_density_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, cleaned and enriched density readings."""
    return process_readings(read_table(spark, base_dir, DENSITY_READINGS))
