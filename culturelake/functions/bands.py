"""Category bands: density scales, harvest grades and freshness statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def density_band5(c: Column) -> Column:
    """Five right-closed bands over 0-3; anything outside (and NULL) is NULL.

    [0, 0.5] Very Low, (0.5, 1] Low, (1, 1.5] Medium, (1.5, 2] High, (2, 3] Very High.
    """
    return (
        F.when((c >= 0) & (c <= 0.5), "Very Low")
        .when((c > 0.5) & (c <= 1.0), "Low")
        .when((c > 1.0) & (c <= 1.5), "Medium")
        .when((c > 1.5) & (c <= 2.0), "High")
        .when((c > 2.0) & (c <= 3.0), "Very High")
    )


def density_band3(c: Column, high: float = 1.5, medium: float = 0.8) -> Column:
    """High from 1.5, Medium from 0.8, otherwise Low (NULL included)."""
    return F.when(c >= high, "High").when(c >= medium, "Medium").otherwise("Low")


def harvest_grade(score: Column) -> Column:
    """Excellent from 8, Good from 6, Fair from 4, otherwise Poor (NULL included)."""
    return (
        F.when(score >= 8, "Excellent")
        .when(score >= 6, "Good")
        .when(score >= 4, "Fair")
        .otherwise("Poor")
    )


def freshness_status(age_seconds: Column, fresh_under: int = 3600, stale_under: int = 86400) -> Column:
    """Fresh under an hour, Stale under a day, otherwise Very Stale (NULL included)."""
    return (
        F.when(age_seconds < fresh_under, "Fresh")
        .when(age_seconds < stale_under, "Stale")
        .otherwise("Very Stale")
    )


def load_status(age_seconds: Column, warn_after_s: int = 2 * 86400, error_after_s: int = 7 * 86400) -> Column:
    """error past the error age, warn past the warning age, otherwise pass."""
    return (
        F.when(age_seconds > error_after_s, "error")
        .when(age_seconds > warn_after_s, "warn")
        .otherwise("pass")
    )
