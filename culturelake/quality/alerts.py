"""Alerts from the process-sensor feed.

Three kinds, all from the scans themselves: sentinel readings (the controller
writes -9999 for a failed read), outages (no scan for longer than a gap
threshold, by default three times the feed's most common scan interval) and
conflicting repeats (a scan exported twice with different values).  The outage look-back runs per day and hour bucket
(:func:`previous_in_order`), so the single time series is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culturelake.functions.calendar import hour_start
from culturelake.operators.sensors import long_rows_sql, quote, sensor_columns
from culturelake.operators.kpis import scan_interval_seconds
from culturelake.operators.windows import previous_in_order

SENTINEL = -9999.0


def sensor_alerts(
    wide: DataFrame, max_gap_minutes: float | None = None, sentinel: float = SENTINEL, gap_factor: float = 3.0
) -> DataFrame:
    """One row per alert: alert_type, DateTime, parameter_name, value, detail.

    ``max_gap_minutes`` fixes the outage threshold; by default it is
    ``gap_factor`` times the most common interval between scans.
    """
    names = sensor_columns(wide)
    scans = wide.where(F.col("DateTime").isNotNull())
    cells = F.expr(long_rows_sql(names))
    sentinels = scans.select(
        "DateTime", F.inline(F.filter(cells, lambda c: c["value"] == F.lit(sentinel)))
    ).select(
        F.lit("sentinel_value").alias("alert_type"), "DateTime", "parameter_name", "value",
        F.lit("controller reported a failed read").alias("detail"),
    )

    times = scans.select("DateTime").distinct()
    with_prev = previous_in_order(
        times, partition_by=[], order_by=["DateTime"], value="DateTime",
        bucket_by=[("_day", F.col("DateTime").cast("date")), ("_hour", hour_start(F.col("DateTime")))],
        out="previous_scan",
    )
    gap_min = F.timestamp_diff("SECOND", F.col("previous_scan"), F.col("DateTime")) / F.lit(60.0)
    if max_gap_minutes is None:
        threshold = scan_interval_seconds(wide).scalar() / F.lit(60.0) * F.lit(gap_factor)
    else:
        threshold = F.lit(float(max_gap_minutes))
    outages = with_prev.where(gap_min > threshold).select(
        F.lit("outage").alias("alert_type"),
        "DateTime",
        F.lit(None).cast("string").alias("parameter_name"),
        gap_min.alias("value"),
        F.concat(F.lit("no scans since "), F.col("previous_scan").cast("string")).alias("detail"),
    )

    fingerprint = F.expr(f"xxhash64({', '.join(quote(c) for c in wide.columns)})")
    repeats = (
        scans.groupBy("DateTime")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(fingerprint).alias("versions"))
        .where(F.col("versions") > 1)
        .select(
            F.lit("conflicting_repeat").alias("alert_type"),
            "DateTime",
            F.lit(None).cast("string").alias("parameter_name"),
            F.col("versions").cast("double").alias("value"),
            F.concat(F.col("copies").cast("string"), F.lit(" exports with differing values")).alias("detail"),
        )
    )
    return sentinels.unionByName(outages).unionByName(repeats)
