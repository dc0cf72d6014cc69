"""Process-controller sensors: wide scans to long parameter rows and daily means.

A scan row holds one column per sensor, an open-ended set taken from the
DataFrame's columns.  TPU and reactor tags are read from the column *name*, so
they are worked out once per column while the plan is built and enter the
plan as literals; no per-row regular expression runs.  Daily and hourly means
are aggregated on the wide rows first (one partial aggregate per sensor
column) and only the aggregated rows are unpivoted, which keeps the shuffle
to one row per task and time bucket.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culturelake.functions.calendar import day_start, hour_start, partition_parts

# Plant-level columns that repeat on every long row instead of being unpivoted.
FIXED_COLUMNS = ("DateTime", "LightSensor", "Tank50_Temp", "Tank50_Conductivity", "Tank50_Level")
TPU_TAG = re.compile(r"tpu_?(\d+)")
REACTOR_TAG = re.compile(r"reactor_?(\d+)")


# Declared types of the controller's columns; one unreadable value fails the extract.
DECLARED_TYPES = {
    "DateTime": "timestamp_ntz",
    "LightSensor": "double",
    "Tank50_Temp": "double",
    "Tank50_Conductivity": "double",
    "Tank50_Level": "double",
}


def cast_sensor_columns(wide: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Strictly cast every column named in ``types`` (ANSI cast: a bad value fails
    the job); sensor columns not named there are cast to double."""
    declared = {**DECLARED_TYPES, **(types or {})}
    casts = {c: F.col(quote(c)).cast(declared.get(c, "double")) for c in wide.columns}
    return wide.withColumns(casts)


def sensor_columns(wide: DataFrame, fixed: Sequence[str] = FIXED_COLUMNS) -> list[str]:
    """Every column that is not one of the fixed plant-level columns."""
    return [c for c in wide.columns if c not in fixed]


def sensor_tag(name: str, pattern: re.Pattern[str], default: str = "1") -> str:
    """Digits captured by the first case-sensitive match in a column name, else ``default``."""
    m = pattern.search(name)
    return m.group(1) if m else default


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """A text as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def long_rows_sql(names: Sequence[str], value_sql=lambda n: f"CAST({quote(n)} AS DOUBLE)") -> str:
    """SQL for an array of (parameter_name, tpu, reactor, value) structs, one per sensor.

    The array is written as one SQL expression rather than built column by
    column, so a feed with hundreds of sensors plans in one parse.
    """
    items = ", ".join(
        f"named_struct('parameter_name', {text_literal(n)}, 'tpu', {text_literal(sensor_tag(n, TPU_TAG))}, "
        f"'reactor', {text_literal(sensor_tag(n, REACTOR_TAG))}, 'value', {value_sql(n)})"
        for n in names
    )
    if not items:
        return "CAST(array() AS array<struct<parameter_name:string,tpu:string,reactor:string,value:double>>)"
    return f"array({items})"


def unpivot_sensors(wide: DataFrame, fixed: Sequence[str] = FIXED_COLUMNS) -> DataFrame:
    """Wide scans to one row per scan and sensor, NULL values included.

    Columns: the fixed columns, parameter_name, ParameterValue, tpu and reactor
    tags (text as written, default '1') and zero-padded year, month, day.
    """
    names = sensor_columns(wide, fixed)
    keep = [c for c in fixed if c in wide.columns]
    long = wide.select(*keep, F.inline(F.expr(long_rows_sql(names))))
    return long.select(
        *keep,
        "parameter_name",
        F.col("value").alias("ParameterValue"),
        "tpu",
        "reactor",
        *[c.alias(n) for n, c in partition_parts(F.col("DateTime")).items()],
    )


def sensor_readings(wide: DataFrame, fixed: Sequence[str] = FIXED_COLUMNS) -> DataFrame:
    """Long readings for serving: timestamp, integer tpu_id, parameter_name, value.

    Scans without a DateTime are left out.
    """
    names = sensor_columns(wide, fixed)
    long = wide.where(F.col("DateTime").isNotNull()).select(
        F.col("DateTime").alias("timestamp"), F.inline(F.expr(long_rows_sql(names)))
    )
    return long.select("timestamp", F.col("tpu").cast("int").alias("tpu_id"), "parameter_name", "value")


def fact_sensor_daily(wide: DataFrame, fixed: Sequence[str] = FIXED_COLUMNS) -> DataFrame:
    """Daily mean of each sensor: (measurement_date as midnight timestamp, tpu_id,
    parameter_name, avg_value); sentinels and repeated scans count like any value.

    The unpivot feeds a partial aggregate directly, so each task ships one row
    per day and sensor it saw; raw long rows never cross the network.
    """
    names = sensor_columns(wide, fixed)
    long = wide.where(F.col("DateTime").isNotNull()).select(
        day_start(F.col("DateTime")).alias("measurement_date"), F.inline(F.expr(long_rows_sql(names)))
    )
    daily = long.groupBy("measurement_date", "tpu", "parameter_name").agg(F.avg("value").alias("avg_value"))
    return daily.select("measurement_date", F.col("tpu").cast("int").alias("tpu_id"), "parameter_name", "avg_value")


def suffix_columns(wide: DataFrame, suffix: str, fixed: Sequence[str] = FIXED_COLUMNS) -> list[str]:
    """Sensor columns whose name ends in ``suffix``."""
    return [n for n in sensor_columns(wide, fixed) if n.endswith(suffix)]


def _pooled_sum_count(names: Sequence[str]) -> tuple[Column, Column]:
    if not names:
        return F.lit(None).cast("double"), F.lit(0).cast("bigint")
    total = " + ".join(f"coalesce(sum(CAST({quote(n)} AS DOUBLE)), 0D)" for n in names)
    count = " + ".join(f"count({quote(n)})" for n in names)
    return F.expr(total), F.expr(count)


def sensor_hourly_metrics(wide: DataFrame, since: Column, fixed: Sequence[str] = FIXED_COLUMNS) -> DataFrame:
    """Hourly means over all TPUs of sensors named *_temp, *_ph and *_do.

    Keeps scans with DateTime >= ``since`` (no upper bound).  Each mean pools
    every matching column's non-null values in the hour; the sums and counts
    are one partial aggregate over the wide scans.
    """
    aggs = []
    for label, suffix in (("temp", "_temp"), ("ph", "_ph"), ("do", "_do")):
        total, count = _pooled_sum_count(suffix_columns(wide, suffix, fixed))
        aggs += [total.alias(f"_s_{label}"), count.alias(f"_n_{label}")]
    hourly = (
        wide.where(F.col("DateTime").isNotNull() & (F.col("DateTime") >= since))
        .groupBy(hour_start(F.col("DateTime")).alias("hour_bucket"))
        .agg(*aggs)
    )
    return hourly.select(
        "hour_bucket",
        *[
            F.when(F.col(f"_n_{label}") > 0, F.col(f"_s_{label}") / F.col(f"_n_{label}")).alias(f"avg_{label}")
            for label in ("temp", "ph", "do")
        ],
    )


def sensor_values(wide: DataFrame, suffix: str, fixed: Sequence[str] = FIXED_COLUMNS) -> DataFrame:
    """One ``value`` row per scan (with a DateTime) and sensor column ending in ``suffix``."""
    names = suffix_columns(wide, suffix, fixed)
    arr = f"array({', '.join(f'CAST({quote(n)} AS DOUBLE)' for n in names)})" if names else "CAST(array() AS array<double>)"
    return wide.where(F.col("DateTime").isNotNull()).select(F.explode(F.expr(arr)).alias("value"))


def pooled_count(wide: DataFrame, suffix: str, fixed: Sequence[str] = FIXED_COLUMNS) -> Column:
    """Aggregate: non-null values over all sensor columns ending in ``suffix``."""
    return _pooled_sum_count(suffix_columns(wide, suffix, fixed))[1]


FACT_SENSOR_DAILY_SQL = """
WITH w AS (
  SELECT * EXCLUDE (LightSensor, Tank50_Temp, Tank50_Conductivity, Tank50_Level)
  FROM sensor_wide WHERE DateTime IS NOT NULL
), long AS (
  SELECT * FROM w UNPIVOT INCLUDE NULLS (v FOR parameter_name IN (COLUMNS(* EXCLUDE (DateTime))))
)
SELECT CAST(CAST(DateTime AS DATE) AS TIMESTAMP) AS measurement_date,
       CAST(coalesce(nullif(regexp_extract(parameter_name, 'tpu_?(\\d+)', 1), ''), '1') AS INTEGER) AS tpu_id,
       parameter_name, avg(v) AS avg_value
FROM long GROUP BY ALL
"""

SENSOR_HOURLY_METRICS_SQL = """
WITH w AS (
  SELECT * EXCLUDE (LightSensor, Tank50_Temp, Tank50_Conductivity, Tank50_Level)
  FROM sensor_wide
  WHERE DateTime IS NOT NULL AND DateTime >= CAST(DATE '{as_of_date}' - INTERVAL {days} DAY AS TIMESTAMP)
), long AS (
  SELECT * FROM w UNPIVOT INCLUDE NULLS (v FOR parameter_name IN (COLUMNS(* EXCLUDE (DateTime))))
)
SELECT date_trunc('hour', DateTime) AS hour_bucket,
       avg(v) FILTER (WHERE parameter_name LIKE '%\\_temp' ESCAPE '\\') AS avg_temp,
       avg(v) FILTER (WHERE parameter_name LIKE '%\\_ph' ESCAPE '\\') AS avg_ph,
       avg(v) FILTER (WHERE parameter_name LIKE '%\\_do' ESCAPE '\\') AS avg_do
FROM long GROUP BY 1
"""
