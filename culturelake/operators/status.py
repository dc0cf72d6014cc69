"""What the farm looks like at one moment: each sensor's last valid reading and each
site's weather, now and in the coming days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culturelake.functions.values import utc_instant
from culturelake.operators.sensors import quote, text_literal
from culturelake.operators.weather import FLAT_HOURS_SQL, flatten_payloads, latest_fetch, split_payloads
from culturelake.quality.alerts import SENTINEL

SITE = ("city", "latitude", "longitude")
# Direct sunlight (W/m2) from which an hour counts as sunny.
SUNLIGHT = 120


def whole_seconds(start: Column, end: Column) -> Column:
    """Seconds between two times without zone, rounded down; independent of the session's zone."""
    gap = end - start
    parts = [F.extract(F.lit(unit), gap).cast("long") * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))]
    return parts[0] + parts[1] + parts[2] + parts[3]


def equipment_status(wide: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One row per sensor column: its latest valid reading up to ``as_of``, its age, and the scans missed since.

    ``as_of`` is a local time, by default that of the newest scan.  Null, NaN and the
    controller's failed-read value aren't valid; of repeated scans the largest value counts.
    A sensor that never had a valid reading keeps its row, with nulls.
    """
    scans = wide.where(F.col("DateTime").isNotNull())
    if as_of is not None:
        scans = scans.where(F.col("DateTime") <= as_of)
    # One aggregate over the wide scans; its single row has an entry per column.
    entries = []
    for name in (c for c in wide.columns if c != "DateTime"):
        value = f"nullif(nanvl(CAST({quote(name)} AS DOUBLE), NULL), {SENTINEL}D)"
        entries.append(
            f"named_struct('parameter_name', {text_literal(name)}, 'read', "
            f"max(CASE WHEN {value} IS NOT NULL THEN named_struct('at', DateTime, 'value', {value}) END))"
        )
    latest = scans.agg(F.expr(f"array({', '.join(entries)})").alias("sensors"))
    times = scans.select("DateTime").distinct()
    unread = F.filter("_sensors", lambda s: s["read"].isNull() | (s["read"]["at"] < F.col("DateTime")))
    missed = times.withColumn("_sensors", latest.scalar()).select(F.explode(F.transform(unread, lambda s: s["parameter_name"])).alias("parameter_name"))
    missed = missed.groupBy("parameter_name").agg(F.count(F.lit(1)).alias("missed_scans"))
    now = as_of if as_of is not None else scans.agg(F.max("DateTime")).scalar()
    sensors = latest.select(F.inline("sensors")).join(missed, "parameter_name", "left")
    aged = sensors.withColumn("age_seconds", whole_seconds(F.col("read.at"), now))
    status = F.when(F.col("age_seconds") < 3600, "Fresh").when(F.col("age_seconds") < 86400, "Stale").otherwise("Very Stale")
    return aged.select(
        "parameter_name",
        F.col("read.at").alias("last_read_at"),
        F.col("read.value").alias("last_value"),
        F.coalesce("missed_scans", F.lit(0)).cast("long").alias("missed_scans"),
        "age_seconds",
        status.alias("status"),
    )


def weather_outlook(payloads: DataFrame, as_of: str) -> DataFrame:
    """Per site its current hour and one row for each coming day, as known on the day of ``as_of``.

    ``as_of`` is a local time, ``yyyy-MM-dd HH:mm``.  The current hour is the newest one
    not after it, measured or forecast; coming days are forecasts.  An hour fetched several
    times counts once, as fetched last.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    day_end = utc_instant(f"{as_of[:10]} 00:00:00") + F.expr("INTERVAL 24 HOURS")
    known = payloads.where(F.col("data_type").isin("historical", "forecast") & (F.col("fetch_timestamp") < day_end))
    hours = flatten_payloads(split_payloads(known)[0]).where(F.col("timestamp").isNotNull())
    values = ("temperature", "humidity", "direct_normal_irradiance")
    newest = F.max_by(F.struct("timestamp", *values), F.struct("timestamp", "fetch_timestamp", "payload_id"))
    current = hours.where(F.col("timestamp") <= now).groupBy(*SITE).agg(newest.alias("_hour")).select(*SITE, "_hour.*")
    sunny = F.col("direct_normal_irradiance") >= SUNLIGHT
    current = current.select(
        *SITE, F.lit("current").alias("kind"), F.col("timestamp").alias("starts_at"), "temperature", "humidity",
        F.when(sunny, 1).otherwise(0).cast("long").alias("sunlight_hours"),
    )
    coming = hours.where((F.col("data_type") == "forecast") & (F.col("timestamp").cast("date") > now.cast("date")))
    daily = latest_fetch(coming, [*SITE, "timestamp"]).groupBy(*SITE, F.col("timestamp").cast("date").alias("_day")).agg(
        F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"), F.count_if(sunny).alias("sunlight_hours")
    )
    forecast = daily.select(
        *SITE, F.lit("forecast").alias("kind"), F.col("_day").cast("timestamp_ntz").alias("starts_at"),
        "temperature", "humidity", "sunlight_hours",
    )
    return current.unionByName(forecast)


EQUIPMENT_STATUS_SQL = """
WITH s AS (SELECT * FROM sensor_wide WHERE DateTime IS NOT NULL),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (v FOR parameter_name IN (COLUMNS(* EXCLUDE (DateTime))))),
good AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -9999),
newest AS (SELECT parameter_name, max(DateTime) AS last_read_at FROM good GROUP BY 1),
reads AS (
  SELECT parameter_name, last_read_at, max(v) AS last_value
  FROM good JOIN newest USING (parameter_name) WHERE DateTime = last_read_at GROUP BY 1, 2
), times AS (SELECT DISTINCT DateTime AS t FROM s),
aged AS (
  SELECT n.parameter_name, last_read_at, last_value,
         (epoch_us((SELECT max(t) FROM times)) - epoch_us(last_read_at)) // 1000000 AS age_seconds
  FROM (SELECT DISTINCT parameter_name FROM long) n LEFT JOIN reads USING (parameter_name)
)
SELECT parameter_name, last_read_at, last_value, count(t) AS missed_scans, age_seconds,
       CASE WHEN age_seconds < 3600 THEN 'Fresh' WHEN age_seconds < 86400 THEN 'Stale' ELSE 'Very Stale' END AS status
FROM aged LEFT JOIN times ON last_read_at IS NULL OR t > last_read_at
GROUP BY ALL
"""

WEATHER_OUTLOOK_SQL = FLAT_HOURS_SQL.replace(
    "data_type = '{data_type}'",
    "data_type IN ('historical', 'forecast') AND CAST(timezone('UTC', fetch_timestamp) AS DATE) <= DATE '{day}'",
) + """
, c AS (
  SELECT *, row_number() OVER (PARTITION BY city, latitude, longitude
                               ORDER BY timestamp DESC, fetch_timestamp DESC, payload_id DESC) AS rn
  FROM flat WHERE timestamp <= TIMESTAMP '{as_of}'
), f AS (
  SELECT *, row_number() OVER (PARTITION BY city, latitude, longitude, timestamp
                               ORDER BY fetch_timestamp DESC, payload_id DESC) AS rn
  FROM flat WHERE data_type = 'forecast' AND CAST(timestamp AS DATE) > DATE '{day}'
)
SELECT city, latitude, longitude, 'current' AS kind, timestamp AS starts_at, temperature, humidity,
       CAST(coalesce(direct_normal_irradiance >= 120, false) AS BIGINT) AS sunlight_hours
FROM c WHERE rn = 1
UNION ALL
SELECT city, latitude, longitude, 'forecast', CAST(CAST(timestamp AS DATE) AS TIMESTAMP), avg(temperature), avg(humidity),
       count(*) FILTER (WHERE direct_normal_irradiance >= 120)
FROM f WHERE rn = 1 GROUP BY ALL
"""
