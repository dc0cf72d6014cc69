"""Weather payloads: hourly rows, rejects, latest fetch per hour and daily means.

A payload is one fetch for one site: parallel hourly arrays under ``hourly``.
Payloads with a missing array or arrays of unequal length are rejected with a
reason instead of being padded.  Overlapping fetches are resolved by keeping,
per site and hour, the row of the latest fetch (ties: the larger payload id),
a ``max_by`` aggregate that combines map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culturelake.functions.calendar import partition_parts
from culturelake.functions.values import local_minute_time

# Hourly payload arrays and the output column each one becomes, in output order.
HOURLY_FIELDS = (
    ("shortwave_radiation", "solar_radiation"),
    ("direct_normal_irradiance", "direct_normal_irradiance"),
    ("temperature_2m", "temperature"),
    ("relative_humidity_2m", "humidity"),
    ("windspeed_10m", "wind_speed"),
    ("cloudcover", "cloud_cover"),
)
ALL_ARRAYS = ("time", *[src for src, _ in HOURLY_FIELDS])
SITE_COLUMNS = ("latitude", "longitude", "city", "data_type", "fetch_timestamp")
FARM_SITE = "Tel Arvona"


def _reject_reason() -> Column:
    sizes = [F.size(F.col(f"hourly.{a}")) for a in ALL_ARRAYS]
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"hourly.{a}").isNull(), F.lit(a)) for a in ALL_ARRAYS])
    )
    unequal = F.greatest(*sizes) != F.least(*sizes)
    return (
        F.when(F.col("hourly").isNull(), F.lit("missing hourly payload"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing arrays: "), F.array_join(missing, ", ")))
        .when(unequal, F.lit("arrays of unequal length"))
    )


def split_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted payloads, rejects with payload_id and reason)."""
    tagged = payloads.withColumn("_reason", _reject_reason())
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "payload_id", "city", "data_type", "fetch_timestamp", F.col("_reason").alias("reason")
    )
    return accepted, rejects


def parse_local_hour(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` local time to a timestamp without zone (NULL if unreadable)."""
    return local_minute_time(c)


def flatten_payloads(accepted: DataFrame) -> DataFrame:
    """One row per payload and array position, with zero-padded event-time parts."""
    zipped = F.arrays_zip(*[F.col(f"hourly.{a}").alias(a) for a in ALL_ARRAYS])
    rows = accepted.select("payload_id", *SITE_COLUMNS, F.inline(zipped))
    ts = parse_local_hour(F.col("time"))
    return rows.select(
        "payload_id",
        ts.alias("timestamp"),
        *[F.col(src).alias(dst) for src, dst in HOURLY_FIELDS],
        *SITE_COLUMNS,
        *[c.alias(n) for n, c in partition_parts(ts, with_hour=True).items()],
    )


def hourly_weather(payloads: DataFrame, data_type: str) -> tuple[DataFrame, DataFrame]:
    """(hourly rows, rejects) of the payloads of one data type."""
    accepted, rejects = split_payloads(payloads.where(F.col("data_type") == data_type))
    return flatten_payloads(accepted), rejects


def latest_fetch(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest fetch; among equal fetch times the larger payload id."""
    cols = hourly.columns
    rank = F.struct(F.col("fetch_timestamp"), F.col("payload_id"))
    best = hourly.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def fact_weather_daily(payloads: DataFrame, site: str = FARM_SITE) -> DataFrame:
    """Daily means of a site's historical weather, one fetch per hour."""
    hourly, _ = hourly_weather(payloads.where(F.col("city") == site), "historical")
    per_hour = hourly.where(F.col("timestamp").isNotNull()).groupBy("timestamp").agg(
        F.max_by(
            F.struct("temperature", "humidity", "solar_radiation"),
            F.struct("fetch_timestamp", "payload_id"),
        ).alias("_h")
    )
    return per_hour.groupBy(F.col("timestamp").cast("date").alias("weather_date")).agg(
        F.avg("_h.temperature").alias("temperature_celsius"),
        F.avg("_h.humidity").alias("humidity_percentage"),
        F.avg("_h.solar_radiation").alias("solar_radiation"),
    )


FLAT_HOURS_SQL = """
WITH p AS (
  SELECT * FROM weather_payloads
  WHERE data_type = '{data_type}' AND hourly IS NOT NULL
    AND hourly.time IS NOT NULL AND hourly.shortwave_radiation IS NOT NULL
    AND hourly.direct_normal_irradiance IS NOT NULL AND hourly.temperature_2m IS NOT NULL
    AND hourly.relative_humidity_2m IS NOT NULL AND hourly.windspeed_10m IS NOT NULL
    AND hourly.cloudcover IS NOT NULL
    AND len(hourly.time) = len(hourly.shortwave_radiation)
    AND len(hourly.time) = len(hourly.direct_normal_irradiance)
    AND len(hourly.time) = len(hourly.temperature_2m)
    AND len(hourly.time) = len(hourly.relative_humidity_2m)
    AND len(hourly.time) = len(hourly.windspeed_10m)
    AND len(hourly.time) = len(hourly.cloudcover)
), z AS (
  SELECT payload_id, latitude, longitude, city, data_type, fetch_timestamp,
         unnest(hourly.time) AS t, unnest(hourly.shortwave_radiation) AS solar_radiation,
         unnest(hourly.direct_normal_irradiance) AS direct_normal_irradiance,
         unnest(hourly.temperature_2m) AS temperature, unnest(hourly.relative_humidity_2m) AS humidity,
         unnest(hourly.windspeed_10m) AS wind_speed, unnest(hourly.cloudcover) AS cloud_cover
  FROM p
), flat AS (
  SELECT payload_id, CAST(strptime(t, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS timestamp,
         solar_radiation, direct_normal_irradiance, temperature, humidity, wind_speed, cloud_cover,
         latitude, longitude, city, data_type, fetch_timestamp
  FROM z
)
"""

WEATHER_HISTORY_SQL = FLAT_HOURS_SQL.format(data_type="historical") + """
SELECT *, strftime(timestamp, '%Y') AS year, strftime(timestamp, '%m') AS month,
       strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour
FROM flat
"""

WEATHER_FORECAST_SQL = FLAT_HOURS_SQL.format(data_type="forecast") + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, latitude, longitude, timestamp
                               ORDER BY fetch_timestamp DESC, payload_id DESC) AS rn
  FROM flat
)
SELECT payload_id, timestamp, solar_radiation, direct_normal_irradiance, temperature, humidity,
       wind_speed, cloud_cover, latitude, longitude, city, data_type, fetch_timestamp,
       strftime(timestamp, '%Y') AS year, strftime(timestamp, '%m') AS month,
       strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour
FROM ranked WHERE rn = 1
"""

FACT_WEATHER_DAILY_SQL = FLAT_HOURS_SQL.format(data_type="historical") + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY fetch_timestamp DESC, payload_id DESC) AS rn
  FROM flat WHERE city = 'Tel Arvona'
)
SELECT CAST(timestamp AS DATE) AS weather_date, avg(temperature) AS temperature_celsius,
       avg(humidity) AS humidity_percentage, avg(solar_radiation) AS solar_radiation
FROM ranked WHERE rn = 1 GROUP BY 1
"""
