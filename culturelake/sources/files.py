"""Listings of landed files: inventory and partition health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that are not data: empty markers, hidden and underscore files, partial
# downloads, backups, temporary exports and office lock files.
CLUTTER_PATTERN = r"(^[._])|(\.crdownload$)|(\.bak$)|(\.tmp$)|(^~\$)"


def file_inventory(landed_files: DataFrame, as_of: Column, prefix: str = "", max_age_days: int = 30) -> DataFrame:
    """Non-empty files under ``prefix`` with size, age in whole days (rounded down,
    negative for later files) and an old-file flag; old files are kept."""
    micros = F.timestamp_diff("MICROSECOND", F.col("modified_at"), as_of)
    age = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    rows = landed_files.where(F.col("path").startswith(prefix) & (F.col("size_bytes") > 0))
    return rows.select("path", "size_bytes", age.alias("age_days")).withColumn(
        "is_old", F.col("age_days") > max_age_days
    )


def partition_health(landed_files: DataFrame, small_file_bytes: int = 1024) -> DataFrame:
    """Per landed folder: file counts, empty and clutter files, size distribution
    and the newest modification; dated folders (``.../yyyy-MM-dd``) also report
    the days of their series that have no folder at all.

    status: ``missing`` (no folder for that day), ``empty_files``, ``small_files``
    (median below ``small_file_bytes``) or ``ok``.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    files = landed_files.select(
        folder.alias("folder"),
        name.alias("name"),
        "size_bytes",
        "modified_at",
        name.rlike(CLUTTER_PATTERN).alias("is_clutter"),
    )
    stats = files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        F.count_if("is_clutter").alias("n_clutter"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("size_bytes").alias("min_bytes"),
        F.percentile_approx("size_bytes", 0.5).alias("median_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    day_text = F.regexp_extract("folder", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1)
    dated = stats.withColumns(
        {"series": F.regexp_extract("folder", r"^(.*)/[0-9]{4}-[0-9]{2}-[0-9]{2}$", 1),
         "partition_date": F.when(day_text != "", F.try_to_date(day_text, "yyyy-MM-dd"))}
    )
    spans = dated.where(F.col("partition_date").isNotNull()).groupBy("series").agg(
        F.min("partition_date").alias("first_day"), F.max("partition_date").alias("last_day")
    )
    days = spans.select("series", F.explode(F.sequence("first_day", "last_day")).alias("partition_date"))
    present = dated.where(F.col("partition_date").isNotNull()).select("series", "partition_date")
    missing = days.join(present, ["series", "partition_date"], "left_anti").select(
        F.concat_ws("/", "series", F.date_format("partition_date", "yyyy-MM-dd")).alias("folder"),
        "partition_date",
        *[F.lit(0).cast("bigint").alias(c) for c in ("n_files", "n_empty", "n_clutter", "total_bytes")],
        *[F.lit(None).cast("bigint").alias(c) for c in ("min_bytes", "median_bytes", "max_bytes")],
        F.lit(None).cast("timestamp").alias("last_modified"),
    )
    report = dated.drop("series").unionByName(missing)
    status = (
        F.when(F.col("n_files") == 0, "missing")
        .when(F.col("n_empty") > 0, "empty_files")
        .when(F.col("median_bytes") < small_file_bytes, "small_files")
        .otherwise("ok")
    )
    return report.withColumn("status", status)


FILE_INVENTORY_SQL = """
SELECT path, size_bytes,
       CAST(floor((epoch_us(TIMESTAMPTZ '{as_of}+00') - epoch_us(modified_at)) / 86400000000.0) AS BIGINT) AS age_days,
       floor((epoch_us(TIMESTAMPTZ '{as_of}+00') - epoch_us(modified_at)) / 86400000000.0) > 30 AS is_old
FROM landed_files WHERE starts_with(path, '{prefix}') AND size_bytes > 0
"""

