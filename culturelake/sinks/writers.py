"""Lake and warehouse writers.

Every partitioned write uses one shape: rows are rebalanced on the partition keys in
one shuffle, then written with ``partitionBy`` in overwrite mode and
``partitionOverwriteMode=dynamic``, so a rerun replaces exactly the partitions it
touches and leaves the others alone.  Adaptive execution sizes the tasks from the
shuffled bytes: a hot day or reactor is split over several tasks and files, and small
partitions share a task but stay one file each.  The input is computed once.
Each write carries the full contents of the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from culturelake.session import settings

# Timestamp layouts for text files: microseconds kept, zoned instants with offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Nulls are written as nothing and empty text as two quotes; a null marker that no text holds tells them apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00"}

ROWS_PER_CSV_FILE = 250_000

#: Shuffle partitions of a partitioned write, before adaptive execution joins small ones.
SHUFFLE_PARTITIONS = 1000

#: Write options for datasets of many files.  On local disks (``file:``) Hadoop also writes a checksum file
#: for each, and starts four processes instead of one to set permissions.  Other stores are not affected.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

TABLE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def spread_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring the rows of each key together, large keys in several tasks of
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``."""
    return df.hint("rebalance", *keys)


def several_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Let adaptive execution keep more and smaller tasks while a partitioned dataset is written.

    With little data in many partitions, creating the files takes far longer than filling them,
    so a few tasks a core of at least 64 KB share that work.  Rows are shuffled finely: a shuffle
    partition too large for one task is split, and each part writes a file for every key in it.
    """
    prefix = "spark.sql.adaptive.coalescePartitions"
    return settings(
        spark,
        {
            f"{prefix}.minPartitionSize": "64k",
            f"{prefix}.minPartitionNum": str(4 * spark.sparkContext.defaultParallelism),
            f"{prefix}.initialPartitionNum": str(max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))),
        },
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that ``path`` names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    whole: Sequence[object] = (),
    together: Sequence[str] = (),
) -> None:
    """Write ``df`` under ``path`` partitioned by ``keys``, replacing only touched partitions.

    ``whole`` lists values of the first key whose folder is replaced entirely, with
    partitions below it that ``df`` no longer has.  Each takes a job of its own.

    ``together`` names the keys whose rows share a task (default: all keys).  With many small
    partitions, leave out the last key: each task creates the folders above its partitions anew.
    """

    def save(rows: DataFrame, folder: str, by: Sequence[str], mode: str) -> None:
        shared = [key for key in by if key in together] or by
        writer = spread_by_keys(rows, shared).write if by else rows.write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", mode).options(**MANY_FILES, **(options or {})).format(fmt)
        (writer.partitionBy(*by) if by else writer).save(folder)

    with several_tasks(df.sparkSession):
        for value in whole:
            save(df.where(F.col(keys[0]) == F.lit(value)).drop(keys[0]), f"{path}/{keys[0]}={value}", keys[1:], "static")
        save(df.where(F.coalesce(~F.col(keys[0]).isin(*whole), F.lit(True))) if whole else df, path, keys, "dynamic")


def replace_dataset(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Make the dataset under ``path`` exactly ``df``, partitioned by ``keys``, and read it back.

    Partitions that ``df`` no longer has go too.
    """
    with several_tasks(df.sparkSession):
        writer = spread_by_keys(df, keys).write.mode("overwrite").option("partitionOverwriteMode", "static").options(**MANY_FILES)
        writer.partitionBy(*keys).parquet(path)
    schema = T.StructType([f for f in df.schema.fields if f.name not in keys] + [df.schema[k] for k in keys])
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", options: dict[str, str] | None = None) -> None:
    """CSV files with one header line and no row index column.

    A file with line breaks in its text is read by one task, so large tables take more files, not larger ones.
    """
    df.write.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).mode(mode).options(**CSV_OPTIONS).options(**(options or {})).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the given column types."""
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .options(**(options or {}))
        .csv(path)
    )


def load_to_table(df: DataFrame, table: str, mode: str = "replace", location: str | None = None) -> None:
    """Load ``df`` into a named table: ``replace`` (default), ``append`` or ``fail``.

    ``fail`` refuses an existing table.  With ``location`` the table's files
    live there (a shared folder) instead of the session's warehouse.
    """
    if mode not in TABLE_MODES:
        raise ValueError(f"mode must be one of {sorted(TABLE_MODES)}")
    writer = df.write.mode(TABLE_MODES[mode]).format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)

