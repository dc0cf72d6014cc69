"""Reading lake datasets and landed CSV batches."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from culturelake.operators.density import REQUIRED_COLUMNS
from culturelake.session import settings

#: CSV files up to this size are read as a whole.
WHOLE_FILE_BYTES = 16 << 20
#: Many small folders are listed by a few tasks, not by one task each.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def read_lake_range(
    spark: SparkSession, path: str, schema: T.StructType, column: str, from_value, to_value
) -> DataFrame:
    """Rows of a lake dataset with ``from_value <= column < to_value``.

    The explicit schema keeps partition values typed as declared (a padded
    ``07`` stays text); a range on a partition column prunes folders.
    """
    c = F.col(column)
    lo = F.lit(from_value).cast(schema[column].dataType)
    hi = F.lit(to_value).cast(schema[column].dataType)
    return spark.read.schema(schema).parquet(path).where((c >= lo) & (c < hi))


# A field of a CSV line that starts with a comma: quoted text, in which two quotes stand for one, or text up to the next comma.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as they stand there, quotes included."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(F.contains(line, F.lit('"')), fields).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """The text of a CSV field; an empty field is NULL."""
    unquoted = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def field_positions(header: Column, columns: Sequence[str]) -> Column:
    """Where a header line names each column, from 1; NULL for a column that it lacks."""
    names = F.transform(csv_fields(header), field_text)
    return F.array(*[F.nullif(F.array_position(names, F.lit(name)).cast("int"), F.lit(0)) for name in columns])


def bind_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns of CSV lines (``line``), each found at its place (``positions``) in the line.

    A quoted field may hold commas and quotes, but no line break.
    """
    # As the output of a generator, the fields are split once, whatever filters follow.
    split = lines.select("positions", F.explode(F.array(csv_fields(F.col("line")))).alias("fields"))
    field = lambda i: F.try_element_at("fields", F.get("positions", F.lit(i)))
    return split.select(*[field_text(field(i)).alias(name) for i, name in enumerate(columns)])


def split_files(files: DataFrame) -> DataFrame:
    """The header and the lines of each CSV file that was read as one text."""
    # The header is found without splitting the file, for readers that need only the headers.
    header = F.regexp_extract("value", "^\ufeff?([^\r\n]*)", 1)
    text = F.regexp_replace("value", "^\ufeff", "")
    return files.select(header.alias("header"), F.split(text, "\r\n?|\n").alias("lines"))


def file_lines(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The data lines of :func:`split_files`, each with the positions of ``columns``."""
    data = F.array_remove(F.array_remove("lines", F.col("header")), "")
    return files.select(field_positions(F.col("header"), columns).alias("positions"), F.explode(data).alias("line"))


def read_text_csv(
    spark: SparkSession, paths: Sequence[str] | str, required: Sequence[str] = REQUIRED_COLUMNS, recursive: bool = True
) -> DataFrame:
    """Read CSV batches with headers into text columns, binding columns by header name.

    Files may list their columns in different orders or carry extra columns.  Every value is
    the field's text; an empty field is NULL.  A small file is read as a whole, its header with
    it.  Files over ``WHOLE_FILE_BYTES`` (or Spark's partition size) are read as lines, split over
    tasks, and get their headers by a join.  Only the distinct headers reach Spark's driver.
    Raises when a required column is absent.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    paths = [paths] if isinstance(paths, str) else list(paths)
    limit = min(WHOLE_FILE_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    with settings(spark, LISTING):
        small = split_files(reader.text(paths, wholetext=True).where(F.col("_metadata.file_size") <= limit))
        large = reader.text(paths).where(F.col("_metadata.file_size") > limit)
    lines = large.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), (F.col("_metadata.file_block_start") == 0).alias("first_block"),
        F.monotonically_increasing_id().alias("place"),
    )
    headers = lines.where("first_block").groupBy("file").agg(F.min_by("line", "place").alias("header"))
    found = [[row.header for row in part.select("header").distinct().collect()] for part in (small, headers)]
    names = [next(csv.reader([layout])) for layout in dict.fromkeys(found[0] + found[1])]
    for columns in names:
        if missing := [c for c in required if c not in columns]:
            raise ValueError(f"Missing required columns: {missing} in a batch with the columns {columns}")
    columns = list(dict.fromkeys(c for columns in names for c in columns))
    data = file_lines(small, columns)
    if found[1]:
        placed = headers.withColumn("positions", field_positions(F.col("header"), columns))
        split = lines.join(F.broadcast(placed), "file").where("line <> '' AND NOT (first_block AND line = header)").select("positions", "line")
        data = data.unionByName(split) if found[0] else split
    return bind_fields(data, columns)


def stream_text_csv(spark: SparkSession, path: str, columns: Sequence[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed CSV batches as a stream of text columns bound by header name, as :func:`read_text_csv` reads them.

    A batch file is taken as a whole by one task, which finds the header in it.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    with settings(spark, LISTING):
        files = reader.text(path, wholetext=True)
    return bind_fields(file_lines(split_files(files), columns), columns)
