"""Ordered look-back that survives hot partitions.

A plain ``lag`` over ``Window.partitionBy(keys)`` sends every row of a key to one
task.  When one reactor holds a large share of all readings that task becomes the
job.  :func:`previous_in_order` splits each key into buckets (a coarsening of the
leading sort columns, for example the day and hour of a reading), runs the lag
inside each bucket, and carries the last value of the preceding bucket across the
bucket border through a small per-bucket summary.  The result equals the plain
window exactly; only the bucket summary, one row per bucket, is ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    bucket_by: Sequence[tuple[str, Column]],
    out: str = "prev",
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``partition_by`` key.

    Rows are ordered ascending by ``order_by`` (NULLs first, as Spark sorts).
    ``bucket_by`` holds (name, expression) pairs whose values must never decrease
    along that order; each bucket is windowed on its own.  Partition and bucket
    values must not be NULL: the carry is joined back on plain equality so the
    windowed rows keep their partitioning and only the small carry table moves.
    Rows that tie on every ``order_by`` column must be interchangeable for the
    result to be deterministic.
    """
    bucket_names = [name for name, _ in bucket_by]
    tagged = df.withColumns({name: expr for name, expr in bucket_by})

    inner = Window.partitionBy(*partition_by, *bucket_names).orderBy(*order_by)
    rows = tagged.withColumns(
        {"_prev_in_bucket": F.lag(value).over(inner), "_bucket_row": F.row_number().over(inner)}
    )

    last = tagged.groupBy(*partition_by, *bucket_names).agg(
        F.max_by(F.col(value), F.struct(*order_by)).alias("_bucket_last")
    )
    outer = Window.partitionBy(*partition_by).orderBy(*bucket_names)
    keys = [*partition_by, *bucket_names]
    carry = last.select(*keys, F.lag("_bucket_last").over(outer).alias("_carry"))
    joined = rows.join(carry, on=keys, how="left")
    result = joined.withColumn(
        out, F.when(F.col("_bucket_row") == 1, F.col("_carry")).otherwise(F.col("_prev_in_bucket"))
    )
    return result.drop("_prev_in_bucket", "_bucket_row", "_carry", *bucket_names)
