"""Dimensions of the marts layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_tpu(facts: Sequence[DataFrame]) -> DataFrame:
    """Every TPU id seen in the given facts, with display name ``TPU-<id>``.

    Each fact is reduced to its distinct ids first (a partial aggregate), so the
    union that follows carries one row per fact task and id.
    """
    ids = None
    for fact in facts:
        distinct = fact.where(F.col("tpu_id").isNotNull()).select(F.col("tpu_id").cast("int")).distinct()
        ids = distinct if ids is None else ids.unionByName(distinct)
    return ids.distinct().select("tpu_id", F.concat(F.lit("TPU-"), F.col("tpu_id").cast("string")).alias("tpu_name"))


def dim_reactor(density_fact: DataFrame) -> DataFrame:
    """Every (TPU, reactor) seen in the daily density fact, with its first and last
    measurement day, number of measured days and display name ``TPU-<t>/R<rr>``."""
    return (
        density_fact.where(F.col("tpu_id").isNotNull() & F.col("reactor_id").isNotNull())
        .groupBy("tpu_id", "reactor_id")
        .agg(
            F.min("measurement_date").alias("first_measurement_date"),
            F.max("measurement_date").alias("last_measurement_date"),
            F.count(F.lit(1)).alias("measured_days"),
        )
        .withColumn(
            "reactor_name",
            F.format_string("TPU-%d/R%02d", F.col("tpu_id"), F.col("reactor_id")),
        )
    )


def dim_tpu_sql(fact_sqls: dict[str, str]) -> str:
    """Reference SQL (DuckDB) of the TPU dimension over the given fact queries."""
    unions = " UNION ".join(f"SELECT tpu_id FROM ({sql}) WHERE tpu_id IS NOT NULL" for sql in fact_sqls.values())
    return f"SELECT tpu_id, 'TPU-' || CAST(tpu_id AS VARCHAR) AS tpu_name FROM ({unions})"
