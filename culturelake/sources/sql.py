"""Caller SQL over the warehouse: registered views and named parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, query: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a SELECT with named ``:param`` bindings; values are bound, never spliced in."""
    return spark.sql(query, args=dict(params or {}))


def query_over(
    spark: SparkSession, views: Mapping[str, DataFrame], query: str, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Run ``query`` over ``views`` registered under their names for this query only.

    The result is analyzed while the views exist and keeps their plans; the views
    are dropped afterwards so they never shadow stored tables of the same name.
    """
    register_views(views)
    try:
        return sql_query(spark, query, params)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
