"""All-or-nothing changes to warehouse tables.

CREATE and INSERT run as parameterized Spark SQL.  UPDATE and DELETE are
rewritten as a parameterized SELECT of the table's new contents, written to
a new location, after which the table is re-pointed there; a failure before
the switch leaves the table as it was.  This assumes one writer per table.
DELETE keeps rows whose predicate is NULL, as SQL does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from culturelake.session import fresh_dir


def execute(spark: SparkSession, statement: str, params: Mapping[str, object] | None = None) -> None:
    """Run a parameterized CREATE or INSERT statement."""
    spark.sql(statement, args=dict(params or {})).collect()


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _swap(spark: SparkSession, table: str, new_contents: DataFrame, location: str) -> None:
    new_contents.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(_quote(table))


def update(
    spark: SparkSession,
    table: str,
    assignments: Mapping[str, str],
    where: str,
    params: Mapping[str, object] | None = None,
    location: str | None = None,
) -> None:
    """``UPDATE table SET col = expr, ... WHERE where`` as one switch of the table's files."""
    cols = spark.table(table).columns
    select = ", ".join(
        f"CASE WHEN coalesce(({where}), false) THEN ({assignments[c]}) ELSE {_quote(c)} END AS {_quote(c)}"
        if c in assignments
        else _quote(c)
        for c in cols
    )
    new = spark.sql(f"SELECT {select} FROM {_quote(table)}", args=dict(params or {}))
    _swap(spark, table, new, location or fresh_dir(spark, "tables", table))


def delete(
    spark: SparkSession, table: str, where: str, params: Mapping[str, object] | None = None, location: str | None = None
) -> None:
    """``DELETE FROM table WHERE where`` as one switch of the table's files."""
    new = spark.sql(f"SELECT * FROM {_quote(table)} WHERE NOT coalesce(({where}), false)", args=dict(params or {}))
    _swap(spark, table, new, location or fresh_dir(spark, "tables", table))
