"""Full refresh of the marts: seven stored tables from the raw sources.

Facts are written first; the TPU summary and the TPU dimension are built from
the stored facts, so no fact is computed twice and each later step starts
from a written table instead of a long lineage.  Staging and intermediate
results are never stored.  Every run replaces every table completely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culturelake.operators import density, dims
from culturelake.plans import warehouse
from culturelake.session import fresh_dir

MART_TABLES = (
    "fact_density_daily",
    "tpu_daily_density",
    "fact_sensor_daily",
    "fact_weather_daily",
    "fact_growth",
    "fact_harvest",
    "dim_tpu",
)


def qualified(spark: SparkSession, name: str) -> str:
    """``catalog.database.name`` of a table, so a temporary view never shadows it."""
    return f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"


def store(df: DataFrame, name: str, warehouse_dir: str) -> DataFrame:
    """Replace table ``name`` (files under ``warehouse_dir/name``) and return it."""
    location = f"{warehouse_dir.rstrip('/')}/{name}"
    table = qualified(df.sparkSession, name)
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(table)
    return df.sparkSession.table(table)


def build_marts(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None, readings: DataFrame | None = None) -> DataFrame:
    """Rebuild the seven mart tables and return (table_name, row_count) per table.

    ``readings`` are the density readings to build from, by default the landed ones.
    """
    root = warehouse_dir or fresh_dir(spark, "marts")
    density_fact = warehouse.fact_density_daily(spark, base_dir) if readings is None else density.fact_density_daily(readings)
    stored = {
        "fact_density_daily": store(density_fact, "fact_density_daily", root),
        "fact_sensor_daily": store(warehouse.fact_sensor_daily(spark, base_dir), "fact_sensor_daily", root),
        "fact_weather_daily": store(warehouse.fact_weather_daily(spark, base_dir), "fact_weather_daily", root),
        "fact_growth": store(warehouse.fact_growth(spark, base_dir), "fact_growth", root),
        "fact_harvest": store(warehouse.fact_harvest(spark, base_dir), "fact_harvest", root),
    }
    stored["tpu_daily_density"] = store(
        density.tpu_daily_density(stored["fact_density_daily"]), "tpu_daily_density", root
    )
    stored["dim_tpu"] = store(
        dims.dim_tpu([stored[n] for n in ("fact_density_daily", "fact_sensor_daily", "fact_growth", "fact_harvest")]),
        "dim_tpu",
        root,
    )
    counts = None
    for name in MART_TABLES:
        row = stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def build_marts_sql(fact_sqls: dict[str, str], dim_sql: str) -> str:
    """Reference SQL (DuckDB) of the row counts the refresh stores."""
    from culturelake.operators.density import TPU_DAILY_DENSITY_SQL
    from culturelake.operators.weather import FACT_WEATHER_DAILY_SQL

    sqls = {
        "fact_density_daily": fact_sqls["fact_density_daily"],
        "tpu_daily_density": TPU_DAILY_DENSITY_SQL,
        "fact_sensor_daily": fact_sqls["fact_sensor_daily"],
        "fact_weather_daily": FACT_WEATHER_DAILY_SQL,
        "fact_growth": fact_sqls["fact_growth"],
        "fact_harvest": fact_sqls["fact_harvest"],
        "dim_tpu": dim_sql,
    }
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in sqls.items())
