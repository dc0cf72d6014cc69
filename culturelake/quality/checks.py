"""Data-quality checks for sources and models.

Row-level checks return the failing rows or groups; an empty result is a pass.
Counters that can share a scan are fused into one aggregate per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culturelake.functions.bands import freshness_status, load_status
from culturelake.functions.calendar import whole_seconds_between
from culturelake.functions.values import null_nan
from culturelake.operators.density import DENSITY_RANGE, REACTOR_RANGE, REQUIRED_COLUMNS, TPU_RANGE
from culturelake.operators.sensors import pooled_count, sensor_columns, sensor_values


def _keys_present() -> Column:
    return F.col("date").isNotNull() & F.col("tpu").isNotNull() & F.col("reactor").isNotNull()


def validate_density(df: DataFrame) -> DataFrame:
    """One-row validation report: is_valid, errors, warnings, row_count, column_count.

    Missing required columns are an error; invalid and out-of-range values only
    warn.  Every counter comes from one aggregate over the input.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    n_cols = F.lit(len(df.columns)).cast("int")
    if missing:
        message = "Missing required columns: [" + ", ".join(f"'{c}'" for c in missing) + "]"
        return df.agg(
            F.lit(False).alias("is_valid"),
            F.array(F.lit(message)).alias("errors"),
            F.array().cast("array<string>").alias("warnings"),
            F.count(F.lit(1)).alias("row_count"),
            n_cols.alias("column_count"),
        )
    d = null_nan(F.col("algae_density").cast("double"))
    counters = [
        ("invalid dates found", F.col("date").isNull()),
        ("invalid TPU values found", F.col("tpu").isNull()),
        ("TPU values out of range", ~F.col("tpu").between(*TPU_RANGE)),
        ("invalid reactor values found", F.col("reactor").isNull()),
        ("reactor values out of range", ~F.col("reactor").between(*REACTOR_RANGE)),
        ("invalid density values found", d.isNull()),
        ("density values out of range", ~d.between(*DENSITY_RANGE)),
    ]
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_n{i}") for i, (_, cond) in enumerate(counters)],
    )
    warnings = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"_n{i}") > 0, F.concat(F.col(f"_n{i}").cast("string"), F.lit(" " + text)))
                for i, (text, _) in enumerate(counters)
            ]
        )
    )
    return counts.select(
        F.lit(True).alias("is_valid"),
        F.array().cast("array<string>").alias("errors"),
        warnings.alias("warnings"),
        "row_count",
        n_cols.alias("column_count"),
    )


def completeness_report(readings: DataFrame, wide: DataFrame) -> DataFrame:
    """Per source: total_records, non_null_timestamps, non_null_density, completeness_pct.

    The sensor source counts one record per scan and sensor column without
    unpivoting: each count is a sum over columns of one aggregate.
    """
    flow = readings.where(_keys_present()).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("measured_at").alias("non_null_timestamps"),
        F.count(null_nan(F.col("algae_density"))).alias("non_null_density"),
    ).select(F.lit("flowcam_data").alias("table_name"), "*")
    k = len(sensor_columns(wide))
    temp_count = pooled_count(wide, "_temp")
    scada = wide.agg(
        (F.count(F.lit(1)) * k).cast("bigint").alias("total_records"),
        (F.count("DateTime") * k).cast("bigint").alias("non_null_timestamps"),
        temp_count.cast("bigint").alias("non_null_density"),
    ).select(F.lit("scada_data").alias("table_name"), "*")
    both = flow.unionByName(scada)
    return both.withColumn(
        "completeness_pct",
        F.try_divide(F.col("non_null_timestamps").cast("double"), F.col("total_records").cast("double")) * F.lit(100.0),
    )


def _profile(values: DataFrame, metric: str) -> DataFrame:
    return values.agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.stddev_samp("value").alias("std_dev"),
    ).select(F.lit(metric).alias("metric"), "*")


def range_profile(readings: DataFrame, wide: DataFrame) -> DataFrame:
    """min, max, mean and sample standard deviation of density and sensor temperature."""
    dens = readings.where(_keys_present()).select(null_nan(F.col("algae_density")).alias("value"))
    return _profile(dens, "flowcam_density").unionByName(_profile(sensor_values(wide, "_temp"), "scada_temperature"))


def duplicate_report(readings: DataFrame) -> DataFrame:
    """(measured_at, density) pairs occurring more than once, largest count first."""
    rows = readings.where(_keys_present()).select(
        F.col("measured_at").alias("measurement_timestamp"),
        null_nan(F.col("algae_density")).alias("cell_density"),
    )
    return (
        rows.groupBy("measurement_timestamp", "cell_density")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc())
    )


def freshness_report(readings: DataFrame, wide: DataFrame, as_of: Column) -> DataFrame:
    """Per source: latest_record, whole seconds since, and a freshness status."""
    flow = readings.where(_keys_present()).agg(F.max("measured_at").alias("latest_record"))
    scada = wide.agg(F.max("DateTime").alias("latest_record"))
    both = flow.select(F.lit("flowcam").alias("data_source"), "latest_record").unionByName(
        scada.select(F.lit("scada").alias("data_source"), "latest_record")
    )
    age = whole_seconds_between(F.col("latest_record"), as_of.cast("timestamp_ntz"))
    return both.withColumn("time_since_last_update_seconds", age).withColumn(
        "freshness_status", freshness_status(F.col("time_since_last_update_seconds"))
    )


def consistency_report(readings: DataFrame) -> DataFrame:
    """Per day of measured_at: records vs distinct timestamps, newest day first."""
    rows = readings.where(_keys_present())
    daily = rows.groupBy(F.col("measured_at").cast("date").alias("check_date")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.countDistinct("measured_at").alias("unique_timestamps"),
    )
    status = F.when(F.col("record_count") == F.col("unique_timestamps"), "Consistent").otherwise(
        "Inconsistent - Duplicates Found"
    )
    return daily.withColumn("consistency_status", status).orderBy(F.col("check_date").desc())


def check_not_null(df: DataFrame, columns: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """One row per input row and listed column that is NULL in it (one scan)."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(F.explode(names).alias("column_name"), *ids)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring in more than one row; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``values``, with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_accepted_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose ``column`` lies outside [low, high]; NULLs pass."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c < low) | (c > high)))


def density_sensor_ranges(density_fact: DataFrame, sensor_fact: DataFrame) -> DataFrame:
    """The declared range tests of the daily density (0-5) and sensor (0-1,000,000) means."""
    dens = check_accepted_range(density_fact, "avg_algae_density", 0, 5).select(
        F.lit("fact_density_daily.avg_algae_density").alias("test_name"),
        F.col("measurement_date").cast("date").alias("measurement_date"),
        "tpu_id",
        F.col("reactor_id").cast("string").alias("item"),
        F.col("avg_algae_density").alias("value"),
    )
    sens = check_accepted_range(sensor_fact, "avg_value", 0, 1_000_000).select(
        F.lit("fact_sensor_daily.avg_value").alias("test_name"),
        F.col("measurement_date").cast("date").alias("measurement_date"),
        "tpu_id",
        F.col("parameter_name").alias("item"),
        F.col("avg_value").alias("value"),
    )
    return dens.unionByName(sens)


def check_relationships(children: dict[str, DataFrame], parent: DataFrame, key: str = "tpu_id") -> DataFrame:
    """Per child, non-null ``key`` values missing from ``parent``, with row counts.

    Each child is reduced to (id, count) before the anti join, so only one row
    per id and task travels.
    """
    out = None
    for name, child in children.items():
        counts = (
            child.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("int").alias(key))
            .agg(F.count(F.lit(1)).alias("n_records"))
        )
        orphans = counts.join(parent.select(F.col(key).cast("int").alias(key)), on=key, how="left_anti")
        rows = orphans.select(F.lit(name).alias("fact_name"), key, "n_records")
        out = rows if out is None else out.unionByName(rows)
    return out


def source_freshness(loads: dict[str, Column], tables: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Per source, the newest load time, whole seconds since and pass / warn / error."""
    out = None
    for name, table in tables.items():
        row = table.agg(F.max(loads[name]).alias("loaded_at")).select(F.lit(name).alias("source"), "loaded_at")
        out = row if out is None else out.unionByName(row)
    age = whole_seconds_between(F.col("loaded_at"), as_of.cast("timestamp"))
    return out.withColumn("age_seconds", age).withColumn("status", load_status(F.col("age_seconds")))


def density_suite(batch: DataFrame) -> DataFrame:
    """The default density suite: one row per check with unexpected_count and success.

    Range checks count non-null values outside the inclusive valid ranges (NaN
    densities count as NULL); the required-columns check counts absent columns.
    """
    missing = sum(1 for c in REQUIRED_COLUMNS if c not in batch.columns)
    checks = []
    if "tpu" in batch.columns:
        checks.append(("tpu_range", ~F.col("tpu").between(*TPU_RANGE)))
    if "reactor" in batch.columns:
        checks.append(("reactor_range", ~F.col("reactor").between(*REACTOR_RANGE)))
    if "algae_density" in batch.columns:
        checks.append(("density_range", ~null_nan(F.col("algae_density").cast("double")).between(*DENSITY_RANGE)))
    counts = batch.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks]
    ) if checks else batch.agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.array(
        F.struct(F.lit("required_columns").alias("check_name"), F.lit(missing).cast("bigint").alias("unexpected_count")),
        *[F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("unexpected_count")) for name, _ in checks],
    )
    return counts.select(F.inline(rows)).withColumn("success", F.col("unexpected_count") == 0)


VALIDATE_DENSITY_SQL = """
WITH c AS (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE date IS NULL) AS n1,
         count(*) FILTER (WHERE tpu IS NULL) AS n2,
         count(*) FILTER (WHERE tpu < 1 OR tpu > 10) AS n3,
         count(*) FILTER (WHERE reactor IS NULL) AS n4,
         count(*) FILTER (WHERE reactor < 1 OR reactor > 20) AS n5,
         count(*) FILTER (WHERE algae_density IS NULL OR isnan(algae_density)) AS n6,
         count(*) FILTER (WHERE NOT isnan(algae_density) AND (algae_density < 0 OR algae_density > 3)) AS n7
  FROM density_readings
)
SELECT true AS is_valid, CAST([] AS VARCHAR[]) AS errors,
       list_filter([
         CASE WHEN n1 > 0 THEN n1 || ' invalid dates found' END,
         CASE WHEN n2 > 0 THEN n2 || ' invalid TPU values found' END,
         CASE WHEN n3 > 0 THEN n3 || ' TPU values out of range' END,
         CASE WHEN n4 > 0 THEN n4 || ' invalid reactor values found' END,
         CASE WHEN n5 > 0 THEN n5 || ' reactor values out of range' END,
         CASE WHEN n6 > 0 THEN n6 || ' invalid density values found' END,
         CASE WHEN n7 > 0 THEN n7 || ' density values out of range' END], lambda x: x IS NOT NULL) AS warnings,
       row_count, 8 AS column_count
FROM c
"""

_KEYS = "date IS NOT NULL AND tpu IS NOT NULL AND reactor IS NOT NULL"
_DENS = "CASE WHEN isnan(algae_density) THEN NULL ELSE algae_density END"

DUPLICATE_REPORT_SQL = f"""
SELECT measured_at AS measurement_timestamp, {_DENS} AS cell_density, count(*) AS duplicate_count
FROM density_readings WHERE {_KEYS}
GROUP BY 1, 2 HAVING count(*) > 1
"""

CONSISTENCY_REPORT_SQL = f"""
SELECT CAST(measured_at AS DATE) AS check_date, count(*) AS record_count,
       count(DISTINCT measured_at) AS unique_timestamps,
       CASE WHEN count(*) = count(DISTINCT measured_at) THEN 'Consistent'
            ELSE 'Inconsistent - Duplicates Found' END AS consistency_status
FROM density_readings WHERE {_KEYS} GROUP BY 1
"""

CHECK_NOT_NULL_SQL = """
SELECT column_name, reading_id, measured_at, source_file FROM (
  SELECT 'date' AS column_name, reading_id, measured_at, source_file FROM density_readings WHERE date IS NULL
  UNION ALL SELECT 'tpu', reading_id, measured_at, source_file FROM density_readings WHERE tpu IS NULL
  UNION ALL SELECT 'reactor', reading_id, measured_at, source_file FROM density_readings WHERE reactor IS NULL
  UNION ALL SELECT 'algae_density', reading_id, measured_at, source_file FROM density_readings WHERE algae_density IS NULL
)
"""

CHECK_UNIQUE_SQL = """
SELECT reading_id AS value, count(*) AS n_records FROM density_readings
WHERE reading_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT measured_at, tpu, reactor, count(*) AS n_records FROM density_readings
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

RANGE_PROFILE_SQL = f"""
WITH w AS (SELECT COLUMNS('_temp$') FROM sensor_wide WHERE DateTime IS NOT NULL),
t AS (SELECT v FROM w UNPIVOT (v FOR n IN (COLUMNS(*))))
SELECT 'flowcam_density' AS metric, min(d) AS min_value, max(d) AS max_value, avg(d) AS avg_value,
       stddev_samp(d) AS std_dev
FROM (SELECT {_DENS} AS d FROM density_readings WHERE {_KEYS})
UNION ALL
SELECT 'scada_temperature', min(v), max(v), avg(v), stddev_samp(v) FROM t
"""

COMPLETENESS_REPORT_SQL = f"""
WITH w AS (SELECT * EXCLUDE (LightSensor, Tank50_Temp, Tank50_Conductivity, Tank50_Level) FROM sensor_wide),
long AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (v FOR parameter_name IN (COLUMNS(* EXCLUDE (DateTime))))),
r AS (
  SELECT 'flowcam_data' AS table_name, count(*) AS total_records, count(measured_at) AS non_null_timestamps,
         count({_DENS}) AS non_null_density
  FROM density_readings WHERE {_KEYS}
  UNION ALL
  SELECT 'scada_data', count(*), count(DateTime), count(v) FILTER (WHERE parameter_name LIKE '%\\_temp' ESCAPE '\\')
  FROM long
)
SELECT table_name, total_records, non_null_timestamps, non_null_density,
       non_null_timestamps / nullif(total_records, 0) * 100.0 AS completeness_pct
FROM r
"""

FRESHNESS_REPORT_SQL = f"""
WITH r AS (
  SELECT 'flowcam' AS data_source, max(measured_at) AS latest_record FROM density_readings WHERE {_KEYS}
  UNION ALL SELECT 'scada', max(DateTime) FROM sensor_wide
), a AS (
  SELECT data_source, latest_record,
         CAST(floor((epoch_us(TIMESTAMP '{{as_of}}') - epoch_us(latest_record)) / 1000000.0) AS BIGINT) AS age
  FROM r
)
SELECT data_source, latest_record, age AS time_since_last_update_seconds,
       CASE WHEN age < 3600 THEN 'Fresh' WHEN age < 86400 THEN 'Stale' ELSE 'Very Stale' END AS freshness_status
FROM a
"""

SOURCE_FRESHNESS_SQL = """
WITH r AS (
  SELECT 'density' AS source, max(ingested_at) AS loaded_at FROM density_readings
  UNION ALL SELECT 'weather', max(fetch_timestamp) FROM weather_payloads
  UNION ALL SELECT 'files', max(modified_at) FROM landed_files
), a AS (
  SELECT source, loaded_at,
         CAST(floor((epoch_us(TIMESTAMPTZ '{as_of}+00') - epoch_us(loaded_at)) / 1000000.0) AS BIGINT) AS age_seconds
  FROM r
)
SELECT source, loaded_at, age_seconds,
       CASE WHEN age_seconds > 604800 THEN 'error' WHEN age_seconds > 172800 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""


def accepted_values_sql(fact_sql: str) -> str:
    """Reference SQL of the density-category accepted-values test."""
    return f"""
SELECT density_category AS value, count(*) AS n_records FROM ({fact_sql})
WHERE density_category IS NOT NULL AND density_category NOT IN ('Low', 'Medium', 'High')
GROUP BY 1
"""


def accepted_range_sql(density_fact_sql: str, sensor_fact_sql: str) -> str:
    """Reference SQL of the two declared range tests."""
    return f"""
SELECT 'fact_density_daily.avg_algae_density' AS test_name, CAST(measurement_date AS DATE) AS measurement_date,
       tpu_id, CAST(reactor_id AS VARCHAR) AS item, avg_algae_density AS value
FROM ({density_fact_sql}) WHERE avg_algae_density < 0 OR avg_algae_density > 5
UNION ALL
SELECT 'fact_sensor_daily.avg_value', CAST(measurement_date AS DATE), tpu_id, parameter_name, avg_value
FROM ({sensor_fact_sql}) WHERE avg_value < 0 OR avg_value > 1000000
"""


def relationships_sql(fact_sqls: dict[str, str], dim_sql: str) -> str:
    """Reference SQL of the TPU relationship test over the four facts."""
    parts = [
        f"SELECT '{name}' AS fact_name, tpu_id, count(*) AS n_records FROM ({sql}) "
        f"WHERE tpu_id IS NOT NULL AND tpu_id NOT IN (SELECT tpu_id FROM ({dim_sql})) GROUP BY tpu_id"
        for name, sql in fact_sqls.items()
    ]
    return " UNION ALL ".join(parts)
