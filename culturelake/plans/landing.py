"""Stage a landing folder into the tables every job reads.

A farm's landing folder holds density CSV batches (``landing/density/<day>/``),
weather payload files (``landing/weather/<site>/``), particle exports
(``flowcam/``) and workbooks (``drive/``).  :func:`stage_landing` reads them with
the library's sources and writes ``density_readings``, ``weather_payloads``,
``particle_lines``, ``sheet_rows`` and ``landed_files`` as Parquet tables under
one folder, ready for the warehouse, report and ingestion jobs.  Sensor scans
come from the plant controller's database and are staged separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from culturelake.plans.lake import DENSITY_SCHEMA
from culturelake.sources.lake import read_text_csv
from culturelake.sources.landed import list_landed_files, read_particle_files, read_workbooks

HOURLY = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(n, T.ArrayType(T.DoubleType())) for n in (
        "shortwave_radiation", "direct_normal_irradiance", "temperature_2m",
        "relative_humidity_2m", "windspeed_10m", "cloudcover",
    )]
)
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("fetch_timestamp", T.TimestampType()),
        T.StructField("hourly", HOURLY),
    ]
)


def density_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Density CSV batches bound by header name and typed; NaN densities stay NaN."""
    text = read_text_csv(spark, folder)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DENSITY_SCHEMA.fields])


def weather_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Weather payload files (one JSON object per file) with the declared schema."""
    return spark.read.schema(PAYLOAD_SCHEMA).option("multiLine", "true").option("recursiveFileLookup", "true").json(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that serves it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stage_landing(spark: SparkSession, landing_root: str, out_dir: str) -> dict[str, str]:
    """Write the landed tables found under ``landing_root`` to ``out_dir``; returns their paths."""
    root = landing_root.rstrip("/")
    tables = {
        "landed_files": list_landed_files(spark, root),
        "particle_lines": read_particle_files(spark, f"{root}/flowcam").withColumn(
            "file_path", F.concat(F.lit("flowcam/"), "file_path")
        ),
        "sheet_rows": read_workbooks(spark, f"{root}/drive").withColumn("path", F.concat(F.lit("drive/"), "path")),
    }
    if path_exists(spark, f"{root}/landing/density"):
        tables["density_readings"] = density_from_csv(spark, f"{root}/landing/density")
    if path_exists(spark, f"{root}/landing/weather"):
        tables["weather_payloads"] = weather_from_json(spark, f"{root}/landing/weather")
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(paths[name])
    return paths
