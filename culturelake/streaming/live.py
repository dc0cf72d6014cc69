"""Each reactor's current density, kept up to date while CSV batches land.

The state is Spark's own: one entry per reading id tells whether a reading was counted, and
one aggregate per reactor holds the count and the newest reading.  Both are the same for any
order of arrival, so late files, repeated deliveries, other batch sizes and restarts change
nothing in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from culturelake.functions.bands import density_band3
from culturelake.operators.density import clean_density
from culturelake.session import settings
from culturelake.sources.lake import LISTING, stream_text_csv

COLUMNS = ("reading_id", "measured_at", "date", "tpu", "reactor", "algae_density")
#: The ids of all counted readings are kept on the executors' disks, not in their memory.
STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def current_densities(readings: DataFrame) -> DataFrame:
    """Per reactor: the newest valid reading, its band and the number of distinct readings.

    Works on a stream or a table.  The newest reading has the greatest ``measured_at``, then
    ``reading_id``, then density.
    """
    valid = clean_density(readings).select(
        F.col("tpu").alias("tpu_id"), F.col("reactor").alias("reactor_id"),
        F.struct("measured_at", "reading_id", "algae_density").alias("reading"), "reading_id",
    )
    keys = ["tpu_id", "reactor_id"]
    none = F.lit(None).cast(valid.schema["reading"].dataType)
    # A reading adds to the count once, but every delivery may be the newest.
    counted = valid.dropDuplicates([*keys, "reading_id"]).select(*keys, none.alias("reading"), F.lit(1).alias("new"))
    newest = valid.select(*keys, "reading", F.lit(0).alias("new"))
    state = counted.unionByName(newest).groupBy(*keys).agg(F.max("reading").alias("reading"), F.sum("new").alias("reading_count"))
    density = F.col("reading.algae_density")
    return state.select(
        *keys, F.col("reading.measured_at").alias("last_measured_at"), density.alias("current_density"),
        density_band3(density).alias("density_category"), "reading_count",
    )


def monitor_density(
    spark: SparkSession,
    landing_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch a folder of landed CSV batches and store every reactor's current density.

    Each micro-batch stores a new version, one row per reactor; :func:`stored_densities`
    reads the newest.  A run takes what has landed and stops; with ``processing_time`` it
    goes on.  Started again on the same checkpoint, it resumes where it stopped.
    """
    text = stream_text_csv(spark, landing_dir, COLUMNS, max_files_per_trigger)
    readings = text.withColumns({"reading_id": F.col("reading_id").cast("long"), "measured_at": F.col("measured_at").cast("timestamp_ntz")})

    def store(result: DataFrame, version: int) -> None:
        result.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{result_dir}/version={version}")

    writer = current_densities(readings).writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    with settings(spark, {**LISTING, **STATE}):
        query = (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
        if not processing_time:
            query.awaitTermination()
    return query


def stored_densities(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest stored version of every reactor's current density."""
    versions = spark.read.parquet(result_dir)
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(newest), "version", "left_semi").drop("version")


LIVE_DENSITY_SQL = """
WITH c AS (
  SELECT * FROM density_readings
  WHERE date IS NOT NULL AND tpu BETWEEN 1 AND 10 AND reactor BETWEEN 1 AND 20 AND NOT isnan(algae_density) AND algae_density BETWEEN 0 AND 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY tpu, reactor ORDER BY measured_at DESC, reading_id DESC, algae_density DESC) AS place FROM c
), n AS (SELECT tpu, reactor, count(DISTINCT reading_id) AS reading_count FROM c GROUP BY ALL)
SELECT tpu AS tpu_id, reactor AS reactor_id, measured_at AS last_measured_at, algae_density AS current_density,
       CASE WHEN algae_density >= 1.5 THEN 'High' WHEN algae_density >= 0.8 THEN 'Medium' ELSE 'Low' END AS density_category, reading_count
FROM r JOIN n USING (tpu, reactor) WHERE place = 1
"""
