"""Incremental ingestion with Structured Streaming.

Newly landed files are picked up by a file source, shaped with the same
operators as the batch jobs and appended to a partitioned Parquet sink.  The
checkpoint records which files were taken and which micro-batches were
committed; the file sink's own log makes each commit atomic.  A stopped job
restarted on the same checkpoint resumes where it left off: every arrived row
lands exactly once, however often the job was stopped.

Jobs run with ``availableNow`` triggers by default: each run drains what has
arrived and stops, which suits a scheduled refresh; pass ``processing_time``
to keep a job running continuously instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from culturelake.functions.calendar import utc_date
from culturelake.operators import particles
from culturelake.sinks.writers import path_exists

PARTICLE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def _start(
    df: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    partition_by: list[str],
    processing_time: str | None,
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(*partition_by)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _files(reader: DataStreamReader, max_files_per_trigger: int | None) -> DataStreamReader:
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def density_batches(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed density batches as a stream, oldest files first, with load_date."""
    stream = _files(spark.readStream.schema(schema), max_files_per_trigger).parquet(landing_dir)
    return stream.withColumn("load_date", utc_date(F.col("ingested_at")))


def ingest_density(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append landed density rows to a bronze sink partitioned by load_date.

    All files that have arrived form one micro-batch unless ``max_files_per_trigger`` says otherwise.
    """
    stream = density_batches(spark, landing_dir, schema, max_files_per_trigger)
    query = _start(stream, sink_dir, checkpoint_dir, ["load_date"], processing_time)
    if not processing_time:
        query.awaitTermination()
    return query


def ingest_particles(
    spark: SparkSession,
    landing_dir: str,
    landed_files: DataFrame | Callable[[], DataFrame],
    sink_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add parsed particle rows to a bronze sink, by arrival and processing date.

    Qualification and lineage come from the file listing, which may only grow; pass a
    function to have it read anew for every micro-batch.  Lines whose file isn't listed yet
    are queued beside the checkpoint.  The stream reads that queue too, so they come again
    in the next micro-batch (or the next run) until their file is listed.  Which files wait
    is settled once per micro-batch, and each micro-batch writes a folder of its own: a
    repeated one writes the same rows again.  The processing date is the UTC date of each
    file's modification time.
    """
    beside = checkpoint_dir.rstrip("/")
    queue, decisions = f"{beside}_queue", f"{beside}_decisions"

    def take(lines: DataFrame, batch: int) -> None:
        listing = landed_files() if callable(landed_files) else landed_files
        decision = f"{decisions}/batch_{batch}"
        if not path_exists(spark, f"{decision}/_SUCCESS"):
            unlisted = lines.select("file_path").distinct().join(listing.select(F.col("path").alias("file_path")), "file_path", "left_anti")
            unlisted.write.mode("overwrite").parquet(decision)
        waiting = spark.read.schema("file_path string").parquet(decision)
        if not waiting.isEmpty():
            lines.join(waiting, "file_path", "left_semi").write.mode("overwrite").parquet(f"{queue}/batch_{batch}")
        ready = lines.join(waiting, "file_path", "left_anti")
        rows = particles.particle_rows(ready, particles.particle_files(listing), date_of="file_time")
        rows.write.mode("overwrite").partitionBy("processing_date").option("partitionOverwriteMode", "static").parquet(
            f"{sink_dir}/arrival=batch_{batch}"
        )

    if not path_exists(spark, queue):
        spark.createDataFrame([], PARTICLE_LINE_SCHEMA).write.parquet(f"{queue}/start")
    source = lambda path: _files(spark.readStream.schema(PARTICLE_LINE_SCHEMA), max_files_per_trigger).option("recursiveFileLookup", "true").parquet(path)
    lines = source(landing_dir).unionByName(source(queue))
    writer = lines.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
    if not processing_time:
        query.awaitTermination()
    return query
