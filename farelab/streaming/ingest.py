"""Streaming trip ingestion: validate, drop repeated deliveries, append clean rows and a quarantine.

Trip files arriving in a folder are read as a file stream under the fixed
trip schema. Each record gets its first failed rule; ``dropDuplicates`` on
``trip_id`` keeps the set of seen trip ids in the query's checkpointed state
store, so a trip delivered again -- in the same micro-batch or any later one,
before or after a restart -- is never appended twice. Both tables are written
by Spark's Parquet file sink, which logs the files of each committed
micro-batch. A batch replayed after a failure adds nothing, neither for batch
readers nor for streams that read the tables further on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelab.operators.quality import with_reason
from farelab.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA, read_written

def trip_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip Parquet files under ``source_dir`` as a stream with the fixed trip schema."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_trip_ingest(
    spark: SparkSession,
    source_dir: str,
    clean_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it stops once the folder is drained."""
    validated = with_reason(trip_stream(spark, source_dir, max_files_per_trigger))
    fresh = validated.where("reason is null").dropDuplicates(["trip_id"]).select(*TRIP_COLUMNS)
    return _start(fresh, clean_dir, checkpoint_dir, available_now)


def start_trip_quarantine(
    spark: SparkSession,
    source_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that keeps every invalid delivered row, repeated deliveries included."""
    validated = with_reason(trip_stream(spark, source_dir, max_files_per_trigger))
    return _start(validated.where("reason is not null"), quarantine_dir, checkpoint_dir, available_now)


def _start(rows: DataFrame, path: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_trip_ingest(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Drain ``source_dir`` into ``out_dir/clean`` and ``out_dir/quarantine``; resumes from ``out_dir/_checkpoint``.

    Returns the clean table. Calling it again after more files arrive
    processes only the new files.
    """
    started = [
        start_trip_ingest(spark, source_dir, f"{out_dir}/clean", f"{out_dir}/checkpoints/ingest", max_files_per_trigger),
        start_trip_quarantine(
            spark, source_dir, f"{out_dir}/quarantine", f"{out_dir}/checkpoints/quarantine", max_files_per_trigger
        ),
    ]
    for query in started:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return read_written(spark, f"{out_dir}/clean", TRIP_SCHEMA)
