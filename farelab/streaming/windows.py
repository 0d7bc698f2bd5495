"""Streaming hourly fare windows kept current as clean trips arrive.

The clean table of the ingest stream is read as a file stream. Tumbling
one-hour windows of ``pickup_datetime`` hold a count and a fare sum in the
state store; there is no watermark, because trips may arrive long after
later pickups and every one must count in its own window. State grows with
the number of distinct hours, not with trips. In update mode each
micro-batch emits only the windows it changed; they are appended as
``batch=<id>`` folders, and the current table takes, per window, the row of
the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelab.sources.tables import TRIP_SCHEMA, read_written

BATCH_COLUMN = "batch"
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("trips", T.LongType()),
        T.StructField("fare_sum", T.DoubleType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


def start_hourly_fares(spark: SparkSession, clean_dir: str, updates_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start the windowed aggregation over the clean table (drains available files, then stops)."""
    clean = spark.readStream.schema(TRIP_SCHEMA).parquet(clean_dir)
    windows = clean.groupBy(F.window("pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum")
    )
    rows = windows.select(F.col("w.start").alias("window_start"), "trips", "fare_sum")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/{BATCH_COLUMN}={batch_id}")

    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_windows(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Current value of every window: its row from the latest batch that updated it."""
    updates = read_written(spark, updates_dir, UPDATE_SCHEMA)
    latest = updates.groupBy("window_start").agg(F.max_by(F.struct("trips", "fare_sum"), BATCH_COLUMN).alias("v"))
    return latest.select(
        "window_start",
        F.col("v.trips").alias("trips"),
        F.col("v.fare_sum").alias("fare_sum"),
        (F.col("v.fare_sum") / F.col("v.trips")).alias("avg_fare"),
    )


def run_hourly_fares(spark: SparkSession, clean_dir: str, out_dir: str) -> DataFrame:
    """Fold newly arrived clean trips into the hourly windows and return the current table."""
    q = start_hourly_fares(spark, clean_dir, f"{out_dir}/hourly_updates", f"{out_dir}/checkpoints/hourly")
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return current_windows(spark, f"{out_dir}/hourly_updates")
