"""Streaming scoring of clean trips with a saved distance-fare model.

The model is loaded once, by its URI, on the driver; its two parameters
become literals of the streaming plan, so scoring is a codegen'd projection.
Predictions go to a Parquet file sink, whose commit log makes appends
exactly-once across restarts: a trip that arrives once in the clean stream
is scored once in the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelab.functions.geo import trip_distance_km
from farelab.models.store import load_linear_model
from farelab.sources.tables import TRIP_SCHEMA

SCORES_SCHEMA = "trip_id bigint, prediction double, scored_version string"


def start_scoring(spark: SparkSession, clean_dir: str, model_uri: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Score every clean trip arriving under ``clean_dir`` and append to ``out_dir``."""
    model = load_linear_model(spark, model_uri)
    clean = spark.readStream.schema(TRIP_SCHEMA).parquet(clean_dir)
    features = clean.select("trip_id", trip_distance_km().alias("distance_km"))
    scored = model.score(features).select("trip_id", "prediction", F.lit(model.version).alias("scored_version"))
    return (
        scored.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_scoring(spark: SparkSession, clean_dir: str, model_uri: str, out_dir: str) -> DataFrame:
    """Score newly arrived clean trips and return the whole predictions table."""
    q = start_scoring(spark, clean_dir, model_uri, f"{out_dir}/scores", f"{out_dir}/checkpoints/scoring")
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{out_dir}/scores")
