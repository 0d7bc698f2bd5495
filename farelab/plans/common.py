"""Shared stages of the trip jobs: clean trips, their split and their distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.functions.geo import trip_distance_km
from farelab.operators.quality import clean_trips
from farelab.operators.split import DEFAULT_SEED, DEFAULT_TEST_SIZE, with_split
from farelab.sources.tables import read_trips

# Experiment path prefix of the fare-model runs, matched with SQL LIKE.
FARE_EXPERIMENT_PREFIX = "/Users/ml-owner@example.test/Taxi_Fare_Prediction"


def load_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trip records, one per trip_id, without the taxi's medallion, which fare jobs need not shuffle."""
    return clean_trips(read_trips(spark, tables_dir).drop("medallion"))


def split_clean_trips(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Clean trips with ``split`` ('train'/'test') and ``distance_km``."""
    return with_split(load_clean_trips(spark, tables_dir), "trip_id", seed, test_size).withColumn(
        "distance_km", trip_distance_km()
    )


def distance_fare_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, split, x = distance_km, y = fare_amount)`` over clean trips."""
    return split_clean_trips(spark, tables_dir).select(
        "trip_id", "split", F.col("distance_km").alias("x"), F.col("fare_amount").alias("y")
    )
