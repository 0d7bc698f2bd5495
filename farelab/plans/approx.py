"""Approximate summaries of clean trips: fare quantiles per hour, distinct taxis per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.functions.timeparts import with_time_parts
from farelab.operators.approx import approx_distinct, approx_quantiles
from farelab.operators.quality import clean_trips
from farelab.plans.common import load_clean_trips
from farelab.sources.tables import read_trips


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per local hour of day over clean trips."""
    trips = with_time_parts(load_clean_trips(spark, tables_dir))
    return approx_quantiles(trips, ["hour"], "fare_amount", {"p50": 0.5, "p90": 0.9})


def approx_distinct_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct medallions with pickups on each UTC day over clean trips."""
    trips = clean_trips(read_trips(spark, tables_dir)).withColumn("day", F.to_date("pickup_datetime"))
    return approx_distinct(trips, ["day"], "medallion", "taxis")
