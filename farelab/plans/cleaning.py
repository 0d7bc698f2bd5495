"""Cleaning jobs: validation with quarantine, de-duplication and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.operators import quality as Q
from farelab.operators.split import with_exact_split, with_split
from farelab.plans.common import load_clean_trips
from farelab.session import fresh_dir, materialize
from farelab.sources.tables import TRIP_COLUMNS, read_trips


def validate_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivered record, write clean trips, a quarantine and counts per reason.

    One aggregation on trip_id collects each record with its first failed
    rule and the number of copies delivered; that grouped table is written
    once and everything else is read from it:

    * ``clean_trips``   -- valid records, one per trip_id
    * ``quarantine``    -- every delivered invalid row with its reason and repeat flag
    * ``reason_counts`` -- delivered rows per outcome

    Returns ``(trip_id, reason, is_repeat)`` for every delivered row; exactly
    one row per trip_id has ``is_repeat`` false.
    """
    out = out_dir or fresh_dir(spark, "validate_trips")
    groups_path = f"{out}/delivery_groups"
    Q.delivery_groups(read_trips(spark, tables_dir)).write.mode("overwrite").parquet(groups_path)
    groups = spark.read.parquet(groups_path)
    groups.where(F.col("reason").isNull()).select(*TRIP_COLUMNS).write.mode("overwrite").parquet(f"{out}/clean_trips")
    Q.expand_deliveries(groups.where(F.col("reason").isNotNull())).select(
        *TRIP_COLUMNS, "reason", "is_repeat"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    Q.reason_counts(groups).write.mode("overwrite").parquet(f"{out}/reason_counts")
    return Q.validation_flags(groups)


def dedupe_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one record per trip_id, columns unchanged and no validity filter, and return it."""
    out = out_dir or fresh_dir(spark, "dedupe_trips")
    Q.dedupe_trips(read_trips(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/trips")
    return spark.read.parquet(f"{out}/trips").select(*TRIP_COLUMNS)


def split_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test label of every clean trip by a seeded MD5 of trip_id (about 20% test)."""
    return with_split(load_clean_trips(spark, tables_dir)).select("trip_id", "split")


def split_trips_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly ceil(0.2 n) clean trips as test: those with the smallest seeded 128-bit hash.

    The clean keys are checkpointed once (the boundary search reads them a
    few times), then the split is a row-local comparison.
    """
    keys = materialize(load_clean_trips(spark, tables_dir).select("trip_id"))
    return with_exact_split(keys).select("trip_id", "split")
