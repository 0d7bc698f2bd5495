"""Table names, the fixed trip schema, and a reader for a folder of tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a delivered trip record, in table order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("medallion", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

TRIPS = "fare_trips"
EXPERIMENTS = "tracking_experiments"
RUNS = "tracking_runs"
PARAMS = "tracking_params"
METRICS = "tracking_metrics"
MODELS = "registry_models"
VERSIONS = "registry_versions"
ALIAS_EVENTS = "registry_alias_events"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that jobs write to; empty while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered trip records, projected to the fixed trip columns."""
    return read_table(spark, tables_dir, TRIPS).select(*TRIP_COLUMNS)
