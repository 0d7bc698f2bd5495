"""Trip CSV ingestion with a fixed schema, UTC pickup parsing and a rejects table.

Files are matched by a path glob and read with a header line and a fixed
schema (no inference pass over the data). Pickup times arrive as text like
``2013-05-01 14:03:11 UTC``; they are parsed from their parts into
``timestamp_ntz`` holding the UTC wall time, so the result never depends on
the session time zone. A line that does not parse -- a malformed field or an
unreadable pickup time -- is routed with its file name to a rejects table
instead of being dropped or nulled silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA

CORRUPT = "_corrupt_record"

# Pickup text: date, time with optional fraction, then the literal zone name UTC.
PICKUP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?) UTC$"


def csv_schema() -> T.StructType:
    """The trip schema with pickup time as text, plus the malformed-line column."""
    fields = [
        T.StructField(f.name, T.StringType() if f.name == "pickup_datetime" else f.dataType) for f in TRIP_SCHEMA.fields
    ]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def parse_utc_text(text: str) -> F.Column:
    """UTC pickup text to timestamp_ntz; null when it does not match or names an impossible time."""
    t = F.trim(F.col(text))

    def part(i: int) -> F.Column:
        return F.regexp_extract(t, PICKUP_PATTERN, i)

    ok = t.rlike(PICKUP_PATTERN)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)"),
        ),
    )


def read_trip_csv(spark: SparkSession, glob: str) -> DataFrame:
    """Parsed CSV lines with ``_file``, typed trip columns and ``reject_reason`` (null for good lines)."""
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(csv_schema())
        .csv(glob)
        .withColumn("_file", F.input_file_name())
        .withColumnRenamed("pickup_datetime", "_pickup_text")
    )
    parsed = raw.withColumn("pickup_datetime", parse_utc_text("_pickup_text"))
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed_line")).when(
        F.col("_pickup_text").isNotNull() & F.col("pickup_datetime").isNull(), F.lit("pickup_time_text")
    )
    return parsed.withColumn("reject_reason", reason)


def ingest_trip_files(spark: SparkSession, glob: str, out_dir: str) -> DataFrame:
    """Read trip CSV files by glob, write ``trips`` (Parquet) and ``rejects``; return the trips.

    The parsed lines are written once and both outputs are read from them,
    so the CSV text is parsed a single time.
    """
    parsed_path = f"{out_dir}/_parsed"
    read_trip_csv(spark, glob).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    parsed.where(F.col("reject_reason").isNull()).select(*TRIP_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/trips")
    parsed.where(F.col("reject_reason").isNotNull()).select(
        F.col("_file").alias("file"),
        F.coalesce(F.col(CORRUPT), F.col("_pickup_text")).alias("line"),
        "reject_reason",
    ).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/trips").select(*TRIP_COLUMNS)
