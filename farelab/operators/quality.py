"""Validity rules, repeated deliveries and the clean trip set.

A trip record is *clean* when it passes every validity rule; repeated
deliveries of one ``trip_id`` are exact copies, so the clean set keeps one
row per valid ``trip_id``. Rules are row-local expressions (they stay inside
whole-stage codegen and run before any shuffle); de-duplication is the only
shuffle and runs on ``trip_id`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.sources.tables import TRIP_COLUMNS

# Validity bounds of a trip record.
MIN_PICKUP = "2009-01-01 00:00:00"
MAX_FARE = 500.0
LAT_RANGE = (40.4, 41.1)
LON_RANGE = (-74.4, -73.6)
PASSENGER_RANGE = (1, 6)

# Rule names in the order they are checked; the first failing one is reported.
REASONS = ["pickup_time", "fare", "coordinates", "passengers"]


def _outside(c: Column, lo: float, hi: float) -> Column:
    # NOT BETWEEN is true for NaN as well, since NaN sorts above every number.
    return ~c.between(lo, hi)


def reason_expr() -> Column:
    """Name of the first failed rule of a trip record, null when it is valid."""
    ts = F.col("pickup_datetime")
    fare = F.col("fare_amount")
    lats = [F.col("pickup_latitude"), F.col("dropoff_latitude")]
    lons = [F.col("pickup_longitude"), F.col("dropoff_longitude")]
    pax = F.col("passenger_count")
    bad_time = ts.isNull() | (ts < F.lit(MIN_PICKUP).cast("timestamp_ntz"))
    bad_fare = fare.isNull() | F.isnan(fare) | (fare <= 0) | (fare > MAX_FARE)
    bad_coord = F.lit(False)
    for c in lats + lons:
        bad_coord = bad_coord | c.isNull()
    for c in lats:
        bad_coord = bad_coord | _outside(c, *LAT_RANGE)
    for c in lons:
        bad_coord = bad_coord | _outside(c, *LON_RANGE)
    bad_pax = pax.isNull() | (pax < PASSENGER_RANGE[0]) | (pax > PASSENGER_RANGE[1])
    return (
        F.when(bad_time, F.lit("pickup_time"))
        .when(bad_fare, F.lit("fare"))
        .when(bad_coord, F.lit("coordinates"))
        .when(bad_pax, F.lit("passengers"))
    )


def valid_expr() -> Column:
    """True exactly when :func:`reason_expr` is null, written as a conjunction of simple comparisons.

    Comparisons against literals and null checks are handed to the Parquet
    reader (row groups whose statistics rule them out are skipped); the NaN
    test stays after the scan. NaN already fails the upper bounds, since NaN
    sorts above every number.
    """
    ts = F.col("pickup_datetime")
    fare = F.col("fare_amount")
    pax = F.col("passenger_count")
    cond = ts.isNotNull() & (ts >= F.lit(MIN_PICKUP).cast("timestamp_ntz"))
    cond = cond & fare.isNotNull() & (fare > 0) & (fare <= MAX_FARE) & ~F.isnan(fare)
    for c in ["pickup_latitude", "dropoff_latitude"]:
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= LAT_RANGE[0]) & (F.col(c) <= LAT_RANGE[1])
    for c in ["pickup_longitude", "dropoff_longitude"]:
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= LON_RANGE[0]) & (F.col(c) <= LON_RANGE[1])
    return cond & pax.isNotNull() & (pax >= PASSENGER_RANGE[0]) & (pax <= PASSENGER_RANGE[1])


def with_reason(trips: DataFrame) -> DataFrame:
    """Add the ``reason`` column (first failed rule, null when valid)."""
    return trips.withColumn("reason", reason_expr())


def dedupe_trips(trips: DataFrame, key: str = "trip_id") -> DataFrame:
    """One row per ``key``; copies are identical so any one serves.

    Planned as a hash aggregate with a partial (map-side) stage, so repeated
    deliveries collapse before the shuffle and no key can be hot: the key is a
    record id. Text columns are grouped by as well, which copies share anyway;
    as aggregated values they would force a sort. Idempotent.
    """
    return trips.dropDuplicates([key, *(c for c in _text_columns(trips) if c != key)])


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def clean_trips(trips: DataFrame) -> DataFrame:
    """Valid records, one per ``trip_id``, columns unchanged.

    The row-local filter runs first so invalid rows never reach the shuffle.
    """
    return dedupe_trips(trips.filter(valid_expr()))


def delivery_groups(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id`` with its record, ``reason`` and ``copies`` delivered.

    A single aggregation on ``trip_id`` (partial stage first): the result is
    all a validation report needs, without a window or a sort.
    """
    keys = ["trip_id", *_text_columns(trips)]
    others = [c for c in trips.columns if c not in keys]
    grouped = trips.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
    return with_reason(grouped).select(*trips.columns, "reason", "copies")


def expand_deliveries(groups: DataFrame) -> DataFrame:
    """Back to one row per delivered record, flagging all but one copy as a repeat."""
    return groups.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).withColumn(
        "is_repeat", F.col("_copy") > 1
    ).drop("_copy")


def validation_flags(groups: DataFrame) -> DataFrame:
    """``(trip_id, reason, is_repeat)`` for every delivered record."""
    return expand_deliveries(groups.select("trip_id", "reason", "copies")).select("trip_id", "reason", "is_repeat")


def reason_counts(groups: DataFrame) -> DataFrame:
    """Delivered rows per outcome: each rule name, 'valid', and 'repeat' for extra copies."""
    outcome = F.coalesce(F.col("reason"), F.lit("valid"))
    first = groups.select(outcome.alias("outcome"), F.lit(1).alias("rows"))
    repeats = groups.where(F.col("copies") > 1).select(
        F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("rows")
    )
    return first.unionByName(repeats).groupBy("outcome").agg(F.sum("rows").cast("bigint").alias("rows"))


def trip_record(df: DataFrame) -> DataFrame:
    """Project to the trip columns in table order."""
    return df.select(*TRIP_COLUMNS)
