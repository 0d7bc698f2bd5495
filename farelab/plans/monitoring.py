"""Jobs that watch the fare model age: drift of its features, and what regular retraining would have brought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.functions.geo import trip_distance_km
from farelab.functions.timeparts import with_time_parts
from farelab.models.least_squares import backtest_by_month
from farelab.operators.drift import distribution_drift
from farelab.operators.features import CATEGORICAL, LABEL, NUMERIC
from farelab.plans.common import load_clean_trips
from farelab.plans.network import FARE_RISE
from farelab.session import materialize


def _local_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_time_parts(load_clean_trips(spark, tables_dir).withColumn("distance_km", trip_distance_km()))


def trip_drift_report(spark: SparkSession, tables_dir: str, trained_until: str = FARE_RISE) -> DataFrame:
    """Drift of every trip feature and of the fare, per local month since ``trained_until`` (UTC), from the trips before it."""
    later = F.col("pickup_datetime") >= F.lit(trained_until).cast("timestamp_ntz")
    trips = _local_trips(spark, tables_dir).withColumn("month", F.when(later, F.trunc(F.to_date("local_time"), "month")))
    return distribution_drift(trips, "month", CATEGORICAL, [*NUMERIC, LABEL])


def monthly_retrain_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each local month's fare error of the best linear model fitted on the 12 months before it, and on all history."""
    local = F.col("local_time")
    trips = materialize(
        _local_trips(spark, tables_dir).select(
            (F.year(local) * 12 + F.month(local) - 1).alias("month"), "hour", "day_of_week", *(F.col(c).cast("double") for c in [*NUMERIC, LABEL])
        )
    )
    errors = backtest_by_month(trips, F.col("month"), [F.col(c) for c in NUMERIC], [F.col("hour"), F.col("day_of_week")], F.col(LABEL))
    rows = [(dt.date(month // 12, month % 12 + 1, 1), *rest) for month, *rest in errors]
    return spark.createDataFrame(rows, "month date, n bigint, rmse_year double, rmse_history double")
