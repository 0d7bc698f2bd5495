"""Validity predicate consistency and accuracy of the approximate summaries."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from farelab.operators.quality import clean_trips, reason_expr, valid_expr
from farelab.plans import approx
from farelab.plans.common import load_clean_trips
from farelab.functions.timeparts import with_time_parts
from farelab.sources.tables import read_trips


def test_valid_predicate_equals_no_reason(spark, odd_tables, small_tables):
    for folder in (odd_tables, small_tables):
        trips = read_trips(spark, folder)
        bad = trips.where(valid_expr() != reason_expr().isNull()).count()
        nulls = trips.where(valid_expr().isNull()).count()
        assert bad == 0 and nulls == 0


def test_approx_quantiles_within_rank_error(spark, small_tables):
    got = {r.hour: r for r in approx.approx_fare_quantiles(spark, small_tables).collect()}
    trips = with_time_parts(load_clean_trips(spark, small_tables))
    fares = {}
    for r in trips.select("hour", "fare_amount").collect():
        fares.setdefault(r.hour, []).append(r.fare_amount)
    assert set(got) == set(fares)
    for hour, values in fares.items():
        values.sort()
        n = len(values)
        assert got[hour].trips == n
        for q, v in ((0.5, got[hour].p50), (0.9, got[hour].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_taxis_within_bounds(spark, small_tables):
    got = {r.day: r for r in approx.approx_distinct_taxis(spark, small_tables).collect()}
    clean = clean_trips(read_trips(spark, small_tables)).withColumn("day", F.to_date("pickup_datetime"))
    exact = {r.day: (r.n, r.d) for r in clean.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("medallion").alias("d")).collect()}
    assert set(got) == set(exact)
    for day, (n, d) in exact.items():
        assert got[day].trips == n
        assert abs(got[day].taxis - d) <= math.ceil(0.05 * d)
