"""Approximate aggregates with bounded error, mergeable across partitions.

Quantile summaries and HyperLogLog++ sketches are combined map-side, so a
group holding a third of all rows costs no more than any other: only the
fixed-size sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000

# HyperLogLog++ relative standard deviation for distinct counts: 8,192 registers per sketch, so a
# 5% error is over four standard deviations.
DISTINCT_RSD = 0.015


def approx_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact group count plus approximate quantiles of ``value`` per group (rank error <= 0.01%)."""
    probs = list(quantiles.values())
    q = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("_q"))
    return out.select(*by, "trips", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def approx_distinct(df: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """Exact group count plus an approximate distinct count of ``value`` per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.approx_count_distinct(value, DISTINCT_RSD).cast("bigint").alias(name),
    )
