"""Reproducible train/test splits by a seeded hash of the row key.

The split of a row depends only on the seed and its key, never on
partitioning or on other rows, so it needs no shuffle and gives the same
answer on every run and every cluster.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.functions.numeric import hash32, hash_fraction_key

DEFAULT_SEED = 42
DEFAULT_TEST_SIZE = 0.2


def with_split(df: DataFrame, key: str = "trip_id", seed: int = DEFAULT_SEED, test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Add ``split``: 'test' when the first 32 hash bits are below ``test_size * 2^32``."""
    threshold = float(test_size) * 2.0**32
    return df.withColumn("split", F.when(hash32(key, seed) < F.lit(threshold), F.lit("test")).otherwise(F.lit("train")))


def _prefix_counts(df: DataFrame, width: int) -> list:
    return df.groupBy(F.substring("_digest", 1, width).alias("p")).count().orderBy("p").collect()


def _boundary(df: DataFrame, k: int, counts: list, digits_per_level: int, final_rows: int):
    """Find the k-th smallest ``(digest, key)`` pair by refining hex-digit prefixes.

    ``counts`` are the rows per first-level prefix. Each level keeps at most
    16^digits_per_level small rows on the driver and descends into the
    bucket holding the k-th row; once that bucket is small enough, its rows
    are ordered and the k-th is read directly. Returns ``(digest, key)`` of
    the last test row.
    """
    remaining = k
    level_df = df
    width = digits_per_level
    while True:
        bucket = None
        for row in counts:
            if remaining <= row["count"]:
                bucket = row
                break
            remaining -= row["count"]
        level_df = df.where(F.col("_digest").startswith(bucket["p"]))
        if bucket["count"] <= final_rows or width + digits_per_level > 32:
            break
        width += digits_per_level
        counts = _prefix_counts(level_df, width)
    last = level_df.orderBy("_digest", "_key").limit(remaining).orderBy(F.desc("_digest"), F.desc("_key")).first()
    return last["_digest"], last["_key"]


def with_exact_split(
    df: DataFrame,
    key: str = "trip_id",
    seed: int = DEFAULT_SEED,
    test_size: float = DEFAULT_TEST_SIZE,
    digits_per_level: int = 4,
    final_rows: int = 200_000,
) -> DataFrame:
    """Add ``split`` so that exactly ``ceil(test_size * n)`` rows are 'test'.

    Rows are ordered by the full 128-bit digest of ``'<seed>:<key>'`` (as
    fixed-width hex, whose text order is numeric order), then by key; the
    first ``ceil(test_size * n)`` are test. No global sort is needed: a few
    bounded histogram passes locate the boundary pair (the first also gives
    ``n``), and the split itself is a row-local comparison against it. The
    input is read once per level, so pass a materialised frame.
    """
    keyed = df.withColumn("_digest", hash_fraction_key(key, seed)).withColumn("_key", F.col(key))
    counts = _prefix_counts(keyed, digits_per_level)
    n = sum(r["count"] for r in counts)
    k = math.ceil(Fraction(str(test_size)) * n)
    if k == 0:
        out = keyed.withColumn("split", F.lit("train"))
    elif k >= n:
        out = keyed.withColumn("split", F.lit("test"))
    else:
        b_digest, b_key = _boundary(keyed, k, counts, digits_per_level, final_rows)
        is_test = (F.col("_digest") < F.lit(b_digest)) | ((F.col("_digest") == F.lit(b_digest)) & (F.col("_key") <= F.lit(b_key)))
        out = keyed.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("_digest", "_key")
