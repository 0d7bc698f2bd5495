"""Numeric column expressions: guarded logs, number parsing, hashing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.session import ship_package

# A decimal or scientific number with optional sign, e.g. '300', '3e2', '.5', '1e-3'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ln(x: str | Column) -> Column:
    """Natural log for positive, non-NaN values; null otherwise (never -inf or NaN)."""
    v = _col(x)
    return F.when(~F.isnan(v) & (v > 0), F.ln(v))


def parse_number(text: str | Column) -> Column:
    """Read logged text as a double, ignoring surrounding white space.

    Accepts plain decimals and scientific notation only; anything else
    (words, hex, 'NaN', type suffixes) gives null rather than an error.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def is_whole(x: str | Column) -> Column:
    """True for finite whole numbers, false for other numbers, null for null."""
    v = _col(x)
    return F.when(v.isNotNull(), ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & (v == F.rint(v)))


def hash_fraction_key(key: str | Column, seed: int) -> Column:
    """Lower-case hex MD5 digest of the text ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def hash32(key: str | Column, seed: int) -> Column:
    """First eight hex digits of :func:`hash_fraction_key` as an unsigned 32-bit integer (bigint)."""
    return F.conv(F.substring(hash_fraction_key(key, seed), 1, 8), 16, 10).cast("bigint")


@F.pandas_udf(T.StringType())
def _repr_double(x: pd.Series) -> pd.Series:
    return x.map(lambda v: repr(float(v)))


def shortest_repr(x: str | Column) -> Column:
    """Shortest decimal text that reads back to the same double.

    Whole numbers end in '.0', magnitudes below 1e-4 use exponent form
    ('5e-05'), NaN is 'nan'; null stays null. Java's double-to-text differs
    ('5.0E-5'), so this small formatter runs as an Arrow-batched UDF.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    v = _col(x)
    return F.when(v.isNotNull(), _repr_double(v))
