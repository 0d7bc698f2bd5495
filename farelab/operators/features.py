"""Categorical vocabularies, codes, feature arrays, normalisation and embedding lookups.

Vocabularies hold one row per distinct category value, so they are bounded
by the features' cardinality, not by the number of trips (24 hours, two
halves of the day, seven weekdays here). Lookups into them are joins with a
stored table; the planner knows its size and picks the kind of join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.session import write_table

# Categorical and numeric feature columns of a trip, in model order
# (longitude precedes latitude here).
CATEGORICAL = ["hour", "am_or_pm", "day_of_week"]
NUMERIC = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "distance_km",
]
LABEL = "fare_amount"

# Embedding width rule: min(MAX_EMBEDDING_WIDTH, (k + 1) div 2) for k categories.
MAX_EMBEDDING_WIDTH = 50

# Batch-normalisation epsilon added to the variance.
BN_EPSILON = 1e-5


def fit_vocabulary(df: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Distinct non-null values of each column, sorted in their own type and coded from 0.

    Returns ``(column, value, code)`` with ``value`` as text (numbers in
    decimal). Numeric columns sort numerically, text by code point. One pass:
    the columns are stacked, de-duplicated with a partial aggregate, and
    numbered within each (small) column group.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for c in columns:
        numeric = isinstance(types[c], T.NumericType)
        entries.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(c).cast("string").alias("value"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            )
        )
    stacked = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("value").isNotNull())
    distinct = stacked.distinct()
    w = Window.partitionBy("column").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("bigint")).select("column", "value", "code")


def embedding_sizes(vocab: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """``(column, k, width, total_width)``: cardinality and embedding width of each column."""
    spark = vocab.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    counts = vocab.groupBy("column").agg(F.count(F.lit(1)).alias("k"))
    sized = (
        names.join(counts, "column", "left")
        .withColumn("k", F.coalesce(F.col("k"), F.lit(0)).cast("bigint"))
        .withColumn("width", F.least(F.lit(MAX_EMBEDDING_WIDTH), F.floor((F.col("k") + 1) / 2)).cast("int"))
    )
    total = sized.agg(F.sum("width").cast("int").alias("total_width"))
    return sized.crossJoin(F.broadcast(total)).orderBy("_pos").select("column", "k", "width", "total_width")


def encode(df: DataFrame, vocab: DataFrame, columns: list[str] = CATEGORICAL, suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>`` codes from ``vocab``; null or unseen values code to -1.

    The vocabulary is written once and joined to each column. As a stored table its
    size is known, so the planner sends a small one to every task.
    """
    stored, out = write_table(vocab, "vocabulary"), df
    for c in columns:
        code = f"{c}{suffix}"
        entries = stored.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("code").alias(code))
        joined = out.drop(code).join(entries, F.col(c).cast("string") == F.col("_value"), "left").drop("_value")
        out = joined.withColumn(code, F.coalesce(F.col(code), F.lit(-1)).cast("bigint"))
    return out


def feature_rows(df: DataFrame, vocab: DataFrame, *keep: str) -> DataFrame:
    """``(trip_id, split, codes, numerics, label)`` model rows from trips with time parts and distance.

    ``keep`` names the columns to have in place of ``trip_id``.
    """
    coded = encode(df, vocab)
    return coded.select(
        *(keep or ["trip_id"]),
        "split",
        F.array(*[F.col(f"{c}_code") for c in CATEGORICAL]).alias("codes"),
        F.array(*[F.col(c).cast("double") for c in NUMERIC]).alias("numerics"),
        F.col(LABEL).cast("double").alias("label"),
    )


def pack(codes: str | Column = "codes", numerics: str | Column = "numerics") -> Column:
    """One double array: codes first, then numerics."""
    c = F.col(codes) if isinstance(codes, str) else codes
    n = F.col(numerics) if isinstance(numerics, str) else numerics
    return F.concat(F.transform(c, lambda x: x.cast("double")), n)


def unpack(features: str | Column = "features", n_cat: int = 3) -> tuple[Column, Column]:
    """Split a packed array into (bigint codes, double numerics)."""
    f = F.col(features) if isinstance(features, str) else features
    codes = F.transform(F.slice(f, 1, n_cat), lambda x: x.cast("bigint"))
    numerics = F.slice(f, n_cat + 1, F.greatest(F.size(f) - n_cat, F.lit(0)))
    return codes, numerics


def numeric_stats(df: DataFrame, width: int, numerics: str = "numerics") -> DataFrame:
    """One row: ``means`` and ``variances`` (population) of each array position."""
    values = [F.col(numerics)[j] for j in range(width)]
    # The mean of a constant may be a rounding error off; its value is exact.
    constant = [F.min(v) == F.max(v) for v in values]
    return df.agg(
        F.array(*(F.when(c, F.min(v)).otherwise(F.avg(v)) for c, v in zip(constant, values))).alias("means"),
        F.array(*(F.when(c, 0.0).otherwise(F.var_pop(v)) for c, v in zip(constant, values))).alias("variances"),
    )


def normalize(df: DataFrame, stats: DataFrame, numerics: str = "numerics", output: str = "normalized") -> DataFrame:
    """``(x_j - mean_j) / sqrt(var_j + eps)`` per position, stats joined as a one-row broadcast."""
    joined = df.crossJoin(F.broadcast(stats))
    expr = F.transform(
        F.col(numerics),
        lambda x, i: (x - F.col("means")[i]) / F.sqrt(F.col("variances")[i] + F.lit(BN_EPSILON)),
    )
    return joined.withColumn(output, expr).drop("means", "variances")


def embedding_lookup(df: DataFrame, tables: DataFrame, codes: str = "codes", output: str = "embedded", n_cat: int = 3) -> DataFrame:
    """Replace each code by its vector from ``tables(column_index, code, vector)`` and concatenate.

    One left join per column, whatever the tables' size. A code with no vector
    (-1, or unseen) fails the job instead of giving a row.
    """
    stored, out = write_table(tables, "embeddings"), df
    for c in range(n_cat):
        vectors = stored.where(F.col("column_index") == c).select(F.col("code").alias("_code"), F.col("vector").alias(f"_vector{c}"))
        out = out.join(vectors, F.col(codes)[c] == F.col("_code"), "left").drop("_code")
    parts = [_or_fail(F.col(f"_vector{c}"), F.col(codes)[c], c) for c in range(n_cat)]
    return out.withColumn(output, F.concat(*parts)).drop(*(f"_vector{c}" for c in range(n_cat)))


def _or_fail(vector: Column, code: Column, column_index) -> Column:
    message = F.concat(F.lit("no embedding for code "), code.cast("string"), F.lit(" of column "), F.lit(column_index).cast("string"))
    return F.when(vector.isNull(), F.raise_error(message)).otherwise(vector)
