"""Shards in Hilbert-curve order, so that filters on several metadata columns skip most files.

Each metadata column is quantised to equally filled cells that keep its order. A
Hilbert curve through the grid of cells gives one index per document; documents
near each other on the curve are near in every column. Sorting by that index and
cutting the order into equal runs makes shards that each cover a narrow range of
every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.prefix_sums import with_total_before
from farelab.sources.tables import read_table

BITS = 5


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Per orientation of the curve and corner of a cube: the corner's rank, and the orientation inside it.

    Entry ``state * 2 ** dims + corner``. An orientation is the corner where the
    curve enters and the axis along which it leaves: ``state = entry * dims + axis``.
    """
    size = 1 << dims

    def turn(bits: int, by: int) -> int:
        by %= dims
        return ((bits << by) | (bits >> (dims - by))) & (size - 1)

    def trailing_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    rank_of_gray = {i ^ (i >> 1): i for i in range(size)}
    ranks, following = [], []
    for state in range(size * dims):
        entry, axis = divmod(state, dims)
        for corner in range(size):
            rank = rank_of_gray[turn(corner ^ entry, -(axis + 1))]
            even = 2 * ((rank - 1) // 2) if rank else 0
            along = 0 if rank == 0 else trailing_ones(rank - 1 if rank % 2 == 0 else rank)
            ranks.append(rank)
            following.append((entry ^ turn(even ^ (even >> 1), axis + 1)) * dims + (axis + along + 1) % dims)
    return ranks, following


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a point with ``bits``-bit integer coordinates."""
    dims = len(cells)
    ranks, following = (F.lit(table) for table in _curve_steps(dims))

    def step(seen: Column, bit: Column) -> Column:
        corner = sum((F.call_function("shiftright", cell, bit).bitwiseAND(1) * (1 << i) for i, cell in enumerate(cells)), F.lit(0))
        at = (seen["state"] * (1 << dims) + corner + 1).cast("int")
        return F.struct(
            F.element_at(following, at).cast("int").alias("state"),
            (seen["index"] * (1 << dims) + F.element_at(ranks, at)).cast("bigint").alias("index"),
        )

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("index"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, step)["index"]


def _with_cell(df: DataFrame, column: str, name: str, total: int, bits: int) -> DataFrame:
    """Add the cell of ``column``: the share of rows with a smaller value, in ``2 ** bits`` steps."""
    values = df.groupBy(column).agg(F.count("*").alias("_n"))
    placed = with_total_before(values, [column], F.col("_n"), "_before")
    cell = F.floor((F.col("_before") + F.col("_n") / 2) / max(total, 1) * (1 << bits)).cast("int")
    return df.join(placed.select(column, cell.alias(name)), column)


def shard_by_curve(docs: DataFrame, shards: int, bits: int = BITS) -> DataFrame:
    """``(doc_id, size, text_crc32, curve, shard, slot)`` for every row of ``docs``.

    The curve runs through source, language and size (UTF-8 bytes of the text plus
    16). Shards are runs of the curve order whose row counts differ by one at most;
    ``slot`` numbers a shard's rows from 0. A null text counts as empty, a null
    source or language as an empty name. Ties on the curve are ordered by text
    checksum and ``doc_id``, so equal texts of one source lie together. Only
    ``doc_id``, ``text``, ``source`` and ``lang`` are read. An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = F.length(text) + 16
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        size.cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.coalesce("source", F.lit("")).alias("_source"),
        F.coalesce("lang", F.lit("")).alias("_lang"),
        F.floor(F.log2(size) * 8).alias("_scale"),
    )
    total = rows.count()
    for column in ("_source", "_lang", "_scale"):
        rows = _with_cell(rows, column, f"{column}_cell", total, bits)
    curve = hilbert_index([F.col(f"{c}_cell") for c in ("_source", "_lang", "_scale")], bits)
    rows = rows.select("doc_id", "size", "text_crc32", curve.alias("curve"))
    ranked = with_total_before(rows, ["curve", "text_crc32", F.col("doc_id").asc_nulls_last()], F.lit(1), "_rank")
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        ranked.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_rank") - first)
        .select("doc_id", "size", "text_crc32", "curve", "shard", "slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts along the curve."""
    placed = shard_by_curve(read_table(spark, tables_dir, "documents"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
