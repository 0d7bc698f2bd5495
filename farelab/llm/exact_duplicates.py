"""Exact duplicates by distributed radix partitioning on the bytes of the texts.

Documents are split by the length of their text, then by its bytes from the
front, a run of bytes at a time. A group that is down to one document, or whose
texts have ended, is settled; the others are split again by the bytes that
follow. Texts are compared as they are, so equality needs no digest.

The first split reads only the head of each text and finds the documents that
have company at all. Only these are stored with their texts and split further,
by runs that grow with each round, so long texts take few rounds.

A group of copies may hold a large part of the table. Its rows are dealt over
many tasks by a salt, counted there, and the small counts are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.session import write_table
from farelab.sources.tables import read_table

HEAD_BYTES = 64
FIRST_RUN, GROWTH = 1 << 10, 16
SALTS = 256


def one_space(text: Column | str) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    # A lone space stays as it is, so only other runs need a match.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _split(rows: DataFrame, run: int) -> DataFrame:
    """Add ``n`` and ``first``, the size and first row of each group after the split; null for a row alone in its group."""
    keyed = rows.withColumn("digit", F.substring("rest", 1, run)).withColumn("salt", F.pmod(F.xxhash64("doc_id", "row"), F.lit(SALTS)))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    counted = keyed.groupBy("grp", "digit", "salt").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    crowded = (
        counted.groupBy("grp", "digit")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.collect_set("salt").alias("salts"))
        .where("n > 1")
        .select("grp", "digit", F.explode("salts").alias("salt"), "n", "first")
    )
    return keyed.join(crowded, ["grp", "digit", "salt"], "left").drop("digit", "salt")


def exact_duplicates(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept)`` and the ``carry`` columns for every row of ``docs``.

    Texts are equal when they are identical after each run of white space became
    one space; null counts as empty, and empty texts equal each other. Of equal
    texts the row with the smallest ``doc_id`` stays, one without a ``doc_id``
    only if no other has one. Of rows that repeat both text and ``doc_id``,
    exactly one stays. ``carry`` columns must not have the names returned here.
    """
    carry = carry or []
    carried = F.struct(F.lit(None).cast("string").alias("_none"), *carry).alias("carried")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), carried, one_space("text").cast("binary").alias("rest"))
    rows = rows.select("doc_id", "carried", F.lit(None).cast("bigint").alias("row"), F.length("rest").cast("bigint").alias("grp"), "rest")
    # From here on rows are stored, which keeps their numbers the same in every later job.
    stored = write_table(
        _split(rows, HEAD_BYTES).select(
            "doc_id", "carried", F.monotonically_increasing_id().alias("row"), "grp", F.when(F.col("n") > 1, F.col("rest")).alias("rest")
        ),
        "documents-by-head",
    )
    alone = [F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept")]
    settled = [stored.where("rest is null").select("doc_id", "carried", *alone)]
    left, run = stored.where("rest is not null"), FIRST_RUN
    while not left.isEmpty():
        split = write_table(
            _split(left, run).withColumns({"grp": F.col("first.row"), "rest": F.expr(f"substring(rest, {run + 1})")}), "documents-by-run"
        )
        settled.append(split.where("n is null").select("doc_id", "carried", *alone))
        together = [F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("row") == F.col("grp")).alias("kept")]
        settled.append(split.where("n > 1 and length(rest) = 0").select("doc_id", "carried", *together))
        left, run = split.where("n > 1 and length(rest) > 0").drop("n", "first"), run * GROWTH
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    return result.select("doc_id", "keep_id", "group_size", "kept", *(F.col("carried")[c].alias(c) for c in carry))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its equal texts, and the digest of the text they share."""
    docs = read_table(spark, tables_dir, "documents").withColumn("text_sha256", F.sha2(one_space("text"), 256))
    return exact_duplicates(docs, carry=["text_sha256"])
