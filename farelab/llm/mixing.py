"""Mix sources to target weights: random order inside each source, cut at the source's exact budget.

Each document gets a random but repeatable key. Documents are sorted by source and
key across the cluster, running totals of their word counts are taken, and a source
is read from its start until its budget is used, again from the start if the budget
exceeds the source. The document at the cut gives only the words still missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.prefix_sums import with_total_before
from farelab.sources.tables import read_table

_SOURCE = ["no_source", "source"]


def _targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Each source's budget: its weighted part of the total, never above ``most`` times its size.

    What capped sources leave is shared again by weight. Sorted by cap per weight,
    the capped sources come first, so one running total finds where capping ends.
    """
    ranked = with_total_before(sizes, _SOURCE, F.lit(1), "rank")
    weight = F.element_at(F.lit(weights), (F.col("rank") % len(weights) + 1).cast("int")).cast("bigint")
    sized = ranked.withColumns({"weight": weight, "per_weight": F.col("source_size") / weight})
    order = ["per_weight", *_SOURCE]
    placed = with_total_before(with_total_before(sized, order, F.col("source_size"), "size_before"), order, F.col("weight"), "weight_before")
    size, total = placed.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    level = (size * share - most * F.col("size_before")) / (total - F.col("weight_before"))
    open_from = placed.withColumn("level", level).where(most * F.col("per_weight") > F.col("level"))
    found = open_from.agg(F.min_by("level", F.struct(*order))).first()[0]
    cap = most * F.col("source_size")
    return placed.select(
        *_SOURCE, "source_size", (cap if found is None else F.least(cap, F.col("weight") * found)).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: list[int],
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 0,
    size: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``(doc_id, size, source, source_size, target, taken)`` for every row of ``docs``.

    Sources in name order, a null one last, take the ``weights`` in turn and share
    ``share`` times all words; no source is read more than ``most`` times over.
    ``size`` defaults to the number of words. ``taken`` is how many of a document's
    words the mix holds, repeats counted. Null and blank texts have size 0 and give
    nothing. Repeated rows are dealt as separate documents. Only ``doc_id``,
    ``text`` and ``source`` are read; the columns named in ``carry`` come along.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (words if size is None else size).cast("bigint").alias("size"),
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source"),
        *carry,
    )
    order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size", *carry]
    placed = with_total_before(rows, order, F.col("size"), "before", within=_SOURCE)
    sizes = placed.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size"))
    mixed = placed.join(_targets(sizes, weights, share, most), _SOURCE)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - rounds * F.col("source_size")).cast("bigint")
    last = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("before")))
    return mixed.select(
        "doc_id",
        "size",
        F.when(~F.col("no_source"), F.col("source")).alias("source"),
        "source_size",
        "target",
        (rounds * F.col("size") + last).cast("bigint").alias("taken"),
        *carry,
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 5, 2 and 1 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), weights=[5, 2, 1], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
