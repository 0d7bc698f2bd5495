"""Benchmark decontamination: find the word windows of test items that occur in training documents.

The join of documents with item windows is prefix-filtered. Containment needs
every word of a window, so the one word of it that is rarest in the documents is
a sufficient prefix: a document can only contain the window where it has that
word. Each such place is a candidate; it must leave room for the whole window at
the right offset inside the document, and is then compared word by word.

Items are taken in blocks of a fixed number of windows. Every task holds one
block, so memory is bounded for a benchmark of any size, and documents never
move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.words import PUNCTUATION, covered, slices, split_words
from farelab.session import ship_package
from farelab.sources.tables import read_table

BLOCK_WINDOWS = 200_000
_FOUND = "spans{0} array<struct<start:int,stop:int>>, items{0} array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


@dataclass
class ItemWindows:
    """Distinct windows of a block of items, sorted by their prefix word."""

    words: np.ndarray  # one row per window, zeros after its last word
    length: np.ndarray
    offset: np.ndarray  # of the prefix word
    prefix: np.ndarray
    item_first: np.ndarray  # window i belongs to items item[item_first[i]:item_first[i + 1]]
    item: np.ndarray
    item_ids: list


class _Members:
    """Membership of 64-bit hashes in a sorted set, most of them settled by one bit."""

    def __init__(self, values: np.ndarray):
        self.values = values
        bits = max(16, int(len(values) * 16).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[values & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(at, index)``: where a hash is a member, and which."""
        at = np.flatnonzero(self.seen[hashes & self.mask])
        index = np.minimum(np.searchsorted(self.values, hashes[at]), max(len(self.values) - 1, 0))
        hit = self.values[index] == hashes[at] if len(self.values) else np.zeros(len(at), bool)
        return at[hit], index[hit]


def _cut_items(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, length, item)`` of every window; an item with fewer words is one window."""
    split = split_words(texts, lower=True, separators=PUNCTUATION)
    rows, lengths, items = [np.zeros((0, size), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, (a, b) in enumerate(zip(split.first, split.first[1:])):
        if a == b:
            continue
        own = split.hashes[a:b]
        if len(own) < size:
            own = np.r_[own, np.zeros(size - len(own), np.uint64)]
        views = np.lib.stride_tricks.sliding_window_view(own, size)
        rows.append(views)
        lengths.append(np.full(len(views), min(b - a, size)))
        items.append(np.full(len(views), i))
    return np.concatenate(rows), np.concatenate(lengths), np.concatenate(items)


def _count_words(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    members, counts = _Members(vocabulary), np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for part in slices(batch):
            _, index = members.find(split_words(part.column("text"), lower=True, separators=PUNCTUATION).hashes)
            counts += np.bincount(index, minlength=len(vocabulary))
    yield pa.RecordBatch.from_pydict({"word": np.arange(len(vocabulary)), "n": counts})


def _index_items(docs: DataFrame, ids: list, texts: pa.Array, size: int) -> ItemWindows:
    """Distinct windows with their prefix word, the one that is rarest in ``docs``."""
    words, length, item = _cut_items(texts, size)
    vocabulary = np.unique(words[words != 0])
    totals = np.zeros(len(vocabulary), np.int64)
    counted = docs.select("text").mapInArrow(partial(_count_words, vocabulary=vocabulary), "word bigint, n bigint")
    for row in counted.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row["word"]] = row["n"]

    words, index = np.unique(words, axis=0, return_inverse=True)
    index = index.ravel()
    pairs = np.unique(np.c_[index, item], axis=0)
    own_length = np.zeros(len(words), np.int64)
    own_length[index] = length
    inside = np.arange(size) < own_length[:, None]
    rarity = np.where(inside, totals[np.searchsorted(vocabulary, words).clip(max=max(len(vocabulary) - 1, 0))] if len(vocabulary) else 0, np.iinfo(np.int64).max)
    offset = rarity.argmin(axis=1) if len(words) else np.zeros(0, np.int64)
    prefix = words[np.arange(len(words)), offset]
    order = np.argsort(prefix, kind="stable")
    per_window = np.bincount(pairs[:, 0], minlength=len(words))
    starts = np.r_[0, np.cumsum(per_window)]
    item = np.concatenate([pairs[starts[w] : starts[w + 1], 1] for w in order]) if len(order) else pairs[:, 1]
    return ItemWindows(
        words[order], own_length[order], offset[order], prefix[order], np.r_[0, np.cumsum(per_window[order])], item, ids
    )


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, value)`` of the ranges ``first[i]`` to ``first[i] + count[i] - 1``."""
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def _lists(rows: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Values as one list per row; ``rows`` ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def _find_windows(batches: Iterator[pa.RecordBatch], items: ItemWindows, block: int) -> Iterator[pa.RecordBatch]:
    """The given columns, with the spans and item ids found for this block of items."""
    prefixes, first = np.unique(items.prefix, return_index=True)
    sharing = np.diff(np.r_[first, len(items.prefix)])
    members = _Members(prefixes)
    for batch in batches:
        for part in slices(batch):
            split = split_words(part.column("text"), lower=True, separators=PUNCTUATION)
            at, index = members.find(split.hashes)
            place, window = _spread(first[index], sharing[index])
            start = at[place] - items.offset[window]
            row = np.searchsorted(split.first, at[place], "right") - 1
            fits = (start >= split.first[row]) & (start + items.length[window] <= split.first[row + 1])
            start, window, row = start[fits], window[fits], row[fits]
            for j in range(items.words.shape[1]):
                inside = j < items.length[window]
                same = ~inside
                same[inside] = split.hashes[start[inside] + j] == items.words[window[inside], j]
                start, window, row = start[same], window[same], row[same]
            order = np.argsort(row, kind="stable")
            start, window, row = start[order], window[order], row[order]
            begin = (start - split.first[row]).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array(begin), pa.array((begin + items.length[window]).astype(np.int32))], fields=list(_SPANS.value_type)
            )
            hit, of = _spread(items.item_first[window], np.diff(items.item_first)[window])
            found = np.unique(np.c_[row[hit], items.item[of]], axis=0)
            names = pa.array([items.item_ids[i] for i in found[:, 1]], pa.string())
            yield pa.RecordBatch.from_pydict(
                {
                    **dict(zip(part.schema.names, part.columns)),
                    "n_words": pa.array(split.counts.astype(np.int64)),
                    f"spans{block}": _lists(row, part.num_rows, spans),
                    f"items{block}": _lists(found[:, 0], part.num_rows, names),
                }
            )


def _count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = np.r_[0, np.cumsum(batch.column("n_words").to_numpy())]
        hit = np.r_[0, np.cumsum(covered(first, batch.column("spans"), 0))][first]
        yield pa.RecordBatch.from_pydict(
            {c: batch.column(c) for c in ("doc_id", "n_words", "items")} | {"n_hit": np.diff(hit).astype(np.int64)}
        )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case. A window is ``window`` consecutive words of one item; an item of
    fewer words is one window. ``n_hit`` counts the document's words inside any
    occurrence of a window, and ``items`` names the items it has windows of, as
    sorted strings. Null, empty and wordless texts hit nothing on either side;
    an item without an id counts for ``n_hit`` but has no name to list. Only
    ``doc_id``, ``text`` and ``item_id``, ``text`` are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    volume = items.agg(F.sum(F.length("text"))).first()[0] or 0
    # A window needs two characters at least, so a block holds a bounded number of them.
    blocks = -(-volume // (2 * BLOCK_WINDOWS)) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found, schema = docs.withColumn("n_words", F.lit(0).cast("bigint")), "doc_id bigint, text string, n_words bigint"
    for i in range(blocks):
        held = items.where(block == i).toArrow()
        ids, texts = held.column("item_id").to_pylist(), held.column("text").combine_chunks()
        schema += ", " + _FOUND.format(i)
        found = found.mapInArrow(partial(_find_windows, items=_index_items(docs, ids, texts, window), block=i), schema)
    found = found.select(
        "doc_id",
        "n_words",
        F.concat(*(f"spans{i}" for i in range(blocks))).alias("spans"),
        F.concat(*(f"items{i}" for i in range(blocks))).alias("items"),
    )
    return found.mapInArrow(_count_hits, "doc_id bigint, n_words bigint, items array<string>, n_hit bigint").select(
        "doc_id", "n_words", "n_hit", F.array_sort(F.array_compact(F.array_distinct("items"))).alias("items")
    )


def find_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 10-word windows of benchmark items, and of which items."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
