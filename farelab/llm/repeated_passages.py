"""Remove passages that occurred earlier in the corpus: seed on winnowed anchors, extend, keep the first.

A passage is any run of ``window`` consecutive words. Each window picks as its
anchor the short word sequence in it with the smallest hash, so equal windows
pick equal anchors, and neighbouring windows mostly share one. Such a stretch of
windows with one anchor, extended to both sides as far as the windows reach, is
a single row instead of one row per window.

1. Stretches are sorted by anchor, content and position. Of equal stretches all
   but the earliest repeat it, and their words go.
2. Where one anchor has different surroundings, equal parts of them may still
   repeat. The first copy of each such stretch is opened: its single windows are
   compared across the corpus, and all but the earliest of each go.

Sorting by range splits an anchor that very many documents share over many
tasks. A stretch next to a task's boundary is opened as well, so the split loses
nothing. Windows are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.words import covered, mix, slices, split_words
from farelab.session import materialize, ship_package
from farelab.sources.tables import read_table

ANCHOR_WORDS = 6
_STRETCH = "anchor bigint, content bigint, doc_id bigint, start int, stop int"


def _stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Stretches of window starts ``start`` to ``stop - 1`` that share an anchor."""
    k = min(ANCHOR_WORDS, window)
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            at, _ = words.windows(window)
            if not len(at):
                continue
            n = len(words.hashes)
            seeds = np.full(n, np.iinfo(np.uint64).max, np.uint64)
            seed_at, seed = words.windows(k)
            seeds[seed_at] = seed
            spans = np.lib.stride_tricks.sliding_window_view(seeds, window - k + 1)
            anchor = at + spans[at].argmin(axis=1)
            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(at)] - 1
            start, stop = at[first], at[last] + 1
            row = np.searchsorted(words.first, start, "right") - 1
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor": seeds[anchor[first]].view(np.int64),
                    "content": _content(words.hashes, start, stop + window - 1, anchor[first] - start).view(np.int64),
                    "doc_id": part.column("doc_id").take(pa.array(row)),
                    "start": (start - words.first[row]).astype(np.int32),
                    "stop": (stop - words.first[row]).astype(np.int32),
                }
            )


def _content(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Hash of the words ``start`` to ``end - 1`` of each stretch and of its anchor's place in them."""
    length = end - start
    total = np.zeros(len(start), np.uint64)
    for j in range(int(length.max())):
        live = j < length
        total[live] = (total[live] + hashes[start[live] + j]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(total + (length * 64 + offset).astype(np.uint64))


def _judge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by anchor, content and position: which repeat an earlier one, which to open."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    anchor, content, doc, start = (table.column(c).to_numpy() for c in ("anchor", "content", "doc_id", "start"))
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new_content = new_anchor | np.r_[True, content[1:] != content[:-1]]
    group = np.cumsum(new_anchor) - 1
    varied = np.bincount(group, new_content) > 1
    varied[[0, -1]] = True
    lead = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
    # A repeated row of one document is no later occurrence.
    again = (doc != doc[lead]) | (start != start[lead])
    keep = np.flatnonzero(again | (new_content & varied[group]))
    for i in range(0, len(keep), 50_000):
        rows = keep[i : i + 50_000]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": doc[rows],
                "start": start[rows],
                "stop": table.column("stop").to_numpy()[rows],
                "repeats": again[rows],
            }
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, for the way to another task."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        packed = pa.array([None if t is None else zlib.compress(t, 1) for t in texts], pa.binary())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "packed": packed})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            texts = [None if t is None else zlib.decompress(t) for t in part.column("packed").to_pylist()]
            yield part.append_column("text", pa.array(texts, pa.large_binary()))


def _open_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hash and position of every window that starts in a document's open stretches."""
    for batch in _unpacked(batches):
        for part in slices(batch):
            words = split_words(part.column("text"))
            at, hashes = words.windows(window)
            wanted = covered(words.first, part.column("spans"), 0)[at]
            row = np.searchsorted(words.first, at[wanted], "right") - 1
            yield pa.RecordBatch.from_pydict(
                {
                    "passage": hashes[wanted].view(np.int64),
                    "doc_id": part.column("doc_id").take(pa.array(row)),
                    "start": (at[wanted] - words.first[row]).astype(np.int32),
                }
            )


def _cut_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in _unpacked(batches):
        for part in slices(batch):
            words = split_words(part.column("text"))
            gone = covered(words.first, part.column("spans"), window - 1)
            texts = []
            for row, text in enumerate(part.column("text").cast(pa.large_binary()).to_pylist()):
                kept, mask = (text or b"").split(), gone[words.first[row] : words.first[row + 1]]
                if mask.any():
                    kept = [w for w, cut in zip(kept, mask.tolist()) if not cut]
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_words": words.counts.astype(np.int64),
                    "n_removed": np.diff(np.r_[0, np.cumsum(gone)][words.first]).astype(np.int64),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                }
            )


def _by_document(spans: DataFrame) -> DataFrame:
    """A document's spans in one row; there are no more of them than it has words."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: each text without the words of earlier passages.

    A word goes if any window of ``window`` words over it also starts earlier:
    in a document with a smaller ``doc_id``, or further ahead in the same one.
    Windows are judged on the input, not on what is left. Kept words are joined
    by one space. Null, empty and blank texts give an empty text. Rows that
    repeat a ``doc_id`` count as one document and all get its result; rows
    without a ``doc_id`` lose nothing. Only ``doc_id`` and ``text`` are read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    packed = docs.mapInArrow(_pack, "doc_id bigint, packed binary")
    known = docs.where("doc_id is not null")
    order = ["anchor", "content", "doc_id", "start"]
    judged = materialize(
        known.mapInArrow(partial(_stretches, window=window), _STRETCH)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_judge_sorted, "doc_id bigint, start int, stop int, repeats boolean")
    )
    passages = materialize(
        packed.join(_by_document(judged.where("not repeats")), "doc_id")
        .select("doc_id", "packed", "spans")
        .mapInArrow(partial(_open_windows, window=window), "passage bigint, doc_id bigint, start int")
    )
    earliest = passages.groupBy("passage").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("n"))
    later = passages.join(earliest.where("n > 1"), "passage").where(F.struct("doc_id", "start") > F.col("earliest"))
    gone = judged.where("repeats").select("doc_id", "start", "stop").union(
        later.select("doc_id", "start", (F.col("start") + 1).alias("stop"))
    )
    return (
        packed.join(_by_document(gone), "doc_id", "left")
        .select("doc_id", "packed", "spans")
        .mapInArrow(partial(_cut_words, window=window), "doc_id bigint, n_words bigint, n_removed bigint, text string")
    )


def strip_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier 20-word passage, and the digest of what is kept."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
