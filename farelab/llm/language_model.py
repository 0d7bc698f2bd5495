"""Code length of documents under prediction by partial matching, learnt from a corpus.

The model predicts a document byte by byte, white space and its end included.

* A byte's context is the ``ORDER`` bytes before it in the document, across words and
  lines. A byte that the context has not been seen with is coded by an escape and then
  from one byte less, down to no context, leaving out (excluding) the bytes that the
  longer context does predict. Shorter contexts count in how many longer ones a byte
  was seen, not how often.
* Each language has its own contexts. A document's code starts with its language tag,
  coded by the share of training documents that carry it.

A byte with its context is a gram, one 64-bit number. Grams are counted by an ordinary
aggregation, each shorter length from the next longer one, and their probabilities are
joined from the shortest length up. At most 256 grams share a context, so no task has to
hold more than a few of them. Code lengths then return to the documents by a join, as
do the word counts of the unigram baseline. The most frequent grams and words, a bounded
number, are settled before that join, so none in it is common enough to burden one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelab.llm.words import LOWER, hash_spans, mix, slices, split_words
from farelab.session import ship_package, write_table
from farelab.sources.tables import read_table

ORDER = 5
DISCOUNT = 0.5
FREQUENT_WORDS, FREQUENT_GRAMS = 1 << 17, 1 << 20
# Bytes that UTF-8 text never holds stand before a document's first byte and after its last.
_BEFORE, _END = b"\xfe" * ORDER, b"\xff"
_END_HASH = hash_spans(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64))[0]


def _words(part: pa.RecordBatch, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, then of every row's end."""
    split, rows = split_words(part.column("text"), lower), np.arange(part.num_rows)
    return np.r_[split.row_of_word(), rows], np.r_[split.hashes, np.full(len(rows), _END_HASH)].view(np.int64)


def _grams(part: pa.RecordBatch, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's grams start, and the grams: language (16 bits), ``ORDER`` bytes of context, byte."""
    texts = part.column("text").cast(pa.large_binary()).fill_null(b"")
    before, end, nothing = (pa.scalar(x, pa.large_binary()) for x in (_BEFORE, _END, b""))
    texts = pc.binary_join_element_wise(before, texts, end, nothing)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    data = (LOWER[data] if lower else data).astype(np.uint64)
    offsets = offsets - offsets[0]
    grams = data.copy()
    for back in range(1, ORDER + 1):
        grams[back:] |= data[:-back] << np.uint64(8 * back)
    inside = np.ones(len(data), bool)
    inside[(offsets[:-1, None] + np.arange(ORDER)).ravel()] = False
    lengths = np.diff(offsets) - ORDER
    tag = part.column("tag").to_numpy().astype(np.uint64) << np.uint64(48)
    return np.r_[0, np.cumsum(lengths)], (grams[inside] | np.repeat(tag, lengths)).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch], lower: bool) -> Iterator[pa.RecordBatch]:
    """Distinct words and grams of each slice of documents with their count in training documents."""
    for batch in batches:
        for part in slices(batch, size=8 << 20):
            train = part.column("train").to_numpy(zero_copy_only=False)
            row, words = _words(part, lower)
            first, grams = _grams(part, lower)
            for is_gram, keys, learnt in ((False, words, train[row]), (True, grams, np.repeat(train, np.diff(first)))):
                for counts in (True, False):
                    found, n = np.unique(keys[learnt == counts], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"gram": np.full(len(found), is_gram), "key": found, "n": n * counts})


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _settle_frequent(
    batches: Iterator[pa.RecordBatch],
    words: tuple[np.ndarray, ...],
    grams: tuple[np.ndarray, ...],
    tags: np.ndarray,
    lower: bool,
) -> Iterator[pa.RecordBatch]:
    """A row per document with the sums of its frequent words and grams, and one per other word or gram in it."""
    for batch in batches:
        for part in slices(batch):
            size = part.num_rows
            row, word = _words(part, lower)
            at, known = _find(words[0], word)
            n = words[1][at[known]]
            first, gram = _grams(part, lower)
            place, settled = _find(grams[0], gram)
            code = np.zeros(len(gram))
            code[settled] = grams[1][place[settled]]
            left = np.flatnonzero(~settled)
            of_row = np.r_[row[~known], np.searchsorted(first, left, "right") - 1]
            key = np.r_[word[~known], gram[left]]
            order = np.lexsort((key, of_row))
            of_row, key = of_row[order], key[order]
            edge = np.flatnonzero(np.r_[True, (of_row[1:] != of_row[:-1]) | (key[1:] != key[:-1])][: len(key)])
            # The documents' own rows meet nothing in the join; their keys only spread them over its tasks.
            own = mix(part.column("row").to_numpy().astype(np.uint64) + np.uint64(1)).view(np.int64)
            taken, more = pa.array(np.r_[np.arange(size), of_row[edge]]), np.zeros(len(edge))
            sums = {
                "n_tokens": np.bincount(row, minlength=size),
                "n_known": np.bincount(row[known], n > 0, size),
                "base": np.bincount(row[known], np.log10(n + 1.0), size),
                "score": np.add.reduceat(code, first[:-1]) + tags[part.column("tag").to_numpy()],
            }
            yield pa.RecordBatch.from_pydict(
                {
                    "row": part.column("row").take(taken),
                    "doc_id": part.column("doc_id").take(taken),
                    "key": np.r_[own, key[edge]],
                    "k": np.r_[np.zeros(size, np.int64), np.diff(np.r_[edge, len(key)])],
                }
                | {c: np.r_[v, more].astype(np.int64 if c.startswith("n_") else np.float64) for c, v in sums.items()}
            )


def _shortened(key: str, order: int) -> Column:
    """A gram with only the last ``order`` bytes of its context."""
    return F.col(key).bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1 - (1 << 48)))


def _gram_codes(grams: DataFrame) -> DataFrame:
    """``(key, n, code)`` of every gram: its training count and the log10 probability of its last byte."""
    counts = [grams]
    for order in reversed(range(ORDER)):
        shorter = counts[0].groupBy(_shortened("key", order).alias("key")).agg(F.count_if(F.col("n") > 0).alias("n"))
        counts.insert(0, write_table(shorter, "grams"))
    context = Window.partitionBy(F.shiftright("key", 8))
    seen = F.col("n") > 0
    chances = None
    for order, level in enumerate(counts):
        if chances is None:
            level = level.withColumn("lower", F.lit(1 / 256))
        else:
            lower = chances.select(F.col("key").alias("short"), F.col("chance").alias("lower"))
            level = level.withColumn("short", _shortened("key", order - 1)).join(lower, "short")
        level = level.select(
            "key",
            "n",
            "lower",
            F.sum("n").over(context).alias("total"),
            F.count_if(seen).over(context).alias("kinds"),
            F.sum(F.when(seen, F.col("lower")).otherwise(0.0)).over(context).alias("excluded"),
        )
        escaped = DISCOUNT * F.col("kinds") / F.col("total") * F.col("lower") / F.greatest(1 - F.col("excluded"), F.lit(1e-12))
        chance = F.when(seen, (F.col("n") - DISCOUNT) / F.col("total")).when(F.col("total") > 0, escaped).otherwise(F.col("lower"))
        chances = write_table(level.select("key", "n", chance.alias("chance")), "gram-chances")
    return chances.select("key", "n", F.log10("chance").alias("code"))


def _most_frequent(table: DataFrame, most: int, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and values of about the ``most`` rows with the highest counts."""
    size = table.count()
    if size > most:
        table = table.where(F.col("n") > table.agg(F.percentile_approx("n", 1 - most / size, 100_000)).first()[0])
    found = table.select("key", value).toArrow().sort_by("key")
    return found.column("key").to_numpy(), found.column(value).to_numpy()


def score_documents(docs: DataFrame, training: Column, lower: bool = False) -> DataFrame:
    """Token counts, unigram baseline and model score of every row of ``docs``.

    ``training`` tells which rows the model learns from. With ``lower``, the letters
    A-Z are read as a-z, by the baseline and the model alike. Tokens are runs of
    anything but ASCII white space, then one end. Columns: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram) and ``score``, both log10 probabilities of the
    whole text. A null text is an empty one and has the end token only; a null
    ``training`` value means no; a null ``lang`` is a language of its own. Rows are
    scored one by one even where ``doc_id`` repeats or is null. Only ``doc_id``,
    ``text``, ``lang`` and what ``training`` names are read. With nothing to learn
    from, all bytes are equally likely.
    """
    ship_package(docs.sparkSession)
    named = [row[0] for row in docs.select("lang").where("lang is not null").distinct().orderBy("lang").collect()]
    tag = F.coalesce(F.array_position(F.lit(named), F.col("lang")), F.lit(0)) if named else F.lit(0)
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "text",
        F.coalesce(training, F.lit(False)).alias("train"),
        tag.cast("int").alias("tag"),
    )
    counted = write_table(
        docs.select("text", "train", "tag")
        .mapInArrow(partial(_count, lower=lower), "gram boolean, key bigint, n bigint")
        .groupBy("gram", "key")
        .agg(F.sum("n").alias("n")),
        "counts",
    )
    words, grams = counted.where("not gram").select("key", "n"), _gram_codes(counted.where("gram").select("key", "n"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    learnt = {t: n for t, n in docs.where("train").groupBy("tag").count().collect()}
    tags = [math.log10((learnt.get(t, 0) + 1) / (sum(learnt.values()) + len(named) + 1)) for t in range(len(named) + 1)]
    settle = partial(
        _settle_frequent,
        words=_most_frequent(words, FREQUENT_WORDS, "n"),
        grams=_most_frequent(grams, FREQUENT_GRAMS, "code"),
        tags=np.array(tags),
        lower=lower,
    )
    rest = docs.select("row", "doc_id", "tag", "text").mapInArrow(
        settle, "row bigint, doc_id bigint, key bigint, k bigint, n_tokens bigint, n_known bigint, base double, score double"
    )
    codes = words.withColumn("code", F.lit(0.0)).union(grams.select("key", F.lit(0).cast("bigint"), "code"))
    n, code = F.coalesce("n", F.lit(0)), F.coalesce("code", F.lit(0.0))
    total = (
        rest.join(codes, "key", "left")
        .groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(n > 0, F.col("k")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.col("k") * F.log10(n + 1)).alias("base"),
            F.sum(F.col("score") + F.col("k") * code).alias("score"),
        )
    )
    return total.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        "score",
    )


def score_held_out_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document in small letters, learning from six sevenths of them chosen by a checksum of the id."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(docs, ~held_out, lower=True)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
