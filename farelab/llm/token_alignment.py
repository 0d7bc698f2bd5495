"""Align the tokens of two tokenizers and weigh each link by how common its pair is.

Both tokenizers cut a text's bytes into tokens. Where both end a token, a group of
tokens ends. Two tokens are linked where their bytes overlap.

How many documents link a pair of token ids is counted outside memory:

1. Each slice of documents becomes records of pair and document, sorted by pair and
   dealt into radix partitions by the first tokenizer's id. Such a run is stored
   compressed with zstd.
2. The runs of a partition meet in a heap merge that adds up each pair. A partition
   with very many runs is merged in several groups, whose counts are added up.
3. In the order of the first side's ids, its highest count is at hand once its last
   pair is read. The runs are read again, run by run, and every record returns its
   count to its document.

A task holds the compressed runs of one group and the pair counts of one partition,
which the two vocabularies bound.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.words import slices
from farelab.session import ship_package, write_table
from farelab.sources.tables import read_table

PARTITIONS = 32
GROUP_BYTES = 32 << 20
BLOCK_ROWS = 1 << 16
# How the byte-level vocabulary's tokenizer cuts a text before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ENCODED = (
    "doc_id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string,"
    " part int, pairs binary, records binary"
)


@cache
def _byte_level(path: str):
    """Encoder and token bytes of a byte-level BPE vocabulary file."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Visible bytes stand for themselves, the others for the characters from 256 on.
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoder = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoder.encode_ordinary, {i: token for token, i in ranks.items()}


@cache
def _pieces(path: str):
    """Encoder and token bytes of a sentence-piece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spelled(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return model.encode, {i: spelled(i) for i in range(model.get_piece_size())}


@cache
def _decimals(size: int) -> list[bytes]:
    """Every id as text before a comma, a bar and a semicolon."""
    return [b"%d%s" % (i, mark) for i in range(size) for mark in (b",", b"|", b";")]


def _run(columns: dict[str, np.ndarray]) -> bytes:
    """Columns of equal length, in blocks compressed with zstd."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table, max_chunksize=BLOCK_ROWS)
    return sink.getvalue().to_pybytes()


def _blocks(run: bytes) -> Iterator[list[np.ndarray]]:
    with pa.ipc.open_stream(run) as blocks:
        for block in blocks:
            yield [c.to_numpy() for c in block.columns]


def _groups_text(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Each row's groups as ``a1,a2|b1;a3|b2,b3``, and where in ``a`` a group ends."""
    closes_a, closes_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
    upto_a, upto_b = np.r_[0, np.flatnonzero(closes_a) + 1], np.r_[0, np.flatnonzero(closes_b) + 1]
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    text = np.empty(len(a) + len(b), np.int64)
    text[np.arange(len(a)) + upto_b[group_a]] = 3 * a + closes_a
    text[np.arange(len(b)) + upto_a[group_b + 1]] = 3 * b + 2 * closes_b
    spelled = _decimals(int(max(a.max(), b.max())) + 1 if len(a) else 0)
    return [b"".join(map(spelled.__getitem__, text[i:j].tolist()))[:-1] for i, j in zip(first, first[1:])], closes_a


def _align(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: str) -> Iterator[pa.RecordBatch]:
    """One row per document, and one per slice and partition with a run of its records."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("row", pa.int64())]
        + [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
        + [("groups_sha256", pa.string()), ("part", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())]
    )

    def batch_of(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    (encode_a, bytes_a), (encode_b, bytes_b) = _byte_level(byte_level), _pieces(pieces)
    for batch in batches:
        for part in slices(batch):
            texts = [t or "" for t in part.column("text").to_pylist()]
            all_a, all_b = [], []
            for text in texts:
                a, b = encode_a(" " + text), encode_b(text)
                whole = b" " + text.encode()
                same = text and b"".join(map(bytes_a.__getitem__, a)) == whole and b"".join(map(bytes_b.__getitem__, b)) == whole
                all_a.append(np.array(a if same else [], np.int64))
                all_b.append(np.array(b if same else [], np.int64))
            n_a, n_b = np.array([len(x) for x in all_a]), np.array([len(x) for x in all_b])
            a, b = np.concatenate(all_a), np.concatenate(all_b)
            # Both sides hold the same bytes in every row, so places in the slice can be compared.
            ends_a = np.cumsum([len(bytes_a[i]) for i in a.tolist()], dtype=np.int64)
            ends_b = np.cumsum([len(bytes_b[i]) for i in b.tolist()], dtype=np.int64)
            first_a = np.r_[0, np.cumsum(n_a)]
            groups, closes = _groups_text(a, b, ends_a, ends_b, first_a + np.r_[0, np.cumsum(n_b)])
            # Between two neighbouring token ends, of either side, lies the overlap of exactly one pair.
            ends = np.union1d(ends_a, ends_b)
            at = np.searchsorted(ends_a, ends)
            row = np.searchsorted(first_a, at, "right") - 1
            yield batch_of(
                len(texts),
                doc_id=part.column("doc_id"),
                row=part.column("row"),
                n_a=n_a,
                n_b=n_b,
                n_groups=np.diff(np.r_[0, np.cumsum(closes)][first_a]),
                n_links=np.bincount(row, minlength=len(texts)),
                groups_sha256=[hashlib.sha256(g).hexdigest() if g else "" for g in groups],
            )
            if len(ends):
                yield from _runs(a[at], b[np.searchsorted(ends_b, ends)], row, part.column("row").to_numpy(), batch_of)


def _runs(a: np.ndarray, b: np.ndarray, row: np.ndarray, rows: np.ndarray, batch_of) -> Iterator[pa.RecordBatch]:
    """The links of a slice as one sorted, compressed run per radix partition: its pairs, and the rows that hold each."""
    n_a, n_b, n_rows = int(a.max()) // PARTITIONS + 1, int(b.max()) + 1, len(rows)
    links = np.sort(((a % PARTITIONS * n_a + a // PARTITIONS) * n_b + b) * n_rows + row)
    first = np.flatnonzero(np.r_[True, links[1:] != links[:-1]])
    records, times = links[first], np.diff(np.r_[first, len(links)])
    pair, row = np.divmod(records, n_rows)
    first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    n_docs = np.diff(np.r_[first, len(pair)])
    a, b = np.divmod(pair[first], n_b)
    part, a = np.divmod(a, n_a)
    pairs = {"a": (a * PARTITIONS + part).astype(np.int32), "b": b.astype(np.int32), "n": n_docs.astype(np.int32)}
    held = {"row": (rows[row] - rows[0]).astype(np.int32), "times": times.astype(np.int32)}
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
    record_at = np.r_[first, len(pair)]
    for i, j in zip(cuts, cuts[1:]):
        own = slice(record_at[i], record_at[j])
        yield batch_of(
            1,
            row=[rows[0]],
            part=[part[i]],
            pairs=[_run({k: v[i:j] for k, v in pairs.items()})],
            records=[_run({k: v[own] for k, v in held.items()})],
        )


def _by_first_side(run: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A run's pairs in order, those of one first-side id (or a part of them) at a time."""
    for a, b, n in _blocks(run):
        cuts = np.flatnonzero(np.r_[True, a[1:] != a[:-1], True])
        for i, j in zip(cuts.tolist(), cuts[1:].tolist()):
            yield int(a[i]), b[i:j], n[i:j]


def _merge_runs(runs: pa.Table) -> pa.Table:
    """How many documents hold each pair, over all runs of a group."""
    part = runs.column("part")[0].as_py()
    streams = [_by_first_side(run) for run in runs.column("pairs").to_pylist()]
    all_a, all_b, all_n = [], [], []
    for a, met in groupby(heapq.merge(*streams, key=itemgetter(0)), itemgetter(0)):
        _, b, n = zip(*met)
        b, at = np.unique(np.concatenate(b), return_inverse=True)
        all_a.append(np.full(len(b), a, np.int32))
        all_b.append(b)
        all_n.append(np.bincount(at, np.concatenate(n)).astype(np.int64))
    a = np.concatenate(all_a)
    return pa.table({"part": np.full(len(a), part, np.int32), "a": a, "b": np.concatenate(all_b), "n": np.concatenate(all_n)})


def _return_counts(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the pairs in each run add to its documents."""
    counts = counts.sort_by([("a", "ascending"), ("b", "ascending")])
    a, b, n = (counts.column(c).to_numpy() for c in ("a", "b", "n"))
    known = a.astype(np.int64) << 32 | b
    first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
    highest = np.repeat(np.maximum.reduceat(n, first), np.diff(np.r_[first, len(a)]))
    # A group may have got no run at all.
    found = [pa.table({c: np.zeros(0, np.int64) for c in ("row", "n_best", "count_sum")})]
    for start, pairs, records in zip(*(runs.column(c).to_pylist() for c in ("row", "pairs", "records"))):
        a, b, n_docs = map(np.concatenate, zip(*_blocks(pairs)))
        row, times = map(np.concatenate, zip(*_blocks(records)))
        at = np.repeat(np.searchsorted(known, a.astype(np.int64) << 32 | b), n_docs)
        sums, best = np.zeros(row.max() + 1, np.int64), np.zeros(row.max() + 1, np.int64)
        np.add.at(sums, row, times * n[at])
        np.add.at(best, row, times * (n[at] == highest[at]))
        held = np.flatnonzero(sums)
        found.append(pa.table({"row": start + held, "n_best": best[held], "count_sum": sums[held]}))
    return pa.concat_tables(found)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every row of ``docs``.

    ``byte_level`` is the path of a byte-level BPE vocabulary (JSON), ``pieces`` that
    of a sentence-piece model; every executor must have both files. Texts are
    encoded after a space and without special tokens, so their strings in a text
    are plain text. A pair's count is the number of rows that link it.
    ``n_best`` counts the links whose pair has the highest count of its first id,
    ties included; ``count_sum`` adds up the counts of all links. The digest is
    over the groups, written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty, or not spelled byte for byte by the tokens of both
    sides has no tokens: its numbers are 0 and its digest is an empty string.
    Repeated rows count as documents of their own. Only ``doc_id`` and ``text``
    are read, so further columns cannot clash.
    """
    ship_package(docs.sparkSession)
    numbered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    encoded = write_table(numbered.mapInArrow(partial(_align, byte_level=byte_level, pieces=pieces), _ENCODED), "token-runs")
    runs = encoded.where("part is not null").select("part", "row", "pairs", "records")
    # At most one row per partition, so its size is bounded.
    sizes = runs.groupBy("part").agg(F.ceil(F.sum(F.length("pairs") + F.length("records")) / GROUP_BYTES).alias("n_groups"))
    dealt = runs.join(F.broadcast(sizes), "part").withColumn("grp", F.pmod(F.xxhash64("row"), F.col("n_groups")))
    merged = dealt.select("part", "grp", "pairs").groupBy("part", "grp").applyInArrow(_merge_runs, "part int, a int, b int, n bigint")
    counts = write_table(merged.groupBy("part", "a", "b").agg(F.sum("n").alias("n")), "pair-counts")
    every_group = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_groups") - 1)).alias("grp")
    counts = counts.join(F.broadcast(sizes), "part").select("part", every_group, "a", "b", "n")
    returned = (
        dealt.select("part", "grp", "row", "pairs", "records")
        .groupBy("part", "grp")
        .cogroup(counts.groupBy("part", "grp"))
        .applyInArrow(_return_counts, "row bigint, n_best bigint, count_sum bigint")
    )
    sums = returned.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    described = encoded.where("part is null").drop("part", "pairs", "records")
    numbers = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return described.join(sums, "row", "left").select("doc_id", *numbers, "groups_sha256")


def align_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document, and how usual their pairings are."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
