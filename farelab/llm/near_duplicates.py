"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

1. Every document becomes the set of its 3-word shingles (lower-cased words).
   Documents with equal sets are one class and go on as one.
2. Many universal hash minima per set are cut into bands. Documents that agree
   on a band are candidates; links to each band bucket's smallest id, closed by
   connected components, collect everything that could be similar.
3. In each candidate group the member found in the fullest buckets leads. All
   members are compared with the leader on full sets; that settles a group of
   near copies in one pass over its members, however large it is.
4. Members the leader does not match are compared with the rest of their group
   block against block inside tasks: signatures first, then full sets, whose
   common shingles a matrix product counts for all pairs of two blocks at once.
   Only links that join something new leave the task, so no group emits all its pairs.
5. Connected components of the confirmed links are the near-duplicate groups.

The number of bands follows from the wanted similarity: a pair just at it shares
no band with a probability of at most ``MISSED``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.components import connected_components
from farelab.llm.words import mix, slices, split_words
from farelab.session import materialize, ship_package
from farelab.sources.tables import read_table

ROWS = 6
MISSED = 1e-6
BLOCK = 512
# Shared shingles that one matrix product covers.
COLUMNS = 4096


def band_count(percent: int) -> int:
    """Bands needed so that a pair with ``percent`` per cent in common meets in one."""
    return math.ceil(math.log(MISSED) / math.log(1 - min(percent / 100, 0.99) ** ROWS))


@cache
def _hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of ``n`` universal hashes, the same in every task."""
    draw = np.random.default_rng(20).integers(0, 1 << 32, (2, n), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, or of all its words where it has fewer."""
    words = split_words(texts, lower=True)
    at, hashes = words.windows(size)
    cuts = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    for short in range(1, size):
        rows = np.flatnonzero(words.counts == short)
        if len(rows):
            at, hashes = words.windows(short)
            for row, h in zip(rows, hashes[np.searchsorted(at, words.first[rows])]):
                sets[row] = np.array([h])
    return sets


def signature(shingles: np.ndarray, bands: int) -> np.ndarray:
    """Minimum of each universal hash over the shingles."""
    factor, shift = _hash_family(bands * ROWS)
    low = np.full(len(factor), np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for i in range(0, len(short), 256):
        np.minimum(low, (short[i : i + 256] * factor + shift).min(axis=0), out=low)
    return low


def _band_keys(sig: np.ndarray) -> np.ndarray:
    key = np.arange(1, len(sig) // ROWS + 1, dtype=np.uint64)
    for column in sig.reshape(-1, ROWS).T:
        key = mix(key + column)
    return key.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"), size)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": pa.array([int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                    "set_b": pa.array([int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                    "bands": pa.array([_band_keys(signature(s, bands)) if len(s) else None for s in sets], pa.list_(pa.int64())),
                }
            )


def _member_sets(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"), size)
            columns = {c: part.column(c) for c in ("grp", "doc_id", "leads")}
            columns["sig"] = pa.array([signature(s, bands).tobytes() for s in sets], pa.binary())
            columns["shingles"] = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _match_leader(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("shingles").to_pylist(), batch.column("lead_shingles").to_pylist())
        hit = [_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in pairs]
        yield pa.RecordBatch.from_pydict(
            {c: batch.column(c) for c in ("grp", "doc_id", "lead_id")} | {"linked": pa.array(hit, pa.bool_())}
        )


def _places(sets: list[np.ndarray], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of each set's members in ``shared``, by column."""
    values = np.concatenate(sets)
    column = np.minimum(np.searchsorted(shared, values), len(shared) - 1)
    hit = np.flatnonzero(shared[column] == values)
    hit = hit[np.argsort(column[hit], kind="stable")]
    return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit], column[hit]


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left set with every right one."""
    total = np.zeros((len(left), len(right)), np.float32)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    if not len(shared):
        return total
    sides = [(len(sets), *_places(sets, shared)) for sets in (left, right)]
    for i in range(0, len(shared), COLUMNS):
        held = []
        for n, row, column in sides:
            a, b = np.searchsorted(column, [i, i + COLUMNS])
            table = np.zeros((n, min(COLUMNS, len(shared) - i)), np.float32)
            table[row[a:b], column[a:b] - i] = 1
            held.append(table)
        total += held[0] @ held[1].T
    return total


def _similar_pairs(left: list[dict], right: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Places of the similar pairs: those whose signatures agree enough are compared on full sets."""
    mine, theirs = (np.array([np.frombuffer(m["sig"], np.uint32) for m in side]) for side in (left, right))
    share, n = percent / 100, mine.shape[1]
    # Five standard deviations below the threshold: no pair that should link is passed over.
    least = n * (share - 5 * (share * (1 - share) / n) ** 0.5)
    close = np.array([np.count_nonzero(theirs == own, axis=1) >= least for own in mine])
    rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    if len(rows):
        a = [np.frombuffer(left[i]["shingles"], np.uint64) for i in rows]
        b = [np.frombuffer(right[i]["shingles"], np.uint64) for i in columns]
        common = common_counts(a, b)
        union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - common
        at = np.nonzero((100 * common >= percent * union) & close[np.ix_(rows, columns)])
        yield from zip(rows[at[0]].tolist(), columns[at[1]].tolist())


def _match_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between a block of unsettled members and a block of their group that join something new."""
    for batch in batches:
        left_ids, right_ids = [], []
        for row in range(batch.num_rows):
            left, right = batch.column("open")[row].as_py(), batch.column("members")[row].as_py()
            # Members that match the leader are joined already; so is what this block joins.
            parent = {m["doc_id"]: None if m["linked"] else m["doc_id"] for m in right}
            parent.update({m["doc_id"]: m["doc_id"] for m in left})

            def top(x):
                while parent.get(x, x) != x:
                    x = parent[x]
                return x

            for i, j in _similar_pairs(left, right, percent):
                own, other = left[i]["doc_id"], right[j]["doc_id"]
                a, b = top(own), top(other)
                if a != b:
                    left_ids.append(own)
                    right_ids.append(other)
                    if a is None:
                        a, b = b, a
                    parent[a] = b
        yield pa.RecordBatch.from_pydict({"a": pa.array(left_ids, pa.int64()), "b": pa.array(right_ids, pa.int64())})


def _confirmed_links(docs: DataFrame, buckets: DataFrame, size: int, percent: int) -> DataFrame:
    """``(a, b)`` links that connect exactly the documents connected by all similar pairs."""
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = materialize(buckets.join(shared, "bucket").select("doc_id", "hub", "n"))
    groups = connected_components(candidates, "doc_id", "hub")
    fullness = candidates.groupBy("doc_id").agg(F.sum("n").alias("fullness"))
    placed = groups.join(fullness, groups.id == fullness.doc_id).select("component", "doc_id", "fullness")
    leaders = placed.groupBy("component").agg(
        F.max_by("doc_id", F.struct("fullness", -F.col("doc_id"))).alias("lead_id"), F.count("*").alias("grp_size")
    )
    roster = placed.join(leaders, "component").select(
        F.col("component").alias("grp"), "doc_id", (F.col("doc_id") == F.col("lead_id")).alias("leads")
    )
    members = materialize(
        docs.select("doc_id", "text")
        .join(roster, "doc_id")
        .select("grp", "doc_id", "leads", "text")
        .mapInArrow(partial(_member_sets, size=size, bands=band_count(percent)), "grp bigint, doc_id bigint, leads boolean, sig binary, shingles binary")
    )
    leading = members.where("leads").select("grp", F.col("doc_id").alias("lead_id"), F.col("shingles").alias("lead_shingles"))
    judged = materialize(
        members.where("not leads")
        .join(leading, "grp")
        .select("grp", "doc_id", "shingles", "lead_id", "lead_shingles")
        .mapInArrow(partial(_match_leader, percent=percent), "grp bigint, doc_id bigint, lead_id bigint, linked boolean")
    )

    # What the leader leaves open meets the rest of its group, both sides in blocks of a bounded size.
    sizes = judged.groupBy("grp").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("n_open")).where("n > 1 and n_open > 0")
    unsettled = (
        members.drop("leads")
        .join(judged.select("doc_id", "linked"), "doc_id")
        .join(sizes, "grp")
        .withColumn("entry", F.struct("doc_id", "linked", "sig", "shingles"))
    )

    def blocks(rows: DataFrame, total: str) -> DataFrame:
        part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(total) / BLOCK))
        # Without this the rows stay where the join left them, each group in one task.
        return rows.withColumn("part", part).repartition("grp", "part").groupBy("grp", "part")

    members_in_blocks = blocks(unsettled, "n").agg(F.collect_list("entry").alias("members"))
    open_in_blocks = blocks(unsettled.where("not linked"), "n_open").agg(F.collect_list("entry").alias("open"), F.max("n").alias("n"))
    # Every open block goes to each block of its group, so a large group is compared in many tasks.
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("n") / BLOCK) - 1)).alias("part")
    found = (
        open_in_blocks.select("grp", "open", every_part)
        .join(members_in_blocks, ["grp", "part"])
        .select("open", "members")
        .mapInArrow(partial(_match_blocks, percent=percent), "a bigint, b bigint")
    )
    return judged.where("linked").select(F.col("doc_id").alias("a"), F.col("lead_id").alias("b")).union(found)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when their shingle sets' intersection is at least
    ``percent`` per cent of their union; ``component_id`` is the smallest
    ``doc_id`` a document reaches over links and ``kept`` marks that document.
    A text with fewer words than a shingle counts as one shingle. Null, empty
    and blank texts have no shingle and link with nothing. Rows that repeat a
    ``doc_id`` get the same component; a null ``doc_id`` gets a null one. Only
    ``doc_id`` and ``text`` are read, so further columns cannot clash.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = materialize(
        docs.mapInArrow(
            partial(_describe, size=shingle_words, bands=band_count(percent)),
            "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>",
        )
    )
    same = ["n_shingles", "set_a", "set_b"]
    filled = described.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy(*same).agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first")))
    buckets = classes.select("first.doc_id", F.explode("first.bands").alias("bucket"))
    links = _confirmed_links(docs, buckets, shingle_words, percent)
    components = connected_components(links, "a", "b")
    of_class = (
        classes.select(*same, F.col("first.doc_id").alias("id"))
        .join(components, "id", "left")
        .select(*same, F.coalesce("component", "id").alias("component_id"))
    )
    return (
        described.join(of_class, same, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(False)).alias("kept"))
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at least 85 per cent in common."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
