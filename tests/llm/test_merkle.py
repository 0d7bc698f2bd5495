"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from farelab.llm.merkle import fold, merkle_manifest, proof_digest, row_digest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top digest and, per leaf, the digests of the siblings on its way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_members = [], []
        for i in range(0, len(nodes), fanout):
            run = nodes[i : i + fanout]
            for j, leaves in enumerate(members[i : i + fanout]):
                for leaf in leaves:
                    paths[leaf] += run[:j] + run[j + 1 :]
            above.append(digest("".join(run)))
            above_members.append([x for leaves in members[i : i + fanout] for x in leaves])
        nodes, members = above, above_members
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 8])
def test_tree_equals_plain_build(spark, fanout):
    sizes = {None: 1, "": 9, "de": 2, "en": 75, "Ü": 8, **{f"x{i}": 1 for i in range(9)}}
    rows = [(i, lang, f"text {i}" if i % 5 else None, "extra") for i, lang in enumerate(k for k, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, before string").repartition(3)
    leaves = docs.withColumn("leaf", row_digest("doc_id", "lang", "text"))
    got = merkle_manifest(leaves, "lang", ["doc_id"], fanout=fanout).withColumns({"proof": proof_digest("path"), "folded": fold("leaf", "path")}).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups: dict = {}
    for doc_id, lang, text, _ in rows:
        groups.setdefault(lang, []).append((doc_id, digest(field(doc_id) + field(lang) + field(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: build([leaf for _, leaf in groups[lang]], fanout) for lang in order}
    root, above = build([trees[lang][0] for lang in order], fanout)
    expected = {
        doc_id: (leaf, trees[lang][0], root, digest("".join(own + tail)), root)
        for lang, tail in zip(order, above)
        for (doc_id, leaf), own in zip(groups[lang], trees[lang][1])
    }
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof, r.folded) for r in got} == expected
    assert len(got) == len(rows) and {r.before for r in got} == {"extra"}


def test_changed_and_repeated_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", None), (2, None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("leaf", row_digest("doc_id", "text"))
    manifest = merkle_manifest(docs, "lang", ["doc_id"])
    assert manifest.count() == 5
    checked = manifest.select("text", (fold(row_digest("doc_id", F.upper("text")), "path") == F.col("root")).alias("holds")).collect()
    assert {r.text: r.holds for r in checked} == {"x": False, "y": False, None: True, "": True}


def test_single_leaf_and_empty_table(spark):
    one = spark.createDataFrame([(1, "a", "x")], "doc_id bigint, lang string, text string").withColumn("leaf", row_digest("text"))
    (row,) = merkle_manifest(one, "lang", ["doc_id"]).collect()
    assert row.leaf == row.subroot == row.root == digest("1:x") and row.path == []
    assert merkle_manifest(one.limit(0), "lang", ["doc_id"]).count() == 0
