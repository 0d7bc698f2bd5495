"""Exact duplicates against a plain grouping of whole texts."""

from __future__ import annotations

import re

from farelab.llm import exact_duplicates
from farelab.llm.exact_duplicates import exact_duplicates as find


def test_groups_equal_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "HEAD_BYTES", 4)
    monkeypatch.setattr(exact_duplicates, "FIRST_RUN", 8)
    monkeypatch.setattr(exact_duplicates, "GROWTH", 2)
    long = "a shared beginning that goes on for more than one run of bytes " * 40
    texts = [None, "", " ", "\n\t", "a", "b", "a ", " a", "é", "e", long, long + "x", long + "y", long.replace(" ", "\n "), long[:-9] + "different"]
    rows = [(100 - i, t, f"r{i}") for i, t in enumerate(texts * 3 + ["hot  text"] * 300)]
    rows += [(100, None, "again"), (None, "a", "unnamed"), (None, "only unnamed", "u1"), (None, "only unnamed", "u2")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digit string").repartition(5)
    got = find(docs, carry=["digit"]).collect()

    groups: dict[str, list] = {}
    for doc_id, text, name in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append((doc_id, name))
    expected = {}
    for members in groups.values():
        ids = [i for i, _ in members if i is not None]
        for doc_id, name in members:
            expected[name] = (doc_id, min(ids) if ids else None, len(members))
    assert {r.digit: (r.doc_id, r.keep_id, r.group_size) for r in got} == expected
    assert len(got) == len(rows)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert find(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
