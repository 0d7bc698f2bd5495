"""Token alignment against every pair of overlapping tokens, found one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from farelab.llm import token_alignment
from farelab.llm.token_alignment import align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="no tokenizer files")


def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    at, out = 0, []
    for i, token in tokens:
        out.append((i, at, at + len(token)))
        at += len(token)
    return out


def tokens_of(text: str) -> tuple[list, list]:
    """Both sides' tokens with their bytes, by the tokenizers' own decoding tables."""
    import sentencepiece
    from tokenizers import Tokenizer

    if text not in tokens_of.seen:
        side_a = Tokenizer.from_file(FILES[0])
        side_a.encode_special_tokens = True
        model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
        hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
        to_byte = {chr(256 + i): b for i, b in enumerate(hidden)}
        a = [(i, bytes(to_byte.get(c, ord(c) % 256) for c in side_a.id_to_token(i))) for i in side_a.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in model.encode(text):
            piece = model.id_to_piece(i)
            b.append((i, bytes.fromhex(piece[3:5]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
        tokens_of.seen[text] = a, b
    return tokens_of.seen[text]


tokens_of.seen = {}


def brute_force(texts: list[str | None]) -> list[tuple]:
    links, groups, sizes = [], [], []
    for text in texts:
        a, b = tokens_of(text) if text else ([], [])
        whole = b" " + (text or "").encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        a, b = spans(a), spans(b)
        links.append([(i, j) for i, s, e in a for j, u, v in b if s < v and u < e])
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        cut = [
            ",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
            for low, high in zip([0, *ends], ends)
        ]
        groups.append(cut)
        sizes.append((len(a), len(b)))
    count = Counter(pair for found in links for pair in set(found))
    highest = defaultdict(int)
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    return [
        (
            *size,
            len(cut),
            len(found),
            sum(count[p] == highest[p[0]] for p in found),
            sum(count[p] for p in found),
            hashlib.sha256(";".join(cut).encode()).hexdigest() if cut else "",
        )
        for size, cut, found in zip(sizes, groups, links)
    ]


@pytest.mark.parametrize("group_bytes", [1 << 25, 2000])
def test_equals_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(token_alignment, "GROUP_BYTES", group_bytes)
    texts = [
        None,
        "",
        " ",
        "a",
        "The quick brown fox doesn't jump over 12,345 lazy dogs.",
        "The quick brown fox",
        "the  quick\t brown\n\n\nfox   ",
        "<|endoftext|> and </s> are <unk> plain text <0x41>",
        "holds a ▁ mark",
        "naïve Ångström 你好 \U0001f600 สวัสดี",
        "x" * 400,
        "nul \x00 and \x7f bytes here",
        *(f"Unusual internationalization number {i} of the localized words" for i in range(20)),
    ] + ["the the the"] * 30
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *FILES).collect()}
    assert got == dict(enumerate(brute_force(texts)))


def test_odd_tables(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).count() == 0
    nulls = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id bigint, text string")
    assert sorted(r.n_links for r in align_tokens(nulls, *FILES).collect()) == [0, 0, 0]
    again = align_tokens(spark.createDataFrame([(None, "a"), (None, "a")], "doc_id bigint, text string"), *FILES).collect()
    assert [r.count_sum for r in again] == [2, 2]
