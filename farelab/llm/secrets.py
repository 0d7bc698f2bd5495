"""Secrets in texts: fixed patterns, and strings that look random to a pair of character models.

Patterns find assignments to password-like names, access keys and long hexadecimal
strings. A long unbroken string that no pattern covers is compared under two Markov
models of its character pairs, one of random strings and one of ordinary identifiers. It
is reported when the log-likelihood ratio is clearly on the random side. Both models are
trained on labelled strings of sampled documents: what the patterns find is random, plain
words and the other long strings of those documents are ordinary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.session import materialize
from farelab.sources.tables import read_table

# Per kind: what stands before the value, the value, and the value's least length. Conditions in front of a match
# change no result; they spare the search most starting points.
PATTERNS = {
    "assign": (
        r"""(?i)(?=[pstaPSTA])((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA)([A-Z0-9]+)", 14),
    "hex": (r"(?<![0-9a-f])()([0-9a-f]{16,}+)", 16),
}
LONG_STRING = r"(?<![A-Za-z0-9+/_-])()([A-Za-z0-9+/_-]{20,}+)"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SAMPLE_DOCUMENTS = 2000
WORD_DOCUMENTS = 200
LEAST_RATIO = 12.0

# Marks around a match. In the text itself they are replaced first, by a character no pattern knows.
_OPEN, _VALUE, _CLOSE, _OTHER = "\ue000", "\ue001", "\ue002", "\ue003"
_SPAN = "struct<start:int,kind:string,stop:int,value:string>"


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut before each leftmost match of the pattern, with marks inside the match."""
    return F.split(F.regexp_replace(text, pattern, f"{_OPEN}$1{_VALUE}$2{_CLOSE}"), _OPEN, -1)


def _spans(pieces: str, least: int, kind: str) -> Column:
    """The matches in a column of pieces as spans in characters; values under ``least`` characters are dropped."""

    def add(seen: Column, piece: Column) -> Column:
        match = F.substring_index(piece, _CLOSE, 1)
        value = F.substring_index(match, _VALUE, -1)
        stop = seen["at"] + F.length(match) - 1
        span = F.struct(seen["at"].alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), value.alias("value"))
        found = F.when(F.length(value) >= least, F.array_append(seen["found"], span)).otherwise(seen["found"])
        return F.struct((seen["at"] + F.length(piece) - 2).alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.length(F.get(pieces, F.lit(0))).alias("at"), none.alias("found"))
    matched = F.aggregate(F.slice(pieces, 2, F.size(pieces)), start, add)["found"]
    return F.when(F.size(pieces) > 1, matched).otherwise(none)


def _pair(value: Column, at: Column) -> Column:
    """Number of the character pair at a place of a string, from 1; strings hold ``ALPHABET`` characters only."""
    first, second = (F.call_function("locate", F.substring(value, at + i, F.lit(1)), F.lit(ALPHABET)) for i in (0, 1))
    return (first - 1) * len(ALPHABET) + second


def _pair_ratios(found: DataFrame, texts: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, random against ordinary, from labelled strings."""
    labelled = (
        found.select(F.explode("patterns.value").alias("value"), F.lit(True).alias("random"))
        .union(found.select(F.explode("strings.value"), F.lit(False)))
        .union(texts.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_/-]{4,}"), F.lit(0))), F.lit(False)))
    )
    plain = labelled.where(F.length("value") > 1).withColumn("value", F.regexp_replace("value", "[.=]", "/"))
    pairs = plain.select("random", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"), "value")
    counts = pairs.groupBy("random", _pair(F.col("value"), F.col("at")).alias("pair")).count()
    size = len(ALPHABET)
    tables = {kind: [1.0] * (size * size) for kind in (True, False)}
    for kind, pair, n in counts.collect():  # at most one row per pair of characters and label
        tables[kind][pair - 1] += n

    def given_first(table: list[float]) -> list[float]:
        rows = [table[i : i + size] for i in range(0, size * size, size)]
        return [n / sum(row) for row in rows for n in row]

    # Random strings use alphabets that the samples may lack, so half the model is an even one.
    pairs = zip(given_first(tables[True]), given_first(tables[False]))
    return [math.log(0.5 / size + 0.5 * a) - math.log(b) for a, b in pairs]


def find_secrets(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, word_documents: int = WORD_DOCUMENTS
) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``.

    ``spans`` lists ``(start, kind, stop, value)`` in order of start, in characters from
    0 with ``stop`` exclusive. Kinds are ``assign``, ``access``, ``hex``, each by its own
    pattern, and ``random`` for strings that only the character models tell. Null and
    empty texts have no spans. Without any labelled secret the models see every pair as
    equally random. The models learn from at most ``sample_documents`` documents with a
    match and from the words of ``word_documents`` documents, taken by hash. Only ``doc_id`` and ``text`` are read.
    """
    text, marks = F.coalesce("text", F.lit("")), (_OPEN, _VALUE, _CLOSE)
    taken = text.contains(_OPEN) | text.contains(_VALUE) | text.contains(_CLOSE)
    plain = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.when(taken, F.translate(text, "".join(marks), _OTHER * 3)).otherwise(text).alias("text"),
    )
    cut = plain.select(
        "doc_id", *(_pieces(F.col("text"), p).alias(k) for k, p in [*((k, p) for k, (p, _) in PATTERNS.items()), ("random", LONG_STRING)])
    )
    found = cut.select(
        "doc_id",
        F.concat(*(_spans(kind, least, kind) for kind, (_, least) in PATTERNS.items())).alias("patterns"),
        _spans("random", 20, "random").alias("strings"),
    )

    def apart(string: Column) -> Column:
        return ~F.exists("patterns", lambda known: (known["start"] < string["stop"]) & (string["start"] < known["stop"]))

    found = materialize(found.withColumn("strings", F.filter("strings", apart)))
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    sample = found.where(F.size("patterns") > 0).orderBy(*by_hash).limit(sample_documents)
    texts = plain.orderBy(*by_hash).limit(word_documents)
    # One literal that the planner turns into an array once.
    ratios = F.split(F.lit(" ".join(map(repr, _pair_ratios(sample, texts)))), " ").cast("array<double>")

    def looks_random(string: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(string["value"]) - 1)
        total = F.aggregate(
            places, F.lit(0.0), lambda seen, at: seen + F.element_at(ratios, _pair(string["value"], at).cast("int"))
        )
        return total >= LEAST_RATIO

    order = F.array(*(F.lit(kind) for kind in (*PATTERNS, "random")))
    every = F.concat("patterns", F.filter("strings", looks_random))
    ranked = F.array_sort(F.transform(every, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s.alias("span"))))
    return found.select("doc_id", F.transform(ranked, lambda entry: entry["span"]).alias("spans"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, digest of the pattern spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(count(kind) for kind in PATTERNS),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
