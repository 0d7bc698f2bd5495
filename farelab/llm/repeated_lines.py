"""Repeated lines, equal or one word apart, by a join of deletion neighbourhoods.

A line's neighbourhood is every variant that leaves out one word. Two lines are at most
one word apart (replaced, added or missing) exactly when they share a variant at the
same place, so equal variant keys find all such pairs without comparing lines. Each
variant remembers the earliest line that has it; a later line with the same variant
repeats that line, once their words are compared.

One changed word leaves the first or the last half of a line as it was. Lines that share
neither half with another line therefore need no variants, which is most lines. In lines
of one to three words a word is too large a part: they are compared in the same way
character by character. Equal
lines are merged before anything else, so a line that is everywhere is one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.session import write_table
from farelab.sources.tables import read_table

LEAST_WORDS = 4
LEAST_CHARACTERS = 8
BLOCK = 64


def _words() -> Column:
    """Words of a line. Most lines hold no other white space than spaces, where splitting needs no pattern."""
    line = F.col("content")
    other = line.contains("\t") | line.contains("\v") | line.contains("\f") | line.contains("\r")
    parts = F.when(other, F.split(line, r"[\x20\x09-\x0D]", -1)).otherwise(F.split(line, " ", -1))
    return F.array_remove(parts, "")


def _with_words(lines: DataFrame) -> DataFrame:
    """``(at, words, key)`` of lines with a word: their document and number, their words, and the words' hash."""
    split = lines.select(F.struct("doc_id", "line").alias("at"), _words().alias("words")).where(F.size("words") > 0)
    return split.withColumn("key", F.xxhash64("words"))


def _in_units(lines: DataFrame, least_words: int) -> DataFrame:
    """Lines whose ``words`` are the units they are compared by: characters in short lines, none in very short ones."""
    characters = F.array_remove(F.split(F.array_join("words", " "), "", -1), "")
    # The space before each character tells them from words.
    spelled = F.when(F.length(F.array_join("words", " ")) >= LEAST_CHARACTERS, F.transform(characters, lambda c: F.concat(F.lit(" "), c)))
    return lines.withColumn("words", F.when(F.size("words") >= least_words, F.col("words")).otherwise(spelled))


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``(doc_id, line, content)`` of the lines at the given places; only documents that have one are split."""
    wanted = places.groupBy("at.doc_id").agg(F.collect_list("at.line").alias("wanted"))

    def pick(lines: Column) -> Column:
        return F.transform("wanted", lambda i: F.struct(i.alias("line"), F.get(lines, i).alias("content")))

    picked = F.element_at(F.transform(F.array(F.split("text", "\n", -1)), pick), 1)
    return docs.join(wanted, "doc_id").select("doc_id", F.inline(picked)).where("content is not null")


def _halves(least_words: int) -> Column:
    """Keys of the line's first and last half, also for partners with one word less.

    Halves are an even number of words, so three of four lines have the same length of half as those partners.
    """
    n = F.size("words")
    shorter = F.greatest(n - 1, F.lit(least_words))
    lengths = F.array_distinct(F.array(*(2 * F.floor(size / 4) for size in (n, shorter))).cast("array<int>"))

    def both(h: Column) -> Column:
        front, back = F.slice("words", F.lit(1), h), F.slice("words", n - h + 1, h)
        return F.array(F.xxhash64(F.lit(0), front), F.xxhash64(F.lit(1), back))

    return F.flatten(F.transform(lengths, both))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column) -> Column:
    """Sums of the first 0, 1, 2, ... values. Each step copies the array, so it must be short."""
    zero = F.array(F.lit(0).cast("bigint"))
    return F.aggregate(values, zero, lambda seen, v: F.array_append(seen, F.element_at(seen, -1) + v))


def _block_sums(values: Column, n: Column) -> Column:
    """Running sums of every ``BLOCK`` values on their own."""
    return F.transform(F.sequence(F.lit(0), n - 1, F.lit(BLOCK)), lambda start: _running(F.slice(values, start + 1, F.lit(BLOCK))))


def _join_blocks(blocks: Column) -> Column:
    """One array of running sums from those of the blocks."""
    before = _running(F.transform(blocks, lambda sums: F.element_at(sums, -1)))

    def lifted(offsets: Column) -> Column:
        return F.transform(blocks, lambda sums, i: _let(offsets[i], lambda o: F.transform(F.slice(sums, 2, BLOCK), lambda x: x + o)))

    return F.concat(F.array(F.lit(0).cast("bigint")), F.flatten(_let(before, lifted)))


def _variants() -> Column:
    """Keys of the line without each of its words, and of the line as a longer one without its extra word."""
    n = F.size("words")

    def totals(words: Column) -> Column:
        """Sums of the first 0, 1, 2, ... words, each word weighed by its place."""
        placed = F.transform(words, lambda w, i: F.shiftright(F.xxhash64(w, i), 24))
        return _let(placed, lambda values: _let(_block_sums(values, n), _join_blocks))

    both = F.struct(totals(F.col("words")).alias("front"), totals(F.reverse("words")).alias("back"))

    def keys(sums: Column) -> Column:
        def key(i: Column, skipped: int) -> Column:
            return F.xxhash64(sums["front"][i], sums["back"][n - i - skipped], n - skipped)

        without = F.transform(F.sequence(F.lit(0), n - 1), lambda i: key(i, 1))
        return F.concat(without, F.transform(F.sequence(F.lit(0), n), lambda i: key(i, 0)))

    return F.element_at(F.transform(F.array(both), keys), 1)


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word lists differ by at most one replaced, added or missing word."""

    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda v, w: F.coalesce(v == w, F.lit(False))), False)
        return F.when(differs > 0, differs - 1).otherwise(F.greatest(F.size(x), F.size(y)))

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, line, edits)`` for every line that repeats an earlier one.

    ``line`` counts a text's lines from 0. ``edits`` is 0 where an earlier line has the same
    words and 1 where one differs by a single word, or by a single character where both have
    fewer than ``least_words`` words (4 at least) and eight characters or more. Earlier means a smaller ``doc_id``, or further up in the same
    text; lines are judged on the input, not on what is left. White space between words does
    not count, and lines without a word are never listed. Null and empty texts have none;
    rows without a ``doc_id`` are left out; rows that repeat a ``doc_id`` count once. Only
    ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    every = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    units = _in_units(_with_words(every), least_words)
    halves = F.when(F.col("words").isNotNull(), _halves(least_words)).alias("halves")
    placed = write_table(units.select("at", "key", halves), "lines")
    first = write_table(placed.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("n")), "first-lines")
    equal = (
        placed.select("at", "key")
        .join(first.where("n > 1"), "key")
        .where(F.col("at") > F.col("first"))
        .select("at", F.lit(0).alias("edits"))
    )

    halves = placed.where("halves is not null").select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    similar = halves.join(shared.select("half"), "half").select("key").distinct()
    tested = first.join(similar, "key").select(F.col("first").alias("at"))
    # From here on words are compared as hashes.
    hashed = F.transform("words", lambda w: F.shiftright(F.xxhash64(w), 24))
    similar_lines = _in_units(_with_words(_lines_at(docs, tested)), least_words).where("words is not null").withColumn("words", hashed)
    candidates = write_table(similar_lines.dropDuplicates(["key"]), "similar-lines")
    variants = candidates.select("key", "at", F.explode(_variants()).alias("variant"))
    earliest = variants.groupBy("variant").agg(
        F.min(F.struct("at", "key")).alias("lead"), F.count("*").alias("n")
    )
    pairs = (
        variants.join(earliest.where("n > 1"), "variant")
        .where(F.col("at") > F.col("lead.at"))
        .groupBy("key")
        .agg(F.min("lead").alias("lead"))
        .select("key", F.col("lead.key").alias("lead_key"))
    )
    leads = candidates.select(F.col("key").alias("lead_key"), F.col("words").alias("lead_words"))
    near = (
        pairs.join(candidates.select("key", "at", "words"), "key")
        .join(leads, "lead_key")
        .where(_one_word_apart(F.col("words"), F.col("lead_words")))
        .select("at", F.lit(1).alias("edits"))
    )
    # Of equal lines only the first was tested; the others are listed as equal to it.
    return equal.union(near).distinct().select("at.doc_id", "at.line", "edits")


def list_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines that repeat an earlier line of the corpus, equal or one word apart."""
    docs = read_table(spark, tables_dir, "documents")
    found = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("line", "edits"))).alias("repeats"))
    count = F.coalesce(F.size("repeats"), F.lit(0)).cast("bigint")
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", count.alias("n_repeats"), "repeats")
