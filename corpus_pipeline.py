"""Turn the documents table into training shards: filter, de-duplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs, tables_dir)``
that works on all documents the steps before it kept. ``run`` applies them to the
documents table and writes every step's result as Parquet before the next one reads it.

Decisions return to documents by a row id, as a ``doc_id`` may be missing or repeated.
The id is the row's place in its Parquet file, so documents must come straight from
Parquet files, and no step has to store a numbered copy of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelab.llm.decontamination import benchmark_overlap
from farelab.llm.mixing import mix_sources
from farelab.llm.near_duplicates import near_duplicate_groups
from farelab.llm.quality import judge_quality
from farelab.llm.sharding import shard_by_curve
from farelab.session import fresh_dir, write_table
from farelab.sources.tables import read_table


# Documents must not have columns whose names begin like this.
ROW = "_row_of_file"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number, the same in every scan: that of their file and their place in it."""
    path, at, number = (f"{ROW}_{part}" for part in ("path", "at", "number"))
    placed = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(at))
    files = placed.select(path).distinct().withColumn(number, F.row_number().over(Window.orderBy(path)).cast("bigint"))
    # One row per file, a list that Spark's driver holds for every scan.
    numbered = placed.join(F.broadcast(write_table(files, "files")), path)
    return numbered.withColumn(ROW, F.shiftleft(number, 40) + F.col(at)).drop(path, at, number)


def _by_row(docs: DataFrame) -> DataFrame:
    """Numbered documents under their row id, for operators that return a decision per ``doc_id``."""
    return docs.withColumn("doc_id", F.col(ROW))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Numbered documents whose row id is the ``doc_id`` of a chosen row."""
    return docs.join(chosen.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    docs = _numbered(docs)
    return _only(docs, judge_quality(_by_row(docs)).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its 5-word shingles.

    Of rows that repeat a ``doc_id`` one goes on. First is the smallest ``doc_id``; documents without one come last.
    """
    docs = _numbered(docs)
    rows = docs.select("doc_id", ROW)
    delivered = rows.groupBy("doc_id").agg(F.min(ROW).alias("first"), F.count("*").alias("n")).where("doc_id is not null and n > 1")
    again = write_table(rows.join(delivered, "doc_id").where(F.col(ROW) > F.col("first")).select(ROW), "repeated-rows")
    docs = docs.join(again, ROW, "left_anti")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = near_duplicate_groups(_by_row(docs), shingle_words=5, percent=80).select(F.col("doc_id").alias(ROW), "component_id")
    first = docs.select(ROW, place.alias("place")).join(groups, ROW).groupBy("component_id").agg(F.min("place").alias("place"))
    return _only(docs, first.select(F.col("place")[ROW].alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no 10-word window of a benchmark item."""
    docs = _numbered(docs)
    found = benchmark_overlap(_by_row(docs), read_table(spark, tables_dir, "benchmark"), window=10)
    return _only(docs, found.where("n_hit = 0"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its budget of words.

    Documents stay whole: one that the budget cuts is in if at least half of it fits.
    """
    columns, docs = docs.columns, _numbered(docs)
    named = docs.withColumn("doc_id", F.coalesce("doc_id", ROW))
    mixed = mix_sources(named, weights=[5, 2, 1], share=1.5, most=2.0, carry=[ROW]).where("size > 0")
    copies = mixed.select(ROW, F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in curve order of source, language and size."""
    return shard_by_curve(docs, shards=40)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
