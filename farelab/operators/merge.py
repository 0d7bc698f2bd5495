"""Keyed upserts into a Parquet table whose partitions keep each batch's work local.

A record keeps its partition value for life (a trip's pickup month), so a batch only
concerns the partitions it has rows for. Those are rewritten; all other files stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelab.session import materialize
from farelab.sources.tables import read_written


def upsert_partitions(rows: DataFrame, path: str, key: str, partition: str) -> None:
    """Insert new keys into the table at ``path`` and replace the rows of known ones.

    ``rows`` may repeat a key with equal rows; one of them is kept. The ``partition``
    column must not be null, and a key must always come with the same value of it.
    Spark completes the new partitions in a staging folder before any old one goes.
    """
    spark = rows.sparkSession
    rows = materialize(rows.dropDuplicates([key]))
    old = read_written(spark, path, rows.schema).join(rows.select(partition).distinct(), partition, "left_semi")
    both = old.select(*rows.columns, F.lit(1).alias("_age")).union(rows.withColumn("_age", F.lit(0)))
    # One shuffle serves the merge and the files: dealt by range, all rows of a key meet in one
    # task, and a partition's rows lie in few tasks, so in few files, and a large one in several.
    dealt = both.repartitionByRange(partition, key)
    newest = F.row_number().over(Window.partitionBy(partition, key).orderBy("_age"))
    merged = dealt.withColumn("_place", newest).where((F.col("_place") == 1) | F.col(key).isNull()).drop("_age", "_place")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
