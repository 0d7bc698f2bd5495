"""Running totals over a distributed order, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.session import materialize


def with_total_before(df: DataFrame, order: list, value: Column, name: str, within: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each one in ``order``.

    With ``within``, each group of these (never null) columns has its own totals.
    Rows are range-partitioned by group and order, which spreads a large group over
    many tasks; each task sums its own rows, and one small row per task and group
    carries the totals on. ``order`` should be total, so that reruns agree.
    """
    within = within or []
    order = [F.col(c) if isinstance(c, str) else c for c in [*within, *order]]
    placed = materialize(
        df.withColumn("_value", value.cast("bigint"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    )
    keys = ["_task", *within]
    so_far = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    carried = pieces.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    return (
        placed.withColumn("_own", F.coalesce(F.sum("_value").over(so_far), F.lit(0)))
        .join(carried, keys)
        .withColumn(name, F.col("_carried") + F.col("_own"))
        .drop("_value", "_task", "_at", "_own", "_carried")
    )
