"""Row numbers over a total order without funnelling rows into one task.

``Window.orderBy`` with no partition, or a window partitioned by a key that
may hold a third of all rows, sorts that whole set in a single task. Here the
rows are instead range-partitioned on the full order (a hot group is spread
over many partitions because the order columns split it), each row takes
its position inside its partition, and small per-partition counts turn
positions into global or per-group row numbers. The ordered frame is
checkpointed once so the positions are fixed before they are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.session import materialize


def _positioned(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id().cast("bigint")
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumn("_pid", pid).withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
    )


def _as_columns(cols: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_number_global(df: DataFrame, order: list, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which should be a total order)."""
    order_cols = _as_columns(order)
    pos = _positioned(df, order_cols, partitions)
    counts = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # At most one row per partition: bounded by the partition count, so one task may sum it.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).select("_pid", "_off")
    return (
        pos.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("int"))
        .drop("_pid", "_pos", "_off")
    )


def row_number_within(
    df: DataFrame, partition_by: list[str], order: list, name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``partition_by`` group, skew-safe."""
    order_cols = _as_columns(partition_by) + _as_columns(order)
    pos = _positioned(df, order_cols, partitions)
    pieces = pos.groupBy("_pid", *partition_by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    # One row per (partition, group) piece; a group has at most one piece per partition.
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    keys = ["_pid", *partition_by]
    joined = pos.join(offsets, [pos[k].eqNullSafe(offsets[k]) for k in keys])
    for k in keys:
        joined = joined.drop(offsets[k])
    return joined.withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_first") + 1).cast("int")).drop(
        "_pid", "_pos", "_off", "_first"
    )
