"""Table profiles and the summaries behind exploration charts.

Every summary here is one aggregation with a partial (map-side) stage, so a
hot value -- one cell or one bin holding a third of the rows -- is combined
on the executors before anything is shuffled. Bin edges come from a one-row
global aggregate, joined back as a broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.functions.geo import grid_cell

CELLS_PER_DEGREE = 100


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, type, non-null count and row count.

    A single pass: ``count(c)`` for every column next to ``count(*)``, then
    unpivoted. NaN counts as a value.
    """
    return profile_rows(df.agg(*column_counts(df)), df)


def column_counts(df: DataFrame) -> list[Column]:
    """Aggregates that :func:`profile_rows` needs, to be taken along with others in one pass."""
    return [F.count(F.lit(1)).alias("_rows"), *(F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns))]


def profile_rows(counts: DataFrame, df: DataFrame) -> DataFrame:
    """The column profile of ``df`` from the row that holds its :func:`column_counts`."""
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.explode(entries).alias("e"), "_rows").select(
        F.col("e.position").cast("int").alias("position"),
        F.col("e.column").alias("column"),
        F.col("e.dtype").alias("dtype"),
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("_rows").cast("bigint").alias("rows"),
    )


def bin_of(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Number of the equal-width bin that holds a value; the maximum falls in the last bin."""
    raw = F.floor((v - lo) / width) + 1
    return F.when(width == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def equal_width_bins(
    df: DataFrame,
    value: str | Column,
    bins: int = 30,
    extra: dict[str, Column] | None = None,
    keep_empty: bool = True,
) -> DataFrame:
    """Equal-width histogram of ``value`` between its minimum and maximum.

    Returns ``(bin, lo, hi, count, *extra)`` for bins 1..``bins``; the maximum
    falls in the last bin and a constant input puts everything in bin 1 with
    ``lo = hi``. Null and NaN values are ignored. With ``keep_empty`` every
    bin is listed (count 0); otherwise only occupied bins. No rows for an
    empty input.
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = df.withColumn("_v", v).where(F.col("_v").isNotNull() & ~F.isnan(F.col("_v")))
    stats = vals.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = vals.crossJoin(F.broadcast(stats)).withColumn(
        "bin", bin_of(F.col("_v"), F.col("_lo"), F.col("_w"), bins)
    )
    aggs = [F.count(F.lit(1)).alias("count")] + [c.alias(n) for n, c in (extra or {}).items()]
    counts = binned.groupBy("bin").agg(*aggs)
    spark = df.sparkSession
    if keep_empty:
        frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
        out = frame.join(counts, "bin", "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)))
    else:
        out = counts.crossJoin(F.broadcast(stats))
    lo = F.col("_lo") + (F.col("bin") - 1) * F.col("_w")
    return (
        out.withColumn("lo", lo)
        .withColumn("hi", F.col("lo") + F.col("_w"))
        .select(
            "bin",
            "lo",
            "hi",
            F.col("count").cast("bigint").alias("count"),
            *list((extra or {}).keys()),
        )
    )


def centroid(df: DataFrame) -> DataFrame:
    """Mean pickup latitude and longitude, each over its own non-null values; ``n`` rows with both."""
    return df.agg(*centroid_columns())


def centroid_columns(lat: str = "pickup_latitude", lon: str = "pickup_longitude") -> list[Column]:
    """The aggregates of a centroid: ``lat``, ``lon`` and ``n``."""
    both = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return [F.avg(lat).alias("lat"), F.avg(lon).alias("lon"), F.count(F.when(both, F.lit(1))).cast("bigint").alias("n")]


def density_grid(
    df: DataFrame, lat: str = "pickup_latitude", lon: str = "pickup_longitude", cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Point counts per grid cell of ``1 / cells_per_degree`` degrees; empty cells absent."""
    counts = (
        df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .select(grid_cell(lat, cells_per_degree).alias("cell_y"), grid_cell(lon, cells_per_degree).alias("cell_x"))
        .groupBy("cell_y", "cell_x")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return with_cell_corner(counts, cells_per_degree)


def with_cell_corner(cells: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Add the degrees of each cell's lower corner."""
    corner = {"lat_lo": F.col("cell_y") / float(cells_per_degree), "lon_lo": F.col("cell_x") / float(cells_per_degree)}
    return cells.withColumns(corner)


def head_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` with a 1-based ``rank``.

    Planned as a take-ordered (per-partition top-n, then a merge of at most
    ``n`` rows per partition), never a full sort; the rank is numbered over
    those ``n`` rows only.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_cells(
    df: DataFrame,
    value: str,
    lat: str = "pickup_latitude",
    lon: str = "pickup_longitude",
    n: int = 10,
    cells_per_degree: int = 100,
) -> DataFrame:
    """The ``n`` busiest grid cells with their share of all rows and mean ``value``.

    Cells are aggregated once (partial aggregation absorbs a hot cell); the
    total is summed from that cell table, and the top ``n`` is a take-ordered.
    """
    cells = (
        df.select(
            grid_cell(lat, cells_per_degree).alias("cell_y"),
            grid_cell(lon, cells_per_degree).alias("cell_x"),
            F.col(value).alias("_v"),
        )
        .groupBy("cell_y", "cell_x")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("_v").alias("avg_value"))
    )
    total = cells.agg(F.sum("trips").alias("_total"))
    top = head_rows(cells, [F.desc("trips"), F.asc("cell_y"), F.asc("cell_x")], n)
    return top.crossJoin(F.broadcast(total)).select(
        "rank",
        "cell_y",
        "cell_x",
        F.col("trips").cast("bigint").alias("trips"),
        (F.col("trips") / F.col("_total")).alias("share"),
        "avg_value",
    )
