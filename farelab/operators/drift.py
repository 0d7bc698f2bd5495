"""How far the distribution of each feature has moved away from a base, period by period.

Categories are compared by total variation, numbers by the greatest gap between the two
cumulative distributions (Kolmogorov-Smirnov). Both are exact and lie between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelab.session import write_table


def distribution_drift(df: DataFrame, period: str, categories: list[str], numerics: list[str]) -> DataFrame:
    """``(period, feature, n, drift)`` of every period against the base rows, which have a null ``period``.

    A null value of a feature is left out of that feature. Without base rows there is no result.
    Rows are first counted by period and value, so frequent values cost one row per period.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("text"), number.alias("number")) for c in categories]
    values += [F.struct(F.lit(c).alias("feature"), text.alias("text"), F.col(c).cast("double").alias("number")) for c in numerics]
    stacked = df.select(F.col(period).alias("period"), F.explode(F.array(*values)).alias("value")).select("period", "value.*")
    counts = write_table(stacked.groupBy("period", "feature", "text", "number").agg(F.count("*").alias("n")), "value-counts")
    drift = _total_variation(counts.where("text is not null")).unionByName(_greatest_gap(counts.where("number is not null")))
    return drift.withColumnRenamed("period", period)


def _total_variation(counts: DataFrame) -> DataFrame:
    """Half the sum of absolute differences of shares: what the period has in excess of the base."""
    base, later = counts.where("period is null"), counts.where("period is not null")
    base_totals = base.groupBy("feature").agg(F.sum("n").alias("base_total"))
    totals = later.groupBy("period", "feature").agg(F.sum("n").alias("total"))
    compared = (
        later.join(totals, ["period", "feature"])
        .join(base_totals, "feature")
        .join(base.select("feature", "text", F.col("n").alias("base_n")), ["feature", "text"], "left")
    )
    excess = F.col("n") / F.col("total") - F.coalesce("base_n", F.lit(0)) / F.col("base_total")
    # Rounded shares may add up to slightly more than 1.
    drift = F.least(F.sum(F.greatest(excess, F.lit(0.0))), F.lit(1.0))
    return compared.groupBy("period", "feature").agg(F.sum("n").alias("n"), drift.alias("drift"))


def _greatest_gap(counts: DataFrame) -> DataFrame:
    """Greatest difference of the cumulative shares, found at or just below a value of the period.

    Values are sorted across tasks. Each task sums its own range, and the totals of the
    ranges before it, one row per range, complete the sums.
    """
    ranges = counts.repartitionByRange("feature", "number").withColumn("range", F.spark_partition_id())
    values = write_table(ranges.withColumn("base_n", F.when(F.col("period").isNull(), F.col("n")).otherwise(0)), "value-ranges")

    def range_totals(rows: DataFrame, keys: list[str], column: str, prefix: str) -> DataFrame:
        whole = Window.partitionBy(*keys)
        earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        return rows.groupBy("range", *keys).agg(F.sum(column).alias("in_range")).select(
            "range",
            *keys,
            F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias(f"{prefix}before"),
            F.sum("in_range").over(whole).alias(f"{prefix}total"),
        )

    base = range_totals(values, ["feature"], "base_n", "base_").where("base_total > 0")
    periods = range_totals(values.where("period is not null"), ["period", "feature"], "n", "")
    summed = values.withColumns({
        "base_up_to": F.sum("base_n").over(Window.partitionBy("range", "feature").orderBy("number")),
        "base_at": F.sum("base_n").over(Window.partitionBy("range", "feature", "number")),
        "up_to": F.sum("n").over(Window.partitionBy("range", "feature", "period").orderBy("number")),
    }).where("period is not null")
    up_to, base_up_to = F.col("before") + F.col("up_to"), F.col("base_before") + F.col("base_up_to")
    gap_at = F.abs(up_to / F.col("total") - base_up_to / F.col("base_total"))
    gap_below = F.abs((up_to - F.col("n")) / F.col("total") - (base_up_to - F.col("base_at")) / F.col("base_total"))
    compared = summed.join(base, ["range", "feature"]).join(periods, ["range", "period", "feature"])
    return compared.groupBy("period", "feature").agg(F.sum("n").alias("n"), F.max(F.greatest(gap_at, gap_below)).alias("drift"))
