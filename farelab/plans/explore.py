"""Exploration jobs over the trip table: profiles, distributions, maps and previews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.functions.geo import grid_cell, trip_distance_km
from farelab.functions.numeric import safe_ln
from farelab.functions.timeparts import TRIP_ZONE, with_time_parts
from farelab.operators import profile as P
from farelab.operators.quality import delivery_groups, valid_expr
from farelab.plans.common import load_clean_trips
from farelab.session import fresh_dir, write_table
from farelab.sources.tables import TRIP_COLUMNS, TRIPS, read_table, read_trips

FARE_BINS = 30
DISTANCE_BINS = 50


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and, per column, type and non-null count of the trip table."""
    return P.profile_columns(read_table(spark, tables_dir, TRIPS))


def fare_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare distribution in exactly 30 equal-width bins between the smallest and largest fare."""
    return P.equal_width_bins(read_trips(spark, tables_dir), "fare_amount", FARE_BINS)


def log_fare_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of ln(fare) over positive fares in exactly 30 equal-width bins."""
    return P.equal_width_bins(read_trips(spark, tables_dir), safe_ln("fare_amount"), FARE_BINS)


def pickup_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pickup latitude and longitude over all delivered records."""
    return P.centroid(read_trips(spark, tables_dir))


def pickup_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup counts per 0.01-degree cell, the table behind a pickup map."""
    return P.density_grid(read_trips(spark, tables_dir))


def _distance_bins(clean: DataFrame) -> DataFrame:
    fare = F.col("fare_amount")
    return P.equal_width_bins(
        clean.withColumn("distance_km", trip_distance_km()),
        "distance_km",
        DISTANCE_BINS,
        extra={"avg_fare": F.avg(fare), "min_fare": F.min(fare), "max_fare": F.max(fare)},
        keep_empty=False,
    )


def distance_fare_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare summary per distance bin (50 equal-width bins) over clean trips."""
    return _distance_bins(load_clean_trips(spark, tables_dir))


def preview_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five records with the smallest trip_id, ranked 1-5."""
    top = P.head_rows(read_trips(spark, tables_dir), ["trip_id"], 5)
    return top.select("rank", *TRIP_COLUMNS)


def top_pickup_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest 0.01-degree pickup cells among clean trips, with share and mean fare."""
    return P.top_cells(load_clean_trips(spark, tables_dir), "fare_amount", n=10).withColumnRenamed(
        "avg_value", "avg_fare"
    )


def fare_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance per local weekday and hour, with weekday and grand totals.

    One ``rollup`` aggregation: each level is computed from the trips
    themselves (the Expand runs before the partial aggregate), never from
    averages of averages.
    """
    trips = with_time_parts(load_clean_trips(spark, tables_dir)).withColumn("distance_km", trip_distance_km())
    return trips.rollup("day_of_week", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("distance_km").alias("avg_km"),
    )


def haversine_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle pickup-to-dropoff distance of every delivered record."""
    return read_trips(spark, tables_dir).select("trip_id", trip_distance_km().alias("distance_km"))


def local_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday, hour and am/pm of each pickup at the fixed four-hour offset."""
    return with_time_parts(read_trips(spark, tables_dir)).select(
        "trip_id", "local_time", "day_of_week", "hour", "am_or_pm"
    )


def local_time_parts_zoned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday, hour and am/pm of each pickup in New York civil time (daylight saving applied)."""
    return with_time_parts(read_trips(spark, tables_dir), zone=TRIP_ZONE).select(
        "trip_id", "local_time", "offset_hours", "day_of_week", "hour", "am_or_pm"
    )


def log_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(fare) of each record; null for null, non-positive or NaN fares."""
    return read_trips(spark, tables_dir).select("trip_id", "fare_amount", safe_ln("fare_amount").alias("log_fare"))


@dataclass
class _Bins:
    """An equal-width histogram to be counted along with others."""

    value: Column
    bins: int

    def range(self, name: str, rows: Column) -> list[Column]:
        v = F.when(rows & ~F.isnan(self.value), self.value)
        return [F.min(v).alias(f"{name}_lo"), F.max(v).alias(f"{name}_hi")]

    def place(self, name: str) -> Column:
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        known = self.value.isNotNull() & ~F.isnan(self.value)
        return F.when(known, P.bin_of(self.value, lo, (hi - lo) / float(self.bins), self.bins).cast("bigint"))

    def table(self, name: str, ranges: DataFrame, counted: DataFrame, extra: list[str] = ()) -> DataFrame:
        """``(bin, lo, hi, count)`` of every bin, or with ``extra`` columns of those that hold a row."""
        found = counted.where(F.col("summary") == name).select(F.col("y").cast("int").alias("bin"), "count", *extra)
        edges = ranges.where(F.col(f"{name}_lo").isNotNull()).select(
            F.explode(F.sequence(F.lit(1), F.lit(self.bins))).alias("bin"),
            F.col(f"{name}_lo").alias("low"),
            ((F.col(f"{name}_hi") - F.col(f"{name}_lo")) / float(self.bins)).alias("width"),
        )
        lo = F.col("low") + (F.col("bin") - 1) * F.col("width")
        return edges.join(found, "bin", "inner" if extra else "left").select(
            "bin", lo.alias("lo"), (lo + F.col("width")).alias("hi"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), *extra
        )


def histograms() -> dict[str, _Bins]:
    """The histograms of the exploration report; the one of distances is over clean trips, the others over all records."""
    return {
        "fare_histogram": _Bins(F.col("fare_amount"), FARE_BINS),
        "log_fare_histogram": _Bins(safe_ln("fare_amount"), FARE_BINS),
        "distance_fare_bins": _Bins(trip_distance_km(), DISTANCE_BINS),
    }


def trip_counts(trips: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows per bin or cell of every summary, in one pass over the trips.

    Repeated deliveries become one row with their number, so summaries of all records
    and of clean trips come from the same rows.
    """
    groups = delivery_groups(trips.drop("medallion")).crossJoin(F.broadcast(ranges))
    valid, no_column = F.col("reason").isNull(), F.lit(None).cast("bigint")
    both = F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()
    cells = [F.when(both, grid_cell(c, P.CELLS_PER_DEGREE)) for c in ("pickup_latitude", "pickup_longitude")]
    entries = [("pickup_density_grid", *cells, F.col("copies"))]
    for name, bins in histograms().items():
        once = name == "distance_fare_bins"
        place = F.when(valid, bins.place(name)) if once else bins.place(name)
        entries.append((name, place, no_column, F.lit(1).cast("bigint") if once else F.col("copies")))
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("summary"), y.alias("y"), x.alias("x"), w.alias("weight")) for n, y, x, w in entries)))
    fare = F.col("fare_amount")
    return (
        groups.select(each.alias("entry"), fare)
        .where("entry.y is not null")
        .groupBy("entry.summary", "entry.y", "entry.x")
        .agg(F.sum("entry.weight").alias("count"), F.avg(fare).alias("avg_fare"), F.min(fare).alias("min_fare"), F.max(fare).alias("max_fare"))
    )


def explore_trips_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exploration job: two passes over one snapshot of the trips feed six summaries.

    The first pass takes the column profile, the centroid and the range of every
    histogram; the second counts all bins and cells. The table's files are listed
    once, when it is opened, so both passes read the same rows even if files are
    added to the folder meanwhile.
    The fare and log-fare histograms, the pickup centroid, the pickup
    density grid and the distance-fare bins are each written as a Parquet
    table under ``out_dir`` (a fresh folder below the checkpoint root by
    default). Returns the column profile of the same snapshot.
    """
    out = out_dir or fresh_dir(spark, "explore_trips_report")
    snap = read_table(spark, tables_dir, TRIPS)
    # Repeated deliveries are copies, so the range of clean trips needs no de-duplication.
    within = {name: valid_expr() if name == "distance_fare_bins" else F.lit(True) for name in histograms()}
    found = [c for name, bins in histograms().items() for c in bins.range(name, within[name])]
    first = write_table(snap.agg(*P.column_counts(snap), *P.centroid_columns(), *found), "trip-ranges")
    ranges = first.select(*(f"{name}_{end}" for name in histograms() for end in ("lo", "hi")))
    counted = write_table(trip_counts(snap.select(*TRIP_COLUMNS), ranges), "trip-counts")

    fares = ["avg_fare", "min_fare", "max_fare"]
    tables = {name: bins.table(name, ranges, counted, fares if name == "distance_fare_bins" else []) for name, bins in histograms().items()}
    tables["pickup_centroid"] = first.select("lat", "lon", "n")
    cells = counted.where("summary = 'pickup_density_grid'").select(F.col("y").alias("cell_y"), F.col("x").alias("cell_x"), "count")
    tables["pickup_density_grid"] = P.with_cell_corner(cells)
    tables["profile_columns"] = P.profile_rows(first, snap)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/profile_columns")
