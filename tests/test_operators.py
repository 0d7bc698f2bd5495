"""Operators on small hand-built frames, checked against brute-force answers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from farelab.operators import features as FT
from farelab.operators.merge import upsert_partitions
from farelab.operators.profile import equal_width_bins
from farelab.operators.quality import delivery_groups, validation_flags
from farelab.operators.ranking import row_number_global, row_number_within
from farelab.operators.split import with_exact_split, with_split
from farelab.session import fresh_dir, materialize


def test_equal_width_bins_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (None,), (float("nan"),)], "v double")
    rows = equal_width_bins(df, "v", 3).orderBy("bin").collect()
    assert [(r.bin, r["count"]) for r in rows] == [(1, 1), (2, 1), (3, 2)]
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = equal_width_bins(const, "v", 3).orderBy("bin").collect()
    assert [(r.bin, r.lo, r.hi, r["count"]) for r in rows] == [(1, 5.0, 5.0, 2), (2, 5.0, 5.0, 0), (3, 5.0, 5.0, 0)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert equal_width_bins(empty, "v", 3).count() == 0


def test_split_depends_only_on_key(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "trip_id")
    a = {r.trip_id: r.split for r in with_split(df).collect()}
    b = {r.trip_id: r.split for r in with_split(df.repartition(7)).collect()}
    assert a == b
    for k in [0, 17, 1999]:
        h = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16)
        assert a[k] == ("test" if h < 0.2 * 2**32 else "train")


@pytest.mark.parametrize("n", [0, 1, 5, 37, 1000])
def test_exact_split_matches_brute_force(spark, n):
    df = spark.range(0, n).withColumnRenamed("id", "trip_id")
    got = {r.trip_id for r in with_exact_split(df, final_rows=3).where("split = 'test'").collect()}
    order = sorted(range(n), key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    assert got == set(order[: math.ceil(n / 5)])


def test_global_row_number_matches_sort(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.rank for r in row_number_global(df, [F.desc("v"), F.asc("id")], partitions=7).collect()}
    expected = {id_: i + 1 for i, (id_, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == expected


def test_row_number_within_hot_group(spark):
    rng = random.Random(5)
    # one group holds most rows, so its ranks span several range partitions
    rows = [(i, "hot" if i % 10 else f"g{i % 7}", rng.random()) for i in range(800)]
    df = spark.createDataFrame(rows, "id long, g string, s double")
    got = {r.id: r.rank for r in row_number_within(df, ["g"], [F.desc("s"), F.asc("id")], partitions=6).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted([r for r in rows if r[1] == g], key=lambda t: (-t[2], t[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_validation_flags_one_original_per_trip(spark):
    import datetime as dt

    # Trip records made up for this test, one per rule plus a record delivered three times.
    good = (1, "m", dt.datetime(2012, 1, 1, 10), 10.0, -73.98, 40.75, -73.95, 40.77, 1)
    bad_fare = (2, "m", dt.datetime(2012, 1, 1, 10), -5.0, -73.98, 40.75, -73.95, 40.77, 1)
    swapped = (3, "m", dt.datetime(2012, 1, 1, 10), 10.0, 40.75, -73.98, -73.95, 40.77, 1)
    no_time = (4, "m", None, 10.0, -73.98, 40.75, -73.95, 40.77, 1)
    pax = (5, "m", dt.datetime(2012, 1, 1, 10), 10.0, -73.98, 40.75, -73.95, 40.77, 208)
    schema = (
        "trip_id long, medallion string, pickup_datetime timestamp_ntz, fare_amount double, pickup_longitude double, "
        "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count int"
    )
    df = spark.createDataFrame([good, good, good, bad_fare, swapped, no_time, pax], schema)
    got = sorted((r.trip_id, r.reason, r.is_repeat) for r in validation_flags(delivery_groups(df)).collect())
    assert got == [
        (1, None, False), (1, None, True), (1, None, True), (2, "fare", False), (3, "coordinates", False),
        (4, "pickup_time", False), (5, "passengers", False),
    ]


def test_vocabulary_sorts_in_own_type_and_encodes_unseen(spark):
    df = spark.createDataFrame([(10, "pm", "Wed"), (2, "am", "Fri"), (0, "am", "Mon")], "hour int, am_or_pm string, day_of_week string")
    vocab = FT.fit_vocabulary(df)
    codes = {(r.column, r.value): r.code for r in vocab.collect()}
    assert codes[("hour", "0")] == 0 and codes[("hour", "2")] == 1 and codes[("hour", "10")] == 2
    assert codes[("day_of_week", "Fri")] == 0 and codes[("day_of_week", "Wed")] == 2
    probe = spark.createDataFrame([(10, "am", "Sun"), (2, None, "Fri"), (None, "pm", "Mon"), (0, "am", "Wed")], "hour int, am_or_pm string, day_of_week string")
    got = [tuple(r) for r in FT.encode(probe, vocab).select("hour_code", "am_or_pm_code", "day_of_week_code").collect()]
    assert got == [(2, 0, -1), (1, -1, 0), (-1, 1, 1), (0, 0, 2)]


def test_embedding_widths(spark):
    rows = [("hour", str(i), i) for i in range(24)] + [("am_or_pm", v, i) for i, v in enumerate(["am", "pm"])]
    rows += [("day_of_week", str(i), i) for i in range(7)] + [("other", str(i), i) for i in range(200)]
    vocab = spark.createDataFrame(rows, "column string, value string, code long")
    got = [(r.column, r.k, r.width) for r in FT.embedding_sizes(vocab, ["hour", "am_or_pm", "day_of_week", "other"]).collect()]
    assert got == [("hour", 24, 12), ("am_or_pm", 2, 1), ("day_of_week", 7, 4), ("other", 200, 50)]


def test_pack_unpack_round_trip(spark):
    df = spark.createDataFrame([(1, [3, 0, 6], [1.5, -2.0, 3.25, 4.0, 2.0, 0.5])], "trip_id long, codes array<bigint>, numerics array<double>")
    packed = df.select("trip_id", FT.pack().alias("features"))
    codes, nums = FT.unpack("features", 3)
    back = packed.select(codes.alias("codes"), nums.alias("numerics")).first()
    assert back.codes == [3, 0, 6] and back.numerics == [1.5, -2.0, 3.25, 4.0, 2.0, 0.5]


def test_embedding_lookup_fails_on_unknown_code(spark):
    tables = spark.createDataFrame([(0, 0, [1.0]), (1, 0, [2.0, 2.5]), (2, 0, [3.0])], "column_index int, code long, vector array<double>")
    ok = spark.createDataFrame([(1, [0, 0, 0])], "trip_id long, codes array<bigint>")
    assert FT.embedding_lookup(ok, tables).first().embedded == [1.0, 2.0, 2.5, 3.0]
    bad = spark.createDataFrame([(1, [0, -1, 0])], "trip_id long, codes array<bigint>")
    with pytest.raises(Exception):
        FT.embedding_lookup(bad, tables).collect()


def test_embedding_lookup_keeps_every_row_of_many_files(spark):
    """Each row of a many-file table gets its own vectors, also beside a large vector table."""
    vectors = spark.range(3 * 20_000).selectExpr("int(id % 3) column_index", "id div 3 code", "array(double(id div 3)) vector")
    source = fresh_dir(spark, "test_many_files")
    spark.range(5000).selectExpr("id trip_id", "array(id, id * 2, id * 3) codes").repartition(24).write.parquet(source)
    rows = FT.embedding_lookup(spark.read.parquet(source), vectors).collect()
    assert len(rows) == 5000
    assert all(r.embedded == [r.trip_id, r.trip_id * 2, r.trip_id * 3] for r in rows)


def test_text_keys_do_not_force_a_sort(spark):
    from farelab.operators.quality import dedupe_trips

    trips = spark.createDataFrame([(1, "m", 2.0), (1, "m", 2.0)], "trip_id long, medallion string, fare_amount double")
    plan = dedupe_trips(trips)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_upsert_rewrites_only_the_partitions_of_the_batch(spark):
    table = fresh_dir(spark, "test_upsert")
    schema = "k long, v string, day string"
    files = {}
    batches = [[(1, "a", "mon"), (2, "b", "tue"), (2, "b", "tue"), (5, "x", "tue")], [(2, "c", "tue"), (3, "d", "tue")]]
    for i, rows in enumerate(batches):
        upsert_partitions(spark.createDataFrame(rows, schema), table, "k", "day")
        read = spark.read.parquet(table)
        files[i] = {r[0] for r in read.where("day = 'mon'").select(F.input_file_name()).collect()}
    assert sorted((r.k, r.v, r.day) for r in read.collect()) == [(1, "a", "mon"), (2, "c", "tue"), (3, "d", "tue"), (5, "x", "tue")]
    assert files[0] == files[1]


def test_upsert_stores_only_the_batch_beside_the_table(spark, monkeypatch):
    from farelab.operators import merge

    stored = []
    monkeypatch.setattr(merge, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    table = fresh_dir(spark, "test_upsert_stored")
    for rows in (spark.range(100), spark.range(99, 101)):
        upsert_partitions(rows.select(F.col("id").alias("k"), F.lit("mon").alias("day")), table, "k", "day")
    assert [df.count() for df in stored] == [100, 2]
    assert sorted(r.k for r in spark.read.parquet(table).collect()) == list(range(101))
