"""CSV ingestion with rejects, and streaming ingestion across a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farelab.operators.quality import with_reason
from farelab.session import fresh_dir
from farelab.sources.tables import TRIP_COLUMNS
from farelab.sources.trip_files import ingest_trip_files
from farelab.streaming.ingest import run_trip_ingest
from farelab.streaming.windows import run_hourly_fares

HEADER = ",".join(TRIP_COLUMNS)
SCHEMA = (
    "trip_id long, medallion string, pickup_datetime timestamp_ntz, fare_amount double, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count int"
)


def test_csv_ingest_parses_utc_and_rejects_bad_lines(spark):
    folder = fresh_dir(spark, "test_csv")[len("file:"):] if fresh_dir(spark, "x").startswith("file:") else fresh_dir(spark, "test_csv")
    os.makedirs(folder, exist_ok=True)
    # Made-up trip lines for this test, two of them deliberately broken.
    lines_a = [
        HEADER,
        "1,AAA,2012-03-11 02:31:40 UTC,10.5,-73.98,40.75,-73.95,40.77,1",
        "2,BBB,,5.0,-73.98,40.75,-73.95,40.77,",
    ]
    lines_b = [
        HEADER,
        "3,CCC,2015-02-30 01:00:00 UTC,7.0,-73.98,40.75,-73.95,40.77,2",
        "4,DDD,2013-05-01 14:03:11 UTC,not-a-number,-73.98,40.75,-73.95,40.77,2",
        "1,AAA,2012-03-11 02:31:40 UTC,10.5,-73.98,40.75,-73.95,40.77,1",
    ]
    for name, lines in (("a.csv", lines_a), ("b.csv", lines_b)):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    out = fresh_dir(spark, "test_csv_out")
    trips = ingest_trip_files(spark, f"{folder}/*.csv", out)
    got = sorted((r.trip_id, r.pickup_datetime, r.passenger_count) for r in trips.collect())
    assert got == [(1, dt.datetime(2012, 3, 11, 2, 31, 40), 1), (1, dt.datetime(2012, 3, 11, 2, 31, 40), 1), (2, None, None)]
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted(r.reject_reason for r in rejects) == ["malformed_line", "pickup_time_text"]
    assert all(r.file.endswith("b.csv") for r in rejects)


def test_stream_ingest_survives_restart_without_duplicates(spark, small_tables):
    trips = spark.read.parquet(f"{small_tables}/fare_trips.parquet").select(*TRIP_COLUMNS)
    work = fresh_dir(spark, "test_stream")
    source = f"{work}/source"
    waves = trips.withColumn("_w", (F.rand(3) * 3).cast("int")).checkpoint()
    for w in range(3):
        waves.where(F.col("_w") == w).drop("_w").repartition(2).write.mode("append").parquet(source)
        clean = run_trip_ingest(spark, source, work)
        hourly = run_hourly_fares(spark, f"{work}/clean", work)
    from farelab.operators.quality import clean_trips

    expected = sorted(tuple(r) for r in clean_trips(trips).collect())
    got = sorted(tuple(r) for r in clean.collect())
    assert got == expected
    batch_hours = {
        r.h: (r.n, r.s)
        for r in clean_trips(trips).groupBy(F.window("pickup_datetime", "1 hour").start.alias("h")).agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("s")).collect()
    }
    got_hours = {r.window_start: (r.trips, r.fare_sum) for r in hourly.collect()}
    assert set(got_hours) == set(batch_hours)
    assert all(got_hours[h][0] == batch_hours[h][0] and abs(got_hours[h][1] - batch_hours[h][1]) < 1e-6 for h in batch_hours)


def test_replayed_batch_adds_nothing(spark, odd_tables):
    trips = spark.read.parquet(f"{odd_tables}/fare_trips.parquet").select(*TRIP_COLUMNS)
    work = fresh_dir(spark, "test_replay")
    trips.write.parquet(f"{work}/source")

    def totals():
        clean = run_trip_ingest(spark, f"{work}/source", work, max_files_per_trigger=None).count()
        hourly = run_hourly_fares(spark, f"{work}/clean", work).agg(F.sum("trips")).first()[0]
        return clean, hourly, spark.read.parquet(f"{work}/quarantine").count()

    before = totals()
    # Without its commit record, the next start takes the batch for unfinished and runs it again.
    for query in ("ingest", "quarantine"):
        commits = f"{work}/checkpoints/{query}/commits".removeprefix("file:")
        for name in ("0", ".0.crc"):
            os.remove(os.path.join(commits, name))
    assert totals() == before
    assert before[0] == before[1]
    assert before[2] == with_reason(trips).where("reason is not null").count()
