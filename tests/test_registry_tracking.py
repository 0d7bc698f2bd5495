"""Tracking and registry operators on small made-up tables.

Every experiment, run, metric, version and alias row below is invented for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelab.plans import registry as PR
from farelab.registry import aliases as RA
from farelab.session import fresh_dir
from farelab.tracking import runs as TR

T0 = dt.datetime(2024, 1, 1)

EXP_SCHEMA = "experiment_id long, name string, artifact_location string, lifecycle_stage string, creation_time timestamp_ntz, last_update_time timestamp_ntz"
VERSION_SCHEMA = "name string, version int, run_id string, source string, status string, description string, creation_timestamp timestamp_ntz"
EVENT_SCHEMA = "event_id long, name string, alias string, version int, set_at timestamp_ntz"
METRIC_SCHEMA = "run_id string, key string, value double, timestamp timestamp_ntz, step long"


def test_like_prefix_wildcards_and_order(spark):
    rows = [
        (1, "/Users/o/taxi_fare_a", "x", "active", T0, T0),
        (2, "/Users/o/taxiXfare_b ", "x", "active", T0, T0 + dt.timedelta(days=1)),
        (3, "/Users/o/Taxi_fare_c", "x", "active", T0, T0 + dt.timedelta(days=2)),
        (4, "/Users/o/taxi_fare_d", "x", "deleted", T0, T0 + dt.timedelta(days=3)),
        (5, "/Users/o/taxi_fare_e", "x", "active", T0, None),
        (6, "/Users/o/taxi_fare_f", "x", "active", T0, T0 + dt.timedelta(days=1)),
    ]
    exps = spark.createDataFrame(rows, EXP_SCHEMA)
    got = [(r.rank, r.experiment_id) for r in TR.search_experiments(exps, "/Users/o/taxi_fare").orderBy("rank").collect()]
    assert got == [(1, 2), (2, 6), (3, 1), (4, 5)]
    assert TR.latest_experiment(exps, "/Users/o/taxi_fare").first().experiment_id == 2
    assert TR.latest_experiment(exps, "/nothing").count() == 0


def test_current_metric_prefers_step_then_time_then_nan(spark):
    rows = [
        ("r", "R2 train", 0.5, T0, 0),
        ("r", "R2 train", 0.7, T0 + dt.timedelta(seconds=1), 0),
        ("r", "R2 train", 0.7, T0 + dt.timedelta(seconds=1), 0),
        ("r", "RMSE train", 1.0, T0, 1),
        ("r", "RMSE train", 9.0, T0 + dt.timedelta(days=1), 0),
        ("r", "R2 test", 0.1, T0, 0),
        ("r", "R2 test", float("nan"), T0, 0),
    ]
    cur = {r.key: (r.value, r.history) for r in TR.current_metrics(spark.createDataFrame(rows, METRIC_SCHEMA)).collect()}
    assert cur["R2 train"] == (0.7, 2)
    assert cur["RMSE train"] == (1.0, 2)
    assert cur["R2 test"][0] != cur["R2 test"][0] and cur["R2 test"][1] == 2


def _registry(spark, champion_r2, challenger_r2, with_champion=True):
    versions = spark.createDataFrame(
        [("m", 1, "run1", "runs:/run1/model", "READY", None, T0), ("m", 2, "run2", "runs:/run2/model", "READY", None, T0)],
        VERSION_SCHEMA,
    )
    events = [(1, "m", "Challenger", 2, T0)]
    if with_champion:
        events.append((2, "m", "Champion", 1, T0))
    metrics = [(rid, "R2 train", v, T0, 0) for rid, v in (("run1", champion_r2), ("run2", challenger_r2)) if v is not None]
    return spark.createDataFrame(events, EVENT_SCHEMA), versions, spark.createDataFrame(metrics, METRIC_SCHEMA)


def test_promotion_outcomes(spark):
    cases = [
        ((0.9, 0.8, True), ("keep", 1, 2)),
        ((0.8, 0.8, True), ("promote", 2, 1)),
        ((float("nan"), 0.8, True), ("promote", 2, 1)),
        ((None, 0.8, True), ("missing_metric", 1, 2)),
        ((0.9, 0.8, False), ("no_champion", None, 2)),
    ]
    for (c, d, has), expected in cases:
        r = RA.promote_challengers(*_registry(spark, c, d, has)).first()
        assert (r.decision, r.champion_after, r.challenger_after) == expected, (c, d, has)


def test_swap_events_share_one_time(spark):
    decisions = RA.promote_challengers(*_registry(spark, 0.8, 0.8))
    ev = RA.swap_events(decisions, T0 + dt.timedelta(days=1), 100).collect()
    assert sorted((e.alias, e.version) for e in ev) == [("Challenger", 1), ("Champion", 2)]
    assert len({e.set_at for e in ev}) == 1 and len({e.event_id for e in ev}) == 2


def test_removed_alias_and_gaps(spark):
    events = spark.createDataFrame([(1, "m", "Staging", 1, T0), (2, "m", "Staging", None, T0 + dt.timedelta(1)), (3, "m", "Champion", 9, T0)], EVENT_SCHEMA)
    versions = spark.createDataFrame([("m", 1, "run1", "s", "READY", None, T0), ("m", 4, "gone", "s", "READY", None, T0)], VERSION_SCHEMA)
    cur = [(r.alias, r.version, r.exists) for r in RA.current_aliases(events, versions).collect()]
    assert cur == [("Champion", 9, False)]
    models = spark.createDataFrame([("m", None, T0, T0)], "name string, description string, creation_timestamp timestamp_ntz, last_updated_timestamp timestamp_ntz")
    runs = spark.createDataFrame([("run1",)], "run_id string")
    got = sorted((r.kind, r.version, r.detail) for r in RA.integrity_problems(models, versions, events, runs).collect())
    assert got == [("alias_to_missing_version", 9, "Champion"), ("version_gap", 2, None), ("version_gap", 3, None), ("version_without_run", 4, "gone")]


def test_best_runs_by_metric(spark):
    runs = spark.createDataFrame(
        [("a", 1, "FINISHED", T0), ("b", 1, "FINISHED", T0 + dt.timedelta(1)), ("c", 1, "FAILED", T0), ("d", 2, "FINISHED", T0)],
        "run_id string, experiment_id long, status string, start_time timestamp_ntz",
    )
    metrics = spark.createDataFrame(
        [("a", "R2 test", 0.9, T0, 0), ("b", "R2 test", 0.9, T0, 0), ("c", "R2 test", float("nan"), T0, 0), ("d", "R2 test", 0.1, T0, 0)],
        METRIC_SCHEMA,
    )
    got = {r.experiment_id: (r.run_id, r.runs) for r in TR.best_runs(runs, metrics, "R2 test").collect()}
    assert got == {1: ("b", 2), 2: ("d", 1)}


def test_bootstrap_appoints_the_first_champion(spark):
    r = RA.promote_challengers(*_registry(spark, 0.9, 0.8, with_champion=False), bootstrap=True).first()
    assert (r.decision, r.champion_after, r.challenger_after) == ("promote", 2, 2)


def test_registering_builds_on_earlier_writes(spark, small_tables):
    store = fresh_dir(spark, "test_registry")
    first, second = (PR.register_latest_run(spark, small_tables, store).first().version for _ in range(2))
    assert second == first + 1
    PR.set_alias(spark, small_tables, store, PR.FARE_MODEL, "Staging", first)
    PR.set_alias(spark, small_tables, store, PR.FARE_MODEL, "Staging", None)
    events = spark.read.parquet(f"{store}/registry_alias_events").orderBy("event_id").collect()
    assert [(e.alias, e.version) for e in events] == [("Challenger", first), ("Challenger", second), ("Staging", first), ("Staging", None)]
    assert len({e.event_id for e in events}) == 4
    with pytest.raises(ValueError):
        PR.set_alias(spark, small_tables, store, PR.FARE_MODEL, "Staging", second + 1)


def test_jobs_share_one_store(spark, small_tables):
    store = fresh_dir(spark, "test_shared_store")
    given = {(r.name, r.version): r.run_id for r in spark.read.parquet(f"{small_tables}/registry_versions.parquet").collect()}
    registered = PR.register_latest_run(spark, small_tables, store).first()
    trained = [PR.retrain_and_promote(spark, small_tables, store).first() for _ in range(2)]
    for _ in range(2):
        described = {(r.name, r.version): r for r in PR.describe_versions(spark, small_tables, store).collect()}
    added = [registered.version, *(t.version for t in trained)]
    assert added == list(range(added[0], added[0] + 3))
    assert set(described) == set(given) | {(PR.FARE_MODEL, v) for v in added}
    assert {k: r.run_id for k, r in described.items() if k in given} == given
    assert described[PR.FARE_MODEL, added[-1]].description.endswith(str(trained[-1].r2_train))

    # The Champion's metric lies in the store, so the next decision can use it.
    PR.set_alias(spark, small_tables, store, PR.FARE_MODEL, RA.CHALLENGER, added[1])
    for _ in range(2):
        decided = {r.name: r for r in PR.promote_challengers(spark, small_tables, store).collect()}[PR.FARE_MODEL]
        assert decided.champion_r2 is not None and decided.decision in ("keep", "promote")
    PR.describe_models(spark, small_tables, store)
    models = PR.describe_models(spark, small_tables, store).where(F.col("name") == PR.FARE_MODEL).collect()
    assert [m.description for m in models] == [PR.FARE_MODEL_DESCRIPTION]
