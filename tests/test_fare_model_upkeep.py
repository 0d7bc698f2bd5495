"""Jobs that keep the fare model current: best linear fit, retraining, Champions, aliases and settings."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from farelab.models.least_squares import fit_least_squares
from farelab.models.linear import descend_features, second_moments
from farelab.models.store import array_signature
from farelab.plans import linear, registry, tracking
from farelab.session import fresh_dir
from farelab.sources.tables import read_trips


def test_least_squares_matches_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(0, 4)), float(1e4 + rng.normal()), float(rng.normal())) for _ in range(300)]
    y = [2 * x - 3 * z + (0, 5, -1, 2)[c] + float(rng.normal()) for c, x, z in rows]
    df = spark.createDataFrame([(*r, v) for r, v in zip(rows, y)], "c int, x double, z double, y double")
    prediction = fit_least_squares(df, [F.col("x"), F.col("z")], [F.col("c")], F.col("y"))
    design = np.array([[1, x - 1e4, z, c == 1, c == 2, c == 3] for c, x, z in rows], float)
    expected = design @ np.linalg.lstsq(design, np.array(y), rcond=None)[0]
    got = [r.p for r in df.select("x", prediction.alias("p")).collect()]
    assert np.allclose(sorted(got), sorted(expected), atol=1e-6)
    unseen = spark.createDataFrame([(-1, 1e4, 0.0), (0, 1e4, 0.0), (9, 1e4, 0.0)], "c int, x double, z double")
    assert len({r.p for r in unseen.select(prediction.alias("p")).collect()}) == 1


def test_descent_on_moments_matches_descent_on_rows(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(200, 3)) * [1, 2, 0.5]
    y = x @ [3, -1, 2] + 4 + rng.normal(size=200)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, y double")
    moments = second_moments(df, [F.col("a"), F.col("b"), F.col("c")], F.col("y"))
    for without, used in ((None, [1, 1, 1]), (1, [1, 0, 1])):
        w, b = np.zeros(3), 0.0
        for _ in range(70):
            error = x @ w + b - y
            w, b = w - 0.02 * (error[:, None] * x).mean(axis=0) * used, b - 0.02 * error.mean()
        np.testing.assert_allclose(descend_features(moments, 0.01, 70, without), [b, *w], rtol=1e-9)
    assert second_moments(df.limit(0), [F.col("a")], F.col("y")) is None


def test_feature_effects(spark, small_tables):
    trips = read_trips(spark, small_tables).withColumn("passenger_count", F.lit(1))
    tables = fresh_dir(spark, "test_effects")
    trips.write.parquet(f"{tables}/fare_trips.parquet")
    effects = {r.feature: r for r in linear.fare_feature_effects(spark, tables).collect()}
    assert effects["passenger_count"].weight == 0 and effects["distance_km"].weight > 1
    assert effects["passenger_count"].r2_without == effects["passenger_count"].r2_all
    assert effects["distance_km"].r2_without < effects["distance_km"].r2_all - 0.1


def test_signature_follows_the_data(spark):
    df = spark.createDataFrame([([1.0], [1, 2], ["a"]), ([2.0], [3, None], [])], "f array<float>, i array<int>, s array<string>")
    got = [tuple(array_signature(df, c, c).first()) for c in ("f", "i", "s")]
    assert got == [("f", "float", 1, False, 2), ("i", "int", 2, True, 2), ("s", "string", None, False, 2)]


def test_all_features_beat_the_distance_line(spark, small_tables):
    best = {r.split: r for r in linear.linear_all_features_holdout(spark, small_tables).collect()}
    line = {r.split: r for r in linear.distance_fare_holdout(spark, small_tables).collect()}
    assert best["train"].rmse <= line["train"].rmse
    assert {s: r.n for s, r in best.items()} == {s: r.n for s, r in line.items()}


def test_second_retraining_meets_the_first_ones_champion(spark, small_tables):
    store = fresh_dir(spark, "test_retrain")
    first = registry.retrain_and_promote(spark, small_tables, store).first()
    second = registry.retrain_and_promote(spark, small_tables, store).first()
    assert second.version == first.version + 1
    assert second.champion_before == first.champion_after
    # The same data gives the same fit, and ties promote.
    if first.champion_after == first.version:
        assert second.champion_r2 == first.r2_train and second.decision == "promote"


def test_reselected_champions_are_best_and_stay(spark, odd_tables):
    store = fresh_dir(spark, "test_reselect")
    chosen = {r.name: r for r in registry.reselect_champions(spark, odd_tables, store).collect()}
    scores = {}
    for r in registry.version_metrics(spark, odd_tables).collect():
        if r.r2_train is not None and not math.isnan(r.r2_train):
            scores.setdefault(r.name, []).append((r.r2_train, r.version))
    assert any(r.changed for r in chosen.values())
    for name, r in chosen.items():
        assert r.champion_after == (max(scores[name])[1] if name in scores else r.champion_before)
    again = registry.reselect_champions(spark, odd_tables, store)
    assert again.where("changed").count() == 0 and again.count() == len(chosen)


def test_repaired_aliases_point_to_existing_versions(spark, small_tables):
    store = fresh_dir(spark, "test_repair")
    # Made-up aliases of versions that do not exist: one held a real version before, one never did.
    name = registry.read_table(spark, small_tables, "registry_versions").first()["name"]
    rows = [(10**9, name, "Old", 1), (10**9 + 1, name, "Old", 10**6), (10**9 + 2, name, "Never", 10**6)]
    events = spark.createDataFrame(rows, "event_id bigint, name string, alias string, version int")
    events = events.withColumn("set_at", F.expr("timestamp_ntz'2026-01-01' + make_interval(0, 0, 0, 0, 0, 0, event_id % 10)"))
    events.write.parquet(f"{store}/registry_alias_events")
    repaired = {(r.name, r.alias): r for r in registry.repair_aliases(spark, small_tables, store).collect()}
    assert (repaired[name, "Old"].action, repaired[name, "Old"].version_after) == ("restore", 1)
    assert (repaired[name, "Never"].action, repaired[name, "Never"].version_after) == ("remove", None)
    again = {(r.name, r.alias): r for r in registry.repair_aliases(spark, small_tables, store).collect()}
    assert {r.action for r in again.values()} == {"keep"}
    assert {k: r.version_before for k, r in again.items()} == {k: r.version_after for k, r in repaired.items() if r.action != "remove"}


def test_settings_cover_the_leaderboard(spark, small_tables):
    rows = tracking.compare_training_settings(spark, small_tables).collect()
    board = tracking.run_leaderboard(spark, small_tables).collect()
    assert sum(r.runs for r in rows) == len(board)
    assert {r.run_id for r in board if r.rank == 1} <= {r.best_run_id for r in rows}
    assert len({(r.experiment_id, r.n_epochs, r.lr) for r in rows}) == len(rows)
