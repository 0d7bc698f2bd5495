"""Every job with reference SQL gives the same rows as that SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from farelab.plans import approx, cleaning, explore, features, linear, registry, tracking
from farelab.plans.reference_sql import BY_QUERY
from farelab.sources.tables import read_trips

JOBS = {
    **{n: getattr(explore, n) for n in [
        "profile_columns", "fare_histogram", "log_fare_histogram", "pickup_centroid", "pickup_density_grid",
        "distance_fare_bins", "preview_trips", "top_pickup_cells", "fare_by_weekday_hour", "explore_trips_report",
        "haversine_distance", "local_time_parts", "local_time_parts_zoned", "log_fare"]},
    **{n: getattr(cleaning, n) for n in ["validate_trips", "dedupe_trips", "split_trips", "split_trips_exact"]},
    **{n: getattr(features, n) for n in [
        "category_vocabulary", "embedding_sizes", "encode_categories", "trip_features", "pack_features",
        "unpack_features", "normalize_numerics"]},
    **{n: getattr(linear, n) for n in [
        "fit_linear_gd", "linear_training_history", "predict_linear", "linear_epoch_predictions",
        "compare_predictions", "evaluate_mean_baseline", "distance_fare_holdout", "linear_kfold_cv",
        "linear_rate_sweep", "save_linear_model", "score_trips_saved_model", "infer_signature",
        "fare_line_monthly_error"]},
    **{n: getattr(tracking, n) for n in [
        "search_experiments", "latest_experiment", "latest_run_per_experiment", "latest_metric_values",
        "search_runs_wide", "run_leaderboard", "typed_params", "experiment_run_summary", "metric_history_curves"]},
    **{n: getattr(registry, n) for n in [
        "current_aliases", "resolve_alias", "version_metrics", "promote_challengers", "registry_integrity_check",
        "registry_snapshot", "describe_models", "describe_versions", "register_latest_run",
        "champion_challenger_cycle", "registry_alias_history"]},
}
SQL = BY_QUERY


def test_every_reference_sql_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_same_rows(JOBS[name](spark, folder), duck(folder), SQL[name])


def test_exploration_report_tables_match_their_queries(spark, odd_tables):
    from farelab.session import fresh_dir

    out = fresh_dir(spark, "test_explore_report")
    profile = explore.explore_trips_report(spark, odd_tables, out)
    con = duck(odd_tables)
    assert_same_rows(profile, con, SQL["profile_columns"])
    for name in ["fare_histogram", "log_fare_histogram", "pickup_centroid", "pickup_density_grid", "distance_fare_bins"]:
        assert_same_rows(spark.read.parquet(f"{out}/{name}"), con, SQL[name])


def test_summaries_share_one_scan(spark, small_tables):
    trips = read_trips(spark, small_tables)
    edges = [f"0D AS {name}_{end}" for name in explore.histograms() for end in ("lo", "hi")]
    plan = explore.trip_counts(trips, spark.range(1).selectExpr(*edges))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
