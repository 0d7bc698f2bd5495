"""Run-tracking tables as DataFrames: experiment search, latest runs, current metrics.

Tables (any number of rows, any skew):

* experiments ``(experiment_id, name, artifact_location, lifecycle_stage, creation_time, last_update_time)``
* runs        ``(run_id, experiment_id, run_name, user_id, status, start_time, end_time, artifact_uri)``
* params      ``(run_id, key, value)`` -- value is the logged text
* metrics     ``(run_id, key, value, timestamp, step)`` -- a key may be logged repeatedly

"Latest" and "current" choices are aggregations over an ordering struct, so
a hot experiment with a third of all runs is reduced map-side before any
shuffle; no window sorts a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.functions.numeric import is_whole, parse_number
from farelab.functions.timeparts import ntz_micros
from farelab.operators.ranking import row_number_global, row_number_within

# Metric and parameter names a fare-model run logs.
RUN_METRICS = ["RMSE train", "R2 train", "RMSE test", "R2 test"]
RUN_PARAMS = ["n_epochs", "lr"]


def matching_experiments(experiments: DataFrame, prefix: str) -> DataFrame:
    """Active experiments whose name matches ``prefix || '%'`` under SQL LIKE rules."""
    return experiments.where((F.col("lifecycle_stage") == "active") & F.col("name").like(prefix + "%"))


def search_experiments(experiments: DataFrame, prefix: str) -> DataFrame:
    """Matching experiments ranked by last_update_time descending (nulls last), then experiment_id."""
    found = matching_experiments(experiments, prefix).select("experiment_id", "name", "last_update_time")
    ranked = row_number_global(found, [F.col("last_update_time").desc_nulls_last(), F.col("experiment_id").asc()])
    return ranked.select("rank", "experiment_id", "name", "last_update_time")


def latest_experiment(experiments: DataFrame, prefix: str) -> DataFrame:
    """The single most recently updated matching experiment (none when nothing matches)."""
    return (
        matching_experiments(experiments, prefix)
        .orderBy(F.col("last_update_time").desc_nulls_last(), F.col("experiment_id").asc())
        .limit(1)
        .select("experiment_id", "name", "last_update_time")
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per experiment: the run with the greatest start_time (ties to the smallest run_id) and the run count."""
    best = F.min(F.struct((-ntz_micros("start_time")).alias("k"), F.col("run_id"), F.col("start_time"), F.col("status")))
    return runs.groupBy("experiment_id").agg(best.alias("b"), F.count(F.lit(1)).cast("bigint").alias("runs")).select(
        "experiment_id", F.col("b.run_id").alias("run_id"), F.col("b.start_time").alias("start_time"),
        F.col("b.status").alias("status"), "runs",
    )


def best_runs(runs: DataFrame, metrics: DataFrame, metric: str, higher_is_better: bool = True) -> DataFrame:
    """Per experiment, the run with the best current ``metric`` (ties to the later start, then the smaller run_id).

    Runs without the metric, or with NaN, do not compete. The same ordering
    struct aggregation as :func:`latest_runs`, so a hot experiment is reduced
    map-side.
    """
    cur = current_metrics(metrics, [metric]).where(~F.isnan("value")).select("run_id", F.col("value").alias("score"))
    scored = runs.join(cur, "run_id")
    key = -F.col("score") if higher_is_better else F.col("score")
    best = F.min(F.struct(key.alias("k"), (-ntz_micros("start_time")).alias("t"), "run_id", "start_time", "status", "score"))
    return scored.groupBy("experiment_id").agg(best.alias("b"), F.count(F.lit(1)).cast("bigint").alias("runs")).select(
        "experiment_id", F.col("b.run_id").alias("run_id"), F.col("b.start_time").alias("start_time"),
        F.col("b.status").alias("status"), F.col("b.score").alias("score"), "runs",
    )


def current_metrics(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Current value per (run_id, key): highest step, then latest timestamp, then largest value (NaN highest).

    ``history`` counts the distinct logged rows of the pair.
    """
    m = metrics if keys is None else metrics.where(F.col("key").isin(keys))
    cur = F.max(F.struct("step", "timestamp", "value"))
    return (
        m.groupBy("run_id", "key")
        .agg(cur.alias("c"), F.count_distinct(F.struct("value", "timestamp", "step")).cast("bigint").alias("history"))
        .select(
            "run_id", "key", F.col("c.value").alias("value"), F.col("c.step").alias("step"),
            F.col("c.timestamp").alias("timestamp"), "history",
        )
    )


def _metric_column(key: str) -> str:
    return key.lower().replace(" ", "_")


def runs_wide(runs: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per run with the four run metrics and two params as columns."""
    cur = current_metrics(metrics, RUN_METRICS)
    m_wide = cur.groupBy("run_id").pivot("key", RUN_METRICS).agg(F.first("value"))
    for k in RUN_METRICS:
        m_wide = m_wide.withColumnRenamed(k, _metric_column(k))
    p_wide = params.where(F.col("key").isin(RUN_PARAMS)).groupBy("run_id").pivot("key", RUN_PARAMS).agg(F.first("value"))
    for k in RUN_PARAMS:
        p_wide = p_wide.withColumnRenamed(k, f"params_{k}")
    return runs.join(m_wide, "run_id", "left").join(p_wide, "run_id", "left")


def search_runs_wide(experiments: DataFrame, runs: DataFrame, params: DataFrame, metrics: DataFrame, prefix: str) -> DataFrame:
    """Runs of the matching experiments, one wide row each, ranked newest first (ties to smaller run_id)."""
    exp_ids = matching_experiments(experiments, prefix).select("experiment_id")
    chosen = runs.join(exp_ids, "experiment_id", "left_semi")
    wide = runs_wide(chosen, params, metrics)
    ranked = row_number_global(wide, [F.col("start_time").desc(), F.col("run_id").asc()])
    return ranked.select(
        "rank", "run_id", "experiment_id", "status", "start_time", "end_time",
        *[_metric_column(k) for k in RUN_METRICS], *[f"params_{k}" for k in RUN_PARAMS],
    )


def run_maps(runs: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every run with all its params (text) and current metrics as maps; empty maps when none."""
    p = params.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("params"))
    cur = current_metrics(metrics)
    m = cur.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics"))
    return (
        runs.select("run_id", "experiment_id")
        .join(p, "run_id", "left")
        .join(m, "run_id", "left")
        .select(
            "run_id",
            "experiment_id",
            F.coalesce(F.col("params"), F.create_map().cast("map<string,string>")).alias("params"),
            F.coalesce(F.col("metrics"), F.create_map().cast("map<string,double>")).alias("metrics"),
        )
    )


def _finished_with_score(runs: DataFrame, metrics: DataFrame, metric: str) -> DataFrame:
    """Finished runs that have a current ``metric`` other than NaN, as ``score``."""
    cur = current_metrics(metrics, [metric]).where(~F.isnan("value")).select("run_id", F.col("value").alias("score"))
    return runs.where(F.col("status") == "FINISHED").select("experiment_id", "run_id", "start_time").join(cur, "run_id")


def compare_training_settings(runs: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per experiment, epochs and learning rate, how its finished runs did on test R-squared and which was best.

    Settings are compared as numbers; a missing or unreadable one is a setting of its own.
    Ties go to the later start, then the smaller run_id.
    """
    values = [F.max(F.when(F.col("key") == k, F.col("value_num"))).alias(k) for k in RUN_PARAMS]
    settings = typed_params(params).groupBy("run_id").agg(*values)
    scored = _finished_with_score(runs, metrics, "R2 test").join(settings, "run_id", "left")
    best = F.min(F.struct((-F.col("score")).alias("k"), (-ntz_micros("start_time")).alias("t"), "run_id"))
    return scored.groupBy("experiment_id", "n_epochs", "lr").agg(
        F.count("*").alias("runs"),
        F.avg("score").alias("mean_r2_test"),
        F.max("score").alias("best_r2_test"),
        best["run_id"].alias("best_run_id"),
    )


def run_leaderboard(runs: DataFrame, metrics: DataFrame, metric: str = "R2 test") -> DataFrame:
    """Finished runs ranked within their experiment by the current ``metric``, best first.

    Ties go to the later start, then the smaller run_id. Ranked with the
    skew-safe per-group row number, since one experiment may hold most runs.
    """
    ranked = row_number_within(
        _finished_with_score(runs, metrics, metric), ["experiment_id"], [F.col("score").desc(), F.col("start_time").desc(), F.col("run_id").asc()]
    )
    return ranked.select("experiment_id", "run_id", F.col("score").alias(_metric_column(metric)), "rank")


def typed_params(params: DataFrame, keys: list[str] = RUN_PARAMS) -> DataFrame:
    """Logged epoch and rate params read as numbers whatever their spelling ('3e2', ' 0.001')."""
    return (
        params.where(F.col("key").isin(keys))
        .withColumn("value_num", parse_number("value"))
        .withColumn("is_int", is_whole("value_num"))
        .select("run_id", "key", "value", "value_num", "is_int")
    )


def experiment_run_summary(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment: runs by status group and first and last start times; zero counts without runs."""
    status = F.col("status")
    per = runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(status == "FINISHED", 1)).alias("finished"),
        F.count(F.when(status.isin("FAILED", "KILLED"), 1)).alias("failed"),
        F.count(F.when(status.isin("RUNNING", "SCHEDULED"), 1)).alias("active"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    out = experiments.select("experiment_id", "name").join(per, "experiment_id", "left")
    for c in ["runs", "finished", "failed", "active"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.select("experiment_id", "name", "runs", "finished", "failed", "active", "first_start", "last_start")


def metric_curves(metrics: DataFrame) -> DataFrame:
    """Every distinct logged point of every (run, metric) in order, flagging the current value.

    Points are ordered by step, then timestamp, then value (NaN last), the
    order that makes the final point the current value. Numbered with the
    skew-safe per-group row number, since one run may log a great many steps.
    """
    points = metrics.select("run_id", "key", "step", "timestamp", "value").distinct()
    ordered = row_number_within(points, ["run_id", "key"], [F.col("step"), F.col("timestamp"), F.col("value")], name="position")
    sizes = points.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("_points"))
    return ordered.join(sizes, ["run_id", "key"]).select(
        "run_id", "key", "position", "step", "timestamp", "value", (F.col("position") == F.col("_points")).alias("is_current")
    )
