"""Run-tracking jobs over the tracking tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelab.models import linear as L
from farelab.models.store import save_linear_model as store_linear_model
from farelab.plans.common import FARE_EXPERIMENT_PREFIX, distance_fare_frame
from farelab.plans.linear import _holdout, fit_on_train
from farelab.session import fresh_dir
from farelab.sources.tables import EXPERIMENTS, METRICS, PARAMS, RUNS, read_table
from farelab.tracking import logging as TL
from farelab.tracking import runs as TR



def search_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active experiments matching the fare-model prefix, most recently updated first."""
    return TR.search_experiments(read_table(spark, tables_dir, EXPERIMENTS), FARE_EXPERIMENT_PREFIX)


def latest_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matching experiment new runs are logged under (most recently updated)."""
    return TR.latest_experiment(read_table(spark, tables_dir, EXPERIMENTS), FARE_EXPERIMENT_PREFIX)


def latest_run_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each experiment's most recently started run, any status, with its run count."""
    return TR.latest_runs(read_table(spark, tables_dir, RUNS))


def latest_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every logged (run, metric) pair."""
    return TR.current_metrics(read_table(spark, tables_dir, METRICS))


def search_runs_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the matching experiments, one wide row each, newest first."""
    tables = [read_table(spark, tables_dir, n) for n in (EXPERIMENTS, RUNS, PARAMS, METRICS)]
    return TR.search_runs_wide(*tables, FARE_EXPERIMENT_PREFIX)


def metric_history_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged point of every run's metrics in order, the data behind training-curve comparisons."""
    return TR.metric_curves(read_table(spark, tables_dir, METRICS))


def run_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with its params and current metrics as maps."""
    return TR.run_maps(*[read_table(spark, tables_dir, n) for n in (RUNS, PARAMS, METRICS)])


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished runs ranked within each experiment by current test R-squared."""
    return TR.run_leaderboard(read_table(spark, tables_dir, RUNS), read_table(spark, tables_dir, METRICS))


def typed_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch and learning-rate params read as numbers whatever their spelling."""
    return TR.typed_params(read_table(spark, tables_dir, PARAMS))


def compare_training_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which epochs and learning rates gave the best finished runs of each experiment."""
    return TR.compare_training_settings(*[read_table(spark, tables_dir, n) for n in (RUNS, PARAMS, METRICS)])


def experiment_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, runs by status and first and last start times."""
    return TR.experiment_run_summary(read_table(spark, tables_dir, EXPERIMENTS), read_table(spark, tables_dir, RUNS))


def log_training_run(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Record the distance-fare hold-out fit as a run under the newest matching experiment.

    Creates the experiment first when none matches. Appends one run row, the
    ``n_epochs`` and ``lr`` params, the four hold-out metrics at step 0, and
    saves the model under the run's artifact folder. Returns the six logged
    param and metric rows.
    """
    store = store or fresh_dir(spark, "tracking_store")
    experiments = read_table(spark, tables_dir, EXPERIMENTS)
    found = TR.latest_experiment(experiments, FARE_EXPERIMENT_PREFIX).first()
    eid = found["experiment_id"] if found else TL.create_experiment(spark, store, FARE_EXPERIMENT_PREFIX)

    frame = distance_fare_frame(spark, tables_dir)
    model = fit_on_train(frame)
    metrics = {r["split"]: r for r in _holdout(frame, model).collect()}
    logged = {
        "params": {"n_epochs": str(L.DEFAULT_EPOCHS), "lr": repr(L.DEFAULT_LR)},
        "metrics": {
            "RMSE train": metrics["train"]["rmse"] if "train" in metrics else None,
            "R2 train": metrics["train"]["r2"] if "train" in metrics else None,
            "RMSE test": metrics["test"]["rmse"] if "test" in metrics else None,
            "R2 test": metrics["test"]["r2"] if "test" in metrics else None,
        },
    }
    (run_id,) = TL.log_runs(spark, store, [logged], eid, "distance-fare")
    store_linear_model(spark, model, f"{store}/artifacts/{eid}/{run_id}/artifacts/model")
    rows = [(run_id, eid, "param", k, v, None) for k, v in logged["params"].items()]
    rows += [(run_id, eid, "metric", k, None, v) for k, v in logged["metrics"].items()]
    schema = "run_id string, experiment_id bigint, kind string, key string, text_value string, num_value double"
    return spark.createDataFrame(rows, schema)
