"""Distance-fare line jobs: fit, history, scoring, evaluation, sweeps, folds and storage.

The training set is clean trips split by a seeded hash; ``x`` is the trip's
great-circle distance and ``y`` its fare. A fit costs one aggregate over the
train rows; scoring is a column expression; evaluation is one aggregate per
split. Nothing but moment sums and a handful of parameters reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.functions.numeric import hash32
from farelab.models import linear as L
from farelab.models.least_squares import fit_least_squares
from farelab.models.store import array_signature, load_linear_model, save_linear_model as store_linear_model
from farelab.operators.metrics import metric_columns, regression_metrics
from farelab.operators.features import NUMERIC
from farelab.operators.profile import head_rows
from farelab.plans.common import FARE_EXPERIMENT_PREFIX, distance_fare_frame, split_clean_trips
from farelab.plans.features import features_and_vocabulary, normalized_trips, pack_features, train_vocabulary, trip_frame
from farelab.session import fresh_dir, materialize
from farelab.sources.tables import EXPERIMENTS, read_table
from farelab.tracking.logging import create_experiment, log_runs
from farelab.tracking.runs import latest_experiment

HISTORY_EPOCHS = [0, 1, 2, 3, 49]
SWEEP_RATES = [0.0001, 0.0005, 0.001, 0.002]
FOLDS = 5
# Several features need more steps than one to beat the mean fare.
EFFECT_RATE, EFFECT_EPOCHS = 0.001, 20_000


def fit_on_train(frame: DataFrame, lr: float = L.DEFAULT_LR, epochs: int = L.DEFAULT_EPOCHS) -> L.LinearModel:
    return L.LinearGD(lr, epochs).fit(frame.where(F.col("split") == "train"), "x", "y")


def fit_linear_gd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final weight, bias and loss of 50 gradient-descent steps from zero on train trips."""
    model = fit_on_train(distance_fare_frame(spark, tables_dir))
    schema = "n bigint, weight double, bias double, final_loss double"
    return spark.createDataFrame([(model.n, model.weight, model.bias, model.final_loss)], schema)


def linear_training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss, weight and bias before each of the 50 steps of the distance-fare fit."""
    return fit_on_train(distance_fare_frame(spark, tables_dir)).history_frame(spark)


def _scored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, L.LinearModel]:
    frame = distance_fare_frame(spark, tables_dir)
    model = fit_on_train(frame)
    return model.transform(frame, "x"), model


def predict_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean trip scored with the fitted line, with its residual."""
    scored, _ = _scored(spark, tables_dir)
    return scored.select(
        "trip_id",
        "split",
        F.col("y").alias("label"),
        "prediction",
        (F.col("y") - F.col("prediction")).alias("residual"),
    )


def linear_epoch_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and fitted values of every clean trip at history epochs 0, 1, 2, 3 and 49.

    The five history rows are a broadcast of a fixed-size table.
    """
    frame = distance_fare_frame(spark, tables_dir)
    model = fit_on_train(frame)
    hist = model.history_frame(spark).where(F.col("epoch").isin(HISTORY_EPOCHS))
    return frame.crossJoin(F.broadcast(hist)).select(
        "trip_id",
        "epoch",
        "x",
        "y",
        (F.col("weight") * F.col("x") + F.col("bias")).alias("y_pred"),
    )


def compare_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten test trips with the smallest trip_id, label beside prediction."""
    scored = predict_linear(spark, tables_dir).where(F.col("split") == "test")
    top = head_rows(scored, ["trip_id"], 10)
    return top.select(
        "rank", "trip_id", "label", "prediction", F.abs(F.col("label") - F.col("prediction")).alias("abs_error")
    )


def evaluate_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error per split of always answering the mean train fare."""
    frame = distance_fare_frame(spark, tables_dir)
    mean = frame.where(F.col("split") == "train").agg(F.avg("y").alias("p"))
    scored = frame.crossJoin(F.broadcast(mean))
    return regression_metrics(scored, "y", "p", ["split"]).select("split", "n", "mse", "rmse", "r2")


def _holdout(frame: DataFrame, model: L.LinearModel) -> DataFrame:
    return regression_metrics(model.transform(frame, "x"), "y", "prediction", ["split"])


def distance_fare_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R-squared per split of the gradient-descent line fitted on train trips."""
    frame = materialize(distance_fare_frame(spark, tables_dir))
    model = fit_on_train(frame)
    return _holdout(frame, model).select("split", "n", "rmse", "r2")


def linear_all_features_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R-squared per split of the best linear model on all numerics, hours and weekdays of train trips."""
    trips = features_and_vocabulary(spark, tables_dir)[0].select("split", "codes", "numerics", "label")
    hour, weekday = F.col("codes")[0], F.col("codes")[2]
    numerics = [F.col("numerics")[i] for i in range(len(NUMERIC))]
    prediction = fit_least_squares(trips.where("split = 'train'"), numerics, [hour, weekday], F.col("label"))
    scored = trips.select("split", "label", prediction.alias("prediction"))
    return regression_metrics(scored, "label", "prediction", ["split"]).select("split", "n", "rmse", "r2")


def fare_line_monthly_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the fitted distance-fare line per calendar month of pickup (UTC).

    Shows when the line drifts away from the fares it was fitted on: one
    fit on the train split, then one aggregate over test trips grouped by
    month (months are few, the aggregate has a partial stage).
    """
    frame = split_clean_trips(spark, tables_dir).select(
        "trip_id", "split", F.col("distance_km").alias("x"), F.col("fare_amount").alias("y"),
        F.trunc(F.to_date("pickup_datetime"), "month").alias("month"),
    )
    model = fit_on_train(frame)
    test = model.transform(frame.where(F.col("split") == "test"), "x")
    return regression_metrics(test, "y", "prediction", ["month"]).select("month", "n", "rmse", "r2")


def sweep_rates(frame: DataFrame, rates: list[float]) -> list[dict]:
    """Fit one line per rate from a single moments pass and score all of them in one more pass."""
    train = frame.where(F.col("split") == "train").agg(*L.moment_sums("x", "y")).first().asDict()
    fits = []
    for lr in rates:
        try:
            fits.append((lr, L.descend(train, lr)))
        except L.DivergedError:
            fits.append((lr, None))
    names = ["n", "sse", "mse", "rmse", "r2"]
    aggs = []
    for i, (_, m) in enumerate(fits):
        if m is None:
            continue
        p = F.lit(m.weight) * F.col("x") + F.lit(m.bias)
        aggs.extend(c.alias(f"m{i}_{name}") for c, name in zip(metric_columns("y", p), names))
    metrics = {r["split"]: r.asDict() for r in frame.groupBy("split").agg(*aggs).collect()} if aggs else {}
    out = []
    for i, (lr, m) in enumerate(fits):
        row = {"lr": lr, "model": m, "diverged": m is None}
        if m is not None:
            for split in ("train", "test"):
                r = metrics.get(split, {})
                for name in names:
                    row[f"{split}_{name}"] = r.get(f"m{i}_{name}")
        out.append(row)
    return out


def log_sweep(spark: SparkSession, tables_dir: str, store: str, results: list[dict]) -> tuple[int, list[str]]:
    """Log every fit of a sweep as a run under the newest matching experiment; its id and the run ids."""
    runs = []
    for r in results:
        metrics = {}
        if not r["diverged"]:
            metrics = {
                "RMSE train": r.get("train_rmse"),
                "R2 train": r.get("train_r2"),
                "RMSE test": r.get("test_rmse"),
                "R2 test": r.get("test_r2"),
            }
        runs.append({"params": {"n_epochs": str(L.DEFAULT_EPOCHS), "lr": repr(r["lr"])}, "metrics": metrics})
    found = latest_experiment(read_table(spark, tables_dir, EXPERIMENTS), FARE_EXPERIMENT_PREFIX).first()
    experiment = found["experiment_id"] if found else create_experiment(spark, store, FARE_EXPERIMENT_PREFIX)
    return experiment, log_runs(spark, store, runs, experiment_id=experiment, run_name_prefix="lr-sweep")


def linear_rate_sweep(spark: SparkSession, tables_dir: str, tracking_dir: str | None = None) -> DataFrame:
    """Fit the line at rates 0.0001, 0.0005, 0.001 and 0.002, log each as a run, report hold-out metrics."""
    frame = materialize(distance_fare_frame(spark, tables_dir))
    results = sweep_rates(frame, SWEEP_RATES)
    ok = [r for r in results if not r["diverged"] and r.get("test_rmse") is not None]
    best = min(ok, key=lambda r: (r["test_rmse"], r["lr"]))["lr"] if ok else None
    rows = []
    for r in results:
        m = r["model"]
        if m is None:
            rows.append((r["lr"], None, None, None, None, None, True, False))
        else:
            rows.append(
                (r["lr"], m.weight, m.bias, r.get("train_rmse"), r.get("test_rmse"), r.get("test_r2"), False, r["lr"] == best)
            )
    schema = (
        "lr double, weight double, bias double, train_rmse double, test_rmse double, test_r2 double, "
        "diverged boolean, best boolean"
    )
    log_sweep(spark, tables_dir, tracking_dir or fresh_dir(spark, "linear_rate_sweep"), results)
    return spark.createDataFrame(rows, schema)


def linear_kfold_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated error of the line, folds by the seeded hash of trip_id mod 5.

    Moment sums are computed once per fold; the training sums of fold f are
    the other folds' sums added up, so the five fits need no further pass.
    One more pass scores every trip with its own fold's model.
    """
    frame = distance_fare_frame(spark, tables_dir).withColumn("fold", F.pmod(hash32("trip_id", 42), F.lit(FOLDS)).cast("int"))
    per_fold = L.LinearGD().fit_groups(frame, "fold", "x", "y")
    models = {}
    for f in range(FOLDS):
        train = L.combine([m for g, m in per_fold.items() if g != f])
        if train["n"]:
            models[f] = L.descend(train)
    if not models:
        return spark.createDataFrame([], "fold int, n_train bigint, n_test bigint, weight double, bias double, rmse double, r2 double")
    pred = None
    for f, m in models.items():
        branch = F.lit(m.weight) * F.col("x") + F.lit(m.bias)
        pred = F.when(F.col("fold") == f, branch) if pred is None else pred.when(F.col("fold") == f, branch)
    scored = frame.withColumn("prediction", pred).where(F.col("prediction").isNotNull())
    metrics = {r["fold"]: r for r in regression_metrics(scored, "y", "prediction", ["fold"]).collect()}
    rows = []
    for f in range(FOLDS):
        if f not in per_fold or f not in models:
            continue
        m, r = models[f], metrics.get(f)
        rows.append((f, m.n, per_fold[f]["n"], m.weight, m.bias, r["rmse"] if r else None, r["r2"] if r else None))
    schema = "fold int, n_train bigint, n_test bigint, weight double, bias double, rmse double, r2 double"
    return spark.createDataFrame(rows, schema)


def save_linear_model(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Store the fitted line under a model URI and return its named parameter rows.

    The folder holds the parameter rows with their shapes, the signature,
    the training settings and the train vocabulary of the same split, so a
    model folder always carries the codes its features were built with.
    """
    model = fit_on_train(distance_fare_frame(spark, tables_dir))
    uri = model_uri or fresh_dir(spark, "save_linear_model") + "/model"
    store_linear_model(spark, model, uri)
    train_vocabulary(trip_frame(spark, tables_dir)).write.mode("overwrite").parquet(f"{uri}/vocabulary")
    return spark.read.parquet(f"{uri}/params").select("name", "shape", "values")


def score_trips_saved_model(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Save the fitted line under a fresh URI, reload it from the URI alone, check the input, score."""
    frame = distance_fare_frame(spark, tables_dir)
    model = fit_on_train(frame)
    uri = model_uri or fresh_dir(spark, "score_trips_saved_model") + "/model"
    store_linear_model(spark, model, uri)
    loaded = load_linear_model(spark, uri)
    features = frame.select("trip_id", F.col("x").alias("distance_km"))
    return loaded.score(features).select("trip_id", "prediction")


def infer_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input and output contract of the fare model from packed feature rows and predictions."""
    outputs = predict_linear(spark, tables_dir).select(F.array("prediction").alias("predictions"))
    inputs = array_signature(pack_features(spark, tables_dir), "features", "inputs")
    return inputs.unionByName(array_signature(outputs, "predictions", "outputs"))


def fare_feature_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each numeric feature moves the predicted fare, and what held-out accuracy is without it.

    One model on all features and one without each of them, fitted by gradient descent on
    standardised train trips. All fits share one pass over the trips, all scores another.
    Returns ``(feature, weight, r2_all, r2_without)``.
    """
    trips = materialize(normalized_trips(spark, tables_dir).select("split", "normalized", "label"))
    features = [F.col("normalized")[i] for i in range(len(NUMERIC))]
    moments = L.second_moments(trips.where("split = 'train'"), features, F.col("label"))
    schema = "feature string, weight double, r2_all double, r2_without double"
    if moments is None:
        return spark.createDataFrame([], schema)
    left_out = [None, *range(len(NUMERIC))]
    fits = [L.descend_features(moments, EFFECT_RATE, EFFECT_EPOCHS, without).tolist() for without in left_out]
    scores = [sum((w * x for w, x in zip(fit[1:], features)), F.lit(fit[0])) for fit in fits]
    r2 = trips.where("split = 'test'").agg(*(metric_columns("label", p)[-1].alias(f"r2_{i}") for i, p in enumerate(scores))).first()
    rows = [(name, fits[0][i + 1], r2[0], r2[i + 1]) for i, name in enumerate(NUMERIC)]
    return spark.createDataFrame(rows, schema)
