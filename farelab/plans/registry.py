"""Model registry jobs: aliases, promotion, integrity, snapshots, registration and descriptions.

Writes go to a store folder of append-only Parquet tables with the names of the given
ones. Jobs read both, so any number of them can work on one store. A model or version
that is written again counts with its latest row (``written_at``); metrics, runs and
alias events add up. Both rows of an alias swap are appended in one write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.functions.geo import trip_distance_km
from farelab.functions.numeric import shortest_repr
from farelab.models.linear import DivergedError
from farelab.models.store import LoadedLinearModel, load_linear_model, save_linear_model
from farelab.plans.common import distance_fare_frame
from farelab.plans.linear import SWEEP_RATES, log_sweep, sweep_rates
from farelab.registry import aliases as RA
from farelab.session import fresh_dir, materialize, write_table
from farelab.sources.tables import ALIAS_EVENTS, EXPERIMENTS, METRICS, MODELS, RUNS, VERSIONS, read_table, read_trips, read_written
from farelab.tracking import runs as TR
from farelab.tracking.logging import utc_now
from farelab.plans.tracking import FARE_EXPERIMENT_PREFIX

# Registered name of the fare model and its description.
FARE_MODEL = "ml_catalog.fare_models.nyc_taxi_fare"
FARE_MODEL_DESCRIPTION = "This model predicts taxi fare in New York City"
# Text that precedes a version's train R-squared in its description.
VERSION_DESCRIPTION_PREFIX = "This model used ANN Pytorch with R2 score is "

VERSION_SCHEMA = (
    "name string, version int, run_id string, source string, status string, description string, "
    "creation_timestamp timestamp_ntz"
)
EVENT_SCHEMA = "event_id bigint, name string, alias string, version int, set_at timestamp_ntz"

# Tables whose rows jobs update, and the columns that tell which row.
UPDATED_BY = {VERSIONS: ["name", "version"], MODELS: ["name"]}


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _with_written(spark: SparkSession, tables_dir: str, store: str, name: str) -> DataFrame:
    """A table together with what earlier jobs appended to ``store``; of updated rows the latest."""
    given = _t(spark, tables_dir, name)
    if name not in UPDATED_BY:
        return given.unionByName(read_written(spark, f"{store}/{name}", given.schema))
    keys = UPDATED_BY[name]
    written = read_written(spark, f"{store}/{name}", T.StructType([*given.schema.fields, T.StructField("written_at", T.TimestampNTZType())]))
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*given.columns), "written_at").alias("row")).select("row.*")
    return given.join(latest.select(*keys), keys, "left_anti").unionByName(latest)


def _append(rows: DataFrame, store: str, name: str) -> None:
    if name in UPDATED_BY:
        rows = rows.withColumn("written_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz"))
    rows.write.mode("append").parquet(f"{store}/{name}")


def current_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each model's aliases point now, from the alias event log."""
    return RA.current_aliases(_t(spark, tables_dir, ALIAS_EVENTS), _t(spark, tables_dir, VERSIONS))


def resolve_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version, run and status behind each model's Champion and Challenger."""
    return RA.resolve_aliases(_t(spark, tables_dir, ALIAS_EVENTS), _t(spark, tables_dir, VERSIONS))


def version_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version with the current train R-squared of its run."""
    return RA.version_metrics(_t(spark, tables_dir, VERSIONS), _t(spark, tables_dir, METRICS))


def promote_challengers(
    spark: SparkSession, tables_dir: str, store: str | None = None, bootstrap: bool = False
) -> DataFrame:
    """Decide Champion against Challenger for every model; append both swap events of each promotion in one write.

    ``bootstrap`` makes the Challenger of a model without a Champion its first one.
    """
    store = store or fresh_dir(spark, "registry_store")
    events = _with_written(spark, tables_dir, store, ALIAS_EVENTS)
    versions = _with_written(spark, tables_dir, store, VERSIONS)
    metrics = _with_written(spark, tables_dir, store, METRICS)
    decisions = materialize(RA.promote_challengers(events, versions, metrics, bootstrap))
    swaps = RA.swap_events(decisions, utc_now(), RA.next_event_id(events))
    swaps.write.mode("append").parquet(f"{store}/{ALIAS_EVENTS}")
    return decisions


def reselect_champions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Point every model's Champion at its best version by train R-squared; append an event per changed model."""
    store = store or fresh_dir(spark, "registry_store")
    events = _with_written(spark, tables_dir, store, ALIAS_EVENTS)
    versions = _with_written(spark, tables_dir, store, VERSIONS)
    metrics = _with_written(spark, tables_dir, store, METRICS)
    chosen = materialize(RA.reselect_champions(events, versions, metrics))
    changes = chosen.where("changed").select("name", F.lit(RA.CHAMPION).alias("alias"), F.col("champion_after").alias("version"))
    RA.alias_events(changes, utc_now(), RA.next_event_id(events)).write.mode("append").parquet(f"{store}/{ALIAS_EVENTS}")
    return chosen


def repair_aliases(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Set aliases of missing versions back to the last existing one they held, or remove them; append an event for each."""
    store = store or fresh_dir(spark, "registry_store")
    events = _with_written(spark, tables_dir, store, ALIAS_EVENTS)
    repaired = materialize(RA.repair_aliases(events, _with_written(spark, tables_dir, store, VERSIONS)))
    changes = repaired.where("action <> 'keep'").select("name", "alias", F.col("version_after").alias("version"))
    RA.alias_events(changes, utc_now(), RA.next_event_id(events)).write.mode("append").parquet(f"{store}/{ALIAS_EVENTS}")
    return repaired


def set_alias(spark: SparkSession, tables_dir: str, store: str, name: str, alias: str, version: int | None) -> None:
    """Point an alias of a model at one of its versions, or remove the alias where ``version`` is None."""
    versions = _with_written(spark, tables_dir, store, VERSIONS)
    if version is not None and versions.where((F.col("name") == name) & (F.col("version") == version)).isEmpty():
        raise ValueError(f"{name} has no version {version}")
    event_id = RA.next_event_id(_with_written(spark, tables_dir, store, ALIAS_EVENTS))
    event = spark.createDataFrame([(event_id, name, alias, version, utc_now())], EVENT_SCHEMA)
    event.write.mode("append").parquet(f"{store}/{ALIAS_EVENTS}")


def registry_integrity_check(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Registry rows that point at something missing; also written to a quarantine table."""
    store = store or fresh_dir(spark, "registry_integrity")
    problems = RA.integrity_problems(
        _t(spark, tables_dir, MODELS), _t(spark, tables_dir, VERSIONS), _t(spark, tables_dir, ALIAS_EVENTS), _t(spark, tables_dir, RUNS)
    )
    problems.write.mode("overwrite").parquet(f"{store}/registry_quarantine")
    return spark.read.parquet(f"{store}/registry_quarantine")


def registry_alias_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alias assignment with the version it replaced and how long the alias then held."""
    return RA.alias_history(_t(spark, tables_dir, ALIAS_EVENTS))


def registry_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per registered model."""
    return RA.registry_snapshot(
        _t(spark, tables_dir, MODELS), _t(spark, tables_dir, VERSIONS), _t(spark, tables_dir, ALIAS_EVENTS), _t(spark, tables_dir, METRICS)
    )


def _latest_run(spark: SparkSession, tables_dir: str, store: str):
    exp = TR.latest_experiment(_with_written(spark, tables_dir, store, EXPERIMENTS), FARE_EXPERIMENT_PREFIX).first()
    if exp is None:
        return None, None
    runs = _with_written(spark, tables_dir, store, RUNS).where(F.col("experiment_id") == exp["experiment_id"])
    run = TR.latest_runs(runs).first()
    return exp["experiment_id"], (run["run_id"] if run else None)


def _next_version(versions: DataFrame, name: str) -> int:
    top = versions.where(F.col("name") == name).agg(F.max("version")).first()[0]
    return (top or 0) + 1


def register_latest_run(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Register the latest run of the newest matching experiment as the fare model's next version.

    Appends the version row and a Challenger alias event for it.
    """
    store = store or fresh_dir(spark, "registry_store")
    schema = "name string, version int, run_id string, source string, status string"
    _, run_id = _latest_run(spark, tables_dir, store)
    if run_id is None:
        return spark.createDataFrame([], schema)
    version = register_version(spark, tables_dir, store, FARE_MODEL, run_id)
    set_alias(spark, tables_dir, store, FARE_MODEL, RA.CHALLENGER, version)
    return spark.createDataFrame([(FARE_MODEL, version, run_id, f"runs:/{run_id}/model", "READY")], schema)


def register_version(spark: SparkSession, tables_dir: str, store: str, name: str, run_id: str, description: str | None = None) -> int:
    """Append a run's model as the next version of ``name`` and return its number."""
    version = _next_version(_with_written(spark, tables_dir, store, VERSIONS), name)
    row = (name, version, run_id, f"runs:/{run_id}/model", "READY", description, utc_now())
    _append(spark.createDataFrame([row], VERSION_SCHEMA), store, VERSIONS)
    return version


def load_by_alias(spark: SparkSession, tables_dir: str, store: str, name: str, alias: str) -> LoadedLinearModel | None:
    """The fare line behind an alias of a registered model, from the folder of its run; None where the alias is unset."""
    events, versions, runs = (_with_written(spark, tables_dir, store, t) for t in (ALIAS_EVENTS, VERSIONS, RUNS))
    of_model = F.col("name") == name
    found = RA.resolve_aliases(events.where(of_model), versions.where(of_model), [alias])
    row = found.join(runs.select("run_id", "artifact_uri"), "run_id", "left").first()
    if row is None:
        return None
    if row["artifact_uri"] is None:
        raise ValueError(f"version {row['version']} of {name} has no run")
    return load_linear_model(spark, f"{row['artifact_uri']}/model")


def price_by_alias(spark: SparkSession, tables_dir: str, store: str, name: str) -> DataFrame:
    """Price all delivered trips with a model's Champion and Challenger side by side; writes and returns the predictions.

    A fare is null where the trip has no distance or the alias is unset.
    """
    distance = trip_distance_km()
    priced = read_trips(spark, tables_dir).select("trip_id", F.when(~F.isnan(distance), distance).alias("distance_km"))
    for alias in (RA.CHAMPION, RA.CHALLENGER):
        model, fare = load_by_alias(spark, tables_dir, store, name, alias), f"{alias.lower()}_fare"
        priced = model.score(priced, fare) if model else priced.withColumn(fare, F.lit(None).cast("double"))
    return write_table(priced.drop("distance_km"), "fares-by-alias")


def describe_models(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the fare model's description by name, keeping every other model unchanged."""
    store = store or fresh_dir(spark, "registry_store")
    models = _with_written(spark, tables_dir, store, MODELS)
    out = materialize(RA.upsert_model_description(models, FARE_MODEL, FARE_MODEL_DESCRIPTION, utc_now()))
    _append(out.where(F.col("name") == FARE_MODEL), store, MODELS)
    return out


def version_description(r2: str = "r2_train", old: str = "description") -> F.Column:
    return F.when(F.col(r2).isNotNull(), F.concat(F.lit(VERSION_DESCRIPTION_PREFIX), shortest_repr(r2))).otherwise(
        F.col(old)
    )


def describe_versions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Set every version's description to state its run's train R-squared; append the versions that changed."""
    store = store or fresh_dir(spark, "registry_store")
    versions = _with_written(spark, tables_dir, store, VERSIONS)
    r2 = TR.current_metrics(_with_written(spark, tables_dir, store, METRICS), [RA.SELECTION_METRIC])
    known = versions.join(r2.select("run_id", F.col("value").alias("r2_train")), "run_id", "left")
    described = materialize(known.withColumns({"before": F.col("description"), "description": version_description()}))
    changed = described.where(~F.col("before").eqNullSafe(F.col("description")))
    _append(changed.select(*versions.columns), store, VERSIONS)
    return described.select("name", "version", "run_id", "description")


def champion_challenger_cycle(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Register the latest run as the next version, make it Challenger, and decide the Champion.

    Appends the new version (described with its train R-squared), a
    Challenger event for it, and -- on promotion -- both swap events in one
    write. Returns one row with the decision.
    """
    store = store or fresh_dir(spark, "registry_store")
    schema = (
        "experiment_id bigint, run_id string, version int, champion_before int, decision string, "
        "champion_after int, challenger_after int"
    )
    eid, run_id = _latest_run(spark, tables_dir, store)
    if run_id is None:
        return spark.createDataFrame([], schema)
    versions = _with_written(spark, tables_dir, store, VERSIONS)
    events = _with_written(spark, tables_dir, store, ALIAS_EVENTS)
    metrics = _with_written(spark, tables_dir, store, METRICS)
    version = _next_version(versions, FARE_MODEL)
    champ = (
        RA.current_aliases(events, versions)
        .where((F.col("name") == FARE_MODEL) & (F.col("alias") == RA.CHAMPION))
        .select("version")
        .first()
    )
    champion = champ["version"] if champ else None
    r2 = TR.current_metrics(metrics, [RA.SELECTION_METRIC]).select("run_id", "value")
    new_r2 = r2.where(F.col("run_id") == run_id).first()
    champion_r2 = None
    if champion is not None:
        row = (
            versions.where((F.col("name") == FARE_MODEL) & (F.col("version") == champion))
            .select("run_id")
            .limit(1)
            .join(r2, "run_id")
            .first()
        )
        champion_r2 = row["value"] if row else None
    case = spark.createDataFrame(
        [(champion, version, champion_r2, new_r2["value"] if new_r2 else None)],
        "champion int, challenger int, champion_r2 double, challenger_r2 double",
    ).withColumn("decision", RA.decide("champion", "challenger", "champion_r2", "challenger_r2"))
    decision = case.first()["decision"]
    champion_after = None if decision == "no_champion" else (version if decision == "promote" else champion)
    challenger_after = champion if decision == "promote" else version

    now = utc_now()
    description = None
    if new_r2 is not None:
        description = case.select(F.concat(F.lit(VERSION_DESCRIPTION_PREFIX), shortest_repr("challenger_r2"))).first()[0]
    row = (FARE_MODEL, version, run_id, f"runs:/{run_id}/model", "READY", description, now)
    _append(spark.createDataFrame([row], VERSION_SCHEMA), store, VERSIONS)
    next_id = RA.next_event_id(events)
    new_events = [(next_id, FARE_MODEL, RA.CHALLENGER, version, now)]
    spark.createDataFrame(new_events, EVENT_SCHEMA).write.mode("append").parquet(f"{store}/{ALIAS_EVENTS}")
    if decision == "promote":
        later = now + dt.timedelta(milliseconds=1)
        swap = [
            (next_id + 1, FARE_MODEL, RA.CHAMPION, champion_after, later),
            (next_id + 2, FARE_MODEL, RA.CHALLENGER, challenger_after, later),
        ]
        spark.createDataFrame(swap, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/{ALIAS_EVENTS}")
    return spark.createDataFrame(
        [(eid, run_id, version, champion, decision, champion_after, challenger_after)], schema
    )


def register_missed_runs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Register every run of the newest matching experiment that the fare model lacks, oldest first.

    Each becomes the next version, described with its train R-squared, then Challenger, and
    is decided on before the next one comes. Returns one row per run; a second call on the
    same store finds none.
    """
    store = store or fresh_dir(spark, "registry_store")
    versions, events, metrics, runs = (_with_written(spark, tables_dir, store, t) for t in (VERSIONS, ALIAS_EVENTS, METRICS, RUNS))
    experiment = TR.latest_experiment(_with_written(spark, tables_dir, store, EXPERIMENTS), FARE_EXPERIMENT_PREFIX)
    of_model = versions.where(F.col("name") == FARE_MODEL)
    r2 = TR.current_metrics(metrics, [RA.SELECTION_METRIC]).select("run_id", F.col("value").alias("r2_train"))
    missed = (
        runs.join(experiment.select("experiment_id"), "experiment_id", "left_semi")
        .join(of_model, "run_id", "left_anti")
        .join(r2, "run_id", "left")
        .select("run_id", "start_time", "r2_train")
    )
    aliases = RA.current_aliases(events.where(F.col("name") == FARE_MODEL), of_model).where(F.col("alias") == RA.CHAMPION)
    champion = aliases.select("version").join(RA.version_metrics(of_model, metrics), "version", "left").select("version", "r2_train").first()
    decided = materialize(RA.challenge_in_order(missed, *(champion or (None, None)), _next_version(versions, FARE_MODEL)))

    now, first_event_id = utc_now(), RA.next_event_id(events)
    described = decided.withColumn("description", F.lit(None).cast("string")).select(
        F.lit(FARE_MODEL).alias("name"),
        "version",
        "run_id",
        F.concat(F.lit("runs:/"), "run_id", F.lit("/model")).alias("source"),
        F.lit("READY").alias("status"),
        version_description().alias("description"),
        F.lit(now).cast("timestamp_ntz").alias("creation_timestamp"),
    )
    _append(described, store, VERSIONS)
    _append(RA.challenge_events(decided, FARE_MODEL, now, first_event_id), store, ALIAS_EVENTS)
    return decided


def retrain_and_promote(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Fit the fare line at several rates, log the fits, register the best one and let it challenge the Champion.

    The best fit has the greatest test R-squared, ties to the lower rate. It becomes the
    fare model's next version and its Challenger, and takes over as Champion if the
    present one is not strictly better on train or there is none. Returns one row with the
    decision. Where every rate diverges, nothing is written and DivergedError is raised.
    """
    store = store or fresh_dir(spark, "registry_store")
    fits = [r for r in sweep_rates(distance_fare_frame(spark, tables_dir), SWEEP_RATES) if not r["diverged"]]
    if not fits:
        raise DivergedError("no learning rate gives a finite loss")
    versions, events, metrics = (_with_written(spark, tables_dir, store, t) for t in (VERSIONS, ALIAS_EVENTS, METRICS))
    of_model = F.col("name") == FARE_MODEL
    aliases = RA.current_aliases(events, versions).where(of_model & (F.col("alias") == RA.CHAMPION)).select("version")
    r2 = RA.version_metrics(versions.where(of_model), metrics)
    champion = aliases.join(r2, "version", "left").select("version", "r2_train").first()
    before, champion_r2 = champion or (None, None)
    version, next_id = _next_version(versions, FARE_MODEL), RA.next_event_id(events)

    experiment, run_ids = log_sweep(spark, tables_dir, store, fits)
    scored = [(r["test_r2"] if r["test_r2"] is not None else float("-inf"), -r["lr"], i) for i, r in enumerate(fits)]
    best = max(scored)[-1]
    fit, run_id = fits[best], run_ids[best]
    save_linear_model(spark, fit["model"], f"{store}/artifacts/{experiment}/{run_id}/artifacts/model")
    case = spark.createDataFrame(
        [(before, version, champion_r2, fit["train_r2"])], "champion int, challenger int, champion_r2 double, challenger_r2 double"
    )
    decision, description = case.select(
        RA.decide("champion", "challenger", "champion_r2", "challenger_r2"),
        F.concat(F.lit(VERSION_DESCRIPTION_PREFIX), shortest_repr("challenger_r2")),
    ).first()

    now = utc_now()
    row = (FARE_MODEL, version, run_id, f"runs:/{run_id}/model", "READY", description, now)
    _append(spark.createDataFrame([row], VERSION_SCHEMA), store, VERSIONS)
    new_events = [(next_id, FARE_MODEL, RA.CHALLENGER, version, now)]
    later = now + dt.timedelta(milliseconds=1)
    champion_after, challenger_after = before, version
    if decision in ("promote", "no_champion"):
        champion_after = version
        new_events.append((next_id + 1, FARE_MODEL, RA.CHAMPION, version, later))
    if decision == "promote":
        challenger_after = before
        new_events.append((next_id + 2, FARE_MODEL, RA.CHALLENGER, before, later))
    spark.createDataFrame(new_events, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/{ALIAS_EVENTS}")
    return spark.createDataFrame(
        [(fit["lr"], fit["train_r2"], version, before, champion_r2, decision, champion_after, challenger_after)],
        "lr double, r2_train double, version int, champion_before int, champion_r2 double, decision string, "
        "champion_after int, challenger_after int",
    )
