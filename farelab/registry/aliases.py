"""Model registry tables as DataFrames: aliases, versions, promotion and integrity.

Tables:

* models  ``(name, description, creation_timestamp, last_updated_timestamp)``
* versions ``(name, version, run_id, source, status, description, creation_timestamp)``
* alias events ``(event_id, name, alias, version, set_at)`` -- append-only; the
  latest event of a (name, alias) decides where it points, a null version
  removes it.

Every operator handles all models in one job. "Latest" is an aggregation
over an ordering struct, so one model with hundreds of thousands of versions
or events is reduced map-side, never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelab.functions.timeparts import ntz_micros
from farelab.operators.ranking import row_number_global, row_number_within
from farelab.session import materialize
from farelab.tracking.runs import current_metrics

CHAMPION = "Champion"
CHALLENGER = "Challenger"
SELECTION_METRIC = "R2 train"

# Versions are split into chunks of this many numbers when looking for gaps,
# so a model with a huge version count is spread over many tasks.
GAP_CHUNK = 10_000

# Versions that one task decides on when many runs challenge in turn.
CHALLENGE_BLOCK = 100_000


def current_aliases(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Where each (name, alias) points now; removed aliases are absent. ``exists`` checks the version."""
    last = F.max(F.struct("set_at", "event_id", "version"))
    cur = (
        events.groupBy("name", "alias")
        .agg(last.alias("e"))
        .where(F.col("e.version").isNotNull())
        .select("name", "alias", F.col("e.version").alias("version"), F.col("e.set_at").alias("set_at"))
    )
    known = versions.select("name", "version").distinct().withColumn("exists", F.lit(True))
    return cur.join(known, ["name", "version"], "left").select(
        "name", "alias", "version", "set_at", F.coalesce(F.col("exists"), F.lit(False)).alias("exists")
    )


def resolve_aliases(events: DataFrame, versions: DataFrame, aliases: list[str] = (CHAMPION, CHALLENGER)) -> DataFrame:
    """Version, run and status behind each model's Champion and Challenger (run null if the version is absent)."""
    cur = current_aliases(events, versions).where(F.col("alias").isin(list(aliases)))
    v = versions.select("name", "version", "run_id", "status").dropDuplicates(["name", "version"])
    return cur.join(v, ["name", "version"], "left").select("name", "alias", "version", "run_id", "status")


def version_metrics(versions: DataFrame, metrics: DataFrame, metric: str = SELECTION_METRIC) -> DataFrame:
    """Each version with the current ``metric`` of its run (null when missing, NaN kept)."""
    cur = current_metrics(metrics, [metric]).select("run_id", F.col("value").alias("r2_train"))
    return versions.select("name", "version", "run_id").join(cur, "run_id", "left").select(
        "name", "version", "run_id", "r2_train"
    )


def decide(champion: str, challenger: str, champion_r2: str, challenger_r2: str, bootstrap: bool = False) -> F.Column:
    """The promotion rule: no_champion, missing_metric, keep (champion strictly better) or promote.

    Spark orders NaN above every number, so NaN is tested before comparing:
    ties and NaN promote. ``bootstrap`` promotes where there is no Champion yet.
    """
    c, d = F.col(champion_r2), F.col(challenger_r2)
    return (
        F.when(F.col(champion).isNull(), F.lit("promote" if bootstrap else "no_champion"))
        .when(c.isNull() | d.isNull(), F.lit("missing_metric"))
        .when(~F.isnan(c) & ~F.isnan(d) & (c > d), F.lit("keep"))
        .otherwise(F.lit("promote"))
    )


def _r2_of_versions(versions: DataFrame, metrics: DataFrame) -> DataFrame:
    return version_metrics(versions.dropDuplicates(["name", "version"]), metrics).select("name", "version", "r2_train")


def promote_challengers(events: DataFrame, versions: DataFrame, metrics: DataFrame, bootstrap: bool = False) -> DataFrame:
    """Per model with a current Challenger: the decision and the aliases that result.

    ``bootstrap`` makes the Challenger of a model without a Champion its first one; it keeps its alias.
    """
    cur = current_aliases(events, versions)
    r2 = _r2_of_versions(versions, metrics)
    chal = cur.where(F.col("alias") == CHALLENGER).select("name", F.col("version").alias("challenger"))
    champ = cur.where(F.col("alias") == CHAMPION).select("name", F.col("version").alias("champion"))
    out = (
        chal.join(champ, "name", "left")
        .join(r2.select("name", F.col("version").alias("champion"), F.col("r2_train").alias("champion_r2")), ["name", "champion"], "left")
        .join(r2.select("name", F.col("version").alias("challenger"), F.col("r2_train").alias("challenger_r2")), ["name", "challenger"], "left")
        .withColumn("decision", decide("champion", "challenger", "champion_r2", "challenger_r2", bootstrap))
    )
    d = F.col("decision")
    return out.select(
        "name",
        "champion",
        "challenger",
        "champion_r2",
        "challenger_r2",
        "decision",
        F.when(d == "no_champion", F.lit(None).cast("int")).when(d == "promote", F.col("challenger")).otherwise(F.col("champion")).alias("champion_after"),
        # A first Champion displaces nobody, so it stays Challenger too.
        F.when(d == "promote", F.coalesce("champion", "challenger")).otherwise(F.col("challenger")).alias("challenger_after"),
    )


def challenge_in_order(runs: DataFrame, champion: int | None, champion_r2: float | None, next_version: int) -> DataFrame:
    """Give runs versions in order of ``(start_time, run_id)`` and let each challenge the Champion its predecessors left.

    ``runs`` has ``run_id``, ``start_time`` and ``r2_train``. The rule is that of :func:`decide`.
    A run with NaN always wins and loses to the next run with a metric, so it starts a new
    era. Within an era the greatest metric leads, ties to the later version. The Champion
    at any point is thus a running maximum of (era, number or not, metric, version), taken
    in blocks of versions, whose own maxima complete it.
    """
    numbered = row_number_global(runs, ["start_time", "run_id"], "place").withColumns(
        {"version": (F.col("place") + next_version - 1).cast("int"), "block": F.floor((F.col("place") - 1) / CHALLENGE_BLOCK)}
    )
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("block").orderBy("place")

    def claim(era, r2, version) -> F.Column:
        return F.struct(era.cast("bigint").alias("era"), (~F.isnan(r2)).alias("number"), r2.alias("r2"), version.cast("int").alias("version"))

    resets = F.isnan(F.coalesce("r2_train", F.lit(0.0))).cast("bigint")
    eras = numbered.groupBy("block").agg(F.sum(resets).alias("resets"))
    eras = eras.select("block", F.coalesce(F.sum("resets").over(earlier_blocks), F.lit(0)).alias("past"))
    era = F.col("past") + F.sum(resets).over(within)
    claims = numbered.join(eras, "block").withColumn("era", era).withColumn(
        "claim", F.when(F.col("r2_train").isNotNull(), claim(F.col("era"), F.col("r2_train"), F.col("version")))
    )
    claims = materialize(claims)

    # Without a Champion that has a metric, nothing can ever be decided.
    open_to_all = champion is not None and champion_r2 is not None
    first = claim(F.lit(0), F.lit(champion_r2).cast("double"), F.lit(champion))
    leaders = claims.groupBy("block").agg(F.max("claim").alias("leader"))
    leaders = leaders.select("block", F.greatest(first, F.max("leader").over(earlier_blocks)).alias("leader"))
    before = F.greatest("leader", F.max("claim").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    led = claims.join(leaders, "block").withColumn("before", before["version"] if open_to_all else F.lit(champion).cast("int"))
    decision = (
        F.when(F.lit(champion is None), "no_champion")
        .when(F.lit(not open_to_all) | F.col("r2_train").isNull(), "missing_metric")
        .when(F.greatest("claim", before)["version"] == F.col("version"), "promote")
        .otherwise("keep")
    )
    return led.withColumn("decision", decision).select(
        "run_id",
        "version",
        "r2_train",
        F.col("before").alias("champion_before"),
        "decision",
        F.when(F.col("decision") == "promote", F.col("version")).otherwise(F.col("before")).alias("champion_after"),
    )


def challenge_events(decided: DataFrame, name: str, set_at, first_event_id: int) -> DataFrame:
    """Alias events of :func:`challenge_in_order`: each version becomes Challenger, and swaps places where it wins.

    All share ``set_at``; their ids, three for each version, give the order.
    """
    won = F.col("decision") == "promote"

    def event(alias: str, version: str) -> F.Column:
        return F.struct(F.lit(alias).alias("alias"), F.col(version).alias("version"))

    registered = F.array(event(CHALLENGER, "version"))
    swapped = F.array(event(CHALLENGER, "version"), event(CHAMPION, "version"), event(CHALLENGER, "champion_before"))
    first = decided.agg(F.min("version")).first()[0] or 0
    rows = decided.select(F.col("version").alias("place"), F.posexplode(F.when(won, swapped).otherwise(registered)).alias("step", "event"))
    return rows.select(
        (F.lit(first_event_id) + (F.col("place") - first).cast("bigint") * 3 + F.col("step")).alias("event_id"),
        F.lit(name).alias("name"),
        "event.alias",
        "event.version",
        F.lit(set_at).cast("timestamp_ntz").alias("set_at"),
    )


def reselect_champions(events: DataFrame, versions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per model, its Champion and the version with the greatest train R-squared, which should be it.

    Ties go to the highest version. A model whose versions all lack the metric keeps its Champion.
    """
    r2 = _r2_of_versions(versions, metrics)
    known = r2.where(F.col("r2_train").isNotNull() & ~F.isnan("r2_train"))
    best = known.groupBy("name").agg(F.max(F.struct("r2_train", "version")).alias("best"))
    champions = current_aliases(events, versions).where(F.col("alias") == CHAMPION)
    before = champions.select("name", F.col("version").alias("champion_before"))
    after = (
        versions.select("name").distinct()
        .join(before, "name", "left")
        .join(best, "name", "left")
        .select("name", "champion_before", F.coalesce("best.version", "champion_before").alias("champion_after"))
    )
    return after.join(r2.withColumnRenamed("version", "champion_after"), ["name", "champion_after"], "left").select(
        "name",
        "champion_before",
        "champion_after",
        "r2_train",
        (~F.col("champion_before").eqNullSafe(F.col("champion_after"))).alias("changed"),
    )


def repair_aliases(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Per current alias, the version it should point to: its own, the last one it held that exists, or none."""
    held = events.join(versions.select("name", "version").distinct(), ["name", "version"])
    last = held.groupBy("name", "alias").agg(F.max(F.struct("set_at", "event_id", "version")).alias("last"))
    action = F.when(F.col("exists"), "keep").when(F.col("last").isNotNull(), "restore").otherwise("remove")
    return current_aliases(events, versions).join(last, ["name", "alias"], "left").select(
        "name",
        "alias",
        F.col("version").alias("version_before"),
        F.when(F.col("exists"), F.col("version")).otherwise(F.col("last.version")).alias("version_after"),
        action.alias("action"),
    )


def alias_events(changes: DataFrame, set_at, first_event_id: int) -> DataFrame:
    """One alias event per ``(name, alias, version)`` row; a null version removes the alias."""
    return changes.select(
        (F.lit(first_event_id) + F.monotonically_increasing_id()).alias("event_id"),
        "name",
        "alias",
        "version",
        F.lit(set_at).cast("timestamp_ntz").alias("set_at"),
    )


def next_event_id(events: DataFrame) -> int:
    """One above the largest event id in the log (1 for an empty log)."""
    top = events.agg(F.max("event_id")).first()[0]
    return (top or 0) + 1


def swap_events(decisions: DataFrame, set_at, first_event_id: int) -> DataFrame:
    """Alias events for every 'promote' decision: both rows of a swap share one ``set_at``.

    Event ids are ``first_event_id`` plus twice a unique row id (plus 0 for
    the Champion row, 1 for the Challenger row), so they never collide.
    """
    promoted = decisions.where(F.col("decision") == "promote").withColumn("_uid", F.monotonically_increasing_id())
    rows = promoted.select(
        "name",
        "_uid",
        F.explode(
            F.array(
                F.struct(F.lit(CHAMPION).alias("alias"), F.col("champion_after").alias("version"), F.lit(0).alias("k")),
                F.struct(F.lit(CHALLENGER).alias("alias"), F.col("challenger_after").alias("version"), F.lit(1).alias("k")),
            )
        ).alias("e"),
    )
    return rows.select(
        (F.lit(first_event_id) + F.col("_uid") * 2 + F.col("e.k")).alias("event_id"),
        "name",
        F.col("e.alias").alias("alias"),
        F.col("e.version").cast("int").alias("version"),
        F.lit(set_at).cast("timestamp_ntz").alias("set_at"),
    )


def integrity_problems(models: DataFrame, versions: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Registry rows pointing at something missing, one row per problem.

    Kinds: version_without_run, version_without_model, alias_to_missing_version
    and version_gap (every number from 1 to a model's highest version that
    it lacks). Gap candidates are generated in chunks of ``GAP_CHUNK``
    numbers spread across tasks, then anti-joined with the existing versions.
    """
    schema_cols = ["kind", "name", "version", "detail"]
    no_run = versions.join(runs.select("run_id"), "run_id", "left_anti").select(
        F.lit("version_without_run").alias("kind"), "name", "version", F.col("run_id").alias("detail")
    )
    no_model = versions.join(models.select("name"), "name", "left_anti").select(
        F.lit("version_without_model").alias("kind"), "name", "version", F.lit(None).cast("string").alias("detail")
    )
    bad_alias = current_aliases(events, versions).where(~F.col("exists")).select(
        F.lit("alias_to_missing_version").alias("kind"), "name", "version", F.col("alias").alias("detail")
    )
    present = versions.select("name", "version").distinct()
    top = present.groupBy("name").agg(F.max("version").alias("top"))
    chunks = top.select(
        "name", "top", F.explode(F.sequence(F.lit(0), F.floor((F.col("top") - 1) / GAP_CHUNK).cast("int"))).alias("chunk")
    ).repartition("name", "chunk")
    lo = F.col("chunk") * GAP_CHUNK + 1
    hi = F.least(F.col("top"), (F.col("chunk") + 1) * GAP_CHUNK)
    candidates = chunks.where(F.col("top") >= 1).select("name", F.explode(F.sequence(lo, hi)).alias("version"))
    gaps = candidates.join(present, ["name", "version"], "left_anti").select(
        F.lit("version_gap").alias("kind"), "name", "version", F.lit(None).cast("string").alias("detail")
    )
    return no_run.select(*schema_cols).unionByName(no_model).unionByName(bad_alias).unionByName(gaps)


def registry_snapshot(models: DataFrame, versions: DataFrame, events: DataFrame, metrics: DataFrame) -> DataFrame:
    """One overview row per registered model: versions, latest version, Champion and Challenger with R-squared."""
    v = versions.dropDuplicates(["name", "version"])
    per = v.groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.max(F.struct("version", "creation_timestamp")).alias("latest"),
    )
    cur = current_aliases(events, versions)
    r2 = _r2_of_versions(versions, metrics)
    champ = cur.where(F.col("alias") == CHAMPION).select("name", F.col("version").alias("champion"))
    chal = cur.where(F.col("alias") == CHALLENGER).select("name", F.col("version").alias("challenger"))
    out = (
        models.select("name")
        .join(per, "name", "left")
        .join(champ, "name", "left")
        .join(chal, "name", "left")
        .join(r2.select("name", F.col("version").alias("champion"), F.col("r2_train").alias("champion_r2")), ["name", "champion"], "left")
        .join(r2.select("name", F.col("version").alias("challenger"), F.col("r2_train").alias("challenger_r2")), ["name", "challenger"], "left")
    )
    return out.select(
        "name",
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
        F.col("latest.version").alias("latest_version"),
        F.col("latest.creation_timestamp").alias("latest_created"),
        "champion",
        "challenger",
        "champion_r2",
        "challenger_r2",
    )


def upsert_model_description(models: DataFrame, name: str, description: str, now) -> DataFrame:
    """All models, one per name; ``name`` gets ``description`` (created if missing, creation time kept)."""
    spark = models.sparkSession
    update = spark.createDataFrame(
        [(name, description, now)], "name string, _desc string, _now timestamp_ntz"
    )
    merged = models.join(update, "name", "full_outer")
    hit = F.col("_desc").isNotNull()
    return merged.select(
        "name",
        F.when(hit, F.col("_desc")).otherwise(F.col("description")).alias("description"),
        F.coalesce(F.col("creation_timestamp"), F.col("_now")).alias("creation_timestamp"),
        F.coalesce(F.col("last_updated_timestamp"), F.col("_now")).alias("last_updated_timestamp"),
    )


def alias_history(events: DataFrame) -> DataFrame:
    """Every alias event with the version it replaced and how long the alias then stayed put.

    Events of one (model, alias) are numbered in (set_at, event_id) order with
    the skew-safe per-group row number -- one model may hold most events --
    and each event is joined to its successor on (name, alias, number + 1),
    an equi-join whose keys are all distinct, instead of a window over the
    whole group.
    """
    numbered = row_number_within(
        events.select("event_id", "name", "alias", "version", "set_at"), ["name", "alias"], [F.col("set_at"), F.col("event_id")], name="seq"
    )
    prev = numbered.select("name", "alias", (F.col("seq") + 1).alias("seq"), F.col("version").alias("previous_version"))
    nxt = numbered.select("name", "alias", (F.col("seq") - 1).alias("seq"), F.col("set_at").alias("held_until"))
    out = numbered.join(prev, ["name", "alias", "seq"], "left").join(nxt, ["name", "alias", "seq"], "left")
    return out.select(
        "name",
        "alias",
        "seq",
        "event_id",
        "version",
        "previous_version",
        "set_at",
        "held_until",
        ((ntz_micros("held_until") - ntz_micros("set_at")) / 3.6e9).alias("held_hours"),
    )
