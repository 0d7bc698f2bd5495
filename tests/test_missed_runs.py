"""Registering missed runs in order, against one decision after the other."""

from __future__ import annotations

import math
import random

import pytest

from farelab.plans import registry
from farelab.registry import aliases as RA
from farelab.session import fresh_dir

NAN = float("nan")


def _one_by_one(runs, champion, champion_r2, version):
    out = []
    for run_id, _, r2 in sorted(runs, key=lambda r: (r[1], r[0])):
        if champion is None:
            decision = "no_champion"
        elif champion_r2 is None or r2 is None:
            decision = "missing_metric"
        else:
            decision = "keep" if champion_r2 > r2 else "promote"
        before = champion
        if decision == "promote":
            champion, champion_r2 = version, r2
        out.append((run_id, version, str(r2), before, decision, champion))
        version += 1
    return out


@pytest.mark.parametrize("champion", [(None, None), (3, None), (3, 0.5), (3, NAN), (3, 2.0)])
def test_challenges_equal_decisions_one_by_one(spark, monkeypatch, champion):
    # Small blocks, so that Champions are handed from block to block.
    monkeypatch.setattr(RA, "CHALLENGE_BLOCK", 7)
    rng = random.Random(3)
    runs = [(f"r{i:03}", rng.randrange(30), rng.choice([None, NAN, 0.1, 0.5, 0.9, rng.random()])) for i in range(60)]
    frame = spark.createDataFrame(runs, "run_id string, start_time int, r2_train double")
    got = sorted(RA.challenge_in_order(frame, *champion, 8).collect(), key=lambda r: r.version)
    assert [(r[0], r[1], str(r[2]), *r[3:]) for r in got] == _one_by_one(runs, *champion, 8)


def test_missed_runs_are_registered_once(spark, small_tables):
    store = fresh_dir(spark, "test_missed")
    table = lambda name: registry._with_written(spark, small_tables, store, name)
    of_model = f"name = '{registry.FARE_MODEL}'"
    before = {(r.version, r.run_id, r.description) for r in table("registry_versions").where(of_model).collect()}
    rows = sorted(registry.register_missed_runs(spark, small_tables, store).collect(), key=lambda r: r.version)
    after = table("registry_versions").where(of_model).collect()
    assert rows and before <= {(r.version, r.run_id, r.description) for r in after}
    top = max((v for v, *_ in before), default=0)
    assert [r.version for r in rows] == list(range(top + 1, top + 1 + len(rows)))
    assert all(b.champion_before == a.champion_after for a, b in zip(rows, rows[1:]))
    described = {r.version: r.description for r in after}
    assert all((described[r.version] is None) == (r.r2_train is None) for r in rows)
    assert all(math.isnan(r.r2_train) or str(r.r2_train)[:6] in described[r.version] for r in rows if r.r2_train is not None)

    aliases = RA.current_aliases(table("registry_alias_events"), table("registry_versions")).where(of_model).collect()
    now = {r.alias: r.version for r in aliases}
    last = rows[-1]
    assert now.get(RA.CHAMPION) == last.champion_after
    assert now[RA.CHALLENGER] == (last.champion_before if last.decision == "promote" else last.version)
    events = table("registry_alias_events")
    assert events.count() == events.select("event_id").distinct().count()
    assert registry.register_missed_runs(spark, small_tables, store).count() == 0
