"""Drift of trip features and the replay of monthly retraining, against plain computations on small rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelab.models.least_squares import backtest_by_month, fit_least_squares
from farelab.operators.drift import distribution_drift
from farelab.plans import monitoring


def _plain_drift(rows, base, column):
    ours, theirs = [r[column] for r in rows if r[column] is not None], [r[column] for r in base if r[column] is not None]
    values = set(ours) | set(theirs)
    if column == "kind":
        return sum(abs(ours.count(v) / len(ours) - theirs.count(v) / len(theirs)) for v in values) / 2
    return max(abs(sum(x <= v for x in ours) / len(ours) - sum(x <= v for x in theirs) / len(theirs)) for v in values)


def test_drift_equals_plain_computation(spark):
    rng = random.Random(5)
    rows = [
        {"period": rng.choice([None, None, 1, 2]), "kind": rng.choice(["a", "b", None]), "x": rng.choice([None, 0.0, 1.0, rng.gauss(0, 1)])}
        for _ in range(400)
    ]
    rows += [{"period": 3, "kind": "new", "x": 99.0}]
    frame = spark.createDataFrame(rows, "period int, kind string, x double")
    base = [r for r in rows if r["period"] is None]
    got = {(r.period, r.feature): r for r in distribution_drift(frame, "period", ["kind"], ["x"]).collect()}
    assert set(got) == {(p, c) for p in (1, 2, 3) for c in ("kind", "x")}
    for (period, column), r in got.items():
        own = [x for x in rows if x["period"] == period]
        assert r.n == sum(x[column] is not None for x in own)
        assert r.drift == pytest.approx(_plain_drift(own, base, column), abs=1e-12)
    assert got[3, "kind"].drift == got[3, "x"].drift == 1.0


def test_equal_distributions_do_not_drift_and_no_base_gives_no_rows(spark):
    rows = [(p, k, x) for p, copies in ((None, 3), (1, 7)) for k, x in (("a", 1.0), ("b", 2.0), ("c", 2.0)) for _ in range(copies)]
    frame = spark.createDataFrame(rows, "period int, kind string, x double")
    assert [r.drift for r in distribution_drift(frame, "period", ["kind"], ["x"]).collect()] == [0.0, 0.0]
    assert distribution_drift(frame.where("period = 1"), "period", ["kind"], ["x"]).count() == 0


def test_trip_drift_covers_every_later_month(spark, small_tables):
    rows = monitoring.trip_drift_report(spark, small_tables).collect()
    months = {r.month for r in rows}
    assert len(rows) == 10 * len(months) and min(months) >= dt.date(2012, 9, 1)
    assert all(0 <= r.drift <= 1 for r in rows)
    assert all(len({r.n for r in rows if r.month == m}) == 1 for m in months)


def _columns():
    return [F.col("month"), [F.col("x")], [F.col("kind")], F.col("y")]


def _trips(seed: int, months: list[int]) -> list[tuple]:
    rng = np.random.default_rng(seed)
    kinds = rng.integers(0, 3, (len(months), 40))
    x = rng.normal(5, 2, kinds.shape)
    y = 3 + x * (1 + np.array(months)[:, None] / 20) + kinds + rng.normal(0, 1, kinds.shape)
    return [(m, int(k), float(a), float(b)) for i, m in enumerate(months) for k, a, b in zip(kinds[i], x[i], y[i])]


def test_backtest_equals_separate_fits(spark):
    # Month 30 has no month within its window.
    frame = spark.createDataFrame(_trips(1, [0, 1, 5, 12, 13, 30]), "month int, kind int, x double, y double")
    got = {m: rest for m, *rest in backtest_by_month(frame, *_columns())}
    assert set(got) == {12, 13, 30} and got[30][1] is None

    def error(low, month):
        fit = fit_least_squares(frame.where(F.col("month").between(low, month - 1)), *_columns()[1:])
        return frame.where(F.col("month") == month).select(F.sqrt(F.avg((F.col("y") - fit) ** 2))).first()[0]

    for month, (n, last, history) in got.items():
        assert n == 40 and history == pytest.approx(error(0, month), rel=1e-9)
        assert last is None or last == pytest.approx(error(month - 12, month), rel=1e-9)
    assert got[12][1] == got[12][2]


def test_later_rows_do_not_change_earlier_errors(spark):
    schema = "month int, kind int, x double, y double"
    rows = _trips(2, [0, 3, 12, 14])
    before = backtest_by_month(spark.createDataFrame(rows, schema), *_columns())
    after = backtest_by_month(spark.createDataFrame([*rows, (15, 7, 1e6, -1e6)], schema), *_columns())
    assert [r[:2] for r in after[:2]] == [r[:2] for r in before]
    assert [r[2:] for r in after[:2]] == [pytest.approx(r[2:], rel=1e-12) for r in before]
    assert backtest_by_month(spark.createDataFrame([], schema), *_columns()) == []


def test_backtest_of_trips_starts_a_year_after_the_first_month(spark, small_tables):
    rows = sorted(monitoring.monthly_retrain_backtest(spark, small_tables).collect())
    assert rows[0].rmse_year == rows[0].rmse_history
    assert len({r.month for r in rows}) == len(rows)
