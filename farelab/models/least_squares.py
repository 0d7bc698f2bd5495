"""Linear model on several numeric and categorical features with the least mean squared error.

The error depends on the rows only through sums of products of pairs of features.
Within one combination of categories every indicator is constant, so the sums of the
numeric features per combination are enough. They are one aggregate with a partial
stage, and only as many rows as there are combinations reach the Spark driver, where
the normal equations are solved. Sums of several periods add up, so one aggregate also
serves the models of many training windows, and their errors.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Sums of products of (1, numeric features, label) per combination of category codes.
Cells = dict[tuple[int, ...], np.ndarray]


def _spreads(numerics: list[Column]) -> list[Column]:
    return [f(x).alias(f"{name}{i}") for i, x in enumerate(numerics) for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]


def _scale(numerics: list[Column], stats: Row) -> list[Column]:
    """Scaled alike, no feature's unit or offset costs precision."""
    return [(x - stats[f"mean{i}"]) / (stats[f"spread{i}"] or 1.0) for i, x in enumerate(numerics)]


def _product_sums(terms: list[Column]) -> list[Column]:
    pairs = combinations_with_replacement(range(len(terms)), 2)
    return [F.sum(terms[i] * terms[j]).alias(f"sum{i}_{j}") for i, j in pairs]


def _products(row: Row, size: int) -> np.ndarray:
    products = np.zeros((size, size))
    for i, j in combinations_with_replacement(range(size), 2):
        products[i, j] = products[j, i] = row[f"sum{i}_{j}"]
    return products


def _solve(cells: Cells) -> tuple[list[float], list[list[float]]]:
    """Weights of the constant and the numerics, and those of each category's codes, 0 for code 0."""
    plain = len(next(iter(cells.values()))) - 1
    n = sum(products[0, 0] for products in cells.values())
    sizes = [1 + max(codes) for codes in zip(*cells)]
    starts = plain + np.cumsum([0, *sizes])
    left, right = np.zeros((starts[-1], starts[-1])), np.zeros(starts[-1])
    for codes, products in cells.items():
        features = np.eye(starts[-1], plain)
        for code, start in zip(codes, starts):
            if code > 0:
                features[start + code, 0] = 1
        left += features @ (products[:-1, :-1] / n) @ features.T
        right += features @ (products[:-1, -1] / n)
    weights = np.linalg.lstsq(left, right, rcond=1e-12)[0].tolist()
    return weights[:plain], [weights[start:end] for start, end in zip(starts, starts[1:])]


def fit_least_squares(train: DataFrame, numerics: list[Column], codes: list[Column], label: Column) -> Column:
    """Prediction of the best linear model of ``label`` on ``train``, as a column for any frame with the same columns.

    ``codes`` number each categorical feature's values from 0. Every value but the one
    coded 0 has its own weight; a code that ``train`` lacks adds nothing. Rows of ``train``
    must not hold nulls; without rows, a ValueError is raised.
    """
    stats = train.agg(F.count("*").alias("n"), *_spreads(numerics)).first()
    if not stats["n"]:
        raise ValueError("no training rows")
    scaled = _scale(numerics, stats)
    terms = [F.lit(1.0), *scaled, label]
    rows = train.groupBy(*(c.alias(f"code{i}") for i, c in enumerate(codes))).agg(*_product_sums(terms)).collect()
    weights, by_code = _solve({tuple(row[f"code{i}"] for i in range(len(codes))): _products(row, len(terms)) for row in rows})

    prediction = sum((w * x for w, x in zip(weights[1:], scaled)), F.lit(weights[0]))
    for code, values in zip(codes, by_code):
        prediction += F.coalesce(F.get(F.lit(values), code), F.lit(0.0))
    return prediction


def _window_error(windows: list[Cells], target: Cells) -> float | None:
    """Root mean squared error on ``target`` of the best model for all rows of ``windows``; None if they have none."""
    train: Cells = {}
    for window in windows:
        for values, products in window.items():
            train[values] = train.get(values, 0) + products
    if not train:
        return None
    # Only values that the window has get a code, in their own order.
    coded = [{value: code for code, value in enumerate(sorted(set(values)))} for values in zip(*train)]
    weights, by_code = _solve({tuple(c[v] for c, v in zip(coded, values)): products for values, products in train.items()})
    squares = rows = 0.0
    for values, products in target.items():
        offset = sum(w[c[v]] for w, c, v in zip(by_code, coded, values) if v in c)
        miss = np.array([weights[0] + offset, *weights[1:], -1.0])
        squares += miss @ products @ miss
        rows += products[0, 0]
    return float(np.sqrt(max(squares, 0.0) / rows))


def backtest_by_month(
    df: DataFrame, month: Column, numerics: list[Column], categories: list[Column], label: Column, window: int = 12
) -> list[tuple[int, int, float | None, float]]:
    """``(month, n, error after training on the last window months, error after training on all earlier ones)``.

    ``month`` is a running number of calendar months. Months less than ``window`` after
    the first one are left out. The first error is None where the window has no rows. No
    column may hold nulls. The sums that reach the Spark driver are as many as there are
    months times combinations of categories, whatever the number of rows.
    """
    first = df.agg(F.min(month)).first()[0]
    if first is None:
        return []
    # Scaled by months that precede every tested one, so that later rows change nothing.
    scaled = _scale(numerics, df.where(month < first + window).agg(*_spreads(numerics)).first())
    terms = [F.lit(1.0), *scaled, label]
    keys = [c.alias(f"value{i}") for i, c in enumerate(categories)]
    months: dict[int, Cells] = {}
    for row in df.groupBy(month.alias("month"), *keys).agg(*_product_sums(terms)).collect():
        values = tuple(row[f"value{i}"] for i in range(len(categories)))
        months.setdefault(row["month"], {})[values] = _products(row, len(terms))

    errors = []
    for tested in sorted(m for m in months if m >= first + window):
        earlier = sorted(m for m in months if m < tested)
        last = [months[m] for m in earlier if m >= tested - window]
        n = round(sum(products[0, 0] for products in months[tested].values()))
        errors.append((tested, n, _window_error(last, months[tested]), _window_error([months[m] for m in earlier], months[tested])))
    return errors
