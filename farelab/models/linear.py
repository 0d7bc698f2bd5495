"""A one-feature line fitted by full-batch gradient descent on mean squared error.

For one feature every epoch depends on the data only through five means --
``E[x], E[x^2], E[xy], E[y], E[y^2]`` -- so the whole fit is one Spark
aggregate (partial stage, then a one-row merge) followed by a scalar
recursion on those five numbers. Each step applies, with both updates using
the old values::

    w <- w - 2 lr (w E[x^2] + b E[x] - E[xy])
    b <- b - 2 lr (w E[x] + b - E[y])

and the loss at ``(w, b)`` is
``w^2 E[x^2] + 2 w b E[x] + b^2 - 2 w E[xy] - 2 b E[y] + E[y^2]``.
History row ``i`` holds the state before update ``i``; the final model is one
step past the last history row. Because the moments are additive, fits on
unions of groups (cross-validation folds) come from per-group sums without
touching the rows again.

With several features the same holds for the matrix of the means of all products of
two columns: :func:`second_moments` takes it in one aggregate, and
:func:`descend_features` runs any number of epochs on it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LR = 0.001
DEFAULT_EPOCHS = 50

MOMENT_KEYS = ["n", "sx", "sxx", "sxy", "sy", "syy"]


class DivergedError(ArithmeticError):
    """Raised when a gradient-descent loss stops being finite."""


def moment_sums(x: str | Column, y: str | Column) -> list[Column]:
    """Aggregate columns holding ``n`` and the sums of x, x^2, xy, y, y^2."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(xc).alias("sx"),
        F.sum(xc * xc).alias("sxx"),
        F.sum(xc * yc).alias("sxy"),
        F.sum(yc).alias("sy"),
        F.sum(yc * yc).alias("syy"),
    ]


def _means(m: dict) -> tuple[float, float, float, float, float]:
    n = m["n"]
    return m["sx"] / n, m["sxx"] / n, m["sxy"] / n, m["sy"] / n, m["syy"] / n


def mse_at(m: dict, w: float, b: float) -> float:
    """Mean squared error of ``w x + b`` from the moment sums."""
    ex, exx, exy, ey, eyy = _means(m)
    return w * w * exx + 2 * w * b * ex + b * b - 2 * w * exy - 2 * b * ey + eyy


@dataclass
class LinearModel:
    """``prediction = weight * x + bias``; ``history`` rows are (epoch, loss, weight, bias)."""

    weight: float
    bias: float
    n: int = 0
    final_loss: float | None = None
    lr: float = DEFAULT_LR
    epochs: int = DEFAULT_EPOCHS
    history: list[tuple[int, float, float, float]] = field(default_factory=list)

    def predict_column(self, x: str | Column) -> Column:
        xc = F.col(x) if isinstance(x, str) else x
        return F.lit(self.weight) * xc + F.lit(self.bias)

    def transform(self, df: DataFrame, x: str, output: str = "prediction") -> DataFrame:
        """Add ``output`` = weight * x + bias, a codegen'd column expression."""
        return df.withColumn(output, self.predict_column(x))

    def history_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("epoch", T.IntegerType()),
                T.StructField("loss", T.DoubleType()),
                T.StructField("weight", T.DoubleType()),
                T.StructField("bias", T.DoubleType()),
            ]
        )
        return spark.createDataFrame(self.history, schema)

    def parameter_rows(self) -> list[tuple[str, list[int], list[float]]]:
        """Named parameter arrays with shapes, as a network layer stores them."""
        return [("weight", [1, 1], [self.weight]), ("bias", [1], [self.bias])]


def descend(m: dict, lr: float = DEFAULT_LR, epochs: int = DEFAULT_EPOCHS, init: tuple[float, float] = (0.0, 0.0)) -> LinearModel:
    """Run the gradient-descent recursion on moment sums ``m``.

    Raises :class:`DivergedError` when a loss is not finite, and
    ``ValueError`` when there are no rows.
    """
    if not m or not m.get("n"):
        raise ValueError("no training rows")
    ex, exx, exy, ey, _ = _means(m)
    w, b = float(init[0]), float(init[1])
    history = []
    for epoch in range(epochs):
        loss = mse_at(m, w, b)
        if not math.isfinite(loss):
            raise DivergedError(f"loss is not finite at epoch {epoch}")
        history.append((epoch, loss, w, b))
        gw = w * exx + b * ex - exy
        gb = w * ex + b - ey
        w, b = w - 2 * lr * gw, b - 2 * lr * gb
    final = mse_at(m, w, b)
    if not (math.isfinite(final) and math.isfinite(w) and math.isfinite(b)):
        raise DivergedError("loss is not finite after the last step")
    return LinearModel(weight=w, bias=b, n=int(m["n"]), final_loss=final, lr=lr, epochs=epochs, history=history)


class LinearGD:
    """Estimator: ``LinearGD(lr, epochs).fit(df, x, y)`` -> :class:`LinearModel`."""

    def __init__(self, lr: float = DEFAULT_LR, epochs: int = DEFAULT_EPOCHS, init: tuple[float, float] = (0.0, 0.0)):
        self.lr = lr
        self.epochs = epochs
        self.init = init

    def fit(self, df: DataFrame, x: str = "x", y: str = "y") -> LinearModel:
        row = df.agg(*moment_sums(x, y)).first()
        return descend(row.asDict(), self.lr, self.epochs, self.init)

    def fit_groups(self, df: DataFrame, group: str, x: str = "x", y: str = "y") -> dict:
        """Moment sums per value of ``group`` (one small row per group reaches the driver)."""
        rows = df.groupBy(group).agg(*moment_sums(x, y)).collect()
        return {r[group]: {k: r[k] for k in MOMENT_KEYS} for r in rows}


def combine(moments: list[dict]) -> dict:
    """Moment sums of a union of disjoint groups."""
    out = {k: 0 for k in MOMENT_KEYS}
    for m in moments:
        for k in MOMENT_KEYS:
            out[k] += m[k] or 0
    return out


def second_moments(df: DataFrame, features: list[Column], label: Column) -> np.ndarray | None:
    """Mean products of every two among a constant 1, the features and the label; None without rows."""
    terms = [F.lit(1.0), *features, label]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    row = df.agg(F.count("*").alias("n"), *(F.avg(terms[i] * terms[j]).alias(f"m{i}_{j}") for i, j in pairs)).first()
    if not row["n"]:
        return None
    moments = np.zeros((len(terms), len(terms)))
    for i, j in pairs:
        moments[i, j] = moments[j, i] = row[f"m{i}_{j}"]
    return moments


def descend_features(moments: np.ndarray, lr: float = DEFAULT_LR, epochs: int = DEFAULT_EPOCHS, without: int | None = None) -> np.ndarray:
    """Bias and one weight per feature after ``epochs`` full-batch steps from zero.

    ``without`` is the position of a feature to leave out; its weight stays 0.
    Raises :class:`DivergedError` when the weights stop being finite.
    """
    used = np.ones(len(moments) - 1)
    if without is not None:
        used[without + 1] = 0
    products, targets = moments[:-1, :-1], moments[:-1, -1]
    weights = np.zeros(len(used))
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(epochs):
            weights = weights - 2 * lr * (products @ weights - targets) * used
    if not np.isfinite(weights).all():
        raise DivergedError("weights are not finite after the last step")
    return weights
