"""Models: the gradient-descent line, storage round trips, and the fare network."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelab.models import linear as L
from farelab.models.store import SignatureError, load_linear_model, save_linear_model
from farelab.session import fresh_dir


def noisy_line(spark):
    rows = [(float(i), float(2 * i + 5 + (i * 7) % 18 - 9)) for i in range(1, 51)]
    return spark.createDataFrame(rows, "x double, y double")


def test_gradient_descent_path(spark):
    model = L.LinearGD(0.001, 50).fit(noisy_line(spark))
    assert model.history[0][1:] == pytest.approx((3934.42, 0.0, 0.0))
    assert model.history[1][1:] == pytest.approx((2046.729419, 3.6606, 0.11116), abs=1e-6)
    assert model.history[2][1:] == pytest.approx((1072.179565, 1.030281, 0.035407), abs=1e-6)
    assert model.history[49][1:] == pytest.approx((31.839385, 2.126688, 0.179361), abs=1e-6)
    assert (model.weight, model.bias, model.final_loss) == pytest.approx((2.126618, 0.181702, 31.833905), abs=1e-6)


def test_gradient_descent_divergence_fails(spark):
    with pytest.raises(L.DivergedError):
        L.LinearGD(1.0, 50).fit(noisy_line(spark))


def test_linear_model_round_trip_and_signature(spark):
    model = L.LinearGD().fit(noisy_line(spark))
    uri = fresh_dir(spark, "test_linear_model") + "/model"
    save_linear_model(spark, model, uri)
    loaded = load_linear_model(spark, uri)
    df = spark.createDataFrame([(1, 4.0), (2, 5.0)], "trip_id long, distance_km double")
    before = [r.prediction for r in model.transform(df, "distance_km").collect()]
    after = [r.prediction for r in loaded.score(df).collect()]
    assert before == after
    with pytest.raises(SignatureError):
        loaded.score(df.withColumnRenamed("distance_km", "km"))
    with pytest.raises(SignatureError):
        loaded.score(df.withColumn("distance_km", F.col("distance_km").cast("float")))


def training_frame(spark, n=300, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c = [int(rng.integers(0, 5)), int(rng.integers(0, 2)), int(rng.integers(0, 4))]
        x = [float(v) for v in rng.standard_normal(3)]
        rows.append((i, c, x, float(2 * x[0] - x[1] + c[0] + rng.standard_normal() * 0.1)))
    return spark.createDataFrame(rows, "trip_id long, codes array<bigint>, numerics array<double>, label double")
