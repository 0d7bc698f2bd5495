"""Model storage as plain tables under a model URI.

A model folder holds three small Parquet tables written by Spark, so any
executor or a later job can read them from shared storage:

* ``params``    -- ``(name, shape array<int>, values array<double>)`` per parameter array
* ``signature`` -- ``(side, position, name, dtype)`` of the inputs and outputs
* ``meta``      -- ``(key, value)`` text pairs: model kind, version, training settings

Loading reads the rows back (their number is bounded by the model's
parameter count, not by data) and rebuilds the scorer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.models.linear import LinearModel

PARAMS_SCHEMA = "name string, shape array<int>, values array<double>"
SIGNATURE_SCHEMA = "side string, position int, name string, dtype string"
META_SCHEMA = "key string, value string"

LINEAR_SIGNATURE = [("inputs", 0, "distance_km", "double"), ("outputs", 0, "prediction", "double")]


class SignatureError(ValueError):
    """Raised when input columns do not match a stored model signature."""


def write_model_tables(
    spark: SparkSession, uri: str, params: list, signature: list, meta: dict[str, str]
) -> str:
    spark.createDataFrame(params, PARAMS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{uri}/params")
    spark.createDataFrame(signature, SIGNATURE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{uri}/signature")
    spark.createDataFrame(sorted(meta.items()), META_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{uri}/meta")
    return uri


def column_signature(df: DataFrame, side: str) -> list:
    """Signature rows of the columns of ``df``, with the types they have there."""
    return [(side, i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def array_signature(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row describing an array column: element type, common width (null if lengths differ), nulls and rows."""
    size = F.size(column)
    return df.agg(
        F.min(size).alias("least"),
        F.max(size).alias("most"),
        F.max(F.exists(column, lambda e: e.isNull())).alias("nulls"),
        F.count("*").alias("rows"),
    ).select(
        F.lit(name).alias("name"),
        F.lit(df.schema[column].dataType.elementType.simpleString()).alias("dtype"),
        F.when(F.col("least") == F.col("most"), F.col("least")).alias("width"),
        F.coalesce("nulls", F.lit(False)).alias("has_nulls"),
        "rows",
    )


def read_signature(spark: SparkSession, uri: str) -> list:
    rows = spark.read.parquet(f"{uri}/signature").collect()
    return sorted((r["side"], r["position"], r["name"], r["dtype"]) for r in rows)


def read_model_tables(spark: SparkSession, uri: str) -> tuple[dict, list, dict]:
    params = {r["name"]: (list(r["shape"]), list(r["values"])) for r in spark.read.parquet(f"{uri}/params").collect()}
    meta = {r["key"]: r["value"] for r in spark.read.parquet(f"{uri}/meta").collect()}
    return params, read_signature(spark, uri), meta


def check_signature(df: DataFrame, signature: list) -> None:
    """Fail unless every input column of the signature is present with its type."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for side, _, name, dtype in signature:
        if side != "inputs":
            continue
        if name not in types:
            raise SignatureError(f"input column {name!r} is missing")
        if types[name] != dtype:
            raise SignatureError(f"input column {name!r} is {types[name]}, the model expects {dtype}")


def save_linear_model(spark: SparkSession, model: LinearModel, uri: str, version: str = "1") -> str:
    """Write the line's parameters, signature and settings under ``uri``."""
    meta = {
        "kind": "linear_gd",
        "version": version,
        "lr": repr(model.lr),
        "epochs": str(model.epochs),
        "n": str(model.n),
    }
    return write_model_tables(spark, uri, model.parameter_rows(), LINEAR_SIGNATURE, meta)


@dataclass
class LoadedLinearModel:
    """A line rebuilt from its URI alone, scoring only inputs that match its signature."""

    model: LinearModel
    signature: list
    meta: dict
    uri: str

    @property
    def version(self) -> str:
        return self.meta.get("version", "")

    def score(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        check_signature(df, self.signature)
        inputs = [s[2] for s in self.signature if s[0] == "inputs"]
        return df.withColumn(output, self.model.predict_column(F.col(inputs[0])))


def load_linear_model(spark: SparkSession, uri: str) -> LoadedLinearModel:
    params, signature, meta = read_model_tables(spark, uri)
    if meta.get("kind") != "linear_gd":
        raise ValueError(f"{uri} does not hold a gradient-descent line")
    model = LinearModel(
        weight=params["weight"][1][0],
        bias=params["bias"][1][0],
        n=int(meta.get("n", 0)),
        lr=float(meta.get("lr", 0.001)),
        epochs=int(meta.get("epochs", 50)),
    )
    return LoadedLinearModel(model, signature, meta, uri)
