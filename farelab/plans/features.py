"""Feature jobs: train vocabulary, codes, packed arrays, normalisation and embeddings.

The vocabulary is fitted on the train split of clean trips, so test rows and
invalid records are coded with it but never change it. Only a model trained on
all trips has one fitted on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.functions.geo import trip_distance_km
from farelab.functions.timeparts import with_time_parts
from farelab.models.preprocessing import TripPreprocessing
from farelab.operators import features as FT
from farelab.operators.merge import upsert_partitions
from farelab.operators.quality import clean_trips
from farelab.operators.split import with_split
from farelab.plans.common import split_clean_trips
from farelab.session import fresh_dir, materialize
from farelab.sources.tables import read_trips


def trip_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with split, distance and local time parts."""
    return with_time_parts(split_clean_trips(spark, tables_dir))


def train_vocabulary(trips: DataFrame) -> DataFrame:
    """Vocabulary fitted on the train rows, checkpointed so later lookups do not refit it."""
    return materialize(FT.fit_vocabulary(trips.where(F.col("split") == "train")))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hour, am/pm and weekday values of train trips, sorted in their own type, coded from 0."""
    return train_vocabulary(trip_frame(spark, tables_dir))


def embedding_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardinality of each categorical feature on train trips and its embedding width."""
    return FT.embedding_sizes(category_vocabulary(spark, tables_dir))


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of every delivered record's hour, am/pm and weekday under the train vocabulary (-1 if unseen)."""
    vocab = category_vocabulary(spark, tables_dir)
    coded = FT.encode(with_time_parts(read_trips(spark, tables_dir)), vocab)
    return coded.select("trip_id", "hour_code", "am_or_pm_code", "day_of_week_code")


def features_and_vocabulary(spark: SparkSession, tables_dir: str, all_rows: bool = False) -> tuple[DataFrame, DataFrame]:
    """Feature rows of clean trips and the vocabulary that coded them, fitted on train rows or on all."""
    trips = trip_frame(spark, tables_dir)
    vocab = materialize(FT.fit_vocabulary(trips)) if all_rows else train_vocabulary(trips)
    return FT.feature_rows(trips, vocab), vocab


def trip_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model-ready rows of clean trips; writes the train vocabulary and the feature table.

    ``codes`` = [hour, am_or_pm, day_of_week] codes, ``numerics`` = the six
    numeric features, ``label`` = fare. The vocabulary is saved next to the
    features so a model can be scored later with the same codes.
    """
    out = out_dir or fresh_dir(spark, "trip_features")
    feats, vocab = features_and_vocabulary(spark, tables_dir)
    vocab.write.mode("overwrite").parquet(f"{out}/model/vocabulary")
    feats.write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def pack_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean trip's codes and numerics packed into one array of nine doubles, codes first."""
    feats, _ = features_and_vocabulary(spark, tables_dir)
    return feats.select("trip_id", FT.pack().alias("features"))


def prepare_new_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the preprocessing fitted on train trips, then prepare all delivered records, without their fares, from its URI.

    Returns ``(trip_id, features)`` with the codes first, as :func:`pack_features` has them.
    """
    trips = split_clean_trips(spark, tables_dir).where("split = 'train'")
    uri = TripPreprocessing.fit(trips).save(fresh_dir(spark, "preprocessing"))
    unlabelled = read_trips(spark, tables_dir).drop(FT.LABEL)
    return TripPreprocessing.load(spark, uri).transform(unlabelled).select("trip_id", FT.pack().alias("features"))


def unpack_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed nine-element arrays split back into bigint codes and double numerics."""
    codes, numerics = FT.unpack("features", 3)
    return pack_features(spark, tables_dir).select("trip_id", codes.alias("codes"), numerics.alias("numerics"))


def normalized_trips(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(trip_id, split, label, numerics, normalized)`` of clean trips, standardised with the train rows' statistics.

    The trips are cleaned once. The means and variances are stored with the model.
    """
    numerics = F.array(*(F.col(c).cast("double") for c in FT.NUMERIC)).alias("numerics")
    trips = materialize(split_clean_trips(spark, tables_dir).select("trip_id", "split", F.col(FT.LABEL).cast("double").alias("label"), numerics))
    stats_path = (model_dir or fresh_dir(spark, "normalize_numerics") + "/model") + "/numeric_stats"
    FT.numeric_stats(trips.where(F.col("split") == "train"), len(FT.NUMERIC)).write.mode("overwrite").parquet(stats_path)
    return FT.normalize(trips, spark.read.parquet(stats_path))


def normalize_numerics(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Standardise the six numerics with train means and population variances (+1e-5); stores the stats."""
    return normalized_trips(spark, tables_dir, model_dir).select("trip_id", "split", "normalized")


def upsert_trip_features(table_dir: str, batch: DataFrame, vocab: DataFrame) -> None:
    """Merge one batch of delivered trip records into the feature table by trip_id.

    The batch's clean rows become feature rows with the given (fixed)
    vocabulary and the seeded hash split, which depends only on trip_id, so it
    is the same whatever batch a trip arrives in. New trips are inserted and
    re-delivered ones replaced. The table is partitioned by pickup month, and
    only the months in the batch are rewritten.
    """
    trips = with_time_parts(with_split(clean_trips(batch.drop("medallion"))).withColumn("distance_km", trip_distance_km()))
    dated = trips.withColumn("pickup_month", F.trunc("pickup_datetime", "month"))
    upsert_partitions(FT.feature_rows(dated, vocab, "trip_id", "pickup_month"), table_dir, "trip_id", "pickup_month")
