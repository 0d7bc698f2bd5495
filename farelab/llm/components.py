"""Connected components of a link table by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.session import materialize


def _minimum_neighbour(pairs: DataFrame) -> DataFrame:
    """``(u, v, m)``: every pair with the smallest id among ``u`` and its neighbours.

    The minimum is an aggregate with a partial stage and comes back by a join,
    which the planner splits where one ``u`` has very many neighbours.
    """
    low = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return pairs.join(low, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _minimum_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    joined = _minimum_neighbour(down)
    hubs = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hubs.union(joined.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every id in a link, the component named by its smallest id.

    ``links`` has two bigint columns; self-links, repeated links and links with
    a null end are ignored. Each round replaces links by links to smaller ids
    until every id points straight at its component's smallest one, which takes
    a logarithmic number of rounds. Rounds are checkpointed, so a lost executor
    costs one round at most. Ids without a link are not returned; an empty
    table gives an empty result.
    """
    edges = materialize(
        links.select(F.col(left).cast("bigint").alias("u"), F.col(right).cast("bigint").alias("v"))
        .where("u != v")
        .distinct()
    )
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
