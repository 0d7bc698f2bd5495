"""A Merkle manifest of a dataset: one digest proves every row, and a short proof checks a single one.

Every row is a leaf. The leaves of a group (such as a language) stand in a fixed
order; runs of neighbouring nodes become one parent until one node, the group's
subroot, is left. The subroots form a last tree of the same kind, whose top is the
root of the dataset.

Levels are built by self-joins. Each node computes the places of its siblings (the
other one's by XOR where runs have two nodes, by offsets of its slot otherwise) and
an equijoin fetches their digests. Rows in slot zero then emit the parents. Going
back down, each node's siblings are put before those of its parent, so a leaf ends
up with its whole proof after one join per level.

A node's place in its group comes from a distributed order, so a group may hold any
part of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.prefix_sums import with_total_before
from farelab.session import write_table
from farelab.sources.tables import read_table


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parent(digests: Column) -> Column:
    """Digest over the hex text of concatenated binary digests."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _joined(run: Column) -> Column:
    return F.aggregate(run, F.lit(b""), lambda so_far, node: F.concat(so_far, node["digest"]))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes with the joined digests of their siblings ``before`` and ``after`` them."""
    at, slot = F.col("at"), F.pmod("at", F.lit(fanout))
    if fanout == 2:
        run = F.array(at, at.bitwiseXOR(F.lit(1)))
    else:
        run = F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda shift: at - slot + F.pmod(slot + shift, F.lit(fanout)))
    asked = nodes.select("tree", "size", "at", F.explode(run).alias("sibling"))
    found = asked.join(nodes.select("tree", F.col("at").alias("sibling"), "digest"), ["tree", "sibling"])
    runs = found.groupBy("tree", "size", "at").agg(F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run"))
    return runs.select(
        "tree",
        "size",
        "at",
        _joined(F.filter("run", lambda node: node["sibling"] == at)).alias("digest"),
        _joined(F.filter("run", lambda node: node["sibling"] < at)).alias("before"),
        _joined(F.filter("run", lambda node: node["sibling"] > at)).alias("after"),
    )


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of nodes with siblings, from the leaves up, and the top ``(tree, digest)`` of every tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, tops = [], [nodes.where("size = 1").select("tree", "digest")]
    while largest > 1:
        levels.append(write_table(_with_siblings(nodes.where("size > 1"), fanout), "tree-level"))
        nodes = levels[-1].where(F.pmod("at", F.lit(fanout)) == 0).select(
            "tree",
            F.ceil(F.col("size") / fanout).alias("size"),
            (F.col("at") / fanout).cast("bigint").alias("at"),
            _parent(F.concat("digest", "after")).alias("digest"),
        )
        tops.append(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // fanout)
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return levels, top


def _build(leaves: DataFrame, order: list[str], fanout: int) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """The leaves with their place in their ``tree``, the levels above them, and the top of every tree."""
    sizes = write_table(leaves.groupBy("tree").agg(F.count("*").alias("size")), "tree-sizes")
    placed = with_total_before(leaves, [*order, "digest"], F.lit(1), "at", within=["tree"])
    placed = write_table(placed.join(sizes, "tree"), "leaves")
    return placed, *_climb(placed.select("tree", "size", "at", "digest"), fanout)


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``(tree, size, at, path)`` of every leaf: its siblings level by level, then the path of its tree's top.

    A level is known by its ``size``, which shrinks on the way up. Trees of one leaf are all top.
    """
    tops = tops.select("tree", F.lit(1).cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("at"), "path")
    paths = tops
    for level in reversed(levels):
        parents = paths.select("tree", F.col("size").alias("up_size"), F.col("at").alias("up"), F.col("path").alias("rest"))
        nodes = level.withColumns({"up_size": F.ceil(F.col("size") / fanout), "up": (F.col("at") / fanout).cast("bigint")})
        own = F.array(F.struct("before", "after"))
        joined = nodes.join(parents, ["tree", "up_size", "up"])
        paths = joined.select("tree", "size", "at", F.concat(own, "rest").alias("path")).union(tops)
    return paths


def merkle_manifest(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf", fanout: int = 8) -> DataFrame:
    """Add ``subroot``, ``root`` (hex) and ``path`` to every row of ``leaves``.

    ``leaf`` is a column with hex digests. The leaves of a ``group`` value (null
    is a group of its own and comes first) ascend by the ``order`` columns; ties
    are broken by the digest, so equal rows may stand in either order without a
    change to the root. Runs of ``fanout`` nodes become one parent, the last run
    also if it is shorter. ``path`` lists ``(before, after)`` per level up to the
    root: the digests of the node's siblings, joined. An empty table gives an
    empty result. Further columns are kept, but for the names ``tree``, ``at``,
    ``size``, ``digest``, ``subroot``, ``root`` and ``path``.
    """
    # A mark before present values keeps their order and puts null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed, levels, subroots = _build(leaves.withColumns({"tree": tree, "digest": F.unhex(leaf)}), order, fanout)
    members = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    joint, joint_levels, root = _build(members, ["member"], fanout)
    end = F.array().cast("array<struct<before:binary,after:binary>>").alias("path")
    subroot_paths = write_table(
        joint.join(_descend(joint_levels, root.select("tree", end), fanout), ["tree", "size", "at"])
        .join(root.select("tree", F.col("digest").alias("root")), "tree")
        .select(F.col("member").alias("tree"), "path", F.lower(F.hex("digest")).alias("subroot"), F.lower(F.hex("root")).alias("root")),
        "subroots",
    )
    paths = _descend(levels, subroot_paths.select("tree", "path"), fanout)
    result = placed.join(paths, ["tree", "size", "at"]).join(subroot_paths.drop("path"), "tree")
    return result.drop("tree", "size", "at", "digest")


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root (hex) that a leaf digest and the siblings on its path lead to."""
    return F.lower(F.hex(F.aggregate(path, F.unhex(leaf), lambda node, step: _parent(F.concat(step["before"], node, step["after"])))))


def proof_digest(path: Column | str) -> Column:
    """SHA-256 over the hex digests of all siblings on a path, level by level."""
    siblings = F.aggregate(path, F.lit(b""), lambda so_far, step: F.concat(so_far, step["before"], step["after"]))
    return F.sha2(F.lower(F.hex(siblings)), 256)


def verify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, and whether each one still proves after a third of them were put in lower case."""
    docs = read_table(spark, tables_dir, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    others = ["doc_id", "source", "lang", "n_chars"]
    leaf = row_digest(*others, "text")
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, row_digest(*others, lowered)).otherwise(leaf).alias("seen"))
    proved = merkle_manifest(leaves, group="lang", order=["doc_id"]).withColumn("folded_root", fold("seen", "path"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
