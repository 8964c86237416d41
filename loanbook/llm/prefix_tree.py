"""The tree of openings that conversations share, with what a cache of them would save.

A node is a sequence of first turns. Equal conversations are first collapsed
into one weighted sequence, so the tree is built from different sequences only,
however often each occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.stored import stored

# A node's name: how many turns it has, and two hashes of all of them with their places.
NODE = ["depth", "left", "right"]
PARENT = [f"parent_{c}" for c in NODE]
ROOT = {c: "0L" for c in NODE}


def openings(turns: DataFrame) -> DataFrame:
    """Every opening of every conversation: ``conv_id``, its node, the node before, and ``size``, the characters of its last turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.length(text).cast("long").alias("size"),
        *[F.xxhash64(F.lit(seed), role, text).alias(side) for seed, side in enumerate(NODE[1:])])
    order = Window.partitionBy("conv_id").orderBy("turn", *NODE[1:])
    placed = said.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = placed.select("conv_id", "size", "depth", *[F.bit_xor(F.xxhash64("depth", side)).over(so_far).alias(side) for side in NODE[1:]])
    before = Window.partitionBy("conv_id").orderBy("depth")
    return named.select("*", *[F.lag(c, 1, 0).over(before).alias(parent) for c, parent in zip(NODE, PARENT)])


def collapsed(paths: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each conversation ends, and each different sequence with the ``weight`` and the least ``conv_id`` of its conversations."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    known = conversations.select("conv_id").where("conv_id is not null").distinct()
    ends = known.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{c}", F.expr(ROOT[c])).alias(c) for c in NODE])
    ends = stored(ends, "conversation-ends")
    return ends, ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))


def weighted_openings(paths: DataFrame, sequences: DataFrame) -> DataFrame:
    """The openings of one conversation for each sequence, the empty one included, with its ``weight`` and whether it is a ``leaf``."""
    weights = sequences.select("conv_id", "weight", F.col("depth").alias("turns"))
    root = weights.select("conv_id", F.lit(0).cast("long").alias("size"), *[F.expr(value).alias(c) for c, value in ROOT.items()],
                          *[F.lit(None).cast("long").alias(c) for c in PARENT], "weight", "turns")
    rows = stored(paths.join(weights, "conv_id").select(*root.columns).union(root), "openings")
    continued = rows.where("depth < turns").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    return rows.join(leaves, "conv_id", "left").fillna(0, ["leaf"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of openings, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow
    each other by number, null first, those with equal numbers in a fixed order
    of what they say. Null roles and texts are empty; turns without a
    conversation are left out. ``conversations`` names conversations that may
    have no turn. Without any conversation there is no node.

    A node has its name (``depth``, ``left``, ``right``), the ``conv_id`` of its
    first member and that of its parent's, ``n_convs`` members, ``n_children``,
    ``n_leaves`` below it or itself, and ``saved_tokens``: the characters that
    needn't be read again in its subtree if each node is read once.
    """
    paths = stored(openings(turns), "paths")
    ends, sequences = collapsed(paths, conversations if conversations is not None else turns)
    rows = stored(weighted_openings(paths, sequences), "weighted-openings")
    nodes = stored(rows.groupBy(*NODE).agg(
        F.sum("weight").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("leaf").alias("n_leaves"),
        F.first("size").alias("size"), *[F.first(c).alias(c) for c in PARENT]), "nodes")
    # Each node's saving is counted in its first member's sequence, and from there towards the root.
    own = nodes.select(*NODE, "conv_id", ((F.col("n_convs") - 1) * F.col("size")).alias("own"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = (rows.join(own, [*NODE, "conv_id"], "left").withColumn("saved", F.sum(F.coalesce("own", F.lit(0))).over(below))
             .groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens")))
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(c) for c, p in zip(NODE, PARENT)]).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(p) for c, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(saved, NODE).join(children, NODE, "left").join(parents, PARENT, "left")
    return tree.select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                       "n_leaves", "saved_tokens"), ends
