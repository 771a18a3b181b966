"""The prefix tree of a set of conversations, and what sharing its nodes saves.

Conversations that begin alike share the work on their common turns if a trainer or a cache
handles them as a tree. Identical conversations are first collapsed into one weighted sequence.
Sequences that are proper prefixes of others are dropped by an anti-join, which leaves the leaves.
The prefixes of the weighted sequences are then the tree's nodes.

Prefixes are told apart by a 128-bit hash of their turns, so texts are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import staged
from shoplens.llm.turns import TURN_ORDER, joined_sha256, order_columns

NODE = ["depth", "key_a", "key_b"]
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
_BLOCK_BITS = 16


def _running(rows: DataFrame, block: Column, order: list[str], measures: dict) -> DataFrame:
    """Replace each column of ``measures`` by its running total within the conversation.

    ``measures`` gives each column's aggregate function and the function that joins two totals.
    Conversations are cut into blocks of turns, and only totals cross from one block to the next,
    so a conversation with a large part of all turns is spread over tasks.
    """
    rows = rows.withColumn("block", block)
    inside = (Window.partitionBy("conv_id", "block").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    earlier = (Window.partitionBy("conv_id").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    totals = rows.groupBy("conv_id", "block").agg(
        *[total(name).alias(name) for name, (total, _) in measures.items()])
    before = totals.select("conv_id", "block", *[
        total(name).over(earlier).alias(f"{name}_before") for name, (total, _) in measures.items()])
    before = before.where(f"{next(iter(measures))}_before IS NOT NULL")
    return (rows.withColumns({name: total(name).over(inside)
                              for name, (total, _) in measures.items()})
            .join(before, ["conv_id", "block"], "left")
            .withColumns({name: join(F.col(name), F.coalesce(f"{name}_before", F.lit(0)))
                          for name, (_, join) in measures.items()})
            .drop("block", *[f"{name}_before" for name in measures]))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: its depth, the hash of all turns up to it, and the code points before it."""
    texts = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    narrow = texts.select("conv_id", *order_columns(), F.char_length("text").alias("size"),
                          F.hash("role", "text").alias("other_hash"), F.lit(1).alias("depth"))
    add, xor = (F.sum, Column.__add__), (F.bit_xor, Column.bitwiseXOR)
    block = F.coalesce(F.shiftright("turn", _BLOCK_BITS), F.lit(-2 ** 62))
    placed = _running(narrow, block, TURN_ORDER, {"depth": add})
    own = {"own_a": F.xxhash64("depth", "role", "text_hash", "other_hash"),
           "own_b": F.xxhash64("other_hash", "text_hash", "role", "size", "depth")}
    placed = staged(placed.select("conv_id", F.col("depth").cast("int"), "size",
                                  *[value.alias(name) for name, value in own.items()]), "turns")
    summed = placed.select("*", F.col("own_a").alias("key_a"), F.col("own_b").alias("key_b"),
                           F.col("size").cast("bigint").alias("after"))
    return _running(summed, F.shiftright("depth", _BLOCK_BITS), ["depth"],
                    {"key_a": xor, "key_b": xor, "after": add})


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node: SHA-256 of the ids of conversations that end there, ascending, comma-joined.

    Ids are first joined in blocks of up to 65,536, so one task only sees a few long texts of
    even the most frequent conversation.
    """
    node = F.concat_ws(":", *NODE).alias("node")
    parts = (ends.groupBy(node, F.shiftright("conv_id", 16).alias("block"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
                  .alias("ids")))
    return joined_sha256(parts.repartition("node").sortWithinPartitions("node", "block"),
                         "node", "ids", ",")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has conv_id, turn, role and text. Null roles and texts count as empty; rows without
    conv_id are left out; repeated rows are turns of their own; other columns are ignored.
    ``conversations`` may name conversations (conv_id) that have no turns. Without any
    conversation there is no row.

    Returns conv_id (the smallest of those that begin so), depth (turns), parent_conv_id (conv_id
    of the node one turn shorter), n_convs, n_children, n_leaves (sequences below, itself
    included, that no other continues), saved_tokens (code points that need no second reading if
    every node of the subtree is read once) and ends_sha256 (of the ids that end at this node).
    """
    paths = staged(_prefixes(turns), "prefixes")
    last = paths.groupBy("conv_id").agg(
        F.max(F.struct("depth", "key_a", "key_b", "after")).alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint")).dropna().distinct()
        last = ids.join(last, "conv_id", "left").fillna(0)
    last = staged(last, "ends")

    # Identical conversations become one sequence, for which the smallest id stands.
    sequences = staged(last.groupBy(*NODE).agg(
        F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"),
        F.max("after").alias("total")), "sequences")
    weighted = sequences.select("conv_id", "weight", "total", F.col("depth").alias("length"))
    nothing = [F.lit(0).cast("bigint").alias(name) for name in ("own_a", "own_b", "key_a", "key_b")]
    steps = paths.select("conv_id", "depth", "own_a", "own_b", "key_a", "key_b",
                         (F.col("after") - F.col("size")).alias("before")).join(weighted, "conv_id")
    roots = weighted.select("*", F.lit(0).alias("depth"), *nothing,
                            F.lit(0).cast("bigint").alias("before"))
    steps = staged(steps.unionByName(roots), "steps")

    inner = steps.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Each node belongs to the smallest conversation that passes it. From where a conversation
    # first owns a node, it owns the rest of its path, so one number tells what it owns.
    owned = (steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("before").alias("before"))
             .groupBy("conv_id").agg(F.min("before").alias("owned_from")))
    left = F.col("total") - F.col("before")
    owned_left = F.col("total") - F.greatest("before", F.coalesce("owned_from", "total"))
    nodes = (steps.join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
             .groupBy(*NODE).agg(
                 F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
                 F.count("leaf").alias("n_leaves"),
                 F.sum(F.col("weight") * left - owned_left).alias("saved_tokens"),
                 F.max(F.col("key_a").bitwiseXOR(F.col("own_a"))).alias("parent_a"),
                 F.max(F.col("key_b").bitwiseXOR(F.col("own_b"))).alias("parent_b")))
    nodes = staged(nodes, "nodes")

    above = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"),
             F.col("parent_b").alias("key_b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                           F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, NODE, "left").join(parents, ["depth", "parent_a", "parent_b"], "left")
            .withColumn("node", F.concat_ws(":", *NODE)).join(_end_digests(last), "node", "left")
            .select("conv_id", F.col("depth").cast("bigint"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
