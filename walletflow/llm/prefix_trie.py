"""The prefix trie of conversations, by truncation peeling.

Conversations that open with the same turns share a path from the root. The trie is built from
the deepest turns upward: at each depth the conversations that end there join the nodes that
survive from below, the last turn is stripped, and what has become equal is grouped. A node's
counts are summed while it is discovered, so every turn is met once.

A path is text of 40 characters a turn: a digest of role and text, then the text's length.
Stripping a turn shortens the path by 40 characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletflow.llm.corpus import materialize
from walletflow.session import new_workspace

TURN = 40
# Parents with more than this share of all nodes as children; there are fewer than 1 / HEAVY_SHARE of them.
HEAVY_SHARE = 0.001
IDS_PER_PIECE = 500

_LEVEL = "path string, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order, each as its 40 characters.

    Turns are ordered by ``turn``, NULL first; ties by role, then by digest. A NULL role or text
    counts as empty, a repeated row as a further turn. Rows without ``conv_id`` take no part, and
    other columns are ignored. Only digests leave the task that reads a text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.concat(F.md5(F.concat(F.md5(role), text)), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    turns = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), one.alias("content"))))
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns["content"].alias("turns"))


def _prefix(depth: int | Column) -> Column:
    return F.col("path").substr(F.lit(1), F.lit(TURN) * depth)


def _length(turn: str) -> str:
    """SQL for the text length that a turn's 40 characters end with."""
    return f"CAST(conv(right({turn}, 8), 16, 10) AS BIGINT)"


def _deepest_shared(sequences: DataFrame) -> int:
    """The greatest depth at which two different sequences are still equal.

    If some are equal at one depth, they are at all smaller ones, so the depth is found by halving.
    """
    low, high = 0, (sequences.agg(F.max("depth")).first()[0] or 0) + 1
    while high - low > 1:
        depth = (low + high) // 2
        shared = sequences.where(F.col("depth") >= depth).groupBy(F.md5(_prefix(depth))).count().where("count > 1")
        low, high = (depth, high) if shared.limit(1).count() else (low, depth)
    return low


def _unshared_nodes(sequences: DataFrame, shared: int) -> DataFrame:
    """The nodes below depth ``shared``: each belongs to one sequence alone, so nothing needs grouping."""
    tails = sequences.where(F.col("depth") > shared).withColumn("lengths", F.expr(
        f"transform(sequence({shared + 1}, depth), i -> {_length(f'left(path, {TURN} * i)')})"))
    return tails.withColumn("d", F.explode(F.sequence(F.lit(shared + 1), "depth"))).select(
        F.md5(_prefix(F.col("d"))).alias("node"), F.md5(_prefix(F.col("d") - 1)).alias("parent"),
        F.col("d").alias("depth"), "conv_id",
        F.when(F.col("d") > shared + 1, F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        (F.col("d") < F.col("depth")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.expr(f"aggregate(slice(lengths, d - {shared}, size(lengths)), 0L, (a, b) -> a + b)"))
        .alias("saved_tokens"))


def _peel(sequences: DataFrame, deepest: int) -> DataFrame:
    """Nodes from depth ``deepest`` up to the root, one written table a depth."""
    spark, folder = sequences.sparkSession, new_workspace(sequences.sparkSession, "trie-levels")
    below = sequences.where(F.col("depth") > deepest).select(
        _prefix(deepest).alias("path"), "conv_id", "n_convs", F.lit(1).alias("n_children"), F.lit(1).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.expr(f"aggregate(sequence({deepest + 1}, depth), 0L,"
                                         f" (a, i) -> a + {_length(f'left(path, {TURN} * i)')})")).alias("saved_tokens"))
    for depth in range(deepest, -1, -1):
        ended = sequences.where(F.col("depth") == depth).select(
            "path", "conv_id", "n_convs", *(F.lit(0).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
        own = F.expr(f"(n_convs - 1) * {_length('path')}") if depth else F.lit(0)
        level = ended.unionByName(below).groupBy("path").agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).select(
            "path", "conv_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_tokens") + own).alias("saved_tokens"))
        level.write.parquet(f"{folder}/depth={depth}")
        below = spark.read.schema(_LEVEL).parquet(f"{folder}/depth={depth}").select(
            _prefix(depth - 1).alias("path"), "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves",
            "saved_tokens")
    return spark.read.schema(f"{_LEVEL}, depth int").parquet(folder).select(
        F.md5("path").alias("node"), F.when(F.col("depth") > 0, F.md5(_prefix(F.col("depth") - 1))).alias("parent"),
        "depth", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Fill in ``parent_conv_id``. The few parents with very many children are sent to their children."""
    root, open_ = nodes.where("parent IS NULL"), nodes.where("parent IS NOT NULL AND parent_conv_id IS NULL")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"),
                                                   "n_children")
    most = int(nodes.count() * HEAVY_SHARE)
    heavy = F.broadcast(parents.where(F.col("n_children") > most).drop("n_children"))
    light = parents.where(F.col("n_children") <= most).drop("n_children")
    found = open_.join(heavy, "parent").unionByName(open_.join(heavy, "parent", "left_anti").join(light, "parent"))
    return (root.unionByName(nodes.where("parent_conv_id IS NOT NULL"))
            .unionByName(found.withColumn("parent_conv_id", F.col("_parent")).drop("_parent")))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie over ``paths`` (``conv_id, turns`` as `turn_lists` gives them).

    Returns per node ``node`` (its key), ``parent``, ``depth``, ``conv_id`` (the smallest
    conversation that passes through), ``parent_conv_id``, ``n_convs``, ``n_children``, and summed
    over its subtree ``n_leaves`` and ``saved_tokens``: how many characters need not be stored or
    computed again because conversations share the turn. The root has depth 0 and no turn; a
    conversation without turns ends there. Without conversations there are no nodes.

    Depths at which no two different conversations are equal are written in one step, so the
    number of jobs follows the deepest shared turn, not the longest conversation.
    """
    path = F.array_join("turns", "")
    sequences = materialize(paths.groupBy(path.alias("path")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
        .withColumn("depth", (F.length("path") / TURN).cast("int")), "turn-sequences")
    shared = _deepest_shared(sequences)
    return _with_parents(materialize(_peel(sequences, shared).unionByName(_unshared_nodes(sequences, shared)), "trie"))


def ends(paths: DataFrame) -> DataFrame:
    """``node, conv_id``: the node at which each conversation ends."""
    return paths.select(F.md5(F.array_join("turns", "")).alias("node"), "conv_id")


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids of each node joined by commas, some hundred a piece."""
    for frame in frames:
        part = frame.groupby("node", sort=False).cumcount() // IDS_PER_PIECE
        pieces = frame.groupby(["node", part], sort=False)["conv_id"]
        yield pd.DataFrame({"first": pieces.min(), "ids": pieces.agg(lambda ids: ",".join(map(str, ids)))}) \
            .reset_index(level=0)[["node", "first", "ids"]]


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, state = None, None
    for frame in frames:
        done = []
        for key, ids in zip(frame["node"], frame["ids"]):
            if key == node:
                state.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = key, sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(ended: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids that end at a node, ascending and joined by commas.

    Ids are sorted and joined over the whole cluster. A digest can only be computed in order, so
    the joined pieces of one node then stream through one task, which holds one piece at a time.
    """
    pieces = (ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(_runs, "node string, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInPandas(_digests, "node string, ends_sha256 string"))
