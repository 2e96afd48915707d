"""The prefix trie of a conversation table: which opening turns are shared, and by how many.

The trie is built by halving.  Conversations are cut at half of the greatest
depth; the part before the cut belongs to the upper trie, and what follows the
same part belongs to one lower trie below it.  A cut prefix is named after the
smallest conversation that has it, so equal prefixes get equal names.  Upper
and lower tries are then halved again, all of them in the same pass, until
single turns are left.  Totals go the other way: as tries are joined again,
what lower tries hold in sum is added to every node above their cut.

That takes a number of passes that grows with the logarithm of the depth.
Every table has one row for each turn or fewer, keyed by conversation and place, so neither a long
conversation nor a much shared prefix is ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.operators.joins import look_up
from ratingsmith.session import checkpointed

# Turns are numbered, and paths joined, in runs of this many places.
RUN = 4096


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 1, ``key`` and ``chars`` of every turn, in order of ``turn``, null first.

    ``key`` stands for role and text, and ``chars`` is the text's length, so texts are moved once only.
    Equal turns are ordered by role and text; a null role or text counts as
    empty.  A long conversation is numbered in runs of its turn numbers, by many tasks.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        F.floor(F.col("turn") / RUN).alias("run"))
    earlier = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("run")).rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("conv_id", "run").count().select(
        F.col("conv_id").alias("_conv"), F.col("run").alias("_run"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv_id", "run").orderBy(F.asc_nulls_first("turn"), "role", "text")
    key = F.sha2(F.concat_ws("\x00", F.char_length("role"), "role", "text"), 256)
    numbered = rows.withColumn("place", F.row_number().over(within)).select(
        "conv_id", "run", "place", key.alias("key"), F.char_length("text").alias("chars"))
    return numbered.join(runs, (F.col("conv_id") == F.col("_conv")) & F.col("run").eqNullSafe(F.col("_run"))).select(
        "conv_id", (F.col("before") + F.col("place")).alias("position"), "key", "chars")


def _prints(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``block`` (the place, from 0), 128 bits that stand for turn and place, and the text's length."""
    return turns.select("conv_id", (F.col("position") - 1).alias("block"), F.xxhash64("position", "key").alias("x"),
                        F.xxhash64("key", "position").alias("y"), F.lit(1).cast("long").alias("turns"), "chars")


def _named(parts: DataFrame) -> DataFrame:
    """Each part with the ``name`` that equal parts at the same place below the same root share."""
    parts = checkpointed(parts)
    same = ["block", "root", "x", "y"]
    return look_up(parts, checkpointed(parts.groupBy(*same).agg(F.min("conv_id").alias("name"))), same)


def _paths(prints: DataFrame, conversations: DataFrame, height: int, root: int) -> DataFrame:
    """For every turn its node and the node above: ``conv_id``, ``depth``, ``node``, ``parent``, ``chars``."""
    levels, size = {1: prints}, 1
    while size < height // 2:
        wider = levels[size].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block")).agg(
            F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("turns").alias("turns"))
        size *= 2
        levels[size] = checkpointed(wider)
    # ``block`` numbers the tries of the current size from the top; ``root`` is the node that a trie hangs from.
    tries = conversations.select("conv_id", F.lit(0).cast("long").alias("block"), F.lit(root).cast("long").alias("root"))
    while height > 1:
        height //= 2
        uppers = tries.withColumn("block", F.col("block") * 2)
        full = levels[height].where(F.col("turns") == height).select("conv_id", "block", "x", "y")
        lowers = _named(uppers.join(full, ["conv_id", "block"])).select(
            "conv_id", (F.col("block") + 1).alias("block"), F.col("name").alias("root"))
        tries = checkpointed(uppers.unionByName(lowers))
    placed = tries.join(prints.select("conv_id", "block", "x", "y", "chars"), ["conv_id", "block"])
    return checkpointed(_named(placed).select("conv_id", (F.col("block") + 1).alias("depth"), F.col("name").alias("node"),
                                              F.col("root").alias("parent"), "chars"))


def _graft(totals: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_tokens`` over subtrees, joining tries of twice the size in each pass."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    run = F.floor((F.col("depth") - 1) / RUN)
    size = 1
    while size < height:
        # The topmost nodes of the lower tries, summed at the cut node that they hang from.
        below = totals.where(F.pmod(F.col("depth") - 1, F.lit(2 * size)) == size).groupBy(
            (F.col("depth") - 1).alias("cut"), F.col("parent").alias("conv_id")).agg(*sums)
        spread = below.select("conv_id", "cut", "n_leaves", "saved_tokens", F.explode(F.sequence(
            F.floor((F.col("cut") - size) / RUN), F.floor((F.col("cut") - 1) / RUN))).alias("run"))
        # A cut node bears the name of a conversation that runs through it, whose path holds all nodes above.
        above = paths.select("conv_id", "depth", "node", "parent", run.alias("run")).join(spread, ["conv_id", "run"]).where(
            (F.col("depth") <= F.col("cut")) & (F.col("depth") > F.col("cut") - size))
        totals = checkpointed(totals.unionByName(above.select("depth", "node", "parent", "n_leaves", "saved_tokens"))
                              .groupBy("depth", "node", "parent").agg(*sums))
        size *= 2
    return totals


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of the sorted rows of one node, at most a batch each, with their ids comma-joined."""
    for batch in batches:
        depth, node, ids = (batch.column(c).to_numpy() for c in ("depth", "node", "conv_id"))
        starts = np.flatnonzero((np.diff(depth, prepend=-1) != 0) | np.concatenate([[True], np.diff(node) != 0])[:len(node)])
        joined = [",".join(map(str, run.tolist())) for run in np.split(ids, starts[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays([pa.array(depth[starts]), pa.array(node[starts]), pa.array(ids[starts]), pa.array(joined, pa.string())],
                                         ["depth", "node", "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its runs, which come one after another."""
    current, digest = None, None
    for batch in batches:
        done = []
        for depth, node, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "node", "ids"))):
            if (depth, node) == current:
                digest.update(b"," + ids.encode())
            else:
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = (depth, node), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if current is not None:
        yield _digest_rows([(*current, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    depth, node, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(node, pa.int64()), pa.array(digest, pa.string())],
                                      ["depth", "node", "ends_sha256"])


def _ends(conversations: DataFrame, paths: DataFrame, root: int) -> DataFrame:
    """``depth``, ``node`` and a digest of the ids of the conversations that end there."""
    last = paths.groupBy(F.col("conv_id").alias("_conv")).agg(F.max("depth").alias("depth"), F.max_by("node", "depth").alias("node"))
    ends = checkpointed(conversations.join(last, F.col("conv_id") == F.col("_conv"), "left").select(
        "conv_id", F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("node", F.lit(root)).alias("node")))
    # Ids are joined where they lie in order, so a node in which most conversations end sends a few long rows.
    ordered = ends.repartitionByRange("depth", "node", "conv_id").sortWithinPartitions("depth", "node", "conv_id")
    runs = ordered.mapInArrow(_join_ids, "depth long, node long, first long, ids string")
    return runs.repartition("depth", "node").sortWithinPartitions("depth", "node", "first").mapInArrow(
        _digest, "depth long, node long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening sequence of turns, the empty one (``depth`` 0) included.

    ``turns`` has ``conv_id``, ``position`` (1, 2, ... without gaps), ``key``
    and ``chars``, as ``number_turns`` gives them.  ``conversations`` lists
    every ``conv_id`` once or more, also those without turns.

    A node is named after the smallest conversation that begins with its
    turns.  Columns: ``conv_id`` (that name), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` of its subtree,
    ``saved_tokens`` (characters that storing each shared turn of the subtree
    once would save) and ``ends_sha256``, a digest of the ascending ids of the
    conversations that end here.  Without conversations there is no row.
    """
    conversations = checkpointed(conversations.select(F.col("conv_id").cast("long")).distinct())
    prints = checkpointed(_prints(turns))
    deepest = (prints.agg(F.max("block")).first()[0] or 0) + 1
    height = 1 << (deepest - 1).bit_length()
    total = conversations.agg(F.min("conv_id").alias("root"), F.count("*").alias("n")).first()
    root = total["root"] or 0
    paths = _paths(prints, conversations, height, root)

    nodes = checkpointed(paths.groupBy("depth", "node").agg(F.max("parent").alias("parent"), F.count("*").alias("n_convs"), F.max("chars").alias("chars")))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    shape = checkpointed(nodes.join(children, ["depth", "node"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = shape.select("depth", "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = _graft(own, paths, height)

    top = totals.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    first = top.where(F.lit(total["n"] > 0)).select(
        F.lit(0).cast("long").alias("depth"), F.lit(root).cast("long").alias("node"), F.lit(None).cast("long").alias("parent"),
        F.lit(total["n"]).cast("long").alias("n_convs"), "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    below = shape.select("depth", "node", "parent", "n_convs", "n_children").join(totals.drop("parent"), ["depth", "node"])
    return below.unionByName(first).join(_ends(conversations, paths, root), ["depth", "node"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
