"""Prefix tree of conversations: which openings they share, and how many tokens a cache of these would save.

A node is a sequence of first turns, and its members are the conversations that
begin with it. Subtree totals are worked out by time-forward processing: nodes
are sorted from the deepest level up, and each sends its total to its parent
through a priority queue, which spills to disk when it grows. That runs within
shards, each one a whole subtree of few conversations, and then once more for
the nodes above the shards, which get the totals of the shards' roots.

Texts are hashed where they are read; from then on only hashes move.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tribo.llm.texts import map_rows
from tribo.session import lookup, stable

# A subtree of at most so many conversations is one shard. Each level has at most (conversations / SHARD) nodes above.
SHARD = 1000
# Messages that a task holds in memory.
QUEUE = 200_000
# Characters of a list of ids that are one row.
PIECE = 16_000

TOTALS = ("n_children", "n_leaves", "saved_tokens")
NODE = {"node": "binary", "parent": "binary", "shard": "binary", "conv_id": "long", "depth": "long", "n_convs": "long"}


class SpillingQueue:
    """Priority queue, smallest first. Beyond ``limit`` items it moves them to disk as a sorted run.

    Runs are unnamed scratch files of the task that made them: nothing else
    reads them, and a task that is repeated makes its own.
    """

    def __init__(self, limit: int = QUEUE):
        self.limit, self.items, self.heads, self.runs = limit, [], [], 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            run = tempfile.TemporaryFile()
            for kept in sorted(self.items):
                pickle.dump(kept, run)
            run.seek(0)
            self.items, self.runs = [], self.runs + 1
            self._refill(run, self.runs)

    def _refill(self, run, number: int) -> None:
        """Line up the next item of a run; an empty run is closed, which deletes it."""
        try:
            heapq.heappush(self.heads, (pickle.load(run), number, run))
        except EOFError:
            run.close()

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and yield all items that begin with ``key``, as long as they come first."""
        while self.items or self.heads:
            spilled = bool(self.heads) and (not self.items or self.heads[0][0] < self.items[0])
            first = self.heads[0][0] if spilled else self.items[0]
            if first[: len(key)] != key:
                return
            if spilled:
                _, number, run = heapq.heappop(self.heads)
                self._refill(run, number)
            else:
                heapq.heappop(self.items)
            yield first


def pass_totals(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Add up subtrees, for nodes that come from the deepest level up and by key within a level.

    Each row has the columns of ``NODE``, the bytes of the last turn, whether it
    is a leaf, and the totals that it got from elsewhere.
    """
    queue = SpillingQueue()
    for node, parent, shard, conv, depth, members, size, leaf, *totals in rows:
        for _, _, *more in queue.take((-depth, node)):
            totals = [a + b for a, b in zip(totals, more)]
        children, leaves, saved = totals
        leaves, saved = leaves + leaf, saved + (members - 1) * size
        if node != shard:
            queue.push((1 - depth, parent, 1, leaves, saved))
        yield node, parent, shard, conv, depth, members, children, leaves, saved


def summed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their subtree totals; a shard's nodes must be in one partition."""
    rows = nodes.select(*NODE, "size", F.col("leaf").cast("long"), *TOTALS)
    return map_rows(rows.sortWithinPartitions(F.desc("depth"), "node"), NODE | dict.fromkeys(TOTALS, "long"), pass_totals)


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes on the path of each conversation, from the root: conv_id, ``depth``, ``node``, ``parent``,
    ``size`` in bytes of its last turn, and whether the conversation ends there.

    A node's key follows from a sum of hashes, one for each turn with its place.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", said.alias("said"), F.octet_length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(F.xxhash64(F.lit(seed), "depth", "said").cast("decimal(20,0)")).over(so_far) for seed in (0, 1)]
    keyed = turns.withColumn("depth", F.row_number().over(order).cast("long")).withColumn("node", F.unhex(F.md5(F.concat_ws(":", "depth", *sums))))
    nodes = keyed.select(
        "conv_id", "depth", "node", F.coalesce(F.lag("node").over(order), F.expr("X''")).alias("parent"), "size",
        F.lead("node").over(order).isNull().alias("ends"),
    )
    ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    silent = ids.join(turns, "conv_id", "left_anti").select("conv_id", F.lit(True).alias("ends"))
    roots = nodes.where("depth = 1").select("conv_id", F.lit(False).alias("ends")).unionByName(silent)
    return nodes.unionByName(roots.selectExpr("conv_id", "0L AS depth", "X'' AS node", "CAST(NULL AS BINARY) AS parent", "0L AS size", "ends"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    The ids of a node may fill many partitions. They are joined where they are
    sorted, so that the task that must digest them in order gets few rows.
    """

    def join(rows):
        for node, group in groupby(rows, key=lambda row: row[0]):
            first, text = None, ""
            for _, conv in group:
                first, text = (conv if first is None else first), f"{text},{conv}" if text else str(conv)
                if len(text) > PIECE:
                    yield node, first, text
                    first, text = None, ""
            if text:
                yield node, first, text

    def digest(rows):
        for node, group in groupby(rows, key=lambda row: row[0]):
            state = sha256()
            for i, (_, _, text) in enumerate(group):
                state.update(f",{text}".encode() if i else text.encode())
            yield node, state.hexdigest()

    ranged = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = map_rows(ranged, {"node": "binary", "first": "long", "ids": "string"}, join)
    return map_rows(pieces.repartition("node").sortWithinPartitions("node", "first"), {"node": "binary", "ends_sha256": "string"}, digest)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_convs: int = SHARD) -> DataFrame:
    """One row per node of the prefix tree.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name more
    conv_ids, which have no turn. Turns are ordered by turn, null first, and
    equal ones by content; null role or text counts as empty. Rows without a
    conv_id are ignored, and other columns too. No conversation gives no rows.

    The smallest member, ``conv_id``, and the ``depth`` name a node;
    ``parent_conv_id`` is the parent's (null for the root). ``n_convs`` counts
    members, ``n_children`` the nodes directly below, ``n_leaves`` the childless
    ones in the subtree. ``saved_tokens`` are the bytes that need not be read
    again if each turn of the subtree is read once. ``ends_sha256`` digests the
    ids of the conversations that end here.
    """
    path = stable(paths(turns, turns if conversations is None else conversations))
    counts = path.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")
    )
    nodes = stable(counts.withColumn("leaf", F.col("n_ends") == F.col("n_convs")))

    crown = nodes.where((F.col("n_convs") > shard_convs) | (F.col("depth") == 0))
    # The path of its smallest member leads to a node, so the first node below the crown there is the root of its shard.
    below = path.join(lookup(crown.select("node")), "node", "left_anti")
    tops = below.groupBy("conv_id").agg(F.min(F.struct("depth", "node"))["node"].alias("shard"))
    none = [F.lit(0).cast("long").alias(name) for name in TOTALS]
    placed = nodes.where((F.col("n_convs") <= shard_convs) & (F.col("depth") > 0)).join(tops, "conv_id").select("*", *none)
    lower = stable(summed(placed.repartition("shard")))

    inbox = lower.where("node = shard").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), *[F.sum(name).alias(name) for name in TOTALS[1:]]
    )
    upper = crown.join(inbox, "node", "left").fillna(0, list(TOTALS)).withColumn("shard", F.expr("X''"))
    every = lower.unionByName(summed(upper.repartition(1)))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = every.join(parents, "parent", "left").join(end_digests(path.where("ends")), "node", "left")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS[:2], "saved_tokens", digest)
