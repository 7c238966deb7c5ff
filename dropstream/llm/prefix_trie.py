"""A trie of conversation prefixes, with totals over every subtree.

A node is a distinct sequence of first turns. Its name is a digest made from sums
of turn digests, so a long conversation can be named in pieces. What a node adds
to its ancestors is written once, at the smallest conversation that runs through it.

Shards are runs of neighbouring turns. Each lists the distinct digests it meets
and gives them slots by a minimal perfect hash; the digest kept in a slot verifies
a look-up. Totals are scattered into flat arrays and added up through an array of
parent slots, deepest nodes first. Shards may meet the same node: their totals are summed.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropstream.llm.common import written
from dropstream.llm.running import with_running_sums

_LANES = ("lane_0", "lane_1", "lane_2", "lane_3")


class PerfectHash:
    """Slots 0 to n - 1 for n distinct digests of 32 bytes.

    Digests that meet no other in a bit table of their level keep that place; the
    rest go on to the next level. The slot is the rank of the place among all taken ones.
    """

    def __init__(self, keys: np.ndarray):
        self.taken, left, level = [], keys, 0
        while len(left):
            places = self._places(left, level, 2 * len(left) + 1)
            alone = np.bincount(places, minlength=2 * len(left) + 1) == 1
            self.taken.append(alone)
            left, level = left[~alone[places]], level + 1
        self.ranks = [np.cumsum(t) - 1 for t in self.taken]
        self.before = np.cumsum([0, *(int(t.sum()) for t in self.taken)])
        self.keys = np.zeros_like(keys)
        self.keys[self._find(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] + np.uint64(2 * level + 1) * keys[:, 1] ^ keys[:, 2] >> np.uint64(level % 32)
        return (mixed % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (taken, ranks) in enumerate(zip(self.taken, self.ranks)):
            places = self._places(keys[open_], level, len(taken))
            hit = taken[places]
            slots[open_[hit]] = self.before[level] + ranks[places[hit]]
            open_ = open_[~hit]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that was not among the keys."""
        slots = self._find(keys)
        known = slots >= 0
        known[known] = (self.keys[slots[known]] == keys[known]).all(1)
        return np.where(known, slots, -1)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def subtree_totals(shard: pa.Table) -> pa.Table:
    """``(node, saved, leaves)`` of one shard of rows ``(node, parent, depth, saved, leaves)``."""
    met = shard["node"].combine_chunks().dictionary_encode()
    first = np.unique(met.indices.to_numpy(), return_index=True)[1]
    table = PerfectHash(_digests(met.dictionary))
    slot = table.slots(_digests(shard["node"]))
    nodes = shard.take(pa.array(first))
    own = slot[first]
    parent, depth = np.full(len(first), -1), np.zeros(len(first), np.int64)
    parent[own] = table.slots(_digests(nodes["parent"]))
    depth[own] = nodes["depth"].to_numpy()
    parent[depth == 0] = -1
    totals = {}
    order = np.argsort(-depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    for name in ("saved", "leaves"):
        totals[name] = np.zeros(len(first), np.int64)
        np.add.at(totals[name], slot, shard[name].to_numpy())
        for level in levels:
            level = level[parent[level] >= 0]
            np.add.at(totals[name], parent[level], totals[name][level])
    return pa.table({"node": nodes["node"], **{name: total[own] for name, total in totals.items()}})


def _named(lanes: list[Column], depth: Column) -> Column:
    """The digest of a prefix from the sums of its turns' digests."""
    return F.unhex(F.sha2(F.concat_ws(",", depth.cast("string"), *(x.cast("string") for x in lanes)), 256))


def rebuilt_turns(conversations: DataFrame, group: int = 100, shared_below: int = 6) -> DataFrame:
    """``(conv_id, depth, turn, chars, last)`` of conversations that begin like others.

    Conversation ``c`` takes the first ``h = crc32(c) mod shared_below`` turns of
    ``c - c mod group``, if there are so many, then its own turns after the first
    ``h``. ``turn`` is a digest of role and text. Each conversation also has a row of depth 0.
    Turns are ordered by ``turn``, null first, ties by role and text digest. Null roles and
    texts count as empty; turns without conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"), role.alias("role"),
        content.alias("content"), F.length(text).cast("long").alias("chars"),
    )
    own = with_running_sums(turns, "conv_id", ["at", "role", "content"], {"place": F.lit(1).cast("long")}, "turns").drop("piece")
    sizes = own.groupBy("conv_id").agg(F.max("place").alias("size"))
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(group))
    plan = sizes.select("*", base.alias("base"), (F.crc32(F.col("conv_id").cast("string")) % shared_below).alias("h"))
    plan = plan.join(sizes.select(F.col("conv_id").alias("base"), F.col("size").alias("base_size")), "base", "left")
    taken = F.least("h", F.coalesce("base_size", F.lit(0)))
    plan = written(plan.select("conv_id", "base", "h", taken.alias("taken"), (taken + F.greatest(F.col("size") - F.col("h"), F.lit(0))).alias("length")), "rebuilding")

    firsts = own.filter((F.pmod("conv_id", F.lit(group)) == 0) & (F.col("place") < shared_below)).withColumnRenamed("conv_id", "base")
    lent = firsts.join(plan, "base").filter("place <= taken").select("conv_id", F.col("place").alias("depth"), "content", "chars", "length")
    kept = own.join(plan, "conv_id").filter("place > h").select("conv_id", (F.col("place") - F.col("h") + F.col("taken")).alias("depth"), "content", "chars", "length")
    start = plan.select("conv_id", F.lit(0).cast("long"), F.lit(""), F.lit(0).cast("long"), "length")
    return lent.union(kept).union(start).select("conv_id", "depth", F.col("content").alias("turn"), "chars", (F.col("depth") == F.col("length")).alias("last"))


def _ends(rows: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of the ids of the conversations that end there.

    The ids of a node are streamed in order, never held together."""

    def run(batches):
        node, state = None, None
        for batch in batches:
            out = []
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for key, group in itertools.groupby(pairs, lambda pair: pair[0]):
                ids = ",".join(str(c) for _, c in group).encode()
                if key == node:
                    state.update(b"," + ids)
                    continue
                if state:
                    out.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids)
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in out], pa.binary()), pa.array([s for _, s in out], pa.string())], names=["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    ends = rows.filter("last").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ends.mapInArrow(run, "node binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, depth, turn, chars, last`` with a row of depth 0 per
    conversation. Returns ``conv_id`` (the smallest with these turns), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``
    and ``ends_sha256``. An empty table has no nodes.
    """
    digest = F.sha2(F.concat_ws(":", "depth", "turn"), 256)
    part = lambda i: F.conv(F.substring(digest, 15 * i + 1, 15), 16, 10).cast("decimal(20,0)")
    lanes = {name: F.when(F.col("depth") > 0, part(i)).otherwise(0) for i, name in enumerate(_LANES)}
    summed = with_running_sums(turns, "conv_id", ["depth"], lanes, "prefixes")
    sums = [F.col(name) for name in _LANES]
    whole = [c.cast("decimal(38,0)") for c in sums]
    rows = summed.select("conv_id", "depth", "turn", "chars", "last", "piece", _named(whole, F.col("depth")).alias("node"), *(c.alias(n) for c, n in zip(whole, _LANES)))
    before = [(F.col(n) - lanes[n]).cast("decimal(38,0)") for n in _LANES]
    parent = F.when(F.col("depth") > 0, _named(before, F.col("depth") - 1)).otherwise(F.unhex(F.lit("00" * 32)))
    rows = written(rows.select("conv_id", "depth", "chars", "last", "piece", "node", parent.alias("parent")), "prefix-rows")

    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("ends"),
        F.first("depth").alias("depth"), F.first("chars").alias("chars"), F.first("parent").alias("parent"),
    )
    nodes = written(nodes, "prefix-nodes")

    # What each node adds, at the smallest conversation through it.
    adds = nodes.select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("ends") == F.col("n_convs")).cast("long").alias("leaves")
    )
    added = rows.join(adds, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaves"])
    # A conversation cut between shards hands what lies below the cut to its last turn above it.
    parts = added.groupBy("conv_id", "piece").agg(
        F.min("depth").alias("top"), F.max("depth").alias("depth"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")
    )
    below = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    handed = parts.select("conv_id", "depth", *(F.sum(c).over(below).alias(f"{c}_below") for c in ("saved", "leaves"))).filter("leaves_below is not null")
    # The rest of it is a shard of its own, so that nothing reaches a node by two ways.
    rest = parts.filter("top > 0").select("conv_id", "piece", F.lit(True).alias("rest"))
    shards = added.join(handed, ["conv_id", "depth"], "left").join(rest, ["conv_id", "piece"], "left").select(
        "piece", "rest", "node", "parent", "depth", *((F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in ("saved", "leaves"))
    )
    totals = shards.groupBy("piece", "rest").applyInArrow(
        subtree_totals, "node binary, saved long, leaves long"
    ).groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(children, "node", "left").join(_ends(rows), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
