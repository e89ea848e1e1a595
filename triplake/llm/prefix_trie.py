"""Shared beginnings of conversations as a trie in balanced parentheses.

Conversations sorted by their turns are dealt to shards by range. A shard
writes its part of the trie as parentheses in preorder: a node opens, holds its
subtree and closes. Finding the closing parenthesis delimits a subtree; its
members, leaves and sizes are then differences of running totals. A node that
reaches into several shards gets a part from each, and the parts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.flat import take_ranges
from triplake.llm.shared import broadcast_if_small, checkpointed

#: Turns in a shard, about; and the least number of shards.
SHARD_TURNS = 1 << 19
LEAST_SHARDS = 32
#: Excess values in a block.
BLOCK = 64
#: Conversation ids that are handed on in one row.
PIECE = 1024
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

_NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>")


class ExcessBlocks:
    """Open minus closed parentheses up to every place, in blocks with a tree of their minima."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1), dtype=np.int64)
        blocks = -(-len(opens) // BLOCK)
        self.blocks = np.full((blocks, BLOCK), np.iinfo(np.int64).max)
        self.blocks.reshape(-1)[: len(opens)] = self.excess
        self.minima = [self.blocks.min(axis=1)]
        while len(self.minima[-1]) > 1:
            level = self.minima[-1]
            level = np.append(level, np.iinfo(np.int64).max) if len(level) % 2 else level
            self.minima[-1] = level
            self.minima.append(level.reshape(-1, 2).min(axis=1))

    def _inside(self, block: np.ndarray, after: np.ndarray, most: np.ndarray) -> np.ndarray:
        """First place of each ``block`` behind ``after`` with at most this excess, or -1."""
        found = np.full(len(block), -1)
        for begin in range(0, len(block), 1 << 14):
            part = slice(begin, begin + (1 << 14))
            low = (self.blocks[block[part]] <= most[part, None]) & (np.arange(BLOCK) > after[part, None])
            found[part] = np.where(low.any(axis=1), block[part] * BLOCK + low.argmax(axis=1), -1)
        return found

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of every opening one at ``at``."""
        most, block = self.excess[at] - 1, at // BLOCK
        found = self._inside(block, at % BLOCK, most)
        left = np.flatnonzero(found < 0)
        node, level_of = block[left], np.zeros(len(left), np.int64)
        climbing = np.arange(len(left))
        for level, minima in enumerate(self.minima[:-1]):  # up, until a right neighbour goes low enough
            here = node[climbing]
            fits = (here % 2 == 0) & (minima[np.minimum(here + 1, len(minima) - 1)] <= most[left[climbing]])
            node[climbing[fits]] += 1
            level_of[climbing[fits]] = level
            climbing = climbing[~fits]
            node[climbing] //= 2
        for level in range(len(self.minima) - 2, 0, -1):  # and down to its first such block
            down = np.flatnonzero(level_of == level)
            first = 2 * node[down]
            node[down] = first + (self.minima[level - 1][first] > most[left[down]])
            level_of[down] = level - 1
        found[left] = self._inside(node, np.full(len(left), -1), most[left])
        return found


def common_turns(digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Turns that each conversation but the first shares with the one before."""
    both = np.minimum(sizes[1:], sizes[:-1])
    place = take_ranges(np.zeros(len(both), np.int64), both)
    same = (digests[take_ranges(starts[1:], both)] == digests[take_ranges(starts[:-1], both)]).all(axis=1)
    common = both.copy()
    differ = np.flatnonzero(~same)
    np.minimum.at(common, np.repeat(np.arange(len(both)), both)[differ], place[differ])
    return common


def _prefix_keys(digests: np.ndarray, depth: int) -> list[bytes]:
    """A key of each beginning of a conversation, of no turn to ``depth`` turns."""
    total = hashlib.md5()
    keys = [total.digest()]
    for turn in digests[:depth]:
        total.update(turn.tobytes())
        keys.append(total.digest())
    return keys


def shard_nodes(ids: np.ndarray, sizes: np.ndarray, digests: np.ndarray, weights: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The trie nodes of sorted conversations, with ``sizes`` turns each.

    ``digests`` and ``weights`` hold their turns one after another. ``before``
    and ``after`` are the turns that the first and the last share with the
    neighbouring shard, -1 where there is none. Nodes up to there have a key
    and the shard's part of their figures.
    """
    count, starts = len(ids), np.cumsum(sizes) - sizes
    common = np.r_[-1, common_turns(digests, starts, sizes)]
    opened, closed = sizes - common, np.r_[0, sizes[:-1] - common[1:], sizes[-1] + 1]
    runs = np.c_[closed, np.r_[opened, 0]].reshape(-1)
    opens = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
    conversation = np.repeat(np.arange(len(runs)) // 2, runs)  # the next to be finished at each parenthesis

    at = np.flatnonzero(opens)
    close = ExcessBlocks(opens).find_close(at)
    first, last = conversation[at], conversation[close]
    nodes, inside = len(at), (close - at + 1) // 2
    depth = take_ranges(common + 1, opened)
    weight = np.where(depth > 0, np.r_[weights, 0][np.maximum(starts[first] + depth - 1, 0)], 0)
    new = (first > 0) | (depth > before)

    order = np.argsort(depth * nodes + np.arange(nodes), kind="stable")
    above = np.searchsorted((depth * nodes + np.arange(nodes))[order], (depth - 1) * nodes + np.arange(nodes)) - 1
    parent = np.where(depth > 0, order[above], 0)
    children = np.bincount(parent[new & (depth > 0)], minlength=nodes)

    pairs = opens & ~np.r_[opens[1:], False]
    if after >= sizes[-1]:  # goes on in the next shard
        pairs[np.flatnonzero(pairs)[-1]] = False
    leaves = np.r_[0, np.cumsum(pairs)]
    members = last - first
    saved = np.r_[0, np.cumsum((members - new) * weight)]
    smallest = np.minimum.reduceat(np.r_[ids, np.iinfo(np.int64).max], np.c_[first, last].reshape(-1))[::2]

    keys: dict[int, bytes] = {}
    for one, shared in ((0, before), (count - 1, after)):
        path = digests[starts[one] : starts[one] + sizes[one]]
        node = np.cumsum(opened)[one] - 1
        for d, key in reversed(list(enumerate(_prefix_keys(path, int(sizes[one]))))):
            if d <= shared:
                keys[int(node)] = key
            node = parent[node]

    end = np.cumsum(opened) - 1  # the node at which each conversation ends
    groups = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
    hashes, ends = [EMPTY_SHA256] * nodes, [None] * nodes
    for a, b in zip(groups.tolist(), [*groups[1:].tolist(), count]):
        node = int(end[a])
        if node in keys:
            ends[node] = ids[a:b]
        else:
            hashes[node] = hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest()
    return pa.RecordBatch.from_pydict({
        "key": pa.array([keys.get(i) for i in range(nodes)], pa.binary()),
        "parent_key": pa.array([keys.get(p) if d else None for p, d in zip(parent.tolist(), depth.tolist())], pa.binary()),
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=depth == 0),
        "n_convs": members, "n_children": children, "n_leaves": leaves[close + 1] - leaves[at],
        "saved_tokens": saved[np.arange(nodes) + inside] - saved[:nodes],
        "ends_sha256": hashes, "ends": pa.array(ends, pa.list_(pa.int64())),
    })


def _common(left: str, right: str) -> Column:
    """Turns at the beginning of both of two columns; -1 where one is null."""
    differ = F.array_position(F.zip_with(left, right, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.coalesce(F.when(differ == 0, F.size(left)).otherwise(differ - 1), F.lit(-1)).cast("int")


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each run of rows with the same key, over their ids in order."""
    key, total = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if own != key:
                done += [(key, total.hexdigest())] * (key is not None)
                key, total, comma = own, hashlib.sha256(), ""
            total.update((comma + ",".join(map(str, ids))).encode())
            comma = ","
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "sha256": pa.array([h for _, h in done], pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "sha256": [total.hexdigest()]})


def _add_up(parts: DataFrame) -> DataFrame:
    """Nodes that several shards hold, from their parts."""
    sums = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    # A group of equal conversations may be large: its ids pass one task in order, but never lie there together.
    begins = F.explode(F.sequence(F.lit(1), F.size("ends"), F.lit(PIECE)))
    pieces = parts.where("size(ends) > 0").select("key", "shard", "ends", begins.alias("begin")).select("key", "shard", "begin", F.slice("ends", F.col("begin"), F.lit(PIECE)).alias("ids"))
    hashed = pieces.repartition("key").sortWithinPartitions("key", "shard", "begin").select("key", "ids").mapInArrow(_hash_ends, "key binary, sha256 string")
    return sums.join(hashed, "key", "left").withColumn("ends_sha256", F.coalesce("sha256", F.lit(EMPTY_SHA256))).drop("sha256")


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``paths``.

    ``paths`` has a unique conv_id (long) and turns, an array of digest (16
    bytes) and weight (long), which the digest determines. One row per node,
    the empty beginning included: conv_id (smallest member), depth (turns),
    parent_conv_id (null for the empty one), n_convs (members), n_children,
    n_leaves (nodes without children in its subtree), saved_tokens (weight that
    the subtree's members share, each node's last turn counted once less than
    it has members) and ends_sha256 (of the ids, joined by commas, of members
    that end there). No conversation gives no row.
    """
    turns = paths.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    if not turns:
        return paths.sparkSession.createDataFrame([], _NODE).drop("key", "parent_key", "ends")
    dealt = paths.repartitionByRange(max(LEAST_SHARDS, -(-turns // SHARD_TURNS)), "turns", "conv_id")
    dealt = checkpointed(dealt.sortWithinPartitions("turns", "conv_id").withColumn("shard", F.spark_partition_id()))
    ends = dealt.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    order = Window.orderBy("shard")  # one row for each shard
    ends = ends.withColumn("previous", F.lag("last").over(order)).withColumn("next", F.lead("first").over(order))
    shared = {r.shard: (r.before, r.after) for r in ends.select("shard", _common("previous", "first").alias("before"), _common("last", "next").alias("after")).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        shard, lists = table["shard"][0].as_py(), table["turns"].combine_chunks()
        flat = lists.flatten()
        digests = np.frombuffer(b"".join(flat.field("digest").to_pylist()), np.uint64).reshape(-1, 2)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        nodes = shard_nodes(table["conv_id"].to_numpy(), sizes, digests, flat.field("weight").to_numpy(zero_copy_only=False), *shared[shard])
        yield nodes.append_column("shard", pa.array(np.full(len(nodes), shard), pa.int32()))

    nodes = checkpointed(dealt.mapInArrow(run, f"{_NODE}, shard int"))
    whole = nodes.where("key is null").drop("key", "ends", "shard")
    merged = checkpointed(_add_up(nodes.where("key is not null")))
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    every = whole.unionByName(merged.drop("key").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return every.join(broadcast_if_small(names), "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order, by digest and size of the text in bytes: conv_id, turns.

    Null turn numbers come first; turns with the same number are ordered by
    their digest. A null role or text counts as empty. Rows without a conv_id
    belong to no conversation.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        digest.alias("digest"), F.octet_length(text).cast("long").alias("weight")).alias("row"))
    in_order = F.array_sort(F.collect_list("row"))
    return turns.groupBy("conv_id").agg(F.transform(in_order, lambda r: F.struct(r["digest"].alias("digest"), r["weight"].alias("weight"))).alias("turns"))


def with_shared_openings(paths: DataFrame, family: int = 5, lengths: int = 9) -> DataFrame:
    """Conversations that begin like the first of their family.

    Of every ``family`` neighbouring conv_ids, each takes its first turns, a
    number below ``lengths`` that its id's checksum gives, from the first of
    them, and goes on with its own turns after as many.
    """
    paths = checkpointed(paths)
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % lengths).cast("int")
    first = paths.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("first_id"), F.slice("turns", 1, lengths - 1).alias("opening"))
    joined = paths.withColumn("taken", taken).join(first, F.col("conv_id") - F.col("conv_id") % family == F.col("first_id"), "left")
    opening = F.when(F.col("opening").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("opening", F.lit(1), F.col("taken")))
    rest = F.slice("turns", F.col("taken") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select("conv_id", F.concat(opening, rest).alias("turns"))
