"""Mix sources to target weights in fixed-length blocks.

The words of each source form one long stream that is cut into blocks. Output
shards draw how many blocks they take from each source; the blocks taken from
a source follow a pseudorandom permutation of its stream, pass after pass, so
no block is taken twice before all are taken once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.llm.flat import NOT_BLANK, FlatTexts, text_chunks
from triplake.llm.shared import broadcast_if_small, checkpointed

#: Words in a block.
BLOCK = 64
#: Blocks in an output shard.
SHARD = 1 << 18
#: Times that a source may be repeated.
MAX_REPEATS = 3
#: Parts of a source's stream that are laid out independently.
STRIPES = 1024
WEIGHTS = (1, 2, 3)
#: Documents whose taken blocks are broadcast; more are shuffled.
MOST_BROADCAST = 500_000


def share_targets(sizes: list[int], weights: list[float], most: int = MAX_REPEATS) -> list[float]:
    """Split the sum of all sizes by weight; what exceeds ``most`` times a size goes to the others by weight."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def draw_shards(slots: list[int], shard: int, seed: int) -> np.ndarray:
    """Blocks that each output shard takes from each source: multinomial draws by what is still owed.

    The columns add up to ``slots``, whatever the draws.
    """
    random, owed, drawn = np.random.default_rng(seed), np.array(slots, np.int64), []
    while owed.any():
        size = min(shard, int(owed.sum()))
        counts = np.minimum(random.multinomial(size, owed / owed.sum()), owed)
        for i in np.argsort(counts - owed):  # what a source had too few blocks for
            counts[i] += min(size - counts.sum(), owed[i] - counts[i])
        drawn.append(counts)
        owed = owed - counts
    return np.array(drawn, np.int64).reshape(len(drawn), len(slots))


def permute(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0 ... size - 1 sends each index (a Feistel network)."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():  # a value outside the range is sent on until it is inside
        high, low = out[todo] >> half, out[todo] & mask
        for step in range(4):
            mixed = (low + key[todo] + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            high, low = low, high ^ (mixed >> np.uint64(32)) & mask
        out[todo] = high << half | low
        todo[todo] = out[todo] >= size
    return out.astype(np.int64)


def _taken_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks that a shard's slots stand for."""
    for frame in frames:
        for source, blocks, first, slots, seed in frame.itertuples(index=False):
            for begin in range(first, first + slots, 1 << 16):
                slot = np.arange(begin, min(begin + (1 << 16), first + slots))
                key = (slot // blocks + seed * 1_000_003 + source * 7919).astype(np.uint64)
                yield pd.DataFrame({"source_no": source, "block": permute(slot % blocks, blocks, key)})


def _placed_blocks(documents: DataFrame, weights: tuple[float, ...], seed: int) -> DataFrame:
    """Every document's part of each block that it reaches into, and how often the mix takes that block (null: never).

    One row per document and block: row (unique), doc_id, size, source_size,
    target, start (of the document in its source's stream), block, words and
    times. A document without words has one row with a null block.
    """
    spark = documents.sparkSession
    words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = checkpointed(documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"), F.monotonically_increasing_id().alias("row"),
    ))
    totals = sorted(sizes.groupBy("source").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r.source is None, r.source or ""))
    lengths = [r.n for r in totals]
    targets = share_targets(lengths, [weights[i % len(weights)] for i in range(len(totals))])
    blocks = [-(-n // BLOCK) for n in lengths]
    slots = [min(round(t * b / n), MAX_REPEATS * b) if n else 0 for t, b, n in zip(targets, blocks, lengths)]
    drawn = draw_shards(slots, SHARD, seed)
    firsts = drawn.cumsum(0) - drawn
    draws = [(i, blocks[i], int(firsts[s, i]), int(drawn[s, i]), seed) for s, i in np.argwhere(drawn).tolist()]
    draws = spark.createDataFrame(draws, "source_no int, blocks long, first long, slots long, seed long")
    takes = draws.repartition(max(1, len(drawn))).mapInPandas(_taken_blocks, "source_no int, block long").groupBy("source_no", "block").agg(F.count("*").alias("times"))

    sources = [(i, r.source, r.n, float(t)) for i, (r, t) in enumerate(zip(totals, targets))]
    sources = spark.createDataFrame(sources, "source_no int, name string, source_size long, target double")
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("stripe", F.pmod(F.xxhash64("doc_id"), F.lit(STRIPES)))
    stripe = placed.groupBy("source_no", "stripe").agg(F.sum("size").alias("stripe_size"))
    before = Window.partitionBy("source_no").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    stripe = stripe.select("source_no", "stripe", F.coalesce(F.sum("stripe_size").over(before), F.lit(0)).alias("stripe_start"))
    inside = Window.partitionBy("source_no", "stripe").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("stripe_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = placed.join(stripe, ["source_no", "stripe"]).withColumn("start", start).withColumn("end", F.col("start") + F.col("size"))

    covered = F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("end") - 1) / BLOCK))
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, covered)))
    inside_block = F.least("end", (F.col("block") + 1) * BLOCK) - F.greatest("start", F.col("block") * BLOCK)
    # As many rows as blocks: never broadcast.
    return pieces.withColumn("words", inside_block).join(takes.hint("merge"), ["source_no", "block"], "left")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    A document's size is its number of words between white space (null: 0).
    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes; no source is taken more than ``MAX_REPEATS``
    times. Returns one row per row of ``documents``: doc_id, size,
    source_size, target (of the source, in words) and taken (words, repeats
    counted). A document without words has taken 0. Equal input and seed give
    equal results. One row per source passes through the driver.
    """
    return (
        _placed_blocks(documents, weights, seed)
        .groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"))
        .drop("row")
    )


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The taken stretches of each text; ``first`` is its first word's place in a block, ``times`` has its blocks in order."""
    for part, texts in text_chunks(batches):
        flat = FlatTexts(texts)
        starts, _ = flat.runs(NOT_BLANK)
        bounds, rows, pieces = flat.per_text(starts), [], []
        for i, (text, first, times) in enumerate(zip(texts, part.column("first").to_pylist(), part.column("times").to_pylist())):
            words = starts[bounds[i] : bounds[i + 1]] - flat.bounds[i]
            edges = [0, *words[BLOCK - first :: BLOCK].tolist(), len(text)]
            for layer in range(1, max(times) + 1):
                changes = np.flatnonzero(np.diff(np.r_[False, np.array(times) >= layer, False].view(np.int8))).tolist()
                pieces += [text[edges[a] : edges[b]] for a, b in zip(changes[::2], changes[1::2])]
                rows += [i] * (len(changes) // 2)
        kept = part.select([c for c in part.schema.names if c not in ("text", "first", "times")]).take(pa.array(rows, pa.int64()))
        yield kept.append_column("text", pa.array(pieces, pa.binary()).cast(pa.string()))


def mixed_texts(documents: DataFrame, key: str, weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The text that a mix of the sources takes, as ``mix_sources`` counts it.

    ``key`` names a column of whole numbers that are unique and never null.
    Neighbouring blocks of a document stay together, so that one taken whole
    keeps its text; a repeated block gives further rows. Returns the columns of
    ``documents`` with the taken stretches as text.
    """
    blocks = _placed_blocks(documents.select(F.col(key).alias("doc_id"), "text", "source"), weights, seed)
    times = F.array_sort(F.collect_list(F.struct("block", F.coalesce("times", F.lit(0)).alias("times"))))["times"]
    cuts = blocks.where("size > 0").groupBy(F.col("doc_id").alias(key)).agg(F.first(F.col("start") % BLOCK).alias("first"), times.alias("times"))
    cuts = checkpointed(cuts.where(F.array_max("times") > 0))
    taken = documents.join(broadcast_if_small(cuts, MOST_BROADCAST), key)
    rest = [f for f in documents.schema.fields if f.name != "text"]
    return taken.select(*[f.name for f in rest], "text", "first", "times").mapInArrow(_cut_batches, StructType(rest).add("text", "string"))
