"""Near duplicates by b-bit MinHash.

A document is the set of its five-word shingles. Bands of its minima bring
similar documents into common buckets; the packed low bits of all minima then
estimate the similarity of candidates, corrected for chance agreement; and the
full sets decide.

A bucket may hold a large part of all documents, so its members are first
compared with its most central member only. Members that this leaves in
different components are then compared with each other, so that no link is
lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.flat import NOT_BLANK, FlatTexts, mix, rolling, text_chunks
from triplake.llm.shared import broadcast_if_small, checkpointed

SHINGLE = 5
#: Similarity of a link, in percent.
SIMILAR = 75
#: At 75 % similarity a pair misses all bands once in 6,000 times, at 80 % once in 300,000.
BANDS, ROWS = 32, 5
#: Low bits kept of each minimum; 32 minima fill a 64-bit word.
BITS = 2
WORDS = BANDS * ROWS * BITS // 64
#: Estimates this far below the threshold (five standard errors) can't be links.
MARGIN = 0.2

_FACTORS = np.random.default_rng(5).integers(1 << 31, size=(BANDS * ROWS, 2)).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and the bounds of each text's.

    Shorter texts are one shingle; texts without words have none.
    """
    flat = FlatTexts(texts, lower=True)
    starts, ends = flat.runs(NOT_BLANK)
    words = flat.hashes(starts, ends)
    shingles, bounds = rolling(words, SHINGLE), flat.per_text(starts).tolist()
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE:
            own = np.sort(shingles[a : b - SHINGLE + 1])
            sets.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:
            sets.append(rolling(np.r_[np.uint64(b - a), words[a:b]], b - a + 1)[: b > a])
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.r_[0, np.cumsum([len(s) for s in sets], dtype=np.int64)]


def minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest value of every set under each of ``BANDS`` * ``ROWS`` permutations; one row per permutation."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.array([np.minimum.reduceat(short * factor + shift, starts) for factor, shift in _FACTORS])


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One hash per band and set."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], lowest.shape[1], axis=1)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + lowest[row::ROWS])
    return keys


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima, 32 to a 64-bit word."""
    low = (lowest & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(-1, 64 // BITS, lowest.shape[1])
    return np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))[None, :, None], axis=1)


def may_be_similar(left: str, right: str) -> Column:
    """Whether the packed bits of two columns allow a link, corrected for minima that agree by chance."""
    apart = F.lit(0)
    for word in range(WORDS):
        differ = F.col(left)[word].bitwiseXOR(F.col(right)[word])
        apart += F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    chance = 2.0**-BITS
    return (1 - apart / (BANDS * ROWS) - chance) / (1 - chance) >= SIMILAR / 100 - MARGIN


def _lists(values: np.ndarray) -> pa.ListArray:
    """Columns of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(values.shape[1] + 1) * len(values), pa.int32()), pa.array(values.T.reshape(-1).view(np.int64)))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_chunks(batches):
        shingles, bounds = shingle_sets(texts)
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        keys = np.zeros((2, len(texts)), np.uint64)
        bands, bits = np.zeros((BANDS, len(texts)), np.uint64), np.zeros((WORDS, len(texts)), np.uint64)
        if len(some):
            starts = bounds[some]
            keys[:, some] = np.add.reduceat(mix(shingles), starts), np.add.reduceat(mix(shingles + np.uint64(1)), starts)
            lowest = minima(shingles, starts)
            bands[:, some], bits[:, some] = band_keys(lowest), packed_bits(lowest)
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "n_shingles": sizes, "key1": keys[0].view(np.int64), "key2": keys[1].view(np.int64),
            "bands": _lists(bands), "bits": _lists(bits),
        })


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_chunks(batches):
        shingles, bounds = shingle_sets(texts)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_pydict({"node": part.column("doc_id"), "shingles": lists})


def full_sets(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The shingles of the documents that the column ``node`` names: node, shingles."""
    wanted = nodes.select(F.col("node").alias("doc_id")).distinct()
    return checkpointed(documents.join(broadcast_if_small(wanted), "doc_id").mapInArrow(_set_batches, "node long, shingles array<long>"))


def similar_sets(left: str, right: str) -> Column:
    """Whether two columns of distinct shingles make a link."""
    common = F.size(F.array_intersect(left, right))
    return 100 * common >= SIMILAR * (F.size(left) + F.size(right) - common)


def confirmed_links(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose full sets are similar."""
    pairs = checkpointed(pairs)
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), documents)
    left, right = (sets.withColumnsRenamed({"node": end, "shingles": name}) for end, name in (("a", "left"), ("b", "right")))
    return checkpointed(pairs.join(left, "a").join(right, "b").where(similar_sets("left", "right")).select("a", "b"))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """Members of every bucket that holds more than one node: bucket, node, members."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return checkpointed(members.join(sizes, "bucket"))


def central_pairs(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each member with its bucket's most central one, which has most company over all its buckets."""
    company = buckets.groupBy("node").agg(F.sum("members").alias("company"))
    centres = buckets.join(company, "node").groupBy("bucket").agg(F.max_by("node", F.struct("company", "node")).alias("centre"))
    pairs = buckets.join(centres, "bucket").where("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    left, right = (nodes.select(F.col("node").alias(end), F.col("bits").alias(name)) for end, name in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").where(may_be_similar("left", "right")).select("a", "b")


def remaining_links(buckets: DataFrame, nodes: DataFrame, labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Links between members of one bucket that are still in different components.

    The largest component of a bucket is not compared with itself, so a bucket
    of mostly linked members has little left to compare. All comparisons are
    conditions of joins, so that only links become rows: first by size and
    packed bits, to find the members that need their full sets, then by those.
    """
    known = buckets.join(labels, "node", "left").select("bucket", "node", F.coalesce("component", F.xxhash64("node")).alias("component"))
    parts = known.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    members = checkpointed(known.join(split.select("bucket", "main"), "bucket").join(nodes.select("node", "n_shingles", "bits"), "node"))

    def side(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(*(F.col(name).alias(prefix + name) for name in rows.columns))

    alike = 100 * F.least("a_n_shingles", "b_n_shingles") >= SIMILAR * F.greatest("a_n_shingles", "b_n_shingles")
    # Two members outside the main component meet once, in the order of their ids.
    once = (F.col("a_component") != F.col("b_component")) & ((F.col("b_component") == F.col("b_main")) | (F.col("a_node") < F.col("b_node")))
    likely = (F.col("a_bucket") == F.col("b_bucket")) & once & alike & may_be_similar("a_bits", "b_bits")
    others, facing = side(members.where("component != main"), "a_"), side(members, "b_")
    others = checkpointed(others.join(facing, likely, "left_semi"))
    facing = checkpointed(facing.join(others, likely, "left_semi"))
    sets = full_sets(others.select(F.col("a_node").alias("node")).union(facing.select("b_node")), documents)
    others = others.join(sets.withColumnsRenamed({"node": "a_node", "shingles": "a_shingles"}), "a_node")
    facing = facing.join(sets.withColumnsRenamed({"node": "b_node", "shingles": "b_shingles"}), "b_node")
    links = others.join(facing, likely & similar_sets("a_shingles", "b_shingles"))
    return checkpointed(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Components of documents whose five-word shingles are at least 75 % alike.

    Words stand between white space, A-Z in lower case. A text with fewer than
    five words is one shingle; a null text or one without words is linked with
    nothing. Returns one row per row of ``documents``: doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to, its own included)
    and kept (doc_id equals component_id). Whole rows that repeat share their
    result; a row without a doc_id is linked with nothing and kept. Other
    columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = checkpointed(documents.mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, bits array<long>"
    ))
    # Documents with equal sets are one node, named by the smallest doc_id.
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = checkpointed(named.groupBy("key1", "key2").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("bits").alias("bits")
    ))
    buckets = shared_buckets(nodes)
    links = confirmed_links(central_pairs(buckets, nodes), documents)
    labels = connected_components(links)
    more = remaining_links(buckets, nodes, labels, documents)
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    smallest = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    found = nodes.select("key1", "key2", "node").join(labels.join(smallest, "component"), "node", "left")
    found = found.select("key1", "key2", F.coalesce("component_id", "node").alias("component_id"))
    alone = F.col("n_shingles").eqNullSafe(0) | F.col("doc_id").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.select("doc_id", "n_shingles", "key1", "key2").join(found, ["key1", "key2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
