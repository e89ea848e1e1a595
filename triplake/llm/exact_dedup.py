"""Exact duplicates by composable polynomial fingerprints.

A text is hashed in chunks at once. Chunk hashes combine by multiplying with
the base to the power of the length that follows, so the fingerprint does not
depend on where the chunks are cut. Equal fingerprints are no proof: texts
that share one can be made on purpose. So their texts are compared part by
part, and where any part differs, a digest tells them apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.flat import text_chunks
from triplake.llm.shared import broadcast_if_small, checkpointed
from triplake.operators.repeats import marked_rows

#: Bytes in one dot product: 2**12 products below 2**40 add up exactly in a double.
CHUNK = 1 << 12
#: Bytes of a text in memory as numbers, and compared, at a time.
STREAM = 1 << 20
PRIMES = np.array([2147483647, 2147483629], np.int64)
BASES = np.array([1000003, 998244353], np.int64)
BLANKS = b" \t\n\x0b\x0c\r"


def powers(exponents: np.ndarray) -> np.ndarray:
    """Both bases to the given powers, each modulo its prime; one row per exponent."""
    exponents = np.asarray(exponents, np.int64).reshape(-1, 1)
    result, square = np.ones((len(exponents), 2), np.int64), BASES
    while exponents.any():
        result = np.where(exponents & 1, result * square % PRIMES, result)
        square, exponents = square * square % PRIMES, exponents >> 1
    return result


@lru_cache(maxsize=2)
def _falling_powers(count: int, step: int) -> np.ndarray:
    """Powers (count - 1) * step, ..., step, 0 of both bases."""
    return powers(np.arange(count - 1, -1, -1) * step)


def combine(left: np.ndarray, right: np.ndarray, right_length: int) -> np.ndarray:
    """Hashes of two texts laid end to end, from their own."""
    return (left * powers(right_length)[0] + right) % PRIMES


def part_hash(data: np.ndarray) -> np.ndarray:
    """Both hashes of up to ``STREAM`` bytes: all chunks in one product, then their weighted sum."""
    rows = -(-len(data) // CHUNK)
    padded = np.zeros(rows * CHUNK)
    padded[rows * CHUNK - len(data) :] = data
    padded[rows * CHUNK - len(data) :] += 1  # so that zero bytes count
    chunks = (padded.reshape(rows, CHUNK) @ _falling_powers(CHUNK, 1).astype(np.float64)).astype(np.int64) % PRIMES
    return (chunks * _falling_powers(STREAM // CHUNK, CHUNK)[STREAM // CHUNK - rows :] % PRIMES).sum(0) % PRIMES


def polynomial(text: bytes) -> int:
    """A text's 62-bit polynomial fingerprint, combined from those of its parts."""
    hashes = np.zeros(2, np.int64)
    for begin in range(0, len(text), STREAM):
        part = np.frombuffer(memoryview(text)[begin : begin + STREAM], np.uint8)
        hashes = combine(hashes, part_hash(part), len(part)) if begin else part_hash(part)
    return int(hashes[0]) << 31 | int(hashes[1])


def fingerprint(text: bytes) -> tuple[int, str]:
    """A text's polynomial fingerprint and its SHA-256 digest."""
    return polynomial(text), hashlib.sha256(text).hexdigest()


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_chunks(batches):
        bare = [t.translate(None, BLANKS) for t in texts]
        prints = [fingerprint(t) for t in bare]
        columns = {"doc_id": part.column("doc_id"), "size": part.column("size"), "length": pa.array(map(len, bare), pa.int64())}
        yield pa.RecordBatch.from_pydict(columns | {"fingerprint": [p for p, _ in prints], "text_sha256": [d for _, d in prints]})


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """doc_id, size (code points) and, of every text without its white space, length (bytes), fingerprint and text_sha256."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    return rows.mapInArrow(_fingerprint_batches, "doc_id long, size long, length long, fingerprint long, text_sha256 string")


def _part_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in text_chunks(batches):
        bare = [t.translate(None, BLANKS) for t in texts]
        rows = [(polynomial(t), len(t), at, t[at : at + STREAM]) for t in bare for at in range(0, len(t), STREAM)]
        columns = zip(*rows) if rows else [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["fingerprint", "length", "at", "part"])


def clashing_fingerprints(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of the ``repeated`` (fingerprint, length) whose texts aren't all equal, found by comparing their parts.

    Equal parts collapse within each task before they are shuffled, so a part
    that a third of all documents share leaves each task once.
    """
    parts = documents.select(F.col("text").cast("string")).mapInArrow(_part_batches, "fingerprint long, length long, at long, part binary")
    key = ["fingerprint", "length"]
    different = marked_rows(parts, repeated, key, key).distinct()
    return different.groupBy(*key, "at").count().where("count > 1").select(*key).distinct()


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group texts that are equal but for white space and choose the one that stays.

    Equal means identical after deleting spaces and the characters tab to
    carriage return; a null text counts as empty. Of each group the longest
    original text stays, in code points, and of these the smallest doc_id.

    Returns one row per row of ``documents``: doc_id, keep_id, group_size,
    kept, text_sha256. Rows that repeat a doc_id share its fate. A null doc_id
    is kept only where the whole group has none; other columns are ignored.
    """
    prints = checkpointed(fingerprint_documents(documents))
    key = ["fingerprint", "length"]
    repeated = checkpointed(prints.groupBy(*key).count().where("count > 1").select(*key))
    clashes = checkpointed(clashing_fingerprints(documents, repeated))
    # Empty where the fingerprint alone decides.
    prints = prints.join(broadcast_if_small(clashes.withColumn("clash", F.lit(True))), key, "left")
    prints = prints.withColumn("variant", F.when(F.col("clash"), F.col("text_sha256")).otherwise("")).drop("clash")
    key.append("variant")
    # One row per group and task leaves each task, however large a group of copies is.
    best = F.min(F.struct((-F.col("size")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = checkpointed(prints.groupBy(*key).agg(best.getField("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    return prints.join(broadcast_if_small(groups), key, "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id").eqNullSafe(F.col("keep_id")) | F.col("group_size").isNull(), F.lit(True)).alias("kept"),
        "text_sha256",
    )
