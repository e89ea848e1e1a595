"""A compact filter for rows whose key repeats, tested before rows are shuffled."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

FILTER_WORDS = 1 << 20
"""64-bit words of the filter, a power of two: at most some 50 MB when broadcast, however many keys there are."""


def marked_rows(rows: DataFrame, keys: DataFrame, columns: Sequence[str], key_columns: Sequence[str],
                words: int = FILTER_WORDS) -> DataFrame:
    """Rows of ``rows`` whose ``columns`` may equal the ``key_columns`` of a row of ``keys``.

    Each key sets one bit, found by its hash. No row with a key in ``keys`` is
    lost; of the others about the share of set bits passes (1 % with 600,000
    keys), so an exact join has to follow. Nulls compare equal. The types of
    both column lists must agree, as they decide the hash.
    """
    def word(names):
        return F.shiftright(F.xxhash64(*names), 6).bitwiseAND(F.lit(words - 1))  # never null, so plans need no null filter

    def bit(names):
        return F.expr(f"shiftleft(1L, int(xxhash64({', '.join(f'`{n}`' for n in names)}) & 63))")

    marks = (keys.select(word(key_columns).alias("_word"), bit(key_columns).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return (rows.withColumn("_at", word(columns)).join(F.broadcast(marks), F.col("_at") == F.col("_word"))
            .where(F.col("_bits").bitwiseAND(bit(columns)) != 0).drop("_at", "_word", "_bits"))
