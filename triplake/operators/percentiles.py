"""Percentiles that depend only on the values, not on how files or tasks hold them.

Values are counted in groups, in one aggregation with map-side partial
counts, and the group that holds the wanted rank is chosen from running
sums. Counts, minima and maxima do not depend on the order of rows, so a
reload or another file layout gives the same percentiles.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from triplake.functions import percentile_rank


def _stacked(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per non-null value: the keys, ``measure`` and ``value``."""
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*keys, F.inline(values)).where("value is not null")


def _at_ranks(groups: DataFrame, keys: Sequence[str], order: str, percents: Sequence[int]) -> DataFrame:
    """Groups that hold the wanted ranks: adds ``total``, ``pct`` and ``place``, the rank within the group."""
    own = Window.partitionBy(*keys, "measure")
    upto = F.sum("n").over(own.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    sums = groups.withColumns({"upto": upto, "total": F.sum("n").over(own)})
    held = F.filter(F.array(*[F.lit(p) for p in percents]), lambda p: (
        percentile_rank(p, F.col("total")).between(F.col("upto") - F.col("n") + 1, F.col("upto"))))
    return (sums.withColumn("pct", F.explode(held))
            .withColumn("place", percentile_rank("pct", "total") - F.col("upto") + F.col("n")))


def exact_percentiles(df: DataFrame, columns: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """Exact percentiles of columns whose values repeat much: measure, pct, value.

    The running sums read one row per distinct value, so the columns should be
    rounded ones, such as money in cents.
    """
    counts = _stacked(df, [], columns).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    return _at_ranks(counts, [], "value", percents).select("measure", "pct", "value")


def side_by_side(percentiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per percent, ascending, with a column per measure."""
    wide = [F.max(F.when(F.col("measure") == c, F.col("value"))).alias(c) for c in columns]
    return percentiles.groupBy("pct").agg(*wide).orderBy("pct")


def binned_percentiles(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                       percents: Sequence[int], accuracy: int) -> DataFrame:
    """Percentiles of positive columns per group: the keys, measure, total, pct, value.

    Values that differ by less than one part in ``accuracy`` share a bin. A
    rank at a bin's start gives its smallest value, any other its largest, so
    the rank error is below the rows of one bin, and a bin of one or two
    values gives the exact one.
    """
    bins = (_stacked(df, keys, columns).withColumn("bin", F.floor(F.log("value") * accuracy))
            .groupBy(*keys, "measure", "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
    value = F.when(F.col("place") == 1, F.col("low")).otherwise(F.col("high"))
    return _at_ranks(bins, keys, "bin", percents).select(*keys, "measure", "total", "pct", value.alias("value"))
