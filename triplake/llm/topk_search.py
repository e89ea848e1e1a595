"""Exact top-k search by exhaustive term-at-a-time accumulation.

Queries and candidates meet in blocks. In a block each component of a query
adds its weighted postings to an array with one score per candidate; the best
k are selected by partitioning, and the blocks' winners merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block.
CANDIDATES = 8192
QUERIES = 4096
SCALE = 256


def whole_components(vector: Column) -> Column:
    """Components as floor(256 * x); null where one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def postings(vectors: pa.ListArray) -> tuple[dict[int, tuple[np.ndarray | slice, np.ndarray]], int]:
    """For each component, the rows in which it is not zero and their weights.

    A posting list that names most rows is kept as one weight per row.
    """
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), sizes)
    term = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lists = {}
    order = np.flatnonzero(values)
    order = order[np.argsort(term[order], kind="stable")]
    terms, first = np.unique(term[order], return_index=True)
    for t, at in zip(terms.tolist(), np.split(order, first[1:])):
        if 2 * len(at) > len(vectors):
            weights = np.zeros(len(vectors), np.int64)
            weights[row[at]] = values[at]
            lists[t] = (slice(None), weights)
        else:
            lists[t] = (row[at], values[at])
    return lists, len(vectors)


def best_rows(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Rows of the k highest scores but for the row ``own``, ties to the smaller id."""
    rows = np.flatnonzero(ids != own)
    if len(rows) > k:
        least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
        rows = rows[scores[rows] >= least]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one block for each query of another."""
    lists, count = postings(candidates["vector"].combine_chunks())
    ids = candidates["vec_id"].to_numpy()
    found = []
    for query, vector in zip(queries["vec_id"].to_pylist(), queries["vector"].to_pylist()):
        scores = np.zeros(count, np.int64)
        for term, weight in enumerate(vector):
            if weight and term in lists:
                rows, weights = lists[term]
                scores[rows] += weight * weights
        best = best_rows(scores, ids, query, k)
        found.append((np.full(len(best), query), ids[best], scores[best]))
    columns = [np.concatenate([f[i] for f in found] or [np.empty(0)]).astype(np.int64) for i in range(3)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates (vec_id, embedding) with the highest inner product for each query.

    Components count as floor(256 * x), missing ones as 0. Vectors that are
    null, hold a null or non-finite component or have no id take no part. A
    query meets every candidate with another vec_id; a repeated query id is
    searched once. Returns query_id, rank (from 1), vec_id and score, ties to
    the smaller vec_id; fewer than k rows where there are fewer candidates.
    """

    def ready(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), whole_components(F.col("embedding")).alias("vector")).where("vec_id is not null and vector is not null")

    def search(_key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return search_block(left, right, k)

    asked, rows = ready(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), ready(candidates)
    counts = [-(-max(1, df.count()) // size) for df, size in ((queries, QUERIES), (candidates, CANDIDATES))]
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("*", block(counts[0], 1).alias("q"), every(counts[1]).alias("c")).groupBy("q", "c")
    right = rows.select("*", block(counts[1], 2).alias("c"), every(counts[0]).alias("q")).groupBy("q", "c")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
