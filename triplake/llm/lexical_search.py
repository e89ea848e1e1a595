"""Ranked lexical search, term at a time with limited accumulators.

Each task searches its own documents for all items. An item's terms are taken
rarest first; each adds its share to the scores of the documents that hold it.
Once all terms to come can't lift a new document to the k-th partial score, no
document gets a score any more, but those that have one are still summed up
exactly. The tasks' best documents merge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.flat import ALPHANUMERIC, FlatTexts, text_chunks
from triplake.llm.shared import checkpointed

#: Terms of the items that are searched for at once; more items take further passes.
PASS_TERMS = 1 << 21
#: Documents and their terms that a task holds at once.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_TERMS = 1 << 22
#: How far a document's length counts, in percent.
LENGTH_SHARE = 50


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' terms one after another, and the bounds of each text's.

    A term is a run of digits, letters and non-ASCII characters, with A-Z in lower case.
    """
    flat = FlatTexts(texts, lower=True)
    starts, ends = flat.runs(ALPHANUMERIC)
    return flat.hashes(starts, ends), flat.per_text(starts)


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_chunks(batches):
        terms, bounds = text_terms(texts)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms.view(np.int64)))
        yield pa.RecordBatch.from_pydict({"item_id": part.column("item_id"), "terms": lists})


def count_terms(texts: list[bytes], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, then the ``wanted`` ones (sorted hashes) in it: bounds, numbers and occurrences."""
    terms, bounds = text_terms(texts)
    at = np.minimum(np.searchsorted(wanted, terms), max(len(wanted) - 1, 0))
    hits = np.flatnonzero(wanted[at] == terms) if len(wanted) else np.empty(0, np.int64)
    text = np.searchsorted(bounds, hits, "right") - 1
    found, times = np.unique(text * len(wanted) + at[hits], return_counts=True)
    text, term = np.divmod(found, max(len(wanted), 1))
    return np.diff(bounds), np.searchsorted(text, np.arange(len(texts) + 1)), term, times


def count_item_terms(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Each document's length in terms (n) and the ``wanted`` terms in it: their numbers (terms) and occurrences (times)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            lengths, bounds, terms, times = count_terms(texts, wanted)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n": lengths, "terms": lists(terms), "times": lists(times)})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class Searcher:
    """The best documents of each item so far, over blocks of documents.

    ``items`` has each item's term numbers, rarest first.
    """

    def __init__(self, items: dict[int, np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int):
        self.items, self.weights, self.documents, self.terms, self.k = items, weights, documents, terms, k
        self.best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in items}

    def add(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Search a block: ``sizes`` has each document's number of ``terms``, which lie one after another."""
        row, times = np.repeat(np.arange(len(ids)), sizes), times.astype(np.int64)
        weight_of_length = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // self.terms
        shares = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * weight_of_length[row]))
        order = np.argsort(terms, kind="stable")
        row, shares = row[order], shares[order]
        bounds = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        highest = np.zeros(len(self.weights), np.int64)
        held = np.flatnonzero(np.diff(bounds))
        if len(held):
            highest[held] = np.maximum.reduceat(shares, bounds[held])
        scores = np.zeros(len(ids), np.int64)
        for item, own in self.items.items():
            found = self._accumulate(own[highest[own] > 0], self.best[item][1], row, shares, bounds, highest, scores)
            self._keep(item, ids[found], scores[found])
            scores[found] = 0

    def _accumulate(self, own: np.ndarray, best: np.ndarray, row: np.ndarray, shares: np.ndarray, bounds: np.ndarray, highest: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Sum up an item's ``scores``; the rows that have one."""
        reached = int(best[-1]) if len(best) == self.k else 0
        rest, more, rows = int(highest[own].sum()), True, np.empty(0, np.int64)
        for term in own.tolist():
            if more and rest < reached:
                more = False
            at = slice(bounds[term], bounds[term + 1])
            holders, share = row[at], shares[at]
            if more:
                rows = np.concatenate([rows, holders[(scores[holders] == 0) & (share > 0)]])
            else:
                some = scores[holders] > 0
                holders, share = holders[some], share[some]
            scores[holders] += share
            rest -= int(highest[term])
            if more and len(rows) >= self.k:
                partial = scores[rows]
                if rest < partial.max():
                    reached = max(reached, int(np.partition(partial, len(rows) - self.k)[len(rows) - self.k]))
        return rows

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.best[item][0], ids]), np.concatenate([self.best[item][1], scores])
        if len(ids) > self.k:
            high = np.flatnonzero(scores >= np.partition(scores, len(scores) - self.k)[len(scores) - self.k])
            ids, scores = ids[high], scores[high]
        order = np.lexsort((ids, -scores))[: self.k]
        self.best[item] = ids[order], scores[order]

    def found(self) -> pa.RecordBatch:
        """item_id, doc_id and score of all that is kept."""
        sizes = [len(ids) for ids, _ in self.best.values()]
        columns = [np.concatenate([np.empty(0, np.int64), *(pair[i] for pair in self.best.values())]) for i in range(2)]
        items = np.repeat(np.array(list(self.best), np.int64), sizes)
        return pa.RecordBatch.from_pydict({"item_id": items, "doc_id": columns[0], "score": columns[1]})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together up to the size of a block."""
    held, rows, terms = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, terms = rows + len(batch), terms + len(batch.column("terms").flatten())
        if rows >= BLOCK_DOCUMENTS or terms >= BLOCK_TERMS:
            yield pa.Table.from_batches(held)
            held, rows, terms = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _search_pass(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents for each of ``items`` (item_id, terms) in every task."""
    own: dict[int, set] = {}
    for item in items:
        own.setdefault(item.item_id, set()).update(item.terms)
    wanted = np.unique(np.array([t for terms in own.values() for t in terms], np.int64).view(np.uint64))
    index = checkpointed(count_item_terms(documents, wanted))
    total = index.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holders = np.zeros(len(wanted), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    numbers = {item: np.searchsorted(wanted, np.array(sorted(terms), np.int64).view(np.uint64)) for item, terms in own.items()}
    rarest_first = {item: terms[np.argsort(holders[terms], kind="stable")] for item, terms in numbers.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(rarest_first, weights, total.documents, total.terms or 1, k)
        for block in _blocks(batches):
            terms, times = (block[name].combine_chunks() for name in ("terms", "times"))
            sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
            searcher.add(block["doc_id"].to_numpy(), block["n"].to_numpy(), sizes, terms.flatten().to_numpy(), times.flatten().to_numpy())
        yield searcher.found()

    return index.where("doc_id is not null and n > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (doc_id, text) that suit each of ``items`` (item_id, text) best.

    Rare terms and terms that fill much of a document count more; a term counts
    once for an item, however often it stands there. Scores are whole numbers.
    Returns item_id, rank (from 1), doc_id and score above 0, equal scores by
    doc_id; fewer than ``k`` rows where fewer documents share a term. Rows with
    the same item_id are one item. Repeated documents are ranked one by one;
    one without a doc_id counts in the statistics but can't be found. Items
    are searched for in passes that hold ``PASS_TERMS`` terms.
    """
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    terms = checkpointed(rows.mapInArrow(_item_batches, "item_id long, terms array<long>").select("item_id", F.array_distinct("terms").alias("terms")))
    passes = max(1, -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS))
    found = None
    for number in range(passes):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        part = _search_pass(documents, own, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = found.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
