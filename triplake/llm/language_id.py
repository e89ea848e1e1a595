"""Language identification by unigrams over a fixed vocabulary, summed over all segmentations.

Each language gives every piece of a public vocabulary a probability. A word's
probability in a language is the sum over all ways to cut it into pieces,
found by a forward pass; a text's is the product over its words. The piece
probabilities are learned by expectation-maximisation over the same sums.
"""

from __future__ import annotations

import base64
import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.flat import LETTER, FlatTexts, SeenWords, release_memory, text_chunks

#: Longest run of letters scored as one word, in bytes; longer runs are cut before the character that stands there.
WORD = 64
#: Labelled documents per language from which piece probabilities are learned.
SAMPLE = 500
ROUNDS = 3
SMOOTHING = 0.1
MAX_SEEN = 1_000_000
UNKNOWN = "und"


def read_pieces(path: str) -> list[bytes]:
    """Letter pieces of a rank file (one base-64 piece and its rank a line), and every single byte."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).strip().lower() for line in file if line.strip()}
    letters = {p for p in pieces if len(p) > 1 and all(b >= 0x80 or 0x61 <= b <= 0x7A for b in p)}
    return sorted(letters) + [bytes([b]) for b in range(256)]


class Pieces:
    """The vocabulary, with lookups of all pieces inside words."""

    def __init__(self, pieces: list[bytes]):
        flat = FlatTexts(pieces)
        keys = flat.hashes(flat.bounds[:-1], flat.bounds[1:] - 1)
        self.order = np.argsort(keys)
        self.keys, self.count = keys[self.order], len(pieces)
        self.lengths = sorted({len(p) for p in pieces})

    def lattice(self, flat: FlatTexts, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words, longest first: where each begins in the lattice, and the piece of each length at each place.

        A word of n bytes has n + 1 places; ``self.count`` stands for no piece.
        """
        offsets = np.cumsum(sizes + 1) - sizes - 1
        place = np.arange(int((sizes + 1).sum()))
        inside = place - np.repeat(offsets, sizes + 1)
        left = np.repeat(sizes, sizes + 1) - inside
        source = np.repeat(starts, sizes + 1) + inside
        found = np.full((self.lengths[-1] + 1, len(place)), self.count, np.int32)
        for k in self.lengths:
            fits = np.flatnonzero(left >= k)
            keys = flat.hashes(source[fits], source[fits] + k)
            at = np.minimum(np.searchsorted(self.keys, keys), self.count - 1)
            found[k, fits] = np.where(self.keys[at] == keys, self.order[at], self.count)
        return offsets, found


def forward(offsets: np.ndarray, sizes: np.ndarray, found: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log-probability of each word's beginning up to each place, for each column of the pieces' ``logs``."""
    sums = np.full((found.shape[1], logs.shape[1]), -np.inf)
    sums[offsets] = 0
    for i in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
        at = offsets[: np.searchsorted(-sizes, -i, "right")] + i
        for k in range(1, min(i, len(found) - 1) + 1):
            piece = found[k, at - k]
            some = piece < len(logs) - 1
            to = at[some]
            sums[to] = np.logaddexp(sums[to], sums[to - k] + logs[piece[some]])
    return sums


def backward(offsets: np.ndarray, sizes: np.ndarray, found: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log-probability of each word's rest from each place."""
    sums = np.full((found.shape[1], logs.shape[1]), -np.inf)
    sums[offsets + sizes] = 0
    for i in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
        words = np.searchsorted(-sizes, -i, "right")
        at = offsets[:words] + sizes[:words] - i
        for k in range(1, min(i, len(found) - 1) + 1):
            piece = found[k, at]
            some = piece < len(logs) - 1
            to = at[some]
            sums[to] = np.logaddexp(sums[to], sums[to + k] + logs[piece[some]])
    return sums


def letter_words(flat: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters, those longer than ``WORD`` bytes in parts."""
    starts, ends = flat.spans(flat.classes() == LETTER)
    parts = (ends - starts - 1) // WORD + 1
    first = np.repeat(starts, parts)
    first += WORD * (np.arange(len(first)) - np.repeat(np.cumsum(parts) - parts, parts))
    for _ in range(3):  # back to the first byte of a character
        first -= (flat.data[first] & 0xC0) == 0x80
    last = np.roll(first, -1)
    last[np.cumsum(parts) - 1] = ends
    return first, last


def learn_pieces(texts: list[bytes], vocabulary: list[bytes]) -> np.ndarray | None:
    """Piece probabilities of one language, or None where the texts have no letter."""
    flat, pieces = FlatTexts(texts), Pieces(vocabulary)
    starts, ends = letter_words(flat)
    if not len(starts):
        return None
    _, first, times = np.unique(flat.hashes(starts, ends), return_index=True, return_counts=True)
    order = np.argsort(starts[first] - ends[first], kind="stable")
    first, times = first[order], times[order]
    starts, sizes = starts[first], (ends - starts)[first]
    offsets, found = pieces.lattice(flat, starts, sizes)
    chances = np.full((pieces.count + 1, 1), 1 / pieces.count)
    for _ in range(ROUNDS):
        logs = np.log(chances)
        ahead, behind = forward(offsets, sizes, found, logs), backward(offsets, sizes, found, logs)
        whole = np.repeat(ahead[offsets + sizes, 0], sizes + 1)
        weight = np.repeat(times, sizes + 1)
        counts = np.full(pieces.count + 1, SMOOTHING)
        for k in range(1, len(found)):
            at = np.flatnonzero(found[k] < pieces.count)
            piece = found[k, at]
            share = np.exp(ahead[at, 0] + logs[piece, 0] + behind[at + k, 0] - whole[at])
            counts += np.bincount(piece, weight[at] * share, pieces.count + 1)
        counts[-1] = 0
        chances[:-1, 0] = counts[:-1] / counts.sum()
    chances[-1] = 0
    return chances[:, 0]


class LanguageScorer:
    """Scores texts in every learned language and remembers the words it has seen."""

    def __init__(self, model: bytes):
        vocabulary, self.languages, chances = pickle.loads(model)
        self.pieces = Pieces(vocabulary)
        with np.errstate(divide="ignore"):  # the last row stands for no piece
            self.piece_logs = np.log(np.array(chances, float).reshape(len(self.languages), -1 if self.languages else len(vocabulary) + 1).T)
        self.seen, self.logs = SeenWords(MAX_SEEN), np.empty((0, len(self.languages)))

    def _word_logs(self, flat: FlatTexts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        offsets, found = self.pieces.lattice(flat, starts, sizes)
        logs = np.empty((len(starts), len(self.languages)))
        logs[order] = forward(offsets, sizes, found, self.piece_logs)[offsets + sizes]
        return logs

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the probability."""
        if self.seen.full():
            self.seen, self.logs = SeenWords(MAX_SEEN), self.logs[:0]
        flat = FlatTexts(texts)
        starts, ends = letter_words(flat)
        if not len(starts) or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        hashes, first, back = np.unique(flat.hashes(starts, ends), return_index=True, return_inverse=True)
        _, known = self.seen.find(hashes)
        if not known.all():
            new = first[~known]
            self.seen.add(hashes[~known], len(self.logs))
            self.logs = np.r_[self.logs, self._word_logs(flat, starts[new], ends[new])]
        bounds = flat.per_text(starts)
        some = np.diff(bounds) > 0
        sums = np.zeros((len(texts), len(self.languages)))
        sums[some] = np.add.reduceat(self.logs[self.seen.find(hashes)[0]][back], bounds[:-1][some], axis=0)
        best = sums.argmax(axis=1)
        shares = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best.tolist(), some.tolist())], np.where(some, shares, 0.0)


@lru_cache(maxsize=1)
def scorer(model: bytes) -> LanguageScorer:
    """The task's scorer."""
    return LanguageScorer(model)


def learn_languages(labelled: DataFrame, vocabulary: list[bytes], sample: int = SAMPLE) -> bytes:
    """Learn piece probabilities for every language of ``labelled`` (doc_id, text, lang).

    At most ``sample`` documents of a language are read, those with the
    smallest hashes of their doc_id. Rows without a language are ignored. The
    model holds one number per language and piece.
    """
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = labelled.select("doc_id", "lang").where("lang is not null and doc_id is not null")
    chosen = named.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= sample).select("doc_id", "lang")
    texts = labelled.select("doc_id", "lang", F.lower("text").alias("text")).where("text is not null")

    def learn(key: tuple, table: pa.Table) -> pa.Table:
        chances = learn_pieces([t.encode() for t in table["text"].to_pylist()], vocabulary)
        return pa.table({"lang": pa.array([key[0].as_py()] * (chances is not None), pa.string()), "chances": pa.array([] if chances is None else [chances], pa.list_(pa.float64()))})

    # The sample has at most ``sample`` short rows per language.
    learned = texts.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("lang").applyInArrow(learn, "lang string, chances array<double>")
    rows = sorted(learned.collect(), key=lambda r: r.lang)  # one row per language
    return pickle.dumps((vocabulary, [r.lang for r in rows], [r.chances for r in rows]))


def identify_languages(documents: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of every whole text: the columns ``keep``, lang_pred and score.

    ``score`` is the language's share of the text's probability, from 0 to 1.
    Null texts and texts without a letter are ``und`` with score 0. Equal
    probabilities go to the language that sorts first.
    """
    lowered = documents.select(*keep, F.lower(F.col("text").cast("string")).alias("__text"))
    schema = documents.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "__text"):
            languages, shares = scorer(model).predict(texts)
            columns = {name: part.column(name) for name in keep}
            yield pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(languages, pa.string()), "score": shares})
        scorer.cache_clear()
        release_memory()

    return lowered.mapInArrow(run, schema)


def held_out(documents: DataFrame) -> DataFrame:
    """``documents`` with ``held_out``: a fixed quarter by checksum of the id, and all rows without one."""
    return documents.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True)))
