"""Byte-level BPE encoding and decoding in batched merge rounds.

The distinct words of many texts lie in one flat symbol array. In each round
every word merges its lowest-ranked pair; ranks are found by binary search
over the sorted pair keys. Words seen before keep their ids.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.flat import (
    END_CLASS, LETTER, OTHER, RESERVED, RESERVED_CLASS, SPACE, FlatTexts, SeenWords, release_memory, take_ranges, text_chunks)

#: Distinct words whose ids a worker remembers.
MAX_SEEN = 1_000_000
_NONE = np.iinfo(np.int64).max
_PAIR = 1 << 20


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


def split_words(flat: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words that merges never cross.

    A word is a run of letters, of numbers or of other signs with one space
    before it, an English contraction ending such as ``'s``, or white space.
    """
    data, kind = flat.data, flat.classes()
    start = np.r_[True, kind[1:] != kind[:-1]] | (kind == RESERVED_CLASS)
    after = np.flatnonzero((kind[1:] <= OTHER) & (kind[:-1] == SPACE)) + 1
    last = after - 1
    for _ in range(2):  # to the first byte of the last blank
        last = last - ((data[last] & 0xC0) == 0x80)
    start[last] = True
    start[after[data[after - 1] == 0x20]] = False
    mark = np.flatnonzero((data == 0x27) & start)
    one, two = data[mark + 1], data[np.minimum(mark + 2, len(data) - 1)]
    size = np.where(np.isin(one, list(b"stmd")), 2, 0)
    size[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))] = 3
    mark, size = mark[size > 0], size[size > 0]
    start[mark + 1] = False
    start[mark + size] = True
    edges = np.flatnonzero(start)
    ends = np.r_[edges[1:], len(data)]
    words = kind[edges] != END_CLASS
    return edges[words], ends[words]


class BytePairEncoder:
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizer JSON form."""

    def __init__(self, vocabulary: bytes):
        model = json.loads(vocabulary)
        ids = model["model"]["vocab"]
        self.byte_ids = np.zeros(256, np.int64)
        symbols = _byte_symbols()
        self.byte_ids[:] = [ids.get(s, 0) for s in symbols]
        added = model["added_tokens"]
        if len(added) > 1:
            raise ValueError("at most one added token is supported")
        self.reserved = added[0]["content"].encode() if added else None
        self.byte_ids[RESERVED] = added[0]["id"] if added else self.byte_ids[RESERVED]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        keys = np.array([ids[a] * _PAIR + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        to_byte = {s: b for b, s in enumerate(symbols)}
        pieces = {i: bytes(to_byte[c] for c in s) for s, i in ids.items()} | {t["id"]: t["content"].encode() for t in added}
        table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.piece_sizes = np.fromiter(map(len, table), np.int64, len(table))
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Drop the words seen so far."""
        self.seen = SeenWords(MAX_SEEN)
        self.word_sizes, self.word_ids = np.empty(0, np.int64), np.empty(0, np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or ``_NONE``."""
        if not len(self.pair_keys):
            return np.full(len(left), _NONE)
        keys = left * _PAIR + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words laid end to end; the ids and each word's number of them."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        done_ids, done_words = [], []
        ranks = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            count = np.diff(np.r_[first, len(symbols)])
            best = np.repeat(np.minimum.reduceat(ranks, first), count)
            over = best == _NONE
            if over.any():
                done_ids.append(symbols[over])
                done_words.append(word[over])
                symbols, word, ranks, best = (x[~over] for x in (symbols, word, ranks, best))
            at = np.flatnonzero(ranks == best)
            # of overlapping equal pairs, such as in "aaa", every second one merges, from the left
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0)) if len(at) else at
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            ranks[changed] = _NONE
            near = np.flatnonzero(changed[:-1])
            near = near[word[near] == word[near + 1]]
            ranks[near] = self._ranks(symbols[near], symbols[near + 1])
        words = np.concatenate(done_words) if done_words else np.empty(0, np.int64)
        order = np.argsort(words, kind="stable")
        ids = np.concatenate(done_ids)[order] if done_ids else words
        return ids, np.bincount(words, minlength=len(sizes))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the bounds of each text's."""
        if self.seen.full():
            self.forget()
        if self.reserved:
            texts = [t.replace(self.reserved, bytes([RESERVED])) if self.reserved in t else t for t in texts]
        flat = FlatTexts(texts)
        starts, ends = split_words(flat)
        hashes, first, back = np.unique(flat.hashes(starts, ends), return_index=True, return_inverse=True)
        _, known = self.seen.find(hashes)
        new = first[~known]
        if len(new):
            sizes = ends[new] - starts[new]
            ids, counts = self.merge(self.byte_ids[flat.data[take_ranges(starts[new], sizes)]], sizes)
            self.seen.add(hashes[~known], len(self.word_sizes))
            self.word_sizes = np.r_[self.word_sizes, counts]
            self.word_ids = np.r_[self.word_ids, ids.astype(np.int32)]
            self.word_starts = np.cumsum(self.word_sizes) - self.word_sizes
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        rows = self.seen.find(hashes)[0][back]
        sizes = self.word_sizes[rows]
        bounds = np.r_[0, np.cumsum(sizes)][flat.per_text(starts)]
        return self.word_ids[take_ranges(self.word_starts[rows], sizes)], bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        sizes = self.piece_sizes[ids]
        data = self.piece_bytes[take_ranges(self.piece_starts[ids], sizes)].tobytes()
        cuts = np.r_[0, np.cumsum(sizes)][bounds].tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> BytePairEncoder:
    """The worker's encoder, kept between tasks."""
    return BytePairEncoder(vocabulary)


def read_vocabulary(path: str) -> bytes:
    """A tokenizer JSON file (about 1.5 MB), to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _decimals(size: int) -> np.ndarray:
    """Each id as digits and a comma, padded with zero bytes."""
    return np.array([f"{i}," for i in range(size)], "S8").view(np.uint8).reshape(size, 8)


def ids_digests(ids: np.ndarray, bounds: np.ndarray, size: int) -> list[str]:
    """SHA-256 of each text's ids written in decimal and joined by commas."""
    digits = _decimals(size)[ids]
    sizes = np.count_nonzero(digits, axis=1)
    data = digits[digits != 0].tobytes()
    cuts = np.r_[0, np.cumsum(sizes)][bounds].tolist()
    return [hashlib.sha256(data[a : max(a, b - 1)]).hexdigest() for a, b in zip(cuts, cuts[1:])]


def encode_batches(vocabulary: bytes, columns: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode the texts of Arrow batches; ``columns(encoder, texts, ids, bounds)`` gives what follows doc_id."""
    bpe = encoder(vocabulary)
    for part, texts in text_chunks(batches):
        ids, bounds = bpe.encode(texts)
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **columns(bpe, texts, ids, bounds)})
    bpe.forget()
    release_memory()


def _token_columns(bpe: BytePairEncoder, _texts: list[bytes], ids: np.ndarray, bounds: np.ndarray) -> dict:
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
    return {"ids": lists}


def _checked_columns(bpe: BytePairEncoder, texts: list[bytes], ids: np.ndarray, bounds: np.ndarray) -> dict:
    same = [a == b for a, b in zip(bpe.decode(ids, bounds), texts)]
    return _token_columns(bpe, texts, ids, bounds) | {"n_tokens": np.diff(bounds), "lossless": pa.array(same, pa.bool_())}


def _digest_columns(bpe: BytePairEncoder, _texts: list[bytes], ids: np.ndarray, bounds: np.ndarray) -> dict:
    decoded = (t.decode("utf-8", "replace").encode() for t in bpe.decode(ids, bounds))
    return {
        "n_tokens": np.diff(bounds),
        "ids_sha256": ids_digests(ids, bounds, len(bpe.piece_sizes)),
        "decoded_sha256": [hashlib.sha256(t).hexdigest() for t in decoded],
    }


def _count_columns(_bpe: BytePairEncoder, _texts: list[bytes], _ids: np.ndarray, bounds: np.ndarray) -> dict:
    return {"n_tokens": np.diff(bounds)}


def _map_texts(documents: DataFrame, vocabulary: bytes, columns: Callable, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(vocabulary, columns, batches)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, {schema}")


def encode_documents(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token ids of every whole text: doc_id, ids. A null text counts as empty and has no ids."""
    return _map_texts(documents, vocabulary, _token_columns, "ids array<int>")


def encode_and_verify(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token ids of every whole text, their number, and whether they decode to the same text."""
    return _map_texts(documents, vocabulary, _checked_columns, "ids array<int>, n_tokens long, lossless boolean")


def count_tokens(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Number of tokens of every whole text: doc_id, n_tokens. A null or empty text has none."""
    return _map_texts(documents, vocabulary, _count_columns, "n_tokens long")


def token_digests(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode and decode every whole text and return digests of both.

    One row per row of ``documents``: doc_id, n_tokens, ids_sha256 (of the
    decimal ids joined by commas) and decoded_sha256 (of the decoded text).
    A null text counts as empty; other columns are ignored.
    """
    return _map_texts(documents, vocabulary, _digest_columns, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode_documents(tokens: DataFrame, vocabulary: bytes) -> DataFrame:
    """Texts of token ids: doc_id, text. Null ids give an empty text; incomplete characters become U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            lists = [np.asarray(x or [], np.int64) for x in batch.column("ids").to_pylist()]
            bounds = np.r_[0, np.cumsum([len(x) for x in lists], dtype=np.int64)]
            texts = bpe.decode(np.concatenate([*lists, np.empty(0, np.int64)]), bounds)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": [t.decode("utf-8", "replace") for t in texts]})

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
