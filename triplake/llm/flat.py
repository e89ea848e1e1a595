"""Many texts as one flat byte array, with vectorised words and hashes.

A task receives Arrow batches; their texts are joined into one byte array of
bounded size, so that finding words and hashing them costs a few numpy passes
instead of a Python loop over words.
"""

from __future__ import annotations

import ctypes
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer text makes a chunk of its own. The
#: arrays over a chunk take up to a hundred times its size.
CHUNK_BYTES = 1 << 19

#: Bytes that never occur in UTF-8: the end of a text, and a reserved token.
END = 0xFF
RESERVED = 0xFE

LETTER, NUMBER, OTHER, SPACE, END_CLASS, RESERVED_CLASS = range(6)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: The characters of Unicode's White_Space property.
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def byte_table(*members: range | list[int]) -> np.ndarray:
    """A table of 256 booleans, true for the given byte values."""
    table = np.zeros(256, bool)
    for group in members:
        table[list(group)] = True
    return table


#: Bytes of a word between white space (space, tab to carriage return).
NOT_BLANK = ~byte_table([0x20, END], range(0x09, 0x0E))
#: Digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table(range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, END))
#: A-Z to a-z, all else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def release_memory() -> None:
    """Give memory that the worker no longer uses back to the system, since workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as bytes (null: empty), about ``CHUNK_BYTES`` each."""
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        chunk = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1), batch.num_rows] if batch.num_rows else [0]
        for begin, end in zip(edges, edges[1:]):
            part = batch.slice(begin, end - begin)
            yield part, [t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()]
    release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)]) for base in (_BASE, _INVERSE))


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE_SPACE] = SPACE
    return table


class FlatTexts:
    """Texts laid end to end, each followed by an ``END`` byte."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.data = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
        if lower:
            self.data = LOWER[self.data]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.bounds = np.r_[0, np.cumsum(sizes)]
        self._prefix = None

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes whose value is in the table ``member``."""
        return self.spans(member[self.data])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of positions for which ``inside`` holds."""
        edges = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8)))
        return edges[::2], edges[1::2]

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """For sorted positions: where each text's begin, and their number at the end."""
        return np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        power, inverse = _powers(1 << int(len(self.data)).bit_length())
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * power[: len(self.data)], out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts])

    def classes(self) -> np.ndarray:
        """Character class of every byte; the bytes of one character share its class."""
        data, table = self.data, _character_classes()
        classes = np.r_[table[:128], np.full(126, OTHER, np.uint8), RESERVED_CLASS, END_CLASS].astype(np.uint8)[data]
        lead = np.flatnonzero((data >= 0xC0) & (data < RESERVED))
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
        kind = table[np.minimum(code, 0x10FFFF)]
        for k in range(4):
            classes[lead[size > k] + k] = kind[size > k]
        return classes


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive word hashes, by the position of the first."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def take_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of many ranges one after another, for gathering ragged rows."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class SeenWords:
    """Row numbers of the words met so far, by hash; emptied when ``limit`` words are held."""

    def __init__(self, limit: int):
        self.limit, self.keys, self.rows = limit, np.empty(0, np.uint64), np.empty(0, np.int64)

    def full(self) -> bool:
        return len(self.keys) >= self.limit

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each hash and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return self.rows[at], self.keys[at] == hashes

    def add(self, hashes: np.ndarray, first_row: int) -> None:
        """Number new words, given sorted by hash, from ``first_row`` on."""
        at = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, at, hashes)
        self.rows = np.insert(self.rows, at, np.arange(first_row, first_row + len(hashes)))
