"""Secret scans: known credential forms, and strings that pass a randomness test battery.

A long string of mixed signs is compared with readable text. Repeated symbols
(the chi-squared statistic of its alphabet) and runs of one kind of sign give
the chance that text looks so random; serial correlation and the same
statistic against a uniform alphabet rule out ordered and lopsided strings.
What remains is chosen with a false-discovery rate per document that expects
more of short strings, on which the tests have little power.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.flat import FlatTexts, byte_table, text_chunks

#: ``keyword = value`` forms; the value must have at least ``MIN_ASSIGNED`` characters.
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGNMENT = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
MIN_ASSIGNED = 6
#: Access key ids.
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ACCESS_KEY = 20
#: Lower-case hexadecimal strings.
HEX = byte_table(range(0x30, 0x3A), range(0x61, 0x67))
MIN_HEX = 24
KINDS = ("assign", "access", "hex", "random")

#: Strings given to the randomness tests: their signs, least length and wanted false-discovery rate.
CODE = byte_table(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), list(b"+/_-="))
MIN_RANDOM = 20
FALSE_DISCOVERIES = 0.001
#: Readable text: chance that two letters agree, and that neighbours are of different kinds (digit, upper, lower case).
TEXT_AGREEMENT = 0.065
TEXT_CHANGE = 0.1
#: Letters that make up most of a text in European languages, and the share of all others.
COMMON_LETTERS = b"etaoinsrhldu"
TEXT_RARE = 0.2
#: Least p-value with which a string may still pass as random.
MIN_UNIFORM = 0.001

DIGIT = re.compile(rb"[0-9]")
WORD_START = re.compile(rb"[A-Z](?=[a-z])")
#: Kind of each sign (digit, upper, lower case) and the pairs in which it changes.
KIND = bytes(0x30 + (b > 0x39) + (b > 0x5F) for b in range(256))
KIND_CHANGES = (b"01", b"10", b"02", b"20", b"12", b"21")
#: What stands between equals signs, and parts of it in either base64 alphabet or in both.
VALUE = re.compile(rb"[^=]+")
PARTS = (re.compile(rb"[^+/=]+=*"), re.compile(rb"[^_=-]+=*"), re.compile(rb"[^+/_=-]+=*"))

#: Encodings by alphabet, the narrowest first.
ENCODINGS = {
    "hex": b"0123456789abcdef",
    "hex upper": b"0123456789ABCDEF",
    "letters": b"abcdefghijklmnopqrstuvwxyz",
    "base32": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": b"0123456789abcdefghijklmnopqrstuvwxyz",
    "base36 upper": b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64 url": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}


def _tail(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def is_uniform(code: bytes) -> bool:
    """Whether ``code`` may be random data in the narrowest encoding that holds every sign."""
    code = code.rstrip(b"=")
    alphabet = next((a for a in ENCODINGS.values() if not code.translate(None, a)), None)
    size = len(code)
    if alphabet is None or size < 2:
        return False
    values = np.array([alphabet.index(b) for b in code], float)
    counts, width = np.bincount(values.astype(int)), len(alphabet)
    # Chi-squared against a uniform alphabet, by Wilson and Hilferty's cube root.
    chi, free = width / size * float((counts**2).sum()) - size, width - 1
    uniform = _tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    spread = values.std()
    serial = float(np.corrcoef(values[:-1], values[1:])[0, 1]) if spread and values[:-1].std() and values[1:].std() else 1.0
    return uniform >= MIN_UNIFORM and 2 * _tail(abs(serial) * math.sqrt(size)) >= MIN_UNIFORM


def text_likeness(code: bytes, most: float = 1.0) -> float:
    """p-value of the hypothesis that ``code`` is readable text; 1 where it exceeds ``most`` or ``code`` can't be random data."""
    signs = code.rstrip(b"=")
    size = len(signs)
    if size < 2:
        return 1.0
    # The number of agreeing pairs and the number of runs, against text.
    agreeing, pairs = sum(n * (n - 1) for n in map(signs.count, set(signs))) / 2, size * (size - 1) / 2
    tests = [_tail((TEXT_AGREEMENT * pairs - agreeing - 0.5) / math.sqrt(TEXT_AGREEMENT * pairs))]
    if not DIGIT.search(signs):
        # Names join words by capitals and signs, which are no changes then; their letters tell them from random ones.
        signs = WORD_START.sub(lambda m: m[0].lower(), signs).translate(None, b"+/_-")
        letters = len(signs)
        rare = len(signs.lower().translate(None, COMMON_LETTERS))
        tests.append(_tail((rare - TEXT_RARE * letters - 0.5) / math.sqrt(max(letters, 1) * TEXT_RARE * (1 - TEXT_RARE))))
    kinds = signs.translate(KIND)
    changes, mean = sum(map(kinds.count, KIND_CHANGES)), TEXT_CHANGE * (size - 1)
    tests.append(_tail((changes - mean - 0.5) / math.sqrt(mean * (1 - TEXT_CHANGE))))
    # Fisher's combination of the tests.
    log = sum(math.log(max(p, 1e-90)) for p in tests)
    chance = min(1.0, math.exp(log) * sum((-log) ** k / math.factorial(k) for k in range(len(tests))))
    return chance if chance <= most and is_uniform(code) else 1.0


def random_strings(codes: list[bytes]) -> list[bool]:
    """Which strings of one document are random data (Benjamini and Hochberg, weighted by length)."""
    mean = sum(map(len, codes)) / max(len(codes), 1)
    # No string with a weighted p-value over FALSE_DISCOVERIES can pass.
    weighted = [text_likeness(c, FALSE_DISCOVERIES * len(c) / mean) * mean / len(c) for c in codes]
    passed = [p for rank, p in enumerate(sorted(weighted), 1) if p <= FALSE_DISCOVERIES * rank / len(codes)]
    return [bool(passed) and p <= passed[-1] for p in weighted]


class Covered:
    """What spans, sorted by their starts, cover; answers take time that grows with the logarithm of their number."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.starts = [a for a, _, _ in spans]
        self.ends = list(accumulate((b for _, _, b in spans), max))

    def free(self, start: int, end: int) -> bool:
        """Whether no span overlaps this one."""
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start


def without_overlaps(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that overlap none of those kept before them, sorted by their starts."""
    kept: list[tuple[int, int]] = []
    for a, b in spans:
        at = bisect_left(kept, (b,))
        if not at or kept[at - 1][1] <= a:
            insort(kept, (a, b))
    return kept


def candidate_strings(data: bytes, start: int, end: int, known: Covered) -> Iterator[tuple[int, int]]:
    """Strings of a run of ``CODE`` signs to test for randomness, outside the ``known`` spans.

    An equals sign that isn't padding at the end parts a name from its value.
    A value that is no random data as a whole, such as a path around a token,
    is cut at the signs of either base64 alphabet and at both; these parts
    may overlap.
    """
    padding = start + len(data[start:end].rstrip(b"="))
    for value in VALUE.finditer(data, start, end):
        a, b = value.span()
        if b == padding:
            b = end
        if b - a < MIN_RANDOM:
            continue
        parts = {m.span() for cut in PARTS for m in cut.finditer(data, a, b) if m.end() - m.start() >= MIN_RANDOM} - {(a, b)}
        whole = known.free(a, b)
        if whole and (not parts or is_uniform(data[a:b])):
            yield a, b
        else:
            yield from sorted(p for p in parts if known.free(*p))


def _keyword_matches(data: bytes) -> Iterator[re.Match]:
    """Leftmost non-overlapping assignments, tried only where a keyword stands."""
    lower, places = data.lower(), []
    for word in KEYWORDS:
        at = lower.find(word)
        while at >= 0:
            places.append(at)
            at = lower.find(word, at + 1)
    end = 0
    for at in sorted(places):
        if at >= end and (match := ASSIGNMENT.match(data, at)):
            end = match.end()
            yield match


def find_spans(texts: list[bytes]) -> dict[int, list[tuple[int, int, int]]]:
    """Spans of the texts that have any: start, kind (its place in ``KINDS``) and end, in bytes from the text's start."""
    flat = FlatTexts(texts)
    data = flat.data.tobytes()
    found = [(m.start(), 0, m.end()) for m in _keyword_matches(data) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(data) if len(m[0]) >= MIN_ACCESS_KEY]
    starts, ends = flat.runs(HEX)
    long = ends - starts >= MIN_HEX
    found += [(a, 2, b) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    starts, ends = flat.runs(CODE)
    long = ends - starts >= MIN_RANDOM
    starts, ends = starts[long], ends[long]

    by_text: dict[int, list[tuple[int, int, int]]] = {}
    place = lambda at: int(np.searchsorted(flat.bounds, at, "right")) - 1
    for span in sorted(found):
        by_text.setdefault(place(span[0]), []).append(span)
    covered = {text: Covered(spans) for text, spans in by_text.items()}
    codes: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(starts.tolist(), ends.tolist()):
        text = place(a)
        codes.setdefault(text, []).extend(candidate_strings(data, a, b, covered.get(text) or Covered([])))
    for i, spans in codes.items():
        passed = [s for s, random in zip(spans, random_strings([data[a:b] for a, b in spans])) if random]
        passed.sort(key=lambda s: (text_likeness(data[s[0] : s[1]]), s[0] - s[1], s))  # of overlapping parts the likeliest
        if passed:
            by_text[i] = sorted(by_text.get(i, []) + [(a, 3, b) for a, b in without_overlaps(passed)])
    return {i: [(a - flat.bounds[i], kind, b - flat.bounds[i]) for a, kind, b in spans] for i, spans in by_text.items()}


def in_code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans counted in code points instead of bytes."""
    if text.isascii():
        return [(int(a), kind, int(b)) for a, kind, b in spans]
    before = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return [(int(before[a]), kind, int(before[b])) for a, kind, b in spans]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_chunks(batches):
        found = find_spans(texts)
        spans = [in_code_points(t, found[i]) if i in found else [] for i, t in enumerate(texts)]
        counts = {f"n_{name}": pa.array([sum(k == kind for _, k, _ in s) for s in spans], pa.int64()) for kind, name in enumerate(KINDS[:3])}
        base = [hashlib.sha256(_joined([x for x in s if x[1] < 3]).encode()).hexdigest() for s in spans]
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **counts, "base_sha256": base, "spans": [_joined(s) for s in spans]})


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every whole text.

    Returns one row per row of ``documents``: doc_id; n_assign, n_access and
    n_hex, the matches of the known forms; base_sha256, the digest of their
    spans; spans, those and the random strings elsewhere in the text, written
    ``kind:start:end`` in code points and joined by commas in the order of
    start and kind. A null text counts as empty; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_scan_batches, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
