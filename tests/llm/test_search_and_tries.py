"""Ranked search, the conversation trie and byte pairs against plain versions of the same results."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import tiktoken
from pyspark.sql import functions as F

from triplake.llm.byte_fold import byte_token_digests, decode_bytes, encode_bytes, merged_symbols, read_ranks
from triplake.llm.lexical_search import search_documents
from triplake.llm.prefix_trie import conversation_paths, prefix_nodes, with_shared_openings

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(documents, items, k):
    counts = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    holders, total = Counter(t for _, c in counts for t in c), sum(sum(c.values()) for _, c in counts)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    rows = []
    for item, own in asked.items():
        scores = []
        for doc, c in counts:
            length = 50 + 50 * sum(c.values()) * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                for t in own & c.keys())
            if score and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_search_ranks_like_a_full_scan(spark):
    rng = random.Random(4)
    words = ["the"] * 30 + ["École", "tax-i", "42", "_", "rare"] + [f"w{i}" for i in range(40)]
    documents = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(400)]
    documents += [(500, None), (501, ""), (502, documents[3][1]), (502, documents[3][1]), (None, "rare rare"), (503, "rare " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(20)] + [(20, None), (21, "missing"), (22, "rare"), (22, "école"), (22, "rare")]
    table = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as terms", "2 as score").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as doc_id")
    for k in (3, 50):
        assert sorted(map(tuple, search_documents(table, asked, k).collect())) == ranked(documents, items, k)
    assert search_documents(table.limit(0), asked).isEmpty() and search_documents(table, asked.limit(0)).isEmpty()


def trie(rows):
    """The nodes of rebuilt conversations, one set of members for each distinct beginning."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(found)] for conv, found in turns.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(own):
        taken = zlib.crc32(str(conv).encode()) % 9
        path = tuple(own.get(conv - conv % 5, [])[:taken] + own[conv][taken:])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv)
    below, nodes = {}, []
    for path in sorted(members, key=len, reverse=True):
        size = len(path[-1][1].encode()) if path else 0
        parts = [below[c] for c in children[path]]
        below[path] = (sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[path]) - 1) * size)
        digest = hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
        parent = members[path[:-1]][0] if path else None
        nodes.append((members[path][0], len(path), parent, len(members[path]), len(children[path]), *below[path], digest))
    return sorted(nodes, key=lambda n: n[:2])


def test_trie_has_every_beginning_once(spark):
    rng = random.Random(5)
    # made-up turns, so few that many conversations begin alike
    rows = [(c, t if t else None, rng.choice(["user", None]), rng.choice(["é", "b", None])) for c in range(300) for t in range(rng.choice([1, 2, 12]))]
    rows += [(c, 0, "user", "same") for c in range(1000, 1400)] + [(2000, t, "user", "long") for t in range(2000)] + [(None, 0, "user", "nobody")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as turns", "'x' as key")
    found = prefix_nodes(with_shared_openings(conversation_paths(table)))
    assert sorted(map(tuple, found.collect()), key=lambda n: n[:2]) == trie(rows)
    assert prefix_nodes(with_shared_openings(conversation_paths(table.limit(0)))).isEmpty()


def test_folded_merges_equal_the_library(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    signs = ["a", "the", "ing", " ", "  ", "\n", " ", "　", "'s", "'LL", "é", "中文", "😀", "½", "--", "\x00", "<|endoftext|>", "7"]
    texts = [None, "", "x" * 50_000, " " * 50_000 + "a", *("".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400))]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids", "'x' as words")
    found = sorted(map(tuple, byte_token_digests(table, ranks).collect()), key=str)
    expected = []
    for doc, text in rows:
        ids = library.encode_ordinary(text or "")
        digests = (hashlib.sha256(t).hexdigest() for t in (" ".join(map(str, ids)).encode(), (text or "").encode()))
        expected.append((doc, len(ids), *digests))
    assert found == sorted(expected, key=str)
    tokens = encode_bytes(table.limit(0), ranks)
    assert tokens.isEmpty() and decode_bytes(tokens, ranks).isEmpty()
    assert bytes(decode_bytes(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), ranks).first().text) == b""


def test_merges_search_no_positions(spark):
    """Spark leaves the search for a position by an exception, which is slow."""
    merges = str(merged_symbols(F.col("word"), F.col("pairs")))
    assert "array_min" in merges and "array_position" not in merges
