"""Operators on documents against brute-force versions, with null, empty, long, tied and repeated rows."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from triplake.llm.exact_dedup import combine, exact_duplicates, fingerprint, part_hash
from triplake.llm.license_scan import NOTICES, PHRASES, scan_licenses
from triplake.llm.near_dedup import near_duplicates
from triplake.llm.secret_scan import Covered, find_spans, random_strings, scan_secrets, without_overlaps
from triplake.llm.source_mix import draw_shards, mix_sources, permute, share_targets

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("tan", "ber", "dol", "fin", "gar", "hep")]
OPERATORS = [exact_duplicates, near_duplicates, scan_licenses, scan_secrets, mix_sources]


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_rows_and_empty_tables(documents, operator):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "é ½ 日本"), (5, prose(1, 60_000)), (6, "a b"), (6, "a b"), (None, "a b"), (7, "a b", None)]
    assert operator(documents(rows)).count() == len(rows)
    assert operator(documents([])).count() == 0


def test_exact_duplicates_keep_the_longest_text(documents):
    rows = [(5, "a b c"), (2, "a bc"), (3, "ab\tc "), (9, "abc"), (4, "abd"), (1, None), (8, " ")]
    got = {r.doc_id: r for r in exact_duplicates(documents(rows)).collect()}
    assert [got[i].keep_id for i in (5, 2, 3, 9, 4, 1, 8)] == [3, 3, 3, 3, 4, 8, 8]
    assert [got[i].group_size for i in (5, 4, 1)] == [4, 1, 2] and {i for i in got if got[i].kept} == {3, 4, 8}
    assert got[5].text_sha256 == hashlib.sha256(b"abc").hexdigest()


def test_texts_with_one_fingerprint_are_compared(documents):
    """The two texts were searched for: they differ, yet have the same length and fingerprint."""
    one, other = "hajnirwbxlslmhahyylzktbt", "yznrtfdstagsakrnjinbskvt"
    assert fingerprint(one.encode())[0] == fingerprint(other.encode())[0]
    rows = [(1, one), (2, other), (3, other[:5] + " " + other[5:]), (4, one), (5, "else"), (6, "el se")]
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(documents(rows)).collect()}
    assert got == {1: (1, 2), 4: (1, 2), 2: (3, 2), 3: (3, 2), 5: (6, 2), 6: (6, 2)}


def test_exact_duplicates_equal_brute_force(documents):
    pick = random.Random(8)
    rows = [(i, "".join(pick.choices("ab \t\x0b\u00a0", k=pick.randrange(6))) or None) for i in range(400)]
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    want = {}
    for i, _ in rows:
        group = [(-len(t or ""), j) for j, t in rows if bare[j] == bare[i]]
        want[i] = (min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(bare[i].encode()).hexdigest())
    got = exact_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_fingerprints_compose():
    data = np.random.default_rng(1).integers(0, 256, 30_000).astype(np.uint8)
    for cut in (1, 4096, 17_000):
        assert (combine(part_hash(data[:cut]), part_hash(data[cut:]), len(data) - cut) == part_hash(data)).all()
    long = data.tobytes() * 80
    assert fingerprint(long)[0] == fingerprint(bytes(bytearray(long)))[0] != fingerprint(long[:-1])[0]
    assert fingerprint(b"\0")[0] != fingerprint(b"\0\0")[0]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    """Smallest id reachable over links, by comparing all pairs."""
    sets, found = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_equal_brute_force(documents):
    """Copies of one text with a few to many changed words, so that some are linked only through others."""
    source, rows = prose(3, 120).split(), [(500, prose(4, 90)), (501, prose(4, 90) + " end"), (502, "one two"), (503, "one two"), (504, "two one")]
    for i in range(80):
        copy, pick = list(source), random.Random(i)
        for _ in range(i % 8):
            copy[pick.randrange(len(copy))] = f"new{i}"
        rows.append((i, " ".join(copy)))
    got = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == components(rows)
    assert all(got[i].n_shingles == len(shingles(t)) and got[i].kept == (got[i].component_id == i) for i, t in rows)


def test_licences(documents):
    notice = next(text for text, label in NOTICES.items() if label == "bsd").split()
    changed = notice[:10] + ["also"] + notice[10:]
    rows = [
        (1, "Under the MIT License. under the mit-license! CC-BY NC"), (2, " ".join(changed)), (3, " ".join(notice[:9])),
        (4, "licensed under the GNU General Public License, version 3"), (5, "apache license version 22"),
    ]
    got = {r.doc_id: r for r in scan_licenses(documents(rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 0, 8, "cc-by-nc,mit")
    assert [got[i].labels for i in range(2, 6)] == ["bsd", "", "gpl-3", ""]
    assert got[2].n_base == 0 and got[2].first_word is None and 0.7 <= got[2].score < 1 and got[3].score == 0


def test_licence_headers_are_told_apart(documents):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation {}"
    texts = {
        header.format("", 3): "gpl-3", header.format("", 2): "gpl-2", header.format("Affero", 3): "agpl-3", header.format("Lesser", "2.1"): "lgpl-2.1",
        "Covered by the Mozilla Public License, version 2.0.": "mpl-2", "the Mozilla Public License, version 1.1": "", mit.format("papers"): "mit",
        "Licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License": "cc-by-nc",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "",
        "We read the GNU General Public License with a lawyer, and the free software foundation": "",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(documents(list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_licence_phrases_equal_brute_force(documents):
    pick, parts = random.Random(6), ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by-nc", "é", "under the mit license", "CC by nc"]
    rows = [(i, pick.choice([" ", ", "]).join(pick.choices(parts, k=pick.randrange(40)))) for i in range(300)]
    got = {r.doc_id: r for r in scan_licenses(documents(rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in found]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in found}))


def test_secrets(documents):
    """All credentials here are made up for the test."""
    key, digest, code = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "x9TqLr2VbNw8ZkPd5HsYj3Gm"
    text = f"é api_key: '{code}' {key} PASSWORD=abc {digest} {code[::-1]}"
    row = scan_secrets(documents([(1, text)])).first()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)
    spans = [(kind, text[int(a) : int(b)]) for kind, a, b in (s.split(":") for s in row.spans.split(","))]
    assert spans == [("assign", f"api_key: '{code}"), ("access", key), ("hex", digest), ("random", code[::-1])]


def random_spans(text):
    return [text[a:b] for a, kind, b in find_spans([text]).get(0, []) if kind == 3]


def test_random_values_are_found_inside_names_urls_and_paths():
    """All credentials here are made up for the test."""
    code, padded = b"x9TqLr2VbNw8ZkPd5HsYj3Gm", b"k3Vt9XzQm1Rf7LwB2nYc8g=="
    assert random_spans(b"AWS_SECRET_ACCESS_KEY=" + code + b" STRIPE_KEY=" + padded) == [code, padded]
    assert random_spans(b"https://a.io/my-files/get?id=4&sig=" + code + b"&page=main") == [code]
    assert random_spans(b"https://a.io/my-files/download/" + code + b"/main_page") == [code]


def test_long_encoded_data_is_one_random_string():
    data = base64.b64encode(random.Random(5).randbytes(9000))
    assert random_spans(b"see " + data + b" end") == [data]


def test_random_letters_are_found_without_a_digit():
    """All credentials here are made up for the test."""
    codes = [b"xQTqLrKVbNwJZkPdMHsYjRGm", b"qzxkvwpjgbyfmqxhzkwvjcpgxbqzfkwy", b"QZXKVWPJGBYFMQXHZKWVJCPGXBQZFKWYVJXQ"]
    assert [random_spans(b"key " + code) for code in codes] == [[code] for code in codes]
    plain = [b"getElementByIdThenReturnTheValue", b"AbstractSingletonProxyFactoryBean", b"state-of-the-art-solutions", b"MAXIMUM_NUMBER_OF_RETRIES", b"Rindfleischetikettierungsgesetz"]
    assert not any(random_spans(name) for name in plain)


def test_overlaps_equal_brute_force():
    pick = random.Random(4)
    for _ in range(300):
        spans = [(a, a + pick.randrange(1, 9)) for a in pick.choices(range(60), k=pick.randrange(12))]
        apart = lambda s, others: all(s[1] <= a or s[0] >= b for a, b in others)
        kept = []
        for s in spans:
            kept += [s] if apart(s, kept) else []
        assert without_overlaps(spans) == sorted(kept)
        covered = Covered([(a, 0, b) for a, b in sorted(spans)])
        assert all(covered.free(a, a + 3) == apart((a, a + 3), spans) for a in range(60))


def test_a_list_of_a_hundred_thousand_digests_is_scanned():
    """Digests made up for the test; comparing each with all others would take minutes."""
    text = b"\n".join(hashlib.md5(b"%d" % i).hexdigest().encode() for i in range(100_000))
    assert len(find_spans([text])[0]) == 100_000


def test_readable_strings_are_not_random():
    plain = [b"getElementById2ThenReturnTheValue", b"user_name_of_the_account_1", b"2024-01-15-meeting-notes-final", b"abcdefghijklmnopqrstuvwxyz0123456789", b"aaaaaaaaaaaaaaaaaaaaaaa1"]
    assert not any(random_strings(plain)) and random_strings([]) == []


def test_mixing(documents):
    rows = [(i, prose(i, 20 + i % 50), ("a", "b", None)[i % 7 % 3]) for i in range(300)]
    frame = documents(rows)
    got = mix_sources(frame).toPandas().set_index("doc_id").sort_index()
    assert got.equals(mix_sources(frame.repartition(3)).toPandas().set_index("doc_id").sort_index())
    source = got.index.map(lambda i: str(rows[i][2]))
    assert ((got.groupby(source).taken.sum() - got.groupby(source).target.first()).abs() <= 128).all()
    assert (got.taken <= 3 * got["size"]).all() and got.taken.max() > 0


def test_mixed_texts_meet_the_targets_with_few_long_documents(spark):
    rows = [(1, None, prose(1, 9000), "a"), (2, 5, " é\n" + prose(2, 3000) + " ", "b"), (3, 5, prose(3, 40), "b"), (4, 6, None, "a"), (5, 7, " ", "b")]
    docs = spark.createDataFrame([(*r, "en", 0) for r in rows], "row_id long, doc_id long, text string, source string, lang string, n_chars long")
    targets = {r.source_size: r.target for r in mix_sources(docs.withColumn("doc_id", F.col("row_id"))).collect()}
    got = corpus_pipeline.weigh_sources(spark, docs, "").collect()
    texts = {r[0]: r[2] for r in rows}
    assert all(r.text in texts[r.row_id] and r.n_chars == len(r.text) for r in got)
    for source, size in (("a", 9000), ("b", 3041)):
        assert abs(sum(len(r.text.split()) for r in got if r.source == source) - targets[size]) <= 128
    assert sum(r.text == texts[2] for r in got) >= 2


def test_targets_shards_and_permutations():
    assert share_targets([10, 100, 0], [1, 1, 1]) == [30.0, 80.0, 0.0] and share_targets([], []) == []
    assert (draw_shards([7, 0, 1000], 64, 1).sum(0) == [7, 0, 1000]).all() and len(draw_shards([0], 64, 1)) == 0
    for size in (1, 2, 5, 1000):
        assert sorted(permute(np.arange(size), size, np.zeros(size, np.uint64))) == list(range(size))
