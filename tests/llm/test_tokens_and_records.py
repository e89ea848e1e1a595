"""Tokens, languages, vectors and web records: exact round trips, held-out accuracy and brute force."""

import base64
import glob
import gzip
import itertools
import os
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from triplake.llm import language_id, topk_search, warc
from triplake.llm.byte_pairs import count_tokens, decode_documents, encode_documents, read_vocabulary, token_digests
from triplake.llm.flat import NOT_BLANK, FlatTexts
from triplake.llm.language_id import LanguageScorer, identify_languages, learn_languages, learn_pieces, read_pieces
from triplake.llm.token_lengths import context_totals, length_histogram, length_quantiles, truncated_totals

ODD = [None, "", "   ", "a <|endoftext|>  b", "it's we'll ''s x'sit", "aaaaaaaaaaa  \n\n b \t c\n", "日本語 １２３ ½ x²", "\x1c\x1d a\x85b　c", "😀 é", "x" * 5000]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return read_vocabulary(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def test_ids_equal_the_public_library(documents, vocabulary):
    from tokenizers import Tokenizer

    frame = documents(list(enumerate(ODD)))
    tokens = encode_documents(frame, vocabulary)
    got = {r.doc_id: r.ids for r in tokens.collect()}
    encoded = Tokenizer.from_str(vocabulary.decode()).encode_batch([t or "" for t in ODD], add_special_tokens=False)
    assert [got[i] for i in range(len(ODD))] == [e.ids for e in encoded]
    assert {r.doc_id: r.text for r in decode_documents(tokens, vocabulary).collect()} == {i: t or "" for i, t in enumerate(ODD)}
    assert token_digests(documents([]), vocabulary).count() == 0


def test_context_totals(documents, vocabulary, spark):
    counts = spark.createDataFrame([(5,), (5,), (2,), (0,), (None,)], "n_tokens long")
    histogram = length_histogram(counts)
    totals = context_totals(histogram)
    assert [(r.context_limit, r.docs_within, r.kept_tokens, r.cut_tokens) for r in totals.collect()] == [(0, 1, 0, 12), (2, 2, 6, 6), (5, 4, 12, 0)]
    assert [tuple(r) for r in truncated_totals(histogram, [3, 9]).collect()] == [(3, 2, 8), (9, 0, 12)]
    assert [tuple(r) for r in length_quantiles(totals, [0.5, 1]).collect()] == [(0.5, 2), (1.0, 5)]
    assert context_totals(length_histogram(count_tokens(documents([]), vocabulary))).count() == 0


def test_rare_letters_leave_other_texts_as_they_are():
    """A long run of letters without pieces of their own, scored after much text was learned."""
    vocabulary = [b"an", b"en"] + [bytes([b]) for b in range(256)]
    much = [(" ".join(f"{a}{b}{c}{end}" for a in "bdfgklmprst" for b in "aeiou" for c in "bdfgklmprst") + " ").encode() * 400 for end in ("an", "en")]
    scorer = LanguageScorer(pickle.dumps((vocabulary, ["aa", "bb"], [learn_pieces([text], vocabulary) for text in much])))
    names, shares = scorer.predict(["\u1200\u13a0\u0f40".encode() * 40, b"ban dan", b"", b"ben den"])
    assert names[1:] == ["aa", "und", "bb"] and np.isfinite(shares).all()
    assert shares[1] == scorer.predict([b"ban dan"])[1][0] > 0.5


def test_long_runs_of_letters_are_cut_between_characters():
    texts = ["日本語" * 50, "a" * 63 + "é" * 40, "é" * 32 + " b", "", "x" * 64, "ab" + "ท" * 70]
    flat = FlatTexts([t.encode() for t in texts])
    starts, ends = language_id.letter_words(flat)
    words = [flat.data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert "".join(words) == "".join(texts).replace(" ", "") and max(len(w.encode()) for w in words) <= 67
    assert len(language_id.letter_words(FlatTexts([b"", b"1"]))[0]) == 0


def test_sums_equal_all_listed_segmentations():
    vocabulary = [b"ab", b"abc", b"bc", b"ca", b"cab"] + [bytes([b]) for b in range(256)]
    chances = np.random.default_rng(2).random((len(vocabulary) + 1, 2)) / 50
    chances[-1] = 0
    words = sorted({"".join(w) for n in range(1, 6) for w in itertools.product("abc", repeat=n)}, key=len, reverse=True)
    flat = FlatTexts([w.encode() for w in words])
    sizes = np.diff(flat.bounds) - 1
    offsets, found = language_id.Pieces(vocabulary).lattice(flat, flat.bounds[:-1], sizes)
    with np.errstate(divide="ignore"):
        got = np.exp(language_id.forward(offsets, sizes, found, np.log(chances))[offsets + sizes])

    def total(word):
        return sum(chances[i] * total(word[len(p) :]) for i, p in enumerate(vocabulary) if word.startswith(p)) if word else np.ones(2)

    assert np.allclose(got, [total(w.encode()) for w in words], rtol=1e-9)


def test_long_pieces_belong_to_the_vocabulary(tmp_path):
    word = "правительства".encode()
    (tmp_path / "ranks").write_bytes(base64.b64encode(word) + b" 0\n")
    vocabulary = read_pieces(str(tmp_path / "ranks"))
    assert vocabulary[0] == word and len(vocabulary) == 257
    assert learn_pieces([word + b" " + word], vocabulary)[0] > 0.05


def test_held_out_languages(spark, tokenizer_dir):
    """Made-up words from two sets of syllables stand for two languages."""
    draw = np.random.default_rng(2)
    sets = {"aa": ["the", "ing", "wh", "er", "and"], "bb": ["sch", "ung", "ein", "ich", "zu"]}
    make = lambda lang: " ".join("".join(draw.choice(sets[lang], 3)) for _ in range(12))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(frame.where("doc_id < 60"), read_pieces(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")))
    got = identify_languages(frame.where("doc_id >= 60"), model, ("doc_id", "lang")).collect()
    assert len(got) == 60 and sum(r.lang == r.lang_pred for r in got) >= 57 and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, "12 ½ !"), (3, "schung" * 400)], "doc_id long, text string")
    assert [(r.lang_pred, r.score > 0) for r in identify_languages(odd, model).collect()] == [("und", False), ("und", False), ("bb", True)]


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATES", 40)
    monkeypatch.setattr(topk_search, "QUERIES", 3)
    draw = np.random.default_rng(3)
    values = np.where(draw.random((150, 6)) < 0.5, 0, draw.normal(size=(150, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (950, [1.0, None]), (1000, [float("nan")])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in topk_search.top_k(frame.where("vec_id % 50 = 0"), frame).collect())
    whole, expected = np.floor(values.astype(float) * 256).astype(int), []
    for q in (0, 50, 100):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == expected
    assert topk_search.top_k(frame.limit(0), frame).count() == 0


def test_warc_round_trip(spark, tmp_path):
    page = '<html lang=en><title>A &amp; B</title><script>x<1</script><p>One<br>two <a href="/c?d&amp;e">link</a></p><!-- no -->'
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None), (None, "u\r\nv", "plain")], "page_id long, url string, html string")
    responses = warc.responses(pages, F.lit("2024-01-01 00:00:00").cast("timestamp"))
    made = warc.derivatives(responses)
    warc.write_warc(responses.unionByName(made), str(tmp_path / "out"))
    records = [r for f in glob.glob(str(tmp_path / "out" / "*.gz")) for r in warc.parse_warc(gzip.open(f).read())]
    assert len(records) == 9 and all(h["WARC-Block-Digest"] == warc.digest(b) for h, b in records)
    sources = {h["WARC-Record-ID"]: h for h, _ in records if h["WARC-Type"] == "response"}
    for headers, _ in records:
        if headers["WARC-Type"] != "response":
            source = sources[headers["WARC-Refers-To"]]
            assert headers["WARC-Source-Payload-Digest"] == source["WARC-Payload-Digest"] and headers["WARC-Date"] == source["WARC-Date"]
    blocks = {(r.page_id, r.headers["WARC-Type"]): r.block for r in made.collect()}
    assert blocks[1, "conversion"] == "A & B\nOne\ntwo link" and "outlink: /c?d&e" in blocks[1, "metadata"]
    direct = warc.page_derivatives(pages, F.lit("2024-01-01 00:00:00").cast("timestamp")).collect()
    assert {r.headers["WARC-Record-ID"]: r.block for r in direct} == {r.headers["WARC-Record-ID"]: r.block for r in made.collect()}
    assert blocks[2, "conversion"] == "" and blocks[None, "conversion"] == "plain"


def test_page_fields():
    page = "<html dir=ltr LANG='de-AT'><title lang=x>A &amp; B</TITLE><a class=x href=\"a>b\">1</a><A HREF=c d><a name=y><a href='e'>2 < 3</a><p"
    assert (warc.language(page), warc.title(page), list(warc.links(page))) == ("de-AT", "A &amp; B", ["a>b", "c", "e"])
    assert warc.plain_text("<title>A &amp; B</title><p>2 < 3<br>x > y <b>z</b><p class=") == "A & B\n2 < 3\nx > y z"
    assert (warc.language("<html"), warc.title("<title>x"), list(warc.links("<a href= ><a"))) == ("", "", [])


@pytest.mark.parametrize("piece", ["<p ", "<script ", "<title>", "<a ", "<a href=x ", "<html ", "<!-- ", "</script "])
def test_a_page_of_open_tags_is_read_once(piece):
    """Made up for the test; searching for each tag's end anew would take over ten minutes."""
    headers, block = warc.response(1, "u", piece * 500_000, "2024-01-01T00:00:00Z")
    assert len(warc.derive(headers, block)) == 2


def test_derivatives_of_empty_tables_and_other_columns(spark):
    captured = F.lit("2024-01-01 00:00:00").cast("timestamp")
    pages = spark.createDataFrame([(1, None, None, "x", "y"), (1, None, None, "x", "y")], "page_id long, url string, html string, headers string, block string")
    assert warc.page_derivatives(pages, captured).count() == 4 and warc.page_derivatives(pages.limit(0), captured).count() == 0


def test_pipeline(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert result.count() > 0 and result.where("not lossless").isEmpty()
    assert result.join(given, "doc_id", "left_anti").isEmpty()


def test_one_of_each_group_of_copies_stays(spark):
    words = [f"word{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, "  ".join(words)), (3, " ".join(words[:-1])), (None, "something else"), (1, "another text"), (4, None)]
    docs = spark.createDataFrame([(n, i, t, "en", "a", 1) for n, (i, t) in enumerate(rows)], ", ".join(
        f"{c} {'string' if c in ('text', 'lang', 'source') else 'long'}" for c in corpus_pipeline.COLUMNS))
    exact = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(r.row_id for r in exact.collect()) == [2, 3, 4, 5, 6]
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert sorted(r.row_id for r in near.collect()) == [2, 4, 5, 6]


def test_no_labels_give_no_language(spark, documents, tokenizer_dir):
    frame = documents([(1, "some text"), (2, None)], lang=None)
    model = learn_languages(frame, read_pieces(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")))
    assert {(r.doc_id, r.lang_pred, r.score) for r in identify_languages(frame, model).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}


def test_runs_in_a_text_of_256_bytes():
    for size in (254, 255, 256):  # with its end sign, the second fills a table of all byte values
        text = (b"ab1 " * 64)[:size]
        starts, ends = FlatTexts([text]).runs(NOT_BLANK)
        assert [text[a:b] for a, b in zip(starts, ends)] == text.split()
