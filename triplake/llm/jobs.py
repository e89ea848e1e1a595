"""Each operator applied to the whole tables of a folder.

Every job takes ``(spark, folder)`` and returns a DataFrame. Vocabulary files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import warc
from triplake.llm.byte_fold import byte_token_digests, read_ranks
from triplake.llm.byte_pairs import count_tokens, read_vocabulary, token_digests
from triplake.llm.exact_dedup import exact_duplicates
from triplake.llm.language_id import held_out, identify_languages, learn_languages, read_pieces
from triplake.llm.lexical_search import search_documents
from triplake.llm.license_scan import scan_licenses
from triplake.llm.near_dedup import near_duplicates
from triplake.llm.prefix_trie import conversation_paths, prefix_nodes, with_shared_openings
from triplake.llm.secret_scan import scan_secrets
from triplake.llm.source_mix import mix_sources
from triplake.llm.token_lengths import context_totals, length_histogram
from triplake.llm.topk_search import top_k

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
PIECES = "byte_bpe_multi_50k.tiktoken"


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters that are not held out."""
    documents = held_out(_documents(spark, folder))
    model = learn_languages(documents.where("not held_out"), read_pieces(vocabulary_file(PIECES)))
    return identify_languages(documents, model, ("doc_id", "held_out")).select("doc_id", "held_out", "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_documents(spark, folder))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents equal but for white space, and the one of each that stays."""
    return exact_duplicates(_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return scan_secrets(_documents(spark, folder))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens kept and cut under every context limit that equals some document's length."""
    counts = count_tokens(_documents(spark, folder), read_vocabulary(vocabulary_file(VOCABULARY)))
    return context_totals(length_histogram(counts))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of every document's tokens, and of the text they decode to."""
    return token_digests(_documents(spark, folder), read_vocabulary(vocabulary_file(VOCABULARY)))


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text conversion records of every page's response record."""
    captured = F.lit("2024-01-01 00:00:00").cast("timestamp")
    return warc.page_derivatives(spark.read.parquet(f"{folder}/pages.parquet"), captured)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mix_sources(_documents(spark, folder))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents and the one document of each that stays."""
    return near_duplicates(_documents(spark, folder))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct beginning of the conversations, after giving each family a shared opening."""
    paths = conversation_paths(spark.read.parquet(f"{folder}/conversations.parquet"))
    return prefix_nodes(with_shared_openings(paths))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that suit each benchmark item best."""
    return search_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of every document's byte-level tokens, and of the bytes they decode to."""
    return byte_token_digests(_documents(spark, folder), read_ranks(vocabulary_file(RANKS)))
