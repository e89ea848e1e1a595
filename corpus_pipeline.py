"""A training corpus from raw documents, in five stages.

Each stage takes what the previous one kept, writes its result as Parquet and
hands the written table on, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.byte_pairs import encode_and_verify, read_vocabulary
from triplake.llm.exact_dedup import exact_duplicates
from triplake.llm.jobs import PIECES, VOCABULARY, vocabulary_file
from triplake.llm.language_id import UNKNOWN, identify_languages, learn_languages, read_pieces
from triplake.llm.near_dedup import near_duplicates
from triplake.llm.shared import broadcast_if_small, checkpointed
from triplake.llm.source_mix import mixed_texts

#: ``row_id`` is numbered by the first stage and unique, whatever the documents' own ids.
COLUMNS = ("row_id", "doc_id", "text", "lang", "source", "n_chars")


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be found; fill in missing language labels."""
    model = learn_languages(docs, read_pieces(vocabulary_file(PIECES)))
    numbered = docs.withColumn("row_id", F.monotonically_increasing_id())
    named = identify_languages(numbered, model, COLUMNS).where(F.col("lang_pred") != UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``decide`` (row number as doc_id, text) drops, so that repeated rows and ids do no harm."""
    decisions = decide(docs.select(F.col("row_id").alias("doc_id"), "text"))
    dropped = checkpointed(decisions.where("not kept").select(F.col("doc_id").alias("row_id")))
    return docs.select(*COLUMNS).join(broadcast_if_small(dropped), "row_id", "left_anti").select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return _kept(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates."""
    return _kept(docs, near_duplicates)


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take or repeat text in blocks of words so that each source has its target share of words.

    A document of which only some blocks are taken gives a row for each stretch of them.
    """
    mixed = mixed_texts(docs.select(*COLUMNS), "row_id")
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, ids, n_tokens, and whether they decode to the same text."""
    return encode_and_verify(docs, read_vocabulary(vocabulary_file(VOCABULARY)))


STAGES = [
    ("language identification", name_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", weigh_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result stays in the shared folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-")
    folder = f"{shared}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
