"""Byte-level BPE encoding and decoding in Spark's own functions.

A word is a string with one character per symbol: at first one per byte, later
one per merged piece, numbered by rank. A fold looks up all neighbouring pairs
in the rank map and merges the lowest, until none is left. The most frequent
words are encoded once for all texts; a text's other words are encoded where
they stand. Decoding joins the pieces' bytes. No Python runs in the tasks.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.shared import checkpointed

#: White space as Unicode has it; Java's ``\s`` is ASCII only.
BLANK = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: What merges never cross: contractions, runs of letters, numbers or signs with one space before them, white space.
WORD = rf" ?\p{{L}}+|'(?:[stmd]|re|ve|ll)| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
#: A merged piece is the character this far above its rank; the characters below 256 are bytes.
FIRST = 0x10000
#: At most so many words of at most so many bytes are encoded beforehand and sent to every task.
FREQUENT = 1 << 19
FREQUENT_BYTES = 64
ENCODING_TASKS = 64
PAIR_MAPS = 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every piece in a file with one base-64 piece and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in file if line.strip())}


@contextmanager
def constants(*rows: DataFrame) -> Iterator[list[Column]]:
    """The only value of each DataFrame as a constant of the queries built inside the block.

    Functions over arrays take no subqueries, so session variables carry the
    values; a query keeps them after the block.
    """
    spark, names = rows[0].sparkSession, [f"constant_{uuid.uuid4().hex}" for _ in rows]
    for name, row in zip(names, rows):
        spark.sql(f"DECLARE VARIABLE {name} {row.schema[0].dataType.simpleString()}")
    try:
        for name, row in zip(names, rows):
            spark.sql(f"SET VARIABLE {name} = (SELECT * FROM {{row}})", row=row)
        yield [F.expr(name) for name in names]
    finally:
        for name in names:
            spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def _symbol(piece: bytes, ranks: dict[bytes, int]) -> str:
    return chr(piece[0]) if len(piece) == 1 else chr(FIRST + ranks[piece])


def lookup_maps(entries: DataFrame, count: int) -> DataFrame:
    """``entries`` (distinct key, value) as ``count`` short maps in one row; a key's map is the one of its hash.

    Spark searches a map from its beginning, so one map of all entries would be slow.
    """
    filled = entries.groupBy(F.pmod(F.hash("key"), F.lit(count)).cast("long").alias("id")).agg(F.collect_list(F.struct("key", "value")).alias("entries"))
    rows = entries.sparkSession.range(count).join(filled, "id", "left")
    return rows.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "entries"))), lambda row: F.map_from_entries(row["entries"])).alias("maps"))


def looked_up(maps: Column, count: int, key: Column) -> Column:
    """The value of ``key`` in ``count`` maps, or null."""
    return maps[F.pmod(F.hash(key), F.lit(count))][key]


def rank_map(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """The piece that each pair of symbols merges into, followed by the pair, as lookup maps."""
    pairs = (
        (pair := _symbol(piece[:cut], ranks) + _symbol(piece[cut:], ranks), _symbol(piece, ranks) + pair)
        for piece in ranks for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks)
    return lookup_maps(spark.createDataFrame(pairs, "key string, value string"), PAIR_MAPS)


def merged_symbols(word: Column, pairs: Column) -> Column:
    """The symbols that are left of a word after all merges."""

    def merge(state: Column, _step: Column) -> Column:
        symbols = F.split(state["symbols"], "")
        count = F.size(symbols) - 1
        neighbours = F.zip_with(F.slice(symbols, 1, count), F.slice(symbols, 2, count), lambda left, right: F.concat(left, right))
        pieces = F.transform(neighbours, lambda pair: looked_up(pairs, PAIR_MAPS, pair))

        def replaced(lowest: Column) -> Column:
            merged = F.replace(state["symbols"], F.substring(lowest, 2, 2), F.substring(lowest, 1, 1))
            return F.struct(F.coalesce(merged, state["symbols"]).alias("symbols"), lowest.isNotNull().alias("more"))

        # the lowest piece brings its pair along: array_position throws an exception for every find, which is slow
        return F.when(state["more"] & (F.length(state["symbols"]) > 1), F.transform(F.array(F.array_min(pieces)), replaced)[0]).otherwise(state)

    start = F.struct(F.decode(word.cast("binary"), "ISO-8859-1").alias("symbols"), F.lit(True).alias("more"))
    return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start, merge, lambda state: state["symbols"])


def symbol_ids(symbols: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a string of symbols."""
    bytes_ids = F.array(*(F.lit(ranks[bytes([b])]) for b in range(256)))
    codes = F.transform(F.split(symbols, ""), F.ascii)
    ids = F.transform(codes, lambda code: F.when(code < FIRST, F.get(bytes_ids, code)).otherwise(code - FIRST))
    return F.when(symbols == "", F.array().cast("array<int>")).otherwise(ids)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null one."""
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD), F.lit(0))


def frequent_words(words: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The distinct words (column word) that occur most often, at most ``most`` of them."""
    counts = checkpointed(words.where(F.octet_length("word") <= FREQUENT_BYTES).groupBy("word").agg(F.count("*").alias("n")))
    level = F.floor(F.log2("n") * 4)
    sizes = {row.level: row.words for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect()}
    total, least = 0, 1 << 62
    for found in sorted(sizes, reverse=True):
        total += sizes[found]
        if total > most:
            break
        least = found
    return counts.where(level >= least).select("word")


def encode_bytes(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text: doc_id, ids.

    ``ranks`` gives every piece's rank, which is its id, and holds every single
    byte. A null text counts as empty and has no ids. Rows that repeat are
    encoded like others; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), words_of(F.col("text")).alias("words"))
    with constants(rank_map(spark, ranks)) as (pairs,):
        # a few hundred thousand short words: too small for Spark to spread by itself, but long to encode
        frequent = frequent_words(texts.select(F.explode("words").alias("word"))).repartition(ENCODING_TASKS)
        known = checkpointed(frequent.select(F.col("word").alias("key"), merged_symbols(F.col("word"), pairs).alias("value")))
        count = 1 << max(0, known.count() - 1).bit_length()
        with constants(lookup_maps(known, count)) as (maps,):
            symbols = F.transform("words", lambda word: F.coalesce(looked_up(maps, count, word), merged_symbols(word, pairs)))
            merged = texts.select("doc_id", F.array_join(symbols, "").alias("symbols"))
            return merged.select("doc_id", symbol_ids(F.col("symbols"), ranks).alias("ids"))


def decode_bytes(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes that token ids stand for: doc_id, text (binary), and the other columns of ``tokens``. Null ids give none."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    with constants(tokens.sparkSession.createDataFrame([(pieces,)], "pieces array<binary>")) as (table,):
        # As strings, because only these can be joined in one pass; their bytes stay as they are.
        text = F.array_join(F.transform("ids", lambda i: F.get(table, i).cast("string")), "").cast("binary")
        return tokens.select("doc_id", *(c for c in tokens.columns if c not in ("doc_id", "text")), F.coalesce(text, F.lit(b"")).alias("text"))


def byte_token_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces), decoded_sha256."""
    decoded = decode_bytes(encode_bytes(documents, ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
