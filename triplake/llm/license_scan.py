"""Licence scans by diagonal voting.

Every k consecutive words of a document are hashed and joined to the places
of the same words in licence templates. A template copied into a document
puts its matches on one diagonal (document position minus template
position); inserted or missing words move the rest to a neighbouring one.
Diagonals with few votes are chance matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.flat import ALPHANUMERIC, FlatTexts, rolling, text_chunks

#: Words in a matched sequence.
GRAM = 3
#: Words that may be missing or inserted between two parts of one notice.
MAX_SHIFT = 4
#: Share of a notice's word sequences that must be found.
MIN_COVERAGE = 0.7

#: Phrases that state a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or binding sentences of common licence notices. Three words in
#: brackets tell a licence from its relatives and must be found themselves.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses [license 2 0]": "apache-2",
    "licensed under the [apache license version] 2 0": "apache-2",
    "licensed under the [gnu general public] [license version 2]": "gpl-2",
    "licensed under the [gnu general public] [license version 3]": "gpl-3",
    "under the terms of the [gnu general public] license as published by the free software foundation [either version 2] of the license or at your option any later version": "gpl-2",
    "under the terms of the [gnu general public] license as published by the free software foundation [either version 3] of the license or at your option any later version": "gpl-3",
    "under the terms of the gnu [lesser general public] license as published by the free software foundation [either version 2] 1 of the license or at your option any later version": "lgpl-2.1",
    "under the terms of the gnu [lesser general public] license as published by the free software foundation [either version 3] of the license or at your option any later version": "lgpl-3",
    "under the terms of the gnu [affero general public] license as published by the free software foundation [either version 3] of the license or at your option any later version": "agpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the [mozilla public license] [v 2 0]": "mpl-2",
    "[mozilla public license] [version 2 0]": "mpl-2",
    "licensed under a creative commons [attribution noncommercial 3] 0 unported license": "cc-by-nc",
    "licensed under a creative commons [attribution noncommercial 4] 0 international license": "cc-by-nc",
}


def _word_sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``GRAM`` consecutive words and, per text, the bounds of its words.

    Sequences that cross into the next text are for the caller to leave out.
    """
    flat = FlatTexts(texts, lower=True)
    starts, ends = flat.runs(ALPHANUMERIC)
    return rolling(flat.hashes(starts, ends), GRAM).view(np.int64), flat.per_text(starts)


def _sequence_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_chunks(batches):
        hashes, bounds = _word_sequences(texts)
        words = np.diff(bounds)
        # Each text also sends one zero, after its own sequences, so that texts without a match stay.
        own = np.maximum(words - GRAM + 1, 0)
        ends = np.cumsum(own + 1)
        grams = np.zeros(ends[-1], np.int64)
        inside = np.ones(len(grams), bool)
        inside[ends - 1] = False
        place = np.flatnonzero(inside)
        grams[place] = hashes[place + np.repeat(bounds[:-1] - (ends - own - 1), own)]
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(grams))
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "row": part.column("row"), "n_words": words, "grams": lists})


def template_positions(spark: SparkSession) -> DataFrame:
    """Word sequences of all templates with their positions; a few hundred rows, fixed by the lists above."""
    rows = [(0, "", "", False, 0, 1, [])]
    for text, label in (PHRASES | NOTICES).items():
        hashes = _word_sequences([text.encode()])[0].tolist()
        telling = [hashes.index(_word_sequences([words.encode()])[0][0]) for words in re.findall(r"\[(.*?)\]", text)]
        rows += [(h, text, label, text in PHRASES, at, len(hashes), telling) for at, h in enumerate(hashes)]
    return spark.createDataFrame(rows, "gram long, template string, label string, base boolean, at int, length int, telling array<int>")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Words are runs of digits, letters a-z (A-Z in lower case) and non-ASCII
    characters; a null text has none. Returns one row per row of
    ``documents``: doc_id, n_words, n_base (places where a phrase of
    ``PHRASES`` stands word for word), first_word and last_word (their
    smallest and largest start, else null), base_labels, labels (also those
    of ``NOTICES``; comma-joined) and score, the best share of a template
    found. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("row"))
    grams = rows.mapInArrow(_sequence_batches, "doc_id long, row long, n_words long, grams array<long>")
    placed = grams.select("doc_id", "row", "n_words", F.posexplode("grams").alias("place", "gram"))
    found = placed.join(F.broadcast(template_positions(documents.sparkSession)), "gram")
    diagonal = F.when(F.col("template") == "", 0).otherwise(F.col("place") - F.col("at"))

    votes = (
        found.groupBy("row", "doc_id", "n_words", "template", "label", "base", "length", "telling", diagonal.alias("diagonal"))
        .agg(F.collect_set("at").alias("seen"))
    )
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(by_template) > MAX_SHIFT).cast("int")
    notices = votes.withColumn("apart", F.coalesce(apart, F.lit(0)))
    notices = notices.withColumn("span", F.when(F.col("base"), F.col("diagonal")).otherwise(F.sum("apart").over(by_template)))
    spans = (
        notices.groupBy("row", "doc_id", "n_words", "template", "label", "base", "length", "telling", "span")
        .agg(F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"), F.min("diagonal").alias("start"))
        .withColumn("share", F.size("seen") / F.col("length"))
    )
    base = F.col("base") & (F.col("share") == 1)
    told = F.size(F.array_except("telling", "seen")) == 0
    notice = ~F.col("base") & (F.col("template") != "") & (F.col("share") >= MIN_COVERAGE) & told
    names = lambda kept: F.array_join(F.sort_array(F.collect_set(F.when(kept, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"),
        names(base | notice).alias("labels"),
        F.coalesce(F.max(F.when(base | notice, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
