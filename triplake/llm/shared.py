"""Intermediate results that outlive lost executors."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and cut its lineage.

    Without a configured ``spark.checkpoint.dir`` (a local session), a new
    temporary folder is used.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``df`` of narrow rows, hinted for broadcasting if it has at most ``most``; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= most else df
