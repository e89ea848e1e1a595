"""Percentile grids and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def percentile_rank(pct: str | Column, n: str | Column) -> Column:
    """Rank (from 1) that percentile ``pct`` (0-100) selects among ``n`` sorted values.

    ``max(1, ceil(pct * n / 100))`` in exact integer arithmetic.
    """
    p = F.col(pct) if isinstance(pct, str) else pct
    m = F.col(n) if isinstance(n, str) else n
    return F.greatest(F.lit(1).cast("long"),
                      F.call_function("div", p.cast("long") * m + 99, F.lit(100).cast("long")))


def percent_labels(pct: str | Column) -> Column:
    """``'P'`` followed by the whole percent, such as ``P50`` or ``P100``."""
    p = F.col(pct) if isinstance(pct, str) else pct
    return F.concat(F.lit("P"), p.cast("int").cast("string"))
