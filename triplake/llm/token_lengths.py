"""Token totals for every context limit from one exact histogram of lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def length_histogram(counts: DataFrame) -> DataFrame:
    """Documents by encoded length: n_tokens, n_docs. Rows without a length are left out."""
    return counts.where("n_tokens is not null").groupBy(F.col("n_tokens").cast("long").alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit that equals some document's length keeps and cuts.

    Columns: context_limit; n_docs of exactly that length; docs_within and
    docs_over the limit; quantile, the share of documents within it;
    total_tokens of all documents; kept_tokens when longer documents are
    truncated to the limit; cut_tokens, the rest. An empty histogram gives no
    rows.

    The running sums read one row per distinct length. Lengths that differ
    add up, so a corpus of T tokens has fewer than sqrt(2 T) + 1 of them.
    """
    upto = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_docs") * F.col("n_tokens")
    sums = histogram.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        F.sum("n_docs").over(upto).alias("docs_within"),
        (F.sum("n_docs").over(whole) - F.sum("n_docs").over(upto)).alias("docs_over"),
        F.sum(tokens).over(upto).alias("tokens_within"),
        F.sum(tokens).over(whole).alias("total_tokens"),
    )
    kept = F.col("tokens_within") + F.col("docs_over") * F.col("context_limit")
    return sums.select(
        "context_limit", "n_docs", "docs_within", "docs_over",
        (F.col("docs_within") / (F.col("docs_within") + F.col("docs_over"))).alias("quantile"),
        "total_tokens", kept.alias("kept_tokens"), (F.col("total_tokens") - kept).alias("cut_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens kept under any given context limits: context_limit, docs_over, kept_tokens."""
    sums = [
        F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, F.col("n_docs"))), F.lit(0)).alias("docs_over"),
            F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias("kept_tokens"),
        )
        for limit in sorted(set(limits))
    ]
    return histogram.agg(F.array(*sums).alias("rows")).select(F.inline("rows"))


def length_quantiles(totals: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest context limit that holds each share of the documents whole: share, context_limit."""
    limits = [F.struct(F.lit(float(s)).alias("share"), F.min(F.when(F.col("quantile") >= s, F.col("context_limit"))).alias("context_limit")) for s in sorted(set(shares))]
    return totals.agg(F.array(*limits).alias("rows")).select(F.inline("rows"))
