"""Token counts of a corpus for every context limit, from one exact histogram of lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Per length that occurs in ``n_tokens``: what a limit of so many tokens means for the corpus.

    ``documents`` have just that length.  ``documents_over`` are longer,
    ``tokens_whole`` is the total of those that fit, ``tokens_truncated`` the total when
    longer ones are cut at the limit, and ``share_within`` the share of documents that fit,
    so the least length with a share of q or more is the q-quantile.  Rows without a
    length are not counted.  The running sums go over one row for each length.
    """
    counts = lengths.where("n_tokens IS NOT NULL").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_tokens") * F.col("documents")
    totals = counts.agg(F.sum("documents").alias("all_documents"), F.sum(tokens).alias("all_tokens"))
    summed = counts.select(
        "n_tokens",
        "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_over"),
    )
    whole = F.col("all_tokens") - F.col("tokens_over")
    return summed.join(F.broadcast(totals)).select(
        "n_tokens",
        "documents",
        "documents_over",
        whole.alias("tokens_whole"),
        (whole + F.col("n_tokens") * F.col("documents_over")).alias("tokens_truncated"),
        (1 - F.col("documents_over") / F.col("all_documents")).alias("share_within"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """The tokens left when every document is cut at ``limit``, which need not be a length that occurs."""
    return histogram.agg(
        F.coalesce(F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("documents")), F.lit(0)).alias("tokens")
    )
