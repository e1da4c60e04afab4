"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. A corpus of T tokens has fewer
than sqrt(2T) + 1 distinct lengths, so the histogram always stays small. Its suffix sums give
totals, quantiles and truncation statistics for any context limit without rescanning the corpus.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.functions.values import total
from mergeline.llm.encoding import Encoder
from mergeline.llm.rows import with_running_total
from mergeline.llm.texts import apply_text_udf
from mergeline.sources.scratch import materialize

_BLOCK_BITS = 8


def with_token_counts(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, or 0 if the text is null or empty."""

    def count_tokens(texts: pa.Array) -> list[int]:
        return [len(encoder.encode(text)) for text in texts.to_pylist()]

    return docs.withColumn("n_tokens", apply_text_udf(count_tokens, "long"))


def compute_length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Count the ``documents`` for each ``n_tokens`` value, including duplicate rows."""
    lengths = with_token_counts(docs.select("text"), encoder)
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a histogram or a union of histograms. Empty input gives no rows.

    Each length gets the document and token counts of documents at least that long, the corpus
    totals, ``share_up_to`` (the fraction of documents at most that long) and ``truncated_tokens``
    (the tokens remaining if every document is truncated to that length).
    """
    merged = histogram.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    profile, _ = materialize(merged, "length-histogram")
    length = F.col("n_tokens")
    documents = F.col("documents")
    total_documents, total_tokens = (
        F.lit(value).cast("long")
        for value in profile.agg(total(documents), total(length * documents)).first()
    )
    longest_first = {
        "by": [],
        "block": -F.shiftright(length, _BLOCK_BITS),
        "order": [-length],
    }
    profile = with_running_total(profile, "longer", documents, **longest_first)
    profile = with_running_total(
        profile, "longer_tokens", length * documents, **longest_first
    )
    longer_documents = F.col("longer")
    longer_tokens = F.col("longer_tokens")
    return profile.select(
        length,
        documents,
        (longer_documents + documents).alias("documents_at_least"),
        (longer_tokens + length * documents).alias("tokens_at_least"),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
        ((total_documents - longer_documents) / total_documents).alias("share_up_to"),
        (total_tokens - longer_tokens + length * longer_documents).alias(
            "truncated_tokens"
        ),
    )


def compute_length_quantiles(profile: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    exploded = profile.withColumn(
        "share", F.explode(F.lit([float(share) for share in shares]))
    )
    candidates = exploded.filter(F.col("share_up_to") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(
    profile: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Return ``cut_documents``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``."""
    limit = F.col("context_limit")
    over_limit_documents, over_limit_tokens = (
        F.coalesce(
            F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum))), F.lit(0)
        )
        for suffix_sum in ("documents_at_least", "tokens_at_least")
    )
    lost_tokens = over_limit_tokens - limit * over_limit_documents
    exploded_limits = F.explode(F.lit(list(context_limits)).cast("array<long>"))
    return (
        profile.withColumn("context_limit", exploded_limits)
        .groupBy(limit)
        .agg(
            over_limit_documents.alias("cut_documents"),
            (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
