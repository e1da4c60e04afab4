"""Exact deduplication against an index of previously seen digests.

Texts are duplicates if they are identical after removing ASCII whitespace; null text is treated as
empty. The canonical row (``winner``) is the one with the most code points, then the smallest id,
with null ids last. If rows are fully identical, exactly one is kept.

Only digests are shuffled, and they are aggregated map-side, so each distinct text needs a single
``DigestIndex`` lookup regardless of its number of copies. Indexed digests get their canonical row
from the matching slot, and the rest form new duplicate groups.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.llm.digest_index import DigestIndex
from mergeline.llm.rows import document_key, select_documents_by_key
from mergeline.llm.texts import apply_text_udf
from mergeline.operators.joins import lookup_join
from mergeline.sources.scratch import materialize

_WHITESPACE_BYTES = b" \t\n\v\f\r"


def build_history_index(
    docs: DataFrame, previous: DigestIndex | None = None
) -> DigestIndex:
    """Index ``docs``, merging in a ``previous`` index whose canonical rows take precedence."""
    digests, _ = _compute_digests(docs)
    entries = _group_by_digest(digests, F.lit(True))
    if previous is None:
        return DigestIndex.build(entries)
    combined = (
        previous.entries()
        .withColumn("age", F.lit(1))
        .union(entries.withColumn("age", F.lit(0)))
    )
    return DigestIndex.build(
        combined.groupBy("text_sha256").agg(
            F.max_by("winner", "age").alias("winner"), F.sum("copies").alias("copies")
        )
    )


def find_duplicates(docs: DataFrame, history: DigestIndex | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    A text found in ``history`` retains its existing canonical row: none of its new rows are kept,
    and ``group_size`` counts both old and new rows. Without a history, the older half of ``docs``
    (by id) is indexed instead and newer rows can still become canonical, so the result is the same
    as grouping all rows at once.
    """
    digests, n_rows = _compute_digests(docs)
    joined = lookup_join(
        digests,
        _resolve_duplicate_groups(digests, n_rows, history),
        ["text_sha256"],
        "inner",
    )
    return joined.select(
        "locator.key.doc_id",
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("is_open") & (F.col("locator") == F.col("winner"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, history: DigestIndex | None = None) -> DataFrame:
    """Return the input rows that ``find_duplicates`` marks as ``kept``, unchanged."""
    canonical_rows = _resolve_duplicate_groups(*_compute_digests(docs), history).filter(
        "is_open"
    )
    return select_documents_by_key(docs, canonical_rows.select("winner.key"))


def _hash_with_lengths(texts: pa.Array) -> list[tuple[str, int]]:
    return [
        (
            sha256(text.encode().translate(None, _WHITESPACE_BYTES)).hexdigest(),
            len(text),
        )
        for text in texts.to_pylist()
    ]


def _compute_digests(docs: DataFrame) -> tuple[DataFrame, int]:
    """Materialize each row's ``text_sha256`` and unique ``locator``, and also return the row count.

    The row with the smallest locator in a duplicate group is the canonical one.
    """
    hashed = docs.select(
        document_key().alias("key"),
        apply_text_udf(_hash_with_lengths, "struct<sha256:string, n_chars:long>").alias(
            "text"
        ),
    )
    locator = F.struct(
        (-F.col("text.n_chars")).alias("shortness"),
        "key",
        F.monotonically_increasing_id().alias("row"),
    )
    digests = hashed.select(
        F.col("text.sha256").alias("text_sha256"), locator.alias("locator")
    )
    return materialize(digests, "digests")


def _group_by_digest(digests: DataFrame, condition: Column) -> DataFrame:
    """Aggregate ``winner`` and ``copies`` for every digest, over rows matching ``condition``."""
    return digests.groupBy("text_sha256").agg(
        F.min(F.when(condition, F.col("locator"))).alias("winner"),
        F.count_if(condition).alias("copies"),
    )


def _resolve_duplicate_groups(
    digests: DataFrame, n_rows: int, history: DigestIndex | None
) -> DataFrame:
    """Return ``winner``, ``group_size`` and ``is_open`` for each digest.

    ``is_open`` is true if the digest is not in the supplied history, so one of its rows is kept.
    """
    if history is None:
        doc_id = F.col("locator.key.doc_id")
        median_id = digests.agg(F.percentile_approx(doc_id, 0.5)).first()[0]
        is_indexed = F.coalesce(doc_id <= F.lit(median_id), F.lit(False))
        history = DigestIndex.build(
            _group_by_digest(digests.filter(is_indexed), F.lit(True))
        )
        is_new = F.lit(True)
    else:
        is_indexed = F.lit(False)
        is_new = F.isnull("slot")
    canonical = F.when(is_new, F.least("slot.winner", "winner")).otherwise(
        F.col("slot.winner")
    )
    return history.look_up(_group_by_digest(digests, ~is_indexed), n_rows).select(
        "text_sha256",
        canonical.alias("winner"),
        (F.col("copies") + F.coalesce("slot.copies", F.lit(0))).alias("group_size"),
        is_new.alias("is_open"),
    )
