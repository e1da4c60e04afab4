"""Helpers for keying, ranking and selecting rows without sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeline.llm.texts import text_or_empty
from mergeline.session import shuffle_width
from mergeline.sources.scratch import materialize

HASH_BITS = 60
PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def document_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def source_key() -> Column:
    """Return ``source`` as a non-null join key. Sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a seeded hash of ``columns``, uniformly distributed in ``[0, 2**HASH_BITS)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - HASH_BITS)


def compute_block_bits(spark: SparkSession) -> int:
    """Return the number of block id bits needed to load all shuffle partitions evenly."""
    return (4 * shuffle_width(spark)).bit_length()


def replicate_shards(shards: DataFrame, n_shards: int, replicas: int) -> DataFrame:
    """Replicate each row ``replicas`` times, offsetting ``shard`` by ``n_shards`` per replica.

    Replicas spread out requests that would otherwise overload the single task holding a shard.
    """
    if replicas == 1:
        return shards
    shard_ids = F.sequence("shard", F.lit(n_shards * replicas - 1), F.lit(n_shards))
    repartitioned = shards.repartition(shuffle_width(shards.sparkSession), "shard")
    return repartitioned.withColumn("shard", F.explode(shard_ids))


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    by: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the preceding rows of each ``by`` group.

    ``block`` splits a group into contiguous ranges and must be non-decreasing in ``order``. Each
    block is summed independently, then offset by the totals of the preceding blocks. The ``by``
    columns must not contain nulls.
    """

    def sum_preceding(column: Column, window) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(*PRECEDING_ROWS_FRAME)), F.lit(0)
        )

    blocked = rows.withColumn("_block", block)
    block_keys = [*by, "_block"]
    offset = sum_preceding(F.col("_total"), Window.partitionBy(*by).orderBy("_block"))
    block_totals = blocked.groupBy(*block_keys).agg(F.sum(value).alias("_total"))
    return (
        blocked.withColumn(
            name, sum_preceding(value, Window.partitionBy(*block_keys).orderBy(*order))
        )
        .join(block_totals.select(*block_keys, offset.alias("_start")), block_keys)
        .select(*rows.columns, (F.col(name) + F.col("_start")).alias(name))
    )


def with_shuffled_rank(rows: DataFrame, by: str, seed: int) -> DataFrame:
    """Add a zero-based ``rank`` per ``by`` group, ordered by a seeded hash of ``key`` and ``copy``."""
    row_hash = seeded_hash(seed, "key", "copy")
    block = F.shiftright(row_hash, HASH_BITS - compute_block_bits(rows.sparkSession))
    order = [row_hash, "key", "copy"]
    return with_running_total(rows, "rank", F.lit(1), by=[by], block=block, order=order)


def find_duplicate_keys(rows: DataFrame) -> DataFrame | None:
    """Return the ``key`` values that occur more than once, or ``None`` if all are unique."""
    duplicate_keys = (
        rows.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    materialized, count = materialize(duplicate_keys, "repeated-keys")
    return materialized if count else None


def with_copy_numbers(rows: DataFrame, duplicate_keys: DataFrame | None) -> DataFrame:
    """Add ``copy``, a zero-based row number per ``key``, using ``find_duplicate_keys`` output."""
    with_default_copy = rows.withColumn("copy", F.lit(0).cast("long"))
    if duplicate_keys is None:
        return with_default_copy
    duplicates = rows.join(duplicate_keys, "key", "left_semi")
    # Materialize so that a recomputed task cannot assign different row ids.
    indexed, _ = materialize(
        duplicates.withColumn("_place", F.monotonically_increasing_id()), "copies"
    )
    numbered = with_running_total(
        indexed,
        "copy",
        F.lit(1),
        by=["key"],
        block=F.shiftright("_place", 12),
        order=["_place"],
    )
    return with_default_copy.join(duplicate_keys, "key", "left_anti").unionByName(
        numbered.drop("_place")
    )


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``document_key`` in ``keys``.

    Rows are deduplicated by key before the shuffle, and the join reuses that shuffle.
    """
    key_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    # Materialized keys have nullable fields. An implicit cast in the join would add a shuffle.
    key = document_key().cast(keys.schema[0].dataType)
    return (
        docs.select(key.alias("key"), F.struct("*").alias("row"))
        .withColumn("repeat", F.row_number().over(key_window))
        .filter(F.col("repeat") == 1)
        .join(keys.toDF("key"), "key", "left_semi")
        .select("row.*")
    )
