"""Shuffle a corpus into shards stratified by source.

Rows are ranked within each source in a seeded order, and each rank is divided by the size of its
source. Sorting by this fractional rank interleaves the sources proportionally, so any contiguous
range, such as a shard or a batch, reflects the source mix of the corpus. Ranks are computed in
blocks on the keys only, so a dominant source is distributed across all tasks. Only built-in Spark
functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.llm.rows import (
    HASH_BITS,
    compute_block_bits,
    document_key,
    find_duplicate_keys,
    seeded_hash,
    source_key,
    with_copy_numbers,
    with_running_total,
    with_shuffled_rank,
)
from mergeline.operators.joins import lookup_join
from mergeline.sources.scratch import materialize


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one. Null is treated as a separate source, and each
    duplicate row gets its own slot. The result depends on ``seed`` and on ids, texts and sources,
    but not on the order or partitioning of the input.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    key = F.struct(source_key().alias("source"), document_key().alias("document"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    keys, n_rows = materialize(keyed.select("key"), "shard-keys")
    duplicate_keys = find_duplicate_keys(keys)
    positions = _compute_interleaved_positions(
        with_copy_numbers(keys, duplicate_keys), seed
    )

    row_count = F.lit(max(n_rows, 1)).cast("long")
    shard = F.call_function("div", F.col("position") * n_shards, row_count)
    shard_start = F.call_function(
        "div", shard * row_count + n_shards - 1, F.lit(n_shards)
    )
    assigned_row = (
        F.col("row")
        .withField("shard", shard.cast("int"))
        .withField("slot", F.col("position") - shard_start)
    )
    joined = with_copy_numbers(keyed, duplicate_keys).join(positions, ["key", "copy"])
    return joined.select(assigned_row.alias("row")).select("row.*")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _compute_interleaved_positions(keys: DataFrame, seed: int) -> DataFrame:
    """Return the ``position`` of each ``key`` and ``copy`` in the interleaved order."""
    keys = keys.withColumn("source", F.col("key.source"))
    source_sizes, _ = materialize(keys.groupBy("source").count(), "source-sizes")
    ranked = with_shuffled_rank(keys, "source", seed)
    # Give each source its own offset so that small sources do not cluster in the middle.
    offset = seeded_hash(seed, "source") / 2**HASH_BITS
    fractional_ranks = lookup_join(
        ranked, source_sizes, ["source"], "inner", skewed_like=keys
    ).select(
        "key", "copy", ((F.col("rank") + offset) / F.col("count")).alias("fraction")
    )
    fractional_ranks, _ = materialize(fractional_ranks, "fractional-ranks")
    block = F.floor(F.col("fraction") * 2 ** compute_block_bits(keys.sparkSession))
    order = ["fraction", "key", "copy"]
    positions = with_running_total(
        fractional_ranks, "position", F.lit(1), by=[], block=block, order=order
    )
    return positions.drop("fraction")
