"""Detect hot keys and oversized partitions, and rebalance them by salting and repartitioning.

Detection only affects how rows are partitioned, never the result. A key is hot once it exceeds half
the average rows per task, so there are at most twice as many hot keys as shuffle partitions.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.functions.keys import composite_key
from mergeline.schemas import INT, TEXT, build_schema
from mergeline.session import create_small_df, shuffle_width

# Maps each hot key, as a string (None for the null key), to its number of salt values.
HotKeys = Mapping[str | None, int]
NO_HOT_KEYS: HotKeys = {}

MIN_HOT_ROWS = 5_000
MIN_PROBED_BYTES = 32 * 1024
# Expected sample count for the smallest hot key, which estimates its size to within about 10%.
_PROBED_ROWS_PER_KEY = 100
# Keep salt buckets well below the hot key threshold, since several may hash to the same task.
_PIECES_PER_LIMIT = 4

# Spark sizes tasks by compressed bytes, but a sort or a hash table holds every row uncompressed.
ROWS_PER_TASK = 500_000
MIN_COUNTED_BYTES = 2**20

# Column names for a row's salt value and for whether its key was salted.
PIECE, IS_CUT = "_piece", "_is_cut"


class PartitionStats(NamedTuple):
    """The row counts of a DataFrame and of its largest partition."""

    all_rows: int
    largest: int


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def compute_partition_stats(rows: DataFrame) -> PartitionStats:
    """Compute ``PartitionStats``. Small or streaming inputs are not scanned and count as empty."""
    if rows.isStreaming or _estimate_size_bytes(rows) < MIN_COUNTED_BYTES:
        return PartitionStats(0, 0)
    partition_counts_df = rows.groupBy(F.spark_partition_id()).count()
    all_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    return PartitionStats(all_rows or 0, max_partition_rows or 0)


def count_rows(*dfs: DataFrame) -> int:
    """Return the total row count of ``dfs``, as reported by ``compute_partition_stats``."""
    return sum(compute_partition_stats(df).all_rows for df in dfs)


def compute_task_count(spark: SparkSession, all_rows: int) -> int:
    """Return enough tasks to average at most ``ROWS_PER_TASK`` rows each and to use all cores."""
    return max(
        math.ceil(all_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def compute_join_task_count(spark: SparkSession, all_rows: int) -> int:
    """Return the task count for the rows of both join sides, or 0 if they fit in a single task."""
    return compute_task_count(spark, all_rows) if all_rows > 2 * ROWS_PER_TASK else 0


def compute_hot_key_threshold(
    spark: SparkSession, all_rows: float, tasks: int = 1
) -> float:
    """Return the row count above which a key is hot."""
    return max(MIN_HOT_ROWS, all_rows / max(shuffle_width(spark), tasks) / 2)


def find_hot_keys(rows: DataFrame, keys: Sequence[str], tasks: int = 1) -> HotKeys:
    """Find all hot keys, with no cap on their number, from a seeded sample of the key columns.

    Every returned key is guaranteed to occur in ``rows``. Small inputs are not scanned. Pass
    ``tasks`` if the shuffle may have more partitions than the session default.
    """
    spark = rows.sparkSession
    keys_df = rows.select(*keys)
    if _estimate_size_bytes(keys_df) < MIN_PROBED_BYTES:
        return NO_HOT_KEYS
    fraction = min(1.0, _PROBED_ROWS_PER_KEY / MIN_HOT_ROWS)
    sample_df = keys_df.sample(fraction=fraction, seed=0).select(
        _key_as_string(keys).alias("key")
    )
    key_counts_df = sample_df.rollup("key").agg(
        (F.count("*") / fraction).alias("rows"), F.grouping("key").alias("is_total")
    )
    fetch_limit = 2 * max(shuffle_width(spark), tasks) + 2
    candidates = key_counts_df.filter(F.col("rows") > MIN_HOT_ROWS).take(fetch_limit)
    if len(candidates) == fetch_limit:
        all_rows = key_counts_df.agg(F.max("rows")).first()[0]
        candidates = key_counts_df.filter(
            F.col("rows") > compute_hot_key_threshold(spark, all_rows, tasks)
        ).collect()
    threshold = compute_hot_key_threshold(
        spark, max((candidate.rows for candidate in candidates), default=0), tasks
    )
    return {
        key: math.ceil(_PIECES_PER_LIMIT * row_count / threshold)
        for key, row_count, is_total in candidates
        if row_count > threshold and not is_total
    }


def with_salt_counts(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys, name: str
) -> DataFrame:
    """Add the column ``name`` with the salt count of each row's key, or null if it is not hot."""
    salt_counts_df = create_small_df(
        rows.sparkSession, hot.items(), build_schema(_hot_key=TEXT, **{name: INT})
    )
    join_condition = _key_as_string(keys).eqNullSafe(F.col("_hot_key"))
    return rows.join(F.broadcast(salt_counts_df), join_condition, "left").drop(
        "_hot_key"
    )


def salt_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    salt_column: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Assign a salt to each row of a hot key and flag it with ``IS_CUT``. Other rows get salt 0.

    The salt depends on the row's values and input partition, not on row order, so it is stable
    when a task is recomputed. Including the partition ID spreads out identical rows.
    """
    if not hot:
        return rows.withColumns({salt_column: F.lit(0), IS_CUT: F.lit(False)})
    salt = F.pmod(F.hash(F.spark_partition_id(), *spread_by), "_pieces")
    new_columns = {
        salt_column: F.coalesce(salt, F.lit(0)),
        IS_CUT: F.isnotnull("_pieces"),
    }
    return (
        with_salt_counts(rows, keys, hot, "_pieces")
        .withColumns(new_columns)
        .drop("_pieces")
    )


def repartition_if_oversized(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` if any partition holds more than twice ``ROWS_PER_TASK`` rows.

    Repartitioning co-locates the rows of each key, except that hot keys span several partitions.
    """
    stats = compute_partition_stats(rows)
    if stats.largest <= 2 * ROWS_PER_TASK:
        return rows
    tasks = compute_task_count(rows.sparkSession, stats.all_rows)
    hot_keys = find_hot_keys(rows, keys, tasks)
    if not hot_keys:
        return rows.repartition(tasks, *keys)
    salted_df = salt_hot_keys(rows, keys, hot_keys, PIECE, rows.columns)
    return salted_df.repartition(tasks, *keys, PIECE).drop(PIECE, IS_CUT)


def _key_as_string(keys: Sequence[str]) -> Column:
    return composite_key([F.col(key) for key in keys]).cast("string")
