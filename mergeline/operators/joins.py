"""Skew-resistant equi-joins for tables in which one key holds a large share of the rows.

Adaptive query execution does not split skewed partitions for a full outer join, the right side
of a left join, or a join fed by an aggregate, and a sync needs all three. These joins salt hot
keys explicitly. They never force a broadcast of either side: a side within the broadcast
threshold is left for Spark to broadcast, in which case no shuffle or salting is needed.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.operators.skew import (
    IS_CUT,
    NO_HOT_KEYS,
    PIECE,
    HotKeys,
    compute_partition_stats,
    salt_hot_keys,
    find_hot_keys,
    fits_broadcast,
    compute_task_count,
    with_salt_counts,
)

JoinType = Literal["inner", "left", "full"]


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Return the rows of ``left.join(right, on, how)``, salting the hot keys of either side.

    A hot key's rows are split across salt values, and the other side's rows for that key are
    replicated once per salt, so every pair is still joined exactly once. Hot keys are detected
    unless provided; pass ``NO_HOT_KEYS`` for a side that is known to have none.

    A shuffle join runs in ``tasks`` tasks, ideally taken from ``compute_join_task_count``. With 0,
    Spark sizes tasks by compressed bytes, up to the session's number of shuffle partitions.
    """
    if _can_broadcast_join(left, right, how):
        return left.join(right, list(on), how)
    left_hot = find_hot_keys(left, on, tasks) if left_hot is None else left_hot
    right_hot = find_hot_keys(right, on, tasks) if right_hot is None else right_hot
    return _salted_join(left, right, on, how, left_hot, right_hot, tasks)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "left",
    *,
    skewed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    in_pieces: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, handling skew like ``balanced_join``.

    Hot key detection evaluates ``df`` an extra time. If that involves a join, pass the base table
    that the join key comes from as ``skewed_like``, and it is scanned instead.

    By default the salt is a hash of all columns, which forces Spark to read them. Pass a few
    columns that distinguish the rows as ``spread_by`` so that unused columns can be pruned.

    With ``in_pieces``, the result has partitions of bounded row count and includes the ``PIECE``
    and ``IS_CUT`` columns. Grouping it by ``on``, ``PIECE`` and any other columns needs no shuffle.
    """
    skew_source_df = df if skewed_like is None else skewed_like
    if in_pieces:
        return _salted_lookup_join(
            df, lookup_df, on, how, skew_source_df, spread_by or df.columns
        )
    if _can_broadcast_join(df, lookup_df, how):
        return df.join(lookup_df, list(on), how)
    hot_keys = find_hot_keys(skew_source_df, on)
    return _salted_join(
        df, lookup_df, on, how, hot_keys, NO_HOT_KEYS, spread_left_by=spread_by
    )


def with_match_flag(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    flag_column: str,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``other``, without duplicating rows."""
    other_keys_df = other.select(*on).distinct().withColumn(flag_column, F.lit(True))
    flagged_df = lookup_join(df, other_keys_df, on, skewed_like=skewed_like)
    return flagged_df.select(*df.columns, F.isnotnull(flag_column).alias(flag_column))


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other``, including null-key rows."""
    return (
        with_match_flag(df, other, on, "_known").filter(~F.col("_known")).drop("_known")
    )


def _can_broadcast_join(left: DataFrame, right: DataFrame, how: JoinType) -> bool:
    return how != "full" and (
        fits_broadcast(right) or (how == "inner" and fits_broadcast(left))
    )


def _salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType,
    skew_source_df: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    tasks = compute_task_count(
        df.sparkSession,
        compute_partition_stats(skew_source_df).all_rows
        + compute_partition_stats(lookup_df).all_rows,
    )
    hot_keys = find_hot_keys(skew_source_df, on, tasks)
    df = salt_hot_keys(df, on, hot_keys, PIECE, spread_by)
    if hot_keys:
        lookup_df = _replicate_for_salts(lookup_df, on, hot_keys, PIECE).drop("_copies")
        on = [*on, PIECE]
    return df.repartition(tasks, *on).join(lookup_df, list(on), how)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType,
    left_hot: HotKeys,
    right_hot: HotKeys,
    tasks: int = 0,
    spread_left_by: Sequence[str] = (),
) -> DataFrame:
    if not left_hot and not right_hot:
        return _repartitioned_join(left, right, on, how, tasks)
    left = salt_hot_keys(
        left, on, left_hot, "_left_piece", spread_left_by or left.columns
    )
    right = salt_hot_keys(right, on, right_hot, "_right_piece", right.columns)
    left = _replicate_for_salts(left.drop(IS_CUT), on, right_hot, "_right_piece")
    right = _replicate_for_salts(right.drop(IS_CUT), on, left_hot, "_left_piece")
    # Omit an unsalted side's constant salt: Spark would fold it out of the join key and reshuffle.
    hot_keys_by_salt_column = {"_left_piece": left_hot, "_right_piece": right_hot}
    joined_df = _repartitioned_join(
        left.withColumnRenamed("_copies", "_left_copies"),
        right.withColumnRenamed("_copies", "_right_copies"),
        [
            *on,
            *(
                salt_column
                for salt_column, hot_keys in hot_keys_by_salt_column.items()
                if hot_keys
            ),
        ],
        how,
        tasks,
    )
    # Only rows that have a match are replicated, so drop replicas sent to an empty salt bucket.
    is_matched = F.isnotnull("_left_copies") & F.isnotnull("_right_copies")
    return joined_df.filter(
        is_matched | (F.coalesce("_left_copies", "_right_copies") == 1)
    ).drop("_left_piece", "_right_piece", "_left_copies", "_right_copies")


def _repartitioned_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: JoinType, tasks: int
) -> DataFrame:
    if tasks:
        # Spark raises a shuffle directly below a join to the session's shuffle partition count.
        # Renaming the key prevents that.
        left, right = (
            side.withColumnRenamed(on[0], "_dealt_by")
            .repartition(tasks, "_dealt_by", *on[1:])
            .withColumnRenamed("_dealt_by", on[0])
            for side in (left, right)
        )
    return left.join(right, list(on), how)


def _replicate_for_salts(
    df: DataFrame, on: Sequence[str], hot_keys: HotKeys, salt_column: str
) -> DataFrame:
    """Replicate each row once per salt value that its key has on the other side of the join.

    If only the null key was salted, nothing is replicated. The salt still must not be a literal,
    or Spark would fold it out of the join key and shuffle all nulls to one task again.
    """
    if not hot_keys:
        return df.withColumns({"_copies": F.lit(1), salt_column: F.lit(0)})
    counted_df = with_salt_counts(df, on, {**hot_keys, None: 1}, "_copies").fillna(
        {"_copies": 1}
    )
    return counted_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
    )
