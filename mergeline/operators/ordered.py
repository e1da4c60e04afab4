"""Window operations over preceding rows, for groups that may be too large for a single task.

A window function processes a whole group in one task. Here a hot group is first range-partitioned
into blocks by its order column. Windows run within blocks, and each block is joined to a one-row
summary of the preceding blocks. Other groups stay whole in block 0. If no group is hot, Spark
prunes the carry-over join from the plan, leaving a plain window.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeline.operators.skew import find_hot_keys, with_salt_counts

BLOCK_COLUMN = "_block"


def with_blocks(rows: DataFrame, by: Sequence[str], order: Column) -> DataFrame:
    """Add ``BLOCK_COLUMN``, which is non-decreasing in the numeric ``order`` within each group.

    This scans the data, so call it on the base table and keep the column through filters and
    deduplication. Later windows may partition by ``by`` or a superset of it. Neither the group
    columns nor ``order`` may be null.
    """
    hot_keys = find_hot_keys(rows, by)
    if not hot_keys:
        return rows.withColumn(BLOCK_COLUMN, F.lit(0))
    is_hot = F.isnotnull("_pieces")
    block_count = sum(hot_keys.values())
    positioned_df = with_salt_counts(rows, by, hot_keys, "_pieces").withColumn(
        "_place", F.when(is_hot, order.cast("double")).otherwise(-math.inf)
    )
    probabilities = [index / block_count for index in range(block_count)]
    lower_bounds = positioned_df.filter(is_hot).approxQuantile(
        "_place", probabilities, 0.25 / block_count
    )
    # The first bound is the exact minimum, which reserves block 0 for groups that are not hot.
    splits = [-math.inf, *sorted(set(lower_bounds)), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_place", outputCol=BLOCK_COLUMN
    ).transform(positioned_df)
    return bucketed_df.select(
        *rows.columns, F.col(BLOCK_COLUMN).cast("int").alias(BLOCK_COLUMN, metadata={})
    )


def with_preceding_max(
    rows: DataFrame, by: Sequence[str], order: str, **values: Column
) -> DataFrame:
    """Add a column per keyword argument with its maximum over the group's preceding rows.

    ``rows`` must come from ``with_blocks``, and ``order`` must be unique within a group.
    """
    block_keys = [*by, BLOCK_COLUMN]
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_rows = preceding_frame.partitionBy(*block_keys).orderBy(order)
    preceding_blocks = preceding_frame.partitionBy(*by).orderBy(BLOCK_COLUMN)
    carry = F.struct(
        *(F.max(name).over(preceding_blocks).alias(name) for name in values)
    )
    carry_df = (
        rows.filter(F.col(BLOCK_COLUMN) > 0)
        .groupBy(*block_keys)
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .select(*block_keys, carry.alias("_carry"))
    )
    return (
        rows.withColumns(
            {name: F.max(value).over(preceding_rows) for name, value in values.items()}
        )
        .join(carry_df, block_keys, "left")
        .withColumns({name: F.greatest(name, f"_carry.{name}") for name in values})
        .drop("_carry")
    )


def with_preceding_values(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    value_column: str,
    count: int,
    output_column: str,
) -> DataFrame:
    """Add an array of the non-null values from up to ``count`` preceding rows, oldest first.

    ``rows`` must come from ``with_blocks``, and ``order`` must be unique within a group.
    """

    def take_last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    block_keys = [*by, BLOCK_COLUMN]
    block_window = Window.partitionBy(*block_keys).orderBy(order)
    # No block is empty, so the last ``count`` values lie within the last ``count`` blocks.
    preceding_blocks = (
        Window.partitionBy(*by).orderBy(BLOCK_COLUMN).rowsBetween(-count, -1)
    )
    carry_df = (
        rows.filter(F.col(BLOCK_COLUMN) > 0)
        .select(
            *block_keys,
            F.collect_list(value_column)
            .over(block_window.rowsBetween(1 - count, 0))
            .alias("_tail"),
            F.lead(order).over(block_window).isNull().alias("_is_last"),
        )
        .filter("_is_last")
        .select(
            *block_keys,
            take_last(F.flatten(F.collect_list("_tail").over(preceding_blocks))).alias(
                "_carry"
            ),
        )
    )
    lags = [
        F.lag(value_column, offset).over(block_window) for offset in range(count, 0, -1)
    ]
    lagged_df = rows.withColumn(output_column, F.array_compact(F.array(*lags)))
    return (
        lagged_df.join(carry_df, block_keys, "left")
        .withColumn(
            output_column,
            F.coalesce(take_last(F.concat("_carry", output_column)), output_column),
        )
        .drop("_carry")
    )
