"""Per-key reductions that use partial aggregation, so a large group never lands in a single task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.functions.values import nulls_last_sort_key
from mergeline.operators.skew import repartition_if_oversized


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend ``label_column`` with the name of each row's DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls last), plus ``aggregates``.

    The remaining columns break ties, so the result does not depend on input order.

    Spark computes this minimum by sorting all rows in a task. Large inputs are therefore counted
    eagerly and repartitioned by the first of ``keys`` if their partitions are too large.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    partitioned = repartition_if_oversized(df, keys[:1]) if keys else df
    aggregated = partitioned.groupBy(*keys).agg(
        F.min(nulls_last_sort_key(sort_columns)).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(
        *(name if name in keys else f"_first.`{name}`" for name in df.columns),
        *aggregates,
    )


def count_by_key(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Return one row per key found in any input, with one row count column per input.

    Null keys form their own group. All inputs share a single shuffle, and no join is needed.
    """
    tagged = union_all(
        df.select(*keys, F.lit(index).alias("_side"))
        for index, df in enumerate(dfs.values())
    )
    return tagged.groupBy(*keys).agg(
        *(
            F.count_if(F.col("_side") == index).alias(name)
            for index, name in enumerate(dfs)
        )
    )
