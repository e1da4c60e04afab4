"""General-purpose sorting, hashing and aggregation expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by ``columns`` in ascending order, with nulls last.

    Take its minimum to get the first row of a group. Unlike a ranking window, ``min`` is partially
    aggregated before the shuffle, so a large group is never collected in a single task.
    """
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"_{name}_is_null"), name]
    return F.struct(*fields)


def row_hashes(columns: Sequence[str]) -> dict[str, Column]:
    """Return two independent 64-bit hashes of a row's values, keyed by output column name.

    Null hashes differently from the empty string, and the hashes depend on column position.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return {f"_hash_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)}


def approx_most_frequent(values: Column, count: int, sketch_size: int) -> Column:
    """Aggregate the approximate top ``count`` values as (``item``, estimated ``count``) pairs."""
    return F.call_function("approx_top_k", values, F.lit(count), F.lit(sketch_size))


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))
