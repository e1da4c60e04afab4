"""Helpers for loading or repairing a target when null or duplicate keys would break an upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergeline.operators.grouping import first_per_key
from mergeline.operators.joins import with_match_flag
from mergeline.operators.upsert import KEY_COLUMN, MergeRule

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"


def with_key_violations(
    source: DataFrame, rule: MergeRule, target_schema: StructType
) -> DataFrame:
    """Add a ``reason`` column stating why a row cannot be merged safely, null for valid rows.

    A null key would be reinserted on every run, and a duplicate key causes the merge to be rejected.
    """
    keyed_df = rule.keyed(source, target_schema)
    duplicate_keys_df = keyed_df.groupBy(KEY_COLUMN).count().filter(F.col("count") > 1)
    reason = F.when(F.isnull(KEY_COLUMN), NULL_KEY).when(
        F.col("_repeated"), REPEATED_KEY
    )
    flagged_df = with_match_flag(keyed_df, duplicate_keys_df, [KEY_COLUMN], "_repeated")
    return flagged_df.select(*source.columns, reason.alias("reason"))


def deduplicate_target(
    target: DataFrame, rule: MergeRule, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, with the key's row count in ``copies``.

    Rows with a null key are deduplicated only if they are equal in every column.
    """
    keyed_df = rule.keyed(target, target.schema)
    dedup_input_df = keyed_df.withColumn(
        "_row", F.when(F.isnull(KEY_COLUMN), F.struct(*target.columns))
    )
    return first_per_key(
        dedup_input_df, [KEY_COLUMN, "_row"], order_by, copies=F.count("*")
    ).drop(KEY_COLUMN, "_row")
