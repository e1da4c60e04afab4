"""Exact profiles of keys, text columns and foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mergeline.functions.keys import case_insensitive_key, trimmed_key


def profile_key_quality(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a text key's null, padded and per-normalisation distinct counts."""
    key = F.col(column)
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_if(key.isNull()).alias("null_rows"),
        F.count_if(key.startswith(" ")).alias("leading_rows"),
        F.count_if(key.endswith(" ")).alias("trailing_rows"),
        F.count_distinct(key).alias("distinct_exact"),
        F.count_distinct(case_insensitive_key(key)).alias("distinct_matched"),
        F.count_distinct(trimmed_key(key)).alias("distinct_trimmed"),
    )


def profile_text_columns(df: DataFrame, length_limit: int) -> DataFrame:
    """Profile all string columns in one scan, returning a row per column with its maximum length
    and its counts of null, blank, padded, non-ASCII and longer-than-``length_limit`` values.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    profiles = []
    for name in string_columns:
        text = F.col(name)
        length = F.col(f"_{name}_length")
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(text)).alias("null_rows"),
                F.count_if(F.trim(text) == "").alias("blank_rows"),
                F.count_if(F.trim(text) != text).alias("padded_rows"),
                F.count_if(F.octet_length(text) > length).alias("non_ascii_rows"),
                F.count_if(length > length_limit).alias("long_rows"),
                F.max(length).alias("max_length"),
            )
        )
    lengths_df = df.withColumns(
        {f"_{name}_length": F.length(name) for name in string_columns}
    )
    return lengths_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each foreign key value missing from ``parent``, including null, with its row count."""
    child_counts_df = child.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("child_rows")
    )
    parent_keys_df = parent.select(F.col(parent_column).alias("value")).distinct()
    return child_counts_df.join(parent_keys_df, "value", "left_anti").select(
        F.col("value").cast("string").alias("missing_value"), "child_rows"
    )
