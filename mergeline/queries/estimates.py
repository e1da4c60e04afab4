"""Low-cost estimates of size, cardinality and skew for profiling sources before a sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.functions.keys import case_insensitive_key
from mergeline.operators import sketches
from mergeline.operators.grouping import union_with_label
from mergeline.schemas import SOURCES, TEXT
from mergeline.sources.parquet import ParquetFolder

LARGE_KEYS = (
    ("erp_equipment", "link_record_id"),
    ("erp_link_site", "link_record_id"),
    ("erp_link", "link_id"),
    ("erp_client_service", "circuit_id"),
    ("billing_customer", "customer_id"),
)
LONG_TEXTS = (
    ("erp_client", "company_name"),
    ("erp_client_service", "setup_address"),
    ("erp_link_site", "address"),
    ("billing_customer", "address"),
)
OWNER_KEYS = (
    ("erp_equipment", "link_record_id"),
    ("erp_link", "cust_record_id"),
    ("erp_client_service", "customer_id"),
)
PERMILLES = (500, 900, 990, 999)
# Halfway between 1% and 2%, to allow for sketch error in either direction.
HOT_SHARE = 0.015


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a non-null key and estimate distinct normalized keys per large source."""
    folder = ParquetFolder(spark, data_dir)
    estimates = {}
    for table, column in LARGE_KEYS:
        key = (
            case_insensitive_key(column)
            if SOURCES[table][column].dataType == TEXT
            else F.col(column)
        )
        estimates[f"{table}.{column}"] = sketches.estimate_distinct_keys(
            folder.table(table), key
        )
    return union_with_label("key_column", estimates)


def approx_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles of names and addresses, for sizing target columns."""
    folder = ParquetFolder(spark, data_dir)
    percentiles = {
        f"{table}.{column}": sketches.estimate_length_percentiles(
            folder.table(table), column, PERMILLES
        )
        for table, column in LONG_TEXTS
    }
    return union_with_label("text_column", percentiles)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot link and customer keys: all with at least 2% of the rows, and none below 1%."""
    folder = ParquetFolder(spark, data_dir)
    heavy_hitters = {
        f"{table}.{column}": sketches.find_heavy_hitters(
            folder.table(table), column, HOT_SHARE
        )
        for table, column in OWNER_KEYS
    }
    return union_with_label("key_column", heavy_hitters)


def approx_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag surveyed links that may already be in the target. There are no false negatives."""
    folder = ParquetFolder(spark, data_dir)
    key_column = "link_record_id"
    key_filter = sketches.KeyFilter.of(folder.target("tgt_survey"), key_column)
    equipment = folder.table("erp_equipment").filter(F.isnotnull(key_column))
    surveyed_links = equipment.groupBy(key_column).agg(
        F.count("*").alias("equipment_rows")
    )
    return key_filter.mark(surveyed_links, key_column, "maybe_loaded")
