"""Snapshots that the sync extracts from the ERP and billing systems."""

from pyspark.sql import DataFrame, SparkSession

from mergeline.plans import feeds
from mergeline.plans.sizes import extract_sizes
from mergeline.queries import sql
from mergeline.sources.parquet import ParquetFolder


def extract_customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links with their customer, label, delivery address and contact, once per served site."""
    return feeds.CUSTOMER_LINKS.pull(ParquetFolder(spark, data_dir).table)


EXTRACT_CUSTOMER_LINKS_SQL = sql.select_with_views("FROM customer_links")


def extract_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract employees with their work location and job title, excluding the system account."""
    return feeds.EMPLOYEES.pull(ParquetFolder(spark, data_dir).table)


EXTRACT_EMPLOYEES_SQL = sql.select_with_views("FROM employees")


def extract_billing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the synced columns from the latest snapshot of the billing customer master."""
    return feeds.BILLING_CUSTOMERS.pull(ParquetFolder(spark, data_dir).table)


EXTRACT_BILLING_CUSTOMERS_SQL = sql.select_with_views("FROM billing_customers")


def extract_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract equipment of known links with the link's name and charges, once per link site."""
    return feeds.SURVEY.pull(ParquetFolder(spark, data_dir).table)


EXTRACT_SURVEY_SQL = sql.select_with_views("FROM survey")


def extract_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract active corporate clients, mapped to the billing system's company naming."""
    return feeds.COMPANIES.pull(ParquetFolder(spark, data_dir).table)


EXTRACT_COMPANIES_SQL = sql.select_with_views("FROM companies")


def extract_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the circuits of active corporate clients, with their branch and setup address."""
    return feeds.CIRCUITS.pull(ParquetFolder(spark, data_dir).table)


EXTRACT_CIRCUITS_SQL = sql.select_with_views("FROM circuits")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the six extracts."""
    return extract_sizes(ParquetFolder(spark, data_dir).table)


ROW_COUNTS_SQL = sql.select_with_views(
    sql.union_all(
        f"SELECT '{name}' AS extract_name, count(*) AS row_count FROM {name}"
        for name in sql.TARGET_EXTRACTS.values()
    )
)
