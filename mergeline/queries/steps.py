"""Individual transformations used by the extracts and merges, applied to full source tables.

Each query shows the effect of one rule in isolation, which helps when debugging an extract.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline import schemas
from mergeline.functions.dates import format_date, format_day_time, utc_year
from mergeline.functions.text import format_contact_label, format_link_label
from mergeline.operators.joins import balanced_join, lookup_join
from mergeline.plans import extracts
from mergeline.plans.feeds import CIRCUIT_CLEANING_EXPRS, COMPANY_CLEANING_EXPRS
from mergeline.sources.parquet import ParquetFolder


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six synced columns from all billing snapshots."""
    snapshots = ParquetFolder(spark, data_dir).table("billing_customer")
    return snapshots.select(*schemas.BILLING_CUSTOMER.names)


PROJECT_COLUMNS_SQL = "SELECT * EXCLUDE (snapshot_no, landed_at) FROM billing_customer"


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the client service columns to match the billing system's schema."""
    services = ParquetFolder(spark, data_dir).table("erp_client_service")
    return services.withColumnsRenamed(extracts.CIRCUIT_COLUMN_MAPPING)


PROJECT_RENAME_SQL = (
    "FROM erp_client_service s(company_id, circuit_id, location_name, address)"
)


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active clients. A null status is treated as inactive."""
    return extracts.filter_active_clients(
        ParquetFolder(spark, data_dir).table("erp_client")
    )


FILTER_ACTIVE_SQL = "FROM erp_client WHERE status = 1"


def filter_exclude_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employment records, excluding null IDs and the system account."""
    return extracts.filter_valid_employments(
        ParquetFolder(spark, data_dir).table("erp_employee")
    )


FILTER_EXCLUDE_ID_SQL = "FROM erp_employee WHERE employee_id <> 111"


def predicate_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag links whose service is delivered to the head office; null if there is no service."""
    links = ParquetFolder(spark, data_dir).table("erp_link")
    return links.select(
        "link_record_id",
        "service_id",
        extracts.uses_head_office().alias("uses_head_office"),
    )


PREDICATE_IN_LIST_SQL = """
SELECT link_record_id, service_id, service_id IN (3, 16) AS uses_head_office FROM erp_link"""


def case_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer or site address for each link and served site, based on the service."""
    links, customers, sites = ParquetFolder(spark, data_dir).tables(
        "erp_link", "erp_customer", "erp_link_site"
    )
    links_with_sites = extracts.with_served_sites(
        extracts.with_customers(links, customers), sites
    )
    return links_with_sites.select(
        "link_record_id",
        "service_id",
        extracts.delivery_address().alias("delivery_address"),
    )


_SERVED_SITES = """erp_link l LEFT JOIN erp_link_site s
ON s.link_record_id = l.link_record_id AND s.location_type = if(l.service_id = 2, 2, 1)"""
CASE_ADDRESS_SQL = f"""
SELECT l.link_record_id, service_id,
       if(service_id IN (3, 16), customer_address, address) AS delivery_address
FROM {_SERVED_SITES} LEFT JOIN erp_customer USING (cust_record_id)"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join equipment to its link's name and charges, dropping rows with no matching link."""
    equipment, links = ParquetFolder(spark, data_dir).tables(
        "erp_equipment", "erp_link"
    )
    return lookup_join(
        equipment, extracts.select_link_details(links), extracts.LINK_KEY, "inner"
    )


JOIN_INNER_SQL = """
SELECT e.*, link_name, link_id, otc, mrc
FROM erp_equipment e JOIN erp_link USING (link_record_id)"""


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the location and job title names for each employment record, null if unmatched."""
    tables = ParquetFolder(spark, data_dir).tables(
        "erp_employee", "erp_location", "erp_designation"
    )
    return extracts.with_location_and_designation(*tables).select(
        "employee_id",
        "location_id",
        "location_name",
        "func_designation_id",
        "designation_name",
    )


JOIN_LEFT_LOOKUP_SQL = """
SELECT employee_id, location_id, location_name, func_designation_id, designation_name
FROM erp_employee LEFT JOIN erp_location USING (location_id)
LEFT JOIN erp_designation ON designation_id = func_designation_id"""


def join_left_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each link to the sites whose location type matches its service."""
    links, sites = ParquetFolder(spark, data_dir).tables("erp_link", "erp_link_site")
    return extracts.with_served_sites(links, sites).select(
        "link_record_id", "service_id", "address", "contact_name", "contact_no"
    )


JOIN_LEFT_CONDITIONAL_SQL = f"""
SELECT l.link_record_id, service_id, address, contact_name, contact_no FROM {_SERVED_SITES}"""


def join_left_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join equipment to its link's site addresses, fanning out to one row per site."""
    equipment, sites = ParquetFolder(spark, data_dir).tables(
        "erp_equipment", "erp_link_site"
    )
    return balanced_join(
        equipment, sites.select("link_record_id", "address"), extracts.LINK_KEY, "left"
    )


JOIN_LEFT_FANOUT_SQL = """
SELECT e.*, address FROM erp_equipment e LEFT JOIN erp_link_site USING (link_record_id)"""


def str_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link and contact labels for each link and served site, propagating nulls."""
    links, sites = ParquetFolder(spark, data_dir).tables("erp_link", "erp_link_site")
    return extracts.with_served_sites(links, sites).select(
        "link_record_id",
        format_link_label("link_name", "link_id").alias("link_label"),
        format_contact_label("contact_name", "contact_no").alias("contact"),
    )


STR_CONCAT_SQL = f"""
SELECT l.link_record_id, link_name || ' (' || link_id || ')' AS link_label,
       contact_name || ' ' || contact_no AS contact
FROM {_SERVED_SITES}"""


def str_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces from client IDs and contact details, preserving tabs and other whitespace."""
    clients = ParquetFolder(spark, data_dir).table("erp_client")
    columns = ("company_id", "contact_person", "contact_phone", "contact_email")
    renamed = clients.withColumnsRenamed(extracts.COMPANY_COLUMN_MAPPING)
    return renamed.select(
        *(F.expr(COMPANY_CLEANING_EXPRS[name]).alias(name) for name in columns)
    )


STR_TRIM_SQL = """
SELECT trim(customer_id, ' ') AS company_id, trim(contact_person, ' ') AS contact_person,
       trim(mobile, ' ') AS contact_phone, trim(email, ' ') AS contact_email
FROM erp_client"""


def str_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate circuit addresses to the billing system's 500-character limit."""
    services = project_rename(spark, data_dir)
    return services.select(
        "circuit_id", F.expr(CIRCUIT_CLEANING_EXPRS["address"]).alias("address")
    )


STR_TRUNCATE_SQL = (
    "SELECT circuit_id, left(setup_address, 500) AS address FROM erp_client_service"
)


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC year, day and time labels used to store each raw log line."""
    log = ParquetFolder(spark, data_dir).table("sync_log")
    return log.select(
        "line_id",
        utc_year("logged_at").alias("log_year"),
        format_date("logged_at").alias("log_day"),
        format_day_time("logged_at").alias("log_time"),
    )


DATE_LABELS_SQL = """
SELECT line_id, year(utc)::INT AS log_year, strftime(utc, '%Y_%m_%d') AS log_day,
       left(strftime(utc, '%d %H:%M:%S.%f'), 13) AS log_time
FROM (SELECT *, make_timestamp(epoch_us(logged_at)) AS utc FROM sync_log)"""
