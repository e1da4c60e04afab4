"""The six extracts, each of which transforms source tables into a snapshot for one target.

Extracts do not trim or deduplicate source data, and they join on exact values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline import schemas
from mergeline.functions.text import format_contact_label, format_link_label
from mergeline.operators.joins import balanced_join, lookup_join
from mergeline.operators.skew import (
    NO_HOT_KEYS,
    count_rows,
    find_hot_keys,
    fits_broadcast,
    compute_join_task_count,
)

# Codes with a fixed meaning in the ERP.
SYSTEM_EMPLOYEE_ID = 111
ACTIVE_STATUS = 1
HEAD_OFFICE_SERVICES = (3, 16)
FAR_END_SERVICE = 2
NEAR_END, FAR_END = 1, 2

# ERP column name -> billing system column name.
COMPANY_COLUMN_MAPPING = {
    "customer_id": "company_id",
    "mobile": "contact_phone",
    "email": "contact_email",
}
CIRCUIT_COLUMN_MAPPING = {
    "customer_id": "company_id",
    "company_branch": "location_name",
    "setup_address": "address",
}

LINK_KEY = ["link_record_id"]
LINK_END_KEY = ["link_record_id", "location_type"]


def uses_head_office(services: Sequence[int] = HEAD_OFFICE_SERVICES) -> Column:
    """Return whether a link's service is delivered to the customer's address; null if unknown."""
    return F.col("service_id").isin(*services)


def delivery_address(services: Sequence[int] = HEAD_OFFICE_SERVICES) -> Column:
    """Return the customer address for head office services, otherwise the site address.

    A null address does not fall back to the other one.
    """
    return F.when(uses_head_office(services), F.col("customer_address")).otherwise(
        F.col("address")
    )


def with_served_end(
    links: DataFrame, far_end_service: int = FAR_END_SERVICE
) -> DataFrame:
    """Add the ``location_type`` of the link end at which the customer is served."""
    served_end = F.when(F.col("service_id") == far_end_service, FAR_END).otherwise(
        NEAR_END
    )
    return links.withColumn("location_type", served_end)


def with_customers(links: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join links to their customers."""
    return lookup_join(links, customers, ["cust_record_id"], spread_by=LINK_KEY)


def with_served_sites(
    links: DataFrame, sites: DataFrame, far_end_service: int = FAR_END_SERVICE
) -> DataFrame:
    """Left join links to the sites at their served end, producing one row per matching site."""
    links_with_end = with_served_end(links, far_end_service)
    return balanced_join(
        links_with_end, sites, LINK_END_KEY, "left", left_hot=NO_HOT_KEYS
    )


def extract_customer_links(
    links: DataFrame,
    customers: DataFrame,
    sites: DataFrame,
    *,
    head_office_services: Sequence[int] = HEAD_OFFICE_SERVICES,
    far_end_service: int = FAR_END_SERVICE,
) -> DataFrame:
    """Return every link with its customer, label, delivery address and site contact."""
    return with_served_sites(
        with_customers(links, customers), sites, far_end_service
    ).select(
        "location_name",
        "link_id",
        "customer_id",
        "customer_name",
        format_link_label("link_name", "link_id").alias("link_name"),
        delivery_address(head_office_services).alias("customer_address"),
        format_contact_label("contact_name", "contact_no").alias("contact"),
    )


def filter_valid_employments(
    employments: DataFrame, system_id: int = SYSTEM_EMPLOYEE_ID
) -> DataFrame:
    """Drop employment records that belong to the system account or have a null employee ID."""
    return employments.filter(F.col("employee_id") != system_id)


def with_location_and_designation(
    employments: DataFrame, locations: DataFrame, designations: DataFrame
) -> DataFrame:
    """Add ``location_name`` and ``designation_name`` to employment records; null if unmatched."""
    designation_lookup = designations.withColumnRenamed(
        "designation_id", "func_designation_id"
    )
    with_location = lookup_join(employments, locations, ["location_id"])
    return lookup_join(
        with_location,
        designation_lookup,
        ["func_designation_id"],
        skewed_like=employments,
    )


def extract_employees(
    employments: DataFrame,
    locations: DataFrame,
    designations: DataFrame,
    *,
    system_id: int = SYSTEM_EMPLOYEE_ID,
) -> DataFrame:
    """Return employees with their work location and job title."""
    enriched = with_location_and_designation(
        filter_valid_employments(employments, system_id), locations, designations
    )
    return enriched.select(*schemas.EMPLOYEE.names)


def extract_billing_customers(pulls: DataFrame) -> DataFrame:
    """Return the current billing customers from the latest landed snapshot or a live table."""
    if "snapshot_no" in pulls.columns:
        pulls = pulls.filter(
            F.col("snapshot_no") == pulls.agg(F.max("snapshot_no")).scalar()
        )
    return pulls.select(*schemas.BILLING_CUSTOMER.names)


def select_link_details(links: DataFrame) -> DataFrame:
    """Select the link columns that are reported with its equipment."""
    return links.select("link_record_id", "link_name", "link_id", "otc", "mrc")


def join_link_sites(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join link details to site addresses, producing one row per matching site."""
    addresses = sites.select("link_record_id", "address")
    return balanced_join(
        select_link_details(links), addresses, LINK_KEY, "left", left_hot=NO_HOT_KEYS
    )


def with_links_and_sites(
    equipment: DataFrame, links: DataFrame, sites: DataFrame
) -> DataFrame:
    """Inner join equipment to ``links`` and left join the ``address`` of each site.

    Tables that must be shuffled are counted eagerly to bound the size of each join task.
    """
    spark = equipment.sparkSession
    addresses = sites.select("link_record_id", "address")
    if fits_broadcast(addresses):
        num_tasks = (
            0
            if fits_broadcast(links)
            else compute_join_task_count(spark, count_rows(equipment, links))
        )
        matched_equipment = balanced_join(
            equipment, links, LINK_KEY, right_hot=NO_HOT_KEYS, tasks=num_tasks
        )
        return matched_equipment.join(addresses, LINK_KEY, "left")
    # Join the two smaller tables first so that the equipment table is shuffled only once.
    link_and_site_count = count_rows(links, addresses)
    num_tasks = compute_join_task_count(spark, link_and_site_count)
    site_hot_keys = find_hot_keys(addresses, LINK_KEY, num_tasks)
    link_sites = balanced_join(
        links,
        addresses,
        LINK_KEY,
        "left",
        left_hot=NO_HOT_KEYS,
        right_hot=site_hot_keys,
        tasks=num_tasks,
    )
    num_tasks = compute_join_task_count(
        spark, link_and_site_count + count_rows(equipment)
    )
    return balanced_join(
        equipment, link_sites, LINK_KEY, right_hot=site_hot_keys, tasks=num_tasks
    )


def extract_survey(
    equipment: DataFrame, links: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return surveyed equipment with its link's name and charges, once per site of that link."""
    return with_links_and_sites(equipment, select_link_details(links), sites).select(
        *schemas.SURVEY.names
    )


def filter_active_clients(clients: DataFrame, status: int = ACTIVE_STATUS) -> DataFrame:
    """Return active clients. A null status is treated as inactive."""
    return clients.filter(F.col("status") == status)


def extract_companies(clients: DataFrame, *, status: int = ACTIVE_STATUS) -> DataFrame:
    """Return active clients with columns renamed for the billing system."""
    renamed = filter_active_clients(clients, status).withColumnsRenamed(
        COMPANY_COLUMN_MAPPING
    )
    return renamed.select(*schemas.COMPANY.names)


def extract_circuits(
    services: DataFrame, clients: DataFrame, *, status: int = ACTIVE_STATUS
) -> DataFrame:
    """Return active clients' circuits. Duplicate active client rows produce duplicate circuits."""
    active_client_ids = filter_active_clients(clients, status).select("customer_id")
    circuits = balanced_join(services, active_client_ids, ["customer_id"])
    return circuits.withColumnsRenamed(CIRCUIT_COLUMN_MAPPING).select(
        *schemas.CIRCUIT.names
    )
