"""Row-level data quality checks for truncated, stale and incomplete records in the sync."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.functions.keys import composite_key, case_insensitive_key, trimmed_key
from mergeline.operators.grouping import union_all
from mergeline.operators.joins import with_match_flag, anti_join
from mergeline.operators.upsert import KEY_COLUMN
from mergeline.plans import extracts, feeds
from mergeline.plans.extracts import ACTIVE_STATUS, LINK_END_KEY, SYSTEM_EMPLOYEE_ID
from mergeline.plans.feeds import TEXT_WIDTH

INACTIVE_STATUS = 0


def find_stale_links(
    target: DataFrame, links: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return target customer links that no longer match a source row, each with a ``reason``."""
    rule = feeds.CUSTOMER_LINKS.rule
    source_links = rule.keyed(extracts.with_customers(links, customers), target.schema)
    stale_links = anti_join(
        rule.keyed(target, target.schema), source_links, [KEY_COLUMN]
    )
    link_key = case_insensitive_key("link_id").alias("_code")
    flagged = with_match_flag(
        stale_links.select("*", link_key),
        links.select(link_key),
        ["_code"],
        "_exists",
        skewed_like=target.select(link_key),
    )
    reason = (
        F.when(F.isnull(KEY_COLUMN), "null_key")
        .when(F.col("_exists"), "reassigned")
        .otherwise("link_gone")
    )
    return flagged.select(*target.columns, reason.alias("reason"))


def find_truncated_texts(
    clients: DataFrame, services: DataFrame, max_length: int = TEXT_WIDTH
) -> DataFrame:
    """Report company names and circuit addresses over ``max_length``, with the text cut off."""

    def find_truncations(
        df: DataFrame, column_name: str, key_column: str, text: Column
    ) -> DataFrame:
        return df.filter(F.length(text) > max_length).select(
            F.lit(column_name).alias("column_name"),
            F.col(key_column).alias("source_key"),
            F.length(text).alias("full_length"),
            F.substr(text, F.lit(max_length + 1)).alias("lost_text"),
        )

    active_clients = extracts.filter_active_clients(clients)
    long_addresses = services.filter(F.length("setup_address") > max_length)
    synced_circuits = with_match_flag(
        long_addresses, active_clients, ["customer_id"], "_active"
    ).filter("_active")
    return union_all(
        [
            find_truncations(
                active_clients, "company_name", "customer_id", F.trim("company_name")
            ),
            find_truncations(
                synced_circuits, "address", "circuit_id", F.col("setup_address")
            ),
        ]
    )


def find_link_quality_issues(
    links: DataFrame, customers: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return links that lack a customer, address or contact, or that match multiple sites."""
    site_counts = sites.groupBy(*LINK_END_KEY).agg(
        F.count("*").alias("fitting_sites"),
        F.count("address").alias("addresses"),
        F.count_if(F.isnotnull("contact_name") & F.isnotnull("contact_no")).alias(
            "contacts"
        ),
    )
    customer_flags = customers.select(
        "cust_record_id",
        F.isnull("customer_id").alias("no_customer"),
        F.isnull("customer_address").alias("no_head_office"),
    )
    no_address = F.when(extracts.uses_head_office(), F.col("no_head_office")).otherwise(
        F.col("addresses") == 0
    )
    return (
        extracts.with_served_end(extracts.with_customers(links, customer_flags))
        .join(site_counts, LINK_END_KEY, "left")
        .fillna(0, ["fitting_sites", "addresses", "contacts"])
        .fillna(True, ["no_customer", "no_head_office"])
        .select(
            "link_record_id",
            "fitting_sites",
            "no_customer",
            no_address.alias("no_address"),
            (F.col("contacts") == 0).alias("no_contact"),
        )
        .filter("no_customer OR no_address OR no_contact OR fitting_sites > 1")
    )


def find_outdated_users(
    users: DataFrame, employments: DataFrame, system_id: int = SYSTEM_EMPLOYEE_ID
) -> DataFrame:
    """Return users with a null ID, no employment record or a mismatched email, by ``finding``."""
    login_key = composite_key(
        [F.col("employee_id"), trimmed_key("official_email")], null_safe=True
    )
    non_system_users = users.filter(
        ~F.col("employee_id").eqNullSafe(system_id)
    ).withColumn("_login", login_key)
    employees = employments.filter(F.isnotnull("employee_id")).withColumn(
        "_login", login_key
    )
    unmatched_users = anti_join(non_system_users, employees, ["_login"])
    finding = (
        F.when(F.isnull("employee_id"), "no_id")
        .when(F.col("_employed"), "email_differs")
        .otherwise("left")
    )
    flagged = with_match_flag(
        unmatched_users, employees, ["employee_id"], "_employed", skewed_like=users
    )
    return flagged.select(
        "employee_id", "full_name", "official_email", finding.alias("finding")
    )


def with_current_status(companies: DataFrame, clients: DataFrame) -> DataFrame:
    """Refresh each company's ``status`` from the ERP, adding ``old_status`` and ``changed``.

    The sync extracts only active clients, so it does not detect deactivations.
    """
    active_keys = extracts.filter_active_clients(clients).select(
        trimmed_key("customer_id").alias(KEY_COLUMN)
    )
    flagged = with_match_flag(
        companies.withColumn(KEY_COLUMN, trimmed_key("company_id")),
        active_keys,
        [KEY_COLUMN],
        "_active",
    )
    old_status = F.col("status")
    new_status = (
        F.when(F.isnull(KEY_COLUMN), old_status)
        .when(F.col("_active"), ACTIVE_STATUS)
        .otherwise(INACTIVE_STATUS)
    )
    updated = flagged.withColumns(
        {
            "status": new_status,
            "old_status": old_status,
            "changed": ~new_status.eqNullSafe(old_status),
        }
    )
    return updated.drop(KEY_COLUMN, "_active")
