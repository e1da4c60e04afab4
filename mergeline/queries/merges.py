"""Individual upserts into the ``sync_target`` tables. Each result row includes its ``action``.

A rejected merge issues a ``SyncWarning`` and returns the target with every row marked ``kept``.
The result of ``merge_feed`` also provides row counts and can raise an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline import schemas
from mergeline.functions.keys import exact_key
from mergeline.operators.upsert import (
    ACTION_COLUMN,
    MergeResult,
    project_insert_values,
    upsert,
)
from mergeline.plans import feeds, findings, survey
from mergeline.plans.feeds import Feed, FollowUp
from mergeline.queries import sql
from mergeline.sources.parquet import ParquetFolder
from mergeline.sources.scratch import materialize


def merge_feed(feed: Feed, folder: ParquetFolder) -> MergeResult:
    """Upsert a feed's extract into its target, both read from ``folder``, without writing the target."""
    return upsert(
        folder.target(feed.target), feed.pull_for_reuse(folder.table), feed.rule
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update only the contact details of existing billing accounts, and mark inserted ones ``new``."""
    contact_values = {"mobile": "mobile", "email": "email"}
    insert_values = {
        "customer_id": "customer_id",
        "customer_name": "customer_name",
        "remark": "'new'",
    }
    feed = feeds.BILLING_CUSTOMERS.with_rule(
        update=contact_values, insert=contact_values | insert_values
    )
    return merge_feed(feed, ParquetFolder(spark, data_dir)).rows


MERGE_UPSERT_SQL = sql.select_with_views(
    sql.upsert_sql(
        "tgt_billing_customer",
        update=["mobile", "email"],
        insert={
            name: f"s.{name}"
            for name in ("customer_id", "customer_name", "mobile", "email")
        }
        | {"remark": "'new'"},
    )
)


def merge_customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer links on the composite key of customer ID and link ID."""
    return merge_feed(feeds.CUSTOMER_LINKS, ParquetFolder(spark, data_dir)).rows


MERGE_CUSTOMER_LINKS_SQL = sql.select_with_views(sql.upsert_sql("tgt_customer_link"))


def merge_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert employees on employee ID."""
    return merge_feed(feeds.EMPLOYEES, ParquetFolder(spark, data_dir)).rows


MERGE_EMPLOYEES_SQL = sql.select_with_views(sql.upsert_sql("tgt_employee"))


def merge_billing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest billing master snapshot on customer ID."""
    return merge_feed(feeds.BILLING_CUSTOMERS, ParquetFolder(spark, data_dir)).rows


MERGE_BILLING_CUSTOMERS_SQL = sql.select_with_views(
    sql.upsert_sql("tgt_billing_customer")
)


def merge_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each link's first survey row; ``source_rows`` is the count before deduplication."""
    folder = ParquetFolder(spark, data_dir)
    return survey.upsert_first_rows(
        folder.target("tgt_survey"), *folder.tables(*feeds.SURVEY.reads)
    )


MERGE_SURVEY_SQL = sql.select_with_views(f"""
SELECT m.*, coalesce(f.source_rows, 0) AS source_rows
FROM ({sql.upsert_sql("tgt_survey", "first_survey_rows")}) m
LEFT JOIN first_survey_rows f USING (link_record_id)""")


def merge_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert active companies on their raw ID, trimming text and truncating names to fit."""
    return merge_feed(feeds.COMPANIES, ParquetFolder(spark, data_dir)).rows


MERGE_COMPANIES_SQL = sql.select_with_views(sql.upsert_sql("tgt_company"))


def merge_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert circuits on their raw ID. The trimmed ID is written only on insert."""
    return merge_feed(feeds.CIRCUITS, ParquetFolder(spark, data_dir)).rows


MERGE_CIRCUITS_SQL = sql.select_with_views(sql.upsert_circuits_sql())


def post_merge_insert(
    spark: SparkSession, data_dir: str, follow_up: FollowUp = feeds.MISSING_USERS
) -> DataFrame:
    """Merge employees, then run ``follow_up`` on the result. The default inserts missing users."""
    folder = ParquetFolder(spark, data_dir)
    employees, _ = materialize(
        merge_feed(feeds.EMPLOYEES, folder).rows.drop(ACTION_COLUMN), "employees"
    )
    return upsert(
        folder.target(follow_up.target), follow_up.derive(employees), follow_up.rule
    ).rows


POST_MERGE_INSERT_SQL = sql.select_with_views(
    sql.insert_missing_users_sql(sql.upsert_sql("tgt_employee"))
)


def merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer links idempotently, using null-safe keys and a source deduplicated by key."""
    order_by = [
        "customer_id",
        "link_id",
        "link_name",
        "customer_name",
        "location_name",
        "customer_address",
        "contact",
    ]
    feed = feeds.CUSTOMER_LINKS.with_rule(null_safe=True, first_by=order_by)
    return merge_feed(feed, ParquetFolder(spark, data_dir)).rows


MERGE_NULL_SAFE_SQL = sql.select_with_views(
    sql.upsert_sql(
        "tgt_customer_link",
        """(FROM customer_links QUALIFY row_number() OVER (
                PARTITION BY lower(rtrim(customer_id, ' ')), lower(rtrim(link_id, ' '))
                ORDER BY customer_id, link_id, link_name, customer_name, location_name,
                         customer_address, contact) = 1)""",
        on=" AND ".join(
            f"{sql.normalize_key_sql(f't.{key}')} IS NOT DISTINCT FROM {sql.normalize_key_sql(f's.{key}')}"
            for key in ("customer_id", "link_id")
        ),
    )
)


def merge_exact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the billing master on exact keys, where case and trailing spaces are significant."""
    feed = feeds.BILLING_CUSTOMERS.with_rule(compare=exact_key)
    return merge_feed(feed, ParquetFolder(spark, data_dir)).rows


MERGE_EXACT_KEYS_SQL = sql.select_with_views(
    sql.upsert_sql("tgt_billing_customer", on="t.customer_id = s.customer_id")
)


def merge_trimmed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert circuits idempotently, cleaning them first so padded IDs match their existing rows."""
    folder = ParquetFolder(spark, data_dir)
    feed = feeds.CIRCUITS.with_rule(
        first_by=["circuit_id", "company_id", "location_name", "address"]
    )
    cleaned = project_insert_values(
        feed.pull_for_reuse(folder.table), feed.rule, schemas.CIRCUIT
    )
    valid_circuits = cleaned.filter(F.isnotnull("circuit_id"))
    return upsert(folder.target(feed.target), valid_circuits, feed.rule).rows


MERGE_TRIMMED_KEYS_SQL = sql.select_with_views(
    sql.upsert_sql(
        "tgt_circuit",
        """(FROM clean_circuits WHERE circuit_id IS NOT NULL QUALIFY row_number() OVER (
                PARTITION BY lower(circuit_id)
                ORDER BY circuit_id, company_id, location_name, address) = 1)""",
        update=["company_id", "location_name", "address"],
    )
)


def merge_company_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the status of each company in the target so deactivations propagate to billing."""
    folder = ParquetFolder(spark, data_dir)
    return findings.with_current_status(
        folder.target("tgt_company"), folder.table("erp_client")
    )


MERGE_COMPANY_STATUS_SQL = sql.select_with_views("""
SELECT * EXCLUDE (now) REPLACE (now AS status), status AS old_status,
       now IS DISTINCT FROM status AS changed
FROM (SELECT *, if(company_id IS NULL, status, (EXISTS (
          FROM companies c WHERE lower(trim(c.company_id, ' ')) = lower(trim(t.company_id, ' '))
      ))::INT) AS now
      FROM tgt_company t)""")
