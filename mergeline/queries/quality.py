"""Data quality checks that explain dropped rows, missing values and truncated text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.functions.keys import case_insensitive_key
from mergeline.operators import profile
from mergeline.operators.grouping import union_with_label
from mergeline.plans import findings
from mergeline.plans.feeds import TEXT_WIDTH
from mergeline.queries import sql
from mergeline.schemas import SOURCES, TEXT
from mergeline.sources.parquet import ParquetFolder

TEXT_KEYS = (
    ("erp_customer", "customer_id"),
    ("erp_link", "link_id"),
    ("erp_client", "customer_id"),
    ("erp_client_service", "circuit_id"),
    ("billing_customer", "customer_id"),
)
# (child table, foreign key column, parent table, referenced column)
FOREIGN_KEYS = (
    ("erp_link", "cust_record_id", "erp_customer", "cust_record_id"),
    ("erp_link_site", "link_record_id", "erp_link", "link_record_id"),
    ("erp_equipment", "link_record_id", "erp_link", "link_record_id"),
    ("erp_employee", "location_id", "erp_location", "location_id"),
    ("erp_employee", "func_designation_id", "erp_designation", "designation_id"),
    ("erp_client_service", "customer_id", "erp_client", "customer_id"),
)
# (child target, shared key column, parent target)
TARGET_FOREIGN_KEYS = (
    ("tgt_circuit", "company_id", "tgt_company"),
    ("tgt_user", "employee_id", "tgt_employee"),
    ("tgt_survey", "link_id", "tgt_customer_link"),
)
PROFILED_TABLES = (
    "erp_customer",
    "erp_link",
    "erp_link_site",
    "erp_equipment",
    "erp_employee",
    "erp_client",
    "erp_client_service",
    "billing_customer",
)


def key_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text key's null rows, padded rows and distinct values per normalization rule."""
    folder = ParquetFolder(spark, data_dir)
    return union_with_label(
        "key_column",
        {
            f"{table}.{key}": profile.profile_key_quality(folder.table(table), key)
            for table, key in TEXT_KEYS
        },
    )


KEY_QUALITY_REPORT_SQL = sql.union_all(
    f"""SELECT '{table}.{key}' AS key_column, count(*) AS row_count,
               count(*) - count({key}) AS null_rows,
               count(*) FILTER ({key} LIKE ' %') AS leading_rows,
               count(*) FILTER ({key} LIKE '% ') AS trailing_rows,
               count(DISTINCT {key}) AS distinct_exact,
               count(DISTINCT lower(rtrim({key}, ' '))) AS distinct_matched,
               count(DISTINCT lower(trim({key}, ' '))) AS distinct_trimmed
        FROM {table}""" for table, key in TEXT_KEYS
)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values that have no parent row, with the row count for each."""
    folder = ParquetFolder(spark, data_dir)
    orphans = {
        f"{child}.{column}": profile.find_orphan_keys(
            folder.table(child), column, folder.table(parent), parent_column
        )
        for child, column, parent, parent_column in FOREIGN_KEYS
    }
    return union_with_label("child_column", orphans)


ORPHAN_REFERENCES_SQL = sql.union_all(
    f"""SELECT '{child}.{column}' AS child_column, c.{column}::VARCHAR AS missing_value,
               count(*) AS child_rows
        FROM {child} c ANTI JOIN {parent} p ON c.{column} = p.{parent_column} GROUP BY c.{column}"""
    for child, column, parent, parent_column in FOREIGN_KEYS
)


def target_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized keys in each child target that are missing from its parent target.

    Targets are merged one at a time, so a rejected or interrupted run can leave them inconsistent.
    """
    folder = ParquetFolder(spark, data_dir)

    def read_keys(target: str, column: str) -> DataFrame:
        return folder.target(target).select(
            case_insensitive_key(F.col(column).cast("string")).alias(column)
        )

    orphans = {
        f"{child}.{key}": profile.find_orphan_keys(
            read_keys(child, key), key, read_keys(parent, key), key
        )
        for child, key, parent in TARGET_FOREIGN_KEYS
    }
    return union_with_label("child_column", orphans)


TARGET_ORPHANS_SQL = sql.select_with_views(
    sql.union_all(
        f"""SELECT '{child}.{key}' AS child_column,
                   {sql.normalize_key_sql(f"c.{key}")}::VARCHAR AS missing_value, count(*) AS child_rows
            FROM {child} c ANTI JOIN {parent} p
              ON {sql.normalize_key_sql(f"c.{key}")} = {sql.normalize_key_sql(f"p.{key}")} GROUP BY ALL"""
        for child, key, parent in TARGET_FOREIGN_KEYS
    )
)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source text column for nulls, blanks, padding, non-ASCII text and length."""
    folder = ParquetFolder(spark, data_dir)
    return union_with_label(
        "table_name",
        {
            table: profile.profile_text_columns(folder.table(table), TEXT_WIDTH)
            for table in PROFILED_TABLES
        },
    )


SOURCE_COLUMN_PROFILE_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS null_rows,
               count(*) FILTER (regexp_full_match(v, ' *')) AS blank_rows,
               count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_rows,
               count(*) FILTER (regexp_matches(v, '[^[:ascii:]]')) AS non_ascii_rows,
               count(*) FILTER (length(v) > 500) AS long_rows, max(length(v))::INT AS max_length
        FROM (SELECT {field.name} AS v FROM {table})"""
    for table in PROFILED_TABLES
    for field in SOURCES[table]
    if field.dataType == TEXT
)


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the text that the corporate sync truncates from company names and circuit addresses."""
    return findings.find_truncated_texts(
        *ParquetFolder(spark, data_dir).tables("erp_client", "erp_client_service")
    )


TRUNCATION_REPORT_SQL = sql.select_with_views("""
SELECT column_name, source_key, length(v)::INT AS full_length, substr(v, 501) AS lost_text
FROM (SELECT 'company_name' AS column_name, company_id AS source_key, trim(company_name, ' ') AS v
      FROM companies
      UNION ALL
      SELECT 'address', circuit_id, setup_address
      FROM erp_client_service SEMI JOIN companies ON company_id = customer_id)
WHERE length(v) > 500""")


def link_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that are synced more than once or without a customer, address or contact."""
    return findings.find_link_quality_issues(
        *ParquetFolder(spark, data_dir).tables(
            "erp_link", "erp_customer", "erp_link_site"
        )
    )


LINK_DATA_GAPS_SQL = """
SELECT l.link_record_id, count(s.link_record_id) AS fitting_sites,
       count(customer_id) = 0 AS no_customer,
       count(if(service_id IN (3, 16), customer_address, address)) = 0 AS no_address,
       count(contact_name || contact_no) = 0 AS no_contact
FROM erp_link l LEFT JOIN erp_customer USING (cust_record_id)
LEFT JOIN erp_link_site s
       ON s.link_record_id = l.link_record_id AND s.location_type = if(l.service_id = 2, 2, 1)
GROUP BY l.link_record_id HAVING no_customer OR no_address OR no_contact OR fitting_sites > 1"""


def user_account_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose employee has left or changed email. The user sync is insert-only."""
    folder = ParquetFolder(spark, data_dir)
    return findings.find_outdated_users(
        folder.target("tgt_user"), folder.table("erp_employee")
    )


USER_ACCOUNT_REVIEW_SQL = sql.select_with_views("""
FROM (SELECT employee_id, full_name, official_email,
             CASE WHEN employee_id IS NULL THEN 'no_id'
                  WHEN employee_id = 111 THEN NULL
                  WHEN NOT EXISTS (FROM erp_employee e WHERE e.employee_id = u.employee_id)
                  THEN 'left'
                  WHEN NOT EXISTS (FROM erp_employee e WHERE e.employee_id = u.employee_id
                                   AND lower(trim(e.official_email, ' '))
                                       IS NOT DISTINCT FROM lower(trim(u.official_email, ' ')))
                  THEN 'email_differs' END AS finding
      FROM tgt_user u)
WHERE finding IS NOT NULL""")
