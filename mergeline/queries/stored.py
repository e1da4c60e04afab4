"""Load and repair queries that write a table, then read it back and return it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.operators.grouping import union_all
from mergeline.operators.repairs import deduplicate_target, with_key_violations
from mergeline.operators.snapshots import SNAPSHOT_COLUMN, list_snapshot_numbers
from mergeline.operators.upsert import ACTION_COLUMN, upsert
from mergeline.plans import feeds, survey
from mergeline.queries import sql
from mergeline.schemas import BILLING_CUSTOMER, BOOLEAN, TARGETS, TEXT, build_schema
from mergeline.sources.audit import DailyLog, log_line
from mergeline.sources.parquet import ParquetFolder
from mergeline.sources.scratch import materialize, create_scratch_folder
from mergeline.sources.versioned import VersionedTable
from mergeline.sources.warehouse import Warehouse

ACCOUNT_STAGING = build_schema(
    account_id=TEXT,
    account_name=TEXT,
    address=TEXT,
    phone=TEXT,
    email=TEXT,
    no_onu=BOOLEAN,
)


def _store_target(name: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    return VersionedTable(
        spark, create_scratch_folder(spark, name), TARGETS[name]
    ).write_annotated(rows)


def stage_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a staging table with each billing snapshot in order, under its own column names."""
    snapshots = ParquetFolder(spark, data_dir).verified_table("billing_customer")
    warehouse = Warehouse(spark, create_scratch_folder(spark, "staging"))
    staging = warehouse.staging("accounts", ACCOUNT_STAGING)
    with warehouse.audit.batched():
        for snapshot_no in list_snapshot_numbers(snapshots):
            snapshot = snapshots.filter(F.col(SNAPSHOT_COLUMN) == snapshot_no).select(
                *BILLING_CUSTOMER.names
            )
            row_count = staging.replace(snapshot, f"pull{snapshot_no}")
            warehouse.audit.record(
                f"pull{snapshot_no}",
                "staging",
                "staged",
                table="accounts",
                rows=row_count,
            )
    return staging.read()


STAGE_REPLACE_SQL = sql.select_with_views(
    "FROM billing_customers b(account_id, account_name, address, phone, email, no_onu)"
)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated log lines by UTC year and day, and return them with a timestamp prefix."""
    lines = ParquetFolder(spark, data_dir).table("sync_log")
    log = DailyLog(spark, create_scratch_folder(spark, "log"), lines.schema)
    log.append(lines.distinct())
    return log.read().select(
        "line_id", "installation", "log_year", "log_day", log_line().alias("line")
    )


RUN_AUDIT_SQL = """
SELECT line_id, installation, year(utc)::INT AS log_year, strftime(utc, '%Y_%m_%d') AS log_day,
       concat(left(strftime(utc, '%d %H:%M:%S.%f'), 13), chr(9), message) AS line
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(logged_at)) AS utc FROM sync_log)"""


def merge_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid customer links and quarantine those with a null or duplicate key.

    Returns the union of both tables. For quarantined rows, ``action`` holds the rejection reason.
    """
    folder = ParquetFolder(spark, data_dir)
    feed = feeds.CUSTOMER_LINKS
    target = folder.target(feed.target)
    source = feed.pull_for_reuse(folder.verified_table)
    flagged, _ = materialize(
        with_key_violations(source, feed.rule, target.schema), "screened"
    )
    quarantine = VersionedTable(
        spark, create_scratch_folder(spark, "quarantine"), flagged.schema
    )
    quarantine.write(flagged.filter(F.isnotnull("reason")))
    merged = upsert(target, flagged.filter(F.isnull("reason")), feed.rule).or_raise()
    return union_all(
        [
            _store_target(feed.target, merged),
            quarantine.read().withColumnRenamed("reason", ACTION_COLUMN),
        ]
    )


MERGE_QUARANTINE_SQL = sql.select_with_views(f"""
WITH screened AS (
    SELECT *, CASE WHEN customer_id IS NULL OR link_id IS NULL THEN 'null_key'
                   WHEN count(*) OVER (PARTITION BY {sql.composite_key_sql("tgt_customer_link", "l")}) > 1
                   THEN 'repeated_key' END AS action
    FROM customer_links l)
FROM ({sql.upsert_sql("tgt_customer_link", "(FROM screened WHERE action IS NULL)")})
UNION ALL BY NAME FROM screened WHERE action IS NOT NULL""")


def merge_survey_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the survey by replacing all rows of each surveyed link, so no equipment is dropped."""
    folder = ParquetFolder(spark, data_dir)
    feed = feeds.SURVEY
    sources = map(folder.verified_table, feed.reads)
    merged = survey.replace_link_rows(folder.target(feed.target), *sources)
    return _store_target(feed.target, merged)


MERGE_SURVEY_REPLACE_SQL = sql.select_with_views(
    """
SELECT *, 'kept' AS action FROM tgt_survey ANTI JOIN survey USING (link_record_id)
UNION ALL SELECT *, NULL, 'replaced' FROM survey SEMI JOIN tgt_survey USING (link_record_id)
UNION ALL SELECT *, NULL, 'inserted' FROM survey ANTI JOIN tgt_survey USING (link_record_id)"""
)


def target_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the company target by company ID, preferring rows that have a remark."""
    feed = feeds.COMPANIES
    order_columns = [
        "remark",
        "company_name",
        "contact_person",
        "contact_phone",
        "contact_email",
        "status",
    ]
    deduplicated = deduplicate_target(
        ParquetFolder(spark, data_dir).target(feed.target), feed.rule, order_columns
    )
    return _store_target(feed.target, deduplicated)


TARGET_DEDUPLICATE_SQL = sql.select_with_views("""
SELECT *, count(*) OVER code AS copies FROM tgt_company WHERE company_id IS NOT NULL
WINDOW code AS (PARTITION BY lower(rtrim(company_id, ' ')))
QUALIFY row_number() OVER (code ORDER BY remark, company_name, contact_person, contact_phone,
                                         contact_email, status, company_id) = 1
UNION ALL SELECT *, count(*) FROM tgt_company WHERE company_id IS NULL GROUP BY ALL""")
