"""Account changes, history and completeness across successive billing master snapshots."""

from pyspark.sql import DataFrame, SparkSession

from mergeline.plans.billing import ACCOUNT_SNAPSHOTS
from mergeline.sources.parquet import ParquetFolder

ACCOUNT_STATE_VIEWS = """
pulled AS (SELECT *, lower(rtrim(customer_id, ' ')) AS account FROM billing_customer),
states AS (
    SELECT account, snapshot_no,
           struct_pack(customer_name, address, mobile, email, is_without_onu) AS state
    FROM pulled WHERE account IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, snapshot_no
                               ORDER BY customer_name, address, mobile, email, is_without_onu) = 1),
steps AS (
    SELECT snapshot_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS previous_no
    FROM billing_customer GROUP BY snapshot_no)"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts added, changed and removed between consecutive snapshots."""
    return ACCOUNT_SNAPSHOTS.differences(
        ParquetFolder(spark, data_dir).table("billing_customer")
    )


SNAPSHOT_DIFF_SQL = f"""
WITH {ACCOUNT_STATE_VIEWS},
later AS (FROM states JOIN steps USING (snapshot_no) WHERE previous_no IS NOT NULL),
earlier AS (SELECT steps.*, account, state FROM states s JOIN steps ON s.snapshot_no = previous_no)
SELECT snapshot_no, account, previous_no,
       CASE WHEN earlier.state IS NULL THEN 'added' WHEN later.state IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       unnest(coalesce(later.state, earlier.state))
FROM later FULL JOIN earlier USING (snapshot_no, previous_no, account)
WHERE later.state IS DISTINCT FROM earlier.state"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each account, which an upsert does not retain."""
    return ACCOUNT_SNAPSHOTS.history(
        ParquetFolder(spark, data_dir).table("billing_customer")
    )


SNAPSHOT_HISTORY_SQL = f"""
WITH {ACCOUNT_STATE_VIEWS}
SELECT account, (row_number() OVER in_order)::INT AS version_no, state.*,
       snapshot_no AS valid_from, lead(snapshot_no) OVER in_order AS valid_to
FROM (FROM states
      QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account ORDER BY snapshot_no))
WINDOW in_order AS (PARTITION BY account ORDER BY snapshot_no)"""


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report signs that a snapshot is unsafe to merge: missing or duplicate accounts, late rows."""
    report = ACCOUNT_SNAPSHOTS.completeness(
        ParquetFolder(spark, data_dir).table("billing_customer")
    )
    return report.withColumnsRenamed(
        {
            "keys": "accounts",
            "repeated_keys": "repeated_accounts",
            "lost_keys": "lost_accounts",
        }
    )


SNAPSHOT_COMPLETENESS_SQL = f"""
WITH {ACCOUNT_STATE_VIEWS},
figures AS (
    SELECT snapshot_no, count(*) AS row_count, count(*) - count(account) AS null_key_rows,
           count(DISTINCT account) AS accounts,
           count(DISTINCT account) FILTER (copies > 1) AS repeated_accounts,
           count(*) FILTER (landed_at > deadline) AS late_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_no, account) AS copies,
                 (SELECT min(landed_at) FROM pulled WHERE snapshot_no > p.snapshot_no) AS deadline
          FROM pulled p)
    GROUP BY snapshot_no),
lost AS (
    SELECT steps.snapshot_no, count(*) AS n FROM steps JOIN states e ON e.snapshot_no = previous_no
    ANTI JOIN states l ON l.snapshot_no = steps.snapshot_no AND l.account = e.account GROUP BY 1)
SELECT snapshot_no, row_count, null_key_rows, accounts, repeated_accounts,
       coalesce(n, 0) AS lost_accounts, late_rows,
       coalesce(n * 10 > lag(accounts) OVER (ORDER BY snapshot_no), false) AS looks_cut
FROM figures LEFT JOIN lost USING (snapshot_no)"""
