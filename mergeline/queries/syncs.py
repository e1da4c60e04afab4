"""End-to-end sync jobs that load a directory of source tables into a warehouse.

Targets are initialized from ``sync_target``. Pass ``state_dir`` to persist the output and resume
from it on the next call. A rejected merge is recorded in the audit log and reported to the caller
as a ``SyncWarning``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.operators.grouping import union_with_label
from mergeline.operators.reconcile import key_summary
from mergeline.plans import jobs
from mergeline.plans.billing import replay_snapshots
from mergeline.plans.jobs import Job, run_job
from mergeline.plans.service import INITIAL_LOAD_JOBS, cycle_summary, run_cycle
from mergeline.queries import sql
from mergeline.schemas import LONG, TEXT, build_schema
from mergeline.session import map_concurrently, create_small_df
from mergeline.sources.parquet import ParquetFolder
from mergeline.sources.scratch import create_scratch_folder
from mergeline.sources.warehouse import Warehouse

STRICT_SUMMARY = build_schema(
    outcome=TEXT,
    staged_rows=LONG,
    conflict_keys=LONG,
    conflict_rows=LONG,
    rows_before=LONG,
    rows_after=LONG,
)


def _open(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> tuple[ParquetFolder, Warehouse]:
    source = ParquetFolder(spark, data_dir)
    path = state_dir or create_scratch_folder(spark, "warehouse")
    return source, Warehouse(spark, path, starting_targets=source.target)


def _read_stored_targets(job: Job, warehouse: Warehouse) -> DataFrame:
    return union_with_label(
        "target_table", {name: warehouse.target(name).read() for name in job.targets}
    )


def sync_customers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert customer links, billing customers and employees, then insert missing users.

    Returns the union of all four target tables.
    """
    source, warehouse = _open(spark, data_dir, state_dir)
    run_job(jobs.CUSTOMERS, source.verified_table, warehouse)
    return _read_stored_targets(jobs.CUSTOMERS, warehouse).select(
        "target_table",
        *("location_name", "link_id", "customer_id", "customer_name", "link_name"),
        *("customer_address", "contact"),
        *(
            "employee_id",
            "full_name",
            "mobile_no",
            "official_email",
            "designation_name",
        ),
        *("address", "mobile", "email", "is_without_onu"),
        "remark",
    )


_LINKS_REFUSED = sql.has_merge_conflict_sql("tgt_customer_link")
_EARLY_REFUSAL = (
    f"{_LINKS_REFUSED} OR {sql.has_merge_conflict_sql('tgt_billing_customer')}"
)
_CUSTOMER_TARGETS = {
    "tgt_customer_link": sql.upsert_sql("tgt_customer_link"),
    "tgt_employee": sql.upsert_sql("tgt_employee", skipped=_EARLY_REFUSAL),
    "tgt_billing_customer": sql.upsert_sql(
        "tgt_billing_customer", skipped=_LINKS_REFUSED
    ),
    "tgt_user": sql.insert_missing_users_sql(
        sql.upsert_sql("tgt_employee"), skipped=_EARLY_REFUSAL
    ),
}
SYNC_CUSTOMERS_SQL = sql.select_with_views(sql.union_targets_sql(_CUSTOMER_TARGETS))


def sync_survey(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stage the full equipment survey, upsert one row per link, and return the target table."""
    source, warehouse = _open(spark, data_dir, state_dir)
    run_job(jobs.SURVEY, source.verified_table, warehouse)
    return warehouse.target("tgt_survey").read()


_SURVEY_TARGET = sql.upsert_sql("tgt_survey", "first_survey_rows")
SYNC_SURVEY_SQL = sql.select_with_views(
    f"SELECT * EXCLUDE (action) FROM ({_SURVEY_TARGET})"
)


def sync_survey_strict(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge all survey rows under the strict rule and return the outcome and conflict counts."""
    source, warehouse = _open(spark, data_dir, state_dir)
    (step,) = run_job(jobs.SURVEY_STRICT, source.verified_table, warehouse).steps
    counts = step.counts
    summary_row = (
        step.outcome,
        step.staged.rows,
        counts.conflict_keys,
        counts.conflict_rows,
        counts.rows_before,
        counts.rows_after,
    )
    return create_small_df(spark, [summary_row], STRICT_SUMMARY)


SYNC_SURVEY_STRICT_SQL = sql.select_with_views(f"""
SELECT if(count(*) > 0, 'refused', 'merged') AS outcome,
       (SELECT count(*) FROM survey) AS staged_rows,
       count(*) AS conflict_keys, coalesce(sum(n), 0)::BIGINT AS conflict_rows,
       (SELECT count(*) FROM tgt_survey) AS rows_before,
       (SELECT count(*) FROM ({sql.upsert_sql("tgt_survey")})) AS rows_after
FROM (SELECT count(*) AS n FROM survey SEMI JOIN tgt_survey USING (link_record_id)
      GROUP BY link_record_id HAVING n > 1)""")


def sync_corporate(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sync active companies and then their circuits to billing, and return both target tables."""
    source, warehouse = _open(spark, data_dir, state_dir)
    run_job(jobs.CORPORATE, source.verified_table, warehouse)
    targets_df = _read_stored_targets(jobs.CORPORATE, warehouse)
    return targets_df.select(*targets_df.drop("remark").columns, "remark")


_CORPORATE_TARGETS = sql.union_targets_sql(
    {
        "tgt_company": sql.upsert_sql("tgt_company"),
        "tgt_circuit": sql.upsert_circuits_sql(
            skipped=sql.has_merge_conflict_sql("tgt_company")
        ),
    }
)
SYNC_CORPORATE_SQL = sql.select_with_views(_CORPORATE_TARGETS)


def sync_corporate_resume(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Pause the corporate sync after the company step, resume from storage, and count rows per key.

    The counts would expose a repeated company merge, which duplicates rows whose key is null or
    has leading spaces.
    """
    source, warehouse = _open(spark, data_dir, state_dir)
    paused_run = run_job(
        jobs.CORPORATE, source.verified_table, warehouse, stop_after="tgt_company"
    )
    _, reopened_warehouse = _open(spark, data_dir, warehouse.path)
    run_job(
        jobs.CORPORATE,
        source.verified_table,
        reopened_warehouse,
        run_id=paused_run.run_id,
    )
    keys_by_target = {
        feed.target: reopened_warehouse.target(feed.target)
        .read()
        .select(*feed.rule.keys)
        .toDF("key_value")
        for feed in jobs.CORPORATE.feeds
    }
    keys_df = union_with_label("target_table", keys_by_target)
    return keys_df.groupBy("target_table", "key_value").agg(
        F.count("*").alias("row_count")
    )


SYNC_CORPORATE_RESUME_SQL = sql.select_with_views(f"""
SELECT target_table, if(target_table = 'tgt_company', company_id, circuit_id) AS key_value,
       count(*) AS row_count
FROM ({_CORPORATE_TARGETS}) GROUP BY ALL""")


def service_cycle(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run one service cycle (customers, then survey) and return a summary per target."""
    source, warehouse = _open(spark, data_dir, state_dir)
    return cycle_summary(run_cycle(source.verified_table, warehouse), warehouse)


# One (target table, job name, SQL skip condition) tuple per cycle step.
_CYCLE_STEPS = (
    ("tgt_customer_link", "customers", "false"),
    ("tgt_billing_customer", "customers", _LINKS_REFUSED),
    ("tgt_employee", "customers", _EARLY_REFUSAL),
    ("tgt_user", "customers", _EARLY_REFUSAL),
    ("tgt_survey", "survey", "false"),
)
SERVICE_CYCLE_SQL = sql.select_with_views(
    sql.union_all(
        f"""SELECT '{target}' AS target_table, '{job}' AS job, {step_no} AS step_no,
                   CASE WHEN {skip_condition} THEN 'skipped'
                        WHEN {sql.has_merge_conflict_sql(target) if step_no <= 3 else "false"} THEN 'refused'
                        ELSE 'merged' END AS outcome,
                   {sql.extract_row_count_sql(target)} AS staged_rows,
                   (SELECT count(*) FROM {target}) AS rows_before,
                   count(*) FILTER (action = 'updated') AS updated_rows,
                   count(*) FILTER (action = 'inserted') AS inserted_rows, count(*) AS rows_after
            FROM ({_CUSTOMER_TARGETS.get(target, _SURVEY_TARGET)})"""
        for step_no, (target, job, skip_condition) in enumerate(_CYCLE_STEPS, start=1)
    )
)


def sync_repeatable(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sync customers and corporate accounts idempotently, so a rerun neither fails nor adds rows.

    Keys are normalized first, matching is null-safe and rows are deduplicated by key. Returns a
    summary per target.
    """
    source, warehouse = _open(spark, data_dir, state_dir)
    cycle_jobs = [jobs.CUSTOMERS.repeatable(), jobs.CORPORATE.repeatable()]
    return cycle_summary(
        run_cycle(source.verified_table, warehouse, cycle_jobs), warehouse
    )


def sync_last_good_snapshot(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replay each past billing run, using the last staged snapshot when a run's is missing."""
    source, warehouse = _open(spark, data_dir, state_dir)
    return replay_snapshots(source.verified_table("billing_customer"), warehouse)


def sync_initial_load(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load the seven empty targets of a new installation and return their row and key counts."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, state_dir or create_scratch_folder(spark, "warehouse"))
    with warehouse.audit.batched():
        map_concurrently(
            spark,
            lambda job: run_job(
                job, source.verified_table, warehouse, run_id="initial"
            ),
            INITIAL_LOAD_JOBS,
        )
    steps = [step for job in INITIAL_LOAD_JOBS for step in job.steps]
    summaries = {
        step.target: key_summary(warehouse.target(step.target).read(), step.rule)
        for step in steps
    }
    return union_with_label("target_table", summaries)


_FIRST_ROWS = {
    **sql.STORED_EXTRACTS,
    "tgt_user": "(SELECT DISTINCT employee_id FROM employees)",
}
SYNC_INITIAL_LOAD_SQL = sql.select_with_views(
    sql.union_all(f"""SELECT '{target}' AS target_table, count(*) AS row_count,
                   count(*) - count(k) AS null_key_rows, count(DISTINCT k) AS distinct_keys,
                   count(DISTINCT k) FILTER (n > 1) AS repeated_keys
            FROM (SELECT {sql.composite_key_sql(target, "s")} AS k, count(*) OVER (PARTITION BY k) AS n
                  FROM {source_sql} s)""" for target, source_sql in _FIRST_ROWS.items())
)
