"""Streaming jobs over the files of a source table.

Each call processes the available files and returns the stored result. Pass ``state_dir`` to
persist the job's checkpoint and tables, so that the next call processes only new files.

With a ``state_dir``, the latest snapshot may still be incomplete. Jobs that need complete
snapshots defer it until a later snapshot starts arriving or the caller sets ``all_landed``.
"""

from pyspark.sql import DataFrame, SparkSession

from mergeline.plans import feeds
from mergeline.plans.billing import ACCOUNT_SNAPSHOTS
from mergeline.queries.accounts import ACCOUNT_STATE_VIEWS
from mergeline.queries.extracts import EXTRACT_SURVEY_SQL
from mergeline.queries.run_log import RUN_VIEWS
from mergeline.schemas import SOURCES
from mergeline.sources.parquet import ParquetFolder
from mergeline.sources.scratch import create_scratch_folder
from mergeline.streaming.logs import LogCounts, OverdueRuns
from mergeline.streaming.rows import LatestState, SurveyExtract
from mergeline.streaming.snapshots import (
    ChangeFeed,
    SnapshotUpsert,
    CompleteSnapshotJob,
)

_PULLS = SOURCES["billing_customer"]


def _read_complete_snapshots(
    job: CompleteSnapshotJob, folder: ParquetFolder, all_landed: bool
) -> DataFrame:
    job.catch_up(folder.stream("billing_customer"))
    return (job.finish() if all_landed else job).read()


def stream_upsert(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    all_landed: bool = False,
) -> DataFrame:
    """Upsert each complete snapshot exactly once, in order, and return the billing target."""
    folder = ParquetFolder(spark, data_dir)
    feed = feeds.BILLING_CUSTOMERS
    path = state_dir or create_scratch_folder(spark, "stream")
    job = SnapshotUpsert(spark, path, _PULLS, folder.target(feed.target), feed.rule)
    return _read_complete_snapshots(job, folder, all_landed or not state_dir)


def stream_latest_state(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the latest values for each billing account, handling late and out-of-order rows."""
    snapshot_stream = ParquetFolder(spark, data_dir).stream("billing_customer")
    job = LatestState(
        spark,
        state_dir or create_scratch_folder(spark, "stream"),
        _PULLS,
        ACCOUNT_SNAPSHOTS,
    )
    return job.catch_up(snapshot_stream).read()


STREAM_LATEST_STATE_SQL = f"""
WITH {ACCOUNT_STATE_VIEWS}
SELECT account, state.*, min(snapshot_no) OVER own AS first_snapshot, snapshot_no AS last_snapshot
FROM states WINDOW own AS (PARTITION BY account) QUALIFY snapshot_no = max(snapshot_no) OVER own"""


def stream_change_feed(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    all_landed: bool = False,
) -> DataFrame:
    """Return column-level changes between successive snapshots that contain each billing account."""
    job = ChangeFeed(
        spark,
        state_dir or create_scratch_folder(spark, "stream"),
        _PULLS,
        ACCOUNT_SNAPSHOTS,
    )
    return _read_complete_snapshots(
        job, ParquetFolder(spark, data_dir), all_landed or not state_dir
    )


STREAM_CHANGE_FEED_SQL = f"WITH {ACCOUNT_STATE_VIEWS} " + " UNION ALL ".join(
    f"""SELECT account, snapshot_no, '{name}' AS column_name,
               lag(state.{name}::VARCHAR) OVER in_order AS old_value,
               state.{name}::VARCHAR AS new_value
        FROM states WINDOW in_order AS (PARTITION BY account ORDER BY snapshot_no)
        QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in ("customer_name", "address", "mobile", "email", "is_without_onu")
)


def stream_survey_extract(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Build the survey extract incrementally as equipment rows arrive."""
    folder = ParquetFolder(spark, data_dir)
    job = SurveyExtract(
        spark,
        state_dir or create_scratch_folder(spark, "stream"),
        folder.verified_table,
    )
    return job.catch_up(folder.stream("erp_equipment")).read()


STREAM_SURVEY_EXTRACT_SQL = EXTRACT_SURVEY_SQL


def stream_log_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count log lines, runs, failures, stale sources and load errors per installation and hour."""
    job = LogCounts(spark, state_dir or create_scratch_folder(spark, "stream"))
    return job.catch_up(ParquetFolder(spark, data_dir).stream("sync_log")).read()


STREAM_LOG_COUNTS_SQL = """
SELECT installation, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
       count(*) AS line_count,
       count(*) FILTER (starts_with(message, 'start ')) AS started,
       count(*) FILTER (starts_with(message, 'done ')) AS done,
       count(*) FILTER (starts_with(message, 'failed ')) AS failed,
       count(*) FILTER (starts_with(message, 'stale ')) AS stale,
       count(*) FILTER (starts_with(message, 'load_error ')) AS load_errors
FROM (SELECT DISTINCT * FROM sync_log) GROUP BY ALL"""


def stream_overdue_runs(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return an alert for each run that took over five minutes or is unfinished after that long."""
    job = OverdueRuns(spark, state_dir or create_scratch_folder(spark, "stream"))
    return job.catch_up(ParquetFolder(spark, data_dir).stream("sync_log")).read()


STREAM_OVERDUE_RUNS_SQL = f"""
WITH {RUN_VIEWS}
SELECT start_line_id, installation, job, started_at, ended_at,
       if(ended_at IS NULL, 'lost', 'slow') AS alert
FROM runs
WHERE epoch_us(coalesce(ended_at, (SELECT max(logged_at) FROM lines))) - epoch_us(started_at)
      > 300000000"""
