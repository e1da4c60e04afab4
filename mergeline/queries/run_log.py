"""Queries that monitor past sync runs using the collected log."""

from pyspark.sql import DataFrame, SparkSession

from mergeline.plans import run_log
from mergeline.sources.parquet import ParquetFolder

RUN_VIEWS = """
lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(message, 'pulled [a-z_]+: [0-9]{1,10}')
                THEN try_cast(split_part(message, ': ', 2) AS BIGINT) END AS pulled,
           CASE WHEN regexp_full_match(message, 'staged [a-z_]+: [0-9]{1,10}')
                THEN try_cast(split_part(message, ': ', 2) AS BIGINT) END AS staged
    FROM sync_log),
starts AS (
    SELECT line_id AS start_line_id, installation, message[7:] AS job, logged_at AS started_at
    FROM lines WHERE message IN ('start customers', 'start survey')),
placed AS (
    SELECT *, min(line_id) FILTER (message = 'done ' || job
                                   OR starts_with(message, 'failed ' || job || ':'))
              OVER (PARTITION BY start_line_id) AS end_line_id
    FROM (SELECT s.*, l.* EXCLUDE (installation) FROM lines l
          ASOF JOIN starts s ON l.installation = s.installation AND l.line_id >= s.start_line_id)),
runs AS (
    SELECT start_line_id, installation, job, started_at,
           max(logged_at) FILTER (line_id = end_line_id) AS ended_at,
           epoch_us(ended_at) - epoch_us(started_at) AS duration_us,
           coalesce(max(split_part(message, ' ', 1)) FILTER (line_id = end_line_id), 'unfinished')
               AS outcome,
           coalesce(sum(pulled), 0)::BIGINT AS pulled_rows,
           count(*) FILTER (starts_with(message, 'stale ') OR starts_with(message, 'load_error '))
               AS warnings
    FROM placed WHERE end_line_id IS NULL OR line_id <= end_line_id
    GROUP BY start_line_id, installation, job, started_at)"""


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log lines and parse each message into event, subject, row count and detail."""
    return run_log.parse_log_lines(ParquetFolder(spark, data_dir).table("sync_log"))


LOG_PARSE_SQL = """
SELECT line_id, installation, logged_at,
       if(plain OR counted OR explained, split_part(message, ' ', 1), 'other') AS event,
       if(event <> 'other', regexp_extract(message, ' ([a-z_]+)', 1), NULL) AS subject,
       if(counted, try_cast(split_part(message, ': ', 2) AS BIGINT), NULL) AS row_count,
       CASE WHEN explained THEN regexp_extract(message, '(?s): (.*)', 1)
            WHEN event = 'other' THEN message END AS detail
FROM (SELECT DISTINCT *,
             regexp_full_match(message, '(boot|start|done|stale) [a-z_]+') AS plain,
             regexp_full_match(message, '(pulled|staged) [a-z_]+: [0-9]{1,10}') AS counted,
             regexp_full_match(message, '(?s)(failed|load_error) [a-z_]+: .*') AS explained
      FROM sync_log)"""


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each run's timing, outcome, extracted row count and warnings from the log."""
    return run_log.runs(ParquetFolder(spark, data_dir).table("sync_log"))


RUN_HISTORY_SQL = f"WITH {RUN_VIEWS} FROM runs"


def silent_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs in which a table's staged and extracted row counts differ."""
    return run_log.find_row_count_mismatches(
        ParquetFolder(spark, data_dir).table("sync_log")
    )


SILENT_LOAD_FAILURES_SQL = f"""
WITH {RUN_VIEWS}
SELECT start_line_id, installation, job, regexp_extract(message, ' ([a-z_]+)', 1) AS table_name,
       sum(pulled)::BIGINT AS pulled_rows, coalesce(sum(staged), 0)::BIGINT AS staged_rows
FROM placed SEMI JOIN (FROM runs WHERE outcome = 'done') USING (start_line_id)
WHERE line_id < end_line_id GROUP BY ALL HAVING pulled_rows <> staged_rows"""


def error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each distinct job or load error: occurrences, installations and time range."""
    return run_log.summarize_errors(ParquetFolder(spark, data_dir).table("sync_log"))


ERROR_CAUSES_SQL = f"""
SELECT event, subject, detail, count(*) AS occurrences,
       count(DISTINCT installation) AS installations,
       min(logged_at) AS first_seen_at, max(logged_at) AS last_seen_at
FROM ({LOG_PARSE_SQL}) WHERE event IN ('failed', 'load_error') GROUP BY ALL"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive failures per installation and job, with their recovery times."""
    return run_log.find_failure_streaks(
        ParquetFolder(spark, data_dir).table("sync_log")
    )


FAILURE_STREAKS_SQL = f"""
WITH {RUN_VIEWS},
failures AS (
    SELECT *, regexp_extract(message, '^failed (customers|survey):', 1) AS job
    FROM lines WHERE job <> ''),
successes AS (
    SELECT *, message[6:] AS job FROM lines WHERE message IN ('done customers', 'done survey'))
SELECT min(f.line_id) AS first_line_id, f.installation, f.job,
       arg_min(f.logged_at, f.line_id) AS first_failed_at,
       arg_max(f.logged_at, f.line_id) AS last_failed_at,
       count(*) AS failures, s.logged_at AS recovered_at
FROM failures f ASOF LEFT JOIN successes s
  ON f.installation = s.installation AND f.job = s.job AND f.line_id < s.line_id
GROUP BY f.installation, f.job, s.line_id, s.logged_at"""


def row_count_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracts whose row count deviates sharply from the median of the previous five.

    This can indicate a truncated or duplicated extract.
    """
    return run_log.find_row_count_anomalies(
        ParquetFolder(spark, data_dir).table("sync_log")
    )


ROW_COUNT_JUMPS_SQL = f"""
WITH {RUN_VIEWS}
SELECT line_id, installation, logged_at, table_name, pulled AS row_count,
       quantile_disc(pulled, 0.5) OVER recent AS baseline
FROM (SELECT *, regexp_extract(message, ' ([a-z_]+)', 1) AS table_name
      FROM lines WHERE pulled IS NOT NULL)
WINDOW recent AS (PARTITION BY installation, table_name ORDER BY line_id
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND abs(row_count - baseline) * 5 > baseline"""


def sync_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time since last success and longest gap between successes per installation and job."""
    return run_log.compute_freshness(ParquetFolder(spark, data_dir).table("sync_log"))


SYNC_FRESHNESS_SQL = f"""
WITH {RUN_VIEWS},
expected AS (SELECT DISTINCT installation, unnest(['customers', 'survey']) AS job FROM lines),
successes AS (
    SELECT installation, message[6:] AS job, logged_at, epoch_us(logged_at) - epoch_us(
               lag(logged_at) OVER (PARTITION BY installation, message ORDER BY logged_at)) AS gap
    FROM lines WHERE starts_with(message, 'done '))
SELECT installation, job, count(logged_at) AS successes, max(logged_at) AS last_success_at,
       (SELECT epoch_us(max(logged_at)) FROM lines) - epoch_us(max(logged_at)) AS age_us,
       max(gap) AS longest_gap_us
FROM expected LEFT JOIN successes USING (installation, job) GROUP BY installation, job"""


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of run duration on extracted row count for each job.

    This helps predict when a job will take longer than its sync interval.
    """
    return run_log.fit_duration_model(run_history(spark, data_dir))


RUN_DURATION_MODEL_SQL = f"""
WITH {RUN_VIEWS}
SELECT job, runs, if(varies, intercept, NULL) AS base_seconds,
       if(varies, slope, NULL) AS seconds_per_row, if(varies, r * r, NULL) AS r_squared
FROM (SELECT job, count(*) AS runs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
             corr(y, x) AS r, count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS varies
      FROM (SELECT job, pulled_rows AS x, duration_us / 1e6 AS y FROM runs WHERE outcome = 'done')
      GROUP BY job)"""
