"""Run metrics derived from the collected logs of many sync installations.

Lines may be delivered twice and have no run ID; ``line_id`` orders them within an
installation. The log can be heavily skewed toward one installation, so calculations over
preceding lines use ``operators.ordered``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.functions import messages
from mergeline.functions.dates import (
    MICROS_PER_SECOND,
    truncate_to_hour,
    micros_between,
)
from mergeline.functions.messages import LOGGED_JOBS
from mergeline.functions.values import total
from mergeline.operators.joins import lookup_join
from mergeline.operators.ordered import (
    BLOCK_COLUMN,
    with_blocks,
    with_preceding_max,
    with_preceding_values,
)
from mergeline.sources.scratch import materialize

BASELINE_PULLS = 5
JUMP_SHARE_DIVISOR = 5

# Maps each hourly count column to the message prefix it counts.
HOURLY_COUNTS = {
    "started": "start ",
    "done": "done ",
    "failed": "failed ",
    "stale": "stale ",
    "load_errors": "load_error ",
}

_LINE = ("line_id", "installation", "logged_at")
_RUN = ("start_line_id", "installation", "job")


def parse_log_lines(log: DataFrame) -> DataFrame:
    """Deduplicate lines and parse messages into ``event``, ``subject``, ``row_count`` and ``detail``."""
    message = F.col("message")
    return (
        log.distinct()
        .withColumn("event", messages.parse_event(message))
        .withColumns(messages.parse_event_fields(message, F.col("event")))
        .drop("message")
    )


def runs(log: DataFrame) -> DataFrame:
    """Return one row per run with its start, end, outcome, duration, pulled rows and warnings.

    A run ends at its job's next ``done`` or ``failed`` line. If any job starts first, or the log
    ends, the outcome is ``unfinished``.
    """
    message = F.col("message")
    milestone = F.col("milestone")
    logged_at = F.col("logged_at")
    lines = assign_lines_to_runs(
        log,
        pulled=messages.parse_row_count(message, "pulled"),
        warning=F.when(messages.is_warning(message), True),
    )
    started_at = F.max(F.when(milestone == "start", logged_at))
    ended_at = F.max(F.when(milestone != "start", logged_at))
    outcome = (
        F.when(F.bool_or(milestone == "done"), "done")
        .when(F.bool_or(milestone == "failed"), "failed")
        .otherwise("unfinished")
    )
    return lines.groupBy(*_RUN).agg(
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        micros_between(started_at, ended_at).alias("duration_us"),
        outcome.alias("outcome"),
        total("pulled").alias("pulled_rows"),
        F.count("warning").alias("warnings"),
    )


def assign_lines_to_runs(log: DataFrame, **detail_columns: Column) -> DataFrame:
    """Deduplicate log lines and tag each with its run's ``start_line_id`` and ``job``.

    Returns each run's start and end lines, marked by ``milestone``, and the lines between them
    where any of ``detail_columns`` is non-null. Message text is dropped before any shuffle.
    """
    line_id = F.col("line_id")
    milestone = F.col("milestone")
    job = F.col("job")
    lines = (
        _with_milestones(_with_line_blocks(log))
        .withColumns(detail_columns)
        .dropna(how="all", subset=["milestone", *detail_columns])
        .drop("message")
        .distinct()
    )
    run_start = F.when(milestone == "start", F.struct(line_id, job))
    job_ends = {
        name: F.when((milestone != "start") & (job == name), line_id)
        for name in LOGGED_JOBS
    }
    annotated = with_preceding_max(
        lines, ["installation"], "line_id", last_start=run_start, **job_ends
    )

    # A line belongs to the most recently started run, unless that run's job has since ended.
    run = F.coalesce(run_start, "last_start")
    last_end = F.coalesce(
        *(F.when(run["job"] == name, F.col(name)) for name in job_ends)
    )
    is_open = last_end.isNull() | (last_end < run["line_id"])
    return annotated.filter(run.isNotNull() & is_open).select(
        run["line_id"].alias("start_line_id"),
        run["job"].alias("job"),
        F.when(job == run["job"], milestone).alias("milestone"),
        *_LINE,
        *detail_columns,
    )


def find_row_count_mismatches(log: DataFrame) -> DataFrame:
    """Return tables whose staged and pulled row counts differ in a run that ended with ``done``."""
    message = F.col("message")
    pulled, staged = (
        messages.parse_row_count(message, event) for event in ("pulled", "staged")
    )
    table_name = F.when(
        F.coalesce(pulled, staged).isNotNull(), messages.parse_subject(message)
    )
    lines = assign_lines_to_runs(
        log, table_name=table_name, pulled=pulled, staged=staged
    )
    table_counts = lines.groupBy(*_RUN, "table_name").agg(
        F.sum("pulled").alias("pulled_rows"),
        total("staged").alias("staged_rows"),
        F.bool_or(F.col("milestone") == "done").alias("done"),
    )
    is_mismatch = F.col("pulled_rows") != F.col("staged_rows")
    mismatched_or_done, _ = materialize(
        table_counts.filter(is_mismatch | F.col("done")), "loads"
    )
    successful_runs = mismatched_or_done.filter("done").select("start_line_id")
    mismatches = mismatched_or_done.filter(is_mismatch).drop("done")
    return lookup_join(mismatches, successful_runs, ["start_line_id"], "inner")


def summarize_errors(log: DataFrame) -> DataFrame:
    """Return occurrence and installation counts and first and last seen times per distinct error."""
    message = F.col("message")
    errors = log.filter(
        message.startswith("failed ") | message.startswith("load_error ")
    )
    return (
        parse_log_lines(errors)
        .filter(F.col("event") != "other")
        .groupBy("event", "subject", "detail")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("installation").alias("installations"),
            F.min("logged_at").alias("first_seen_at"),
            F.max("logged_at").alias("last_seen_at"),
        )
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per installation and job, with its recovery time."""
    is_failure = F.col("milestone") == "failed"
    line_id = F.col("line_id")
    logged_at = F.col("logged_at")
    end_lines = _with_milestones(_with_line_blocks(log)).filter(
        F.col("milestone") != "start"
    )
    partition_keys = ["installation", "job"]
    # A streak and the success that ends it share the same preceding success, so group on that.
    annotated = with_preceding_max(
        end_lines.drop("message").distinct(),
        partition_keys,
        "line_id",
        last_success=F.when(~is_failure, line_id),
    )
    failed_line_id = F.when(is_failure, line_id)
    return (
        annotated.groupBy(*partition_keys, "last_success")
        .agg(
            F.min(failed_line_id).alias("first_line_id"),
            F.min_by(logged_at, failed_line_id).alias("first_failed_at"),
            F.max_by(logged_at, failed_line_id).alias("last_failed_at"),
            F.count_if(is_failure).alias("failures"),
            F.max(F.when(~is_failure, logged_at)).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
        .select(
            "first_line_id",
            *partition_keys,
            "first_failed_at",
            "last_failed_at",
            "failures",
            "recovered_at",
        )
    )


def find_row_count_anomalies(log: DataFrame) -> DataFrame:
    """Return pulls whose row count deviates by more than 20% from the median of the previous five."""
    message = F.col("message")
    pulls = (
        _with_line_blocks(log)
        .select(
            *_LINE,
            BLOCK_COLUMN,
            messages.parse_subject(message).alias("table_name"),
            messages.parse_row_count(message, "pulled").alias("row_count"),
        )
        .filter(F.isnotnull("row_count"))
        .distinct()
    )
    partition_keys = ["installation", "table_name"]
    baseline = F.col("baseline")
    return (
        with_preceding_values(
            pulls, partition_keys, "line_id", "row_count", BASELINE_PULLS, "recent"
        )
        .filter(F.size("recent") == BASELINE_PULLS)
        .withColumn("baseline", F.get(F.sort_array("recent"), BASELINE_PULLS // 2))
        .filter(F.abs(F.col("row_count") - baseline) * JUMP_SHARE_DIVISOR > baseline)
        .select(*_LINE, "table_name", "row_count", "baseline")
    )


def compute_freshness(log: DataFrame) -> DataFrame:
    """Return the success count, age of the last success and longest gap per installation and job.

    Age is relative to the latest timestamp in the whole log.
    """
    partition_keys = ["installation", "job"]
    success_times = (
        _with_milestones(with_blocks(log, ["installation"], F.unix_micros("logged_at")))
        .filter(F.col("milestone") == "done")
        .groupBy(*partition_keys, BLOCK_COLUMN, "logged_at")
        .agg(F.count_distinct("line_id").alias("lines"))
    )
    # Successes with the same timestamp count as consecutive, with a gap of zero.
    gap = F.coalesce(
        micros_between("previous_at", "logged_at"), F.when(F.col("lines") > 1, 0)
    )
    success_stats = (
        with_preceding_max(
            success_times, partition_keys, "logged_at", previous_at=F.col("logged_at")
        )
        .groupBy(*partition_keys)
        .agg(
            F.sum("lines").alias("successes"),
            F.max("logged_at").alias("last_success_at"),
            F.max(gap).alias("longest_gap_us"),
        )
    )
    expected_jobs = (
        log.select("installation")
        .distinct()
        .withColumn("job", F.explode(F.lit(list(LOGGED_JOBS))))
    )
    latest_logged_at = log.agg(F.max("logged_at")).scalar()
    return expected_jobs.join(success_stats, partition_keys, "left").select(
        *partition_keys,
        F.coalesce("successes", F.lit(0)).alias("successes"),
        "last_success_at",
        micros_between("last_success_at", latest_logged_at).alias("age_us"),
        "longest_gap_us",
    )


def fit_duration_model(all_runs: DataFrame) -> DataFrame:
    """Fit a per-job linear regression of duration in seconds on pulled rows, for successful runs.

    The fit is null if either variable is constant. Regression aggregates merge centred moments,
    which preserves precision when row counts are large.
    """
    pulled_rows = F.col("pulled_rows")
    duration_us = F.col("duration_us")
    seconds = duration_us / MICROS_PER_SECOND
    has_variance = (F.min(pulled_rows) < F.max(pulled_rows)) & (
        F.min(duration_us) < F.max(duration_us)
    )
    return (
        all_runs.filter(F.col("outcome") == "done")
        .groupBy("job")
        .agg(
            F.count("*").alias("runs"),
            F.when(has_variance, F.regr_intercept(seconds, pulled_rows)).alias(
                "base_seconds"
            ),
            F.when(has_variance, F.regr_slope(seconds, pulled_rows)).alias(
                "seconds_per_row"
            ),
            F.when(has_variance, F.regr_r2(seconds, pulled_rows)).alias("r_squared"),
        )
    )


def compute_hourly_counts(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and the ``HOURLY_COUNTS`` per installation and UTC hour.

    ``lines`` must already be deduplicated.
    """
    return lines.groupBy(
        "installation", truncate_to_hour("logged_at").alias("hour_start")
    ).agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("message").startswith(prefix)).alias(name)
            for name, prefix in HOURLY_COUNTS.items()
        ),
    )


def _with_line_blocks(log: DataFrame) -> DataFrame:
    return with_blocks(log, ["installation"], F.col("line_id"))


def _with_milestones(log: DataFrame) -> DataFrame:
    """Add ``milestone`` and ``job`` columns, which are null unless the line starts or ends a job."""
    with_milestone = log.withColumn(
        "milestone", messages.parse_milestone(F.col("message"))
    )
    return with_milestone.withColumn(
        "job",
        F.when(F.isnotnull("milestone"), messages.parse_subject(F.col("message"))),
    )
