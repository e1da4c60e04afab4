"""Tests for grouping log lines into runs. All log lines are synthetic."""

import random
import re
from datetime import timedelta

import pytest

from mergeline.plans import run_log
from mergeline.schemas import SOURCES
from tests.awkward_tables import START, generate_edge_case_log
from tests.support import to_multiset, make_df


def make_log_df(spark, *lines):
    """Build one installation's log from (offset in seconds, message) pairs. Line IDs start at 0."""
    rows = [
        (line_id, "a", START + timedelta(seconds=offset_seconds), message)
        for line_id, (offset_seconds, message) in enumerate(lines)
    ]
    return make_df(spark, rows, SOURCES["sync_log"])


def test_run_ends_at_first_end_line_of_same_job_or_at_next_start(spark):
    log_df = make_log_df(
        spark,
        (0, "pulled survey: 1"),
        (1, "start survey"),
        (2, "failed customers: not this run's end"),
        (3, "pulled survey: 20"),
        (4, "done survey"),
        (5, "pulled survey: 300"),
        (6, "failed survey: too late"),
        (7, "start customers"),
        (8, "stale billing_customer"),
        (9, "start survey"),
        (10, "done customers"),
    )
    runs_df = run_log.runs(log_df).drop("installation", "started_at", "ended_at")
    assert to_multiset(runs_df) == to_multiset(
        [
            (1, "survey", 3_000_000, "done", 20, 0),
            (7, "customers", None, "unfinished", 0, 1),
            (9, "survey", None, "unfinished", 0, 0),
        ]
    )


def test_runs_match_sequential_reference_parser(spark, as_if_large):
    log_rows = generate_edge_case_log(random.Random(9), lines=1_500)
    expected, active_runs = [], {}
    for line_id, installation, _, message in sorted(set(log_rows)):
        run, message = active_runs.get(installation), message or ""
        if message in ("start customers", "start survey"):
            run = {"start_line_id": line_id, "job": message.removeprefix("start ")}
            active_runs[installation] = run | {
                "outcome": "unfinished",
                "pulled_rows": 0,
                "warnings": 0,
            }
            expected.append(active_runs[installation])
        elif run is None:
            continue
        elif message == f"done {run['job']}" or message.startswith(
            f"failed {run['job']}:"
        ):
            active_runs.pop(installation)["outcome"] = message.split()[0]
        elif pulled_match := re.fullmatch("pulled [a-z_]+: ([0-9]{1,10})", message):
            run["pulled_rows"] += int(pulled_match[1])
        elif message.startswith(("stale ", "load_error ")):
            run["warnings"] += 1
    runs_df = run_log.runs(make_df(spark, log_rows, SOURCES["sync_log"]))
    assert to_multiset(runs_df.select(*expected[0])) == to_multiset(
        run.values() for run in expected
    )


def test_freshness_gap_is_zero_for_successes_with_same_timestamp(spark):
    log_df = make_log_df(
        spark, (5, "done survey"), (5, "done survey"), (6, "done customers")
    )
    freshness_df = run_log.compute_freshness(log_df.union(log_df)).drop(
        "installation", "last_success_at"
    )
    assert to_multiset(freshness_df) == to_multiset(
        [("survey", 2, 1_000_000, 0), ("customers", 1, 0, None)]
    )


def test_flags_row_counts_more_than_20_percent_from_median_of_previous_five(spark):
    row_counts = [100, 9_000, 100, 100, 100, 120, 79]
    log_df = make_log_df(
        spark, *((0, f"pulled survey: {count}") for count in row_counts)
    )
    assert run_log.find_row_count_anomalies(log_df).select(
        "row_count", "baseline"
    ).collect() == [(79, 100)]


def test_reports_row_count_mismatch_only_for_successful_runs(spark):
    def make_run_messages(staging_message, end_message):
        return ["start survey", "pulled survey: 9", staging_message, end_message]

    messages = make_run_messages("staged survey: 9", "done survey") + make_run_messages(
        "load_error survey: x", "done survey"
    )
    messages += make_run_messages("staged survey: 4", "failed survey: x")
    mismatches_df = run_log.find_row_count_mismatches(
        make_log_df(spark, *enumerate(messages))
    )
    assert mismatches_df.collect() == [(4, "a", "survey", "survey", 9, 0)]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        (
            [(9_000_000_000 + step, 3 + 2 * step) for step in range(4)],
            (3 - 18e9, 2.0, 1.0),
        ),
        ([(5, 1), (5, 2)], (None, None, None)),
        ([(1, 0.1), (2, 0.1), (3, 0.1)], (None, None, None)),
        ([(1, 1)], (None, None, None)),
    ],
)
def test_duration_regression_requires_variance_in_both_variables(
    spark, points, expected
):
    lines = []
    for row_count, seconds in points:
        lines += [
            (0, "start survey"),
            (0, f"pulled survey: {row_count}"),
            (seconds, "done survey"),
        ]
    ((_, run_count, *regression_stats),) = run_log.fit_duration_model(
        run_log.runs(make_log_df(spark, *lines))
    ).collect()
    assert run_count == len(points)
    assert regression_stats == pytest.approx(expected)
