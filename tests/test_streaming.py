"""Streaming results must not depend on batch boundaries, arrival order or restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mergeline import ParquetFolder
from mergeline.functions.dates import epoch_hour
from mergeline.plans import feeds, run_log
from mergeline.plans.billing import ACCOUNT_SNAPSHOTS
from mergeline.queries import streams
from mergeline.schemas import SOURCES, TARGETS
from mergeline.sources.versioned import VersionedTable
from mergeline.streaming.base import BatchTable
from mergeline.streaming.logs import LogCounts, OverdueRuns
from mergeline.streaming.rows import LatestState, SurveyExtract
from mergeline.streaming.snapshots import ChangeFeed, SnapshotUpsert
from tests.awkward_tables import START, write_table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    reference_merge,
    read_table_rows,
)

SNAPSHOT_SCHEMA = SOURCES["billing_customer"]
RULE = feeds.BILLING_CUSTOMERS.rule


class LandingZone:
    """A streaming source directory that receives a table's Parquet files one at a time."""

    def __init__(self, spark, root, table):
        self.table = table
        self.files = root / f"{table}.parquet"
        self.files.mkdir(parents=True)
        self.stream = ParquetFolder(spark, str(root)).stream(
            table, maxFilesPerTrigger=1
        )
        self.delivered = 0

    def deliver(self, rows):
        self.delivered += 1
        write_table(self.files / f"{self.delivered}.parquet", self.table, rows)
        return self.stream


def split_into_chunks(rows, num_chunks):
    chunk_size = len(rows) // num_chunks + 1
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def simulate_late_arrivals(rows, sort_key):
    """Sort ``rows`` by ``sort_key``, then move about 10% of them to a random later position."""
    rng = random.Random(5)
    sorted_rows = sorted(rows, key=sort_key)
    arrival_times = [
        rng.uniform(index, len(rows)) if rng.random() < 0.1 else index
        for index in range(len(rows))
    ]
    return [
        row
        for _, row in sorted(
            zip(arrival_times, sorted_rows, strict=True), key=lambda pair: pair[0]
        )
    ]


def pull(customer_id, customer_name, snapshot_no):
    return (customer_id, customer_name, None, None, None, None, snapshot_no, START)


def make_log_line(line_id, offset_seconds, message, installation="a"):
    return (line_id, installation, START + timedelta(seconds=offset_seconds), message)


def compute_expected_target(data_dir):
    target_rows = read_table_rows(data_dir, "tgt_billing_customer")
    snapshot_rows = read_table_rows(data_dir, "billing_customer")
    for snapshot_no in sorted({row[6] for row in snapshot_rows}):
        if merge_result := reference_merge(
            target_rows, [row[:6] for row in snapshot_rows if row[6] == snapshot_no]
        ):
            target_rows = merge_result[0]
    return to_multiset(target_rows)


@pytest.fixture
def dying_after_a_write(monkeypatch):
    """Return a runner that crashes a job right after its nth write, before the batch commits."""

    def run_until_crash(job, stream_df, crash_after_writes):
        original_write = VersionedTable.write
        remaining_writes = iter(range(crash_after_writes - 1, -1, -1))

        def write_then_fail(*args, **kwargs):
            version = original_write(*args, **kwargs)
            if next(remaining_writes) == 0:
                raise OSError("power cut")
            return version

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(VersionedTable, "write", write_then_fail)
            job.catch_up(stream_df)

    return run_until_crash


def test_stream_upsert_matches_reference_merge(spark, sample_dir):
    assert to_multiset(
        streams.stream_upsert(spark, sample_dir)
    ) == compute_expected_target(sample_dir)


def test_upsert_handles_split_snapshots_late_rows_and_crash(
    spark, awkward_dir, tmp_path, dying_after_a_write
):
    def make_job():
        target_df = ParquetFolder(spark, awkward_dir).target("tgt_billing_customer")
        return SnapshotUpsert(
            spark, str(tmp_path / "job"), SNAPSHOT_SCHEMA, target_df, RULE
        )

    landing = LandingZone(spark, tmp_path, "billing_customer")
    first_batch, second_batch, third_batch = split_into_chunks(
        simulate_late_arrivals(
            read_table_rows(awkward_dir, landing.table), lambda row: row[6]
        ),
        3,
    )
    make_job().catch_up(landing.deliver(first_batch))
    dying_after_a_write(make_job(), landing.deliver(second_batch), crash_after_writes=2)
    make_job().catch_up(landing.deliver(third_batch)).finish()
    assert to_multiset(make_job().finish().read()) == compute_expected_target(
        awkward_dir
    )


def test_snapshot_is_merged_when_complete_and_rolled_back_on_late_duplicate_key(
    spark, tmp_path
):
    target_df = make_df(
        spark, [("a", "old", *[None] * 5)], TARGETS["tgt_billing_customer"]
    )
    job = SnapshotUpsert(spark, str(tmp_path / "job"), SNAPSHOT_SCHEMA, target_df, RULE)
    landing = LandingZone(spark, tmp_path, "billing_customer")

    def ingest_and_get_names(rows):
        return sorted(
            row.customer_name
            for row in job.catch_up(landing.deliver(rows)).read().collect()
        )

    assert ingest_and_get_names([pull("a", "first", 1)]) == ["old"]
    assert ingest_and_get_names([pull("b", "second", 2)]) == ["first"]
    assert ingest_and_get_names([pull("A", "repeat", 1)]) == ["old"]
    assert sorted(row.customer_name for row in job.finish().read().collect()) == [
        "old",
        "second",
    ]
    audit_trail = (
        job.audit.read().orderBy("logged_at").select("run_id", "step").collect()
    )
    assert audit_trail == [
        ("snapshot1", "merged"),
        ("snapshot1", "refused"),
        ("snapshot2", "merged"),
    ]


def test_scheduled_stream_does_not_publish_partial_snapshot(spark, empty_dir, tmp_path):
    (tmp_path / "sync_target.parquet").symlink_to(f"{empty_dir}/sync_target.parquet")
    landing = LandingZone(spark, tmp_path, "billing_customer")

    def ingest_and_get_ids(rows, **options):
        landing.deliver(rows)
        target_df = streams.stream_upsert(
            spark, str(tmp_path), str(tmp_path / "job"), **options
        )
        return sorted(row.customer_id for row in target_df.collect())

    assert ingest_and_get_ids([pull("a", "x", 1)]) == []
    assert ingest_and_get_ids([pull("b", "x", 1), pull("c", "x", 2)]) == ["a", "b"]
    assert ingest_and_get_ids([pull("d", "x", 2)], all_landed=True) == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_rejected_merge_writes_no_version_and_replay_never_exposes_older_state(
    spark, tmp_path, monkeypatch
):
    target_df = make_df(
        spark, [("a", "old", *[None] * 5)], TARGETS["tgt_billing_customer"]
    )
    job = SnapshotUpsert(
        spark, str(tmp_path), SNAPSHOT_SCHEMA, target_df, RULE, settle=0
    )
    snapshot_rows = [
        pull("a", "first", 1),
        pull("a", "x", 2),
        pull("A", "y", 2),
        pull("a", "third", 3),
    ]
    job.process(make_df(spark, snapshot_rows, SNAPSHOT_SCHEMA), 0)
    assert [version.label for version in job.target.versions()] == [
        "snapshot1",
        "snapshot3",
    ]

    observed_states = []

    def capture_state(*_):
        observed_states.append(
            sorted(row.customer_name for row in job.read().collect())
        )

    monkeypatch.setattr(job.audit, "record_merge", capture_state)
    job.process(make_df(spark, [pull("b", "late", 1)], SNAPSHOT_SCHEMA), 1)
    assert observed_states == [["third"], ["third"], ["late", "third"]]


def test_file_with_missing_column_fails_stream_and_leaves_state_unchanged(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "billing_customer")
    job = LatestState(spark, str(tmp_path / "job"), SNAPSHOT_SCHEMA, ACCOUNT_SNAPSHOTS)
    job.catch_up(landing.deliver([pull("a", "kept", 1)]))
    missing_column_df = make_df(spark, [pull("a", None, 2)], SNAPSHOT_SCHEMA).drop(
        "customer_name"
    )
    pq.write_table(missing_column_df.toArrow(), landing.files / "2.parquet")
    with pytest.raises(StreamingQueryException, match="lacks the columns"):
        job.catch_up(landing.stream)
    assert [row.customer_name for row in job.read().collect()] == ["kept"]


def test_change_feed_emits_each_change_exactly_once(
    spark, awkward_dir, tmp_path, dying_after_a_write
):
    def make_job():
        return ChangeFeed(
            spark, str(tmp_path / "job"), SNAPSHOT_SCHEMA, ACCOUNT_SNAPSHOTS
        )

    landing = LandingZone(spark, tmp_path, "billing_customer")
    first_batch, second_batch, third_batch = split_into_chunks(
        simulate_late_arrivals(
            read_table_rows(awkward_dir, landing.table), lambda row: row[6]
        ),
        3,
    )
    make_job().catch_up(landing.deliver(first_batch)).finish()
    dying_after_a_write(make_job(), landing.deliver(second_batch), crash_after_writes=2)
    changes_df = make_job().catch_up(landing.deliver(third_batch)).finish().read()
    assert_matches_sql(changes_df, awkward_dir, streams.STREAM_CHANGE_FEED_SQL)


def test_change_feed_is_append_only_for_complete_in_order_snapshots(spark, tmp_path):
    job = ChangeFeed(
        spark, str(tmp_path / "job"), SNAPSHOT_SCHEMA, ACCOUNT_SNAPSHOTS, settle=0
    )
    landing = LandingZone(spark, tmp_path, "billing_customer")
    for rows in ([pull("a", "x", 1)], [pull("b", "x", 2)], [pull("A ", None, 4)]):
        published_files = set(job.read().inputFiles())
        job.catch_up(landing.deliver(rows))
        assert published_files <= set(job.read().inputFiles())
    assert to_multiset(job.read()) == to_multiset(
        [("a", 4, "customer_name", "x", None)]
    )


def test_latest_state_handles_out_of_order_and_redelivered_rows(
    spark, awkward_dir, tmp_path
):
    landing = LandingZone(spark, tmp_path, "billing_customer")
    batches = split_into_chunks(read_table_rows(awkward_dir, landing.table), 3)
    for batch in (batches[2], batches[0], batches[1] + batches[0]):
        job = LatestState(
            spark, str(tmp_path / "job"), SNAPSHOT_SCHEMA, ACCOUNT_SNAPSHOTS
        )
        job.catch_up(landing.deliver(batch))
    assert_matches_sql(job.read(), awkward_dir, streams.STREAM_LATEST_STATE_SQL)


def test_latest_state_rewrites_only_affected_partition(spark, tmp_path):
    job = LatestState(spark, str(tmp_path), SNAPSHOT_SCHEMA, ACCOUNT_SNAPSHOTS)
    job.process(
        make_df(
            spark,
            [pull(f"k{index}", "old", 1) for index in range(200)],
            SNAPSHOT_SCHEMA,
        ),
        0,
    )
    job.process(make_df(spark, [pull("K7", "new", 2)], SNAPSHOT_SCHEMA), 1)
    batch_labels = [partition.version.label for partition in job.table.current_parts()]
    assert batch_labels.count("1") == 1 < batch_labels.count("0")
    assert to_multiset(job.read().select("customer_name")) == {
        ("old",): 199,
        ("new",): 1,
    }


def test_batches_are_compacted_and_late_line_reads_only_its_hour(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchTable, "COMPACT_AT", 2)
    archive = LogCounts(spark, str(tmp_path)).lines
    lines = [
        make_log_line(10 * hour, 3_600 * hour, "start survey") for hour in range(6)
    ]
    for batch_id, line in enumerate(lines):
        archive.add(make_df(spark, [line], SOURCES["sync_log"]), batch_id)
    late_df = make_df(
        spark, [lines[1], make_log_line(11, 3_601, "done survey")], SOURCES["sync_log"]
    )
    assert to_multiset(
        archive.in_hours(late_df, epoch_hour("logged_at")).select("line_id")
    ) == to_multiset([(10,)])
    archive.add(late_df, 6)
    assert [version.label[:3] for version in archive.live()] == ["0_3", "4_5", "6_6"]
    assert len(archive.versions()) <= 5
    assert sorted(row.line_id for row in archive.read().collect()) == [
        0,
        10,
        11,
        20,
        30,
        40,
        50,
    ]


def test_survey_batch_is_not_duplicated_on_retry(
    spark, awkward_dir, tmp_path, dying_after_a_write
):
    tables_read = []

    def read_table(table_name):
        tables_read.append(table_name)
        return ParquetFolder(spark, awkward_dir).table(table_name)

    def make_job():
        return SurveyExtract(spark, str(tmp_path / "job"), read_table)

    landing = LandingZone(spark, tmp_path, "erp_equipment")
    first_batch, second_batch = split_into_chunks(
        read_table_rows(awkward_dir, landing.table), 2
    )
    dying_after_a_write(make_job(), landing.deliver(first_batch), crash_after_writes=1)
    extract_df = make_job().catch_up(landing.deliver(second_batch)).read()
    assert_matches_sql(extract_df, awkward_dir, streams.STREAM_SURVEY_EXTRACT_SQL)
    assert tables_read == ["erp_link", "erp_link_site"]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (LogCounts, streams.STREAM_LOG_COUNTS_SQL),
        (OverdueRuns, streams.STREAM_OVERDUE_RUNS_SQL),
    ],
    ids=["counts", "alerts"],
)
def test_log_jobs_handle_late_lines_duplicates_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, dying_after_a_write, kind, expected
):
    monkeypatch.setattr(BatchTable, "COMPACT_AT", 3)

    def make_job():
        return kind(spark, str(tmp_path / "job"))

    landing = LandingZone(spark, tmp_path, "sync_log")
    batches = split_into_chunks(
        simulate_late_arrivals(
            read_table_rows(awkward_dir, landing.table), lambda row: row[0]
        ),
        4,
    )
    dying_after_a_write(make_job(), landing.deliver(batches[0]), crash_after_writes=1)
    make_job().catch_up(landing.deliver(batches[1]))
    dying_after_a_write(make_job(), landing.deliver(batches[2]), crash_after_writes=2)
    for batch in ([], batches[3], batches[0]):
        make_job().catch_up(landing.deliver(batch))
    assert_matches_sql(make_job().read(), awkward_dir, expected)


def test_alert_fires_on_event_time_and_is_retracted_by_late_line(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sync_log")

    def ingest_and_get_alerts(*lines):
        job = OverdueRuns(spark, str(tmp_path / "job")).catch_up(landing.deliver(lines))
        return job.read().select("start_line_id", "alert").collect()

    assert ingest_and_get_alerts(make_log_line(1, 0, "start survey")) == []
    assert ingest_and_get_alerts(make_log_line(2, 300, None, "b")) == []
    assert ingest_and_get_alerts(make_log_line(3, 301, None, "b")) == [(1, "lost")]
    assert ingest_and_get_alerts(make_log_line(9, 400, "done survey")) == [(1, "slow")]
    assert (
        ingest_and_get_alerts(make_log_line(8, 300, "failed survey: disk full")) == []
    )


def test_late_line_recomputes_only_affected_run(spark, tmp_path, monkeypatch):
    job = OverdueRuns(spark, str(tmp_path))
    reprocessed_line_ids = []
    original_runs = run_log.runs
    hours = [*range(40), 50]
    start_lines = [
        make_log_line(10 * hour, 3_600 * hour, "start survey") for hour in hours
    ]
    job.process(make_df(spark, start_lines, SOURCES["sync_log"]), 0)

    def spy_runs(log_df):
        reprocessed_line_ids.extend(row.line_id for row in log_df.collect())
        return original_runs(log_df)

    monkeypatch.setattr(run_log, "runs", spy_runs)
    end_lines = [
        make_log_line(10 * hour + 1, 3_600 * hour + 1, "done survey")
        for hour in (2, 45, 50)
    ]
    job.process(make_df(spark, end_lines, SOURCES["sync_log"]), 1)
    assert sorted(reprocessed_line_ids) == [20, 21, 390, 451, 500, 501]
    assert dict(job.read().select("start_line_id", "alert").collect()) == {
        10 * hour: "slow" if hour == 39 else "lost" for hour in range(40) if hour != 2
    }


def test_start_keeps_query_active_in_background(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "sync_log")
    job = LogCounts(spark, str(tmp_path / "job"))
    query = job.start(
        landing.deliver([make_log_line(1, 0, "start survey")]), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.read().select("line_count", "started").collect() == [(1, 1)]
