import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from mergeline import (
    ParquetFolder,
    SyncWarning,
)
from mergeline.plans import feeds
from mergeline.queries import syncs
from mergeline.schemas import BILLING_CUSTOMER, COMPANY
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import to_multiset, make_df, reference_merge, read_table_rows


@pytest.fixture
def folder(spark, awkward_dir):
    return ParquetFolder(spark, awkward_dir)


def make_failing_reader(read_table, failing_table: str):
    def read_or_fail(table_name):
        if table_name == failing_table:
            raise ConnectionError("no route to host")
        return read_table(table_name)

    return read_or_fail


def raise_connection_error(table_name):
    raise ConnectionError("no route to host")


def make_billing_reader(spark, *customer_ids):
    return lambda table_name: make_df(
        spark,
        [(customer_id, None, None, None, None, None) for customer_id in customer_ids],
        BILLING_CUSTOMER,
    )


def read_audit_trail(warehouse, *columns):
    return [
        tuple(row)
        for row in warehouse.audit.read()
        .orderBy("logged_at")
        .select(*columns)
        .collect()
    ]


def read_stored_targets(warehouse, job):
    return {name: to_multiset(warehouse.target(name).read()) for name in job.targets}


def test_rejected_merge_emits_sync_warning(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, generate_edge_case_tables(conflicts=["tgt_company"])
    )
    with pytest.warns(SyncWarning, match="company_id refused") as recorded_warnings:
        syncs.sync_corporate(spark, data_dir)
    assert recorded_warnings.pop(SyncWarning).message.outcome.conflict_keys > 0


def test_survey_sync_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = to_multiset(syncs.sync_survey(spark, awkward_dir, str(tmp_path)))
    assert (
        to_multiset(syncs.sync_survey(spark, awkward_dir, str(tmp_path)))
        == first_result
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_snapshot_replay_matches_reference_merge(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_snapshot = defaultdict(list)
    for *values, snapshot_no, _ in read_table_rows(data_dir, "billing_customer"):
        rows_by_snapshot[snapshot_no].append(tuple(values))
    target_rows = read_table_rows(data_dir, "tgt_billing_customer")
    expected = []
    for run_no in range(min(rows_by_snapshot), max(rows_by_snapshot) + 1):
        last_good_snapshot_no = max(
            snapshot_no for snapshot_no in rows_by_snapshot if snapshot_no <= run_no
        )
        merge_result = reference_merge(
            target_rows, rows_by_snapshot[last_good_snapshot_no]
        )
        target_rows, updated_count, inserted_count = merge_result or (target_rows, 0, 0)
        outcome = "merged" if merge_result else "refused"
        expected.append(
            (
                run_no,
                last_good_snapshot_no,
                last_good_snapshot_no != run_no,
                outcome,
                len(rows_by_snapshot[last_good_snapshot_no]),
                updated_count,
                inserted_count,
                len(target_rows),
            )
        )
    assert any(is_stale for _, _, is_stale, *_ in expected)
    assert to_multiset(syncs.sync_last_good_snapshot(spark, data_dir)) == to_multiset(
        expected
    )
