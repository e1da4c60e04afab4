"""Backfill a target by replaying landed snapshots of the billing customer master."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.operators.snapshots import (
    SNAPSHOT_COLUMN,
    SnapshotSeries,
    list_snapshot_numbers,
)
from mergeline.plans import jobs
from mergeline.schemas import BOOLEAN, INT, LONG, TEXT, build_schema
from mergeline.session import create_small_df
from mergeline.sources.warehouse import Warehouse

ACCOUNT_SNAPSHOTS = SnapshotSeries(
    id_column="customer_id",
    key="account",
    values=("customer_name", "address", "mobile", "email", "is_without_onu"),
)

_RUN = "pull"

REPLAY_SUMMARY_SCHEMA = build_schema(
    run_no=INT,
    snapshot_used=INT,
    stale=BOOLEAN,
    outcome=TEXT,
    staged_rows=LONG,
    updated_rows=LONG,
    inserted_rows=LONG,
    rows_after=LONG,
)


def replay_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the billing job for each snapshot number, first to last, and summarize each run.

    A gap in the numbering is treated as a source outage, so that run merges the last staged
    snapshot again. Runs already completed in the warehouse are reported but not rerun.
    """
    available = list_snapshot_numbers(snapshots)
    run_numbers = range(available[0], available[-1] + 1) if available else range(0)

    def read_snapshot(run_no: int, table: str) -> DataFrame:
        if run_no not in available:
            raise ConnectionError(f"{table} could not be pulled in run {run_no}")
        return snapshots.filter(F.col(SNAPSHOT_COLUMN) == run_no).drop(SNAPSHOT_COLUMN)

    summary_rows = []
    with warehouse.audit.batched():
        for run_no in run_numbers:
            reader = partial(read_snapshot, run_no)
            (step,) = jobs.run_job(
                jobs.BILLING, reader, warehouse, run_id=f"{_RUN}{run_no}"
            ).steps
            summary_rows.append((run_no, *_to_summary_row(step)))
    return create_small_df(snapshots.sparkSession, summary_rows, REPLAY_SUMMARY_SCHEMA)


def _to_summary_row(step: jobs.StepReport) -> tuple:
    staged, counts = step.staged, step.counts
    snapshot_used = int(staged.label.rpartition(_RUN)[2])
    row_counts = (
        (counts.updated_rows, counts.inserted_rows, counts.rows_after)
        if counts
        else [None] * 3
    )
    return snapshot_used, staged.stale, step.outcome, staged.rows, *row_counts
