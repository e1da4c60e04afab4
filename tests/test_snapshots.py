import pytest

from mergeline import ParquetFolder
from mergeline.operators.snapshots import SnapshotSeries
from mergeline.plans.billing import ACCOUNT_SNAPSHOTS
from tests.support import to_multiset, make_df, count_shuffles

SERIES = SnapshotSeries(id_column="code", key="k", values=["v"])
SNAPSHOT_ROWS = [
    ("A", "x", 1),
    ("b", "x", 1),
    (None, "x", 1),
    ("b ", None, 2),
    ("a", "x", 5),
    ("B", None, 5),
    ("B", "x", 5),
]


@pytest.fixture
def pulls(spark):
    return make_df(spark, SNAPSHOT_ROWS, "code string, v string, snapshot_no int")


def test_key_missing_from_one_snapshot_is_removed_then_added(pulls):
    assert to_multiset(SERIES.differences(pulls)) == to_multiset(
        [
            (2, "a", 1, "removed", "x"),
            (5, "a", 2, "added", "x"),
            (2, "b", 1, "changed", None),
            (5, "b", 2, "changed", "x"),
        ]
    )


def test_history_keeps_version_open_for_missing_key_and_adds_version_on_revert(pulls):
    assert to_multiset(SERIES.history(pulls)) == to_multiset(
        [
            ("a", 1, "x", 1, None),
            ("b", 1, "x", 1, 2),
            ("b", 2, None, 2, 5),
            ("b", 3, "x", 5, None),
        ]
    )


def test_history_uses_single_shuffle(pulls):
    assert count_shuffles(SERIES.history(pulls)) == 1


def test_history_preaggregates_hot_key_before_window(pulls, as_if_large):
    history_df = SERIES.history(pulls)
    assert count_shuffles(history_df) == 2
    assert history_df.count() == 4


def test_applying_diffs_to_first_snapshot_reproduces_last_snapshot(spark, awkward_dir):
    snapshots_df = ParquetFolder(spark, awkward_dir).table("billing_customer")
    state_by_snapshot = {}
    for account, snapshot_no, *values in ACCOUNT_SNAPSHOTS.states(
        snapshots_df
    ).collect():
        state_by_snapshot.setdefault(snapshot_no, {})[account] = values
    current_state = state_by_snapshot[min(state_by_snapshot)]
    changes = (
        ACCOUNT_SNAPSHOTS.differences(snapshots_df).orderBy("snapshot_no").collect()
    )
    for _, account, _, change_type, *values in changes:
        if change_type == "removed":
            del current_state[account]
        else:
            current_state[account] = values
    assert current_state == state_by_snapshot[max(state_by_snapshot)]
