"""Check that each estimate is within its error bound of an exact result computed in Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from mergeline.queries import estimates
from mergeline.schemas import SOURCES
from tests.awkward_tables import write_tables
from tests.support import normalize_key_text, read_table_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables that far exceed sketch capacity, with key frequencies near the thresholds."""
    rng = random.Random(4)
    links = [
        *range(10, 190_000),
        *[1] * 4_000,
        *[2] * 1_990,
        *[3] * 4_020,
        *[None] * 50_000,
    ]
    rng.shuffle(links)
    tables = {
        "erp_equipment": [(link, None, None, None) for link in links],
        "erp_link_site": [
            (link, 1, "x" * int(rng.expovariate(0.02)), None, None) for link in links
        ],
        "tgt_survey": [
            (None, None, link, *[None] * 7) for link in range(0, 190_000, 2)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_non_null_values(data_dir: str, qualified_column: str) -> list:
    table, column = qualified_column.split(".")
    index = SOURCES[table].names.index(column)
    return [
        row[index] for row in read_table_rows(data_dir, table) if row[index] is not None
    ]


def test_distinct_key_counts_are_within_five_percent(spark, data_dir):
    rows = estimates.approx_key_counts(spark, data_dir).collect()
    assert len(rows) == len(estimates.LARGE_KEYS)
    for column, non_null_count, approx_distinct in rows:
        keys = [
            normalize_key_text(str(value))
            for value in read_non_null_values(data_dir, column)
        ]
        assert non_null_count == len(keys)
        assert approx_distinct == pytest.approx(len(set(keys)), rel=0.05)


def test_length_percentiles_are_within_rank_error_bound(spark, data_dir):
    rows = estimates.approx_text_lengths(spark, data_dir).collect()
    assert len(rows) == len(estimates.LONG_TEXTS) * len(estimates.PERMILLES)
    lengths_by_column = {
        column: sorted(map(len, read_non_null_values(data_dir, column)))
        for column in {row[0] for row in rows}
    }
    for column, permille, count, length in rows:
        lengths = lengths_by_column[column]
        assert count == len(lengths)
        assert length in (lengths or [None])
        if lengths:
            rank = permille / 1000 * count
            tolerance = 0.0005 * count + 1
            min_rank = bisect_left(lengths, length) + 1
            max_rank = bisect_right(lengths, length)
            assert min_rank - tolerance <= rank <= max_rank + tolerance


def test_hot_keys_include_all_at_least_two_percent_and_none_below_one_percent(
    spark, data_dir
):
    rows = estimates.approx_hot_keys(spark, data_dir).collect()
    for column in map(".".join, estimates.OWNER_KEYS):
        exact_counts = Counter(map(str, read_non_null_values(data_dir, column)))
        one_percent = exact_counts.total() / 100
        approx_counts = {key: count for name, key, count in rows if name == column}
        assert {
            key for key, count in exact_counts.items() if count >= 2 * one_percent
        } <= set(approx_counts)
        assert all(
            exact_counts[key] >= one_percent >= abs(count - exact_counts[key])
            for key, count in approx_counts.items()
        )


def test_loaded_link_check_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    rows = estimates.approx_new_keys(spark, data_dir).collect()
    equipment_counts = Counter(
        read_non_null_values(data_dir, "erp_equipment.link_record_id")
    )
    assert sorted((link, count) for link, count, _ in rows) == sorted(
        equipment_counts.items()
    )
    loaded_links = {row[2] for row in read_table_rows(data_dir, "tgt_survey")}
    assert all(maybe_loaded for link, _, maybe_loaded in rows if link in loaded_links)
    new_link_flags = [
        maybe_loaded for link, _, maybe_loaded in rows if link not in loaded_links
    ]
    assert sum(new_link_flags) <= 0.01 * len(new_link_flags) + 3
