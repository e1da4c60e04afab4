import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from mergeline.llm.queries import interleaved_shards
from mergeline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents,
    read_sample_rows,
)
from tests.support import to_multiset, override_conf, get_query_plan

SOURCE_SIZES = {"hot": 2_000, "web": 700, "books": 251, None: 50, "rare": 3}
MIXED_ROWS = [
    (n, f"text {n}", source)
    for n, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_balanced_and_contiguous(rows, n_shards: int):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] - len(rows) // n_shards for shard in range(n_shards)} <= {0, 1}
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    )


def test_shards_and_their_prefixes_preserve_source_proportions(spark, as_if_large):
    rows = assign_shards(make_documents(spark, MIXED_ROWS), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    for shard in range(7):
        for prefix_length in (30, len(rows)):
            source_counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            for source, size in SOURCE_SIZES.items():
                assert source_counts[source] == pytest.approx(
                    source_counts.total() * size / len(rows), abs=2
                )


def test_many_small_sources_are_distributed_across_all_shards(spark):
    rows = [(n, "", "large" if n % 2 else f"tiny {n}") for n in range(4_000)]
    large_by_shard = (
        assign_shards(make_documents(spark, rows), 4)
        .filter("source = 'large'")
        .groupBy("shard")
    )
    assert [count for _, count in large_by_shard.count().collect()] == pytest.approx(
        [500] * 4, abs=50
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents(spark, MIXED_ROWS + MIXED_ROWS[:9])
    baseline = to_multiset(assign_shards(docs, 5))
    assert baseline == to_multiset(assign_shards(docs.repartition(7), 5))
    assert (baseline & to_multiset(assign_shards(docs, 5, seed=1))).total() < 30


def test_edge_case_and_duplicate_rows_get_unique_slots(spark, as_if_large):
    input_rows = [*EDGE_CASE_ROWS, *[(50, "again", "web")] * 9_000]
    sharded_df = assign_shards(
        add_conflicting_columns(make_documents(spark, input_rows)), 40
    )
    rows = sharded_df.select("doc_id", "text", "source", "shard", "slot").collect()
    assert "Python" not in get_query_plan(sharded_df)
    assert to_multiset(row[:3] for row in rows) == to_multiset(input_rows)
    assert_balanced_and_contiguous(rows, 40)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = assign_shards(make_documents(spark, MIXED_ROWS[:count]), 40).collect()
    assert len(rows) == count
    assert_balanced_and_contiguous(rows, 40)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(
            assign_shards(make_documents(spark, MIXED_ROWS), 4),
            str(tmp_path / "shards"),
        )
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1
        assert slots == list(range(751))


def test_query_returns_metadata_for_each_record(spark, sample_dir):
    rows = interleaved_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert to_multiset((*row[:4], row.grown_shard) for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, _ in read_sample_rows(sample_dir)
    )
