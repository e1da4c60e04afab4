from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest

from mergeline.llm import digest_index
from mergeline.llm.digest_index import DigestIndex
from mergeline.llm.exact_dedup import (
    drop_duplicates,
    find_duplicates,
    build_history_index,
)
from mergeline.llm.perfect_hash import build_levels, lookup_slots
from mergeline.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates, read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents,
    make_documents_from_texts,
)
from tests.support import to_multiset, count_shuffles


def compute_expected_with_sql(docs_df) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return connection.sql(EXACT_DUPLICATES_SQL).fetchall()


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    digests = pa.array(
        [sha256(str(n).encode()).digest() for n in range(count)], pa.binary()
    )
    levels = build_levels(digests)
    assert sorted(lookup_slots(levels, digests)) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 4 * count + 32


def test_perfect_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="not distinct"):
        build_levels(pa.array([bytes(32)] * 2))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = compute_expected_with_sql(read_documents(spark, sample_dir))
    assert to_multiset(exact_duplicates(spark, sample_dir)) == to_multiset(expected)


def test_edge_cases_and_skewed_text_match_reference_sql(spark, as_if_large):
    skewed_rows = [
        (100 + n, "hot" + " " * (n % 7 + (n == 290)) + "text", "web")
        for n in range(300)
    ]
    docs_df = add_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_ROWS, *skewed_rows, (None, "\n".join("One"), None)]
        )
    )
    expected = compute_expected_with_sql(docs_df)
    assert to_multiset(find_duplicates(docs_df)) == to_multiset(expected)
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_shuffles(deduplicated_df, carrying="row#") == 1
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        row[:1] for row in expected if row[3]
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = make_documents_from_texts(
        spark, ["ab", "a b", "a\tb", "Ab", "a\u00a0b", "cd", "c\r\nd"]
    )
    assert to_multiset(drop_duplicates(docs_df).select("doc_id")) == to_multiset(
        [(1,), (3,), (4,), (6,)]
    )


def test_saved_history_removes_duplicates_without_false_positives(spark, tmp_path):
    initial_index = build_history_index(
        make_documents_from_texts(spark, [f"old {n}" for n in range(2_000)])
    )
    increment_df = make_documents(
        spark, [(2_000, "later", None), (2_001, "old     7", None)]
    )
    build_history_index(increment_df, initial_index).save(str(tmp_path / "index"))
    history = DigestIndex.load(spark, str(tmp_path / "index"))

    duplicate_rows = [(0, "old 0", None), (-1, "o l d 7 ", None), (-2, "later", None)]
    new_rows = [(5_000 + n, f"new {n // 2}", None) for n in range(2_000)]
    batch_df = make_documents(spark, duplicate_rows + new_rows)
    assert to_multiset(
        find_duplicates(batch_df, history).drop("text_sha256")
    ) == to_multiset(
        [(0, 0, 2, False), (-1, 7, 3, False), (-2, 2_000, 2, False)]
        + [(doc_id, doc_id // 2 * 2, 2, doc_id % 2 == 0) for doc_id, _, _ in new_rows]
    )
    assert drop_duplicates(batch_df, history).count() == 1_000


def test_lookup_group_size_is_bounded_when_batch_is_much_larger_than_history(
    spark, monkeypatch
):
    original_lookup = digest_index._look_up

    def bounded_lookup(schema, digests, shard):
        if len(digests) > 30:
            raise MemoryError(f"{len(digests)} digests in one group")
        return original_lookup(schema, digests, shard)

    monkeypatch.setattr(digest_index, "LOOK_UPS_PER_REPLICA", 10)
    monkeypatch.setattr(digest_index, "_look_up", bounded_lookup)
    texts = [f"text {n}" for n in range(4_000)]
    deduplicated_df = drop_duplicates(
        make_documents_from_texts(spark, texts),
        build_history_index(make_documents_from_texts(spark, texts[:300])),
    )
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in range(300, 4_000)
    )


def test_handles_empty_corpus_and_history(spark, tmp_path):
    empty_df = make_documents(spark, [])
    build_history_index(empty_df).save(str(tmp_path / "index"))
    history = DigestIndex.load(spark, str(tmp_path / "index"))
    assert find_duplicates(empty_df).isEmpty()
    assert (
        drop_duplicates(make_documents_from_texts(spark, ["a", "a"]), history).count()
        == 1
    )
