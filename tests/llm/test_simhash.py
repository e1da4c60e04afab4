import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mergeline.llm import simhash
from mergeline.llm.pivots import compute_pivot_distances, find_spanning_edges
from mergeline.llm.queries import simhash_groups
from mergeline.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents,
    split_lowercase_words,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, override_conf, make_df


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def reference_clusters(fingerprints) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= 4]
    )


def reference_result(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    result = []
    for cluster in reference_clusters(
        [fingerprint for _, fingerprint in doc_fingerprints]
    ):
        members = [row for row in doc_fingerprints if row[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [(*row, min_doc_id) for row in members]
    return result


def generate_clustered_fingerprints() -> list[int]:
    """Generate random walks with steps near the Hamming threshold, plus one dense cluster."""
    rng = random.Random(0)

    def make_random_mask(count: int, bits: int = 64) -> int:
        return sum(1 << bit for bit in rng.sample(range(bits), count))

    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints) ^ make_random_mask(rng.randint(3, 5))
        )
    return sorted(
        {
            *fingerprints,
            *(
                fingerprints[0] ^ make_random_mask(rng.randint(1, 7), 30)
                for _ in range(500)
            ),
        }
    )


def test_pivots_prune_most_distant_pairs_without_false_negatives():
    fingerprints = np.array(generate_clustered_fingerprints(), np.uint64)
    pivot_distances = compute_pivot_distances(fingerprints)
    lower_bound = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    distance = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    assert (lower_bound <= distance).all()
    assert (lower_bound[distance > 20] > 4).mean() > 0.99


def test_single_bucket_spanning_edges_match_brute_force_clusters():
    fingerprints = generate_clustered_fingerprints()
    endpoints = find_spanning_edges(
        np.zeros(len(fingerprints)), np.array(fingerprints, np.uint64), 4
    )
    edges = list(zip(*(endpoint.tolist() for endpoint in endpoints), strict=True))
    assert len(edges) < len(fingerprints)
    assert find_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints
    )


@pytest.mark.parametrize(("count", "bucket_rows"), [(1_000, 40), (10**11, 2_048)])
def test_split_buckets_and_wider_masks_preserve_clusters(
    spark, monkeypatch, count, bucket_rows
):
    monkeypatch.setattr(simhash, "MAX_BUCKET_ROWS", bucket_rows)
    fingerprints = generate_clustered_fingerprints()
    signed_rows = np.array(fingerprints, np.uint64).view(np.int64)[:, None].tolist()
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = build_similarity_edges(
            make_df(spark, signed_rows, "fingerprint long"), count, 4
        ).collect()
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert find_connected_components(
        fingerprints, unsigned_edges
    ) == reference_clusters(fingerprints)


def test_query_matches_brute_force_reference(spark, sample_dir):
    expected = reference_result(read_sample_rows(sample_dir))
    assert to_multiset(simhash_groups(spark, sample_dir)) == to_multiset(
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in expected
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, f"{generate_text(5, 3_000)} edit{n}", "web") for n in range(12)),
    ]
    docs = add_conflicting_columns(make_documents(spark, rows))
    actual = find_near_duplicate_groups(docs).collect()
    assert to_multiset((a, b % 2**64, c) for a, b, c in actual) == to_multiset(
        reference_result(rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in [1, 4, 5, 6, 7, 8, 8, None, -(2**63), 2**63 - 1, 100]
    )


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
