"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Fingerprints are deduplicated first, so any number of exact duplicates costs one row. To distribute
the search, the 64 bits are split into blocks. Similar fingerprints differ in only a few blocks, so
they match on some combination of the others and share that combination's bucket. Oversized buckets
are split recursively in the same way, on the bits that vary among their members, until all buckets
are within the size limit. Within a bucket, ``pivots`` prunes and verifies candidate pairs. Every
step is exact, and the full set of similar pairs is never materialized.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mergeline.llm.pivots import find_spanning_edges
from mergeline.llm.rows import document_key, select_documents_by_key
from mergeline.llm.texts import apply_text_udf
from mergeline.operators.components import connected_components
from mergeline.operators.grouping import union_all
from mergeline.operators.joins import lookup_join
from mergeline.sources.scratch import materialize

MAX_BUCKET_ROWS = 2_048
_BITS = 64
_SHINGLE_SEED = 42
_SHINGLES_PER_VOTE = 65_535
_CHANCE_BUCKET_ROWS = 32
_MAX_TABLES = 256


def with_simhash(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of the XXH64 hashes of each text's shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words get 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return docs.withColumn("fingerprint", apply_text_udf(compute_fingerprints, "long"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null.
    """
    keyed, _ = materialize(
        _compute_keyed_fingerprints(docs, shingle_words), "fingerprints"
    )
    members = _cluster_fingerprints(keyed, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labelled = lookup_join(
        members.drop("key"), component_ids, ["component"], "inner"
    ).drop("component")
    rows = keyed.select("key.doc_id", "fingerprint")
    return lookup_join(rows, labelled, ["fingerprint"], "inner").select(
        *rows.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``find_near_duplicate_groups`` group."""
    members = _cluster_fingerprints(
        _compute_keyed_fingerprints(docs, shingle_words), max_distance
    )
    return select_documents_by_key(
        docs, members.groupBy("component").agg(F.min("key")).drop("component")
    )


def build_similarity_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return spanning edges that connect fingerprints within Hamming distance ``max_distance``.

    ``fingerprints`` holds ``count`` distinct fingerprints.
    """
    if not 0 <= max_distance < MAX_BUCKET_ROWS.bit_length():
        raise ValueError(
            f"max_distance must be from 0 to {MAX_BUCKET_ROWS.bit_length() - 1}"
        )
    masks = F.lit(_build_lsh_masks(count, max_distance)).cast("array<long>")
    members = _split_buckets(
        fingerprints.select("fingerprint", F.lit(0).alias("bucket")), masks
    )
    return (
        union_all(_iter_bounded_buckets(members, max_distance))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_bucket_edges, max_distance), "a long, b long")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_keyed_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprinted = with_simhash(docs.select("doc_id", "text"), shingle_words)
    return fingerprinted.select(document_key().alias("key"), "fingerprint")


def _cluster_fingerprints(keyed: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key`` and its ``component``."""
    min_keys = keyed.groupBy("fingerprint").agg(F.min("key").alias("key"))
    distinct, count = materialize(min_keys, "distinct-fingerprints")
    components = connected_components(
        build_similarity_edges(distinct, count, max_distance)
    )
    members = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    return materialize(members, "fingerprint-components")[0]


def _build_lsh_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two similar fingerprints match under at least one mask.

    Larger inputs get more and wider masks to keep random bucket collisions low.
    """
    n_blocks = max_distance + 2
    while (
        count / 2 ** (_BITS * (n_blocks - max_distance) // n_blocks)
        > _CHANCE_BUCKET_ROWS
        and math.comb(n_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        n_blocks += 1
    bit_to_block = np.arange(_BITS) % n_blocks
    return [
        np.packbits(~np.isin(bit_to_block, ignored_blocks)).view(np.int64).item()
        for ignored_blocks in combinations(range(n_blocks), max_distance)
    ]


def _split_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per mask, keyed by its masked bits."""
    masked = members.select("bucket", "fingerprint", F.explode(masks).alias("mask"))
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return masked.select(bucket.alias("bucket"), "fingerprint")


def _iter_bounded_buckets(members: DataFrame, max_distance: int) -> Iterator[DataFrame]:
    """Yield buckets of at most ``MAX_BUCKET_ROWS`` rows, keeping every similar pair together."""
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        stats = members.groupBy("bucket").agg(
            F.count("*").alias("rows"), varying_bits.alias("varying")
        )
        masks = _split_bits_round_robin(F.col("varying"), max_distance + 1).alias(
            "masks"
        )
        oversized, n_oversized = materialize(
            stats.filter(F.col("rows") > MAX_BUCKET_ROWS).select("bucket", masks),
            "crowded-buckets",
        )
        if not n_oversized:
            yield members
            return
        with_masks = lookup_join(members, oversized, ["bucket"])
        yield with_masks.filter(F.isnull("masks")).select("bucket", "fingerprint")
        sub_buckets = _split_buckets(
            with_masks.filter(F.isnotnull("masks")), F.col("masks")
        )
        members, _ = materialize(sub_buckets, "split-buckets")


def _split_bits_round_robin(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_masks`` disjoint masks."""
    positions = F.sequence(F.lit(0), F.lit(_BITS - 1))
    set_positions = F.filter(positions, lambda position: F.getbit(bits, position) == 1)

    def build_mask(mask_index: Column) -> Column:
        return F.aggregate(
            F.filter(set_positions, lambda _, index: index % n_masks == mask_index),
            F.lit(0).cast("long"),
            lambda acc, position: acc.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), position)
            ),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_masks - 1)), build_mask)


def _find_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each bucket. The input must be sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """

    def build_edge_batch(rows: np.ndarray) -> pa.RecordBatch:
        endpoints = find_spanning_edges(rows[0], rows[1].view(np.uint64), max_distance)
        return pa.record_batch(
            [nodes.view(np.int64) for nodes in endpoints], names=["a", "b"]
        )

    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield build_edge_batch(complete)
    yield build_edge_batch(pending)
