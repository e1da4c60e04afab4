import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mergeline.llm.encoding import ID_TYPE
from mergeline.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from mergeline.llm.packing_plan import plan_packing
from mergeline.llm.queries import packed_sequences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents,
    make_documents_from_texts,
    read_sample_rows,
)
from tests.support import to_multiset, make_df

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Reference implementation of the packing algorithm that places one piece at a time."""
    large = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    sequences = []
    while large:
        sequences.append([large.pop(0)])
        if candidates := [
            length for length in large if length + sequences[-1][0] <= capacity
        ]:
            large.remove(candidates[0])
            sequences[-1].append(candidates[0])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if open_sequences := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(open_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def get_sequence_sizes(placements) -> list[int]:
    """Assert that sequence IDs and piece offsets are contiguous, and return the sorted sizes."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert sorted(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


@settings(max_examples=500)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_packing_plan_matches_reference(lengths):
    ranks, placements = [], []
    for entry in plan_packing(Counter(lengths), 30):
        for index in range(entry.pieces):
            sequence, position = divmod(index, entry.per_sequence)
            ranks.append((entry.length, entry.first_rank + index))
            placements.append(
                (
                    entry.first_sequence + sequence,
                    entry.first_offset + position * entry.length,
                    entry.length,
                )
            )
    assert to_multiset(ranks) == to_multiset(
        (n, lengths[:i].count(n)) for i, n in enumerate(lengths)
    )
    assert get_sequence_sizes(placements) == sorted(
        map(sum, reference_packing(lengths, 30))
    )


def test_splits_only_oversized_documents_with_remainder_first(spark, encoder):
    pieces = tokenize_into_pieces(
        make_documents_from_texts(spark, [" a" * n for n in (0, 3, 4, 7)]),
        encoder,
        4,
        0,
    )
    assert to_multiset(pieces.drop("ids")) == to_multiset(
        [
            (0, 0, 0, 1),
            (1, 0, 0, 4),
            (2, 0, 0, 1),
            (2, 1, 1, 4),
            (3, 0, 0, 4),
            (3, 1, 4, 4),
        ]
    )


def test_query_packs_every_token_exactly_once(spark, sample_dir, plain_ids):
    ids = {
        doc_id: [*plain_ids(text), 0]
        for doc_id, text, _ in read_sample_rows(sample_dir)
    }
    rows = packed_sequences(spark, sample_dir).collect()
    for row in rows:
        piece_ids = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(piece_ids, ID_TYPE).tobytes())
    sizes = get_sequence_sizes(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sum(sizes) == sum(map(len, ids.values()))
    assert sizes == sorted(
        map(sum, reference_packing([row.length for row in rows], 2_048))
    )


def test_edge_case_rows_round_trip_through_packing(
    spark, encoder, plain_ids, as_if_large
):
    pieces = tokenize_into_pieces(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)),
        encoder,
        512,
        50_256,
    )
    unpacked = []
    for row in assemble_sequences(pack_pieces(pieces, 512)).collect():
        parts = np.split(np.frombuffer(row.ids, ID_TYPE), np.cumsum(row.lengths)[:-1])
        unpacked += [
            (doc_id, *part) for doc_id, part in zip(row.doc_ids, parts, strict=True)
        ]
        assert sum(row.lengths) <= 512
    encoded = [
        (doc_id, [*plain_ids(text), 50_256]) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(unpacked) == to_multiset(
        (doc_id, *ids[max(end - 512, 0) : end])
        for doc_id, ids in encoded
        for end in range(len(ids), 0, -512)
    )


def test_packing_duplicate_pieces_is_independent_of_partitioning(spark):
    pieces = make_df(
        spark,
        [(1, 0, 7)] * 9_000 + [(n, 0, n % 30 + 1) for n in range(500)],
        PIECE_SCHEMA,
    )
    first, second = (
        to_multiset(pack_pieces(pieces.repartition(n), 30)) for n in (1, 5)
    )
    assert first == second
    assert (
        max(get_sequence_sizes((row[3], row[4], row[2]) for row in first.elements()))
        == 30
    )
    assert first.total() == 9_500


@pytest.mark.parametrize("length", [None, 0, 31])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 30"):
        pack_pieces(make_df(spark, [(1, 0, length)], PIECE_SCHEMA), 30)


def test_empty_corpus_has_no_sequences(spark, encoder):
    assert pack_pieces(
        tokenize_into_pieces(make_documents(spark, []), encoder, 8, 0), 8
    ).isEmpty()
