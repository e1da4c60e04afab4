"""Plan the bin packing of pieces into sequences using only a histogram of piece lengths.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first:
the longest with the longest partner that fits. Shorter pieces are then placed by best-fit
decreasing. Sequences with the same layout are handled as one range, so the plan has at most about
``3 * capacity * log2(capacity)`` rows, regardless of corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """The placement of ``pieces`` pieces of the same length, starting at rank ``first_rank``.

    They fill consecutive sequences from ``first_sequence``, ``per_sequence`` in each, laid out
    contiguously from token offset ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    sequences: int


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Return placements for all pieces, given the count of each length from 1 to ``capacity``."""
    planner = _PackingPlanner(length_counts, capacity)
    lengths = sorted(length for length, count in length_counts.items() if count)
    planner.match_large([length for length in lengths if 3 * length > capacity])
    for length in reversed(lengths):
        planner.fit_best(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._counts = length_counts
        self._left = dict(length_counts)
        self._runs: list[_SequenceRange] = []
        self._opened = 0

    def match_large(self, lengths: list[int]) -> None:
        """Open a sequence for each pair or unpaired piece. ``lengths`` must be sorted ascending."""
        while lengths:
            longest = lengths[-1]
            n_candidates = bisect_right(lengths, self._capacity - longest)
            if n_candidates == len(lengths) and self._left[longest] == 1:
                n_candidates -= 1
            layout = [longest, lengths[n_candidates - 1]] if n_candidates else [longest]
            seq_range = self._open(
                min(self._left[size] // layout.count(size) for size in layout)
            )
            for length in layout:
                seq_range = self._put(length, seq_range, 1)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._runs, seq_range)

    def fit_best(self, length: int) -> None:
        """Place all remaining pieces of ``length`` by best fit, opening sequences as needed."""
        while remaining := self._left[length]:
            best_idx = bisect_left(self._runs, (length,))
            if best_idx < len(self._runs):
                seq_range = self._runs.pop(best_idx)
            else:
                seq_range = self._open(max(1, remaining // (self._capacity // length)))
            # Adding a piece shrinks the gap, so it stays the best fit for as many pieces as it holds.
            per_sequence = min(seq_range.gap // length, remaining)
            n_used = min(seq_range.sequences, remaining // per_sequence)
            insort(
                self._runs,
                self._put(length, seq_range._replace(sequences=n_used), per_sequence),
            )
            if n_used < seq_range.sequences:
                insort(
                    self._runs,
                    _SequenceRange(
                        seq_range.gap,
                        seq_range.first + n_used,
                        seq_range.sequences - n_used,
                    ),
                )

    def _open(self, n_sequences: int) -> _SequenceRange:
        self._opened += n_sequences
        return _SequenceRange(self._capacity, self._opened - n_sequences, n_sequences)

    def _put(
        self, length: int, seq_range: _SequenceRange, per_sequence: int
    ) -> _SequenceRange:
        rank = self._counts[length] - self._left[length]
        n_pieces = seq_range.sequences * per_sequence
        offset = self._capacity - seq_range.gap
        self.placements.append(
            Placement(length, rank, n_pieces, seq_range.first, per_sequence, offset)
        )
        self._left[length] -= n_pieces
        return seq_range._replace(gap=seq_range.gap - length * per_sequence)
