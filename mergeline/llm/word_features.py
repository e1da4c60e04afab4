"""Sparse bag-of-words features (words and stems) for a chunk of texts, ignoring case and punctuation.

A stem is a fixed-length word prefix followed by a hyphen. Stems let a model generalize to
inflections and compounds that are not in its training sample.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mergeline.llm.ordinal import SparseMatrix
from mergeline.llm.texts import split_words

_STEM_LENGTHS = (4, 5, 6)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# The length feature has little effect on texts shorter than about this many words.
_SHORT_TEXT_WORDS = 100
_MISSING_INDEX = -1


class WordFeatures:
    """Word and stem features of ``texts``, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        lowercased = (text.lower().encode() for text in texts.to_pylist())
        normalized = pa.array(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased], pa.binary()
        )
        self._owners, words = split_words(normalized.view(pa.string()))
        encoded = words.dictionary_encode()
        self._n_texts = len(texts)
        self._spellings = encoded.indices.to_numpy()
        self._forms = [
            encoded.dictionary,
            *(_stem_words(encoded.dictionary, n) for n in _STEM_LENGTHS),
        ]

    def distinct(self) -> pa.Array:
        """Return the list of distinct features for each text."""
        features = pa.concat_arrays(self._forms).drop_null().unique()
        rows, columns, _ = self._counts(features)
        return self._lists(rows, features.take(columns))

    def matrix(self, features: pa.Array) -> SparseMatrix:
        """Return log-scaled counts of ``features``, with negative log length as the last column."""
        rows, columns, counts = self._counts(features)
        log_length = np.log1p(
            np.bincount(self._owners, minlength=self._n_texts) / _SHORT_TEXT_WORDS
        )
        return SparseMatrix(
            np.concatenate([rows, np.arange(self._n_texts)]),
            np.concatenate([columns, np.full(self._n_texts, len(features))]),
            np.concatenate([1 + np.log(counts), -log_length]),
            (self._n_texts, len(features) + 1),
        )

    def matrix_rows(self, features: pa.Array) -> pa.Array:
        """Return ``matrix`` as one sparse row of ``columns`` and ``values`` per text."""
        matrix = self.matrix(features)
        row_order = np.argsort(matrix.rows, kind="stable")
        flat_arrays = (
            matrix.columns[row_order].astype(np.int32),
            matrix.values[row_order],
        )
        list_arrays = [
            self._lists(matrix.rows[row_order], array) for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    def heavy_words(
        self, features: pa.Array, weights: np.ndarray, min_weight: float
    ) -> np.ndarray:
        """Count the words in each text whose feature weights sum to at least ``min_weight``."""
        feature_indices = [
            _lookup_feature_indices(form, features) for form in self._forms
        ]
        meets_threshold = (
            sum(
                np.where(idx == _MISSING_INDEX, 0, weights[idx])
                for idx in feature_indices
            )
            >= min_weight
        )
        return np.bincount(
            self._owners[meets_threshold[self._spellings]], minlength=self._n_texts
        )

    def _counts(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, feature indices and occurrence counts, sorted by text index."""
        n_columns, flat_indices = len(features) + 1, []
        for form in self._forms:
            columns = _lookup_feature_indices(form, features)[self._spellings]
            is_known = columns != _MISSING_INDEX
            flat_indices.append(self._owners[is_known] * n_columns + columns[is_known])
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return flat_indices // n_columns, flat_indices % n_columns, counts

    def _lists(self, rows: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(self._n_texts + 1)), values
        )


def _stem_words(words: pa.Array, length: int) -> pa.Array:
    """Return the stem of each word, or null if the word is shorter than ``length``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "-", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _lookup_feature_indices(forms: pa.Array, features: pa.Array) -> np.ndarray:
    return pc.index_in(forms, features).fill_null(_MISSING_INDEX).to_numpy()
