"""Tokenization, n-gram hashing and smoothing over batches of texts for the language models."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from mergeline.llm.hashing import mix64
from mergeline.llm.texts import split_words

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
_UNIGRAM_FLAG = np.uint64(1)


@dataclass(frozen=True)
class Tokens:
    """A flat token stream: each text's ASCII-lowercased words, followed by ``END_TOKEN``."""

    spellings: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        text_indices, words = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        n_words = np.bincount(text_indices, minlength=len(texts))
        return cls(
            spellings=pa.concat_arrays(
                [encoded.dictionary, pa.array([END_TOKEN], words.type)]
            ),
            codes=np.insert(
                encoded.indices.to_numpy(), n_words.cumsum(), len(encoded.dictionary)
            ),
            lengths=n_words + 1,
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each text in the stream."""
        return self.lengths.cumsum() - self.lengths

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, self.starts)

    def ngrams(self, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a mask of n-gram end positions and the n-gram keys, for n from 1 to ``order``.

        An n-gram may begin with the preceding ``END_TOKEN``, which doubles as a start-of-text token.
        """
        vocab_hashes = map(
            xxh3_64_intdigest, self.spellings.cast(pa.binary()).to_numpy(False)
        )
        hashes = np.fromiter(vocab_hashes, np.uint64, len(self.spellings))[self.codes]
        positions = np.arange(len(hashes)) - np.repeat(self.starts, self.lengths)
        keys = hashes | _UNIGRAM_FLAG
        ngrams_by_order = [(positions >= 0, keys)]
        for n in range(2, order + 1):
            keys = mix64(mix64(np.roll(keys, 1)) ^ hashes) & ~_UNIGRAM_FLAG
            mask = positions >= n - 2
            ngrams_by_order.append((mask, keys[mask]))
        return ngrams_by_order


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that represent unigrams."""
    return keys & _UNIGRAM_FLAG != 0


@dataclass(frozen=True)
class Smoothing:
    """Interpolated Witten-Bell smoothing on top of add-one smoothed unigrams.

    A history with count c gives backoff weight ``novelty * c ** 0.75`` to the lower-order model.
    This is the Heaps' law estimate of its distinct successor count, which avoids storing that count.
    """

    order: int
    train_tokens: float
    vocabulary_size: int
    novelty: float

    def log10_probabilities(
        self, texts: pa.Array, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score each text. ``lookup_counts`` maps sorted, distinct n-gram keys to training counts."""
        tokens = Tokens.of(texts)

        def get_counts_per_token(mask: np.ndarray, keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            token_counts = np.zeros(len(mask))
            token_counts[mask] = lookup_counts(unique_keys)[inverse]
            return token_counts

        unigrams, *higher_orders = tokens.ngrams(self.order)
        counts = get_counts_per_token(*unigrams)
        probability = (counts + 1) / (self.train_tokens + self.vocabulary_size + 1)
        for mask, keys in higher_orders:
            history_counts = np.roll(counts, 1) * mask
            # An n-gram count cannot exceed its prefix or suffix count; capping fixes many false positives.
            counts = np.minimum(
                get_counts_per_token(mask, keys), np.minimum(counts, history_counts)
            )
            backoff_weight = self.novelty * np.maximum(history_counts, 1) ** 0.75
            probability = (counts + backoff_weight * probability) / (
                history_counts + backoff_weight
            )
        return tokens.sum_per_text(np.log10(np.minimum(probability, 1)))
