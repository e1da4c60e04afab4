"""Threshold-scaled sketches: fingerprints that sample a fixed fraction of a text's shingles.

A sketch is the sorted array of shingle hashes that fall in the lowest ``1 / scale`` of the hash
range. All texts sample the same part of that range, so sketch size grows with text length, the
sketch of a union is the union of the sketches, and a paragraph can be detected inside a book or
a whole corpus. See Irber et al., "Lightweight compositional analysis of metagenomes with
FracMinHash". This module uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.llm.rows import HASH_BITS, seeded_hash
from mergeline.llm.texts import text_or_empty, extract_words
from mergeline.operators.joins import lookup_join
from mergeline.sources.scratch import materialize


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches. Sketches are comparable only if built with the same settings."""

    shingle_words: int = 5
    scale: int = 8
    seed: int = 0

    def sketch(self, text: Column) -> Column:
        """Return the sketch of a text, ignoring case and whitespace differences.

        A text shorter than ``shingle_words`` is a single shingle; a null text or one with no words
        has an empty sketch. If no hash is below the threshold, the minimum hash is kept so that
        short texts remain distinguishable; such a sketch only matches other short texts.
        """

        def hash_shingles(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            starts = F.slice(F.sequence(F.lit(1), last_start), 1, F.size(words))
            return F.transform(
                starts,
                lambda pos: seeded_hash(
                    self.seed, F.slice(words, pos, self.shingle_words)
                ),
            )

        words = extract_words(F.lower(F.coalesce(text, F.lit(""))))
        return self._retained(_evaluate_once(words, hash_shingles))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return self._retained(F.concat(left, right))

    def _retained(self, hashes: Column) -> Column:
        def apply_threshold(all_hashes: Column) -> Column:
            threshold = F.greatest(
                F.array_min(all_hashes), F.lit(2**HASH_BITS // self.scale - 1)
            )
            return _evaluate_once(
                threshold, lambda limit: F.filter(all_hashes, lambda h: h <= limit)
            )

        return F.sort_array(F.array_distinct(_evaluate_once(hashes, apply_threshold)))


def with_sketches(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Add a ``sketch`` column to ``docs``. Identical texts have identical sketches."""
    return docs.withColumn("sketch", sketcher.sketch(text_or_empty()))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the ``query`` sketch's shingles that also occur in ``reference``.

    An empty sketch is contained only in another empty sketch.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(query, reference)), F.size(query)
    )
    return F.coalesce(containment, (F.size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches. Returns 1 if both are empty."""
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def format_sketch(sketch: Column) -> Column:
    """Format a sketch as comma-separated lowercase hexadecimal hashes."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.hex(h)), ","))


def build_corpus_sketch(sketched_df: DataFrame) -> DataFrame:
    """Merge the sketches of all rows into a DataFrame with one row per distinct ``hash``."""
    return (
        sketched_df.select(F.explode_outer("sketch").alias("hash")).distinct().dropna()
    )


def estimate_corpus_containment(
    sketched_df: DataFrame, corpus_sketch: DataFrame
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``containment`` in ``corpus_sketch``.

    ``corpus_sketch`` is the output of ``build_corpus_sketch``. Texts with no words score 0.
    The join key is the hash; skewed keys from widely shared passages are salted.
    """
    indexed_df = sketched_df.select(
        F.monotonically_increasing_id().alias("id"), "doc_id", "sketch"
    )
    materialized_df, _ = materialize(indexed_df, "sketches")
    hashes = materialized_df.select("id", F.explode("sketch").alias("hash"))
    match_counts = (
        lookup_join(hashes, corpus_sketch, ["hash"], "inner").groupBy("id").count()
    )
    containment = F.coalesce(F.try_divide("count", F.size("sketch")), F.lit(0.0))
    return materialized_df.join(match_counts, "id", "left").select(
        "doc_id", containment.alias("containment")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element in a lambda."""
    return F.transform(F.array(value), func)[0]
