"""Unsupervised record linkage between two tables that have no common key.

Uses the Fellegi-Sunter model ("A theory for record linkage", 1969). The probability that each
field agrees for a true match (m) and by chance (u) is estimated by expectation maximisation from
the number of record pairs with each agreement pattern.

Record pairs are never materialised. Each record is assigned to a bucket for every combination of
its values, so a bucket holds the records that agree on those fields. All pairs in a bucket have
the same score, so training and scoring need only its record count on each side, regardless of
how many records share a value.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.operators.grouping import first_per_key, union_all
from mergeline.operators.joins import lookup_join
from mergeline.sources.scratch import materialize

AGREEMENT_LEVELS = ("different", "same", "typo")
DIFFERENT, SAME, TYPO = range(len(AGREEMENT_LEVELS))

_TYPO_WINDOW = 128
_EM_ITERATIONS = 200
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LinkageModel:
    """The m (``same_party``) and u (``by_chance``) probabilities per field and agreement level."""

    match_share: float
    same_party: Mapping[str, Sequence[float]]
    by_chance: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, fields: Sequence[str], pair_counts: np.ndarray, entity_counts: np.ndarray
    ) -> "LinkageModel":
        """Fit a model to the two arrays returned by ``Linkage.pair_counts``."""
        levels = dict(
            zip(
                fields,
                np.indices(pair_counts.shape).reshape(len(fields), -1),
                strict=True,
            )
        )
        counts = pair_counts.ravel()
        max_matches = np.minimum(pair_counts, entity_counts).ravel()

        def estimate_level_probs(weights: np.ndarray) -> dict[str, list[float]]:
            level_counts = {
                field: np.bincount(levels[field], weights) + _PSEUDO_COUNT
                for field in fields
            }
            return {
                field: (totals / totals.sum()).tolist()
                for field, totals in level_counts.items()
            }

        def compute_expected_counts(weights: np.ndarray) -> np.ndarray:
            field_probs = [
                np.take(probs, levels[field])
                for field, probs in estimate_level_probs(weights).items()
            ]
            return (weights.sum() + _PSEUDO_COUNT) * np.prod(field_probs, axis=0)

        # Initialise EM with all possible matches where two or more fields agree, half where one does.
        matches = max_matches * np.minimum(
            sum(level != DIFFERENT for level in levels.values()) / 2, 1
        )
        for _ in range(_EM_ITERATIONS):
            expected_matches = compute_expected_counts(matches)
            expected_non_matches = compute_expected_counts(counts - matches)
            matches = np.minimum(
                counts * (expected_matches / (expected_matches + expected_non_matches)),
                max_matches,
            )
        return cls(
            match_share=float(
                (matches.sum() + _PSEUDO_COUNT) / (counts.sum() + 2 * _PSEUDO_COUNT)
            ),
            same_party=estimate_level_probs(matches),
            by_chance=estimate_level_probs(counts - matches),
        )

    def odds(self) -> Column:
        """Return the match odds, reading each field's agreement level from its column."""
        odds = F.lit(self.match_share / (1 - self.match_share))
        for field, m_probs in self.same_party.items():
            likelihood_ratios = np.divide(m_probs, self.by_chance[field]).tolist()
            odds *= F.lit(likelihood_ratios)[F.col(field)]
        return odds


class Linkage:
    """Links ``incoming`` records to ``known`` records by their field agreement.

    Both inputs have an ``id``, the ``code`` under which a record is reported, and the same cleaned
    text fields, with null for missing values. An id may have several rows. In ``typo_field``,
    values one edit apart form a separate agreement level. The shared buckets are materialised on
    construction and reused for training and scoring.
    """

    def __init__(self, known: DataFrame, incoming: DataFrame, typo_field: str):
        self.known = known
        self.incoming = incoming
        self.typo_field = typo_field
        self.fields = [name for name in known.columns if name not in ("id", "code")]
        fuzzy_matches_df, _ = materialize(
            find_fuzzy_matches(incoming, known, typo_field), "near-values"
        )
        self._probes = self._filed(incoming, {typo_field: fuzzy_matches_df})
        known_buckets_df = (
            self._filed(known, {})
            .groupBy("bucket")
            .agg(
                F.count_distinct("id").alias("known_ids"),
                F.min("code").alias("known_code"),
            )
        )
        incoming_buckets_df = self._probes.groupBy("bucket", *self.fields).agg(
            F.count_distinct("id").alias("incoming_ids")
        )
        shared_buckets_df = incoming_buckets_df.join(
            _prevent_broadcast(known_buckets_df), "bucket"
        )
        self._buckets, _ = materialize(shared_buckets_df, "shared-values")

    def learn(self) -> LinkageModel:
        """Fit a model to all pairs of these records."""
        return LinkageModel.fit(self.fields, *self.pair_counts())

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair count and the maximum entity count for each agreement pattern.

        Both arrays have one axis per field and one entry per level. The second discounts common
        values: ``k * m`` pairs sharing a dealer's number represent at most ``min(k, m)`` entities.
        """
        known_count = F.col("known_ids").cast("double")
        incoming_count = F.col("incoming_ids")
        sums = F.sum(known_count * incoming_count), F.sum(
            F.least(known_count, incoming_count)
        )
        shape = [
            1 + (TYPO if name == self.typo_field else SAME) for name in self.fields
        ]
        counts = np.zeros([*shape, len(sums)])
        for *pattern, pair_count, entity_count in (
            self._buckets.groupBy(*self.fields).agg(*sums).collect()
        ):
            counts[tuple(pattern)] = pair_count, entity_count
        id_counts = [
            df.select("id").distinct().count() for df in (self.known, self.incoming)
        ]
        counts[(DIFFERENT,) * len(shape)] = id_counts[0] * id_counts[1], min(id_counts)
        # A bucket does not constrain its other fields. Apply inclusion-exclusion to turn counts of
        # pairs that agree on at least these fields into counts of pairs that agree on only these.
        for axis in range(len(shape)):
            by_level = np.moveaxis(counts, axis, 0)
            by_level[DIFFERENT] -= by_level[SAME:].sum(axis=0)
        return counts[..., 0].clip(min=0), counts[..., 1].clip(min=0)

    def best_matches(self, model: LinkageModel) -> DataFrame:
        """Return the best ``known_code``, its ``probability`` and levels per incoming ``id``.

        Values shared by many incoming records are down-weighted, and known records that match
        equally well split the probability. An id with no candidate has probability 0.
        """
        odds = model.odds() / F.col("incoming_ids")
        scored_df = self._buckets.withColumn(
            "probability", odds / (1 + F.col("known_ids") * odds)
        )
        candidates_df = lookup_join(
            self._probes, scored_df, ["bucket", *self.fields], "inner"
        ).select(
            "id",
            "known_code",
            "probability",
            *(
                F.lit(list(AGREEMENT_LEVELS))[F.col(field)].alias(field)
                for field in self.fields
            ),
        )
        fallback_df = self.incoming.select("id", F.lit(0.0).alias("probability"))
        ranked_df = union_all([candidates_df, fallback_df]).withColumn(
            "_doubt", -F.col("probability")
        )
        return first_per_key(ranked_df, ["id"], ["_doubt"]).drop("_doubt")

    def _filed(
        self, records_df: DataFrame, fuzzy_matches: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Explode each record into a ``bucket`` per combination of its values, with field levels."""

        def build_option(level: int, value: Column) -> Column:
            return F.struct(F.lit(level).alias("level"), value.alias("value"))

        df = records_df.withColumns(
            {
                field: F.when(F.isnotnull(field), F.xxhash64(field))
                for field in self.fields
            }
        )
        for field, matches_df in fuzzy_matches.items():
            df = lookup_join(df, matches_df.toDF(field, f"_near_{field}"), [field])
        for field in self.fields:
            wildcard = F.array(build_option(DIFFERENT, F.lit(0).cast("long")))
            options = F.array_append(wildcard, build_option(SAME, F.col(field)))
            if field in fuzzy_matches:
                typo_options = F.transform(
                    f"_near_{field}", lambda value: build_option(TYPO, value)
                )
                options = F.coalesce(F.concat(options, typo_options), options)
            df = df.withColumn(
                field, F.explode(F.when(F.isnull(field), wildcard).otherwise(options))
            )
        return df.select(
            "id",
            "code",
            F.xxhash64(*(f"{field}.value" for field in self.fields)).alias("bucket"),
            *(F.col(f"{field}.level").alias(field) for field in self.fields),
        ).filter(sum(map(F.col, self.fields)) > DIFFERENT)


def find_fuzzy_matches(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Return each ``value`` of ``df`` that has ``near`` matches in ``other``, all as hashes.

    Two strings match if deleting at most one character from each makes them equal (symmetric
    delete). This covers one deletion, insertion, substitution or transposition. Only distinct
    values are compared, so the variants per join key are bounded by the alphabet, not the data.
    """
    other_keys_df = _generate_deletion_keys(other, column).toDF("other", "key")
    candidates_df = _generate_deletion_keys(df, column).join(
        _prevent_broadcast(other_keys_df), "key"
    )
    inexact_df = candidates_df.filter(F.col("value") != F.col("other"))
    return inexact_df.groupBy("value").agg(F.collect_set("other").alias("near"))


def _prevent_broadcast(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: Spark sizes exploded rows by their input and may broadcast them."""
    return exploded_df.hint("merge")


def _generate_deletion_keys(df: DataFrame, column: str) -> DataFrame:
    """Generate a ``key`` for each distinct string and each of its single-character deletions.

    Strings are processed in windows, and the text outside a window is hashed once per window
    rather than per character. This keeps very long strings cheap without truncating them.
    """
    text = F.col(column)
    start = F.col("start")
    delete_position = F.col("cut")
    width = F.lit(_TYPO_WINDOW)
    windows_df = (
        df.filter(F.length(text) > 0)
        .select(text)
        .distinct()
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.length(text) - 1, width)))
        .select(
            F.xxhash64(text).alias("value"),
            F.xxhash64(F.left(text, start)).alias("before"),
            F.substr(text, start + 1, width + 1).alias("window"),
            F.xxhash64(F.substr(text, start + width + 1)).alias("after_whole"),
            F.xxhash64(F.substr(text, start + width + 2)).alias("after_cut"),
        )
    )
    original_key = F.xxhash64("before", F.left("window", width), "after_whole")
    deletion_key = F.xxhash64(
        "before", F.overlay("window", F.lit(""), delete_position, 1), "after_cut"
    )
    positions_df = windows_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length("window")))
    )
    return positions_df.select(
        "value",
        F.when(delete_position == 0, original_key).otherwise(deletion_key).alias("key"),
    )
