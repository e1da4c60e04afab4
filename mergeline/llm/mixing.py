"""Sample sources to target mixture weights using a per-source hash threshold.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with
documents whose seeded hash is below a threshold. The threshold comes from a histogram of word
counts by hash bucket in which only the boundary bucket is refined, so documents are never sorted.
The threshold grows with the budget, so mixes with the same seed are nested. This module uses only
built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeline.functions.values import total
from mergeline.llm.rows import (
    HASH_BITS,
    document_key,
    seeded_hash,
    source_key,
    with_running_total,
)
from mergeline.llm.texts import text_or_empty, extract_words
from mergeline.operators.joins import lookup_join
from mergeline.sources.scratch import materialize

_BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code point order, nulls last."""
    partitioned_df = docs.select("source").distinct().repartitionByRange(source_key())
    # Materialize because Spark may sample different range boundaries on each recomputation.
    sources, _ = materialize(
        partitioned_df.withColumn("range", F.spark_partition_id()), "source-ranges"
    )
    ranked_df = with_running_total(
        sources, "place", F.lit(1), by=[], block=F.col("range"), order=[source_key()]
    )
    weight = F.lit([float(weight) for weight in pattern])[F.col("place") % len(pattern)]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mixes(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    *,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample for each of several nested mixes.

    A budget is a multiple of the corpus word count, split across sources by their ``weight`` in
    ``weights``. Null is treated as a regular source, and unlisted sources have zero weight. Each
    source is capped at ``max_epochs`` times its size; the excess is redistributed by weight.

    Returns ``budget``, ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
    Documents are never split, so a source misses its target by at most half a document. Rows with
    the same id and text count as one document for this bound and are sampled together.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    cutoffs = _compute_sampling_cutoffs(doc_sizes, weights, budgets, max_epochs)
    source_cutoffs = cutoffs.groupBy("source_key").agg(
        F.collect_list(F.struct("*")).alias("cuts")
    )
    joined_df = lookup_join(
        doc_sizes,
        materialize(source_cutoffs, "source-cuts")[0],
        ["source_key"],
        "inner",
    )
    copies = _copy_count(F.col("hash"))
    return joined_df.select("doc_id", "size", "hash", F.inline("cuts")).select(
        "budget",
        "doc_id",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    *,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, each repeated by its ``copies`` count from ``plan_mixes``.

    Texts are not shuffled as long as the source table fits within Spark's broadcast threshold.
    """
    cutoffs = _compute_sampling_cutoffs(
        _compute_document_sizes(docs, seed), weights, [budget], max_epochs
    )
    cutoffs, _ = materialize(
        cutoffs.select("source_key", "epochs", "threshold"), "source-cuts"
    )
    keyed_df = docs.select(*_sampling_columns(seed), F.struct("*").alias("row"))
    repeats = F.explode(
        F.array_repeat(F.lit(0), _copy_count(F.col("hash")).cast("int"))
    )
    return (
        lookup_join(keyed_df, cutoffs, ["source_key"], "inner")
        .select("row", repeats)
        .select("row.*")
    )


def _sampling_columns(seed: int) -> list[Column]:
    return [
        source_key().alias("source_key"),
        seeded_hash(seed, document_key()).alias("hash"),
    ]


def _copy_count(row_hash: Column) -> Column:
    return F.col("epochs") + (row_hash < F.col("threshold")).cast("long")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = F.size(extract_words(text_or_empty())).cast("long")
    return materialize(
        docs.select("doc_id", *_sampling_columns(seed), size.alias("size")), "sizes"
    )[0]


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute ``target``, full ``epochs`` and the remainder's ``threshold`` per source and budget."""
    if max_epochs < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "max_epochs must be positive, and there must be budgets of at least 0"
        )
    target_words = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    targets = _compute_source_targets(
        doc_sizes, weights, budgets, max_epochs
    ).withColumns(
        {
            "epochs": F.call_function("div", target_words, source_size),
            "rest": target_words % source_size,
        }
    )
    targets, _ = materialize(targets, "source-targets")
    thresholds = _find_hash_thresholds(doc_sizes, targets.filter(F.col("rest") > 0))
    cutoffs = targets.join(thresholds, ["source_key", "budget"], "left")
    return cutoffs.fillna({"threshold": 0}).drop("rest")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute ``source_size`` and the capped ``target`` word count per source and budget."""
    source_weights = weights.groupBy(source_key().alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    sources, _ = materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_epochs),
        "source-sizes",
    )
    mixes = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.lit(_solve_words_per_weight(sources, budget)).alias("level"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    target = F.least(F.col("weight") * F.col("level"), "cap")
    return sources.select("*", F.inline(F.array(*mixes))).select(
        "source_key", "budget", "source_size", target.alias("target")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight, redistributing capped sources' excess (water-filling).

    Each iteration is one aggregation, so sources are never collected into a single task. It at
    least halves either the excess or the uncapped weight, so few iterations are needed for any
    number of sources.
    """
    level = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        remaining_words = budget * F.sum("source_size") - total(
            F.when(is_capped, F.col("cap"))
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_level = (
            sources.agg(F.try_divide(remaining_words, uncapped_weight)).first()[0]
            or 0.0
        )
        if not next_level > level:
            return level
        level = next_level


def _find_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold whose sampled word count is nearest ``rest``, per source and budget."""
    targets = targets.select("source_key", "budget", "rest", F.lit(0).alias("bucket"))
    bucket_aggs = [
        F.sum("size").alias("words"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    ]
    parent_window = Window.partitionBy("source_key", "parent").orderBy("bucket")
    remainder = F.col("rest") - F.col("before")
    for shift in range(HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed_df = doc_sizes.withColumn("bucket", F.shiftright("hash", shift))
        histogram = (
            bucketed_df.groupBy("source_key", "bucket")
            .agg(*bucket_aggs)
            .withColumn("parent", F.shiftright("bucket", _BUCKET_BITS))
            .withColumn("before", F.sum("words").over(parent_window) - F.col("words"))
        )
        boundaries = (
            histogram.join(
                targets.withColumnRenamed("bucket", "parent"), ["source_key", "parent"]
            )
            .filter((remainder >= 0) & (remainder < F.col("words")))
            .select(
                "source_key",
                "budget",
                remainder.alias("rest"),
                "bucket",
                "words",
                "low",
                "high",
            )
        )
        boundaries, _ = materialize(boundaries, "boundary-buckets")
        if boundaries.filter(F.col("low") < F.col("high")).isEmpty():
            break
        targets = boundaries.select(*targets.columns)
        boundary_docs = bucketed_df.join(targets, ["source_key", "bucket"], "left_semi")
        doc_sizes, _ = materialize(
            boundary_docs.select("source_key", "hash", "size"), "boundary-rows"
        )
    include_boundary = (2 * F.col("rest") >= F.col("words")).cast("long")
    return boundaries.select(
        "source_key", "budget", (F.col("low") + include_boundary).alias("threshold")
    )
