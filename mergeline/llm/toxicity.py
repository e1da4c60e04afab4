"""Toxicity scoring using ordinal regression on words and word stems.

Spark draws a bounded sample of the labelled documents and selects the features associated with
toxicity. The model is fitted on the driver from the resulting small matrix. Its size is bounded,
so it is serialized with the scoring tasks. Word weights are non-negative, so benign text cannot
cancel out an insult. Only text length lowers the score slightly, to correct for chance matches.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.llm.ordinal import SparseMatrix, fit_cumulative_link, sigmoid
from mergeline.llm.texts import apply_text_udf, text_or_empty
from mergeline.llm.word_features import WordFeatures
from mergeline.sources.scratch import materialize

# Pseudo-count that smooths each feature's toxicity rate towards the sample's base rate.
_PRIOR_DOCUMENTS = 2
_PREDICTION_FIELDS = ("expected_severity", "grade", "toxic_probability")
_PREDICTION_SCHEMA = (
    "struct<expected_severity:double, grade:int, toxic_probability:double>"
)
_SPARSE_ROW_SCHEMA = "struct<columns:array<int>, values:array<double>>"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model of toxicity severity over ``WordFeatures`` features.

    ``weights`` has one entry per feature, followed by one for text length. ``thresholds`` are the
    cut points between ``grades``. Grade 0 means non-toxic.
    """

    features: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def from_json(cls, text: str) -> "SeverityModel":
        fields = json.loads(text)
        features = pa.array(fields.pop("features"), pa.string())
        return cls(
            features, **{name: np.array(values) for name, values in fields.items()}
        )

    def to_json(self) -> str:
        """Serialize the model to human-readable JSON."""
        return json.dumps(
            {name: values.tolist() for name, values in vars(self).items()}
        )

    def assess(self, texts: pa.Array) -> pa.Array:
        """Predict each text's expected grade, median grade and probability of a grade above 0."""
        scores = WordFeatures(texts).matrix(self.features).times(self.weights)
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
        return pa.StructArray.from_arrays(
            [
                (grade_probs * self.grades).sum(axis=1),
                self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(np.int32),
                grade_probs[:, self.grades > 0].sum(axis=1).clip(0, 1),
            ],
            _PREDICTION_FIELDS,
        )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    max_features: int = 4_096,
    penalty: float = 0.3,
    escalate_at: Sequence[int] = (),
    seed: int = 0,
) -> SeverityModel:
    """Fit a model to ``labels``: ``doc_id`` and an integer ``grade`` (0 is clean, higher is worse).

    Training uses a seeded sample of at most ``max_rows`` labelled ids. Labels containing nulls are
    ignored, and an id with multiple labels takes the highest grade. If the sample has only one
    grade, the model always predicts it. With no labels, it always predicts 0.

    Use ``escalate_at`` to derive grades from binary labels: a toxic example goes up one grade for
    each threshold that its toxic word count reaches. Toxic words are those with high weights in an
    initial fit on the original labels.
    """
    sample = _sample_labelled_documents(docs, labels, max_rows, seed)
    log_odds_ratios = _select_features(sample, max_features)
    model = _fit_severity_model(sample, log_odds_ratios, penalty)
    if not escalate_at:
        return model
    toxic_word_count = apply_text_udf(partial(_count_toxic_words, model), "long")
    increment = sum(
        (F.col("hits") >= threshold).cast("int") for threshold in escalate_at
    )
    relabelled = sample.withColumn("hits", toxic_word_count).withColumn(
        "grade",
        F.when(F.col("grade") > 0, F.col("grade") + increment).otherwise(
            F.col("grade")
        ),
    )
    return _fit_severity_model(
        relabelled,
        {name: log_odds_ratios[name] for name in model.features.to_pylist()},
        penalty,
    )


def with_toxicity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, ``grade``, ``toxic_probability`` and ``toxic`` columns.

    Each row is scored independently on its full text. A null or empty text has no features.
    """
    prediction = _predict_toxicity(model)
    columns = {name: prediction[name] for name in _PREDICTION_FIELDS}
    return docs.withColumns(
        columns | {"toxic": columns["toxic_probability"] > max_probability}
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Drop the rows that ``with_toxicity`` flags as toxic, without adding columns or a shuffle."""
    return docs.filter(_predict_toxicity(model)["toxic_probability"] <= max_probability)


def _predict_toxicity(model: SeverityModel) -> Column:
    return apply_text_udf(model.assess, _PREDICTION_SCHEMA)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", F.col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    return materialize(deduplicated, "labelled-sample")[0]


def _select_features(sample: DataFrame, max_features: int) -> dict[str, float]:
    """Select the features whose toxicity rate most significantly exceeds the sample's base rate.

    Return a mapping from each feature to its smoothed log odds ratio against the base rate.
    """
    is_toxic = (F.col("grade") > 0).cast("int")
    base_rate = sample.agg(F.avg(is_toxic)).first()[0] or 0.0
    feature = F.explode(
        apply_text_udf(lambda texts: WordFeatures(texts).distinct(), "array<string>")
    )
    score = (F.col("toxic") - base_rate * F.col("all")) / F.sqrt("all")
    smoothed_rate = (F.col("toxic") + _PRIOR_DOCUMENTS * base_rate) / (
        F.col("all") + _PRIOR_DOCUMENTS
    )
    top_features = (
        sample.select(feature.alias("feature"), "grade")
        .groupBy("feature")
        .agg(F.sum(is_toxic).alias("toxic"), F.count("*").alias("all"))
        .filter((F.col("toxic") > 1) & (score > 0))
        .orderBy(score.desc(), "feature")
        .limit(max_features)
        .select("feature", _log_odds(smoothed_rate) - _log_odds(F.lit(base_rate)))
    )
    return dict(top_features.collect())


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _fit_severity_model(
    sample: DataFrame, log_odds_ratios: Mapping[str, float], penalty: float
) -> SeverityModel:
    """Fit the model, penalizing each weight in inverse proportion to its log odds ratio.

    This keeps weights small for words that are common in clean text. See Wang and Manning,
    "Baselines and bigrams", on scaling features by their log-count ratio.
    """
    features = pa.array(list(log_odds_ratios), pa.string())
    sparse_row = apply_text_udf(
        lambda texts: WordFeatures(texts).matrix_rows(features), _SPARSE_ROW_SCHEMA
    )
    examples = (
        sample.select("doc_id", "grade", sparse_row.alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    grades, grade_indices = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        constant_grade = np.array([grades.max(initial=0)])
        return SeverityModel(features[:0], np.zeros(1), np.zeros(0), constant_grade)
    columns, values = examples["row"].combine_chunks().flatten()
    matrix = SparseMatrix(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
        (len(examples), len(features) + 1),
    )
    max_ratio = max(log_odds_ratios.values(), default=1.0)
    penalties = penalty * max_ratio / np.array([*log_odds_ratios.values(), max_ratio])
    weights, thresholds = fit_cumulative_link(matrix, grade_indices, penalties)
    nonzero_indices = np.flatnonzero(weights[:-1])
    return SeverityModel(
        features.take(nonzero_indices),
        weights[[*nonzero_indices, -1]],
        thresholds,
        grades,
    )


def _count_toxic_words(model: SeverityModel, texts: pa.Array) -> np.ndarray:
    """Count the words in each text that at least double the odds of a higher grade."""
    return WordFeatures(texts).heavy_words(model.features, model.weights, np.log(2))
