import random

import numpy as np
import pyarrow as pa
import pytest

from mergeline.llm.ordinal import SparseMatrix, fit_cumulative_link
from mergeline.llm.queries import SEVERITY_STEPS, read_documents, toxicity_grades
from mergeline.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    train_severity_model,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents,
    make_documents_from_texts,
    generate_text,
)
from tests.support import to_multiset, make_df

LABEL_SCHEMA = "doc_id long, grade int"
# Synthetic insults, and the number inserted into a text of each grade.
INSULTS = ["grumbold", "snarfwit", "blaggart", "drivelhorn"]
INSULTS_BY_GRADE = [0, 2, 7, 25]


def generate_graded_text(seed: int) -> str:
    words = generate_text(seed, 80).split() + random.Random(seed).choices(
        INSULTS, k=INSULTS_BY_GRADE[seed % 4]
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def graded_docs(spark):
    return make_documents_from_texts(spark, map(generate_graded_text, range(600)))


@pytest.fixture(scope="module")
def model(spark, graded_docs):
    labels = make_df(
        spark, [(doc_id, doc_id % 4) for doc_id in range(400)], LABEL_SCHEMA
    )
    return train_severity_model(add_conflicting_columns(graded_docs), labels)


def compute_holdout_accuracy(docs, model) -> float:
    rows = with_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in rows)
    means = [
        np.mean([r.expected_severity for r in rows if r.doc_id % 4 == g])
        for g in range(4)
    ]
    assert means == pytest.approx([0, 1, 2, 3], abs=0.25)
    return np.mean([row.grade == row.doc_id % 4 for row in rows])


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.7, (20_000, 3)).astype(float)
    weights = np.array([2.0, 0.0, 0.7])
    thresholds = np.array([0.5, 2.0, 4.5])
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    matrix = SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    fitted_weights, fitted_thresholds = fit_cumulative_link(matrix, ranks, penalty=0.1)
    assert fitted_weights == pytest.approx(weights, abs=0.08)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.12)


def test_fit_selects_less_penalized_of_two_identical_features():
    ranks = np.arange(200) % 2
    dense = np.column_stack([ranks, ranks]).astype(float)
    matrix = SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    (high_penalty_weight, low_penalty_weight), _ = fit_cumulative_link(
        matrix, ranks, penalty=np.array([3.0, 1.0])
    )
    assert high_penalty_weight == 0 < low_penalty_weight


def test_predicts_grades_of_holdout_documents(graded_docs, model):
    assert compute_holdout_accuracy(graded_docs, model) > 0.93


def test_json_round_trip_preserves_predictions(model):
    texts = pa.array(map(generate_graded_text, range(8)))
    assert SeverityModel.from_json(model.to_json()).assess(texts) == model.assess(texts)


def test_infers_grades_from_toxic_words_given_binary_labels(spark, graded_docs):
    labels = make_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)], LABEL_SCHEMA
    )
    model = train_severity_model(
        graded_docs, labels, escalate_at=SEVERITY_STEPS, max_rows=300
    )
    assert compute_holdout_accuracy(graded_docs, model) > 0.93


def test_detects_mixed_case_insults_at_end_of_long_text(spark, model):
    texts = [
        generate_text(1, 20_000),
        generate_text(1, 20_000) + " GRUMBOLD,snarfwits! (Blaggart)" * 3,
    ]
    assert to_multiset(
        drop_toxic(make_documents_from_texts(spark, texts), model).select("doc_id")
    ) == to_multiset([(0,)])


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(spark, model):
    docs = add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.schema == docs.schema
    assert to_multiset(filtered_df.select("doc_id", "text", "source")) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert to_multiset(with_toxicity(docs, model).select("grade", "toxic")) == {
        (0, False): len(EDGE_CASE_ROWS)
    }
    assert with_toxicity(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "grade"),
    [
        ([], 0),
        ([(None, 3), (4, None), (1, 0), (8, 0), (77, 1)], 0),
        ([(8, 0), (8, 2)], 2),
    ],
)
def test_single_class_labels_produce_constant_predictions(spark, labels, grade):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    model = train_severity_model(
        docs, make_df(spark, labels, LABEL_SCHEMA), escalate_at=SEVERITY_STEPS
    )
    predictions = with_toxicity(docs, model).select(
        "expected_severity", "grade", "toxic"
    )
    assert to_multiset(predictions) == {(grade, grade, grade > 0): len(EDGE_CASE_ROWS)}


def test_recall_and_precision_on_holdout_sample(spark, large_sample_dir):
    raw_labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    labels = raw_labels.selectExpr("doc_id", "toxic AS grade")
    docs = read_documents(spark, large_sample_dir)
    model = train_severity_model(
        docs, labels.filter("doc_id % 4 > 0"), escalate_at=SEVERITY_STEPS
    )
    ground_truth = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "grade > 0 AS truth"
    )
    confusion_matrix = to_multiset(
        with_toxicity(docs.join(ground_truth, "doc_id"), model).select("truth", "toxic")
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[True, False]) > 0.9
    assert true_positives / (true_positives + confusion_matrix[False, True]) > 0.97


def test_query_grades_every_document(spark, sample_dir):
    grades = toxicity_grades(spark, sample_dir)
    assert to_multiset(grades.select("doc_id")) == to_multiset(
        read_documents(spark, sample_dir).select("doc_id")
    )
