import pytest
from pyspark.sql import functions as F

from mergeline.llm.fingerprints import (
    Sketcher,
    estimate_containment,
    estimate_corpus_containment,
    build_corpus_sketch,
    estimate_jaccard,
    format_sketch,
    with_sketches,
)
from mergeline.llm.rows import HASH_BITS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents,
    make_documents_from_texts,
    split_words,
    generate_text,
)
from tests.support import make_df, get_query_plan

SKETCHER = Sketcher()


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def sketch_pairs(spark, pairs):
    pairs_df = make_df(spark, pairs, "first string, second string")
    return pairs_df.select(
        *(SKETCHER.sketch(F.col(name)).alias(name) for name in pairs_df.columns)
    )


def test_sketch_contains_all_distinct_shingle_hashes_below_threshold(spark):
    text = generate_text(0, 2_000)
    words = split_words(text)
    sketches = [Sketcher(scale=scale).sketch(F.col("text")) for scale in (1, 8)]
    full_sketch, scaled_sketch = (
        make_documents_from_texts(spark, [text]).select(*sketches).first()
    )
    assert len(full_sketch) == len(
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    )
    assert scaled_sketch == sorted(h for h in full_sketch if h < 2**HASH_BITS // 8)


def test_containment_detects_passage_in_100x_longer_text(spark):
    book = make_numbered_words(0, 60_000)
    passages = [
        make_numbered_words(500, 1_100),
        make_numbered_words(59_700, 60_300),
        make_numbered_words(70_000, 70_600),
    ]
    first, second = F.col("first"), F.col("second")
    full_overlap, half_overlap, no_overlap = (
        sketch_pairs(spark, [(passage, book) for passage in passages])
        .select(
            estimate_containment(first, second),
            estimate_containment(second, first),
            estimate_jaccard(first, second),
        )
        .collect()
    )
    assert full_overlap == (
        1,
        pytest.approx(0.01, abs=0.004),
        pytest.approx(0.01, abs=0.004),
    )
    assert half_overlap[0] == pytest.approx(0.5, abs=0.15)
    assert no_overlap == (0, 0, 0)


def test_merging_sketches_equals_sketching_the_union(spark):
    for length in (7, 3_000):
        middle = length // 2
        halves_df = sketch_pairs(
            spark,
            [
                (
                    make_numbered_words(0, middle + 2),
                    make_numbered_words(middle - 2, length),
                )
            ],
        )
        merged = SKETCHER.merge(F.col("first"), F.col("second"))
        assert halves_df.select(
            merged == SKETCHER.sketch(F.lit(make_numbered_words(0, length)))
        ).first()[0]


def test_short_and_empty_texts_match_only_when_equal_after_normalization(spark):
    pairs = [
        ("One two", "one\n TWO"),
        ("one two", "one too"),
        (None, " "),
        ("", "a"),
        ("a", ""),
    ]
    containment_df = sketch_pairs(spark, pairs).select(
        estimate_containment(F.col("first"), F.col("second"))
    )
    assert [value for (value,) in containment_df.collect()] == [1, 0, 1, 0, 0]


def test_estimates_document_containment_in_merged_corpus(spark, as_if_large):
    corpus_df = make_documents_from_texts(
        spark, [make_numbered_words(0, 1_004), make_numbered_words(1_000, 2_000), None]
    )
    texts = [
        *[make_numbered_words(600, 1_400)] * 20,
        make_numbered_words(1_000, 3_000),
        make_numbered_words(5_000, 6_000),
        None,
    ]
    sketched_df = with_sketches(
        add_conflicting_columns(make_documents_from_texts(spark, texts)), SKETCHER
    )
    containment_df = estimate_corpus_containment(
        sketched_df, build_corpus_sketch(with_sketches(corpus_df, SKETCHER))
    )
    scores = [score for _, score in sorted(containment_df.collect())]
    assert scores == [*[1] * 20, pytest.approx(0.5, abs=0.1), 0, 0]


def test_sketches_edge_case_rows_without_python_udfs(spark):
    sketched_df = with_sketches(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), SKETCHER
    )
    rows = sketched_df.select("text", format_sketch(F.col("sketch"))).collect()
    assert "Python" not in get_query_plan(sketched_df)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(bool(sketch) == bool(split_words(text)) for text, sketch in rows)
    assert len({sketch for _, sketch in rows}) == len(
        {(*split_words(text),) for text, _ in rows}
    )
    assert with_sketches(make_documents(spark, []), SKETCHER).isEmpty()
