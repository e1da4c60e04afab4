import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mergeline.llm.encoding import Encoder, resolve_vocabulary_path
from mergeline.llm.queries import token_length_profile
from mergeline.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents,
    read_sample_rows,
)
from tests.support import to_multiset, make_df

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u180e'sa1é.中\U0001f600",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map("".join)
)
def test_token_ids_match_tokenizers_library(encoder, plain_ids, text):
    assert encoder.encode(text).tolist() == plain_ids(text)


def test_encodes_very_long_whitespace_run(encoder):
    assert len(encoder.encode(" " * 1_100_000 + "end")) == 1_100_000


def test_other_tokenizer_types_encode_text_without_splitting():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    text = "Two  spaces,\nand CAPITALS"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert Encoder(path).encode(text).tolist() == expected


def test_length_profile_matches_reference_aggregates(spark, sample_dir, plain_ids):
    lengths = [len(plain_ids(text)) for _, text, _ in read_sample_rows(sample_dir)]
    expected = [
        (
            limit,
            count,
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit, count in Counter(lengths).items()
    ]
    assert to_multiset(token_length_profile(spark, sample_dir)) == to_multiset(expected)


def test_computes_truncation_totals_and_quantiles_from_merged_histograms(spark):
    counts = [(0, 2), (5, 1), (5, 2), (300, 4), (9_000, 1)]
    lengths = sorted(length for length, count in counts for _ in range(count))
    profile = compute_length_profile(
        make_df(spark, counts, "n_tokens long, documents long")
    )
    limits = [0, 4, 5, 299, 9_000, 10**6]
    quantiles = [0, 0.2, 0.21, 0.5, 0.95, 1]
    assert to_multiset(compute_truncation_totals(profile, limits)) == to_multiset(
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
        )
        for limit in limits
    )
    assert to_multiset(compute_length_quantiles(profile, quantiles)) == to_multiset(
        (quantile, lengths[max(math.ceil(quantile * len(lengths)) - 1, 0)])
        for quantile in quantiles
    )


def test_histogram_counts_all_edge_case_rows(spark, encoder, plain_ids):
    expected = Counter(len(plain_ids(text)) for _, text, _ in EDGE_CASE_ROWS)
    histogram = compute_length_histogram(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), encoder
    )
    assert dict(histogram.collect()) == expected


def test_empty_corpus_has_empty_profile(spark, encoder):
    assert compute_length_profile(
        compute_length_histogram(make_documents(spark, []), encoder)
    ).isEmpty()
