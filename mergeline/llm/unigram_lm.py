"""An exact unigram language model with add-one smoothing, used as a baseline for richer models.

The vocabulary grows with the corpus, so only the most frequent tokens are broadcast, up to a size
limit. All other tokens are looked up by joining against the rest of the vocabulary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.functions.values import total
from mergeline.llm.ngrams import Tokens
from mergeline.llm.texts import iter_chunks, apply_text_udf, valid_utf8_text
from mergeline.operators.joins import lookup_join
from mergeline.sources.scratch import materialize

_PARTIAL_SCORE_SCHEMA = (
    "struct<n_tokens:long, n_known:long, log_counts:double, rare:array<string>>"
)
_BYTES_PER_ENTRY = 12


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each ``token`` and its ``count``, counting duplicate rows."""
    texts = docs.select(valid_utf8_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_batch_tokens, "token string, count long")
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )[0]


def compute_unigram_scores(
    docs: DataFrame, vocabulary: DataFrame, max_broadcast_bytes: int = 16 * 2**20
) -> DataFrame:
    """Score ``docs`` against a vocabulary from ``count_tokens`` and drop the ``text`` column.

    Adds ``n_tokens`` (words plus an end token, so 1 for a null or empty text), ``n_known``,
    ``train_tokens`` and ``base_score``, which is the sum over tokens of
    log10((count + 1) / (train_tokens + vocab_size + 1)).
    """
    train_tokens, vocab_size = vocabulary.agg(total("count"), F.count("*")).first()
    is_frequent = F.col("count") >= _find_min_broadcast_count(
        vocabulary, max_broadcast_bytes
    )
    frequent = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_frequent).toArrow()
    )
    partial_scores = docs.select(
        F.monotonically_increasing_id().alias("id"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
        apply_text_udf(
            partial(_score_frequent_tokens, frequent), _PARTIAL_SCORE_SCHEMA
        ).alias("begun"),
    )
    materialized, _ = materialize(
        partial_scores.select("id", "row", "begun.*"), "unigram-scores"
    )

    rare_tokens = materialized.select("id", F.explode("rare").alias("token"))
    rare_scores = (
        lookup_join(rare_tokens, vocabulary.filter(~is_frequent), ["token"], "inner")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
    score_columns = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.coalesce("n_rare", F.lit(0)),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": log_counts
        - F.col("n_tokens") * F.log10(F.lit(train_tokens + vocab_size + 1)),
    }
    row = F.col("row")
    for name, value in score_columns.items():
        row = row.withField(name, value)
    return (
        materialized.join(rare_scores, "id", "left")
        .select(row.alias("row"))
        .select("row.*")
        .drop("text")
    )


def _find_min_broadcast_count(vocabulary: DataFrame, max_bytes: int) -> int:
    """Return the smallest power-of-two count threshold whose tokens fit in ``max_bytes``."""
    log2_bucket_sizes = vocabulary.groupBy(F.length(F.bin("count")).alias("bits")).agg(
        F.sum(F.octet_length("token") + _BYTES_PER_ENTRY)
    )
    for bits, size in sorted(log2_bucket_sizes.collect(), reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return 2**bits
    return 1


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            tokens = Tokens.of(texts)
            yield pa.record_batch(
                {"token": tokens.spellings, "count": np.bincount(tokens.codes)}
            )


def _score_frequent_tokens(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    tokens = Tokens.of(texts)
    frequent_vocab = frequent.value
    # Build the hash table on the chunk's distinct tokens, since they are the smaller side.
    indices = pc.index_in(frequent_vocab["token"], tokens.spellings)
    counts_by_code = np.zeros(len(tokens.spellings), np.int64)
    counts_by_code[indices.drop_null().to_numpy()] = frequent_vocab["count"].filter(
        indices.is_valid()
    )
    counts = counts_by_code[tokens.codes]
    n_known = tokens.sum_per_text((counts > 0).astype(np.int64))
    rare_tokens = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(tokens.lengths - n_known)]),
        tokens.spellings.take(tokens.codes[counts == 0]),
    )
    return pa.StructArray.from_arrays(
        [
            tokens.lengths,
            n_known,
            tokens.sum_per_text(np.log10(counts + 1)),
            rare_tokens,
        ],
        ["n_tokens", "n_known", "log_counts", "rare"],
    )
