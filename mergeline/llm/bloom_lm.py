"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All training n-grams are counted, with no pruning. The shard count grows with the corpus and each
shard's filter is sized for its contents, so the error rate is independent of scale. If the filter's
measured size is small enough, it is broadcast and queried map-side. Otherwise lookups are shuffled
to the filter's shards. Both strategies produce the same scores.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergeline.functions.values import total
from mergeline.llm.frequency_filter import (
    build_filter,
    dequantize_levels,
    quantize_counts,
    probe_levels,
)
from mergeline.llm.hashing import scale_to_range
from mergeline.llm.ngrams import Smoothing, Tokens, is_unigram
from mergeline.llm.rows import replicate_shards
from mergeline.llm.texts import (
    iter_chunks,
    apply_text_udf,
    valid_utf8_text,
    text_or_empty,
)
from mergeline.sources.files import write_text_atomically, read_text
from mergeline.sources.scratch import materialize

_TEXT_BYTES_PER_SHARD = 16 * 2**20
_TEXT_BYTES_PER_GROUP = 16 * 2**20
_MIN_SHARDS = 128
_MAX_BUFFERED_KEYS = 4_000_000
_SETTINGS_FILE = "_settings.json"


@dataclass(frozen=True)
class BloomLanguageModel:
    """A table of Bloom filter ``words`` per ``shard``, plus the metadata needed to query it."""

    shards: DataFrame
    n_shards: int
    filter_bytes: int
    smoothing: Smoothing

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomLanguageModel":
        shards = spark.read.parquet(path)
        n_shards, filter_bytes, smoothing = json.loads(
            read_text(spark, f"{path}/{_SETTINGS_FILE}")
        )
        return cls(shards, n_shards, filter_bytes, Smoothing(**smoothing))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.shards.write.parquet(path)
        settings = json.dumps(
            [self.n_shards, self.filter_bytes, asdict(self.smoothing)]
        )
        write_text_atomically(
            self.shards.sparkSession, f"{path}/{_SETTINGS_FILE}", settings
        )


def train_bloom_lm(
    docs: DataFrame, order: int = 2, novelty: float = 4.0
) -> BloomLanguageModel:
    """Train a model on all n-grams of up to ``order`` tokens. Duplicate rows count each time.

    Counts are pre-aggregated in each task, so a frequent n-gram is shuffled only once per few
    million tokens. With no training text, every token has probability 1.
    """
    if order < 1 or novelty <= 0:
        raise ValueError("order and novelty must be positive")
    n_shards = max(
        _MIN_SHARDS, order * _count_text_bytes(docs) // _TEXT_BYTES_PER_SHARD
    )
    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        partial(_count_ngrams, order, n_shards),
        "shard long, keys array<long>, counts array<int>",
    )
    shard_filters = partial_counts.groupBy("shard").applyInArrow(
        _build_shard, "shard long, words binary, tokens double, vocabulary long"
    )
    shards, _ = materialize(shard_filters, "bloom-filter")
    filter_bytes, n_tokens, vocab_size = shards.agg(
        total(F.length("words")), total(F.round("tokens")), total("vocabulary")
    ).first()
    smoothing = Smoothing(order, n_tokens, vocab_size, novelty)
    return BloomLanguageModel(
        shards.select("shard", "words"), n_shards, filter_bytes, smoothing
    )


def with_lm_scores(
    docs: DataFrame, model: BloomLanguageModel, max_broadcast_bytes: int = 128 * 2**20
) -> DataFrame:
    """Add ``score``, the log10 probability of the full text including its end-of-text token.

    Null or empty text is scored as the end-of-text token alone. Scores are finite and at most 0.
    """
    if model.filter_bytes > max_broadcast_bytes:
        return _score_with_shuffle(docs, model)
    score_fn = partial(_score_with_broadcast, model.smoothing, _broadcast_filter(model))
    return docs.withColumn("score", apply_text_udf(score_fn, "double"))


def _count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(total(F.octet_length(text_or_empty()) + 1)).first()[0]


def _group_keys_by_shard(
    keys: np.ndarray, n_shards: int, **value_columns: np.ndarray
) -> pa.RecordBatch:
    """Group sorted ``keys`` and their values into list columns, with one row per shard."""
    shard_ids = scale_to_range(keys, n_shards)
    offsets = _find_run_boundaries(shard_ids)
    columns = {"keys": keys.view(np.int64), **value_columns}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]], **list_columns})


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, then the end offset of the last run."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()


def _extract_keys(table: pa.Table) -> np.ndarray:
    return _flatten_to_numpy(table["keys"]).view(np.uint64)


def _compute_ngram_keys(texts: pa.Array, order: int) -> np.ndarray:
    return np.concatenate([keys for _, keys in Tokens.of(texts).ngrams(order)])


def _count_ngrams(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush_counts() -> pa.RecordBatch:
        keys = np.concatenate(key_buffer)
        key_buffer.clear()
        keys.sort()
        offsets = _find_run_boundaries(keys)
        keys = keys[offsets[:-1]]
        return _group_keys_by_shard(
            keys, n_shards, counts=np.diff(offsets).astype(np.int32)
        )

    key_buffer: list[np.ndarray] = []
    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            key_buffer.append(_compute_ngram_keys(texts, order))
            if sum(map(len, key_buffer)) >= _MAX_BUFFERED_KEYS:
                yield flush_counts()
    if key_buffer:
        yield flush_counts()


def _build_shard(tallies: pa.Table) -> pa.Table:
    keys, inverse = np.unique(_extract_keys(tallies), return_inverse=True)
    levels = quantize_counts(
        np.bincount(inverse, weights=_flatten_to_numpy(tallies["counts"]))
    )
    unigram_levels = levels[is_unigram(keys)]
    shard = {
        "shard": tallies["shard"][0].as_py(),
        "words": build_filter(keys, levels).tobytes(),
        # Sum the quantized counts so that the unigram probabilities stay normalized.
        "tokens": float(dequantize_levels(unigram_levels).sum()),
        "vocabulary": len(unigram_levels),
    }
    return pa.Table.from_pylist([shard])


def _broadcast_filter(model: BloomLanguageModel) -> Broadcast:
    """Broadcast all shards as one array. Empty shards point to word 0, which is always zero."""
    words = np.zeros(model.filter_bytes // 8 + 1, np.uint64)
    starts = np.zeros(model.n_shards, np.int64)
    sizes = np.ones(model.n_shards, np.int64)
    end = 1
    for shard_id, shard_bytes in model.shards.toLocalIterator():
        starts[shard_id], sizes[shard_id] = end, len(shard_bytes) // 8
        end += sizes[shard_id]
        words[starts[shard_id] : end] = np.frombuffer(shard_bytes, np.uint64)
    return model.shards.sparkSession.sparkContext.broadcast((words, starts, sizes))


def _score_with_broadcast(
    smoothing: Smoothing, shared: Broadcast, texts: pa.Array
) -> np.ndarray:
    words, starts, sizes = shared.value

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        shard_ids = scale_to_range(keys, len(starts))
        return dequantize_levels(
            probe_levels(words, keys, starts[shard_ids], sizes[shard_ids])
        )

    return smoothing.log10_probabilities(texts, lookup_counts)


def _score_with_shuffle(docs: DataFrame, model: BloomLanguageModel) -> DataFrame:
    """Score each group of texts by shuffling its distinct n-grams to their shards for lookup.

    Request building and scoring reuse one shuffle of the texts. Shards are replicated so that each
    replica handles at most about one group's worth of n-grams, even for a small training corpus.
    """
    order = model.smoothing.order
    n_shards = model.n_shards
    smoothing = model.smoothing
    n_groups = _count_text_bytes(docs) // _TEXT_BYTES_PER_GROUP + 1
    n_replicas = math.ceil(n_groups / n_shards)
    assigned_docs = _assign_text_groups(docs, n_groups)
    groups = assigned_docs.repartition("lot").groupBy("lot")
    requests = groups.applyInArrow(
        lambda group: _build_lookup_requests(order, n_shards, group),
        "lot long, shard long, keys array<long>",
    )
    responses = (
        requests.withColumn(
            "shard", F.col("shard") + F.col("lot") % n_replicas * n_shards
        )
        .groupBy("shard")
        .cogroup(replicate_shards(model.shards, n_shards, n_replicas).groupBy("shard"))
        .applyInArrow(
            _lookup_shard_levels, "lot long, keys array<long>, levels array<byte>"
        )
    )
    scored = groups.cogroup(responses.groupBy("lot")).applyInArrow(
        lambda group, group_responses: _score_text_group(
            smoothing, group, group_responses
        ),
        StructType([*assigned_docs.schema]).add("score", "double"),
    )
    row = F.col("row").withField("text", F.coalesce("row.text", "text"))
    return scored.select(row.withField("score", F.col("score")).alias("row")).select(
        "row.*"
    )


def _assign_text_groups(docs: DataFrame, n_groups: int) -> DataFrame:
    """Return a group id (``lot``), valid UTF-8 ``text`` and the original ``row`` per document.

    ``row`` retains its own text only if it differs from ``text``. The result is materialized so
    that a recomputed task cannot assign a text to a different group than its lookup responses.
    """
    group_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_groups)
    text = F.when(F.isnotnull("text"), valid_utf8_text())
    row = F.struct("*").withField("text", F.when(F.col("text") != text, F.col("text")))
    return materialize(
        docs.select(group_id, text, row).toDF("lot", "text", "row"), "lots"
    )[0]


def _iter_text_chunks(group: pa.Table) -> Iterator[pa.Array]:
    return iter_chunks(group["text"].combine_chunks().fill_null(""))


def _build_lookup_requests(order: int, n_shards: int, group: pa.Table) -> pa.Table:
    keys = np.sort(
        np.concatenate(
            [_compute_ngram_keys(texts, order) for texts in _iter_text_chunks(group)]
        )
    )
    requests = pa.table(
        _group_keys_by_shard(keys[_find_run_boundaries(keys)[:-1]], n_shards)
    )
    return requests.add_column(0, "lot", pa.repeat(group["lot"][0], len(requests)))


def _lookup_shard_levels(requests: pa.Table, shard: pa.Table) -> pa.Table:
    words = np.frombuffer(
        shard["words"][0].as_py() if len(shard) else bytes(8), np.uint64
    )
    levels = probe_levels(words, _extract_keys(requests), 0, len(words))
    offsets = np.append(0, pc.list_value_length(requests["keys"]).to_numpy().cumsum())
    level_lists = pa.ListArray.from_arrays(offsets, levels.view(np.int8))
    return requests.select(["lot", "keys"]).append_column("levels", level_lists)


def _score_text_group(
    smoothing: Smoothing, group: pa.Table, responses: pa.Table
) -> pa.Table:
    keys = _extract_keys(responses)
    sort_indices = np.argsort(keys)
    keys, levels = (
        keys[sort_indices],
        _flatten_to_numpy(responses["levels"])[sort_indices],
    )

    def lookup_counts(query_keys: np.ndarray) -> np.ndarray:
        return dequantize_levels(levels[np.searchsorted(keys, query_keys)])

    scores = [
        smoothing.log10_probabilities(texts, lookup_counts)
        for texts in _iter_text_chunks(group)
    ]
    return group.append_column("score", pa.chunked_array(scores))
