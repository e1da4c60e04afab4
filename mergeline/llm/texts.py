"""Text column expressions and helpers for passing text to Python UDFs in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a sequence of any characters other than the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The intermediate arrays built from a chunk of text take about 30 times its size.
_CHUNK_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def extract_words(text: Column) -> Column:
    """Return the words of ``text`` as an array."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of at most 1 MiB. A longer text gets its own chunk."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = _CHUNK_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield texts[start:stop]
        start = stop
    # Python workers are reused, so Arrow would otherwise retain its peak memory in later tasks.
    pa.default_memory_pool().release_unused()


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few chunks, unless the session already sets a limit.

    Spark's 64 MB default is buffered in both the JVM and Python, using memory a large model needs.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, 4 * _CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def apply_text_udf(func: Callable[[pa.Array], Sequence], return_type: str) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF.

    ``func`` must return one value per text, of the DDL type ``return_type``.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [pa.array(func(chunk), arrow_type) for chunk in iter_chunks(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, data_type)(valid_utf8_text())


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split ``texts`` into words and return parallel ``(text_indices, words)`` arrays, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    return word_lists.value_parent_indices().filter(is_word).to_numpy(), words.filter(
        is_word
    )
