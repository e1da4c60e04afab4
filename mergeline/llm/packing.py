"""Pack documents into training sequences with little padding and no unnecessary splits.

``tokenize_into_pieces`` encodes documents, ``pack_pieces`` assigns the pieces to sequences and
``assemble_sequences`` concatenates their token ids. Only the piece-length histogram (at most
``capacity`` rows) is collected to the driver. It yields one packing plan for the whole corpus, and
each piece is placed by its rank among pieces of the same length.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mergeline.llm.encoding import ID_TYPE, Encoder
from mergeline.llm.packing_plan import Placement, plan_packing
from mergeline.llm.rows import (
    find_duplicate_keys,
    with_copy_numbers,
    with_shuffled_rank,
)
from mergeline.llm.texts import apply_text_udf
from mergeline.session import create_small_df
from mergeline.sources.scratch import materialize

_PIECES_SCHEMA = "array<struct<start:long, length:long, ids:binary>>"
_PLAN_SCHEMA = StructType([StructField(name, LongType()) for name in Placement._fields])


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (32-bit little-endian).
    ``end_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split; every piece after the first is full length.
    """

    def tokenize_text(text: str) -> list[tuple[int, int, bytes]]:
        ids = np.append(encoder.encode(text), end_id).astype(ID_TYPE)
        bounds = pairwise(
            [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        )
        return [
            (start, stop - start, ids[start:stop].tobytes()) for start, stop in bounds
        ]

    def tokenize_batch(texts: pa.Array) -> list[list[tuple[int, int, bytes]]]:
        return [tokenize_text(text) for text in texts.to_pylist()]

    pieces = apply_text_udf(tokenize_batch, _PIECES_SCHEMA)
    exploded_df = docs.select("doc_id", F.posexplode(pieces).alias("piece", "cut"))
    return exploded_df.select("doc_id", "piece", "cut.*")


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Duplicate pieces are
    placed separately. Ties between equal lengths are broken by ``seed``, not by input order.
    """
    key = F.struct("doc_id", "piece", "length")
    keyed_df = pieces.select(key.alias("key"), "length", F.struct("*").alias("row"))
    materialized_df, _ = materialize(keyed_df, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    plan_df = create_small_df(
        pieces.sparkSession, plan_packing(length_counts, capacity), _PLAN_SCHEMA
    )

    ranked_df = with_shuffled_rank(
        with_copy_numbers(materialized_df, find_duplicate_keys(materialized_df)),
        "length",
        seed,
    )
    index = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    sequence_id = F.col("first_sequence") + F.call_function("div", index, per_sequence)
    offset = F.col("first_offset") + index % per_sequence * F.col("length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked_df.join(F.broadcast(plan_df), "length")
        .filter((index >= 0) & (index < F.col("pieces")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with ``doc_ids`` and ``lengths`` in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequence_tokens = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            sequence_tokens.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
