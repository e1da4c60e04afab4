"""An index of previously seen text digests, backed by a sharded minimal perfect hash.

Each shard is one row containing its hash function and one slot per distinct digest. A slot stores
the full digest, the locator of the canonical row (``winner``) and the number of copies. The shard
count grows with the history, so each task holds at most about 1 MB of it and nothing is broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from mergeline.llm.perfect_hash import NO_SLOT, build_levels, lookup_slots
from mergeline.llm.rows import replicate_shards
from mergeline.sources.scratch import materialize

SLOTS_PER_SHARD = 16_384
LOOK_UPS_PER_REPLICA = 131_072
_MIN_SHARDS = 64


@dataclass(frozen=True)
class DigestIndex:
    """A table of ``shard``, ``levels`` and ``slots``, sharded by digest prefix."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, entries: DataFrame) -> "DigestIndex":
        """Build an index from rows of unique ``text_sha256``, ``winner`` and ``copies``."""
        slot = F.struct(F.unhex("text_sha256").alias("digest"), "winner", "copies")
        slots_df, n_entries = materialize(
            entries.select(slot.alias("slot")), "index-entries"
        )
        n_shards = max(_MIN_SHARDS, n_entries // SLOTS_PER_SHARD)
        slot_type = slots_df.schema["slot"].dataType.simpleString()
        schema = f"shard long, levels array<binary>, slots array<{slot_type}>"
        shards = (
            slots_df.withColumn(
                "shard", _shard_for_digest(F.col("slot.digest"), n_shards)
            )
            .groupBy("shard")
            .applyInArrow(_build_shard, schema)
        )
        return cls(materialize(shards, "digest-index")[0], n_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        index_df = spark.read.parquet(path)
        return cls(
            index_df.drop("n_shards"), index_df.agg(F.max("n_shards")).first()[0] or 1
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        self.shards.withColumn("n_shards", F.lit(self.n_shards)).write.parquet(path)

    def entries(self) -> DataFrame:
        """Return the rows the index was built from."""
        slots = self.shards.select(F.inline("slots"))
        return slots.select(
            F.lower(F.hex("digest")).alias("text_sha256"), "winner", "copies"
        )

    def look_up(self, rows: DataFrame, max_rows: int) -> DataFrame:
        """Add the ``slot`` for each row's ``text_sha256``, or null if it is not in the index.

        A match requires all 32 digest bytes to be equal. Rows with the same digest go to the same
        task, so deduplicate them first to avoid skew. ``max_rows`` is an upper bound on the row
        count: if the index is much smaller, shards are replicated to limit the lookups per task.
        """
        slot_type = self.shards.schema["slots"].dataType.elementType
        schema = _to_nullable_schema(StructType([*rows.schema]).add("slot", slot_type))
        arrow_schema = to_arrow_schema(schema)
        n_replicas = max_rows // (self.n_shards * LOOK_UPS_PER_REPLICA) + 1
        return (
            rows.withColumn("digest", F.unhex("text_sha256"))
            .withColumn(
                "shard", _shard_for_digest(F.col("digest"), self.n_shards * n_replicas)
            )
            .groupBy("shard")
            .cogroup(
                replicate_shards(self.shards, self.n_shards, n_replicas).groupBy(
                    "shard"
                )
            )
            .applyInArrow(
                lambda asked, shard: _look_up(arrow_schema, asked, shard), schema
            )
        )


def _to_nullable_schema(schema: StructType) -> StructType:
    return DataType.fromDDL(schema.simpleString())


def _shard_for_digest(digest: Column, n_shards: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("long") % n_shards


def _build_shard(entries: pa.Table) -> pa.Table:
    slots = entries["slot"].combine_chunks()
    levels = build_levels(slots.field("digest"))
    ordered_slots = slots.take(np.argsort(lookup_slots(levels, slots.field("digest"))))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "levels": pa.array([levels]),
            "slots": pa.ListArray.from_arrays([0, len(ordered_slots)], ordered_slots),
        }
    )


def _look_up(schema: pa.Schema, asked: pa.Table, shard: pa.Table) -> pa.Table:
    matched_slots = pa.nulls(len(asked), schema.field("slot").type)
    if len(asked) and len(shard):
        digests = asked["digest"].combine_chunks()
        slots = shard["slots"][0].values
        indices = lookup_slots(shard["levels"][0].as_py(), digests)
        stored_digests = slots.field("digest").take(
            pa.array(indices, mask=indices == NO_SLOT)
        )
        matched_slots = slots.take(
            pc.if_else(pc.equal(stored_digests, digests), indices, None)
        )
    return asked.append_column("slot", matched_slots).select(schema.names).cast(schema)
