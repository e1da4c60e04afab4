"""Base classes for streaming jobs, covering storage, checkpointing and the two trigger modes."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields
from itertools import takewhile
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mergeline.sources.parquet import FILE_PATH_COLUMN, validate_file_columns
from mergeline.sources.scratch import scratch_scope
from mergeline.sources.versioned import Version, VersionedTable


@dataclass(frozen=True)
class VersionMetadata:
    """Integer metadata encoded in a version's label: the range it covers, plus any subclass fields.

    The metadata is committed atomically with the rows it describes.
    """

    first: int
    last: int

    @classmethod
    def of(cls, version: Version) -> Self:
        return cls(*map(int, version.label.split("_")[: len(fields(cls))]))

    @classmethod
    def spanning(cls, entries: Sequence[Self]) -> Self:
        """Return metadata spanning all ``entries``, which must be in ascending order."""
        return cls(entries[0].first, entries[-1].last)

    @property
    def label(self) -> str:
        return "_".join(map(str, astuple(self)))


def get_active_versions(versions: Sequence[Version]) -> list[Version]:
    """Return the versions whose range has not been superseded by a later version.

    ``versions`` must have ``VersionMetadata`` labels and be sorted oldest first.
    """
    active: list[Version] = []
    for version in reversed(versions):
        if (
            not active
            or VersionMetadata.of(version).last < VersionMetadata.of(active[-1]).first
        ):
            active.append(version)
    return active[::-1]


class BatchTable(VersionedTable):
    """A table to which each micro-batch appends a version labelled with its batch ID.

    Tiered compaction merges ``COMPACT_AT`` consecutive versions of similar size into one, so the
    active version count and write amplification both grow logarithmically with the batch count.
    """

    COMPACT_AT = 16
    stamp: type[VersionMetadata] = VersionMetadata

    def live(self) -> list[Version]:
        return get_active_versions(self.versions())

    def read(self) -> DataFrame:
        return self.read_all(self.live())

    def version_of(self, batch_id: int) -> Version | None:
        """Return the version committed by an interrupted attempt of the current batch, if any."""
        latest = self.current()
        return (
            latest if latest and VersionMetadata.of(latest).last == batch_id else None
        )

    def append(self, df: DataFrame, metadata: VersionMetadata) -> Version:
        return self.write(df, metadata.label)

    def compact(self) -> None:
        """Compact the latest versions if needed. Call this before appending a batch, not after."""

        def get_tier(version: Version) -> int:
            metadata = VersionMetadata.of(version)
            return int(math.log(metadata.last - metadata.first + 1.5, self.COMPACT_AT))

        active = self.live()
        candidates = list(
            takewhile(
                lambda version: get_tier(version) <= get_tier(active[-1]),
                reversed(active),
            )
        )[::-1]
        if len(candidates) >= self.COMPACT_AT:
            metadata = self.stamp.spanning(
                [self.stamp.of(version) for version in candidates]
            )
            compacted = self.append(self.read_all(candidates), metadata)
            # Retain the input versions until the next compaction so in-flight readers can finish.
            self.retain([*active, compacted])
            self.compact()


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables under ``path``.

    These jobs must accept arbitrarily late data, so a watermark cannot bound a state store. They
    keep their state in the stored tables instead. Spark replays a batch if the job stopped partway
    through it, so every write is labelled with its batch ID and applied only once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, stream_df: DataFrame, every: str = "5 minutes") -> StreamingQuery:
        """Start processing ``stream_df`` in the background, resuming from the last checkpoint."""
        return self._writer(stream_df).trigger(processingTime=every).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data that has arrived since the last checkpoint, then return."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.foreachBatch(self._process_and_tidy)

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(
                (
                    validate_file_columns(batch_df)
                    if FILE_PATH_COLUMN in batch_df.columns
                    else batch_df
                ),
                batch_id,
            )
