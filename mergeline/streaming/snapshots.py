"""Streaming jobs that process complete snapshots in order.

A micro-batch may contain several snapshots, part of one, or late rows for an old one. Rows are
therefore staged in an inbox table partitioned by snapshot, and a snapshot is applied once it is
considered complete. Every result is labelled with the snapshot and batch it reflects. If rows
arrive for a snapshot that was already applied, the job rolls back to the last result before that
snapshot and replays from there. The output is therefore independent of batch boundaries.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergeline.operators.snapshots import SNAPSHOT_COLUMN, SnapshotSeries
from mergeline.operators.upsert import MergeRule, upsert
from mergeline.session import create_small_df
from mergeline.sources.audit import AuditLog
from mergeline.sources.versioned import Partition, Version, VersionedTable
from mergeline.streaming.base import VersionMetadata, StreamJob, get_active_versions

# Number of results retained for rollback. Late rows beyond this window force a full replay.
KEEP_RESULTS = 12


@dataclass(frozen=True)
class ResultMetadata(VersionMetadata):
    """Metadata for a result that applies snapshots ``first`` to ``last`` as of ``batch``."""

    batch: int


@dataclass(frozen=True)
class UpsertMetadata(ResultMetadata):
    """Metadata for a snapshot's upsert, where ``rows`` is the resulting target version number.

    Version 0 means the starting rows. Only steps with ``is_published`` = 1 are visible to readers.
    """

    rows: int
    is_published: int


class CompleteSnapshotJob(StreamJob):
    """Keeps ``results`` up to date with the complete snapshots of an ``input_schema`` stream.

    A snapshot is considered complete once ``settle`` later ones have started to arrive, or when
    ``finish`` is called. Use 0 if snapshots land atomically, or more to wait for late rows.
    """

    results: VersionedTable

    def __init__(
        self, spark: SparkSession, path: str, input_schema: StructType, settle: int = 1
    ):
        super().__init__(spark, path)
        self.settle = settle
        self.inbox = VersionedTable(spark, f"{self.path}/inbox", input_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.inbox.labelled(str(batch_id)):
            self.inbox.write(batch_df, str(batch_id), split_by=F.col(SNAPSHOT_COLUMN))
        self._advance(held_back=self.settle)

    def finish(self) -> Self:
        """Apply all remaining snapshots. Call once the stream is stopped and all rows have landed."""
        self._advance(held_back=0)
        return self

    @abstractmethod
    def apply(
        self,
        base_version: Version | None,
        partitions: Sequence[Partition],
        batch_id: int,
    ) -> None:
        """Apply the inbox ``partitions`` on top of ``base_version`` and write labelled ``results``."""

    def _advance(self, held_back: int) -> None:
        batch_by_partition = {
            partition: int(partition.version.label) for partition in self.inbox.parts()
        }
        snapshot_ids = sorted({partition.value for partition in batch_by_partition})
        complete_ids = snapshot_ids[: max(len(snapshot_ids) - held_back, 0)]
        results = self.results.versions()
        # A snapshot that was already applied stays applied, even if it would now be held back.
        end_id = max(
            [*complete_ids, *(ResultMetadata.of(result).last for result in results)],
            default=None,
        )
        if end_id is None:
            return

        def is_up_to_date(result: Version) -> bool:
            metadata = ResultMetadata.of(result)
            return all(
                batch_id <= metadata.batch
                for partition, batch_id in batch_by_partition.items()
                if partition.value <= metadata.last
            )

        base_version = max(filter(is_up_to_date, results), default=None)
        start_id = (
            snapshot_ids[0]
            if base_version is None
            else ResultMetadata.of(base_version).last + 1
        )
        if pending := [
            partition
            for partition in batch_by_partition
            if start_id <= partition.value <= end_id
        ]:
            self.apply(base_version, pending, max(batch_by_partition.values()))


class SnapshotUpsert(CompleteSnapshotJob):
    """Upserts each snapshot into a target table initialized with ``starting_rows``.

    A rejected snapshot neither changes nor copies any data, and later ones are still applied. Both
    outcomes are audited. A new state is only published once all pending snapshots are applied, so
    a replay for late rows never exposes an older state to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_schema: StructType,
        starting_rows: DataFrame,
        rule: MergeRule,
        settle: int = 1,
    ):
        super().__init__(spark, path, input_schema, settle)
        self.rule = rule
        self.audit = AuditLog(spark, f"{self.path}/audit")
        self.results = VersionedTable(spark, f"{self.path}/steps", StructType())
        self.target = VersionedTable(
            spark,
            f"{self.path}/target",
            starting_rows.schema,
            starting_rows=starting_rows,
        )

    def apply(
        self,
        base_version: Version | None,
        partitions: Sequence[Partition],
        batch_id: int,
    ) -> None:
        [version] = self._targets_after([base_version])
        with self.audit.batched():
            for snapshot_id, snapshot_partitions in groupby(
                partitions, key=lambda partition: partition.value
            ):
                source_df = self.inbox.read_all(list(snapshot_partitions))
                merged = upsert(self.target.read_version(version), source_df, self.rule)
                if not merged.counts.refused:
                    version = self.target.write(merged.rows, f"snapshot{snapshot_id}")
                version_number, is_last = version.number if version else 0, int(
                    snapshot_id == partitions[-1].value
                )
                self.results.write_marker(
                    UpsertMetadata(
                        snapshot_id, snapshot_id, batch_id, version_number, is_last
                    ).label
                )
                self.audit.record_merge(
                    f"snapshot{snapshot_id}", "stream", "target", merged.counts
                )
        recent_steps = self.results.versions()[-KEEP_RESULTS:]
        self.results.retain(recent_steps)
        self.target.retain(filter(None, self._targets_after(recent_steps)))

    def read(self) -> DataFrame:
        published = [
            step
            for step in self.results.versions()
            if UpsertMetadata.of(step).is_published
        ]
        return self.target.read_version(
            *self._targets_after([max(published, default=None)])
        )

    def _targets_after(self, steps: Sequence[Version | None]) -> list[Version | None]:
        """Return the target version after each step, or ``None`` for the starting rows."""
        versions_by_number = {0: None} | {
            version.number: version for version in self.target.versions()
        }
        return [
            step and versions_by_number[UpsertMetadata.of(step).rows] for step in steps
        ]


class ChangeFeed(CompleteSnapshotJob):
    """Maintains an append-only feed of changed values, plus each key's latest state to resume from."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_schema: StructType,
        series: SnapshotSeries,
        settle: int = 1,
    ):
        super().__init__(spark, path, input_schema, settle)
        self.series = series
        empty_states_df = series.keyed(create_small_df(spark, [], input_schema))
        self.results = VersionedTable(
            spark, f"{self.path}/state", empty_states_df.schema, keep=KEEP_RESULTS
        )
        self.feed = VersionedTable(
            spark, f"{self.path}/feed", series.value_changes(empty_states_df).schema
        )

    def apply(
        self,
        base_version: Version | None,
        partitions: Sequence[Partition],
        batch_id: int,
    ) -> None:
        label = ResultMetadata(
            partitions[0].value, partitions[-1].value, batch_id
        ).label
        states_df = self.series.states(
            self.inbox.read_all(partitions), self.results.read_version(base_version)
        )
        if not self.feed.labelled(label):
            self.feed.write(self.series.value_changes(states_df), label)
        latest_state = F.max(F.struct(SNAPSHOT_COLUMN, *self.series.values)).alias(
            "newest"
        )
        self.results.write(
            states_df.groupBy(self.series.key)
            .agg(latest_state)
            .select(self.series.key, "newest.*"),
            label,
        )

    def read(self) -> DataFrame:
        """Return the change feed. Versions rewritten for late rows supersede the earlier ones."""
        return self.feed.read_all(get_active_versions(self.feed.versions()))
