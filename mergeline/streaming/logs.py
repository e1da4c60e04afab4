"""Streaming jobs that monitor the run log, whose lines can be duplicated or arrive days late."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.functions.dates import (
    MICROS_PER_SECOND,
    epoch_day,
    epoch_hour,
    micros_between,
)
from mergeline.functions.messages import parse_milestone
from mergeline.operators.grouping import union_all
from mergeline.operators.joins import balanced_join, lookup_join
from mergeline.plans import run_log
from mergeline.plans.service import CYCLE_SECONDS
from mergeline.schemas import TIMESTAMP, LONG, SOURCES, TEXT, build_schema
from mergeline.sources.scratch import materialize
from mergeline.sources.versioned import (
    KEEP_VERSIONS,
    PartitionedTable,
    Version,
    VersionedTable,
    find_affected_partitions,
)
from mergeline.streaming.base import BatchTable, VersionMetadata, StreamJob

_MAX_LINE_ID = 2**63 - 1
_COUNT_COLUMNS = ("line_count", *run_log.HOURLY_COUNTS)
HOURLY_COUNTS = build_schema(
    installation=TEXT, hour_start=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)
MONITORED_RUN = build_schema(
    start_line_id=LONG,
    installation=TEXT,
    job=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)


@dataclass(frozen=True)
class LogBatchMetadata(VersionMetadata):
    """Line id range and latest timestamp (in microseconds) of archived batches."""

    first_line: int
    last_line: int
    newest: int

    @classmethod
    def spanning(cls, entries: Sequence[Self]) -> Self:
        return cls(
            entries[0].first,
            entries[-1].last,
            min(entry.first_line for entry in entries),
            max(entry.last_line for entry in entries),
            max(entry.newest for entry in entries),
        )


class LineArchive(BatchTable):
    """Deduplicated log lines, partitioned by the batch they first arrived in and by hour.

    Duplicate lines are identical in all columns, so a batch is only compared with the stored lines
    for the same hours. The cost depends on the affected partitions, not on the size of the log.
    """

    stamp = LogBatchMetadata

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SOURCES["sync_log"])

    def add(
        self, batch_df: DataFrame, batch_id: int, keep: Column | None = None
    ) -> Version | None:
        """Append the new lines that satisfy ``keep``. Return ``None`` for an empty batch."""
        if existing_version := self.version_of(batch_id):
            return existing_version
        max_timestamp = F.max(F.unix_micros("logged_at"))
        bounds = batch_df.agg(F.min("line_id"), F.max("line_id"), max_timestamp).first()
        if bounds[0] is None:
            return None
        self.compact()
        filtered_df = batch_df if keep is None else batch_df.filter(keep)
        existing_df = self.in_hours(filtered_df, epoch_hour("logged_at"))
        new_df = filtered_df.distinct().join(existing_df, "line_id", "left_anti")
        return self.append(new_df, LogBatchMetadata(batch_id, batch_id, *bounds))

    def append(self, df: DataFrame, metadata: VersionMetadata) -> Version:
        rebalanced_df = df.withColumn("hour", epoch_hour("logged_at")).hint(
            "rebalance", "hour"
        )
        return self.write(
            rebalanced_df, metadata.label, split_by=epoch_hour("logged_at")
        )

    def in_hours(self, df: DataFrame, hour: Column) -> DataFrame:
        """Return the stored lines logged in the ``hour`` of any row of ``df``."""
        active_versions = set(self.live())
        partitions = [
            partition
            for partition in self.parts()
            if partition.version in active_versions
        ]
        return self.read_all(find_affected_partitions(partitions, df, hour))

    def in_ranges(self, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Return the stored lines whose id falls in any of the inclusive ``ranges``.

        Ids are clustered by hour, so Spark can skip the other hours using Parquet statistics.
        """

        def overlaps(version: Version) -> bool:
            metadata = LogBatchMetadata.of(version)
            return any(
                low <= metadata.last_line and metadata.first_line <= high
                for low, high in ranges
            )

        predicate = " OR ".join(
            f"(line_id >= {low} AND line_id <= {high})" for low, high in ranges
        )
        return self.read_all([*filter(overlaps, self.live())]).filter(
            predicate or "false"
        )


class LogCounts(StreamJob):
    """Hourly counts of lines, runs, failures, stale sources and load errors per installation.

    The counts are partitioned by day, and a batch only rewrites the partitions with new lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.lines = LineArchive(spark, f"{self.path}/lines")
        self.counts = PartitionedTable(spark, f"{self.path}/counts", HOURLY_COUNTS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_version = self.lines.add(batch_df, batch_id)
        if new_version is None or self.counts.labelled(new_version.label):
            return
        lines_df = self.lines.read_version(new_version)
        partitions = find_affected_partitions(
            self.counts.current_parts(), lines_df, epoch_day("logged_at")
        )
        totals_df = (
            union_all(
                [
                    self.counts.read_all(partitions),
                    run_log.compute_hourly_counts(lines_df),
                ]
            )
            .groupBy("installation", "hour_start")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        self.counts.replace_parts(totals_df, new_version.label, epoch_day("hour_start"))

    def read(self) -> DataFrame:
        return self.counts.read()


class OverdueRuns(StreamJob):
    """Alerts for runs that exceeded ``limit_seconds`` or are still unfinished after that long.

    The state table holds slow runs and all unfinished runs, whose ``alert`` is null until they
    exceed the limit. A new line can only affect the run it belongs to, so a batch only recomputes
    the runs between the start events on either side of its new lines. This also retracts any
    alert that a late-arriving line invalidates.
    """

    def __init__(
        self, spark: SparkSession, path: str, limit_seconds: int = CYCLE_SECONDS
    ):
        super().__init__(spark, path)
        self.limit = limit_seconds * MICROS_PER_SECOND
        self.milestones = LineArchive(spark, f"{self.path}/milestones")
        self.watched = VersionedTable(
            spark,
            f"{self.path}/runs",
            build_schema(*MONITORED_RUN, alert=TEXT),
            keep=KEEP_VERSIONS,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_version = self.milestones.add(
            batch_df, batch_id, keep=parse_milestone(F.col("message")).isNotNull()
        )
        if new_version is None or self.watched.labelled(new_version.label):
            return
        max_event_time = max(
            LogBatchMetadata.of(version).newest for version in self.milestones.live()
        )
        is_unfinished = F.isnull("ended_at")
        alert = F.when(
            micros_between("started_at", "ended_at") > self.limit, "slow"
        ).when(
            is_unfinished & (F.unix_micros("started_at") < max_event_time - self.limit),
            "lost",
        )
        runs_df = self._runs_after(new_version).withColumn("alert", alert)
        self.watched.write(
            runs_df.filter(is_unfinished | F.isnotnull("alert")), new_version.label
        )

    def read(self) -> DataFrame:
        return self.watched.read().filter(F.isnotnull("alert"))

    def _runs_after(self, new_version: Version) -> DataFrame:
        """Recompute the runs ``new_version`` may affect and union them with the other monitored runs."""
        lines_df = self.milestones.read_version(new_version)
        if self.watched.current() is None:
            return run_log.runs(lines_df)
        ranges_df = self._stretches_around(lines_df)
        hourly_ranges_df = (
            ranges_df.groupBy("hour").agg(F.min("low"), F.max("high")).drop("hour")
        )
        range_set = F.collect_set(F.struct("low", "high")).alias("stretches")
        installation_ranges_df = ranges_df.groupBy("installation").agg(range_set)

        def flag_in_range(df: DataFrame, id_column: str) -> DataFrame:
            in_range = F.exists(
                "stretches", lambda r: F.col(id_column).between(r.low, r.high)
            )
            joined_df = lookup_join(df, installation_ranges_df, ["installation"])
            return joined_df.withColumn("inside", in_range.eqNullSafe(True)).drop(
                "stretches"
            )

        affected_lines_df = flag_in_range(
            self.milestones.in_ranges(hourly_ranges_df.collect()), "line_id"
        ).filter("inside")
        unaffected_runs_df = flag_in_range(self.watched.read(), "start_line_id").filter(
            "NOT inside"
        )
        return union_all(
            df.select(*MONITORED_RUN.names)
            for df in (unaffected_runs_df, run_log.runs(affected_lines_df))
        )

    def _stretches_around(self, lines_df: DataFrame) -> DataFrame:
        """Return the id range (``low``, ``high``) of the affected runs per installation and ``hour``.

        Any enclosing pair of start events gives a valid range, so adjacent hours are searched
        first. The full archive is only scanned for lines with no preceding start in those hours.
        """
        group_columns = ["installation", "hour", "first", "last"]
        start_id, hour = F.col("line_id"), F.col("hour")
        previous_start = F.max(F.when(start_id < F.col("first"), start_id)).alias(
            "before"
        )
        next_start = F.min(F.when(start_id > F.col("last"), start_id)).alias("after")

        def select_starts(df: DataFrame) -> DataFrame:
            starts_df = df.filter(parse_milestone(F.col("message")) == "start")
            return starts_df.select(
                "installation", start_id, epoch_hour("logged_at").alias("near")
            )

        search_hours_df = (
            lines_df.groupBy("installation", epoch_hour("logged_at").alias("hour"))
            .agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
            .withColumn("near", F.explode(F.sequence(hour - 1, hour + 1)))
        )
        nearby_starts_df = select_starts(
            self.milestones.in_hours(search_hours_df, F.col("near"))
        )
        candidates_df = balanced_join(
            search_hours_df, nearby_starts_df, ["installation", "near"], "left"
        )
        bounds_df, _ = materialize(
            candidates_df.groupBy(*group_columns).agg(previous_start, next_start),
            "near-starts",
        )
        unmatched_df = bounds_df.filter(F.isnull("before")).select(*group_columns)
        if not unmatched_df.isEmpty():
            all_starts_df = select_starts(self.milestones.read())
            fallback_df = balanced_join(
                unmatched_df, all_starts_df, ["installation"], "left"
            )
            bounds_dfs = [
                bounds_df.dropna(subset="before"),
                fallback_df.groupBy(*group_columns).agg(previous_start, next_start),
            ]
            bounds_df, _ = materialize(union_all(bounds_dfs), "far-starts")
        return bounds_df.select(
            "installation",
            hour,
            F.coalesce("before", "first").alias("low"),
            F.coalesce(F.col("after") - 1, F.lit(_MAX_LINE_ID)).alias("high"),
        )
