"""Change data capture and history from successive full snapshots of a keyed table.

The operations build on ``states``, which deduplicates to one row per key and snapshot. However
many duplicates a key has, a window over its states holds at most one row per snapshot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mergeline.functions.keys import KeyNormalizer, case_insensitive_key
from mergeline.functions.values import total
from mergeline.operators.grouping import first_per_key
from mergeline.operators.joins import lookup_join
from mergeline.operators.skew import find_hot_keys
from mergeline.sources.scratch import materialize

SNAPSHOT_COLUMN = "snapshot_no"
TRUNCATION_SHARE_DIVISOR = 10


def list_snapshot_numbers(snapshots_df: DataFrame) -> list[int]:
    """Return the sorted distinct snapshot numbers, for callers that run one job per snapshot."""
    return sorted(
        number
        for (number,) in snapshots_df.select(SNAPSHOT_COLUMN).distinct().collect()
    )


@dataclass(frozen=True)
class SnapshotSeries:
    """Describes a table of full snapshots, numbered by ``snapshot_no``.

    Attributes:
        id_column: The raw id column. Rows with a null id have no state.
        key: The output column name for the normalised id.
        values: The tracked columns. If a key is duplicated within a snapshot, the first row
            ordered by these columns is kept.
    """

    id_column: str
    key: str
    values: Sequence[str]
    compare: KeyNormalizer = case_insensitive_key

    def keyed(self, snapshots_df: DataFrame) -> DataFrame:
        """Select the key, snapshot number and tracked columns of rows with a non-null id."""
        return snapshots_df.filter(F.isnotnull(self.id_column)).select(
            self._key(), SNAPSHOT_COLUMN, *self.values
        )

    def states(
        self, snapshots_df: DataFrame, previous_states_df: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate to one row per key and snapshot, including any ``previous_states_df``."""
        keyed_df = self.keyed(snapshots_df)
        hot_keys = find_hot_keys(keyed_df, [self.key])
        if previous_states_df is not None:
            keyed_df = keyed_df.unionByName(previous_states_df)
        if not hot_keys:
            # One shuffle then serves both the deduplication and downstream windows. Hot keys
            # instead need partial aggregation before the shuffle.
            keyed_df = keyed_df.repartition(self.key)
        return first_per_key(keyed_df, [self.key, SNAPSHOT_COLUMN], self.values)

    def differences(self, snapshots_df: DataFrame) -> DataFrame:
        """Return the keys ``added``, ``changed`` and ``removed`` between consecutive snapshots."""
        previous_no = F.col("_before")
        next_no = F.col("_after")
        snapshot_no = F.col(SNAPSHOT_COLUMN)
        state = F.struct(*self.values)
        window = self._in_order()
        upsert_type = F.when(
            ~F.lag(snapshot_no).over(window).eqNullSafe(previous_no), "added"
        ).when(F.lag(state).over(window) != state, "changed")
        removal_type = F.when(
            ~F.lead(snapshot_no).over(window).eqNullSafe(next_no), "removed"
        )
        timeline_df = _build_timeline(snapshots_df.select(SNAPSHOT_COLUMN).distinct())
        states_df = lookup_join(
            self.states(snapshots_df),
            timeline_df,
            [SNAPSHOT_COLUMN],
            skewed_like=snapshots_df,
        )
        classified_df = states_df.withColumns(
            {"_arrival": upsert_type, "_departure": removal_type}
        )
        events = F.stack(
            F.lit(2),
            snapshot_no,
            previous_no,
            "_arrival",
            next_no,
            snapshot_no,
            "_departure",
        )
        return (
            classified_df.select(
                self.key,
                *self.values,
                events.alias("_at", "previous_no", "change_type"),
            )
            .filter(F.isnotnull("change_type"))
            .select(
                F.col("_at").alias(SNAPSHOT_COLUMN),
                self.key,
                "previous_no",
                "change_type",
                *self.values,
            )
        )

    def history(self, snapshots_df: DataFrame) -> DataFrame:
        """Build an SCD Type 2 history in which each version is valid until the key's next one.

        As in an upsert, a key's absence from a snapshot does not close its current version.
        """
        state = F.struct(*self.values)
        window = self._in_order()
        return (
            self.states(snapshots_df)
            .withColumn("_same", F.lag(state).over(window).eqNullSafe(state))
            .filter(~F.col("_same"))
            .select(
                self.key,
                F.row_number().over(window).alias("version_no"),
                *self.values,
                F.col(SNAPSHOT_COLUMN).alias("valid_from"),
                F.lead(SNAPSHOT_COLUMN).over(window).alias("valid_to"),
            )
        )

    def value_changes(self, states_df: DataFrame) -> DataFrame:
        """Return a row per value changed since the key's previous state, old and new as strings."""
        string_values = F.array(*(F.col(name).cast("string") for name in self.values))
        return (
            states_df.select(
                self.key, SNAPSHOT_COLUMN, string_values.alias("new_value")
            )
            .withColumn("old_value", F.lag("new_value").over(self._in_order()))
            .filter(F.col("old_value") != F.col("new_value"))
            .withColumn("column_name", F.lit(list(self.values)))
            .select(
                self.key,
                SNAPSHOT_COLUMN,
                F.inline(F.arrays_zip("column_name", "old_value", "new_value")),
            )
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        )

    def latest(
        self, snapshots_df: DataFrame, so_far: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest state of each key, with its ``first_snapshot`` and ``last_snapshot``.

        Pass a previous result as ``so_far`` to update it incrementally. Out-of-order and replayed
        rows do not affect the result.
        """
        keyed_df = self.keyed(snapshots_df).withColumn(
            "first_snapshot", F.col(SNAPSHOT_COLUMN)
        )
        keyed_df = keyed_df.withColumnRenamed(SNAPSHOT_COLUMN, "last_snapshot")
        if so_far is not None:
            keyed_df = keyed_df.unionByName(so_far)
        latest_df = first_per_key(
            keyed_df.withColumn("_age", -F.col("last_snapshot").cast("long")),
            [self.key],
            ["_age", *self.values],
            _since=F.min("first_snapshot"),
        )
        return latest_df.select(
            self.key,
            *self.values,
            F.col("_since").alias("first_snapshot"),
            "last_snapshot",
        )

    def completeness(
        self, snapshots_df: DataFrame, landed_at: str = "landed_at"
    ) -> DataFrame:
        """Return each snapshot's row count, null, duplicate and lost keys, and late-arriving rows.

        A row is late if it landed after a later snapshot had started. ``looks_cut`` flags a
        snapshot as likely truncated if it lost more than 10% of the previous snapshot's keys.
        """
        start_times_df = snapshots_df.groupBy(SNAPSHOT_COLUMN).agg(
            F.min(landed_at).alias("_began")
        )
        later_snapshots = Window.orderBy(F.desc(SNAPSHOT_COLUMN)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        timeline_df = _build_timeline(
            start_times_df.select(
                SNAPSHOT_COLUMN,
                F.min("_began").over(later_snapshots).alias("_deadline"),
            )
        )
        joined_df = lookup_join(snapshots_df, timeline_df, [SNAPSHOT_COLUMN])
        next_no = F.col("_after")
        metrics_df = self._figures(
            joined_df, is_late=F.col(landed_at) > F.col("_deadline")
        )

        # Emit each snapshot's metrics twice: as "own" for itself and as "previous" for the next one.
        metrics = F.struct(*metrics_df.columns)
        null = F.lit(None)
        stacked_metrics = F.stack(
            F.lit(2), F.col(SNAPSHOT_COLUMN), metrics, null, next_no, null, metrics
        )
        lost_keys = F.coalesce("previous.leaving_keys", F.lit(0))
        is_truncated = lost_keys * TRUNCATION_SHARE_DIVISOR > F.coalesce(
            "previous.keys", F.lit(0)
        )
        return (
            metrics_df.select(stacked_metrics.alias(SNAPSHOT_COLUMN, "own", "previous"))
            .filter(F.isnotnull(SNAPSHOT_COLUMN))
            .groupBy(SNAPSHOT_COLUMN)
            .agg(F.max("own").alias("own"), F.max("previous").alias("previous"))
            .select(
                SNAPSHOT_COLUMN,
                "own.row_count",
                "own.null_key_rows",
                "own.keys",
                "own.repeated_keys",
                lost_keys.alias("lost_keys"),
                "own.late_rows",
                is_truncated.alias("looks_cut"),
            )
        )

    def _figures(self, snapshots_df: DataFrame, is_late: Column) -> DataFrame:
        """Compute per-snapshot counts. ``leaving_keys`` counts keys missing from the next one."""
        has_key = F.isnotnull(self.key)
        row_count = F.col("rows")
        next_no = F.col("_after")
        return (
            snapshots_df.groupBy(self._key(), SNAPSHOT_COLUMN, next_no)
            .agg(F.count("*").alias("rows"), F.count_if(is_late).alias("late"))
            .withColumn(
                "stays",
                F.lead(SNAPSHOT_COLUMN).over(self._in_order()).eqNullSafe(next_no),
            )
            .groupBy(SNAPSHOT_COLUMN, next_no)
            .agg(
                F.sum(row_count).alias("row_count"),
                total(F.when(~has_key, row_count)).alias("null_key_rows"),
                F.count_if(has_key).alias("keys"),
                F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
                F.count_if(has_key & ~F.col("stays")).alias("leaving_keys"),
                F.sum("late").alias("late_rows"),
            )
        )

    def _key(self) -> Column:
        return self.compare(F.col(self.id_column)).alias(self.key)

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(SNAPSHOT_COLUMN)


def _build_timeline(snapshot_numbers_df: DataFrame) -> DataFrame:
    """Materialise a row per snapshot with the previous (``_before``) and next (``_after``) numbers."""
    window = Window.orderBy(SNAPSHOT_COLUMN)
    neighbours = {
        "_before": F.lag(SNAPSHOT_COLUMN).over(window),
        "_after": F.lead(SNAPSHOT_COLUMN).over(window),
    }
    return materialize(snapshot_numbers_df.withColumns(neighbours), "snapshots")[0]
