"""The keyed upsert: update matched target rows, insert unmatched source rows, keep the rest.

It follows SQL's MERGE. Null keys match nothing. One source row updates every target row it
matches, and its nulls overwrite values. Unmatched source rows are all inserted, repeats
included. If two source rows match one target row, the whole merge is refused.

A merge takes two passes. The first reads only the keys. Before anything is written, it tells what
would happen and if any key is hot. The second shuffles each side once, for a full outer join.
"""

import logging
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from mergeline.functions.keys import KeyNormalizer, composite_key, case_insensitive_key
from mergeline.operators.grouping import count_by_key, first_per_key
from mergeline.operators.joins import balanced_join, anti_join
from mergeline.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    compute_hot_key_threshold,
    compute_join_task_count,
)

logger = logging.getLogger(__name__)

KEY_COLUMN = "_key"
ACTION_COLUMN = "action"
UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"

# Target column -> its new value, as a Column or a SQL expression over the source's columns.
Assignments = Mapping[str, Column | str]


@dataclass(frozen=True, eq=False)
class MergeRule:
    """How source rows meet target rows, and what they write there.

    Attributes:
        keys: Columns to match on, named alike on both sides. Matching uses the source's raw
            values, whatever the assignments make of them.
        update: What a matched row takes; its other columns stay. ``None`` copies every source
            column that the target has, and an empty mapping makes the merge insert-only.
        insert: What a new row holds; its other columns are null. ``None`` as for ``update``.
        compare: How text keys are compared.
        null_safe: Let null keys match each other.
        first_by: Instead of refusing repeated source keys, use only each key's first row in
            this order (ascending, nulls last).
    """

    keys: Sequence[str]
    update: Assignments | None = None
    insert: Assignments | None = None
    compare: KeyNormalizer = case_insensitive_key
    null_safe: bool = False
    first_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("keys must be a non-empty list of column names")

    @property
    def insert_only(self) -> bool:
        return self.update is not None and not self.update

    def key_parts(self, target: StructType) -> list[Column]:
        """Each key column in the target's type and in comparable form."""
        parts = []
        for name in self.keys:
            kind = target[name].dataType
            value = F.col(name).cast(kind)
            parts.append(self.compare(value) if isinstance(kind, StringType) else value)
        return parts

    def keyed(self, rows: DataFrame, target: StructType) -> DataFrame:
        """``rows`` with the single column ``KEY`` that they are matched on."""
        return rows.withColumn(
            KEY_COLUMN, composite_key(self.key_parts(target), self.null_safe)
        )

    def updates(self, source: DataFrame, target: StructType) -> dict[str, Column]:
        """The columns that an update assigns, and their values in the target's types."""
        return _cast_assignments(self.update, source, target)

    def inserts(self, source: DataFrame, target: StructType) -> dict[str, Column]:
        """The columns that an insert assigns, and their values in the target's types."""
        return _cast_assignments(self.insert, source, target)

    def validate(self, source: DataFrame, target: StructType) -> None:
        """Raise ``ValueError`` if the rule names a column that its side does not have."""
        assignments = [*(self.update or {}).items(), *(self.insert or {}).items()]
        if unknown := {*self.keys, *(name for name, _ in assignments)} - set(
            target.names
        ):
            raise ValueError(f"unknown target columns: {sorted(unknown)}")
        try:
            source.select(
                *self.keys,
                *self.first_by,
                *(_to_column(value) for _, value in assignments),
            )
        except AnalysisException as error:
            raise ValueError(
                f"the rule does not fit the source: {error.getMessage()}"
            ) from error


@dataclass(frozen=True)
class MergeCounts:
    """What a merge does to its target, or why it is refused.

    Attributes:
        source_rows: All source rows, before ``first_by`` chooses among them.
        rows_before: All target rows.
        matched_rows: Target rows that a source row would update.
        unmatched_rows: Source rows that would be inserted.
        conflict_keys: Keys that are in the target and on several source rows.
        conflict_rows: The source rows of those keys.
    """

    source_rows: int
    rows_before: int
    matched_rows: int
    unmatched_rows: int
    conflict_keys: int
    conflict_rows: int

    @property
    def refused(self) -> bool:
        return self.conflict_keys > 0

    @property
    def updated_rows(self) -> int:
        return 0 if self.refused else self.matched_rows

    @property
    def inserted_rows(self) -> int:
        return 0 if self.refused else self.unmatched_rows

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.inserted_rows

    def __str__(self) -> str:
        if self.refused:
            return (
                f"refused: {self.conflict_keys} target keys are matched by several source rows "
                f"({self.conflict_rows} in all)"
            )
        return f"{self.updated_rows} rows updated, {self.inserted_rows} inserted"


class MergeRefused(Exception):
    """Several source rows match one target row, so the target was left as it is."""

    def __init__(self, counts: MergeCounts):
        super().__init__(f"merge {counts}")
        self.counts = counts


class SyncWarning(UserWarning):
    """A merge was refused or a job failed, and the call that ran it still returned.

    ``outcome`` holds the ``MergeCounts`` or the ``JobReport``. This reaches callers that only get
    rows back; ``warnings.catch_warnings`` collects it, and a filter can make it an error.
    """

    def __init__(self, message: str, outcome: object):
        super().__init__(message)
        self.outcome = outcome


def report_rejected_merge(rule: MergeRule, counts: MergeCounts) -> None:
    """Log a refusal and warn the caller of it."""
    message = f"merge on {', '.join(rule.keys)} {counts}"
    logger.warning(message)
    warnings.warn(SyncWarning(message, counts), stacklevel=3)


@dataclass(frozen=True)
class MergeResult:
    """The target after a merge, with an ``action`` per row. If refused, every row is kept."""

    rows: DataFrame
    counts: MergeCounts

    def or_raise(self) -> DataFrame:
        """The rows, or ``MergeRefused`` for callers that must not go on after a refusal."""
        if self.counts.refused:
            raise MergeRefused(self.counts)
        return self.rows


def upsert(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    source_rows: int | None = None,
) -> MergeResult:
    """Merge ``source`` into ``target``. The counts are computed now, the rows lazily.

    Give the exact number of ``source_rows`` if it is known. A first load, into an empty local
    frame, then needs no pass over the keys unless the rule chooses among the rows of a key.
    """
    if ACTION_COLUMN in target.columns:
        raise ValueError(f"the target must not have a column named {ACTION_COLUMN!r}")
    counts, tasks, target_hot, source_hot = _count_keys(
        target, source, rule, source_rows
    )
    if counts.refused:
        report_rejected_merge(rule, counts)
        return MergeResult(target.withColumn(ACTION_COLUMN, F.lit(KEPT)), counts)

    if rule.insert_only:
        keyed_source, keyed_target = (
            rule.keyed(rows, target.schema) for rows in (source, target)
        )
        source = anti_join(keyed_source, keyed_target, [KEY_COLUMN]).drop(KEY_COLUMN)
    source = deduplicate_source(source, rule, target.schema)
    if counts.matched_rows == 0:
        return MergeResult(_merge_insert_only(target, source, rule), counts)
    rows = merge_unchecked(
        target, source, rule, target_hot=target_hot, source_hot=source_hot, tasks=tasks
    )
    return MergeResult(rows, counts)


def count_merge_actions(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> MergeCounts:
    """What ``upsert`` would do, without doing it."""
    return _count_keys(target, source, rule).counts


def deduplicate_source(
    source: DataFrame, rule: MergeRule, target: StructType
) -> DataFrame:
    """The source rows that take part under ``rule.first_by``. Rows without a key all do."""
    if not rule.first_by:
        return source
    keyed = rule.keyed(source, target)
    if rule.null_safe:
        return first_per_key(keyed, [KEY_COLUMN], rule.first_by).drop(KEY_COLUMN)
    keyless = F.lit(False)
    for name in rule.keys:
        keyless |= F.isnull(name)
    firsts = first_per_key(keyed.filter(~keyless), [KEY_COLUMN], rule.first_by).drop(
        KEY_COLUMN
    )
    return firsts.unionByName(source.filter(keyless))


def merge_unchecked(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    *,
    carry: Sequence[str] = (),
    target_hot: HotKeys | None = None,
    source_hot: HotKeys | None = None,
    tasks: int = 0,
) -> DataFrame:
    """The join behind ``upsert``, unchecked: only for a source known to have no conflict.

    Returns the target's columns, ``action`` and the source columns named in ``carry``.
    """
    schema = target.schema
    old_names = {name: f"_old_{index}" for index, name in enumerate(schema.names)}
    joined = balanced_join(
        rule.keyed(target, schema)
        .withColumnsRenamed(old_names)
        .withColumn("_stored", F.lit(True)),
        rule.keyed(source, schema).withColumn("_pulled", F.lit(True)),
        [KEY_COLUMN],
        "full",
        left_hot=target_hot,
        right_hot=source_hot,
        tasks=tasks,
    )
    only_stored = F.isnull("_pulled")
    only_pulled = F.isnull("_stored")

    def by_action(kept: Column, inserted: Column | None, updated: Column) -> Column:
        return F.when(only_stored, kept).when(only_pulled, inserted).otherwise(updated)

    updates = rule.updates(source, schema)
    inserts = rule.inserts(source, schema)
    old = {name: F.col(old_name) for name, old_name in old_names.items()}
    return joined.select(
        *(
            by_action(old[name], inserts.get(name), updates.get(name, old[name])).alias(
                name
            )
            for name in schema.names
        ),
        by_action(F.lit(KEPT), F.lit(INSERTED), F.lit(UPDATED)).alias(ACTION_COLUMN),
        *carry,
    )


def project_insert_values(
    source: DataFrame, rule: MergeRule, target: StructType
) -> DataFrame:
    """Every source row as an insert would store it, in the columns that an insert assigns."""
    return source.select(
        *(value.alias(name) for name, value in rule.inserts(source, target).items())
    )


class _KeyCounts(NamedTuple):
    """A merge's counts and ``join_tasks``; per side ``NO_HOT_KEYS``, or ``None`` if it has some."""

    counts: MergeCounts
    tasks: int
    target_hot: HotKeys | None
    source_hot: HotKeys | None


def _count_keys(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    source_rows: int | None = None,
) -> _KeyCounts:
    """The first pass: one aggregation over the keys of both sides."""
    rule.validate(source, target.schema)
    # Only a local frame can tell that it is empty without running a job.
    if (
        source_rows is not None
        and not rule.first_by
        and target.isLocal()
        and target.isEmpty()
    ):
        all_inserted = MergeCounts(
            source_rows=source_rows,
            rows_before=0,
            matched_rows=0,
            unmatched_rows=source_rows,
            conflict_keys=0,
            conflict_rows=0,
        )
        return _KeyCounts(all_inserted, 0, NO_HOT_KEYS, None)
    per_key = count_by_key(
        [KEY_COLUMN],
        pulled=rule.keyed(source, target.schema),
        stored=rule.keyed(target, target.schema),
    )
    pulled = F.col("pulled")
    stored = F.col("stored")
    has_key = F.isnotnull(KEY_COLUMN)
    taken = (
        F.when(has_key & (pulled > 1), 1).otherwise(pulled) if rule.first_by else pulled
    )
    matched = has_key & (pulled > 0) & (stored > 0)
    updated = F.lit(False) if rule.insert_only else matched
    conflict = updated & (taken > 1)
    figures = {
        "source_rows": pulled,
        "rows_before": stored,
        "matched_rows": F.when(updated, stored),
        "unmatched_rows": F.when(~matched, taken),
        "conflict_keys": F.when(conflict, 1),
        "conflict_rows": F.when(conflict, pulled),
    }
    *sums, most_stored, most_taken = per_key.agg(
        *(F.sum(rows) for rows in figures.values()), F.max(stored), F.max(taken)
    ).collect()[0]
    counts = MergeCounts(
        **{name: rows or 0 for name, rows in zip(figures, sums, strict=True)}
    )
    tasks = compute_join_task_count(
        target.sparkSession, counts.rows_before + counts.source_rows
    )
    limit = compute_hot_key_threshold(target.sparkSession, counts.rows_after, tasks)
    hot = [
        None if (most or 0) > limit else NO_HOT_KEYS
        for most in (most_stored, most_taken)
    ]
    return _KeyCounts(counts, tasks, *hot)


def _merge_insert_only(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """The merge of a source that matches nothing, which needs no shuffle."""
    inserted = project_insert_values(source, rule, target.schema).withColumn(
        ACTION_COLUMN, F.lit(INSERTED)
    )
    return target.withColumn(ACTION_COLUMN, F.lit(KEPT)).unionByName(
        inserted, allowMissingColumns=True
    )


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _cast_assignments(
    assignments: Assignments | None, source: DataFrame, target: StructType
) -> dict[str, Column]:
    if assignments is None:
        offered = {name.lower() for name in source.columns}
        assignments = {
            name: F.col(name) for name in target.names if name.lower() in offered
        }
    return {
        name: _to_column(value).cast(target[name].dataType)
        for name, value in assignments.items()
    }
