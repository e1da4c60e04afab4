"""Sync keyed tables with their sources on Spark: extract, stage, upsert and audit."""

from mergeline.operators.upsert import (
    MergeCounts,
    MergeRefused,
    MergeResult,
    MergeRule,
    SyncWarning,
    upsert,
)
from mergeline.plans.feeds import Feed, FollowUp
from mergeline.session import build_session
from mergeline.sources.parquet import ParquetFolder

__all__ = [
    "Feed",
    "FollowUp",
    "MergeCounts",
    "MergeRefused",
    "MergeResult",
    "MergeRule",
    "ParquetFolder",
    "SyncWarning",
    "build_session",
    "upsert",
]
