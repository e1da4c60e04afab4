"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mergeline.sources.files import OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so a service does not run out of space."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
    """
    folder = OwnedFolder(
        spark, f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
    )
    if (scope_folders := _scoped_folders.get()) is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)
    return folder.path


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation whose ``rows`` metric counts its rows during the write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def materialize(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Write ``df`` to a scratch table and return that table and its row count.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    observed_df, observation = observe_row_count(df)
    observed_df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["rows"]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mergeline-"))
    return sc.getCheckpointDir()
