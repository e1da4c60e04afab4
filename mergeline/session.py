"""SparkSession setup and related helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Static configs that must be set before Spark starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every cycle reruns the same plans, which exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless the deployment overrides them.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE pick a shuffled hash join when the build side's partitions fit this threshold,
    # which avoids sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "mergeline", local_cores: int | None = None
) -> SparkSession:
    """Build a SparkSession for sync jobs. The library also works with any other session.

    On a cluster, omit ``local_cores``: the master, the shuffle partition count and
    ``spark.checkpoint.dir`` then come from ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            # The default is tuned for remote storage and reads a small local file on one core.
            .config("spark.sql.files.openCostInBytes", "512k")
            .config("spark.ui.showConsoleProgress", "false")
        )
    spark = builder.getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def shuffle_width(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Apply ``func`` to independent items concurrently, so small Spark jobs can use idle cores.

    Waits for all items to finish, then returns the results or raises the first error in input
    order.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
