"""Readers for source tables stored as ``NAME.parquet`` files or directories under one path."""

from collections.abc import Callable, Sequence
from contextvars import copy_context
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.schemas import SOURCES, TARGETS, TEXT, build_schema
from mergeline.sources.files import read_parquet_columns
from mergeline.sources.staging import SnapshotMismatch

# Reads a table by name, which decouples jobs from where their input is stored.
TableReader = Callable[[str], DataFrame]

# Column that holds the path of each row's input file.
FILE_PATH_COLUMN = "_file"
_SMALL_FILE_COUNT = 16


def make_cached_reader(reader: TableReader) -> TableReader:
    """Wrap ``reader`` so that it is called only once per table.

    Any scratch copies it creates live until the current scratch scope exits.
    """
    context, locks, cache = copy_context(), {}, {}

    def read_cached(name: str) -> DataFrame:
        with locks.setdefault(name, Lock()):
            if name not in cache:
                cache[name] = context.copy().run(reader, name)
            return cache[name]

    return read_cached


def validate_file_columns(df: DataFrame) -> DataFrame:
    """Check that each input file has all columns, and return ``df`` without ``FILE_PATH_COLUMN``.

    Raises ``SnapshotMismatch`` if a column is missing. Spark reads such a column as null, so an
    upsert would overwrite valid values. Only files with an all-null column need a footer check.
    """
    columns = df.drop(FILE_PATH_COLUMN).columns
    min_non_null_count = F.array_min(F.array(*map(F.count, columns)))
    suspect_files_df = (
        df.groupBy(FILE_PATH_COLUMN)
        .agg(min_non_null_count.alias("values"))
        .filter("values = 0")
    )
    for path, _ in suspect_files_df.toLocalIterator():
        _validate_file(df.sparkSession, path, columns)
    return df.drop(FILE_PATH_COLUMN)


def _validate_file(spark: SparkSession, uri: str, columns: Sequence[str]) -> None:
    if missing := set(columns) - {
        column.lower() for column in read_parquet_columns(spark, uri)
    }:
        raise SnapshotMismatch(f"{uri} lacks the columns {sorted(missing)}")


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn(FILE_PATH_COLUMN, F.col("_metadata.file_path"))


class ParquetFolder:
    """A directory of Parquet tables, each read with its declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a source table."""
        return self.spark.read.schema(SOURCES[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def verified_table(self, name: str) -> DataFrame:
        """Read a source table and check that no file lacks a column. Use in jobs that write."""
        df = self.table(name)
        if len(files := df.inputFiles()) > _SMALL_FILE_COUNT:
            return validate_file_columns(_with_file_path(df))
        for uri in files:
            _validate_file(self.spark, uri, df.columns)
        return df

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several source tables in the given order."""
        return [self.table(name) for name in names]

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read a source table as a stream. ``options`` are passed to Spark's file source.

        Rows include ``FILE_PATH_COLUMN``, which streaming jobs use to validate each batch.
        """
        # The braces turn the path into a glob, which can match a single file or a directory.
        pattern = f"{self.path}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SOURCES[name]).options(**options)
        return _with_file_path(reader.parquet(pattern))

    def target(self, name: str) -> DataFrame:
        """Read a target's existing rows from ``sync_target``, the export of all target tables."""
        export_schema = build_schema(*TARGETS[name], target_table=TEXT)
        df = self.spark.read.schema(export_schema).parquet(
            f"{self.path}/sync_target.parquet"
        )
        return df.filter(F.col("target_table") == name).drop("target_table")
