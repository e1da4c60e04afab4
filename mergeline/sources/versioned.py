"""Versioned Parquet tables with atomic overwrites.

Spark cannot overwrite a directory that the same job reads, and an interrupted overwrite loses
data. Each write therefore goes to a new numbered directory, and readers use the latest one that
has a ``_SUCCESS`` marker.
"""

import re
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from mergeline.schemas import LONG, build_schema
from mergeline.session import create_small_df
from mergeline.sources.files import (
    OwnedFolder,
    glob_paths,
    write_text_atomically,
    read_text,
)

# Retain enough versions for in-flight readers to finish while newer ones are written.
KEEP_VERSIONS = 3

_PARTITION_COLUMN = "filed_under"
_PARTITION_VALUES_SCHEMA = build_schema(value=LONG)
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]*")


class ConcurrentWrite(OSError):
    """Another writer superseded the base version that a write was computed from."""


def validate_label(label: str) -> str:
    """Return ``label``, or raise ``ValueError`` if it is not safe to use in a file name."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(f"{label!r} may only hold letters, digits, '_', '.' and '-'")
    return label


@dataclass(frozen=True, order=True)
class Version:
    """A table version. Its label identifies the run or batch that wrote it."""

    number: int
    label: str
    path: str = field(compare=False)

    @classmethod
    def at(cls, path: str) -> "Version":
        number, _, label = path.rpartition("/")[2].partition("_")
        return cls(int(number.removeprefix("v")), label, path)


@dataclass(frozen=True, order=True)
class Partition:
    """A partition of one version, identified by its ``value`` of the ``split_by`` expression."""

    value: int
    version: Version
    path: str


class VersionedTable:
    """A versioned table with a fixed schema, stored under ``path``.

    Args:
        starting_rows: Table contents before the first write. Read in place, not copied.
        keep: Number of versions written by this instance to retain; ``None`` retains all.
            Versions written by other processes are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        starting_rows: DataFrame | None = None,
        keep: int | None = None,
    ):
        if keep is not None and keep < 1:
            raise ValueError("keep must be at least 1")
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self._starting_rows = starting_rows
        self._keep = keep
        self._written: dict[int, OwnedFolder] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/v[0-9]*/_SUCCESS")
        return sorted(
            Version.at(marker.removesuffix("/_SUCCESS")) for marker in markers
        )

    def current(self) -> Version | None:
        return max(self.versions(), default=None)

    def labelled(self, label: str) -> Version | None:
        """Return the latest committed version with this label, if any."""
        return max(
            (version for version in self.versions() if version.label == label),
            default=None,
        )

    def parts(self) -> list[Partition]:
        """List all committed partitions, sorted by value and then version, without reading data."""
        versions_by_path = {version.path: version for version in self.versions()}
        partitions = []
        for path in glob_paths(
            self.spark, f"{self.path}/v[0-9]*/{_PARTITION_COLUMN}=*"
        ):
            version_path, _, value = path.rpartition(f"/{_PARTITION_COLUMN}=")
            if version_path in versions_by_path:
                partitions.append(
                    Partition(int(value), versions_by_path[version_path], path)
                )
        return sorted(partitions)

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.read_version(self.current())

    def read_version(self, version: Version | None) -> DataFrame:
        """Read one version, or the table's initial contents if ``version`` is ``None``."""
        if version is not None:
            return self.read_all([version])
        return self.read_all([]) if self._starting_rows is None else self._starting_rows

    def read_all(self, sources: Sequence[Version | Partition]) -> DataFrame:
        """Read the union of several versions or partitions, for tables written incrementally."""
        if not sources:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(source.path for source in sources))

    def write(
        self, rows: DataFrame, label: str = "", split_by: Column | None = None
    ) -> Version:
        """Write ``rows`` as the next version, using the table's column order and types.

        ``split_by`` is an optional integer expression to partition by. Each of its values can
        then be read as a ``Partition``.
        """
        rows = rows.to(self.schema)
        if split_by is None:
            return self._write(rows.write, label)
        return self._write(
            rows.withColumn(_PARTITION_COLUMN, split_by).write.partitionBy(
                _PARTITION_COLUMN
            ),
            label,
        )

    def write_after(
        self, base_version: Version | None, rows: DataFrame, label: str = ""
    ) -> Version:
        """Write ``rows`` derived from ``base_version``, using optimistic concurrency control.

        Raises ``ConcurrentWrite`` if ``base_version`` is stale. Each version has one successor:
        the first completed write to record its name in ``_NEXT``.
        """
        version = self._store(rows.to(self.schema).write, label, visible=False)
        claim_path = f"{base_version.path if base_version else self.path}/_NEXT"
        version_name = version.path.rpartition("/")[2]
        if self.current() == base_version:
            with suppress(FileExistsError):
                write_text_atomically(self.spark, claim_path, version_name)
        # Commit whichever version is recorded in _NEXT, in case its writer crashed before doing so.
        successor = read_text(self.spark, claim_path)
        if successor and glob_paths(self.spark, f"{self.path}/{successor}"):
            with suppress(FileExistsError):
                write_text_atomically(
                    self.spark, f"{self.path}/{successor}/_SUCCESS", ""
                )
        if successor != version_name:
            self._written.pop(version.number).remove()
            raise ConcurrentWrite(
                f"another run has changed {self.path} (see {claim_path}); run again"
            )
        self._keep_newest()
        return version

    def write_marker(self, label: str) -> Version:
        """Commit an empty version that only records ``label``."""
        version, folder = self._new_version(label)
        write_text_atomically(self.spark, f"{version.path}/_SUCCESS", "")
        self._written[version.number] = folder
        return version

    def write_annotated(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Write ``rows``, including columns outside the table schema, and read the result back.

        The extra columns, such as the action that produced a row, are not returned by ``read``.
        """
        extra_fields = [
            field for field in rows.schema if field.name not in self.schema.names
        ]
        extended_schema = StructType([*self.schema, *extra_fields])
        version = self._write(rows.to(extended_schema).write, label)
        return self.spark.read.schema(extended_schema).parquet(version.path)

    def retain(self, versions_to_keep: Iterable[Version]) -> None:
        """Delete the versions written by this instance, except ``versions_to_keep``."""
        for number in self._written.keys() - {
            version.number for version in versions_to_keep
        }:
            self._written.pop(number).remove()

    def _write(self, writer: DataFrameWriter, label: str) -> Version:
        version = self._store(writer, label, visible=True)
        self._keep_newest()
        return version

    def _store(self, writer: DataFrameWriter, label: str, visible: bool) -> Version:
        version, folder = self._new_version(label)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", visible)
        writer.mode("append").parquet(folder.path)
        self._written[version.number] = folder
        return version

    def _new_version(self, label: str) -> tuple[Version, OwnedFolder]:
        existing_numbers = [
            Version.at(path).number
            for path in glob_paths(self.spark, f"{self.path}/v[0-9]*")
        ]
        number = max(existing_numbers, default=0) + 1
        folder = OwnedFolder(
            self.spark, f"{self.path}/v{number:08d}_{validate_label(label)}"
        )
        return Version(number, label, folder.path), folder

    def _keep_newest(self) -> None:
        if self._keep is not None and len(self._written) > self._keep:
            self.retain(self.versions()[-self._keep :])


class PartitionedTable(VersionedTable):
    """A table with dynamic partition overwrite: a write replaces only the partitions it contains."""

    def current_parts(self) -> list[Partition]:
        """Return the latest partition for each partition value."""
        return list({partition.value: partition for partition in self.parts()}.values())

    def read(self) -> DataFrame:
        return self.read_all(self.current_parts())

    def replace_parts(self, rows: DataFrame, label: str, split_by: Column) -> None:
        self.write(rows, label, split_by)
        referenced_versions = [partition.version for partition in self.current_parts()]
        self.retain([*self.versions()[-KEEP_VERSIONS:], *referenced_versions])


def find_affected_partitions(
    partitions: Sequence[Partition], rows: DataFrame, split_by: Column
) -> list[Partition]:
    """Return the ``partitions`` that any of ``rows`` belong to.

    Collects at most one value per partition to the driver.
    """
    if not partitions:
        return []
    existing_df = create_small_df(
        rows.sparkSession, {(p.value,) for p in partitions}, _PARTITION_VALUES_SCHEMA
    )
    affected_df = (
        rows.select(split_by.alias("value"))
        .distinct()
        .join(existing_df, "value", "left_semi")
    )
    affected_values = {value for (value,) in affected_df.collect()}
    return [p for p in partitions if p.value in affected_values]


def find_superseded_versions(spark: SparkSession, path: str, keep: int) -> list[str]:
    """List directories older than the latest ``keep`` versions, including incomplete writes."""
    retained_versions = VersionedTable(spark, path, StructType()).versions()[-keep:]
    folders = glob_paths(spark, f"{path}/v[0-9]*") if retained_versions else []
    return [folder for folder in folders if Version.at(folder) < retained_versions[0]]
