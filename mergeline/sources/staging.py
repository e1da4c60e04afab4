"""Staging tables, each holding the latest snapshot extracted for one target."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mergeline.sources.scratch import observe_row_count
from mergeline.sources.versioned import VersionedTable


class SnapshotMismatch(ValueError):
    """A snapshot has the wrong number of columns or an incompatible column type."""


class LoadFailed(OSError):
    """A snapshot was readable but could not be written."""


@contextmanager
def classify_load_errors(snapshot: DataFrame) -> Iterator[None]:
    """Raise the source's error if reading ``snapshot`` fails, or ``LoadFailed`` if writing does.

    Reads are lazy, so both failures surface during the write. Re-reading the snapshot into the
    ``noop`` sink distinguishes them.
    """
    try:
        yield
    except Exception as error:
        snapshot.write.format("noop").mode("append").save()
        raise LoadFailed(str(error)) from error


def align_by_position(snapshot: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns of ``snapshot`` to ``schema``, matching them by position."""
    error_message = (
        f"{snapshot.schema.simpleString()} does not fit {schema.simpleString()}"
    )
    if len(snapshot.columns) != len(schema):
        raise SnapshotMismatch(error_message)
    try:
        return snapshot.toDF(*schema.names).to(schema)
    except AnalysisException as error:
        raise SnapshotMismatch(error_message) from error


class StagingTable(VersionedTable):
    """A table that each load fully overwrites. A failed load leaves it unchanged."""

    def replace(self, snapshot: DataFrame | None, label: str = "") -> int | None:
        """Load ``snapshot`` by column position and return its row count.

        An empty snapshot truncates the table. A missing snapshot (``None``) leaves it unchanged.
        """
        if snapshot is None:
            return None
        aligned_df = align_by_position(snapshot, self.schema)
        observed_df, observation = observe_row_count(aligned_df)
        with classify_load_errors(aligned_df):
            self.write(observed_df, label)
        return observation.get["rows"]
