"""Streaming jobs that can process each row as soon as it arrives."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergeline import schemas
from mergeline.operators.joins import balanced_join
from mergeline.operators.skew import HotKeys, find_hot_keys
from mergeline.operators.snapshots import SnapshotSeries
from mergeline.plans import extracts
from mergeline.session import create_small_df, shuffle_width
from mergeline.sources.files import write_text_atomically, read_text
from mergeline.sources.parquet import TableReader
from mergeline.sources.scratch import materialize
from mergeline.sources.versioned import (
    PartitionedTable,
    VersionedTable,
    find_affected_partitions,
)
from mergeline.streaming.base import BatchTable, VersionMetadata, StreamJob


class LatestState(StreamJob):
    """Maintains the latest values per key from ``input_schema`` rows that arrive in any order.

    The state is hash-partitioned, using the shuffle partition count from the job's first run. A
    batch only rewrites the partitions that contain its keys, and only re-aggregates those keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_schema: StructType,
        series: SnapshotSeries,
    ):
        super().__init__(spark, path)
        self.series = series
        state_schema = series.latest(create_small_df(spark, [], input_schema)).schema
        self.table = PartitionedTable(spark, f"{self.path}/state", state_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.labelled(str(batch_id)):
            return
        key = self.series.key
        partition_id = F.pmod(F.hash(key), self._part_count)
        if partitions := self.table.current_parts():
            keys_df, _ = materialize(
                self.series.keyed(batch_df).select(key).distinct(), "batch-keys"
            )
            existing_df = self.table.read_all(
                find_affected_partitions(partitions, keys_df, partition_id)
            )
            updated_df = self.series.latest(
                batch_df, so_far=existing_df.join(keys_df, key, "left_semi")
            )
            state_df = updated_df.unionByName(
                existing_df.join(keys_df, key, "left_anti")
            )
        else:
            state_df = self.series.latest(batch_df)
        self.table.replace_parts(state_df, str(batch_id), partition_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def _part_count(self) -> int:
        path = f"{self.path}/part_count"
        if read_text(self.spark, path) is None:
            write_text_atomically(self.spark, path, str(shuffle_width(self.spark)))
        return int(read_text(self.spark, path))


class SurveyExtract(StreamJob):
    """Builds the survey extract incrementally from batches of equipment rows.

    Links and sites are assumed to be static. They are read through ``read_table`` and joined once,
    on the first batch, and every batch is joined with the stored result. Skewed link keys are
    spread across partitions.
    """

    def __init__(self, spark: SparkSession, path: str, read_table: TableReader):
        super().__init__(spark, path)
        self.read_table = read_table
        self.table = BatchTable(spark, f"{self.path}/survey", schemas.SURVEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.version_of(batch_id):
            link_sites_df, hot_keys = self._link_sites
            self.table.compact()
            survey_df = balanced_join(
                batch_df, link_sites_df, extracts.LINK_KEY, right_hot=hot_keys
            )
            self.table.append(survey_df, VersionMetadata(batch_id, batch_id))

    def read(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def _link_sites(self) -> tuple[DataFrame, HotKeys]:
        table = VersionedTable(
            self.spark, f"{self.path}/link_sites", schemas.LINK_SITES
        )
        if table.current() is None:
            table.write(
                extracts.join_link_sites(
                    *map(self.read_table, ("erp_link", "erp_link_site"))
                )
            )
        link_sites_df = table.read()
        return link_sites_df, find_hot_keys(link_sites_df, extracts.LINK_KEY)
