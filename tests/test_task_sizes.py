"""Rows per task must stay bounded in sorts and hash tables, even with few input partitions."""

import re

import pytest
from pyspark.sql import functions as F

from mergeline import ParquetFolder
from mergeline.operators import skew
from mergeline.operators.grouping import first_per_key
from mergeline.operators.upsert import MergeRule, upsert
from mergeline.plans import extracts, feeds, survey
from mergeline.queries import equipment, syncs
from mergeline.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    to_multiset,
    override_conf,
    get_query_plan,
    count_shuffles,
)


@pytest.fixture
def tiny_tasks(as_if_large, monkeypatch):
    """Lower the per-task row limit so that even small inputs are repartitioned."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    monkeypatch.setattr(skew, "MIN_COUNTED_BYTES", 0)


def get_fixed_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle that AQE will not coalesce."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(df))
    ]


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_first_per_key_repartitions_oversized_partition(spark):
    df = spark.range(1_500_000, numPartitions=1).withColumn("k", F.col("id") % 1_000)
    first_rows_df = first_per_key(df, ["k"], ["id"], copies=F.count("*"))
    assert min(get_fixed_partition_counts(first_rows_df), default=1) >= 3
    assert count_shuffles(first_rows_df) == 1
    assert to_multiset(first_rows_df) == to_multiset(
        (key, key, 1_500) for key in range(1_000)
    )


def test_first_per_key_skips_repartition_for_small_partitions(spark):
    df = spark.range(1_500_000, numPartitions=4).withColumn("k", F.col("id") % 1_000)
    assert get_fixed_partition_counts(first_per_key(df, ["k"], ["id"])) == []


@pytest.mark.parametrize(("size", "hot_key"), [(200_000, 0), (800_000, None)])
def test_repartition_bounds_task_size_for_large_and_skewed_input(
    spark, monkeypatch, size, hot_key
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20_000)
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    repartitioned_df = skew.repartition_if_oversized(
        spark.range(size, numPartitions=2).withColumn("k", key), ["k"]
    )
    partition_sizes = [
        row_count
        for _, row_count in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert repartitioned_df.columns == ["id", "k"]
    assert sum(partition_sizes) == size and max(partition_sizes) <= 40_000


def test_service_cycle_matches_sql_with_small_tasks(spark, tiny_tasks, awkward_dir):
    summary_df = syncs.service_cycle(spark, awkward_dir)
    assert_matches_sql(summary_df, awkward_dir, syncs.SERVICE_CYCLE_SQL)


def test_staged_survey_upsert_is_split_into_small_tasks(spark, tiny_tasks, awkward_dir):
    folder = ParquetFolder(spark, awkward_dir)
    feed = feeds.SURVEY_FIRST_PER_LINK
    staged_df, row_count = materialize(feed.pull(folder.table).coalesce(1), "survey")
    merged_df = upsert(folder.target(feed.target), staged_df, feed.rule).rows
    assert (
        min(get_fixed_partition_counts(merged_df), default=1)
        >= row_count / skew.ROWS_PER_TASK
        > 1
    )
    assert_matches_sql(
        syncs.sync_survey(spark, awkward_dir), awkward_dir, syncs.SYNC_SURVEY_SQL
    )


@pytest.mark.parametrize(
    ("size", "hot_link", "broadcast_limit"),
    [(200_000, "id % 5000", "-1"), (600_000, "0", "-1"), (200_000, "0", "10k")],
)
def test_survey_extract_task_size_stays_bounded_as_equipment_grows(
    spark, monkeypatch, size, hot_link, broadcast_limit
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20_000)
    items_df = spark.range(size, numPartitions=2).selectExpr(
        f"if(id % 3 = 0, {hot_link}, id % 5000) AS link_record_id",
        "string(id) AS item_code",
    )
    links_df = spark.range(5_000).toDF("link_record_id")
    sites_df = spark.range(100).selectExpr(
        "id AS link_record_id", "string(id) AS address"
    )
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with override_conf(spark, low_parallelism_conf):
        joined_df = extracts.with_links_and_sites(items_df, links_df, sites_df)
        assert count_shuffles(joined_df, carrying="item_code") == 1
        partition_sizes = get_partition_sizes(joined_df)
    assert sum(partition_sizes) == size and max(partition_sizes) <= 40_000


@pytest.mark.parametrize(
    ("width", "hot_key"), [("2", "id"), ("2", "null"), ("2000", "0")]
)
def test_upsert_bounds_task_size_for_any_shuffle_partition_setting(
    spark, monkeypatch, width, hot_key
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20_000)
    target_df = spark.range(150_000).selectExpr(
        f"if(id < 50000, {hot_key}, id) AS k", "id AS v"
    )
    source_df = spark.range(100_000, 200_000).selectExpr("id AS k", "-id AS v")
    with override_conf(spark, {"spark.sql.shuffle.partitions": width}):
        merged_df = upsert(target_df, source_df, MergeRule(["k"])).rows
        assert count_shuffles(merged_df) == 2
        partition_sizes = get_partition_sizes(merged_df)
        action_counts = to_multiset(merged_df.groupBy("action", F.col("v") < 0).count())
    assert max(partition_sizes) <= 40_000 and len(
        partition_sizes
    ) <= skew.compute_task_count(spark, 250_000)
    assert action_counts == to_multiset(
        [
            ("kept", False, 100_000),
            ("updated", True, 50_000),
            ("inserted", True, 50_000),
        ]
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("hot_rows", [0, 600_000])
def test_demand_counts_distinct_links_with_bounded_task_size(
    spark, broadcast_limit, hot_rows
):
    items_df = spark.range(1_500_000 + hot_rows, numPartitions=2).selectExpr(
        "if(id < 1500000, id % 1000, 0) AS link_record_id",
        "if(id % 7 = 0, 'Cable ', 'cable') AS item_code",
        "int(id % 3) AS quantity",
    )
    links_df = spark.range(1_000).selectExpr(
        "id AS link_record_id", "'North' AS location_name"
    )
    with override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        demand_df = survey.aggregate_demand_by_zone(items_df, links_df)
        assert min(get_fixed_partition_counts(demand_df), default=1) >= 3
        row_count = 1_500_000 + hot_rows
        assert to_multiset(demand_df) == to_multiset(
            [("North", "cable", row_count, 1_000, row_count)]
        )


def test_equipment_demand_matches_sql_with_small_tasks(spark, tiny_tasks, awkward_dir):
    demand_df = equipment.equipment_demand(spark, awkward_dir)
    row_count = ParquetFolder(spark, awkward_dir).table("erp_equipment").count()
    assert (
        min(get_fixed_partition_counts(demand_df), default=1)
        >= row_count / skew.ROWS_PER_TASK
        > 8
    )
    assert_matches_sql(demand_df, awkward_dir, equipment.EQUIPMENT_DEMAND_SQL)
