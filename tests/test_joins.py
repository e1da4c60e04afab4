import re

import pytest
from pyspark.sql import functions as F

from mergeline import ParquetFolder
from mergeline.operators import skew
from mergeline.operators.joins import (
    balanced_join,
    lookup_join,
    with_match_flag,
    anti_join,
)
from mergeline.operators.skew import find_hot_keys
from mergeline.plans import feeds
from tests.awkward_tables import write_tables
from tests.support import to_multiset, override_conf, make_df, get_query_plan

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, hot_key, num_rows=90_000):
    """Return a DataFrame where a third of the rows have ``hot_key`` and the rest have unique keys."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=24).select(key.alias("k"))


def get_largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("on", [["k"], ["k", "part"]])
def test_salted_join_matches_plain_join(spark, as_if_large, how, on):
    def make_join_input(value_column, key_counts):
        rows = [
            (key, 1, index % 5)
            for key, count in key_counts.items()
            for index in range(count)
        ]
        return make_df(
            spark, rows + [("both", None, 0)], f"k string, part int, {value_column} int"
        )

    left_df = make_join_input(
        "x",
        {"both": 14, "left": 14, "right": 2, "only left": 14, None: 14, "a": 1, "b": 1},
    )
    right_df = make_join_input(
        "y",
        {
            "both": 14,
            "left": 2,
            "right": 14,
            "only right": 14,
            None: 14,
            "b": 1,
            "c": 1,
        },
    )
    joined_df = balanced_join(left_df, right_df, on, how)
    assert "_left_piece" in get_query_plan(
        joined_df
    ) and "_right_piece" in get_query_plan(joined_df)
    assert joined_df.columns == left_df.join(right_df, on, how).columns
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, on, how))


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_balanced_join_spreads_hot_key_across_tasks(spark, hot_key, hot_side):
    input_dfs = [make_skewed_df(spark, hot_key), spark.range(1_000).toDF("k")]
    left_df, right_df = input_dfs if hot_side == "left" else reversed(input_dfs)
    with override_conf(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert get_largest_task_share(left_df.join(right_df, "k", "full")) > 0.33
        assert (
            get_largest_task_share(balanced_join(left_df, right_df, ["k"], "full"))
            < 0.2
        )


def test_salting_is_deterministic_regardless_of_row_order(spark):
    """A task retried after executor loss may read its rows in a different order."""
    df = spark.range(12_000).withColumn("k", F.least("id", F.lit(0)))
    lookup_df = spark.range(3).toDF("k")

    def get_partition_assignments(sort_order):
        joined_df = lookup_join(df.sortWithinPartitions(sort_order), lookup_df, ["k"])
        return dict(joined_df.select("id", F.spark_partition_id()).collect())

    with override_conf(spark, NO_BROADCAST_OR_COALESCE_CONF):
        asc_assignments = get_partition_assignments(F.asc("id"))
        desc_assignments = get_partition_assignments(F.desc("id"))
    assert asc_assignments == desc_assignments
    assert len(set(asc_assignments.values())) > 1


def test_find_hot_keys_returns_only_skewed_keys(spark):
    with override_conf(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert list(find_hot_keys(make_skewed_df(spark, -5), ["k"])) == ["-5"]
        assert not find_hot_keys(spark.range(90_000), ["id"])


def test_detects_and_salts_thousands_of_hot_keys(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "shuffle_width", lambda _: 20_000)
    df = spark.range(120_000).withColumn("k", F.col("id") % 4_000)
    assert len(find_hot_keys(df, ["k"])) == 4_000
    with override_conf(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = lookup_join(df, spark.range(4_000).toDF("k"), ["k"])
        partitions_per_key_df = (
            joined_df.select("k", F.spark_partition_id())
            .distinct()
            .groupBy("k")
            .count()
        )
        assert partitions_per_key_df.filter("count > 1").count() == 4_000


def test_extract_prunes_unused_columns_with_hot_customer_key(
    spark, as_if_large, tmp_path
):
    link_rows = [(link_id, 1, *[None] * 6) for link_id in range(50)]
    folder = ParquetFolder(spark, write_tables(tmp_path, {"erp_link": link_rows}))
    plan = get_query_plan(feeds.CUSTOMER_LINKS.pull(folder.table))
    assert "_left_piece" in plan
    assert "otc" not in plan and "mrc" not in plan
    assert "Join" not in get_query_plan(
        feeds.CUSTOMER_LINKS.pull_for_reuse(folder.table)
    )


def test_lookup_join_respects_broadcast_threshold(spark):
    df = make_skewed_df(spark, 0)
    lookup_df = spark.range(1_000).select(F.col("id").alias("k"), "id")
    assert "BroadcastHashJoin" in get_query_plan(lookup_join(df, lookup_df, ["k"]))
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = get_query_plan(lookup_join(df, lookup_df, ["k"]))
    assert all(
        "_hot_key" in exchange
        for exchange in re.findall(r"\) BroadcastExchange\nInput.*", plan)
    )


def test_match_flag_and_anti_join_do_not_duplicate_rows(spark):
    left_df = make_df(spark, [(1,), (1,), (2,), (None,)], "k int")
    right_df = make_df(spark, [(1,), (1,), (None,)], "k int")
    assert to_multiset(
        with_match_flag(left_df, right_df, ["k"], "known")
    ) == to_multiset([(1, True), (1, True), (2, False), (None, False)])
    assert to_multiset(anti_join(left_df, right_df, ["k"])) == to_multiset(
        [(2,), (None,)]
    )
