import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mergeline.operators import skew
from mergeline.operators.ordered import (
    BLOCK_COLUMN,
    with_blocks,
    with_preceding_max,
    with_preceding_values,
)
from tests.support import to_multiset, make_df, get_query_plan


@pytest.fixture
def series(spark):
    """Return one hot group and several small groups, with very unevenly spaced sort keys."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 30 + list("abcdef")),
            index**7 - 10**15,
            rng.randrange(1_000),
        )
        for index in range(400)
    ]
    return make_df(spark, rows, "g string, at long, v int")


def make_group_window():
    return Window.partitionBy("g").orderBy("at")


def test_splits_only_hot_group_into_balanced_blocks(series, as_if_large):
    block_sizes = (
        with_blocks(series, ["g"], F.col("at"))
        .groupBy("g", BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert all((block > 0) == (group == "hot") for group, block, _ in block_sizes)
    assert max(size for *_, size in block_sizes) < 25


def test_splits_hundreds_of_hot_groups(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "shuffle_width", lambda _: 300)
    df = spark.range(30_000).withColumn("g", F.floor(F.col("id") / 100))
    block_sizes = (
        with_blocks(df, ["g"], F.col("id")).groupBy(BLOCK_COLUMN).count().collect()
    )
    assert len(block_sizes) > 2_000
    assert max(size for _, size in block_sizes) < 25


def test_preceding_max_spans_block_boundaries(series, as_if_large):
    sparse_value = F.when(F.col("v") < 20, F.col("at"))
    result_df = with_preceding_max(
        with_blocks(series, ["g"], F.col("at")), ["g"], "at", last=sparse_value
    )
    expected = F.max(sparse_value).over(
        make_group_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    assert to_multiset(result_df.select("g", "at", "last")) == to_multiset(
        series.select("g", "at", expected)
    )


@pytest.mark.parametrize("count", [1, 5, 20])
def test_preceding_values_span_multiple_blocks(series, as_if_large, count):
    result_df = with_preceding_values(
        with_blocks(series, ["g"], F.col("at")), ["g"], "at", "v", count, "before"
    )
    expected = F.collect_list("v").over(make_group_window().rowsBetween(-count, -1))
    assert dict(result_df.select("at", "before").collect()) == dict(
        series.select("at", expected).collect()
    )


def test_uses_plain_window_when_no_group_is_hot(series):
    plan = get_query_plan(
        with_preceding_max(
            with_blocks(series, ["g"], F.col("at")), ["g"], "at", last=F.col("v")
        )
    )
    assert "Join" not in plan and "Aggregate" not in plan
