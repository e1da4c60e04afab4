import re

import pytest
from pyspark.sql import functions as F

from mergeline import MergeRule
from mergeline.operators.repairs import deduplicate_target
from mergeline.queries.extracts import EXTRACT_CUSTOMER_LINKS_SQL
from tests.support import to_multiset, make_df

ROW_SCHEMA = "k string, x string, y string"
MERGE_ON_K = MergeRule(["k"])


def test_deduplicate_target_is_idempotent(spark):
    target_df = make_df(
        spark,
        [
            ("a", None, "1"),
            ("A ", "note", "2"),
            (None, "", "3"),
            (None, "", "3"),
            (None, None, "3"),
        ],
        ROW_SCHEMA,
    )
    deduplicated_df = deduplicate_target(target_df, MERGE_ON_K, ["x"])
    assert to_multiset(deduplicated_df) == to_multiset(
        [("A ", "note", "2", 2), (None, "", "3", 2), (None, None, "3", 1)]
    )
    assert to_multiset(
        deduplicate_target(deduplicated_df.drop("copies"), MERGE_ON_K, ["x"])
    ) == to_multiset(deduplicated_df.withColumn("copies", F.lit(1)))
