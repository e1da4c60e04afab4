"""Compare each query that defines a reference SQL statement with that statement's result, row by row."""

import inspect
import re

import pytest

from mergeline.queries.catalog import QUERIES
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, override_conf, get_query_plan

EXPECTED_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert not UNSCALABLE_OPERATORS.search(get_query_plan(result))
    assert_matches_sql(result, data_dir, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_edge_case_tables_with_hot_keys_split(
    spark, awkward_dir, as_if_large, name
):
    with override_conf(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "service_cycle",
        "sync_initial_load",
        "row_counts",
        "stage_replace",
        "run_audit",
        "key_quality_report",
        "source_column_profile",
        "snapshot_diff",
        "snapshot_completeness",
        "client_billing_match",
        "sync_freshness",
        "stream_change_feed",
        "stream_overdue_runs",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    ("refused", "name"),
    [
        ("tgt_customer_link", "merge_customer_links"),
        ("tgt_customer_link", "service_cycle"),
        ("tgt_billing_customer", "sync_customers"),
        ("tgt_employee", "service_cycle"),
        ("tgt_employee", "post_merge_insert"),
        ("tgt_company", "sync_corporate_resume"),
        ("tgt_circuit", "sync_corporate"),
    ],
)
def test_matches_sql_when_merge_is_rejected(spark, tmp_path, caplog, refused, name):
    assert_query_matches_sql(
        spark,
        name,
        write_tables(tmp_path, generate_edge_case_tables(conflicts=[refused])),
    )
    assert "refused" in caplog.text
