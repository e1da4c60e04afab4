import pytest

from mergeline import ParquetFolder
from mergeline.plans import extracts, feeds, survey
from mergeline.queries.equipment import SURVEY_SITE_MATCHED_SQL, survey_site_matched
from mergeline.schemas import SOURCES
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    override_conf,
    make_df,
    get_query_plan,
    count_shuffles,
)

BOTH_ENDS = [(1, 1, "near", "Ann", "1"), (1, 2, "far", "Bo", "2")]


def get_address_and_contact(spark, service_id, sites, **options):
    links = make_df(
        spark,
        [(1, 5, "L1", "Main", "North", service_id, None, None)],
        SOURCES["erp_link"],
    )
    customers = make_df(
        spark, [(5, "C5", "Mill", "head office")], SOURCES["erp_customer"]
    )
    df = extracts.extract_customer_links(
        links, customers, make_df(spark, sites, SOURCES["erp_link_site"]), **options
    )
    return df.select("customer_address", "contact").collect()


@pytest.mark.parametrize(
    ("service_id", "expected"),
    [
        (2, ("far", "Bo 2")),
        (3, ("head office", "Ann 1")),
        (16, ("head office", "Ann 1")),
        (7, ("near", "Ann 1")),
        (None, ("near", "Ann 1")),
    ],
)
def test_service_id_determines_address_and_contact(spark, service_id, expected):
    assert get_address_and_contact(spark, service_id, BOTH_ENDS) == [expected]


def test_link_with_missing_site_is_kept_without_fallback(spark):
    assert get_address_and_contact(spark, 2, BOTH_ENDS[:1]) == [(None, None)]


def test_service_codes_are_configurable(spark):
    rows = get_address_and_contact(
        spark, 9, BOTH_ENDS, head_office_services=[9], far_end_service=9
    )
    assert rows == [("head office", "Bo 2")]


def test_duplicate_active_client_produces_duplicate_circuits(spark):
    clients = [
        (code, None, None, None, None, status)
        for code, status in [("K", 1), ("K", 1), ("K", 0), (None, 1)]
    ]
    services = [("K", "x", None, None), ("k", "y", None, None), (None, "z", None, None)]
    df = extracts.extract_circuits(
        make_df(spark, services, SOURCES["erp_client_service"]),
        make_df(spark, clients, SOURCES["erp_client"]),
    )
    assert to_multiset(df) == to_multiset([("K", "x", None, None)] * 2)


@pytest.mark.parametrize(
    ("feed", "pushed"),
    [
        (feeds.COMPANIES, "EqualTo(status,1)"),
        (feeds.EMPLOYEES, "Not(EqualTo(employee_id,111))"),
        (feeds.BILLING_CUSTOMERS, "EqualTo(snapshot_no,"),
        (feeds.CIRCUITS, "ReadSchema: struct<customer_id:string,status:int>"),
        (feeds.SURVEY, "ReadSchema: struct<link_record_id:bigint,address:string>"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, sample_dir, feed, pushed):
    assert pushed in get_query_plan(feed.pull(ParquetFolder(spark, sample_dir).table))


@pytest.mark.parametrize("feed", feeds.ALL_FEEDS, ids=lambda feed: feed.name)
def test_extracts_do_not_force_broadcast(spark, sample_dir, feed):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_query_plan(
            feed.pull(ParquetFolder(spark, sample_dir).table)
        )


@pytest.mark.parametrize(
    "view", [extracts.extract_survey, survey.match_equipment_to_sites]
)
def test_equipment_is_shuffled_once_despite_skewed_link_key(
    spark, sample_dir, as_if_large, view
):
    df = view(*ParquetFolder(spark, sample_dir).tables(*feeds.SURVEY.reads))
    assert count_shuffles(df, carrying="item_code") == 1


def test_site_matching_scans_each_table_once(spark, awkward_dir, as_if_large):
    df = survey.match_equipment_to_sites(
        *ParquetFolder(spark, awkward_dir).tables(*feeds.SURVEY.reads)
    )
    assert get_query_plan(df).count(") Scan parquet") == 3


@pytest.mark.parametrize("type_count", [0, 1, 3, 8, 9])
def test_site_matching_handles_any_number_of_location_types(
    spark, tmp_path, as_if_large, type_count
):
    location_types = [None, *range(-1, type_count - 1)]
    sites = [
        (1, "b"),
        (1, "a"),
        (1, "a"),
        (1, None),
        (2, None),
        (3, ""),
        (9, "x"),
        (None, "y"),
    ]
    tables = {
        "erp_link": [
            (link, None, f"L{link}", *[None] * 5) for link in (1, 2, 3, 3, 4, None)
        ],
        "erp_link_site": [
            (link, location_type, address and f"{address}{location_type}", None, None)
            for link, address in sites
            for location_type in (location_types[:2] if link == 3 else location_types)
        ],
        "erp_equipment": [
            (link, item, 1, location_type)
            for link in (1, 1, 1, 2, 3, 4, 9, None)
            for item in ("cable", None)
            for location_type in (*location_types, 99)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        survey_site_matched(spark, data_dir), data_dir, SURVEY_SITE_MATCHED_SQL
    )


def test_first_row_per_link_aggregates_equipment_before_shuffle(
    spark, sample_dir, as_if_large
):
    df = survey.get_first_row_per_link(
        *ParquetFolder(spark, sample_dir).tables(*feeds.SURVEY.reads)
    )
    assert count_shuffles(df, carrying="item_code") == 0
    assert "partial_min" in get_query_plan(df)
