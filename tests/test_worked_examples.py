"""Test queries on small synthetic datasets against manually calculated expected results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from mergeline.queries.catalog import QUERIES
from mergeline.schemas import SOURCES, TARGETS
from tests.awkward_tables import START, write_tables
from tests.support import to_multiset

LONG_NAME = "n" * 499 + " cut"
LONG_ADDRESS = "  " + "\U0001f600" * 498 + "cut "


def rows(table: str, columns: str, *values: tuple) -> dict[str, list[tuple]]:
    """Return ``{table: rows}`` with the given ``columns`` populated and all others null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in values]
    return {
        table: [
            tuple(map(record.get, (SOURCES | TARGETS)[table].names))
            for record in records
        ]
    }


def at_minute(minute: int):
    return START + timedelta(minutes=minute)


CORPORATE = {
    **rows(
        "erp_client",
        "customer_id company_name contact_person email status",
        ("K1", f"  {LONG_NAME} ", "\tAnn ", " a@x.example ", 1),
        (" K2", "Two", " ", None, 1),
        ("k1 ", "n" * 600, None, "é", 0),
    ),
    **rows(
        "erp_client_service",
        "customer_id circuit_id company_branch setup_address",
        ("K1", "x1 ", " North ", LONG_ADDRESS),
        (" K2", " X2", None, " here "),
        ("k1 ", "X3", "closed", "a" * 600),
        ("K9", "X4", "unknown", None),
        ("K1", None, "keyless", None),
    ),
    **rows(
        "tgt_company",
        "company_id company_name remark",
        ("k1", "Old", "vip"),
        ("K2", "", None),
    ),
    **rows(
        "tgt_circuit",
        "company_id circuit_id address remark",
        ("K1 ", "X1", "old", "fibre"),
        ("K7", "X2", "old", None),
    ),
}
LINK_TABLES = {
    **rows(
        "erp_customer", "cust_record_id customer_id", (1, "C1"), (2, None), (3, "c1 ")
    ),
    **rows(
        "erp_link",
        "link_record_id cust_record_id link_id location_name service_id otc",
        (10, 1, "L1", "east", 1, Decimal("1.50")),
        (20, 1, "L2", "east", 2, Decimal("-0.25")),
        (30, 9, "L3", None, 3, None),
        (40, 1, "L4", "west", None, None),
    ),
    **rows(
        "erp_link_site",
        "link_record_id location_type address contact_name contact_no",
        (10, 1, "b", "Bo", "1"),
        (10, 1, "a", "Al", None),
        (10, 2, None, None, None),
        (20, 2, "far", "Cy", ""),
        (None, 1, "nowhere", None, None),
    ),
    **rows(
        "erp_equipment",
        "link_record_id item_code quantity location_type",
        (10, "ONU", 2, 1),
        (10, "onu ", None, None),
        (30, "ONU", -1, 1),
        (20, "Onu", 5, 2),
        (99, "ONU", 7, 1),
    ),
    **rows(
        "tgt_customer_link",
        "customer_id link_id remark",
        ("c1", "l2 ", "ours"),
        ("C5", "L1", None),
        ("C1", "L9", None),
        (None, "L3", None),
    ),
    **rows(
        "tgt_survey",
        "link_record_id item_code remark",
        (20, "old", "gone"),
        (40, "old", "ok"),
    ),
}
EMPLOYEE_TABLES = {
    **rows(
        "erp_employee",
        "employee_id official_email",
        (1, "A@x.example"),
        (2, None),
        (3, "c"),
    ),
    **rows(
        "tgt_user",
        "employee_id official_email",
        *[(1, " a@x.example"), (2, None), (3, None), (4, "d"), (None, "e"), (111, "f")],
    ),
}
SNAPSHOT_TABLES = rows(
    "billing_customer",
    "customer_id snapshot_no landed_at",
    *[
        ("a", 1, at_minute(0)),
        ("A ", 1, at_minute(5)),
        ("b", 1, at_minute(6)),
        (None, 1, at_minute(1)),
    ],
    *[("a", 3, at_minute(9)), ("a", 4, at_minute(5)), ("c", 4, at_minute(7))],
)
LOG_TABLES = rows(
    "sync_log",
    "line_id installation logged_at message",
    *[(1, "a", at_minute(1), "failed survey: disk full")] * 2,
    (2, "a", at_minute(2), "done customers"),
    (3, "a", at_minute(3), "failed survey: disk full"),
    (4, "a", at_minute(4), "done survey"),
    (5, "a", at_minute(5), "failed survey: timeout"),
    (6, "b", at_minute(6), "failed survey: disk full"),
    (7, "b", at_minute(7), "load_error employee: disk full"),
    (8, "b", at_minute(8), "Failed survey: garbled"),
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        CORPORATE | LINK_TABLES | EMPLOYEE_TABLES | SNAPSHOT_TABLES | LOG_TABLES,
    )


def test_profiles_string_columns(spark, data_dir):
    profile_df = QUERIES["source_column_profile"](spark, data_dir).filter(
        "table_name = 'erp_client'"
    )
    assert to_multiset(profile_df.drop("table_name")) == to_multiset(
        [
            ("customer_id", 3, 0, 0, 2, 0, 0, 3),
            ("company_name", 3, 0, 0, 1, 0, 2, 600),
            ("contact_person", 3, 1, 1, 2, 0, 0, 5),
            ("mobile", 3, 3, 0, 0, 0, 0, None),
            ("email", 3, 1, 0, 1, 1, 0, 13),
        ]
    )
