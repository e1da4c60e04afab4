from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from mergeline.functions import dates, messages, text
from mergeline.plans.run_log import parse_log_lines
from mergeline.schemas import SOURCES
from tests.support import override_conf, make_df


def apply_to_values(spark, function, values):
    df = make_df(spark, [(value,) for value in values], "v string")
    return dict(df.select("v", function(F.col("v"))).collect())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_date_labels_use_utc_and_truncate_to_tenths_of_a_second(spark, zone):
    # The last two fall in New York's DST gap (read as local time) and DST overlap (read as UTC).
    expected = {
        datetime(2023, 12, 31, 23, 59, 59, 999_999, UTC): (
            2023,
            "2023_12_31",
            "31 23:59:59.9",
        ),
        datetime(1969, 12, 31, 23, 59, 59, 50_000, UTC): (
            1969,
            "1969_12_31",
            "31 23:59:59.0",
        ),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC): (2024, "2024_03_10", "10 02:30:00.0"),
        datetime(2024, 11, 3, 6, 30, tzinfo=UTC): (2024, "2024_11_03", "03 06:30:00.0"),
    }
    with override_conf(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = make_df(
            spark, [(timestamp,) for timestamp in expected], "at timestamp"
        )
        labels = timestamps_df.select(
            dates.utc_year("at"), dates.format_date("at"), dates.format_day_time("at")
        )
        assert labels.collect() == list(expected.values())
        hours = timestamps_df.select(
            F.unix_seconds(dates.truncate_to_hour("at"))
        ).collect()
    assert hours == [(timestamp.timestamp() // 3600 * 3600,) for timestamp in expected]


def test_labels_propagate_nulls_and_allow_empty_strings(spark):
    df = make_df(
        spark, [("a", "b"), ("", ""), (None, "b"), ("a", None)], "x string, y string"
    )
    labels = df.select(
        text.format_link_label("x", "y"), text.format_contact_label("x", "y")
    ).collect()
    assert labels == [("a (b)", "a b"), (" ()", " "), (None, None), (None, None)]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        # Synthetic contact details.
        (
            text.normalize_email,
            {" A@X.example ": "a@x.example", "\ta@x": "\ta@x", "n/a": None, None: None},
        ),
        (
            text.normalize_phone,
            {"+99 (0) 12-34": "9901234", "123456": None, "১২৩৪৫৬৭": None},
        ),
        (text.normalize_name, {" \tZünd & Co. ": "zündco", "গেট": "গেট", "n/a": None}),
    ],
)
def test_normalizes_contact_keys(spark, function, expected):
    assert apply_to_values(spark, function, expected) == expected


def test_milestone_parsing_requires_exact_match(spark):
    expected = {
        "start survey": "start",
        "done customers": "done",
        "failed survey:": "failed",
    }
    expected |= dict.fromkeys(
        ["start survey\n", "done other", "failed survey", "Failed survey: x", None]
    )
    assert apply_to_values(spark, messages.parse_milestone, expected) == expected


def test_log_parsing_requires_full_pattern_match(spark):
    expected = {
        "boot service": ("boot", "service", None, None),
        "pulled customer_link: 0009999999": (
            "pulled",
            "customer_link",
            9_999_999,
            None,
        ),
        "failed survey: ": ("failed", "survey", None, ""),
        "load_error survey: a: b\nc": ("load_error", "survey", None, "a: b\nc"),
    }
    for message in [
        "boot service\n",
        "staged survey: 12345678901",
        "failed survey:",
        "done",
        "",
        None,
    ]:
        expected[message] = ("other", None, None, message)
    now = datetime.now(UTC)
    log_df = make_df(
        spark,
        [(index, "a", now, message) for index, message in enumerate(expected)],
        SOURCES["sync_log"],
    )
    parsed_df = (
        parse_log_lines(log_df)
        .orderBy("line_id")
        .select("event", "subject", "row_count", "detail")
    )
    assert parsed_df.collect() == list(expected.values())
