"""Test helpers: DataFrame builders, result comparisons and pure Python reference implementations."""

import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mergeline.schemas import SOURCES, TARGETS
from mergeline.session import create_small_df


def make_df(spark, rows, schema) -> DataFrame:
    return create_small_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset, ignoring order but keeping duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@contextmanager
def override_conf(spark, settings: dict):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(df: DataFrame, carrying: str = "") -> int:
    """Count shuffles in the query plan, optionally only those that include column ``carrying``."""
    return len(re.findall(rf"\) Exchange\nInput.*{carrying}", get_query_plan(df)))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in [*SOURCES, "sync_target"]:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert _normalize_table(actual) == _normalize_table(expected)


def _normalize_table(table: pa.Table) -> Counter:
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        values = column.to_pylist()
        if pa.types.is_floating(column.type):
            values = [value and f"{value:.8g}" for value in values]
        columns.append(values)
    return Counter(zip(*columns, strict=True))


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a source table, or a target table stored in ``sync_target``, as a list of tuples."""
    if name in TARGETS:
        table = pq.read_table(
            f"{data_dir}/sync_target.parquet",
            columns=TARGETS[name].names,
            filters=[("target_table", "=", name)],
        )
    else:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def normalize_key_text(text: str | None) -> str | None:
    return None if text is None else text.rstrip(" ").lower()


def reference_merge(
    target: list[tuple], source: list[tuple]
) -> tuple[list[tuple], int, int] | None:
    """Upsert on the first column using a nested loop. Target rows have a trailing remark column.

    Returns the merged target with the updated and inserted row counts, or ``None`` if the merge
    is rejected because a target row matches multiple source rows.
    """

    def keys_match(target_row, source_row):
        return target_row[0] is not None and normalize_key_text(
            target_row[0]
        ) == normalize_key_text(source_row[0])

    result, updated_count = [], 0
    for target_row in target:
        matches = [
            source_row for source_row in source if keys_match(target_row, source_row)
        ]
        if len(matches) > 1:
            return None
        result.append((*matches[0], target_row[-1]) if matches else target_row)
        updated_count += len(matches)
    inserted = [
        (*source_row, None)
        for source_row in source
        if not any(keys_match(target_row, source_row) for target_row in target)
    ]
    return result + inserted, updated_count, len(inserted)
