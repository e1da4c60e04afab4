"""Shared DuckDB SQL builders for the reference queries that compute expected results."""

from collections.abc import Iterable, Mapping, Sequence

from mergeline.schemas import TARGETS

TARGET_COLUMNS = {
    target: [name for name in schema.names if name != "remark"]
    for target, schema in TARGETS.items()
}
TARGET_KEYS = {
    "tgt_customer_link": ["customer_id", "link_id"],
    "tgt_employee": ["employee_id"],
    "tgt_billing_customer": ["customer_id"],
    "tgt_survey": ["link_record_id"],
    "tgt_company": ["company_id"],
    "tgt_circuit": ["circuit_id"],
    "tgt_user": ["employee_id"],
}
TARGET_EXTRACTS = {
    "tgt_customer_link": "customer_links",
    "tgt_employee": "employees",
    "tgt_billing_customer": "billing_customers",
    "tgt_survey": "survey",
    "tgt_company": "companies",
    "tgt_circuit": "circuits",
}
STORED_EXTRACTS = {
    **TARGET_EXTRACTS,
    "tgt_company": "clean_companies",
    "tgt_circuit": "clean_circuits",
}
_INTEGER_KEYS = ("employee_id", "link_record_id")

_EXTRACT_VIEWS = """
customer_links AS (
    SELECT l.location_name, l.link_id, c.customer_id, c.customer_name,
           l.link_name || ' (' || l.link_id || ')' AS link_name,
           if(l.service_id IN (3, 16), c.customer_address, s.address) AS customer_address,
           s.contact_name || ' ' || s.contact_no AS contact
    FROM erp_link l
    LEFT JOIN erp_customer c USING (cust_record_id)
    LEFT JOIN erp_link_site s
           ON s.link_record_id = l.link_record_id AND s.location_type = if(l.service_id = 2, 2, 1)
), employees AS (
    SELECT employee_id, full_name, mobile_no, official_email,
           (SELECT location_name FROM erp_location WHERE location_id = e.location_id)
               AS location_name,
           (SELECT designation_name FROM erp_designation
            WHERE designation_id = e.func_designation_id) AS designation_name
    FROM erp_employee e WHERE employee_id <> 111
), billing_customers AS (
    SELECT * EXCLUDE (snapshot_no, landed_at) FROM billing_customer
    QUALIFY snapshot_no = max(snapshot_no) OVER ()
), survey AS (
    SELECT link_name, item_code, link_record_id, link_id, otc, mrc, quantity, e.location_type,
           address
    FROM erp_equipment e JOIN erp_link USING (link_record_id)
    LEFT JOIN erp_link_site USING (link_record_id)
), first_survey_rows AS (
    SELECT *, count(*) OVER (PARTITION BY link_record_id) AS source_rows FROM survey
    QUALIFY row_number() OVER (
        PARTITION BY link_record_id ORDER BY item_code, location_type, address, quantity) = 1
), companies AS (
    SELECT * RENAME (customer_id AS company_id, mobile AS contact_phone, email AS contact_email)
    FROM erp_client WHERE status = 1
), circuits AS (
    SELECT company_id, circuit_id, company_branch AS location_name, setup_address AS address
    FROM erp_client_service JOIN companies ON company_id = customer_id
), clean_companies AS (
    SELECT trim(company_id, ' ') AS company_id, left(trim(company_name, ' '), 500) AS company_name,
           trim(contact_person, ' ') AS contact_person, trim(contact_phone, ' ') AS contact_phone,
           trim(contact_email, ' ') AS contact_email, status, company_id AS raw_key
    FROM companies
), clean_circuits AS (
    SELECT trim(company_id, ' ') AS company_id, trim(circuit_id, ' ') AS circuit_id,
           trim(location_name, ' ') AS location_name, left(address, 500) AS address,
           circuit_id AS raw_key
    FROM circuits
)"""
_TARGET_VIEWS = ", ".join(
    f"{name} AS (SELECT {', '.join(schema.names)} FROM sync_target WHERE target_table = '{name}')"
    for name, schema in TARGETS.items()
)


def select_with_views(query: str, columns: str = "*") -> str:
    """Build SQL that selects ``columns`` from ``query``, with extracts and targets as CTEs."""
    return f"WITH {_EXTRACT_VIEWS}, {_TARGET_VIEWS} SELECT {columns} FROM ({query})"


def union_all(queries: Iterable[str]) -> str:
    """Build SQL that unions ``queries`` by column name."""
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


def normalize_key_sql(column: str) -> str:
    """Build an expression that lowercases and right-trims a key column, unless it is an integer."""
    return column if column.endswith(_INTEGER_KEYS) else f"lower(rtrim({column}, ' '))"


def composite_key_sql(
    target: str, alias: str, columns: Sequence[str] | None = None
) -> str:
    """Build a list expression of the normalized key columns, null if any of them is null."""
    key_columns = [f"{alias}.{column}" for column in columns or TARGET_KEYS[target]]
    all_not_null = " AND ".join(
        f"{key_column} IS NOT NULL" for key_column in key_columns
    )
    return f"CASE WHEN {all_not_null} THEN [{', '.join(map(normalize_key_sql, key_columns))}] END"


def source_key_sql(target: str, source: str) -> str:
    """Build the join key for ``source``, aliased as ``s``. Cleaned sources use their raw key."""
    return composite_key_sql(
        target, "s", ["raw_key"] if source.startswith("clean_") else None
    )


def has_merge_conflict_sql(
    target: str, source: str | None = None, on: str | None = None
) -> str:
    """Build a predicate that is true if any ``target`` row matches multiple source rows."""
    source = source or STORED_EXTRACTS[target]
    on = on or f"{composite_key_sql(target, 't')} = {source_key_sql(target, source)}"
    return f"""EXISTS (
        SELECT 1 FROM (SELECT *, row_number() OVER () AS row_no FROM {target}) t
        JOIN {source} s ON {on} GROUP BY row_no HAVING count(*) > 1)"""


def upsert_sql(
    target: str,
    source: str | None = None,
    *,
    on: str | None = None,
    update: Sequence[str] | None = None,
    insert: Mapping[str, str] | None = None,
    skipped: str = "false",
) -> str:
    """Build SQL for ``target`` after an upsert, with rows labeled updated, inserted or kept."""
    columns = TARGET_COLUMNS[target]
    source = source or STORED_EXTRACTS[target]
    on = on or f"{composite_key_sql(target, 't')} = {source_key_sql(target, source)}"
    insert = insert or {name: f"s.{name}" for name in columns}
    update_exprs = [
        f"{'s' if name in (update or columns) else 't'}.{name}" for name in columns
    ]
    insert_exprs = [insert.get(name, "NULL") for name in [*columns, "remark"]]
    return f"""
    WITH verdict AS (SELECT NOT ({skipped} OR {has_merge_conflict_sql(target, source, on)}) AS applies)
    SELECT {", ".join(update_exprs)}, t.remark, 'updated' AS action
    FROM {target} t JOIN {source} s ON {on} WHERE (FROM verdict)
    UNION ALL
    SELECT {", ".join(insert_exprs)}, 'inserted'
    FROM {source} s ANTI JOIN {target} t ON {on} WHERE (FROM verdict)
    UNION ALL
    SELECT t.*, 'kept' FROM {target} t ANTI JOIN {source} s ON {on} WHERE (FROM verdict)
    UNION ALL
    SELECT t.*, 'kept' FROM {target} t WHERE NOT (FROM verdict)"""


def upsert_circuits_sql(skipped: str = "false") -> str:
    """Build SQL for the circuit upsert, which never updates an existing ``circuit_id``."""
    return upsert_sql(
        "tgt_circuit",
        update=["company_id", "location_name", "address"],
        skipped=skipped,
    )


def insert_missing_users_sql(employees_query: str, skipped: str = "false") -> str:
    """Build SQL for the user target after inserting a user for each employee without one."""
    return f"""
    SELECT *, 'kept' AS action FROM tgt_user
    UNION ALL
    SELECT employee_id, full_name, official_email, NULL, 'inserted'
    FROM ({employees_query}) ANTI JOIN tgt_user USING (employee_id)
    WHERE employee_id IS NOT NULL AND NOT ({skipped})
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY full_name, official_email) = 1"""


def union_targets_sql(target_queries: Mapping[str, str]) -> str:
    """Build SQL that unions merged targets, labeled by ``target_table``, with ``remark`` last."""
    union_query = union_all(
        f"SELECT '{name}' AS target_table, * FROM ({query})"
        for name, query in target_queries.items()
    )
    return f"SELECT * EXCLUDE (remark, action), remark FROM ({union_query})"


def extract_row_count_sql(target: str) -> str:
    """Build an expression for the row count of the extract for ``target``, null if it has none."""
    if target not in TARGET_EXTRACTS:
        return "NULL::BIGINT"
    return f"(SELECT count(*) FROM {TARGET_EXTRACTS[target]})"
