"""Entity resolution between the ERP and billing systems, which use unrelated customer IDs."""

from pyspark.sql import DataFrame, SparkSession

from mergeline.plans import extracts, identity
from mergeline.queries import sql
from mergeline.sources.parquet import ParquetFolder


def _load_clients_and_current_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    clients, snapshots = ParquetFolder(spark, data_dir).tables(
        "erp_client", "billing_customer"
    )
    return clients, extracts.extract_billing_customers(snapshots)


def client_billing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current billing accounts sharing each client's email or phone, and pick the best match."""
    return identity.count_shared_contacts(
        *_load_clients_and_current_accounts(spark, data_dir)
    )


def _contacts_sql(table: str, owner_expr: str) -> str:
    return f"""(
        SELECT {owner_expr} AS owner, 'email' AS way, lower(trim(email, ' ')) AS contact
        FROM {table} WHERE customer_id IS NOT NULL AND email LIKE '%@%'
        UNION
        SELECT {owner_expr}, 'phone', regexp_replace(mobile, '[^0-9]', '', 'g') AS digits
        FROM {table} WHERE customer_id IS NOT NULL AND length(digits) >= 7)"""


_CODE = sql.normalize_key_sql("customer_id")
CLIENT_BILLING_MATCH_SQL = sql.select_with_views(f"""
WITH pairs AS (
    SELECT c.owner AS client_id, a.owner AS account,
           bool_or(way = 'email') AS by_email, bool_or(way = 'phone') AS by_phone
    FROM {_contacts_sql("erp_client", "customer_id")} c
    JOIN {_contacts_sql("billing_customers", _CODE)} a USING (way, contact) GROUP BY ALL)
SELECT client_id, count(*) FILTER (by_email) AS email_matches,
       count(*) FILTER (by_phone) AS phone_matches, count(account) AS any_matches,
       coalesce(min(account) FILTER (by_email AND by_phone), min(account)) AS best_account
FROM (SELECT DISTINCT customer_id AS client_id FROM erp_client WHERE customer_id IS NOT NULL)
LEFT JOIN pairs USING (client_id) GROUP BY client_id""")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients and accounts into parties connected transitively by shared emails and phones."""
    return identity.resolve_parties(
        *ParquetFolder(spark, data_dir).tables("erp_client", "billing_customer")
    )


def customer_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current billing account to its most likely client, using a model fitted to the data.

    Name matching tolerates a typo. Each row has the agreement on name, email and phone, the
    resulting ``probability``, and ``is_match``, which is true when that exceeds 0.5.
    """
    return identity.match_accounts_to_clients(
        *_load_clients_and_current_accounts(spark, data_dir)
    )
