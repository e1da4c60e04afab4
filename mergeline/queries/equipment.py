"""Equipment metrics that are not inflated by the join fan-out in the synced survey table."""

from pyspark.sql import DataFrame, SparkSession

from mergeline.plans import feeds, survey
from mergeline.queries import sql
from mergeline.sources.parquet import ParquetFolder


def survey_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links whose equipment the extract repeats per site, with true and extract quantities."""
    return survey.measure_fanout(
        *ParquetFolder(spark, data_dir).tables(*feeds.SURVEY.reads)
    )


SURVEY_FANOUT_SQL = sql.select_with_views("""
SELECT link_record_id, e.n AS equipment_rows, s.n // e.n AS site_rows, s.n AS survey_rows,
       coalesce(e.q, 0)::BIGINT AS true_quantity, coalesce(s.q, 0)::BIGINT AS extract_quantity
FROM (SELECT link_record_id, count(*) AS n, sum(quantity) AS q FROM erp_equipment GROUP BY 1) e
JOIN (SELECT link_record_id, count(*) AS n, sum(quantity) AS q FROM survey GROUP BY 1) s
USING (link_record_id) WHERE s.n > e.n""")


def survey_site_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each equipment row of a known link once, with the site address for its location type."""
    return survey.match_equipment_to_sites(
        *ParquetFolder(spark, data_dir).tables(*feeds.SURVEY.reads)
    )


SURVEY_SITE_MATCHED_SQL = """
SELECT link_name, item_code, link_record_id, link_id, otc, mrc, quantity, location_type, own.*
FROM erp_equipment e JOIN erp_link USING (link_record_id),
LATERAL (SELECT min(address) AS address, count(*) AS site_rows FROM erp_link_site s
         WHERE s.link_record_id = e.link_record_id AND s.location_type = e.location_type) own"""


def equipment_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required quantity of each stock item per sales zone."""
    return survey.aggregate_demand_by_zone(
        *ParquetFolder(spark, data_dir).tables("erp_equipment", "erp_link")
    )


EQUIPMENT_DEMAND_SQL = """
SELECT location_name, lower(rtrim(item_code, ' ')) AS item_key, count(*) AS equipment_rows,
       count(DISTINCT link_record_id) AS links, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM erp_equipment JOIN erp_link USING (link_record_id) GROUP BY ALL"""


def customer_link_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per customer: links, surveyed links, charges and equipment."""
    return survey.aggregate_customer_totals(
        *ParquetFolder(spark, data_dir).tables(
            "erp_customer", "erp_link", "erp_equipment"
        )
    )


CUSTOMER_LINK_TOTALS_SQL = """
SELECT c.cust_record_id, customer_id, count(l.link_record_id) AS links,
       count(e.link_record_id) AS surveyed_links,
       coalesce(sum(otc), 0)::DECIMAL(28, 2) AS total_otc,
       coalesce(sum(mrc), 0)::DECIMAL(28, 2) AS total_mrc,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM erp_customer c FULL JOIN erp_link l ON l.cust_record_id = c.cust_record_id
LEFT JOIN (SELECT link_record_id, sum(quantity) AS quantity FROM erp_equipment GROUP BY 1) e
       ON e.link_record_id = l.link_record_id
GROUP BY ALL"""
