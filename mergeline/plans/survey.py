"""Equipment survey transformations that avoid the fan-out of joining equipment to sites.

Equipment is by far the largest table and can be heavily skewed toward one link, so it is
aggregated per link before joining wherever possible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline import schemas
from mergeline.functions.keys import composite_key, case_insensitive_key
from mergeline.functions.values import total
from mergeline.operators.grouping import first_per_key, union_all
from mergeline.operators.joins import lookup_join, with_match_flag, anti_join
from mergeline.operators.skew import IS_CUT, NO_HOT_KEYS, PIECE, fits_broadcast
from mergeline.operators.upsert import ACTION_COLUMN, INSERTED, KEPT, merge_unchecked
from mergeline.plans import feeds
from mergeline.plans.extracts import (
    LINK_KEY,
    LINK_END_KEY,
    select_link_details,
    with_links_and_sites,
)
from mergeline.sources.scratch import materialize

REPLACED = "replaced"

# Each pivoted location type adds two columns to every link row, which must stay narrow.
MAX_PIVOTED_TYPES = 8


def _summarize_sites(
    sites: DataFrame, keys: list[str], pivot_types: Sequence[int] = ()
) -> DataFrame:
    """Return the minimum ``address`` and ``site_rows`` per key, pivoted on ``pivot_types`` if given."""
    grouped = sites.groupBy(*keys)
    if pivot_types:
        grouped = grouped.pivot("location_type", list(pivot_types))
    return grouped.agg(
        F.min("address").alias("address"), F.count(F.lit(1)).alias("site_rows")
    )


def get_first_row_per_link(
    equipment: DataFrame, links: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each link's first survey row, with its total survey row count in ``source_rows``.

    A link's survey rows are the cross product of its equipment and sites, so the first row
    combines the first equipment row with the first address, and each can be computed separately.
    """
    first_equipment = first_per_key(
        equipment,
        LINK_KEY,
        ["item_code", "location_type", "quantity"],
        pieces=F.count("*"),
    )
    source_rows = F.col("pieces") * F.coalesce("site_rows", F.lit(1))
    return (
        first_equipment.join(select_link_details(links), LINK_KEY)
        .join(_summarize_sites(sites, LINK_KEY), LINK_KEY, "left")
        .select(*schemas.SURVEY.names, source_rows.alias("source_rows"))
    )


def upsert_first_rows(
    target: DataFrame, equipment: DataFrame, links: DataFrame, sites: DataFrame
) -> DataFrame:
    """Upsert each link's first survey row into ``target``, adding ``action`` and ``source_rows``."""
    source = get_first_row_per_link(equipment, links, sites)
    merged = merge_unchecked(
        target, source, feeds.SURVEY.rule, carry=["source_rows"], source_hot=NO_HOT_KEYS
    )
    return merged.fillna({"source_rows": 0})


def replace_link_rows(
    target: DataFrame, equipment: DataFrame, links: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return ``target`` with all rows of each surveyed link replaced by that link's survey rows.

    ``action`` is determined per link before the join, so the survey rows need no extra shuffle.
    """
    flagged_links = with_match_flag(
        select_link_details(links), target, LINK_KEY, "loaded"
    )
    # Materialize the links so Spark knows their size and does not treat them as the larger side.
    materialized_links, _ = materialize(flagged_links, "links")
    survey_rows = with_links_and_sites(equipment, materialized_links, sites).select(
        *schemas.SURVEY.names,
        F.when(F.col("loaded"), REPLACED).otherwise(INSERTED).alias(ACTION_COLUMN),
    )
    surveyed_keys = (
        equipment.select(*LINK_KEY).distinct().join(links.select(*LINK_KEY), LINK_KEY)
    )
    unchanged_rows = anti_join(target, surveyed_keys, LINK_KEY).withColumn(
        ACTION_COLUMN, F.lit(KEPT)
    )
    return union_all([unchanged_rows, survey_rows])


def _get_pivot_location_types(sites: DataFrame) -> list[int]:
    """Return the distinct location types in ``sites``, or an empty list if too many to pivot."""
    type_rows = (
        sites.select("location_type").dropna().distinct().take(MAX_PIVOTED_TYPES + 1)
    )
    return (
        sorted(loc_type for (loc_type,) in type_rows)
        if len(type_rows) <= MAX_PIVOTED_TYPES
        else []
    )


def _join_sites_by_link(
    equipment: DataFrame, links: DataFrame, sites: DataFrame, pivot_types: Sequence[int]
) -> DataFrame:
    """Join equipment to sites pivoted per link, then select the values for each row's location type."""

    def select_pivoted_value(name: str) -> Column:
        cases = (
            F.when(F.col("location_type") == loc_type, F.col(f"{loc_type}_{name}"))
            for loc_type in pivot_types
        )
        return F.coalesce(*cases).alias(name)

    per_link = select_link_details(links).join(
        _summarize_sites(sites, LINK_KEY, pivot_types), LINK_KEY, "left"
    )
    joined = lookup_join(equipment, per_link, LINK_KEY, "inner")
    return joined.select(
        "*", select_pivoted_value("address"), select_pivoted_value("site_rows")
    )


def match_equipment_to_sites(
    equipment: DataFrame, links: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join each equipment row to the first site address for its link and location type."""
    site_summary = _summarize_sites(sites, LINK_END_KEY)

    def join_link_and_site_details(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, select_link_details(links), LINK_KEY, "inner", skewed_like=equipment
        )
        return joined.join(site_summary, LINK_END_KEY, "left")

    if fits_broadcast(site_summary):
        enriched = join_link_and_site_details(equipment)
    elif pivot_types := _get_pivot_location_types(sites):
        enriched = _join_sites_by_link(equipment, links, sites, pivot_types)
    else:
        # Enrich the distinct link ends first, so the equipment rows are shuffled only once.
        end_key = composite_key([F.col(name) for name in LINK_END_KEY], null_safe=True)
        link_ends = join_link_and_site_details(
            equipment.select(*LINK_END_KEY).distinct()
        ).withColumn("_end", end_key)
        enriched = lookup_join(
            equipment.withColumn("_end", end_key).drop(*LINK_END_KEY),
            link_ends,
            ["_end"],
            "inner",
        )
    return enriched.select(*schemas.SURVEY.names, "site_rows").fillna({"site_rows": 0})


def measure_fanout(
    equipment: DataFrame, links: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return surveyed links with multiple sites, with their true and inflated extract quantities."""
    per_link = equipment.groupBy(*LINK_KEY).agg(
        F.count("*").alias("equipment_rows"), total("quantity").alias("true_quantity")
    )
    site_rows = F.col("site_rows")
    return (
        per_link.join(_summarize_sites(sites, LINK_KEY).filter(site_rows > 1), LINK_KEY)
        .join(links.select(*LINK_KEY), LINK_KEY)
        .select(
            "link_record_id",
            "equipment_rows",
            "site_rows",
            (F.col("equipment_rows") * site_rows).alias("survey_rows"),
            "true_quantity",
            (F.col("true_quantity") * site_rows).alias("extract_quantity"),
        )
    )


def aggregate_demand_by_zone(equipment: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate row count, link count and total quantity per sales zone and stock item.

    There can be as many (link, item) pairs as rows, so they are pre-aggregated in the join's
    size-bounded tasks. Only links split across several tasks then need a distinct count.
    """
    items = equipment.select(*LINK_KEY, "item_code", "quantity")
    zones = links.select(*LINK_KEY, "location_name")
    partial_totals = (
        lookup_join(items, zones, LINK_KEY, "inner", in_pieces=True)
        .groupBy(
            *LINK_KEY,
            PIECE,
            IS_CUT,
            "location_name",
            case_insensitive_key("item_code").alias("item_key"),
        )
        .agg(F.count("*").alias("rows"), F.sum("quantity").alias("quantity"))
    )
    unsplit_link_count = F.count_if(~F.col(IS_CUT))
    split_link_count = F.count_distinct(F.when(F.col(IS_CUT), F.col("link_record_id")))
    return partial_totals.groupBy("location_name", "item_key").agg(
        total("rows").alias("equipment_rows"),
        (unsplit_link_count + split_link_count).alias("links"),
        total("quantity").alias("total_quantity"),
    )


def aggregate_customer_totals(
    customers: DataFrame, links: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Aggregate links, charges and equipment per customer.

    Links with no matching customer are grouped into one row with null customer keys.
    """
    per_link = equipment.groupBy(*LINK_KEY).agg(total("quantity").alias("quantity"))
    per_customer = (
        links.join(per_link, LINK_KEY, "left")
        .groupBy(F.col("cust_record_id").alias("owner"))
        .agg(
            F.count("*").alias("links"),
            F.count("quantity").alias("surveyed_links"),
            *(F.sum(name).alias(name) for name in ("otc", "mrc", "quantity")),
        )
    )
    return (
        customers.join(per_customer, F.col("cust_record_id") == F.col("owner"), "full")
        .groupBy("cust_record_id", "customer_id")
        .agg(
            total("links").alias("links"),
            total("surveyed_links").alias("surveyed_links"),
            total("otc").cast("decimal(28,2)").alias("total_otc"),
            total("mrc").cast("decimal(28,2)").alias("total_mrc"),
            total("quantity").alias("total_quantity"),
        )
    )
