"""Profile storage, normalised into three tables per profile type to bound row size for hot keys.

``<kind>`` has one row per key, ``<kind>_partners`` one per retailer and product, and
``<kind>_regions`` one per key and region. The last two hold additive counts, so a batch can update them
without reading existing rows. ``repeated_buyers`` records where a saved product lists duplicate buyers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.joins import semi_join
from ordertide.operators.ordering import top_n_rows
from ordertide.operators.profiles import (
    PRODUCT_PROFILE,
    RETAILER_PROFILE,
    TOP_RETAILERS,
    ProfileSpec,
    update_profiles,
    partner_counts,
    region_counts,
)
from ordertide.schemas import LONG, STRING, TIMESTAMP_NTZ, EVENT_TIME_ORDER, struct
from ordertide.sources.profile_json import DOCUMENT_SCHEMAS
from ordertide.sources.scratch import materialise
from ordertide.sources.store import Store, Table

# Sort key that orders a profile's partners by first occurrence.
FIRST_SEEN_SCHEMA = struct(version=LONG, time=TIMESTAMP_NTZ, position=LONG)
# Names of the (partners, regions) document fields for each profile type.
_COLLECTION_FIELDS = {
    RETAILER_PROFILE.name: ("favourite_products", "preferred_regions"),
    PRODUCT_PROFILE.name: ("unique_buyers", "buyer_regions"),
}


def define_profile_tables(kind: ProfileSpec) -> dict[str, Table]:
    partner_schema = struct(
        retailer_id=STRING,
        product_code=STRING,
        line_count=LONG,
        first_seen=FIRST_SEEN_SCHEMA,
    )
    region_schema = struct(**{kind.key: STRING}, region=STRING, line_count=LONG)
    return {
        kind.name: Table(kind.schema, [kind.key]),
        f"{kind.name}_partners": Table(
            partner_schema,
            [kind.key, kind.partner],
            {"line_count": F.sum, "first_seen": F.min},
        ),
        f"{kind.name}_regions": Table(
            region_schema, [kind.key, "region"], {"line_count": F.sum}
        ),
        **(
            {"repeated_buyers": Table(partner_schema)}
            if kind is PRODUCT_PROFILE
            else {}
        ),
    }


def profile_changes(
    store: Store,
    kind: ProfileSpec,
    sales: DataFrame,
    order: Sequence[str] = EVENT_TIME_ORDER,
) -> dict[str, DataFrame]:
    """Return the changes to commit to the store for region-enriched sales, applied in ``order``."""
    return built_profiles(
        kind, sales, order, store.read(kind.name, only=sales), store.version()
    )


def built_profiles(
    kind: ProfileSpec,
    sales: DataFrame,
    order: Sequence[str] = EVENT_TIME_ORDER,
    stored: DataFrame | None = None,
    version: int = 0,
) -> dict[str, DataFrame]:
    """Build the profile, partner and region table rows from region-enriched sales."""
    first_seen = F.struct(F.lit(version), "first_ts", "first_line_id").cast(
        FIRST_SEEN_SCHEMA
    )
    return {
        kind.name: update_profiles(kind, sales, order, stored),
        f"{kind.name}_partners": partner_counts(sales, order).withColumn(
            "first_seen", first_seen
        ),
        f"{kind.name}_regions": region_counts(sales, kind.key),
    }


def documents_to_tables(
    kind: ProfileSpec, documents_df: DataFrame
) -> dict[str, DataFrame]:
    """Normalise valid JSON documents into rows for the profile tables."""
    partners_col, regions_col = _COLLECTION_FIELDS[kind.name]
    first_seen = F.struct(F.lit(0), F.lit(None), "position").cast(FIRST_SEEN_SCHEMA)
    tables = {
        kind.name: documents_df,
        f"{kind.name}_regions": documents_df.select(
            kind.key, F.explode(regions_col).alias("region", "line_count")
        ),
    }
    if kind is RETAILER_PROFILE:
        exploded_partners = F.posexplode(partners_col).alias(
            "position", kind.partner, "line_count"
        )
        partners_df = documents_df.select(kind.key, exploded_partners)
        return tables | {
            f"{kind.name}_partners": partners_df.withColumn("first_seen", first_seen)
        }

    def explode_buyers(df: DataFrame) -> DataFrame:
        # Product documents list buyers without counts, so initialise the counts to 0.
        buyers_df = df.select(
            kind.key, F.posexplode(partners_col).alias("position", kind.partner)
        )
        return buyers_df.withColumns(
            {"line_count": F.lit(0).cast(LONG), "first_seen": first_seen}
        )

    has_duplicates = F.size(F.array_distinct(partners_col)) < F.size(partners_col)
    occurrence = F.row_number().over(
        Window.partitionBy(kind.key, kind.partner).orderBy("position")
    )
    ranked_df = explode_buyers(documents_df.filter(has_duplicates)).withColumn(
        "mention", occurrence
    )
    deduped_df = explode_buyers(documents_df.filter(~has_duplicates)).union(
        ranked_df.filter("mention = 1").drop("mention")
    )
    return tables | {
        f"{kind.name}_partners": deduped_df,
        "repeated_buyers": ranked_df.filter("mention > 1"),
    }


def read_documents(store: Store, kind: ProfileSpec) -> DataFrame:
    """Read all stored profiles as nested documents. Only this format has unbounded rows for hot keys."""
    partners_col, regions_col = _COLLECTION_FIELDS[kind.name]
    partners_df = store.read(f"{kind.name}_partners")
    sorted_partners = F.sort_array(
        F.collect_list(F.struct("first_seen", kind.partner, "line_count"))
    )
    if kind is RETAILER_PROFILE:
        partners_agg = F.map_from_arrays(
            sorted_partners[kind.partner], sorted_partners["line_count"]
        )
        default = F.create_map()
    else:
        partners_df = partners_df.union(store.read("repeated_buyers"))
        partners_agg = sorted_partners[kind.partner]
        default = F.array()
    regions_agg = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("region", "line_count")))
    )
    return (
        store.read(kind.name)
        .join(
            partners_df.groupBy(kind.key).agg(partners_agg.alias(partners_col)),
            kind.key,
            "left",
        )
        .join(
            store.read(f"{kind.name}_regions")
            .groupBy(kind.key)
            .agg(regions_agg.alias(regions_col)),
            kind.key,
            "left",
        )
        .withColumns(
            {
                partners_col: F.coalesce(partners_col, default),
                regions_col: F.coalesce(regions_col, F.create_map()),
            }
        )
        .select(kind.key, *DOCUMENT_SCHEMAS[kind.name].names)
    )


def read_profiles(store: Store, kind: ProfileSpec) -> DataFrame:
    """Return one row per key with its profile, partner count and line counts by region."""
    partners = store.read(f"{kind.name}_partners").groupBy(kind.key)
    partners = partners.agg(
        F.count("*").alias("partners"), F.max("line_count").alias("top_lines")
    )
    regions = store.read(f"{kind.name}_regions").groupBy(kind.key)
    regions = regions.agg(
        F.collect_list(F.struct("region", "line_count")).alias("regions")
    )
    profiles_df = (
        store.read(kind.name)
        .join(partners, kind.key, "left")
        .join(regions, kind.key, "left")
    )
    partner_count = F.zeroifnull("partners")
    sorted_regions = F.sort_array(F.coalesce("regions", F.array()))
    if kind is RETAILER_PROFILE:
        return profiles_df.select(
            *kind.schema.names,
            partner_count.alias("distinct_products"),
            F.col("top_lines").alias("top_product_lines"),
            sorted_regions.alias("preferred_regions"),
        )
    return profiles_df.select(
        "product_code",
        "total_orders",
        "total_quantity_sold",
        "total_revenue",
        "avg_order_quantity",
        partner_count.alias("buyer_count"),
        "demand_history",
        sorted_regions.alias("buyer_regions"),
        "last_sale_date",
        "days_since_last_sale",
        "is_slow_mover",
    )


def get_top_retailers(store: Store, n: int = TOP_RETAILERS) -> DataFrame:
    """Return the top ``n`` retailer profiles by order line count, breaking ties by first occurrence."""
    retailers_df = store.read(RETAILER_PROFILE.name)
    top_counts_df = (
        retailers_df.select("order_count").orderBy(F.desc("order_count")).limit(n)
    )
    candidates_df = materialise(semi_join(retailers_df, top_counts_df, ["order_count"]))
    partners_df = semi_join(
        store.read(f"{RETAILER_PROFILE.name}_partners"),
        candidates_df,
        [RETAILER_PROFILE.key],
    )
    first_seen_df = partners_df.groupBy(RETAILER_PROFILE.key).agg(
        F.min("first_seen").alias("first_seen")
    )
    retailers_df = candidates_df.join(first_seen_df, RETAILER_PROFILE.key, "left")
    order_by = [F.desc("order_count"), "first_seen", RETAILER_PROFILE.key]
    return top_n_rows(retailers_df, order_by, n, "rank_no").drop("first_seen")


def summarize_stores(retailer_store: Store, product_store: Store) -> DataFrame:
    """Count the retailers, products and slow-moving products in the given stores."""
    return product_store.read(PRODUCT_PROFILE.name).agg(
        F.lit(retailer_store.read(RETAILER_PROFILE.name).count())
        .cast(LONG)
        .alias("retailer_count"),
        F.count("*").alias("product_count"),
        F.count_if("is_slow_mover").alias("slow_mover_count"),
    )
