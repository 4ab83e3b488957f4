"""Jobs that build, update and query retailer and product profiles.

By default, jobs start from the saved JSON profiles in the input tables. To use an earlier job's
output directory instead, pass it as ``store_dir`` to read the stores it updated, or as ``export_dir``
to initialise a new store from its export.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.concurrency import run_concurrently
from ordertide.functions.orders import SLOW_MOVER_DAYS, order_value
from ordertide.operators.changes import with_change_type
from ordertide.operators.joins import lookup_join, anti_join
from ordertide.operators.ordering import top_n_rows
from ordertide.operators.preparation import fill_region, filter_valid_sales, with_region
from ordertide.operators.profiles import (
    PRODUCT_PROFILE,
    RETAILER_PROFILE,
    TOP_RETAILERS,
    ProfileSpec,
    mean_gap,
    partner_counts,
    sales_summary,
)
from ordertide.operators.running import line_count, with_running_measures
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import LONG, EVENT_TIME_ORDER, struct
from ordertide.sources import profile_json
from ordertide.sources.profile_store import (
    built_profiles,
    get_top_retailers,
    documents_to_tables,
    profile_changes,
    define_profile_tables,
    read_profiles,
    summarize_stores,
    read_documents,
)
from ordertide.sources.scratch import materialise
from ordertide.sources.store import Store, Table
from ordertide.sources.tables import JobOutputs

FIRST_PURCHASE_ORDER = ("first_ts", "first_line_id")
EXPORT_FOLDER = "profile_export"


def open_profile_store(outputs: JobOutputs, kind: ProfileSpec) -> Store:
    """Open the store for a profile type. ``applied_lines`` tracks the feed lines already merged."""
    tables = {
        **define_profile_tables(kind),
        "applied_lines": Table.of_keys(struct(line_id=LONG)),
    }
    return Store(outputs.spark, outputs.path(f"{kind.name}_store"), tables)


def merge_sales(store: Store, kind: ProfileSpec, sales_df: DataFrame) -> DataFrame:
    """Upsert profiles from the sales not yet applied, and return all profiles with ``change_type``."""
    sales_df = materialise(
        anti_join(sales_df, store.read("applied_lines", only=sales_df), ["line_id"])
    )
    existing_df = store.read(kind.name, only=sales_df).select(
        kind.key, F.lit("updated").alias("change_type")
    )
    changes_df = (
        sales_df.select(kind.key).distinct().join(existing_df, kind.key, "left")
    )
    changes_df = changes_df.fillna({"change_type": "inserted"})
    if not sales_df.isEmpty():
        store.commit(
            "feed",
            {**profile_changes(store, kind, sales_df), "applied_lines": sales_df},
        )
    return with_change_type(read_profiles(store, kind), changes_df, [kind.key])


def load_saved(
    kind: ProfileSpec,
    inputs: JobInputs,
    outputs: JobOutputs,
    export_dir: str | None = None,
) -> DataFrame:
    """Return the valid saved or exported profiles, and quarantine invalid ones with a rejection reason."""
    if export_dir:
        raw_df = profile_json.read_export(
            inputs.spark, kind, f"{export_dir}/{EXPORT_FOLDER}"
        )
    else:
        raw_df = inputs.table(f"saved_{kind.name}", optional=True)
    parsed_df = materialise(profile_json.parse_profiles(kind, raw_df))
    outputs.write(
        f"quarantined_{kind.name}", profile_json.get_invalid_profiles(kind, parsed_df)
    )
    return profile_json.get_valid_profiles(parsed_df)


def retailer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the retailer store from sales history: volume, recent demand, reorder intervals and preferences."""
    profiles_df = _rebuild_profile_store(
        RETAILER_PROFILE, JobInputs(spark, data_dir), JobOutputs(spark, output_dir)
    )
    return profiles_df.withColumn("avg_reorder_gap", mean_gap("reorder_pattern"))


def product_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product store from sales history: volume, revenue, buyers, regions and recency."""
    return _rebuild_profile_store(
        PRODUCT_PROFILE, JobInputs(spark, data_dir), JobOutputs(spark, output_dir)
    )


def update_retailer_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Merge the feed's sales into the retailer store, initialising it from the saved JSON profiles if needed."""
    return _update_profile_store(
        RETAILER_PROFILE,
        JobInputs(spark, data_dir),
        JobOutputs(spark, output_dir),
        export_dir,
    )


def update_product_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Merge the feed's sales into the product store, initialising it from the saved JSON profiles if needed."""
    return _update_profile_store(
        PRODUCT_PROFILE,
        JobInputs(spark, data_dir),
        JobOutputs(spark, output_dir),
        export_dir,
    )


def retailer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each retailer's sales by product and by region."""
    sales_df = fill_region(JobInputs(spark, data_dir).regional_sales())
    dimensions = [
        F.col("product_code").alias("product"),
        F.col("buyer_region").alias("region"),
    ]
    return (
        sales_df.unpivot("retailer_id", dimensions, "kind", "choice")
        .groupBy("retailer_id", "kind", "choice")
        .agg(F.count("*").alias("line_count"))
    )


def favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's most frequently ordered product, breaking ties by earliest purchase."""
    sort_key = F.struct(-F.col("line_count"), *FIRST_PURCHASE_ORDER)
    return (
        partner_counts(JobInputs(spark, data_dir).sales())
        .groupBy("retailer_id")
        .agg(
            F.min_by("product_code", sort_key).alias("product_code"),
            F.max("line_count").alias("line_count"),
            F.sum("line_count").alias("order_count"),
        )
    )


def product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's distinct buyers, numbered in order of first purchase."""
    buyers_df = with_running_measures(
        materialise(partner_counts(JobInputs(spark, data_dir).sales())),
        ["product_code"],
        FIRST_PURCHASE_ORDER,
        prior={"earlier_buyers": line_count()},
        overall={"buyer_count": line_count()},
    )
    return buyers_df.select(
        "product_code",
        "retailer_id",
        (F.col("earlier_buyers") + 1).alias("buyer_no"),
        F.col("first_ts").alias("first_order_ts"),
        "buyer_count",
    )


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products whose last two sales are at least 60 days apart."""
    products_df = sales_summary(JobInputs(spark, data_dir).sales(), "product_code")
    return products_df.filter(F.col("last_gap") >= SLOW_MOVER_DAYS).selectExpr(
        "product_code",
        "previous_ts AS previous_sale_date",
        "last_ts AS last_sale_date",
        "last_gap AS days_since_last_sale",
        "lines AS total_orders",
        "quantity AS total_quantity_sold",
    )


def top_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five retailers by order count, breaking ties by earliest purchase."""
    retailers_df = (
        JobInputs(spark, data_dir)
        .sales()
        .groupBy("retailer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("order_quantity").alias("avg_quantity"),
            F.avg(order_value()).alias("avg_order_value"),
            F.min(F.struct(*EVENT_TIME_ORDER)).alias("first_sale"),
        )
    )
    sort_order = [F.desc("order_count"), "first_sale"]
    return top_n_rows(retailers_df, sort_order, TOP_RETAILERS, "rank_no").drop(
        "first_sale"
    )


def profile_store_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the retailers, products, slow movers and invalid records in the saved JSON profiles."""
    inputs = JobInputs(spark, data_dir)
    retailers_df, products_df = (
        _parse_saved_profiles(kind, inputs, store_dir).withColumn(
            "is_retailer", F.lit(kind is RETAILER_PROFILE)
        )
        for kind in (RETAILER_PROFILE, PRODUCT_PROFILE)
    )
    is_retailer = F.col("is_retailer")
    is_valid = F.isnull("reason")
    return retailers_df.unionByName(products_df, allowMissingColumns=True).agg(
        F.count_if(is_retailer & is_valid).alias("retailer_count"),
        F.count_if(~is_retailer & is_valid).alias("product_count"),
        F.count_if(is_valid & F.col("is_slow_mover")).alias("slow_mover_count"),
        F.count_if(is_retailer & ~is_valid).alias("unusable_retailers"),
        F.count_if(~is_retailer & ~is_valid).alias("unusable_products"),
    )


def lookup_saved_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Enrich each feed line with its saved retailer and product profiles, where they exist."""
    inputs = JobInputs(spark, data_dir)

    def build_profile_lookup(kind: ProfileSpec, **columns: Column) -> DataFrame:
        # Null out invalid profiles: a filter would be pushed below the parser and re-parse for every field it checks.
        masked_columns = [
            F.when(F.isnull("reason"), column).alias(name)
            for name, column in columns.items()
        ]
        return materialise(
            _parse_saved_profiles(kind, inputs, store_dir).select(
                kind.key, *masked_columns
            )
        )

    retailers_df, products_df = run_concurrently(
        spark,
        lambda: build_profile_lookup(
            RETAILER_PROFILE,
            retailer_found=F.lit(True),
            order_count=F.col("order_count"),
            avg_quantity=F.col("avg_quantity"),
            avg_reorder_gap=mean_gap("reorder_pattern"),
        ),
        lambda: build_profile_lookup(
            PRODUCT_PROFILE,
            product_found=F.lit(True),
            total_orders=F.col("total_orders"),
            buyer_count=F.size("unique_buyers").cast("bigint"),
            is_slow_mover=F.col("is_slow_mover"),
        ),
    )
    feed_df = inputs.table("order_feed").select(
        "line_id", "retailer_id", "product_code"
    )
    enriched_df = lookup_join(
        feed_df.distinct(), retailers_df, ["retailer_id"], key_source=feed_df
    )
    enriched_df = lookup_join(
        enriched_df, products_df, ["product_code"], key_source=feed_df
    )
    return enriched_df.drop("retailer_id", "product_code").fillna(
        False, ["retailer_found", "product_found"]
    )


def profile_snapshot_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the valid profiles to a JSON snapshot, read it back, and return the flattened values."""
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)

    def round_trip_snapshot(kind: ProfileSpec) -> DataFrame:
        snapshot_path = outputs.path(f"profile_snapshot/{kind.name}")
        parsed_df = materialise(_parse_saved_profiles(kind, inputs, store_dir))
        outputs.write(
            f"quarantined_{kind.name}",
            profile_json.get_invalid_profiles(kind, parsed_df),
        )
        profile_json.write_snapshot(
            profile_json.get_valid_profiles(parsed_df), snapshot_path
        )
        return profile_json.flatten_documents(
            kind, profile_json.read_snapshot(spark, kind, snapshot_path)
        )

    retailers_df, products_df = run_concurrently(
        spark,
        partial(round_trip_snapshot, RETAILER_PROFILE),
        partial(round_trip_snapshot, PRODUCT_PROFILE),
    )
    return retailers_df.union(products_df)


def export_updated_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Merge the feed into both stores, export them as nested JSON, and return the flattened values read back."""
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    kinds = (RETAILER_PROFILE, PRODUCT_PROFILE)
    run_concurrently(
        spark,
        *(
            partial(_update_profile_store, kind, inputs, outputs, export_dir)
            for kind in kinds
        ),
    )
    retailer_store, product_store = stores = [
        open_profile_store(outputs, kind) for kind in kinds
    ]
    export_path = outputs.path(EXPORT_FOLDER)
    sections = {
        kind.name: read_documents(store, kind) for kind, store in zip(kinds, stores)
    }
    profile_json.write_export(spark, sections, export_path)
    outputs.write_all(
        profile_summary=summarize_stores(retailer_store, product_store),
        slow_movers=product_store.read(PRODUCT_PROFILE.name).filter("is_slow_mover"),
        top_retailers=get_top_retailers(retailer_store),
    )

    def read_exported_values(kind: ProfileSpec) -> DataFrame:
        parsed_df = materialise(
            profile_json.parse_profiles(
                kind, profile_json.read_export(spark, kind, export_path)
            )
        )
        return profile_json.flatten_documents(
            kind, profile_json.get_valid_profiles(parsed_df)
        )

    return read_exported_values(RETAILER_PROFILE).union(
        read_exported_values(PRODUCT_PROFILE)
    )


def _parse_saved_profiles(
    kind: ProfileSpec, inputs: JobInputs, store_dir: str | None
) -> DataFrame:
    """Load profiles with a ``reason`` column from the store if it exists, otherwise from the saved JSON."""
    if (
        store_dir
        and (
            store := open_profile_store(JobOutputs(inputs.spark, store_dir), kind)
        ).version()
    ):
        documents_df = read_documents(store, kind)
        return documents_df.selectExpr(
            "*", "string(NULL) profile_json", "string(NULL) reason"
        )
    return profile_json.parse_profiles(
        kind, inputs.table(f"saved_{kind.name}", optional=True)
    )


def _rebuild_profile_store(
    kind: ProfileSpec, inputs: JobInputs, outputs: JobOutputs
) -> DataFrame:
    store = open_profile_store(outputs, kind)
    store.replace(built_profiles(kind, inputs.regional_sales()))
    return read_profiles(store, kind)


def _update_profile_store(
    kind: ProfileSpec, inputs: JobInputs, outputs: JobOutputs, export_dir: str | None
) -> DataFrame:
    store = open_profile_store(outputs, kind)
    if not store.version():
        store.replace(
            documents_to_tables(kind, load_saved(kind, inputs, outputs, export_dir))
        )
    return merge_sales(
        store, kind, with_region(filter_valid_sales(inputs.feed()), inputs.region_map)
    )
