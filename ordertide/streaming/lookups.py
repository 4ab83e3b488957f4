"""Look up each incoming line's retailer and product profiles as of immediately after that line.

The store holds the profiles as of the previous micro-batch. Within a batch, running totals in arrival
order update them line by line, so a hot key is split across tasks, as for other history features.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.concurrency import run_concurrently
from ordertide.functions.dates import elapsed_days
from ordertide.functions.orders import SLOW_MOVER_DAYS, first_violation, sale_rules
from ordertide.operators.joins import lookup_join, anti_join
from ordertide.operators.preparation import filter_valid_sales, with_region
from ordertide.operators.profiles import (
    GAP_COUNT,
    PRODUCT_PROFILE,
    RETAILER_PROFILE,
    ProfileSpec,
    mean_gap,
    partner_counts,
)
from ordertide.operators.running import max_measure, sum_measure, with_running_measures
from ordertide.plans.inputs import JobInputs
from ordertide.plans.profiles import load_saved
from ordertide.schemas import ARRIVAL_ORDER, BOOLEAN, DOUBLE, LONG, STRING, struct
from ordertide.sources.profile_store import (
    documents_to_tables,
    profile_changes,
    define_profile_tables,
)
from ordertide.sources.scratch import materialise
from ordertide.sources.store import Store, Table
from ordertide.sources.tables import JobOutputs
from ordertide.streaming.runner import TableChanges, replay_table, start_query

LOOKUP_TABLES = {
    **define_profile_tables(RETAILER_PROFILE),
    **define_profile_tables(PRODUCT_PROFILE),
    "buyer_counts": Table.of_totals(
        keys=struct(product_code=STRING), sums=struct(buyer_count=LONG)
    ),
    "answers": Table(
        struct(
            line_id=LONG,
            retailer_found=BOOLEAN,
            order_count=LONG,
            avg_quantity=DOUBLE,
            avg_reorder_gap=DOUBLE,
            product_found=BOOLEAN,
            total_orders=LONG,
            buyer_count=LONG,
            is_slow_mover=BOOLEAN,
        )
    ),
}


def bootstrap_lookups(
    retailers_df: DataFrame, products_df: DataFrame, store: Store
) -> None:
    """Initialise a ``LOOKUP_TABLES`` store from valid profile documents."""
    buyer_counts_df = products_df.select(
        PRODUCT_PROFILE.key, F.size("unique_buyers").cast(LONG).alias("buyer_count")
    )
    profiles = documents_to_tables(
        RETAILER_PROFILE, retailers_df
    ) | documents_to_tables(PRODUCT_PROFILE, products_df)
    store.replace({**profiles, "buyer_counts": buyer_counts_df})


def start_profile_lookups(
    feed: DataFrame, region_map: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Update both profiles with each sale and append a lookup result for every distinct line, including non-sales."""

    def compute_changes(batch: DataFrame) -> TableChanges:
        sales_df = with_region(filter_valid_sales(batch), region_map)
        join_keys = [PRODUCT_PROFILE.key, RETAILER_PROFILE.key]
        existing_buyers_df = store.read(
            f"{PRODUCT_PROFILE.name}_partners", only=sales_df
        )
        new_buyers = materialise(
            anti_join(
                partner_counts(sales_df, ARRIVAL_ORDER), existing_buyers_df, join_keys
            )
        )
        retailer_lookup_df, product_lookup_df, retailer_changes, product_changes = (
            run_concurrently(
                store.spark,
                partial(_lookup_retailer_profiles, store, batch),
                partial(_lookup_product_profiles, store, batch, new_buyers),
                partial(
                    profile_changes, store, RETAILER_PROFILE, sales_df, ARRIVAL_ORDER
                ),
                partial(
                    profile_changes, store, PRODUCT_PROFILE, sales_df, ARRIVAL_ORDER
                ),
            )
        )
        buyer_counts_df = new_buyers.groupBy(PRODUCT_PROFILE.key).agg(
            F.count("*").alias("buyer_count")
        )
        results_df = retailer_lookup_df.join(product_lookup_df, "line_id")
        return {
            **retailer_changes,
            **product_changes,
            "buyer_counts": buyer_counts_df,
            "answers": results_df,
        }

    return start_query(
        feed.drop("product_name").dropDuplicates(["line_id"]),
        store,
        compute_changes,
        interval,
    )


def stream_profile_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the retailer and product profiles for every incoming line, updating them as orders arrive."""
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    store = Store(spark, outputs.path("lookup_stream"), LOOKUP_TABLES)
    if not store.version():
        load_tasks = (
            partial(load_saved, spec, inputs, outputs)
            for spec in (RETAILER_PROFILE, PRODUCT_PROFILE)
        )
        bootstrap_lookups(*run_concurrently(spark, *load_tasks), store)
    start_stream = partial(
        start_profile_lookups, region_map=inputs.region_map, store=store
    )
    replay_table(inputs.table("order_feed"), store, start_stream)
    return store.read("answers")


def _with_running_sales(
    store: Store, kind: ProfileSpec, batch: DataFrame, last_sale_col: str
) -> DataFrame:
    """Add each line's stored profile, ``gap``, and running ``sales`` and ``units`` including that line."""
    is_sale = F.col("is_sale")
    df = batch.withColumn("is_sale", first_violation(sale_rules()).isNull())
    df = df.select(kind.key, *ARRIVAL_ORDER, "order_ts", "order_quantity", is_sale)
    units = F.when(is_sale, F.col("order_quantity")).otherwise(0)
    increments = {"sales": is_sale.cast(LONG), "units": units.cast(DOUBLE)}
    measures = {name: sum_measure(value) for name, value in increments.items()}
    measures["last_sale"] = max_measure(
        F.when(is_sale, F.struct(*ARRIVAL_ORDER, "order_ts"))
    )
    df = with_running_measures(df, [kind.key], ARRIVAL_ORDER, measures)
    df = lookup_join(
        df, materialise(store.read(kind.name, only=batch)), [kind.key], key_source=batch
    )
    gap_days = F.zeroifnull(
        elapsed_days(F.col("order_ts"), F.coalesce("last_sale.order_ts", last_sale_col))
    )
    running_totals = {name: F.col(name) + value for name, value in increments.items()}
    return df.withColumns(running_totals | {"gap": F.when(is_sale, gap_days)})


def _lookup_retailer_profiles(store: Store, batch: DataFrame) -> DataFrame:
    key = RETAILER_PROFILE.key
    clamped_gap = F.greatest(F.col("gap"), F.lit(0)).cast(LONG)
    increments = {"gaps": F.signum(clamped_gap).cast(LONG), "days": clamped_gap}
    df = materialise(
        _with_running_sales(store, RETAILER_PROFILE, batch, "last_order_date")
    )
    df = with_running_measures(
        df,
        [key],
        ARRIVAL_ORDER,
        {name: sum_measure(value) for name, value in increments.items()},
    )
    df = materialise(
        df.withColumns(
            {name: F.col(name) + value for name, value in increments.items()}
        )
    )

    # Rolling sum of the last GAP_COUNT gaps: the batch's cumulative sum minus its value GAP_COUNT gaps earlier.
    lagged_df = df.filter("gap > 0").selectExpr(
        key, f"gaps + {GAP_COUNT} AS gaps", "days AS dropped_days"
    )
    remaining_slots = F.greatest(GAP_COUNT - F.col("gaps"), F.lit(0)).cast("int")
    stored_gaps = F.slice(
        F.reverse(F.coalesce("reorder_pattern", F.array())), 1, remaining_slots
    )
    gap_sum = F.aggregate(
        stored_gaps,
        F.col("days") - F.zeroifnull("dropped_days"),
        lambda acc, x: acc + x,
    )
    avg_gap = F.try_divide(
        gap_sum, F.size(stored_gaps) + F.least("gaps", F.lit(GAP_COUNT))
    )
    order_count = F.zeroifnull("order_count") + F.col("sales")
    has_sales = F.col("sales") > 0
    avg_quantity = F.try_divide(
        F.zeroifnull(F.expr("avg_quantity * order_count")) + F.col("units"), order_count
    )
    return lookup_join(df, lagged_df, [key, "gaps"]).select(
        "line_id",
        (has_sales | F.isnotnull("order_count")).alias("retailer_found"),
        F.when(has_sales, order_count)
        .otherwise(F.col("order_count"))
        .alias("order_count"),
        F.when(has_sales, avg_quantity)
        .otherwise(F.col("avg_quantity"))
        .alias("avg_quantity"),
        F.when(has_sales, avg_gap)
        .otherwise(mean_gap("reorder_pattern"))
        .alias("avg_reorder_gap"),
    )


def _lookup_product_profiles(
    store: Store, batch: DataFrame, new_buyers: DataFrame
) -> DataFrame:
    first_purchases_df = new_buyers.selectExpr(
        "first_line_id AS line_id", "1L AS new_buyer"
    )
    df = _with_running_sales(store, PRODUCT_PROFILE, batch, "last_sale_date")
    df = materialise(df.join(first_purchases_df, "line_id", "left"))
    measures = {
        "buyer_count": sum_measure(F.col("new_buyer")),
        "last_gap": max_measure(
            F.when(F.col("is_sale"), F.struct(*ARRIVAL_ORDER, "gap"))
        ),
    }
    state_df = store.read("buyer_counts", only=batch).withColumn(
        "last_gap", F.lit(None)
    )
    has_profile = (F.col("sales") > 0) | F.isnotnull("total_orders")
    is_slow_mover = F.coalesce("gap", "last_gap.gap") >= SLOW_MOVER_DAYS
    return with_running_measures(
        df, [PRODUCT_PROFILE.key], ARRIVAL_ORDER, measures, opening=state_df
    ).select(
        "line_id",
        has_profile.alias("product_found"),
        F.when(has_profile, F.zeroifnull("total_orders") + F.col("sales")).alias(
            "total_orders"
        ),
        F.when(has_profile, F.col("buyer_count") + F.zeroifnull("new_buyer")).alias(
            "buyer_count"
        ),
        F.coalesce(is_slow_mover, "is_slow_mover").alias("is_slow_mover"),
    )
