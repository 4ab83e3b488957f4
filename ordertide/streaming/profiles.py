"""Streaming updates to retailer and product profiles, applying sales in arrival order.

State is kept in the store and merged with set-based operations. A per-key state function would cause
skew by processing a hot key's entire batch, and all of its buyers, in a single task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.dates import elapsed_days
from ordertide.functions.orders import SLOW_MOVER_DAYS
from ordertide.operators.preparation import with_region
from ordertide.operators.profiles import PRODUCT_PROFILE, RETAILER_PROFILE, ProfileSpec
from ordertide.operators.running import (
    max_measure,
    aggregate_by_key,
    with_running_measures,
)
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import (
    ARRIVAL_ORDER,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from ordertide.sources.profile_store import (
    profile_changes,
    define_profile_tables,
    read_profiles,
)
from ordertide.sources.scratch import materialise
from ordertide.sources.store import Store, Table
from ordertide.sources.tables import JobOutputs
from ordertide.streaming.runner import (
    TableChanges,
    deduplicate_sales,
    replay_table,
    start_query,
)

_ARRIVAL_SCHEMA = struct(received_at=TIMESTAMP_NTZ, line_id=LONG)

ALERT_TABLES = {
    "alerts": Table(
        struct(
            line_id=LONG,
            product_code=STRING,
            order_ts=TIMESTAMP_NTZ,
            gap_days=INT,
            is_slow_mover=BOOLEAN,
        )
    ),
    "last_arrivals": Table(
        struct(
            product_code=STRING,
            last_sale=struct(_ARRIVAL_SCHEMA, order_ts=TIMESTAMP_NTZ),
            last_flag=struct(_ARRIVAL_SCHEMA, is_slow_mover=BOOLEAN),
        ),
        ["product_code"],
    ),
}


def start_profiles(
    feed: DataFrame,
    kind: ProfileSpec,
    region_map: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch's changed profiles into a store with the tables from ``define_profile_tables(kind)``."""
    sales_df = with_region(deduplicate_sales(feed.drop("product_name")), region_map)
    compute_changes = partial(profile_changes, store, kind, order=ARRIVAL_ORDER)
    return start_query(sales_df, store, compute_changes, interval)


def start_slow_mover_alerts(
    feed: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each sale that changes its product's slow-mover flag to an ``ALERT_TABLES`` store."""
    keys = ["product_code"]
    sale_measures = {"last_sale": max_measure(F.struct(*ARRIVAL_ORDER, "order_ts"))}
    flag_measures = {
        "last_flag": max_measure(F.struct(*ARRIVAL_ORDER, "is_slow_mover"))
    }

    def compute_changes(batch: DataFrame) -> TableChanges:
        state_df = store.read("last_arrivals", only=batch)
        gap_days = elapsed_days(F.col("order_ts"), F.col("last_sale.order_ts"))
        flagged_df = with_running_measures(
            batch, keys, ARRIVAL_ORDER, sale_measures, opening=state_df
        ).withColumns(
            {
                "gap_days": gap_days,
                "is_slow_mover": F.zeroifnull(gap_days) >= SLOW_MOVER_DAYS,
            }
        )
        flagged_df = materialise(flagged_df)
        with_last_flag_df = with_running_measures(
            flagged_df, keys, ARRIVAL_ORDER, flag_measures, opening=state_df
        )
        was_slow_mover = F.col("last_flag.is_slow_mover").eqNullSafe(True)
        return {
            "alerts": with_last_flag_df.filter(
                F.col("is_slow_mover") != was_slow_mover
            ),
            "last_arrivals": aggregate_by_key(
                flagged_df, keys, sale_measures | flag_measures
            ),
        }

    sales_df = deduplicate_sales(feed).select(*keys, "order_ts", *ARRIVAL_ORDER)
    return start_query(sales_df, store, compute_changes, interval)


def stream_retailer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep every retailer's profile up to date as orders arrive."""
    return _replay_profiles(
        RETAILER_PROFILE, JobInputs(spark, data_dir), JobOutputs(spark, output_dir)
    )


def stream_product_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep every product's profile up to date as orders arrive."""
    return _replay_profiles(
        PRODUCT_PROFILE, JobInputs(spark, data_dir), JobOutputs(spark, output_dir)
    )


def stream_slow_mover_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for wholesalers whenever an incoming order changes a product's slow-mover status."""
    store = Store(
        spark, JobOutputs(spark, output_dir).path("slow_mover_stream"), ALERT_TABLES
    )
    feed = JobInputs(spark, data_dir).table("order_feed")
    replay_table(feed, store, partial(start_slow_mover_alerts, store=store))
    return store.read("alerts")


def _replay_profiles(
    kind: ProfileSpec, inputs: JobInputs, outputs: JobOutputs
) -> DataFrame:
    store = Store(
        inputs.spark, outputs.path(f"{kind.name}_stream"), define_profile_tables(kind)
    )
    start_stream = partial(
        start_profiles, kind=kind, region_map=inputs.region_map, store=store
    )
    replay_table(inputs.table("order_feed"), store, start_stream)
    return read_profiles(store, kind)
