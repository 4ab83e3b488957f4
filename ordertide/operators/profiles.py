"""Retailer and product profiles, computed with set-based operations.

A profile is an ordered aggregation of a key's sales. The sales are split into consecutive segments,
which are aggregated in parallel and then merged in order. A stored profile is treated as the earliest
segment, so full builds, incremental updates and streaming share one code path, and no single task
processes all sales of a hot key.

Unbounded collections, such as a product's buyers, are stored in separate tables with one row per member.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ordertide.functions.dates import elapsed_days
from ordertide.functions.orders import SLOW_MOVER_DAYS, order_value
from ordertide.operators.preparation import fill_region
from ordertide.operators.skew import SkewSample
from ordertide.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    EVENT_TIME_ORDER,
    struct,
)

HISTORY_LENGTH = 30
GAP_COUNT = 10
TOP_RETAILERS = 5
STORED_SEGMENT = -1


@dataclass(frozen=True)
class ProfileSpec:
    """A profile's key, partner key, schema, and SQL expressions for converting to and from a segment."""

    name: str
    key: str
    partner: str
    schema: StructType
    to_segment: Sequence[str]
    from_segment: Sequence[str]


RETAILER_PROFILE = ProfileSpec(
    name="retailers",
    key="retailer_id",
    partner="product_code",
    schema=struct(
        retailer_id=STRING,
        order_count=LONG,
        avg_quantity=DOUBLE,
        avg_order_value=DOUBLE,
        last_order_date=TIMESTAMP_NTZ,
        demand_history=ArrayType(DOUBLE),
        reorder_pattern=ArrayType(INT),
    ),
    to_segment=(
        "order_count AS lines",
        "avg_quantity * order_count AS quantity",
        "avg_order_value * order_count AS value",
        "last_order_date AS last_ts",
        "demand_history AS quantities",
        "reorder_pattern AS gaps",
    ),
    from_segment=(
        "lines AS order_count",
        "try_divide(quantity, lines) AS avg_quantity",
        "try_divide(value, lines) AS avg_order_value",
        "last_ts AS last_order_date",
        "quantities AS demand_history",
        "gaps AS reorder_pattern",
    ),
)
PRODUCT_PROFILE = ProfileSpec(
    name="products",
    key="product_code",
    partner="retailer_id",
    schema=struct(
        product_code=STRING,
        total_orders=LONG,
        total_quantity_sold=DOUBLE,
        total_revenue=DOUBLE,
        avg_order_quantity=DOUBLE,
        demand_history=ArrayType(DOUBLE),
        last_sale_date=TIMESTAMP_NTZ,
        days_since_last_sale=INT,
        is_slow_mover=BOOLEAN,
    ),
    to_segment=(
        "total_orders AS lines",
        "total_quantity_sold AS quantity",
        "total_revenue AS value",
        "last_sale_date AS last_ts",
        "demand_history AS quantities",
        "CAST(array() AS array<int>) AS gaps",
    ),
    from_segment=(
        "lines AS total_orders",
        "quantity AS total_quantity_sold",
        "value AS total_revenue",
        "try_divide(quantity, lines) AS avg_order_quantity",
        "quantities AS demand_history",
        "last_ts AS last_sale_date",
        "last_gap AS days_since_last_sale",
        f"last_gap >= {SLOW_MOVER_DAYS} AS is_slow_mover",
    ),
)


def sales_summary(
    sales_df: DataFrame,
    key: str,
    order: Sequence[str] = EVENT_TIME_ORDER,
    prior_df: DataFrame | None = None,
) -> DataFrame:
    """Return each key's totals, last two timestamps, and most recent quantities and positive day gaps.

    ``prior_df`` holds one segment per key that precedes all rows in ``sales_df``.
    """
    segments_df = _summarise_segments(sales_df, key, order)
    if prior_df is not None:
        prior_df = prior_df.withColumn("segment", F.lit(STORED_SEGMENT))
        segments_df = segments_df.unionByName(prior_df, allowMissingColumns=True)
    return _merge_segments(segments_df, key)


def update_profiles(
    kind: ProfileSpec,
    sales_df: DataFrame,
    order: Sequence[str] = EVENT_TIME_ORDER,
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Apply sales in order to the stored profiles and return the updated profiles."""
    prior_df = (
        None if stored_df is None else stored_df.selectExpr(kind.key, *kind.to_segment)
    )
    return sales_summary(sales_df, kind.key, order, prior_df).selectExpr(
        kind.key, *kind.from_segment
    )


def partner_counts(
    sales_df: DataFrame, order: Sequence[str] = EVENT_TIME_ORDER
) -> DataFrame:
    """Return ``line_count`` and the first order line's timestamp and ID per retailer and product."""
    first = F.min(F.struct(*order))
    return sales_df.groupBy("retailer_id", "product_code").agg(
        F.count("*").alias("line_count"),
        first[order[0]].alias("first_ts"),
        first[order[1]].alias("first_line_id"),
    )


def region_counts(sales_df: DataFrame, key: str) -> DataFrame:
    grouped = fill_region(sales_df).groupBy(key, F.col("buyer_region").alias("region"))
    return grouped.agg(F.count("*").alias("line_count"))


def mean_gap(gaps_col: str) -> Column:
    """Return the mean of an array of gaps, or null if the array is empty."""
    return F.try_divide(
        F.aggregate(gaps_col, F.lit(0.0), lambda acc, gap: acc + gap), F.size(gaps_col)
    )


def _summarise_segments(
    sales_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    chunks = SkewSample.of(sales_df, [key, *order]).pieces([key], order)
    group_cols = [key, "segment"] if chunks else [key]
    if chunks:
        sales_df = chunks.assign(sales_df, "segment").fillna({"segment": 0})
    latest_first = Window.partitionBy(*group_cols).orderBy(*map(F.desc, order))
    order_ts = F.col("order_ts")
    previous_ts = F.col("previous_ts")
    running_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked_df = (
        sales_df.withColumn("age", F.row_number().over(latest_first))
        .withColumn("previous_ts", F.lead(order_ts).over(latest_first))
        .withColumn("gap", elapsed_days(order_ts, previous_ts))
        .withColumn(
            "gap_age",
            F.when(F.col("gap") > 0, F.expr("count_if(gap > 0)").over(running_window)),
        )
    )

    def collect_latest(value: Column, rank_col: str, n: int) -> Column:
        recent_entry = F.when(
            F.col(rank_col) <= n, F.struct(rank_col, value.alias("value"))
        )
        return F.sort_array(F.collect_list(recent_entry), asc=False)["value"]

    quantity = F.col("order_quantity").cast("double")
    segments_df = ranked_df.groupBy(*group_cols).agg(
        F.count("*").alias("lines"),
        F.sum(quantity).alias("quantity"),
        F.sum(order_value()).alias("value"),
        F.max_by(order_ts, "age").alias("first_ts"),
        F.min_by(previous_ts, "age").alias("previous_ts"),
        F.min_by(order_ts, "age").alias("last_ts"),
        collect_latest(quantity, "age", HISTORY_LENGTH).alias("quantities"),
        collect_latest(F.col("gap"), "gap_age", GAP_COUNT).alias("gaps"),
    )
    return segments_df if chunks else segments_df.withColumn("segment", F.lit(0))


def _merge_segments(segments_df: DataFrame, key: str) -> DataFrame:
    previous_segment_end = F.lag("last_ts").over(
        Window.partitionBy(key).orderBy("segment")
    )
    boundary_gap = elapsed_days(F.col("first_ts"), F.col("time_before"))
    linked_df = segments_df.withColumn("time_before", previous_segment_end).withColumns(
        {
            "gaps": F.when(
                boundary_gap > 0, F.array_prepend("gaps", boundary_gap)
            ).otherwise(F.col("gaps")),
            "previous_ts": F.coalesce("previous_ts", "time_before"),
        }
    )

    def collect_latest(array_col: str, n: int) -> Column:
        ordered_values = F.flatten(
            F.sort_array(F.collect_list(F.struct("segment", array_col)))[array_col]
        )
        return F.reverse(F.slice(F.reverse(ordered_values), 1, n))

    summary_df = linked_df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in ("lines", "quantity", "value")),
        *(F.max_by(name, "segment").alias(name) for name in ("previous_ts", "last_ts")),
        collect_latest("quantities", HISTORY_LENGTH).alias("quantities"),
        collect_latest("gaps", GAP_COUNT).alias("gaps"),
    )
    last_gap = F.zeroifnull(elapsed_days(F.col("last_ts"), F.col("previous_ts")))
    return summary_df.withColumn("last_gap", last_gap)
