"""Jobs that compute inventory replenishment recommendations from demand."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.dates import to_day
from ordertide.functions.numbers import is_finite
from ordertide.functions.orders import order_value
from ordertide.operators.cleaning import deduplicate_lines
from ordertide.plans.inputs import JobInputs
from ordertide.sources.scratch import materialise

DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class StockPolicy:
    """Defaults used when a product's own costs are missing or invalid.

    ``order_cost`` is the fixed cost per replenishment order, in the same currency as the prices, and
    ``holding_rate`` is the annual holding cost as a fraction of inventory value. ``min_days`` is the
    minimum sales period per product, so that a single recent order is not extrapolated as a daily rate.
    """

    order_cost: float = 50.0
    holding_rate: float = 0.2
    min_days: int = 30

    def __post_init__(self) -> None:
        if min(self.order_cost, self.holding_rate, self.min_days) <= 0:
            raise ValueError(f"Every setting must be positive: {self}")


def get_latest_costs(costs_df: DataFrame) -> DataFrame:
    """Return the latest cost record for each product, with non-positive or non-finite amounts set to null."""
    cost_columns = ("unit_cost", "ordering_cost", "holding_rate")
    latest_df = costs_df.groupBy("product_code").agg(
        F.max_by(F.struct("*"), "cost_id").alias("entry")
    )
    return latest_df.select("entry.*").select(
        "product_code",
        *(
            F.when(is_finite(name) & (F.col(name) > 0), F.col(name)).alias(name)
            for name in cost_columns
        ),
        F.expr("IF(lead_time_days >= 0, lead_time_days, NULL) AS lead_time_days"),
    )


def economic_order_quantity(
    spark: SparkSession, data_dir: str, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Compute each product's economic order quantity (EOQ), which minimises ordering plus holding cost.

    EOQ is ``sqrt(2 * annual demand * order cost / holding cost per unit)`` (Harris, 1913). Demand is
    measured from the product's first sale to the last day of the history. Order lines are
    deduplicated, and bulk orders are included in full because inventory has to cover them.

    Costs come from ``product_costs``. Missing values fall back to ``policy``, or to the mean price
    for the unit cost; ``has_own_costs`` is then false. ``reorder_point`` is the demand during the
    supplier's lead time, if the lead time is known.
    """
    inputs = JobInputs(spark, data_dir)
    order_date = to_day("order_ts")
    products_df = materialise(
        deduplicate_lines(inputs.sales())
        .groupBy("product_code")
        .agg(
            F.sum(F.col("order_quantity").cast("double")).alias("units_sold"),
            F.sum(order_value()).alias("revenue"),
            F.min(order_date).alias("first_day"),
            F.max(order_date).alias("last_day"),
        )
    )
    history_end = F.lit(products_df.agg(F.max("last_day")).first()[0]).cast("date")
    days_on_sale = F.greatest(
        F.datediff(history_end, "first_day") + 1, F.lit(policy.min_days)
    )
    annual_demand = F.col("units_sold") / days_on_sale * DAYS_PER_YEAR
    unit_price = F.col("revenue") / F.col("units_sold")
    order_cost = F.coalesce("ordering_cost", F.lit(policy.order_cost))
    holding_rate = F.coalesce("holding_rate", F.lit(policy.holding_rate))
    holding_cost = holding_rate * F.coalesce("unit_cost", unit_price)
    eoq = F.sqrt(F.try_divide(2 * annual_demand * order_cost, holding_cost))
    quantity = F.greatest(F.round(eoq).try_cast("bigint"), F.lit(1))
    costs_df = get_latest_costs(inputs.table("product_costs", optional=True))
    return products_df.join(costs_df, "product_code", "left").select(
        "product_code",
        days_on_sale.alias("days_on_sale"),
        annual_demand.alias("annual_demand"),
        unit_price.alias("unit_price"),
        order_cost.alias("order_cost"),
        holding_cost.alias("holding_cost_per_unit"),
        eoq.alias("economic_order_quantity"),
        quantity.alias("recommended_quantity"),
        (annual_demand / quantity).alias("orders_per_year"),
        (DAYS_PER_YEAR * quantity.cast("double") / annual_demand).alias(
            "days_between_orders"
        ),
        (order_cost * annual_demand / quantity + holding_cost * quantity / 2).alias(
            "annual_cost"
        ),
        F.expr("isnotnull(unit_cost + ordering_cost + holding_rate) AS has_own_costs"),
        "lead_time_days",
        (annual_demand / DAYS_PER_YEAR * F.col("lead_time_days")).alias(
            "reorder_point"
        ),
    )
