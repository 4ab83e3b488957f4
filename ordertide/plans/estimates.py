"""Jobs that compute approximate sales statistics in bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.dates import to_day
from ordertide.functions.orders import order_value
from ordertide.operators.cleaning import OUTLIER_RULES
from ordertide.operators.sketches import (
    estimate_distinct,
    estimate_fences,
    find_heavy_hitters,
)
from ordertide.plans.inputs import JobInputs

HEAVY_HITTER_MIN_SHARE = 0.005


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sequential outlier fences for quantity, price and order value, shuffling only sketches."""
    sales_df = (
        JobInputs(spark, data_dir).sales().withColumn("order_value_ghs", order_value())
    )
    return estimate_fences(sales_df, list(OUTLIER_RULES))


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct buyer count per year and overall, without materialising the buyers."""
    sales_df = JobInputs(spark, data_dir).sales()
    year = F.year(to_day("order_ts"))
    buyer_counts_df = estimate_distinct(sales_df, "product_code", year, "retailer_id")
    return buyer_counts_df.withColumnRenamed("estimate", "buyers_estimate")


def approx_busiest_retailers_and_products(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find the heavy hitters: retailers and products that account for at least 0.5% of all sales."""
    key_columns = {"retailer": "retailer_id", "product": "product_code"}
    return find_heavy_hitters(
        JobInputs(spark, data_dir).sales(), key_columns, HEAVY_HITTER_MIN_SHARE
    )
