"""Clean raw order lines and enrich them with sales region, order value and calendar columns."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.dates import calendar_columns
from ordertide.functions.literals import create_small_df
from ordertide.functions.numbers import nan_to_null
from ordertide.functions.orders import order_value, sale_rules
from ordertide.operators.joins import lookup_column
from ordertide.schemas import INPUT_SCHEMAS

UNKNOWN_REGION = "unknown"
UNKNOWN_NAME = "Unknown"

# Default mapping from export country to Ghanaian sales region.
GHANA_REGIONS = {
    "United Kingdom": "Greater Accra",
    "USA": "Central Region",
    "France": "Ashanti Region",
    "Germany": "Western Region",
    "Australia": "Northern Region",
    "EIRE": "Oti Region",
    "Poland": "Savannah Region",
    "Belgium": "Upper East Region",
    "Iceland": "Upper West Region",
    "Cyprus": "Western North Region",
    "Israel": "North East Region",
    "Brazil": "Eastern Region",
    "Greece": "Volta Region",
    "Lebanon": "Ahafo Region",
    "Malta": "Bono Region",
    "Spain": "Bono East Region",
}


def default_region_map(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, GHANA_REGIONS.items(), INPUT_SCHEMAS["region_map"])


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Keep complete, uncancelled order lines with a positive quantity and price. Does not deduplicate."""
    return df.filter(reduce(operator.and_, sale_rules().values()))


def with_region(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Map ``country`` to ``buyer_region``, falling back to the country name if it is unmapped."""
    mapped_df = lookup_column(df, region_map, "country", "buyer_region")
    mapped_df = mapped_df.withColumn(
        "buyer_region", F.coalesce("buyer_region", "country")
    )
    return mapped_df.withColumnRenamed("country", "buyer_region_original")


def enrich_order_lines(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Add the region, order value and all calendar columns without dropping any rows."""
    derived_cols = {"order_value_ghs": order_value(), **calendar_columns("order_ts")}
    return with_region(df, region_map).withColumns(derived_cols)


def fill_product_name(df: DataFrame) -> DataFrame:
    return df.fillna({"product_name": UNKNOWN_NAME})


def fill_region(df: DataFrame) -> DataFrame:
    return df.fillna({"buyer_region": UNKNOWN_REGION})


def nan_price_to_null(df: DataFrame) -> DataFrame:
    return df.withColumn("price_per_unit", nan_to_null("price_per_unit"))
