"""Explicit schemas for the input and stage tables. Schemas are never inferred from data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by the keyword fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns in ``schema``, or raise a ``SchemaError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*schema.names)


EVENT_TIME_ORDER = ("order_ts", "line_id")
ARRIVAL_ORDER = ("received_at", "line_id")

TARGET_COLUMN = "order_quantity"

# Feature columns, in the order that every model expects.
RETAILER_FEATURES = (
    "price_per_unit",
    "order_month",
    "order_quarter",
    "order_week",
    "day_of_week_num",
    "is_weekend",
    "buyer_region_encoded",
    "order_day_encoded",
    "lag_7",
    "lag_14",
    "lag_30",
    "rolling_7_avg",
    "rolling_30_avg",
    "rolling_7_std",
    "is_promoted",
    "price_x_promotion",
    "discount_depth",
    "sentiment_score",
    "retailer_order_count",
    "retailer_avg_quantity",
    "retailer_total_spend",
)
WHOLESALER_FEATURES = (
    "product_total_demand",
    "product_unique_buyers",
    "product_order_freq",
    "product_revenue",
    "region_avg_order_value",
    "days_since_last_order",
    "is_slow_mover",
)
MODEL_FEATURES = RETAILER_FEATURES + WHOLESALER_FEATURES

BASE_LINE_SCHEMA = struct(
    line_id=LONG,
    order_id=STRING,
    product_code=STRING,
    product_name=STRING,
    order_quantity=LONG,
    order_ts=TIMESTAMP_NTZ,
    price_per_unit=DOUBLE,
    retailer_id=STRING,
)
ORDER_LINES_SCHEMA = struct(BASE_LINE_SCHEMA, country=STRING)
ORDER_FEED_SCHEMA = struct(ORDER_LINES_SCHEMA, received_at=TIMESTAMP_NTZ)
PREDICTION_LOG_SCHEMA = struct(
    log_id=LONG,
    model_name=STRING,
    line_id=LONG,
    logged_at=TIMESTAMP_NTZ,
    actual=DOUBLE,
    predicted=DOUBLE,
)
SAVED_MODELS_SCHEMA = struct(
    model_name=STRING,
    intercept=DOUBLE,
    terms=ArrayType(
        struct(feature=STRING, weight=DOUBLE, scale_min=DOUBLE, scale_max=DOUBLE)
    ),
)

INPUT_SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
    "export_files": struct(
        file_id=LONG, file_name=STRING, received_at=TIMESTAMP_NTZ, csv_bytes=BINARY
    ),
    "saved_retailers": struct(retailer_id=STRING, profile_json=STRING),
    "saved_products": struct(product_code=STRING, profile_json=STRING),
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "region_map": struct(country=STRING, buyer_region=STRING),
    "sentiment_terms": struct(term=STRING, weight=INT),
    "saved_models": SAVED_MODELS_SCHEMA,
    "product_costs": struct(
        cost_id=LONG,
        product_code=STRING,
        unit_cost=DOUBLE,
        ordering_cost=DOUBLE,
        holding_rate=DOUBLE,
        lead_time_days=INT,
    ),
}

PREPARED_SCHEMA = struct(
    BASE_LINE_SCHEMA,
    buyer_region_original=STRING,
    buyer_region=STRING,
    order_value_ghs=DOUBLE,
    order_month=INT,
    order_day=STRING,
    order_year=INT,
)
CLEANED_SCHEMA = struct(
    PREPARED_SCHEMA, buyer_region_encoded=INT, order_day_encoded=INT
)

DAILY_DEMAND_SCHEMA = struct(
    daily_demand=LONG,
    lag_7=LONG,
    lag_14=LONG,
    lag_30=LONG,
    rolling_7_avg=DOUBLE,
    rolling_30_avg=DOUBLE,
    rolling_7_std=DOUBLE,
)
PROMOTION_SCHEMA = struct(
    is_promoted=INT, price_x_promotion=DOUBLE, discount_depth=DOUBLE
)
PRODUCT_HISTORY_SCHEMA = struct(
    product_total_demand=LONG,
    product_unique_buyers=LONG,
    product_order_freq=LONG,
    product_revenue=DOUBLE,
    days_since_last_order=INT,
    is_slow_mover=INT,
)
RETAILER_HISTORY_SCHEMA = struct(
    retailer_order_count=LONG, retailer_avg_quantity=DOUBLE, retailer_total_spend=DOUBLE
)
DEMAND_CONTEXT_SCHEMA = struct(
    DAILY_DEMAND_SCHEMA,
    PROMOTION_SCHEMA,
    PRODUCT_HISTORY_SCHEMA,
    struct(region_avg_order_value=DOUBLE),
    RETAILER_HISTORY_SCHEMA,
)
FEATURES_SCHEMA = struct(
    CLEANED_SCHEMA,
    struct(
        order_date=DATE,
        order_quarter=INT,
        order_week=INT,
        day_of_week_num=INT,
        is_weekend=INT,
    ),
    DEMAND_CONTEXT_SCHEMA,
)
SENTIMENT_SCHEMA = struct(FEATURES_SCHEMA, sentiment_score=DOUBLE)
MODEL_INPUT_SCHEMA = struct(
    line_id=LONG,
    row_index=LONG,
    split=STRING,
    order_ts=TIMESTAMP_NTZ,
    product_code=STRING,
    retailer_id=STRING,
    **dict.fromkeys((*MODEL_FEATURES, TARGET_COLUMN), DOUBLE),
)
