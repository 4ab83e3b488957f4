"""Streaming aggregations for monitoring. No watermark is set, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.dates import to_day, week_start
from ordertide.functions.numbers import EPSILON
from ordertide.functions.orders import order_value
from ordertide.operators.metrics import forecast_error, clean_prediction_log
from ordertide.operators.preparation import fill_region, with_region
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import DATE, DOUBLE, LONG, STRING, struct
from ordertide.sources.store import Store, Table
from ordertide.sources.tables import JobOutputs
from ordertide.streaming.runner import deduplicate_sales, replay_table, start_query

DAILY_TABLES = {
    "days": Table(
        struct(
            order_date=DATE,
            buyer_region=STRING,
            daily_demand=LONG,
            total_value=DOUBLE,
            line_count=LONG,
            late_lines=LONG,
        ),
        ["order_date", "buyer_region"],
    )
}
DRIFT_TABLES = {
    "weeks": Table(
        struct(
            model_name=STRING,
            week_start=DATE,
            n_scored=LONG,
            bias=DOUBLE,
            mae=DOUBLE,
            rmse=DOUBLE,
        ),
        ["model_name", "week_start"],
    )
}


def start_daily_demand(
    feed: DataFrame, region_map: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate demand by day and region, upserting changed rows into a ``DAILY_TABLES`` store."""
    sales_df = fill_region(with_region(deduplicate_sales(feed), region_map))
    order_date = to_day("order_ts")
    daily_df = sales_df.groupBy(order_date.alias("order_date"), "buyer_region").agg(
        F.sum("order_quantity").alias("daily_demand"),
        F.sum(order_value()).alias("total_value"),
        F.count("*").alias("line_count"),
        F.count_if(to_day("received_at") > order_date).alias("late_lines"),
    )
    return start_query(
        daily_df, store, lambda batch: {"days": batch}, interval, output_mode="update"
    )


def start_error_drift(
    log: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate forecast errors by model and week, upserting changed rows into a ``DRIFT_TABLES`` store."""
    predictions_df = clean_prediction_log(log.dropna(subset="logged_at"))
    error = forecast_error()
    weekly_df = predictions_df.groupBy(
        "model_name", week_start("logged_at").alias("week_start")
    ).agg(
        F.count("*").alias("n_scored"),
        F.when(F.abs(F.avg(error)) <= EPSILON, 0.0)
        .otherwise(F.avg(error))
        .alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
    return start_query(
        weekly_df, store, lambda batch: {"weeks": batch}, interval, output_mode="update"
    )


def stream_daily_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily demand per region, updating earlier days when late lines arrive."""
    inputs = JobInputs(spark, data_dir)
    store = Store(
        spark, JobOutputs(spark, output_dir).path("daily_stream"), DAILY_TABLES
    )
    start_stream = partial(
        start_daily_demand, region_map=inputs.region_map, store=store
    )
    replay_table(inputs.table("order_feed"), store, start_stream)
    return store.read("days")


def stream_error_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly bias, MAE and RMSE for each deployed model as the prediction log grows."""
    store = Store(
        spark, JobOutputs(spark, output_dir).path("drift_stream"), DRIFT_TABLES
    )
    log_df = JobInputs(spark, data_dir).table("prediction_log")
    replay_table(
        log_df, store, partial(start_error_drift, store=store), order=["log_id"]
    )
    return store.read("weeks")
