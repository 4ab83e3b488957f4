"""Exploratory analysis jobs that compute summary statistics and chart data for the orders.

Unless stated otherwise, jobs use all raw order lines, including cancellations, negative values and duplicates.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.concurrency import run_concurrently
from ordertide.functions.dates import calendar_columns, to_day
from ordertide.functions.literals import create_small_df
from ordertide.functions.numbers import is_finite
from ordertide.functions.orders import order_value
from ordertide.operators import distributions
from ordertide.operators.cleaning import Cleaning, filter_within_fences
from ordertide.operators.daily import LAG_DAYS, demand_series, drop_warm_up
from ordertide.operators.encoding import (
    count_categories,
    with_codes,
    with_first_seen_code,
)
from ordertide.operators.history import History
from ordertide.operators.inspection import correlations, count_missing_values
from ordertide.operators.joins import lookup_join
from ordertide.operators.ordering import sample_exactly, top_n_rows
from ordertide.operators.preparation import (
    fill_region,
    nan_price_to_null,
    enrich_order_lines,
)
from ordertide.operators.scaling import Ranges
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import STRING, struct
from ordertide.sources.scratch import materialise
from ordertide.sources.tables import JobOutputs

AMOUNT_COLUMNS = ("order_quantity", "price_per_unit", "order_value_ghs")
PREVIEW_ROW_COUNT = 10
TOP_REGION_COUNT = 10
SAMPLE_SIZES = (500, 50_000)
SAMPLE_SEED = 42


def explore_demand_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report dataset size, summary statistics, top regions, and monthly and yearly demand.

    Also writes the distinct regions and the data for each exploratory chart.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    lines_df = inputs.order_lines
    region_months = enrich_order_lines(lines_df, inputs.region_map).groupBy(
        "buyer_region", "order_year", "order_month"
    )
    region_months = region_months.agg(
        F.count("*").alias("lines"), F.sum("order_quantity").alias("quantity")
    )
    region_months, counts_df = run_concurrently(
        spark,
        lambda: materialise(region_months),
        lambda: _count_amount_values(lines_df),
    )
    stats_df = materialise(_compute_summary_stats(counts_df))
    is_quantity = F.col("column_name") == "order_quantity"
    quantity_counts_df = counts_df.filter(is_quantity)
    quantity_stats = stats_df.filter(is_quantity).first()
    report_df, *_ = run_concurrently(
        spark,
        lambda: outputs.write("demand_report", _build_report(region_months, stats_df)),
        lambda: outputs.write(
            "regions", region_months.select("buyer_region").dropna().distinct()
        ),
        lambda: outputs.write(
            "quantity_histogram",
            distributions.histogram(quantity_counts_df, quantity_stats),
        ),
        lambda: outputs.write(
            "quantity_density",
            distributions.density_curve(quantity_counts_df, quantity_stats),
        ),
        lambda: outputs.write("demand_trend", _compute_demand_trend(lines_df)),
        lambda: outputs.write("price_demand_grid", _build_price_grid(lines_df)),
        lambda: outputs.write("correlation_matrix", _compute_correlations(lines_df)),
    )
    return report_df


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order table's shape and the number of null or NaN values in each column."""
    return count_missing_values(JobInputs(spark, data_dir).order_lines)


def preview_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest order lines."""
    lines_df = nan_price_to_null(JobInputs(spark, data_dir).order_lines)
    sort_order = [F.asc_nulls_last("order_ts"), "line_id"]
    return top_n_rows(lines_df, sort_order, PREVIEW_ROW_COUNT, "row_index", start=0)


def sample_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible uniform samples of exactly 500 and 50,000 order lines."""
    lines_df = JobInputs(spark, data_dir).order_lines
    lines_df = lines_df.select("line_id", "product_code", "order_quantity", "order_ts")
    sample_dfs = [
        sample_exactly(lines_df, size, SAMPLE_SEED).select(
            F.lit(size).alias("sample_size"), "*"
        )
        for size in SAMPLE_SIZES
    ]
    return reduce(DataFrame.union, sample_dfs)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quantity, price and order value: count, mean, standard deviation, min, max and quartiles."""
    return _compute_summary_stats(
        _count_amount_values(JobInputs(spark, data_dir).order_lines)
    )


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity per order timestamp, along with that day's total."""
    return _compute_demand_trend(JobInputs(spark, data_dir).order_lines)


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of order quantities with 50 equal-width bins."""
    counts_df = distributions.value_counts(
        JobInputs(spark, data_dir).order_lines, "order_quantity"
    )
    return distributions.histogram(
        counts_df, distributions.summarise(counts_df).first()
    )


def quantity_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed density curve to overlay on the quantity histogram."""
    counts_df = distributions.value_counts(
        JobInputs(spark, data_dir).order_lines, "order_quantity"
    )
    density_df = distributions.density_curve(
        counts_df, distributions.summarise(counts_df).first()
    )
    return density_df.withColumnRenamed("value", "quantity")


def price_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of order quantity against unit price."""
    return _build_price_grid(JobInputs(spark, data_dir).order_lines)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate quantity, price, order value, month and weekday (label-encoded in first-seen order)."""
    return _compute_correlations(JobInputs(spark, data_dir).order_lines)


def cleaned_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for quantity, price and order value after cleaning."""
    cleaning = Cleaning.fit(JobInputs(spark, data_dir).order_lines)
    inliers_df = filter_within_fences(cleaning.amounts, cleaning.fences)
    counts_df = distributions.column_value_counts(
        inliers_df, AMOUNT_COLUMNS, weight="line_count"
    )
    return distributions.box_stats(counts_df, ["column_name"])


def promotion_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of order quantity for promoted and non-promoted sales."""
    sales_df = JobInputs(spark, data_dir).sales()
    flagged_df = History.of(sales_df).with_promotions(sales_df)
    counts_df = distributions.value_counts(
        flagged_df, "order_quantity", ["is_promoted"]
    )
    return distributions.box_stats(counts_df, ["is_promoted"])


def lag_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of sale quantity against total daily demand lagged by 7, 14 and 30 days."""
    sales_df = JobInputs(spark, data_dir).sales()
    counts_df = materialise(
        sales_df.groupBy(
            to_day("order_ts").alias("order_date"), "order_quantity"
        ).count()
    )
    daily_demand = F.sum(F.col("order_quantity") * F.col("count")).alias("daily_demand")
    series_df = materialise(
        demand_series(counts_df.groupBy("order_date").agg(daily_demand))
    )
    counts_df = drop_warm_up(lookup_join(counts_df, series_df, ["order_date"]))
    ranges = Ranges.fit(
        counts_df, ["order_quantity", *(f"lag_{lag_days}" for lag_days in LAG_DAYS)]
    )

    def build_lag_histogram(lag_days: int) -> DataFrame:
        axes = {"lag_bin": f"lag_{lag_days}", "quantity_bin": "order_quantity"}
        histogram_df = distributions.grid_histogram(
            counts_df, axes, weight="count", ranges=ranges
        )
        return histogram_df.select(F.lit(lag_days).alias("lag_days"), "*")

    return reduce(DataFrame.union, map(build_lag_histogram, LAG_DAYS))


def regional_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region and calendar month, with each month's share and rank within its region."""
    sales_df = fill_region(JobInputs(spark, data_dir).regional_sales())
    monthly_df = sales_df.groupBy(
        "buyer_region", F.month(to_day("order_ts")).alias("order_month")
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("order_quantity").alias("total_quantity"),
        F.sum(order_value()).alias("total_value"),
    )
    region_window = Window.partitionBy("buyer_region")
    quantity = F.col("total_quantity")
    return monthly_df.select(
        "*",
        (quantity / F.sum(quantity.cast("double")).over(region_window)).alias(
            "region_share"
        ),
        F.row_number()
        .over(region_window.orderBy(quantity.desc(), "order_month"))
        .alias("month_rank"),
    )


def _count_amount_values(lines_df: DataFrame) -> DataFrame:
    amounts_df = lines_df.withColumn("order_value_ghs", order_value())
    return distributions.column_value_counts(amounts_df, AMOUNT_COLUMNS)


def _compute_summary_stats(counts_df: DataFrame) -> DataFrame:
    column_names_df = create_small_df(
        counts_df.sparkSession, zip(AMOUNT_COLUMNS), struct(column_name=STRING)
    )
    stats_df = distributions.summarise(counts_df, ["column_name"])
    return column_names_df.join(stats_df, "column_name", "left").fillna({"n_values": 0})


def _compute_demand_trend(lines_df: DataFrame) -> DataFrame:
    by_timestamp = lines_df.dropna(subset="order_ts").groupBy("order_ts")
    by_timestamp = by_timestamp.agg(
        F.zeroifnull(F.sum("order_quantity")).alias("total_quantity")
    )
    by_timestamp = materialise(by_timestamp).withColumn("day", to_day("order_ts"))
    daily_df = by_timestamp.groupBy("day").agg(
        F.sum("total_quantity").alias("day_quantity")
    )
    return lookup_join(by_timestamp, daily_df, ["day"]).drop("day")


def _build_price_grid(lines_df: DataFrame) -> DataFrame:
    valid_df = lines_df.filter(
        F.isnotnull("order_quantity") & is_finite("price_per_unit")
    )
    axes = {"price_bin": "price_per_unit", "quantity_bin": "order_quantity"}
    return distributions.grid_histogram(valid_df, axes)


def _compute_correlations(lines_df: DataFrame) -> DataFrame:
    lines_df = lines_df.withColumns(
        {"order_value_ghs": order_value(), **calendar_columns("order_ts")}
    )
    codes_df = with_first_seen_code(count_categories(lines_df, ["order_day"]))
    encoded_df = with_codes(lines_df, codes_df, ["order_day"], code="first_seen_code")
    encoded_df = encoded_df.withColumn("order_day", F.col("order_day_encoded"))
    return correlations(encoded_df, [*AMOUNT_COLUMNS, "order_month", "order_day"])


def _build_report(region_months_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    def sum_demand_by(column: str) -> DataFrame:
        grouped = region_months_df.dropna(subset=column).groupBy(
            F.col(column).cast("string").alias("label")
        )
        return grouped.agg(F.zeroifnull(F.sum("quantity")).alias("amount"))

    shape_df = region_months_df.agg(
        F.zeroifnull(F.sum("lines")).alias("rows"),
        F.count_distinct("buyer_region").alias("regions"),
    )
    long_stats_df = stats_df.unpivot("column_name", None, "statistic", "amount")
    sort_order = [F.desc("amount"), "label"]
    sections = {
        "shape": shape_df.unpivot([], None, "label", "amount"),
        "describe": long_stats_df.withColumn(
            "label", F.concat_ws(".", "column_name", "statistic")
        ),
        "top_region": top_n_rows(
            sum_demand_by("buyer_region"), sort_order, TOP_REGION_COUNT, "rank_no"
        ),
        "month": sum_demand_by("order_month"),
        "year": sum_demand_by("order_year"),
    }
    section_dfs = [
        df.select(
            F.lit(section).alias("section"),
            "label",
            F.col("amount").cast("double"),
            (
                "rank_no"
                if "rank_no" in df.columns
                else F.lit(None).cast("int").alias("rank_no")
            ),
        )
        for section, df in sections.items()
    ]
    return reduce(DataFrame.union, section_dfs)
