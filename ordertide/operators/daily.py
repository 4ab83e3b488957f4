"""Gap-free daily demand series, with lags and rolling statistics.

Lines are aggregated by day before any window function runs. A series therefore has one row per
calendar day, regardless of input size or key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.dates import to_day
from ordertide.operators.joins import lookup_join

LAG_DAYS = (7, 14, 30)
ROLLING_MEAN_DAYS = (7, 30)
ROLLING_STD_DAYS = (7,)


def daily_totals(
    sales: DataFrame, keys: Sequence[str] = (), timestamp_col: str = "order_ts"
) -> DataFrame:
    """Compute ``daily_demand`` for each key and ``order_date`` with at least one sale."""
    grouped = sales.groupBy(*keys, to_day(timestamp_col).alias("order_date"))
    return grouped.agg(F.sum("order_quantity").alias("daily_demand"))


def merge_daily_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge two tables of daily totals by summing demand per date."""
    grouped = (
        existing_df.select("order_date", "daily_demand")
        .unionByName(new_df)
        .groupBy("order_date")
    )
    return grouped.agg(F.sum("daily_demand").alias("daily_demand"))


def fill_missing_dates(totals_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill each series' missing dates with zero demand and add the cumulative ``demand_to_date``.

    Each date with a sale is exploded over the gap that follows it, which avoids a calendar join.
    """
    order_date = F.col("order_date")
    window = Window.partitionBy(*keys).orderBy("order_date")
    gaps_df = totals_df.withColumns(
        {
            "idle_days": F.zeroifnull(
                F.datediff(F.lead(order_date).over(window), order_date) - 1
            ),
            "demand_to_date": F.sum("daily_demand").over(window),
        }
    )
    return gaps_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "idle_days"))
    ).select(
        *keys,
        F.date_add(order_date, "offset").alias("order_date"),
        F.when(F.col("offset") == 0, F.col("daily_demand"))
        .otherwise(0)
        .alias("daily_demand"),
        "demand_to_date",
    )


def demand_series(
    totals_df: DataFrame,
    keys: Sequence[str] = (),
    point_in_time: bool = False,
    lag_days: Sequence[int] = LAG_DAYS,
    mean_days: Sequence[int] = ROLLING_MEAN_DAYS,
    std_days: Sequence[int] = ROLLING_STD_DAYS,
) -> DataFrame:
    """Fill date gaps in ``daily_totals`` and add lags, rolling means and rolling standard deviations.

    Rolling frames end on the current day, or on the previous day with ``point_in_time``. They
    are built from lags because Spark recomputes a sliding frame aggregate for every row.
    """
    window = Window.partitionBy(*keys).orderBy("order_date")
    end_offset = 1 if point_in_time else 0

    def lag_demand(days: int) -> Column:
        return F.lag("daily_demand", days).over(window)

    def frame_size(days: int) -> Column:
        return F.least(F.row_number().over(window) - end_offset, F.lit(days))

    def rolling_mean(days: int) -> Column:
        end_total, start_total = (
            F.lag("demand_to_date", end_offset + lag, 0).over(window)
            for lag in (0, days)
        )
        return F.try_divide(end_total - start_total, frame_size(days))

    def rolling_std(days: int) -> Column:
        # Shift by the frame's last value to avoid catastrophic cancellation; constant demand gives exactly 0.
        last_value, *earlier_values = (
            lag_demand(end_offset + lag) for lag in range(days)
        )
        deltas = [
            F.zeroifnull(value - last_value).cast("double") for value in earlier_values
        ]
        n = frame_size(days)
        sum_of_squares = sum(delta * delta for delta in deltas) - sum(deltas) ** 2 / n
        return F.when(n > 1, F.sqrt(sum_of_squares / (n - 1)))

    columns = {f"lag_{days}": lag_demand(days) for days in lag_days}
    columns |= {f"rolling_{days}_avg": rolling_mean(days) for days in mean_days}
    columns |= {f"rolling_{days}_std": rolling_std(days) for days in std_days}
    return (
        fill_missing_dates(totals_df, keys).withColumns(columns).drop("demand_to_date")
    )


def with_daily_columns(
    lines: DataFrame, series_df: DataFrame, timestamp_col: str = "order_ts"
) -> DataFrame:
    """Join a materialised daily series to the lines on order date."""
    return lookup_join(
        lines.withColumn("order_date", to_day(timestamp_col)), series_df, ["order_date"]
    )


def drop_warm_up(lines: DataFrame) -> DataFrame:
    """Drop lines in the warm-up period, where the longest lag is still null."""
    return lines.filter(F.isnotnull(f"lag_{max(LAG_DAYS)}"))


def after_warm_up(sales: DataFrame) -> Column:
    """Return a predicate equivalent to ``drop_warm_up`` for sales that have no lag columns yet."""
    order_date = to_day("order_ts")
    first_date = F.lit(sales.agg(F.min(order_date)).collect()[0][0]).cast("date")
    return F.datediff(order_date, first_date) >= max(LAG_DAYS)
