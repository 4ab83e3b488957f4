"""Exact summary statistics and chart data for numeric columns.

Most functions take *value counts*: one row per distinct ``value`` with its ``line_count``.
Pre-aggregating shrinks the table before any shuffle and removes skew from frequent values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ordertide.functions.numbers import EPSILON, bin_index, is_finite
from ordertide.operators.joins import lookup_join
from ordertide.operators.running import sum_measure, with_running_measures
from ordertide.operators.scaling import Ranges
from ordertide.settings import MAX_CHUNK_ROWS, get_setting
from ordertide.sources.scratch import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
DEFAULT_BINS = 50
DENSITY_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-100


def value_counts(
    df: DataFrame, column: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Materialise the counts of a column's finite values per key, optionally weighted by ``weight``."""
    finite_df = df.withColumn("value", F.col(column).cast("double")).filter(
        is_finite("value")
    )
    count = F.sum(weight) if weight else F.count("*")
    return materialise(finite_df.groupBy(*keys, "value").agg(count.alias("line_count")))


def column_value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute value counts for several columns in one scan, keyed by ``column_name``."""
    unpivoted_df = df.unpivot(
        [weight] if weight else [], list(columns), "column_name", "value"
    )
    return value_counts(unpivoted_df, "value", ["column_name"], weight)


def summarise(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per key.

    Quartiles are exact and linearly interpolated. They come from a distributed ranking of the
    values, because ``percentile`` would collect all of a key's values in one task.
    """
    count_measure = sum_measure(F.col("line_count"))
    overall_measures = {
        "n": count_measure,
        "value_sum": sum_measure(F.expr("value * line_count")),
    }
    ranked_df = with_running_measures(
        counts_df, keys, ["value"], {"below": count_measure}, overall_measures
    )

    def quantile_sql(probability: float) -> str:
        rank = f"(n - 1) * {probability}D"
        lower, upper = (
            f"max(IF(below <= {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    statistics = {
        "n_values": "coalesce(max(n), 0)",
        "mean": "max(value_sum / n)",
        "std": "sqrt(try_divide(sum(line_count * pow(value - value_sum / n, 2)), max(n) - 1))",
        "minimum": "min(value)",
        **{name: quantile_sql(probability) for name, probability in QUARTILES.items()},
        "maximum": "max(value)",
    }
    return ranked_df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in statistics.items())
    )


def quartiles(
    counts_df: DataFrame, keys: Sequence[str] = (), at_most: int | None = None
) -> DataFrame:
    """Compute the same quartiles as ``summarise``, using ``percentile`` if the values fit in one task.

    ``at_most`` is a known upper bound on the row count of ``counts_df``, which avoids a count job.
    """
    row_count = counts_df.count() if at_most is None else at_most
    if row_count > get_setting(counts_df.sparkSession, MAX_CHUNK_ROWS):
        return summarise(counts_df, keys).select(*keys, *QUARTILES)
    percentiles = F.percentile("value", list(QUARTILES.values()), F.col("line_count"))
    return counts_df.groupBy(*keys).agg(
        *(percentiles[i].alias(name) for i, name in enumerate(QUARTILES))
    )


def box_stats(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per key: quartiles, whiskers and outlier count."""
    quartiles_df = materialise(quartiles(counts_df, keys))
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - margin - EPSILON, F.col("q3") + margin + EPSILON
    )
    return (
        lookup_join(counts_df, quartiles_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("line_count").alias("line_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("line_count"))).alias(
                "outlier_count"
            ),
        )
    )


def histogram(
    counts_df: DataFrame, summary: Row, num_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count lines in equal-width bins between the min and max of ``summary``, including empty bins."""
    low = summary.minimum or 0.0
    high = summary.maximum or 0.0
    binned_df = counts_df.select(
        bin_index(F.col("value"), low, high, num_bins).alias("bin_no"), "line_count"
    )
    all_bins_df = counts_df.sparkSession.range(
        num_bins if low < high else 0, numPartitions=1
    )
    bin_width = (high - low) / num_bins
    bin_no = F.col("bin_no")
    return (
        binned_df.union(all_bins_df.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy("bin_no")
        .agg(F.sum("line_count").alias("line_count"))
        .select(
            "bin_no",
            F.round(low + bin_no * bin_width, 6).alias("bin_low"),
            F.round(low + (bin_no + 1) * bin_width, 6).alias("bin_high"),
            "line_count",
        )
    )


def density_curve(
    counts_df: DataFrame, summary: Row, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate, using Scott's rule for the bandwidth.

    Returns no rows if there are fewer than two distinct values.
    """
    if summary.minimum == summary.maximum:
        counts_df = counts_df.limit(0)
        low = 0.0
        step = 1.0
        bandwidth = 1.0
    else:
        low = summary.minimum
        step = (summary.maximum - summary.minimum) / (num_points - 1)
        bandwidth = summary.std * summary.n_values**-0.2
    grid_point = low + F.col("point_no") * step
    distance = (grid_point - F.col("value")) / bandwidth
    kernel_sum = F.sum(F.col("line_count") * F.exp(-0.5 * distance * distance))
    density = kernel_sum / (summary.n_values * bandwidth * math.sqrt(math.tau))
    return (
        counts_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .groupBy("point_no")
        .agg(
            F.when(density >= NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("density")
        )
        .select(
            "point_no",
            grid_point.alias("value"),
            F.lit(bandwidth).alias("bandwidth"),
            "density",
        )
    )


def grid_histogram(
    df: DataFrame,
    axes: Mapping[str, str],
    weight: str | None = None,
    ranges: Ranges | None = None,
    num_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Count lines per grid cell, as a bounded-size alternative to a scatter plot.

    ``axes`` maps each output bin column to its source column, which must contain finite values.
    """
    ranges = ranges or Ranges.fit(df, axes.values())
    bin_columns = [
        bin_index(F.col(column), *ranges.bounds[column], num_bins).alias(name)
        for name, column in axes.items()
    ]
    return df.groupBy(*bin_columns).agg(
        (F.sum(weight) if weight else F.count("*")).alias("line_count")
    )
