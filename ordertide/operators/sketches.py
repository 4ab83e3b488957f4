"""Bounded-memory sketches for datasets where exact computation is too expensive."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.literals import create_small_df
from ordertide.models.partials import Batches, reduce_partitions
from ordertide.operators.cleaning import Fence
from ordertide.operators.distributions import IQR_MULTIPLIER
from ordertide.schemas import DOUBLE, INT, LONG, STRING, struct
from ordertide.settings import FAN_IN, get_setting

FENCE_STEP_SCHEMA = struct(
    step_no=INT,
    column_name=STRING,
    rows_in=LONG,
    rows_removed=LONG,
    q1=DOUBLE,
    q3=DOUBLE,
    lower_fence=DOUBLE,
    upper_fence=DOUBLE,
)


def estimate_fences(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 16_384
) -> DataFrame:
    """Estimate IQR outlier fences with KLL sketches, filtering on each column in sequence.

    The quartiles have a rank error of about ``2 / sketch_size``. Each scan task builds a sketch, and
    the sketches are merged first within groups and then across groups. Row counts are exact: the pass
    that sketches a column also counts the rows that passed the previous fence.
    """
    merge_group = F.pmod(
        F.spark_partition_id(), F.lit(get_setting(df.sparkSession, FAN_IN))
    )
    row_counts, fence_stats = [], []
    for column in columns:
        values_df = df.select(
            merge_group.alias("group"), F.col(column).cast("double").alias("value")
        )
        sketches_df = values_df.groupBy("group").agg(
            F.count("*").alias("lines"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
        total_rows = F.zeroifnull(F.sum("lines"))
        quartiles_expr = F.when(
            total_rows > 0,
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit([0.25, 0.75])),
        )
        row_count, quartiles = sketches_df.agg(total_rows, quartiles_expr).collect()[0]
        q1, q3 = quartiles or (None, None)
        fence = Fence.around(column, q1, q3, IQR_MULTIPLIER)
        row_counts.append(row_count)
        fence_stats.append((q1, q3, fence.lower_fence, fence.upper_fence))
        df = df.filter(fence.holds())
    row_counts.append(df.count())
    report_rows = [
        (
            index + 1,
            column,
            row_counts[index],
            row_counts[index] - row_counts[index + 1],
            *fence_stats[index],
        )
        for index, column in enumerate(columns)
    ]
    return create_small_df(df.sparkSession, report_rows, FENCE_STEP_SCHEMA)


def estimate_distinct(
    df: DataFrame, key: str, time_span: Column, value_col: str, precision_bits: int = 13
) -> DataFrame:
    """Count rows and estimate distinct values per key and ``time_span``, with an 'all' rollup per key.

    The rollup merges the per-span HyperLogLog sketches, so the input is scanned only once.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketches_df = df.groupBy(key, time_span.cast("string").alias("span")).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg(F.xxhash64(value_col), precision_bits).alias("members"),
    )
    return (
        sketches_df.withColumn("time_span", F.explode(F.array("span", F.lit("all"))))
        .groupBy(key, "time_span")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("estimate"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Mapping[str, str], min_share: float
) -> DataFrame:
    """Return values that occur in at least ``min_share`` of the rows.

    ``columns`` maps each output ``kind`` to a column name. A tree reduction of Misra-Gries summaries
    yields at most ``2 / min_share`` candidates per column, guaranteed to include every heavy hitter.
    A second pass computes exact counts for those candidates only.
    """
    capacity = math.ceil(2 / min_share)

    def prune(counts: Counter) -> Counter:
        top_counts = counts.most_common(capacity + 1)
        threshold = top_counts[capacity][1] if len(top_counts) > capacity else 0
        return Counter(
            {
                value: count - threshold
                for value, count in top_counts
                if count > threshold
            }
        )

    def summarise(batches: Batches) -> Iterator[list[Counter]]:
        for batch in batches:
            value_counts = (
                column.drop_null().value_counts().sort("descending", "counts")
                for column in batch
            )
            top_per_column = (
                counts[: capacity + 1].to_pylist() for counts in value_counts
            )
            yield [
                prune(Counter({row["values"]: row["counts"] for row in top}))
                for top in top_per_column
            ]

    def merge(left: list[Counter], right: list[Counter]) -> list[Counter]:
        return [
            prune(left_counts + right_counts)
            for left_counts, right_counts in zip(left, right)
        ]

    summaries = reduce_partitions(df.select(*columns.values()), summarise, merge) or [
        ()
    ] * len(columns)
    candidate_cols = [
        F.when(F.col(column).isin(list(candidates)), F.col(column)).alias(kind)
        for (kind, column), candidates in zip(columns.items(), summaries)
    ]
    total_rows = df.count()
    return (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "kind", "profile_key")
        .filter(F.isnotnull("profile_key"))
        .groupBy("kind", "profile_key")
        .agg(
            F.count("*").alias("lines_estimate"),
            F.lit(total_rows).cast(LONG).alias("total_lines"),
        )
        .filter(F.try_divide("lines_estimate", "total_lines") >= min_share)
    )
