"""Row indexing, time-based splits, top-N selection and sampling."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.literals import struct_array
from ordertide.functions.numbers import in_hash_fraction
from ordertide.operators.inspection import measure_uncompressed_bytes
from ordertide.operators.running import line_count, with_running_measures
from ordertide.operators.skew import SkewSample
from ordertide.schemas import LONG, TIMESTAMP_NTZ, EVENT_TIME_ORDER, struct
from ordertide.settings import BROADCAST_BYTES, get_setting
from ordertide.sources.scratch import materialise

# Cumulative fraction of rows at which each split ends; the remainder is the test split.
TRAIN_TEST_SPLIT = {"train": 0.8}
TRAIN_VALIDATION_TEST_SPLIT = {"train": 0.7, "validation": 0.85}

_POSITION_SCHEMA = struct(order_ts=TIMESTAMP_NTZ, line_id=LONG)
# Limit the sorted runs per file, because the range join compares each row with every run in its file.
_MAX_RUNS = 128


def with_row_index(
    df: DataFrame,
    order: Sequence[str] = EVENT_TIME_ORDER,
    sample: SkewSample | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a contiguous, zero-based ``row_index`` and the total row count as ``row_total``."""
    prior = {"row_index": line_count()}
    overall = {"row_total": line_count()}
    return with_running_measures(
        df, [], order, prior, overall, sample=sample, source=source
    )


def split_by_time(
    df: DataFrame,
    scheme: Mapping[str, float],
    sample: SkewSample | None = None,
    source: DataFrame | None = None,
    is_parquet: bool = False,
) -> DataFrame:
    """Add ``row_index`` and ``split``. Split boundaries are rounded down and may fall within a day.

    Existing ``row_index`` and ``row_total`` columns are reused if both are present. Set ``is_parquet``
    when ``df`` is read directly from Parquet, so a table stored in time order can avoid a full shuffle.
    """
    if (
        is_parquet
        and (sample := sample or SkewSample.of(df, EVENT_TIME_ORDER)).is_large
    ):
        df = _with_parquet_row_index(df, sample)
    index = F.col("row_index")
    total = F.col("row_total")
    split_cases = [
        F.when(index < F.floor(total * fraction), name)
        for name, fraction in scheme.items()
    ]
    is_indexed = {"row_index", "row_total"} <= set(df.columns)
    indexed_df = (
        df if is_indexed else with_row_index(df, EVENT_TIME_ORDER, sample, source)
    )
    return indexed_df.withColumn("split", F.coalesce(*split_cases, F.lit("test"))).drop(
        "row_total"
    )


@dataclass(frozen=True)
class TimeCuts:
    """Boundaries of time-based splits, used to assign splits without the shuffle that row indexing needs."""

    first_line_after: Mapping[float, tuple]

    @classmethod
    def find(cls, df: DataFrame, *schemes: Mapping[str, float]) -> "TimeCuts":
        """Find the boundaries by counting rows per chunk and sorting only the chunks that contain one."""
        df = df.select(*EVENT_TIME_ORDER)
        chunks = SkewSample.of(df, EVENT_TIME_ORDER).pieces([], EVENT_TIME_ORDER)
        df = chunks.assign(df, "piece") if chunks else df.withColumn("piece", F.lit(0))
        chunk_sizes = sorted(df.groupBy("piece").count().collect())
        if not chunk_sizes:
            return cls({})
        *offsets, total = accumulate((size for _, size in chunk_sizes), initial=0)
        positions = {}
        for fraction in (
            fraction for scheme in schemes for fraction in scheme.values()
        ):
            rank = math.floor(total * fraction)
            index = bisect_right(offsets, rank) - 1
            positions[fraction] = (chunk_sizes[index].piece, rank - offsets[index] + 1)
        chunk_ids, row_numbers = zip(*positions.values())
        row_number = F.row_number().over(
            Window.partitionBy("piece").orderBy(*EVENT_TIME_ORDER)
        )
        ranked_df = df.filter(F.col("piece").isin(*chunk_ids)).withColumn(
            "place", row_number
        )
        sort_keys = {
            row[-2:]: row[:-2]
            for row in ranked_df.filter(F.col("place").isin(*row_numbers)).collect()
        }
        return cls(
            {fraction: sort_keys[position] for fraction, position in positions.items()}
        )

    def split_name(self, scheme: Mapping[str, float]) -> Column:
        cutoffs = struct_array(
            map(self.first_line_after.get, scheme.values()), _POSITION_SCHEMA
        )
        split_cases = [
            F.when(F.struct(*EVENT_TIME_ORDER) < cutoffs[i], name)
            for i, name in enumerate(scheme)
        ]
        return F.coalesce(*split_cases, F.lit("test"))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def split_summary(df: DataFrame, keys: Sequence[str] = ("split",)) -> DataFrame:
    """Return the row count, total quantity, and first and last order line of each split."""
    first = F.min(F.struct(*EVENT_TIME_ORDER))
    last = F.max(F.struct(*EVENT_TIME_ORDER))
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.sum("order_quantity").alias("total_quantity"),
        first["order_ts"].cast("date").alias("first_date"),
        last["order_ts"].cast("date").alias("last_date"),
        first["line_id"].alias("first_line_id"),
        last["line_id"].alias("last_line_id"),
    )


def top_n_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
    keys: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Return the top ``n`` rows per key, with ``rank_col`` placed after the key columns.

    Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    if not keys:
        df = df.orderBy(*order).limit(n)
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    non_key_cols = [name for name in df.columns if name not in keys]
    rank = (F.col(rank_col) + (start - 1)).alias(rank_col)
    return ranked_df.filter(F.col(rank_col) <= n).select(*keys, rank, *non_key_cols)


def sample_exactly(
    df: DataFrame, size: int, seed: int, key: str = "line_id"
) -> DataFrame:
    """Return a uniform sample of ``size`` rows (all rows if there are fewer), regardless of partitioning.

    Selects the rows with the lowest seeded hash of the unique ``key``. A hash threshold first filters
    the table to slightly more than the sample size, so that tasks do not each emit ``size`` rows.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    fraction = (size + 6 * math.sqrt(size) + 6) / max(1, df.count())
    while fraction < 1:
        candidates_df = df.filter(in_hash_fraction(key_hash, fraction))
        if candidates_df.count() >= size:
            return candidates_df.orderBy(key_hash, key).limit(size)
        fraction *= 2
    return df.orderBy(key_hash, key).limit(size)


def _with_parquet_row_index(df: DataFrame, sample: SkewSample) -> DataFrame:
    """Add a row index to a Parquet table, shuffling only its sort keys and file positions.

    Within a run of consecutive rows, the global index and the file position differ by a constant
    offset. A table that is not stored as a small number of such runs is returned unchanged.
    """
    position_cols = {
        "_file": F.xxhash64("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    positioned_df = df.withColumns(position_cols)
    indexed_df = with_row_index(
        positioned_df.select(*EVENT_TIME_ORDER, *position_cols),
        EVENT_TIME_ORDER,
        sample,
        df,
    )
    runs = indexed_df.groupBy(
        F.expr("_file AS _run_file"), F.expr("row_index - _row AS _shift"), "row_total"
    )
    runs = materialise(
        runs.agg(
            *map(F.expr, ["min(_row) _first", "max(_row) _last", "count(*) _size"])
        )
    )
    files_df = runs.groupBy("_run_file").agg(
        F.expr(
            f"count(*) > {_MAX_RUNS} OR any(_size != _last - _first + 1) AS is_scattered"
        )
    )
    can_broadcast = measure_uncompressed_bytes(runs) <= get_setting(
        df.sparkSession, BROADCAST_BYTES
    )
    if not (can_broadcast and files_df.filter("is_scattered").isEmpty()):
        return df
    joined_df = positioned_df.join(
        F.broadcast(runs), F.expr("_file = _run_file AND _row BETWEEN _first AND _last")
    )
    return joined_df.select(
        *df.columns, F.expr("_row + _shift AS row_index"), "row_total"
    )
