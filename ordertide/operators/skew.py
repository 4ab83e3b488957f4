"""Detect hot keys that are too large for one task and split them into ordered chunks.

Sampling only determines the chunk boundaries. Every row is processed, and results do not depend on
the boundaries. A small number of boundaries is inlined in the query plan as a literal. Larger sets
stay in DataFrames, so that neither driver memory nor plan size grows with the data.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.functions.literals import create_small_df, struct_array
from ordertide.functions.numbers import in_hash_fraction
from ordertide.operators.inspection import measure_uncompressed_bytes
from ordertide.settings import (
    BROADCAST_BYTES,
    INLINE_CHUNKS,
    MAX_CHUNK_ROWS,
    MIN_CHUNK_ROWS,
    get_setting,
)
from ordertide.sources.scratch import materialise

SAMPLES_PER_CHUNK = 32

_SHORT_SEARCH_THRESHOLD = 4
# A window buffers its chunk twice, so cap chunks at this size as long as their boundaries can be inlined.
_LARGE_CHUNK_ROWS = 250_000


@dataclass(frozen=True)
class HotKeyChunks:
    """Contiguous chunks of the hot keys' rows, with few enough boundaries to inline in the plan.

    ``starts`` holds the sorted lower bounds (key and order values) of the chunks, and ``by_key``
    each hot key's chunk IDs. ``may_be_heavy`` is a cheap pre-filter that uses only the key columns.
    """

    keys: Sequence[str]
    schema: StructType
    starts: list[tuple]
    by_key: list[range]
    may_be_heavy: Column

    @property
    def count(self) -> int:
        return len(self.starts)

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's chunk ID as column ``name``, which is null for keys that are not split."""
        rows = rows.withColumns(
            {
                "_starts": struct_array(self.starts, self.schema),
                name: F.when(self.may_be_heavy, 0),
            }
        )
        rows = _binary_search(rows, self.schema.names, name, len(self.starts))
        return rows.withColumn(
            name, F.when(_build_key_match_condition(self.keys, name), F.col(name))
        ).drop("_starts")


@dataclass(frozen=True)
class TabledPieces:
    """Any number of chunks, with boundaries stored as a search tree of one small DataFrame per level."""

    keys: Sequence[str]
    columns: Sequence[str]
    fan_out: int
    root: DataFrame
    levels: list[tuple[DataFrame, bool]]
    count: int

    @classmethod
    def of(cls, bounds_df: DataFrame, keys: Sequence[str]) -> "TabledPieces | None":
        """Build the tree from the sorted boundaries, flagging the levels small enough to broadcast."""
        spark = bounds_df.sparkSession
        columns = bounds_df.columns
        bounds_df = materialise(
            bounds_df.withColumn(
                "_number", F.row_number().over(Window.orderBy(*columns)) - 1
            )
        )
        count = bounds_df.count()
        size_bytes = measure_uncompressed_bytes(bounds_df)
        fan_out = get_setting(spark, INLINE_CHUNKS)
        levels, stride = [], 1
        while stride < max(count, 2):
            by_node = bounds_df.filter(f"_number % {stride} = 0").groupBy(
                F.expr(f"int(_number DIV {stride * fan_out}) AS _node")
            )
            level_df = by_node.agg(
                F.sort_array(F.collect_list(F.struct(*columns))).alias("_starts")
            )
            levels.insert(
                0,
                (
                    materialise(level_df),
                    size_bytes / stride <= get_setting(spark, BROADCAST_BYTES),
                ),
            )
            stride *= fan_out
        return (
            cls(
                keys,
                columns,
                fan_out,
                levels[0][0].select("_starts"),
                levels[1:],
                count,
            )
            if count
            else None
        )

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's chunk ID as column ``name``, which is null for keys that are not split."""

        def find_child_node(rows: DataFrame) -> DataFrame:
            rows = _binary_search(
                rows.withColumn(name, F.lit(0)), self.columns, name, self.fan_out
            )
            return rows.withColumn("_node", F.expr(f"_node * {self.fan_out} + {name}"))

        root_bounds = struct_array(
            self.root.first()[0], self.root.schema[0].dataType.elementType
        )
        rows = find_child_node(
            rows.withColumns({"_node": F.lit(0), "_starts": root_bounds})
        )
        for level_df, can_broadcast in self.levels:
            rows = rows.drop("_starts")
            if can_broadcast:
                rows = rows.join(F.broadcast(level_df), "_node", "left")
            else:
                # A node spans many chunks, so salt the join key to spread its rows over as many tasks.
                salted_df = rows.withColumn(
                    "_salt", F.pmod(F.hash(*self.columns), F.lit(self.fan_out))
                )
                replicated_df = level_df.withColumn(
                    "_salt", F.explode(F.sequence(F.lit(0), F.lit(self.fan_out - 1)))
                )
                rows = salted_df.join(replicated_df, ["_node", "_salt"], "left").drop(
                    "_salt"
                )
            rows = find_child_node(rows)
        chunk_id = F.when(_build_key_match_condition(self.keys, name), F.col("_node"))
        return rows.withColumn(name, chunk_id).drop("_starts", "_node")


@dataclass(frozen=True)
class SkewSample:
    """A sample of about ``SAMPLES_PER_CHUNK`` rows per task-sized chunk: a list if small, else a DataFrame.

    One sample can be reused for any keys and ordering among its columns, on the table or a subset of it.
    ``tasks`` is the number of tasks the table needs, or None if it fits in a single task.
    """

    rows: list[Row] | DataFrame
    schema: StructType
    tasks: int | None = None

    @property
    def is_large(self) -> bool:
        return self.tasks is not None

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[Column | str]) -> "SkewSample":
        df = df.select(*columns)
        spark, total_rows = df.sparkSession, df.count()
        target_rows = total_rows / (2 * spark.sparkContext.defaultParallelism)
        soft_max_rows = max(
            _LARGE_CHUNK_ROWS,
            total_rows // max(1, get_setting(spark, INLINE_CHUNKS)) + 1,
        )
        max_rows = min(soft_max_rows, get_setting(spark, MAX_CHUNK_ROWS))
        chunk_rows = max(min(target_rows, max_rows), get_setting(spark, MIN_CHUNK_ROWS))
        num_tasks = (
            math.ceil(total_rows / chunk_rows) if total_rows > max_rows else None
        )
        if total_rows < 2 * chunk_rows:
            return cls([], df.schema, num_tasks)
        sample_df = df.sample(min(1.0, SAMPLES_PER_CHUNK / chunk_rows), seed=0)
        can_collect = total_rows / chunk_rows <= get_setting(spark, INLINE_CHUNKS)
        return cls(
            sample_df.collect() if can_collect else materialise(sample_df),
            df.schema,
            num_tasks,
        )

    def heavy_keys(self, keys: Sequence[str]) -> dict[tuple, int]:
        """Return the hot keys that need multiple tasks, mapped to their estimated task counts.

        For a large table, only the most frequent keys are returned; Spark's own skew handling splits the rest.
        """
        if isinstance(self.rows, list):
            counts = Counter(self._values(keys)).items()
        else:
            max_keys = get_setting(self.rows.sparkSession, INLINE_CHUNKS)
            top_keys = (
                self.rows.groupBy(*keys).count().orderBy(F.desc("count")).take(max_keys)
            )
            counts = [(row[:-1], row[-1]) for row in top_keys]
        return {
            key: n // SAMPLES_PER_CHUNK
            for key, n in counts
            if n >= 2 * SAMPLES_PER_CHUNK
        }

    def pieces(
        self, keys: Sequence[str], order: Sequence[str]
    ) -> HotKeyChunks | TabledPieces | None:
        """Split each hot key into chunks along ``order``, or return None if there are no hot keys.

        Empty ``keys`` treats the whole table as one key. Boundaries use all the order columns, so
        rows that tie on the first one are still distributed. The lower bound of a key's first chunk
        has null order values, which sort before all its rows.
        """
        if isinstance(self.rows, list):
            return self._listed_pieces(keys, order)
        key_window = Window.partitionBy(*keys)
        ranked_df = self.rows.withColumns(
            {
                "_rank": F.row_number().over(key_window.orderBy(*order)) - 1,
                "_samples": F.count("*").over(key_window),
            }
        )
        split_points_df = ranked_df.filter(
            f"_samples >= {2 * SAMPLES_PER_CHUNK} AND _rank % {SAMPLES_PER_CHUNK} = 0"
        )
        bounds_df = split_points_df.selectExpr(
            *keys, *(f"IF(_rank > 0, {name}, NULL) AS {name}" for name in order)
        )
        return TabledPieces.of(bounds_df, keys)

    def _listed_pieces(
        self, keys: Sequence[str], order: Sequence[str]
    ) -> HotKeyChunks | None:
        hot_keys = self.heavy_keys(keys)
        columns = [*keys, *order]
        if not hot_keys:
            return None
        hot_rows = (
            row for row in self._values(columns) if row[: len(keys)] in hot_keys
        )
        bounds, chunk_ids_by_key = [], []
        for key, key_rows in groupby(
            sorted(hot_rows, key=_nulls_first_sort_key), lambda r: r[: len(keys)]
        ):
            first_chunk_id = len(bounds)
            bounds.append((*key, *[None] * len(order)))
            bounds.extend(list(key_rows)[SAMPLES_PER_CHUNK::SAMPLES_PER_CHUNK])
            chunk_ids_by_key.append(range(first_chunk_id, len(bounds)))

        hot_key_filter = F.lit(True)
        for name, values in zip(keys, zip(*hot_keys)):
            is_hot_value = F.col(name).isin(
                sorted({value for value in values if value is not None})
            )
            hot_key_filter &= (
                (is_hot_value | F.isnull(name)) if None in values else is_hot_value
            )
        schema = StructType([self.schema[name] for name in columns])
        return HotKeyChunks(keys, schema, bounds, chunk_ids_by_key, hot_key_filter)

    def _values(self, columns: Sequence[str]) -> list[tuple]:
        indices = [self.schema.names.index(name) for name in columns]
        return [tuple(row[index] for index in indices) for row in map(tuple, self.rows)]


def with_range_bucket(
    rows: DataFrame, order: Sequence[str], num_buckets: int, name: str
) -> DataFrame:
    """Assign each row to one of ``num_buckets`` contiguous range buckets of roughly equal size.

    Boundaries come from a hash-based sample, so the same rows always produce the same boundaries.
    """
    sort_keys_df = rows.select(*order)
    min_bound = (None,) * len(order)
    schema = sort_keys_df.schema.toNullable()
    fraction = 4 * SAMPLES_PER_CHUNK * num_buckets / max(1, sort_keys_df.count())
    sample_df = sort_keys_df.filter(
        in_hash_fraction(F.xxhash64(*order), fraction)
    ).distinct()
    if num_buckets <= get_setting(rows.sparkSession, INLINE_CHUNKS):
        sample = sorted(sample_df.collect(), key=_nulls_first_sort_key)
        split_points = (
            [
                sample[len(sample) * bucket // num_buckets]
                for bucket in range(1, num_buckets)
            ]
            if sample
            else []
        )
        return HotKeyChunks(
            (), schema, [min_bound, *split_points], [], F.lit(True)
        ).assign(rows, name)
    bucketed_df = sample_df.withColumn(
        "_run", F.ntile(num_buckets).over(Window.orderBy(*order))
    ).filter("_run > 1")
    split_points = (
        bucketed_df.groupBy("_run")
        .agg(F.min(F.struct(*order)).alias("first"))
        .select("first.*")
    )
    bounds_df = split_points.union(
        create_small_df(rows.sparkSession, [min_bound], schema)
    )
    return TabledPieces.of(bounds_df, ()).assign(rows, name)


def _binary_search(
    rows: DataFrame, columns: Sequence[str], index_col: str, num_bounds: int
) -> DataFrame:
    """Advance ``index_col`` to the last boundary in ``_starts`` that sorts at or before the row.

    Each search step is a separate projection, so that the search stays in generated code. A filter
    on ``index_col`` pushed down through these projections would triple in size at each step, so a
    long search ends with a single-element explode that blocks predicate pushdown.
    """
    rows = rows.withColumn("_position", F.struct(*columns))
    for power in reversed(range((num_bounds - 1).bit_length())):
        probe_index = f"{index_col} + {1 << power}"
        rows = rows.withColumn(
            index_col,
            F.expr(
                f"IF(get(_starts, {probe_index}) <= _position, {probe_index}, {index_col})"
            ),
        )
    if num_bounds > _SHORT_SEARCH_THRESHOLD:
        rows = rows.withColumn(index_col, F.explode(F.array(index_col)))
    return rows.drop("_position")


def _build_key_match_condition(keys: Sequence[str], index_col: str) -> Column:
    return F.expr(
        " AND ".join(
            ["TRUE", *(f"get(_starts, {index_col}).{key} <=> {key}" for key in keys)]
        )
    )


def _nulls_first_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
