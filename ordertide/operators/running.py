"""Skew-tolerant running aggregates per key.

A plain window sends all rows of a key to one task. Here, each hot key is split into consecutive
chunks and the window runs within each chunk. The carry-over from earlier chunks comes from a single
pre-aggregation pass that yields one row per chunk. The input rows are shuffled only once.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.literals import struct_array
from ordertide.operators.skew import HotKeyChunks, SkewSample, TabledPieces
from ordertide.sources.scratch import materialise

_CHUNK_COLUMN = "_piece"
_CARRY_COLUMN = "_carried"
_INITIAL_STATE_COLUMN = "_opening"


@dataclass(frozen=True)
class Measure:
    """A per-row value with its Spark aggregate, two-operand SQL merge template and Python reducer."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: str
    fold: Callable[[Iterable], Any]


@dataclass(frozen=True)
class RunningAggregate:
    """Running measures per ``keys`` within a group of rows.

    ``opening`` is the initial state, with at most one row per group and key. It holds the ``prior``
    measures of the rows preceding the group, and ``overall`` measures that override the group's own.
    """

    keys: Sequence[str]
    opening: DataFrame
    prior: Mapping[str, Measure]
    overall: Mapping[str, Measure] = field(default_factory=dict)


def sum_measure(value: Column) -> Measure:
    """Return a sum measure, which is 0 for empty input."""
    return Measure(value, F.sum, "coalesce({}, 0) + coalesce({}, 0)", sum)


def line_count() -> Measure:
    return sum_measure(F.expr("1L"))


def max_measure(value: Column) -> Measure:
    """Return a maximum measure, which is null for empty input."""
    return Measure(value, F.max, "greatest({}, {})", max)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate the measures per key. The result can be used as the ``opening`` state for later rows."""
    return df.groupBy(*keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )


def of_subtotals(measures: Mapping[str, Measure]) -> dict[str, Measure]:
    """Return equivalent measures for rows pre-aggregated by ``aggregate_by_key``."""
    return {
        name: Measure(F.col(name), m.aggregate, m.combine, m.fold)
        for name, m in measures.items()
    }


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[RunningAggregate],
    num_partitions: int | None = None,
    in_turn: bool = False,
) -> DataFrame:
    """Add several running aggregates with a single shuffle. Each may reference earlier ones.

    Each group must fit in one task, and the ``order`` columns must not contain nulls.

    Without ``num_partitions``, Spark sizes partitions by compressed bytes, while the sorts need many
    times that much memory. Set ``in_turn`` when the last group column holds consecutive integers: groups
    are then assigned to the ``num_partitions`` partitions round-robin, whereas hash partitioning would
    give some partitions several groups and leave others empty.
    """
    specs_by_state_col = {
        f"{_INITIAL_STATE_COLUMN}_{i}": spec for i, spec in enumerate(aggregates)
    }
    for state_col, spec in specs_by_state_col.items():
        state_struct = F.struct(*spec.prior, *spec.overall).alias(state_col)
        df = df.unionByName(
            spec.opening.select(*group_cols, *spec.keys, state_struct),
            allowMissingColumns=True,
        )
    if num_partitions is None:
        df = df.repartition(*group_cols)
    else:
        df = (
            df.repartitionById(num_partitions, group_cols[-1])
            if in_turn
            else df.repartition(num_partitions, *group_cols)
        )
    is_data_row = F.isnotnull(order[0])
    for state_col, spec in specs_by_state_col.items():
        state, window = F.col(state_col), Window.partitionBy(
            *group_cols, *spec.keys
        ).orderBy(*order)
        prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        measure_cols = {
            name: measure.aggregate(
                F.when(is_data_row, measure.value).otherwise(state[name])
            ).over(prior_window)
            for name, measure in spec.prior.items()
        }
        for name, measure in spec.overall.items():
            group_total = measure.aggregate(F.when(is_data_row, measure.value)).over(
                full_window
            )
            measure_cols[name] = F.coalesce(
                F.max(state[name]).over(full_window), group_total
            )
        filled_cols = {
            name: F.expr(measure.combine.format("NULL", name))
            for name, measure in spec.prior.items()
        }
        df = (
            df.withColumns(measure_cols)
            .filter(state.isNull())
            .drop(state_col)
            .withColumns(filled_cols)
        )
    return df


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    prior: Mapping[str, Measure] | None = None,
    overall: Mapping[str, Measure] | None = None,
    opening: DataFrame | None = None,
    sample: SkewSample | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``prior`` measures over a key's strictly preceding rows and ``overall`` ones over all its rows.

    The ``order`` columns must not contain nulls. ``opening`` is the initial state: the keys and
    ``prior`` measures of rows that precede ``df``. ``df`` is scanned several times, so it should be
    cheap to read; passing a ``sample`` of it saves two scans. If ``source`` provides the same rows
    before expensive columns were added, ``df`` is scanned only once.
    """
    prior, overall = prior or {}, overall or {}
    scan_df = df if source is None else source
    chunks = (sample or SkewSample.of(scan_df, [*keys, *order])).pieces(keys, order)
    partition_cols = [*keys, *([_CHUNK_COLUMN] if chunks else [])]
    value_cols = {name: measure.value for name, measure in {**prior, **overall}.items()}

    def assign_chunks(input_df: DataFrame) -> DataFrame:
        return chunks.assign(input_df, _CHUNK_COLUMN) if chunks else input_df

    def prepare_input(input_df: DataFrame) -> DataFrame:
        input_df = input_df.withColumns(value_cols)
        if opening is not None:
            # Initial state rows have null order columns, so they sort first within their key.
            state_df = opening.select(
                *keys, *prior, F.lit(True).alias(_INITIAL_STATE_COLUMN)
            )
            input_df = input_df.unionByName(state_df, allowMissingColumns=True)
        return assign_chunks(input_df)

    scan_df = prepare_input(scan_df)
    if source is None:
        df = scan_df
    elif partition_cols and opening is None and not isinstance(chunks, TabledPieces):
        # The values derive from other columns, so add them after repartitioning to reduce shuffle size.
        df = assign_chunks(df).repartition(*partition_cols).withColumns(value_cols)
    else:
        df = prepare_input(df)
    if isinstance(chunks, TabledPieces):
        df = _with_carry_rows(df, scan_df, keys, prior, overall)

    window = Window.partitionBy(*partition_cols).orderBy(*order)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_df = df.withColumns(
        {
            name: measure.aggregate(name).over(prior_window)
            for name, measure in prior.items()
        }
        | {
            name: measure.aggregate(name).over(full_window)
            for name, measure in overall.items()
        }
    )
    if has_inline_carry := isinstance(chunks, HotKeyChunks):
        windowed_df = windowed_df.withColumn(
            _CARRY_COLUMN, _carried(scan_df, chunks, prior, overall)
        )
    if _INITIAL_STATE_COLUMN in df.columns:
        windowed_df = windowed_df.filter(F.isnull(_INITIAL_STATE_COLUMN))

    def apply_carry(name: str) -> Column:
        template = prior[name].combine if name in prior else "coalesce({}, {})"
        return F.expr(
            template.format(
                f"{_CARRY_COLUMN}.{name}" if has_inline_carry else "NULL", name
            )
        )

    result_cols = {name: apply_carry(name) for name in (*prior, *overall)}
    return windowed_df.withColumns(result_cols).drop(
        _CHUNK_COLUMN, _CARRY_COLUMN, _INITIAL_STATE_COLUMN
    )


def _with_carry_rows(
    df: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    prior: Mapping[str, Measure],
    overall: Mapping[str, Measure],
) -> DataFrame:
    """Union in one row per chunk with the carry-over from its key's other chunks, avoiding a join."""
    subtotals = source.dropna(subset=_CHUNK_COLUMN).groupBy(*keys, _CHUNK_COLUMN)
    subtotals = subtotals.agg(
        *(m.aggregate(name).alias(name) for name, m in {**prior, **overall}.items())
    )
    full_window = Window.partitionBy(*keys)
    prior_window = full_window.orderBy(_CHUNK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = subtotals.withColumns(
        {
            name: measure.aggregate(name).over(prior_window)
            for name, measure in prior.items()
        }
        | {
            name: measure.aggregate(name).over(full_window)
            for name, measure in overall.items()
        }
    )
    # The carry row's overall measures already include the chunk's own rows, so avoid double counting.
    df = df.withColumns(
        {name: F.when(F.isnull(_CHUNK_COLUMN), F.col(name)) for name in overall}
    )
    return df.unionByName(
        materialise(carry_df).withColumn(_INITIAL_STATE_COLUMN, F.lit(True)),
        allowMissingColumns=True,
    )


def _carried(
    df: DataFrame,
    chunks: HotKeyChunks,
    prior: Mapping[str, Measure],
    overall: Mapping[str, Measure],
) -> Column:
    """Return a struct of the carry-over from the key's other chunks, or null if the key is not chunked."""
    measures = {**prior, **overall}
    subtotals = (
        df.filter(chunks.may_be_heavy)
        .groupBy(_CHUNK_COLUMN)
        .agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
    )
    totals_by_chunk = {row[_CHUNK_COLUMN]: row.asDict() for row in subtotals.collect()}
    carry_rows = []
    for chunk_ids in chunks.by_key:
        columns = []
        for name, measure in measures.items():
            running = _prefix_scan(
                [totals_by_chunk.get(chunk_id, {}).get(name) for chunk_id in chunk_ids],
                measure,
            )
            columns.append(
                running[:-1] if name in prior else running[-1:] * len(chunk_ids)
            )
        carry_rows.extend(zip(*columns))
    return F.get(struct_array(carry_rows, subtotals.schema[1:]), F.col(_CHUNK_COLUMN))


def _prefix_scan(values: list, measure: Measure) -> list:
    """Aggregate every prefix of ``values``, starting with the empty one. Nulls are ignored, as in SQL."""

    def combine(*pair: Any) -> Any:
        non_null = [value for value in pair if value is not None]
        return measure.fold(non_null) if non_null else None

    return list(accumulate([None, *values], combine))
