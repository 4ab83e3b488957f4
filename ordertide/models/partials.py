"""Partial aggregates computed per partition with NumPy and merged by tree reduction in Spark."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertide.settings import FAN_IN, get_setting

Summary = TypeVar("Summary")
Batches = Iterator[pa.RecordBatch]


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a two-dimensional array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def reduce_partitions(
    df: DataFrame,
    summarise: Callable[[Batches], Iterator[Summary]],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Tree-reduce the summaries yielded by each partition, or return None if there are none.

    The configured fan-in caps how many summaries any process receives, regardless of partition count.
    """

    def merge_and_serialise(summaries: Iterator[Summary]) -> Batches:
        for first in summaries:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    def deserialise(batches: Batches) -> Iterator[Summary]:
        return (
            pickle.loads(payload)
            for batch in batches
            for payload in batch["summary"].to_pylist()
        )

    def skip_empty(batches: Batches) -> Batches:
        return (batch for batch in batches if batch.num_rows)

    fan_in = get_setting(df.sparkSession, FAN_IN)
    num_partitions = df.rdd.getNumPartitions()
    partials = df.mapInArrow(
        lambda batches: merge_and_serialise(summarise(skip_empty(batches))),
        "summary binary",
    )
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partials = partials.repartition(num_partitions)
        partials = partials.mapInArrow(
            lambda batches: merge_and_serialise(deserialise(batches)), "summary binary"
        )
    summaries = [pickle.loads(row.summary) for row in partials.collect()]
    return reduce(merge, summaries) if summaries else None
