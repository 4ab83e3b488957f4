"""Write a stream to a store with exactly-once semantics, and replay historical tables as streams."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.inspection import fingerprint
from ordertide.operators.preparation import filter_valid_sales
from ordertide.operators.skew import with_range_bucket
from ordertide.schemas import ARRIVAL_ORDER
from ordertide.settings import REPLAY_BATCH_ROWS, is_local, get_setting
from ordertide.sources.files import (
    READ_ALL_FILES_OPTIONS,
    exists,
    list_folder,
    move_path,
    read_marker,
    write_marker,
)
from ordertide.sources.scratch import materialise, scratch_scope
from ordertide.sources.store import Store

MIN_REPLAY_BATCHES = 3
REPLAY_BATCH_COLUMN = "delivery"

# Duplicates can arrive arbitrarily late, so state never expires and must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

TableChanges = Mapping[str, DataFrame]


def deduplicate_sales(feed_df: DataFrame) -> DataFrame:
    """Filter a streaming feed to valid sales and deduplicate on ``line_id``."""
    return filter_valid_sales(feed_df).dropDuplicates(["line_id"])


def start_query(
    stream_df: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame], TableChanges],
    interval: str | None = None,
    output_mode: str = "append",
    on_read: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits ``compute_changes(batch_df)`` for every micro-batch.

    Each commit is tagged with its batch ID, so a batch that Spark retries after a restart is not
    applied twice. With a trigger ``interval`` such as '1 minute' the query runs until stopped;
    otherwise it processes all available data and terminates. ``on_read`` transforms each batch
    before it is materialised, while the rows are still in scan order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Materialising runs the batch's stateful operators once, which a retried batch also requires.
            materialised_df = materialise(
                on_read(batch_df) if on_read else batch_df, store.spark
            )
            if batch_id > store.last_number("batch"):
                store.commit("batch", compute_changes(materialised_df), batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_store_defaults(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{store.folder}/checkpoint")


def replay(
    source_df: DataFrame,
    order: Sequence[str],
    landing_dir: str,
    stage_batches: Callable[[DataFrame, str], None],
    start_stream: Callable[[], StreamingQuery],
) -> None:
    """Replay a table in ordered batches of bounded size, restarting the query to process each one.

    ``stage_batches`` writes all rows in one pass, partitioned by ``REPLAY_BATCH_COLUMN``. The
    partitions are moved to ``landing_dir`` one at a time, so batches are never processed out of
    order. An interrupted replay resumes from the first unprocessed batch.
    """
    spark = source_df.sparkSession
    replay_id = fingerprint(source_df.select(*order))
    progress_dir = f"{landing_dir}_progress/{replay_id}"
    if not (manifest := read_marker(spark, f"{progress_dir}/staged")):
        num_batches = max(
            MIN_REPLAY_BATCHES,
            math.ceil(source_df.count() / get_setting(spark, REPLAY_BATCH_ROWS)),
        )
        attempt_id = uuid.uuid4().hex
        stage_batches(
            with_range_bucket(source_df, order, num_batches, REPLAY_BATCH_COLUMN),
            f"{progress_dir}/{attempt_id}",
        )
        partition_values = [
            entry.partition("=")[2]
            for entry in list_folder(spark, f"{progress_dir}/{attempt_id}")
        ]
        manifest = " ".join(
            [attempt_id, *sorted(filter(None, partition_values), key=int)]
        )
        write_marker(spark, f"{progress_dir}/staged", manifest)
    attempt_id, *batch_numbers = manifest.split()
    for batch_number in batch_numbers:
        if exists(
            spark,
            staged_path := f"{progress_dir}/{attempt_id}/{REPLAY_BATCH_COLUMN}={batch_number}",
        ):
            move_path(
                spark,
                staged_path,
                f"{landing_dir}/{replay_id}-{batch_number}-{uuid.uuid4().hex[:8]}",
            )
        if not exists(spark, processed_marker := f"{progress_dir}/read-{batch_number}"):
            start_stream().awaitTermination()
            write_marker(spark, processed_marker)


def replay_table(
    source_df: DataFrame,
    store: Store,
    start_stream: Callable[[DataFrame], StreamingQuery],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Replay a table as Parquet files, read as a stream with the table's declared schema."""
    landing_dir = f"{store.folder}/landing"
    reader = store.spark.readStream.schema(source_df.schema).options(
        **READ_ALL_FILES_OPTIONS
    )

    def stage_batches(df: DataFrame, staging_dir: str) -> None:
        df.hint("rebalance", REPLAY_BATCH_COLUMN).write.parquet(
            staging_dir, partitionBy=REPLAY_BATCH_COLUMN
        )

    replay(
        source_df,
        order,
        landing_dir,
        stage_batches,
        lambda: start_stream(reader.parquet(landing_dir)),
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    defaults = dict(STATE_STORE_SETTINGS)
    session_conf = spark.conf.getAll
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default count is sized for clusters.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in defaults if key not in session_conf]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
