"""Tuning parameters, read from the Spark session config so they can be overridden with ``--conf``."""

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.ordertide.broadcastBytes"
INLINE_ROWS = "spark.ordertide.inlineRows"
MIN_CHUNK_ROWS = "spark.ordertide.minPieceRows"
MAX_CHUNK_ROWS = "spark.ordertide.maxPieceRows"
INLINE_CHUNKS = "spark.ordertide.inlinePieces"
FAN_IN = "spark.ordertide.fanIn"
BUCKET_BYTES = "spark.ordertide.bucketBytes"
REPLAY_BATCH_ROWS = "spark.ordertide.deliveryRows"
CSV_FILE_ROWS = "spark.ordertide.csvFileRows"

DEFAULTS = {
    BROADCAST_BYTES: 16 * 1024 * 1024,
    INLINE_ROWS: 64,
    MIN_CHUNK_ROWS: 6_000,
    MAX_CHUNK_ROWS: 2_000_000,
    INLINE_CHUNKS: 512,
    FAN_IN: 128,
    BUCKET_BYTES: 32 * 1024 * 1024,
    REPLAY_BATCH_ROWS: 5_000_000,
    CSV_FILE_ROWS: 250_000,
}


def get_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(DEFAULTS[key])))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def compute_task_count(spark: SparkSession, row_count: int, min_rows: int) -> int:
    """Return the task count for ``row_count`` rows: one per core, unless tasks get too small or large."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(
        1, parallelism, math.ceil(row_count / get_setting(spark, MAX_CHUNK_ROWS))
    )
