"""Corpus table readers and helpers shared by the corpus operators."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.settings import BROADCAST_BYTES, get_setting
from ordertide.sources.scratch import materialise

_MIN_TASK_BYTES = 256 << 10
_DEFAULT_SPLIT_BYTES = 4 << 20
_KEY_BYTES = 64
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table and lower the session's Arrow batch size limit unless it is already set.

    Spark's 64 MB default suits short rows. Batches of text reach that limit, and each task then
    holds several copies of that size in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "7m")
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has too few input splits to use every core."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_TASK_BYTES < size_bytes < num_cores * _DEFAULT_SPLIT_BYTES:
        return df.repartition(min(num_cores, math.ceil(size_bytes / _MIN_TASK_BYTES)))
    return df


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with duplicate or null ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    return (
        F.broadcast(df)
        if size_bytes <= get_setting(df.sparkSession, BROADCAST_BYTES)
        else df
    )


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``document`` column of ``keys``."""
    return _filter_by_keys(documents, keys, "left_anti")


def select_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the ``document`` column of ``keys``."""
    return _filter_by_keys(documents, keys, "left_semi")


def _filter_by_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = materialise(keys.select("document"))
    keys = broadcast_if_small(keys, _KEY_BYTES * keys.count())
    join_key = F.struct(documents["doc_id"].cast("long"), F.xxhash64(documents["text"]))
    return documents.join(keys, join_key == keys["document"], how)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
