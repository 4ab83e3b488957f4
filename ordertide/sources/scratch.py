"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordertide.settings import is_local
from ordertide.sources.files import PARQUET_CODEC, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        folder = tempfile.mkdtemp(prefix="ordertide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path, deleted when the enclosing scope (or else the application) exits."""
    name = f"ordertide-{uuid.uuid4().hex}"
    if scope_folder := _current_scope.get():
        return f"{scope_folder}/{name}"
    folder = f"{get_scratch_root(spark)}/{name}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a dedicated folder and delete it on exit."""
    folder = create_scratch_folder(spark)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialise(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed once and later scans can prune.

    ``spark`` is the session used to read the result, and defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for iterative training, preserving its partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()
