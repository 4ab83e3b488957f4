"""File utilities that work on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

# By default, a file stream skips files more than a week older than the newest file it has seen.
READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "365000d"}

# Snappy, Spark's default, lacks the entropy coding that count and amount columns need to compress well.
PARQUET_CODEC = "zstd"

_TABLE_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths into one string in the JVM; fetching them individually costs several Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in joined_paths.splitlines())


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    (fs, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not move {source} to {target}")


def overwrite_table(
    rows: DataFrame, folder: str, file_format: str = "parquet", **options
) -> None:
    """Overwrite the table in ``folder``. Raise ``FileExistsError`` if it contains non-table files."""
    for name in list_folder(rows.sparkSession, folder):
        if not name.startswith(_TABLE_FILE_PREFIXES):
            raise FileExistsError(
                f"{folder} holds {name}, which is no part of a table; not replacing it"
            )
    rows.write.save(folder, file_format, mode="overwrite", **options)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@dataclass(frozen=True)
class ManifestLog:
    """Log of versioned, atomically published JSON manifests. The latest describes a folder's contents."""

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        versions = [
            name for name in list_folder(self.spark, self.folder) if name.isdigit()
        ]
        return (
            json.loads(read_marker(self.spark, f"{self.folder}/{versions[-1]}"))
            if versions
            else None
        )

    def publish(self, version: int, manifest: dict) -> str:
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
        path = f"{self.folder}/{version:010d}"
        write_marker(self.spark, temp_path, json.dumps(manifest))
        move_path(self.spark, temp_path, path)
        return path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves to the same location on every executor."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_worker_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI with PyArrow, since Python workers cannot access the Hadoop client."""
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
