"""Parquet table store with atomic multi-table commits.

A commit writes only the changed rows, as one new *run* (an immutable set of Parquet files) per table,
then publishes a manifest listing every table's runs. Readers use the latest manifest, so an
interrupted commit leaves the previous state intact::

    <store>/<table>/<run>/[store_bucket=<n>/]part-*.parquet
    <store>/commits/<version>

When a table has too many runs, the newest ones are compacted; a large older run is not rewritten until
they reach a comparable size. Large runs are bucketed by key hash so that key lookups read only the
matching buckets, unless the table sets ``read_whole``. Large runs of unkeyed tables are never rewritten.
A store supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.concurrency import run_concurrently
from ordertide.functions.literals import empty_table
from ordertide.operators.joins import filter_by_shared_keys, semi_join, anti_join
from ordertide.schemas import LONG, require_schema, struct
from ordertide.settings import BUCKET_BYTES, get_setting
from ordertide.sources.files import (
    PARQUET_CODEC,
    ManifestLog,
    get_folder_size,
    resolve_hadoop_path,
    list_folder,
)

MAX_RUNS = 8
RETAINED_COMMITS = 4

_VERSION_COLUMN = "store_version"
_BUCKET_COLUMN = "store_bucket"


@dataclass(frozen=True)
class Table:
    """A table's schema and merge strategy.

    Without ``keys``, committed rows are appended. With ``keys``, they are upserted, unless
    ``totals`` maps each non-key column to an aggregate that combines the stored and new values, or
    ``write_once`` declares that each key is committed only once.

    Set ``read_whole`` for a table that is fully scanned after every commit. Bucketing would not justify
    its shuffle cost, so rows are written once, unbucketed, with stronger compression.
    """

    schema: StructType
    keys: Sequence[str] = ()
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    write_once: bool = False
    read_whole: bool = False

    @property
    def replaces_rows(self) -> bool:
        return bool(self.keys) and not (self.totals or self.write_once)

    @classmethod
    def of_totals(
        cls, keys: StructType, sums: StructType, maxima: StructType = struct()
    ) -> "Table":
        aggregations = dict.fromkeys(sums.names, F.sum) | dict.fromkeys(
            maxima.names, F.max
        )
        return cls(struct(keys, sums, maxima), keys.names, aggregations)

    @classmethod
    def of_keys(cls, keys: StructType) -> "Table":
        """Define a key-only table of seen keys. Each key must be committed only once."""
        return cls(keys, keys.names, write_once=True)


class Run(NamedTuple):
    folder: str
    size: int
    bucket_bits: int = 0


class Store:
    """A set of tables under one folder. A missing folder is treated as an empty store.

    Runs and manifests written by this instance are deleted ``RETAINED_COMMITS`` commits after they
    are superseded. Other files, such as those left by an earlier process, are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Mapping[str, Table]):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self._manifests = ManifestLog(spark, f"{folder}/commits")
        self._last_needed: dict[str, int] = {}

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._manifest()["version"]

    def last_number(self, label: str) -> int:
        """Return the ``number`` of the latest commit with this label, or -1 if there is none."""
        return self._manifest()["numbers"].get(label, -1)

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table at the current version, optionally filtered to the keys in ``only``."""
        return self._read(name, self._runs(name), only)

    def read_apart(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Read an upsert table as two disjoint DataFrames. The second contains all of its latest changes."""
        table, runs = self.tables[name], self._runs(name)
        if not table.replaces_rows:
            raise ValueError(f"Commits do not replace the rows of {name}")
        base_df = self._read(name, runs[:-1])
        latest_df = self._read(name, runs[-1:])
        return (
            _get_unchanged_rows(
                base_df, latest_df, table.keys, self._is_large(runs[:-1])
            ),
            latest_df,
        )

    def commit(
        self, label: str, changes: Mapping[str, DataFrame], number: int = 0
    ) -> None:
        """Atomically apply the changes. Changes to a keyed table must have at most one row per key."""
        manifest = self._manifest()
        self._commit(
            manifest | {"numbers": manifest["numbers"] | {label: number}}, changes
        )

    def replace(self, contents: Mapping[str, DataFrame]) -> None:
        """Overwrite the entire store in one commit. Tables missing from ``contents`` become empty."""
        self._commit(self._manifest() | {"runs": {}}, contents)

    def _manifest(self) -> dict:
        return self._manifests.latest() or {"version": 0, "numbers": {}, "runs": {}}

    def _runs(self, name: str) -> list[Run]:
        return [Run(*run) for run in self._manifest()["runs"].get(name, [])]

    def _commit(self, manifest: dict, changes: Mapping[str, DataFrame]) -> None:
        version = manifest["version"] + 1
        changes = {
            name: require_schema(changes[name], self.tables[name].schema, name)
            for name in changes
        }

        def write_and_compact(name: str) -> list[Run]:
            existing_runs = [Run(*run) for run in manifest["runs"].get(name, [])]
            return self._compacted(
                name,
                [*existing_runs, self._write(name, changes[name], version)],
                version,
            )

        updated_runs = run_concurrently(
            self.spark, *(partial(write_and_compact, name) for name in changes)
        )
        runs = manifest["runs"] | dict(zip(changes, updated_runs))
        manifest_path = self._manifests.publish(
            version, manifest | {"version": version, "runs": runs}
        )
        self._last_needed[manifest_path] = version
        self._expire(
            {self._path(name, Run(*run)) for name in runs for run in runs[name]},
            version,
        )

    def _compacted(self, name: str, runs: list[Run], version: int) -> list[Run]:
        keys = self.tables[name].keys
        bucket_bytes = get_setting(self.spark, BUCKET_BYTES)
        sealed_runs = [] if keys else [run for run in runs if run.size >= bucket_bytes]
        runs = runs if keys else [run for run in runs if run.size < bucket_bytes]
        n_merge = 1 if len(runs) <= MAX_RUNS else 2
        while 1 < n_merge < len(runs) and runs[-n_merge - 1].size <= 2 * sum(
            run.size for run in runs[-n_merge:]
        ):
            n_merge += 1
        n_full_buckets = sum(run.size for run in runs[-n_merge:]) // bucket_bytes
        bucket_bits = (
            n_full_buckets.bit_length()
            if keys and not self.tables[name].read_whole
            else 0
        )
        if n_merge == 1 and not bucket_bits:
            return [*sealed_runs, *runs]
        merged_df = self._read(name, runs[-n_merge:])
        if not bucket_bits:
            merged_df = (
                merged_df.hint("rebalance")
                if keys
                else merged_df.coalesce(n_full_buckets + 1)
            )
        return [
            *sealed_runs,
            *runs[:-n_merge],
            self._write(name, merged_df, version, bucket_bits),
        ]

    def _write(
        self, name: str, rows: DataFrame, version: int, bucket_bits: int = 0
    ) -> Run:
        run = Run(f"{version:010d}-{uuid.uuid4().hex[:12]}", 0, bucket_bits)
        keys = self.tables[name].keys
        rows = rows.withColumn(_VERSION_COLUMN, F.lit(version).cast(LONG))
        path = self._path(name, run)
        if bucket_bits:
            rows = rows.withColumn(
                _BUCKET_COLUMN, _compute_bucket_id(keys, bucket_bits)
            )
            rows = rows.repartitionById(
                1 << bucket_bits, F.col(_BUCKET_COLUMN).cast("int")
            )
            rows = rows.sortWithinPartitions(_BUCKET_COLUMN, *keys)
        codec = PARQUET_CODEC if self.tables[name].read_whole else None
        rows.write.parquet(
            path, partitionBy=_BUCKET_COLUMN if bucket_bits else None, compression=codec
        )
        self._last_needed[path] = version
        return run._replace(size=get_folder_size(self.spark, path))

    def _read(
        self, name: str, runs: list[Run], only: DataFrame | None = None
    ) -> DataFrame:
        table = self.tables[name]
        max_bits = max((run.bucket_bits for run in runs), default=0)
        bucket_ids = None
        if max_bits and only is not None:
            bucket_ids = [
                bucket
                for (bucket,) in only.select(_compute_bucket_id(table.keys, max_bits))
                .distinct()
                .collect()
            ]

        def list_run_paths(run: Run) -> list[str]:
            if not run.bucket_bits:
                return [self._path(name, run)]
            bucket_dirs = {
                entry
                for entry in list_folder(self.spark, self._path(name, run))
                if "=" in entry
            }
            if bucket_ids is not None:
                bucket_dirs &= {
                    f"{_BUCKET_COLUMN}={bucket >> max_bits - run.bucket_bits}"
                    for bucket in bucket_ids
                }
            return [
                f"{self._path(name, run)}/{bucket_dir}"
                for bucket_dir in sorted(bucket_dirs)
            ]

        def scan_runs(runs: list[Run]) -> DataFrame:
            reader = self.spark.read.schema(
                struct(table.schema, **{_VERSION_COLUMN: LONG})
            )
            df = reader.parquet(*(path for run in runs for path in list_run_paths(run)))
            if only is None:
                return df
            if table.replaces_rows and self._is_large(runs):
                return filter_by_shared_keys(df, only, table.keys, "left_semi")
            return semi_join(df, only, table.keys)

        if not runs:
            return empty_table(self.spark, table.schema)
        if table.keys and len(runs) > 1 and not table.write_once:
            return _merge_changes(
                table,
                scan_runs(runs[:1]),
                scan_runs(runs[1:]),
                only is None and self._is_large(runs[:1]),
            )
        return scan_runs(runs).select(*table.schema.names)

    def _is_large(self, runs: list[Run]) -> bool:
        return any(
            run.bucket_bits or run.size >= get_setting(self.spark, BUCKET_BYTES)
            for run in runs
        )

    def _expire(self, active_paths: set[str], version: int) -> None:
        for path, last_used_version in list(self._last_needed.items()):
            if path in active_paths:
                self._last_needed[path] = version
            elif version - last_used_version > RETAINED_COMMITS:
                file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)
                del self._last_needed[path]

    def _path(self, name: str, run: Run) -> str:
        return f"{self.folder}/{name}/{run.folder}"


def _compute_bucket_id(keys: Sequence[str], bucket_bits: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)), 64 - bucket_bits
    )


def _get_unchanged_rows(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], is_large: bool
) -> DataFrame:
    if is_large:
        return filter_by_shared_keys(base_df, changes_df, keys, "left_anti")
    return anti_join(base_df, changes_df, keys)


def _merge_changes(
    table: Table, base_df: DataFrame, changes_df: DataFrame, is_large: bool
) -> DataFrame:
    columns = table.schema.names
    base_df = base_df.select(*columns)
    if table.totals:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in table.totals.items()
        ]
        merged_df = (
            base_df.unionByName(changes_df.select(*columns))
            .groupBy(*table.keys)
            .agg(*agg_exprs)
        )
        return merged_df.select(*columns)
    version_rank = F.row_number().over(
        Window.partitionBy(*table.keys).orderBy(F.desc(_VERSION_COLUMN))
    )
    latest_df = (
        changes_df.withColumn("_age", version_rank).filter("_age = 1").select(*columns)
    )
    return _get_unchanged_rows(base_df, changes_df, table.keys, is_large).unionByName(
        latest_df
    )
