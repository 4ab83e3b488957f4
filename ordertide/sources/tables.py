"""Read Parquet input tables and write a job's output tables and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertide.concurrency import run_concurrently
from ordertide.functions.literals import empty_table
from ordertide.schemas import INPUT_SCHEMAS, require_schema
from ordertide.sources.files import PARQUET_CODEC, exists, overwrite_table
from ordertide.sources.scratch import create_scratch_folder
from ordertide.sources.stage_csv import read_stage_csv, write_stage_csv


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with an explicit schema, raising where Spark would silently fill a column with nulls."""
    require_schema(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``. A missing optional table is read as empty."""
    path = f"{data_dir}/{name}.parquet"
    schema = INPUT_SCHEMAS[name]
    if optional and not exists(spark, path):
        return empty_table(spark, schema)
    return read_validated_parquet(spark, path, schema)


class JobOutputs:
    """A job's named output tables under one folder. Writing to an existing table overwrites it."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        return read_validated_parquet(self.spark, self.path(name), schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        overwrite_table(df, self.path(name), compression=PARQUET_CODEC)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV files with a header row and read it back."""
        write_stage_csv(df, self.path(name))
        return read_stage_csv(self.spark, self.path(name), df.schema)
