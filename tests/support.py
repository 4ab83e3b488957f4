"""Test helpers for building small tables, inspecting query plans and comparing results."""

import io
import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide import settings
from ordertide.catalog import load_reference_sql
from ordertide.schemas import INPUT_SCHEMAS, ORDER_LINES_SCHEMA

# Low thresholds so that a few hundred rows exercise the code paths meant for billions.
LARGE_SCALE_CONF = {
    settings.MIN_CHUNK_ROWS: "30",
    settings.MAX_CHUNK_ROWS: "60",
    settings.FAN_IN: "3",
}
NO_BROADCAST_CONF = {
    settings.BROADCAST_BYTES: "-1",
    settings.INLINE_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def make_order_line(
    line_id: int, order_ts: str | None = "2024-01-01", **overrides
) -> dict:
    """Build a valid order line with optional field overrides. Pass timestamps as ISO 8601 strings."""
    row = {
        "line_id": line_id,
        "order_id": str(line_id),
        "product_code": "A",
        "product_name": "MUG",
        "order_quantity": 1,
        "order_ts": order_ts,
        "price_per_unit": 2.0,
        "retailer_id": "r1",
        "country": "Norvessa",
        **overrides,
    }
    timestamp_cols = [
        name for name in ("order_ts", "received_at") if isinstance(row.get(name), str)
    ]
    return row | {name: datetime.fromisoformat(row[name]) for name in timestamp_cols}


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = ORDER_LINES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return run_duckdb_query(data_dir, load_reference_sql(name)).to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(df: DataFrame, col_name: str) -> int:
    """Count the shuffles in the query plan whose input includes the given column."""
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", get_query_plan(df))
    return sum(
        bool(re.search(rf"\b{col_name}#", columns)) for columns in exchange_inputs
    )


def count_shuffled_rows(df: DataFrame, col_name: str) -> int:
    """Execute the query and count the rows written by shuffles that include the given column."""

    def count_subtree_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_subtree_rows(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and re.search(
            rf"\b{col_name}#", node.output().toString()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_subtree_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_subtree_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, col_name: str, by: str = "line_id") -> list:
    return [row[col_name] for row in sorted(collect_rows(df), key=lambda row: row[by])]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance=1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatched_cols = [
            name
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def _row_sort_key(row: dict) -> tuple[str, str]:
    exact_values = [
        value
        for value in row.values()
        if isinstance(value, int | str) or hasattr(value, "day")
    ]
    return repr(exact_values), repr(
        [f"{v:.6g}" for v in row.values() if isinstance(v, float)]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    return actual == expected
