"""Single-pass table profiling statistics."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from ordertide.functions.literals import create_small_df
from ordertide.functions.numbers import is_finite, nan_to_null

_FIELD_BYTES = 16


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of the table that is independent of row order."""
    hash_sum = df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def measure_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate a table's uncompressed size, which can be many times its size on disk."""
    size_exprs = [f"{_FIELD_BYTES * len(df.schema)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"{_FIELD_BYTES}L * coalesce(length(to_json(`{field.name}`)), 0)"
            )
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0][0] or 0


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column, along with the table's row and column counts."""
    normalised_columns = {
        name: nan_to_null(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    }
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in normalised_columns.items()
        ),
    )
    return counts_df.unpivot(
        "total_rows", list(normalised_columns), "column_name", "missing_count"
    ).select(
        "column_name",
        "missing_count",
        "total_rows",
        F.lit(len(normalised_columns)).alias("total_columns"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, over rows where both are finite."""
    pairs = [
        F.struct(
            F.lit(i).alias("first"),
            F.lit(j).alias("second"),
            F.col(columns[i]).cast("double").alias("x"),
            F.col(columns[j]).cast("double").alias("y"),
        )
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    ]
    # Floating-point error can give a constant column a tiny variance, so compare min and max instead.
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    coefficient = F.when(F.col("first") == F.col("second"), 1.0).otherwise(pearson)
    # An all-null row does not affect the aggregates, but ensures every pair has a result on empty input.
    df = df.select(*columns)
    null_row_df = create_small_df(
        df.sparkSession, [(None,) * len(columns)], df.schema.toNullable()
    )
    upper_triangle_df = (
        df.union(null_row_df)
        .select(F.inline(F.array(*pairs)))
        .withColumns(
            {
                name: F.when(is_finite("x") & is_finite("y"), F.col(name))
                for name in "xy"
            }
        )
        .groupBy("first", "second")
        .agg(
            F.count("x").alias("n_pairs"),
            F.when(has_variance, coefficient).alias("correlation"),
        )
    )
    name_a, name_b = (
        F.get(F.lit(list(columns)), F.col(index_col))
        for index_col in ("first", "second")
    )
    symmetric_pairs = [
        F.struct(x.alias("column_a"), y.alias("column_b"))
        for x, y in ((name_a, name_b), (name_b, name_a))
    ]
    return upper_triangle_df.select(
        F.inline(F.array_distinct(F.array(*symmetric_pairs))), "n_pairs", "correlation"
    )
