"""Label encoding for categorical columns, fitted on one table and applied to others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.joins import lookup_column
from ordertide.operators.running import line_count, with_running_measures
from ordertide.schemas import INT, STRING, struct
from ordertide.sources.scratch import materialise

CODE_SCHEMA = struct(column_name=STRING, category=STRING, sorted_code=INT)


def count_categories(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialise the count and lowest line id of each value in the string columns, including null."""
    return materialise(
        lines.unpivot("line_id", list(columns), "column_name", "category")
        .groupBy("column_name", "category", F.isnull("category").alias("is_missing"))
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def with_sorted_code(categories_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each column's categories in code-point order, nulls last."""
    sortable_df = categories_df.withColumn(
        "spelling", F.coalesce("category", F.lit(""))
    )
    return _assign_codes(sortable_df, "spelling", "sorted_code").drop("spelling")


def with_first_seen_code(categories_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each column's categories by lowest line id. Null is encoded as -1."""
    code = F.when(F.col("is_missing"), -1).otherwise(F.col("first_seen_code"))
    return _assign_codes(categories_df, "first_line_id", "first_seen_code").withColumn(
        "first_seen_code", code
    )


def fit_codes(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the category-to-code lookup table, with codes assigned in alphabetical order."""
    return with_sorted_code(count_categories(lines, columns)).select(*CODE_SCHEMA.names)


def with_codes(
    lines: DataFrame,
    codes_df: DataFrame,
    columns: Sequence[str],
    code: str = "sorted_code",
) -> DataFrame:
    """Add ``<column>_encoded`` for each column. Categories unseen during fitting are encoded as null."""
    for column in columns:
        lookup_df = codes_df.filter(F.col("column_name") == column).select(
            F.col("category").alias(column), F.col(code).alias(f"{column}_encoded")
        )
        lines = lookup_column(lines, lookup_df, column, f"{column}_encoded")
    return lines


def remap_codes(
    df: DataFrame,
    source_codes_df: DataFrame,
    target_codes_df: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Re-encode model input from source to target codes. Categories missing from the target become null."""
    mapping_df = source_codes_df.alias("own").join(
        target_codes_df.alias("other"),
        F.expr(
            "own.column_name = other.column_name AND own.category <=> other.category"
        ),
    )
    for column in columns:
        encoded_col = f"{column}_encoded"
        lookup_df = mapping_df.filter(F.col("own.column_name") == column)
        lookup_df = lookup_df.selectExpr(
            "double(own.sorted_code) AS own_code",
            f"double(other.sorted_code) AS {encoded_col}",
        )
        df = lookup_column(
            df.withColumnRenamed(encoded_col, "own_code"),
            lookup_df,
            "own_code",
            encoded_col,
        ).drop("own_code")
    return df


def _assign_codes(categories_df: DataFrame, by: str, code: str) -> DataFrame:
    indexed_df = with_running_measures(
        categories_df, ["column_name"], ["is_missing", by], prior={code: line_count()}
    )
    return indexed_df.withColumn(code, F.col(code).cast("int"))
