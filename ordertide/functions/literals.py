"""Convert small, bounded Python values to typed Spark literals."""

import json
from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def struct_array(rows: Iterable[tuple | None], schema: StructType) -> Column:
    """Build an array of structs that the optimizer constant-folds into a single literal.

    The rows are sent to the JVM as one JSON string, whereas ``lit`` would make one call per value.
    """
    array_type = ArrayType(schema)
    payload = json.dumps(_to_json_value(list(rows), array_type))
    return F.from_json(F.lit(payload), array_type, {"mode": "FAILFAST"})


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as fitted parameters or report rows, that needs no Python worker."""
    return spark.range(1, numPartitions=1).select(F.inline(struct_array(rows, schema)))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from unions and joins."""
    return create_small_df(spark, [], schema).limit(0)


def _to_json_value(value: Any, kind: DataType) -> Any:
    if value is None:
        return None
    if isinstance(kind, StructType):
        field_values = zip(kind, value, strict=True)
        return {
            field.name: _to_json_value(field_value, field.dataType)
            for field, field_value in field_values
        }
    if isinstance(kind, ArrayType):
        return [_to_json_value(element, kind.elementType) for element in value]
    return value.isoformat() if isinstance(value, date) else value
