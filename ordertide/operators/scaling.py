"""Min-max scaling, with column ranges fitted on one DataFrame and applied to others."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.literals import create_small_df
from ordertide.schemas import DOUBLE, STRING, struct

RANGE_SCHEMA = struct(column_name=STRING, scale_min=DOUBLE, scale_max=DOUBLE)


def min_max_scale(
    column: str, min_value: float | None, max_value: float | None
) -> Column:
    """Scale a range to [0, 1] without clipping. A zero-width range divides by 1; a missing bound gives null."""
    if min_value is None or max_value is None:
        return F.lit(None).cast(DOUBLE)
    return (F.col(column) - min_value) / ((max_value - min_value) or 1.0)


@dataclass(frozen=True)
class Ranges:
    """The minimum and maximum of each column. Both are None if the column has no non-null values."""

    bounds: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Iterable[str]) -> "Ranges":
        columns = list(columns)
        agg_exprs = [
            f"double({func}(`{name}`))" for name in columns for func in ("min", "max")
        ]
        stats = df.selectExpr(*agg_exprs).collect()[0]
        return cls(dict(zip(columns, zip(stats[::2], stats[1::2]))))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Ranges":
        return cls(
            {row.column_name: (row.scale_min, row.scale_max) for row in df.collect()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark,
            [(name, *min_max) for name, min_max in self.bounds.items()],
            RANGE_SCHEMA,
        )

    def scaled(self, column: str) -> Column:
        return min_max_scale(column, *self.bounds[column])
