"""Order line cleaning: validation, deduplication, then sequential IQR outlier filtering."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.literals import create_small_df
from ordertide.functions.numbers import EPSILON
from ordertide.functions.orders import first_violation, order_value, sale_rules
from ordertide.operators.distributions import IQR_MULTIPLIER, quartiles
from ordertide.operators.encoding import fit_codes, with_codes
from ordertide.operators.joins import anti_join
from ordertide.operators.preparation import (
    fill_product_name,
    filter_valid_sales,
    enrich_order_lines,
)
from ordertide.schemas import (
    CLEANED_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    ORDER_LINES_SCHEMA,
    STRING,
    struct,
)
from ordertide.settings import BROADCAST_BYTES, get_setting
from ordertide.sources.scratch import materialise

# Columns checked for outliers, in order, mapped to the rule name reported for removed lines.
OUTLIER_RULES = {
    "order_quantity": "quantity_outlier",
    "price_per_unit": "price_outlier",
    "order_value_ghs": "value_outlier",
}
CODED_COLUMNS = ("buyer_region", "order_day")
CONTENT_COLUMNS = tuple(name for name in ORDER_LINES_SCHEMA.names if name != "line_id")

FENCE_SCHEMA = struct(column_name=STRING, lower_fence=DOUBLE, upper_fence=DOUBLE)
AUDIT_SCHEMA = struct(
    step_no=INT,
    rule_name=STRING,
    rows_in=LONG,
    rows_removed=LONG,
    rows_out=LONG,
    lower_fence=DOUBLE,
    upper_fence=DOUBLE,
)

# Broadcast size of one Bloom filter word, including its index.
_BLOOM_WORD_BYTES = 32


class Fence(NamedTuple):
    """Inclusive outlier bounds for a column. A fence fitted on empty input accepts every row."""

    column_name: str
    lower_fence: float | None
    upper_fence: float | None

    @classmethod
    def around(
        cls, column: str, q1: float | None, q3: float | None, iqr_multiplier: float
    ) -> "Fence":
        if q1 is None:
            return cls(column, None, None)
        return cls(
            column, q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
        )

    def holds(self) -> Column:
        if self.lower_fence is None:
            return F.lit(True)
        return F.col(self.column_name).between(
            self.lower_fence - EPSILON, self.upper_fence + EPSILON
        )


def fence_rules(fences: Iterable[Fence]) -> dict[str, Column]:
    """Return each fence's condition keyed by rule name, in evaluation order."""
    fences_by_column = {fence.column_name: fence for fence in fences}
    return {
        rule: fences_by_column[column].holds() for column, rule in OUTLIER_RULES.items()
    }


def filter_within_fences(df: DataFrame, fences: Iterable[Fence]) -> DataFrame:
    for fence in fences:
        df = df.filter(fence.holds())
    return df


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``line_id``, keeping the lowest id and a ``copies`` count.

    Only duplicate candidates are shuffled and compared in full. ``lines`` is read three times,
    so it should be cheap to scan.
    """
    # Adding zero normalises -0.0 to 0.0, matching groupBy semantics.
    flagged_df = _with_duplicate_candidate_flag(
        lines.withColumn("price_per_unit", F.col("price_per_unit") + 0.0)
    )
    candidate_groups = flagged_df.filter("may_repeat").groupBy(*CONTENT_COLUMNS)
    deduplicated_df = candidate_groups.agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("copies")
    )
    unique_df = flagged_df.filter("NOT may_repeat").selectExpr(
        *ORDER_LINES_SCHEMA.names, "1L AS copies"
    )
    return unique_df.unionByName(deduplicated_df)


def count_by_quantity_and_price(lines: DataFrame) -> DataFrame:
    """Count lines per quantity and price. All outlier columns can be derived from these two."""
    counts_df = lines.groupBy("order_quantity", "price_per_unit").agg(
        F.count("*").alias("line_count")
    )
    return counts_df.withColumn("order_value_ghs", order_value())


def fit_fences(
    counts_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> list[Fence]:
    """Fit exact IQR fences from the output of ``count_by_quantity_and_price``.

    Each fence is fitted on the rows that pass the previous fences.
    """
    fences, row_count = [], counts_df.count()
    for column in OUTLIER_RULES:
        value = F.col(column).cast("double").alias("value")
        value_counts_df = filter_within_fences(counts_df, fences).select(
            value, "line_count"
        )
        q1, _, q3 = quartiles(value_counts_df, at_most=row_count).collect()[0]
        fences.append(Fence.around(column, q1, q3, iqr_multiplier))
    return fences


@dataclass(frozen=True)
class Cleaning:
    """The result of cleaning one table: retained lines, removed lines and removal reasons."""

    lines: DataFrame
    distinct_sales: DataFrame
    amounts: DataFrame
    fences: Sequence[Fence]

    @classmethod
    def fit(
        cls, lines: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
    ) -> "Cleaning":
        """Deduplicate valid lines in one shuffle, then fit all fences from one column-pruned scan."""
        distinct_df = materialise(
            deduplicate_lines(fill_product_name(filter_valid_sales(lines)))
        )
        counts_df = materialise(count_by_quantity_and_price(distinct_df))
        distinct_df = distinct_df.withColumn("order_value_ghs", order_value())
        return cls(lines, distinct_df, counts_df, fit_fences(counts_df, iqr_multiplier))

    def survivors(self) -> DataFrame:
        return filter_within_fences(self.distinct_sales, self.fences).select(
            *ORDER_LINES_SCHEMA.names
        )

    def coded_survivors(self, region_map: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the cleaned stage table and its region and weekday label encodings."""
        enriched_df = enrich_order_lines(self.survivors(), region_map)
        codes_df = fit_codes(enriched_df, CODED_COLUMNS)
        return (
            with_codes(enriched_df, codes_df, CODED_COLUMNS).select(
                *CLEANED_SCHEMA.names
            ),
            codes_df,
        )

    def removed_lines(self) -> DataFrame:
        """Return every removed line with the ``rule_name`` that removed it."""
        duplicates_df = anti_join(
            filter_valid_sales(self.lines), self.distinct_sales, ["line_id"]
        )
        columns = [*ORDER_LINES_SCHEMA.names, "rule_name"]
        return (
            self._validated()
            .select(*columns)
            .union(
                duplicates_df.withColumn("rule_name", F.lit("duplicate")).select(
                    *columns
                )
            )
            .union(self._fenced().select(*columns))
            .filter(F.isnotnull("rule_name"))
        )

    def audit(self) -> DataFrame:
        """Return input, removed and output row counts per rule, with the fences applied."""
        validation_counts = dict(
            self._validated().groupBy("rule_name").count().collect()
        )
        outlier_counts = dict(self._fenced().groupBy("rule_name").count().collect())
        duplicate_count = validation_counts.get(None, 0) - sum(outlier_counts.values())
        removals = [
            *(
                (rule, validation_counts.get(rule, 0), None, None)
                for rule in sale_rules()
            ),
            ("duplicate", duplicate_count, None, None),
            *(
                (
                    OUTLIER_RULES[column],
                    outlier_counts.get(OUTLIER_RULES[column], 0),
                    lower,
                    upper,
                )
                for column, lower, upper in self.fences
            ),
        ]
        steps = []
        rows_in = sum(validation_counts.values())
        for step_no, (rule, rows_removed, *bounds) in enumerate(removals, start=1):
            steps.append(
                (step_no, rule, rows_in, rows_removed, rows_in - rows_removed, *bounds)
            )
            rows_in -= rows_removed
        rounded_fences = {
            name: F.round(name, 6) for name in ("lower_fence", "upper_fence")
        }
        return create_small_df(
            self.lines.sparkSession, steps, AUDIT_SCHEMA
        ).withColumns(rounded_fences)

    def _validated(self) -> DataFrame:
        return self.lines.withColumn("rule_name", first_violation(sale_rules()))

    def _fenced(self) -> DataFrame:
        rules = fence_rules(self.fences)
        return self.distinct_sales.withColumn("rule_name", first_violation(rules))


def _with_duplicate_candidate_flag(lines: DataFrame) -> DataFrame:
    """Add ``may_repeat``, which is true for every duplicated line and a few false positives.

    Content hashes that occur more than once populate a Bloom filter capped at the broadcast size limit.
    """
    num_words = max(
        1, get_setting(lines.sparkSession, BROADCAST_BYTES) // _BLOOM_WORD_BYTES
    )
    word_index = F.expr(f"pmod(shiftright(_hash, 12), {num_words})")
    bit_mask = F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    hashed_df = lines.withColumn("_hash", F.xxhash64(*CONTENT_COLUMNS))
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().filter("count > 1")
    bloom_df = materialise(
        duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_marks")
        )
    )
    joined_df = hashed_df.withColumn("_word", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    is_candidate = F.col("_marks").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined_df.withColumn("may_repeat", is_candidate).drop(
        "_hash", "_word", "_marks"
    )
