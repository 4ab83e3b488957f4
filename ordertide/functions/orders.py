"""Row-level business rules for order lines."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.numbers import finite_or_null

SLOW_MOVER_DAYS = 60


def order_value() -> Column:
    """Return quantity times price, or null if either is null or the price is not finite."""
    return F.col("order_quantity") * finite_or_null(F.col("price_per_unit"))


def sale_rules() -> dict[str, Column]:
    """Return the ordered conditions that a valid sale must satisfy, keyed by violation name."""
    order_id = F.col("order_id")
    price = F.col("price_per_unit")
    return {
        "incomplete": (
            F.isnotnull("retailer_id")
            & F.isnotnull("product_code")
            & F.isnotnull("order_ts")
        ),
        "cancelled": order_id.isNull() | ~order_id.startswith("C"),
        "bad_quantity": F.col("order_quantity") > 0,
        # Spark sorts NaN above infinity, so the upper bound rejects both.
        "bad_price": (price > 0) & (price < float("inf")),
    }


def first_violation(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    violations = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    return F.coalesce(*violations)
