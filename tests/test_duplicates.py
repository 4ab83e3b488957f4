"""Tests that deduplication is exact and avoids shuffling unique order lines."""

import pytest

from ordertide import settings
from ordertide.operators.cleaning import deduplicate_lines
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    make_order_line,
    count_shuffled_rows,
)


def make_lines_with_duplicates(spark):
    """Return synthetic order lines with every 100th duplicated, and the expected deduplicated rows."""
    originals = [
        make_order_line(i, country=None if i % 200 else "Norvessa") for i in range(2000)
    ]
    duplicates = [row | {"line_id": row["line_id"] + 5000} for row in originals[::100]]
    expected = [row | {"copies": 1 if row["line_id"] % 100 else 2} for row in originals]
    return make_df(spark, duplicates + originals), expected


def test_unique_lines_are_not_shuffled(spark):
    lines_df, expected = make_lines_with_duplicates(spark)
    deduplicated_df = deduplicate_lines(lines_df)
    assert 0 < count_shuffled_rows(deduplicated_df, "product_name") <= 40
    assert_same_rows(deduplicated_df, expected)


def test_saturated_filter_does_not_merge_distinct_lines(spark):
    lines_df, expected = make_lines_with_duplicates(spark)
    with configured(spark, {settings.BROADCAST_BYTES: "1"}):
        assert_same_rows(deduplicate_lines(lines_df), expected)


def test_deduplicates_signed_zero_and_nan_prices(spark):
    prices = [-0.0, 0.0, float("nan"), float("nan"), None]
    rows = [
        make_order_line(i, order_id="7", price_per_unit=price)
        for i, price in enumerate(prices)
    ]
    deduplicated_rows = deduplicate_lines(
        make_df(spark, [*rows, make_order_line(9, price_per_unit=-0.0)])
    ).collect()
    actual = sorted(
        (row.line_id, str(row.price_per_unit), row.copies) for row in deduplicated_rows
    )
    assert actual == [(0, "0.0", 2), (2, "nan", 2), (4, "None", 1), (9, "0.0", 1)]
