"""Tests that features computed in a shared shuffle match those computed separately."""

import pytest
from pyspark.sql import functions as F

from ordertide import settings
from ordertide.operators.history import History
from ordertide.operators.ordering import TRAIN_VALIDATION_TEST_SPLIT, split_by_time
from ordertide.sources.scratch import materialise
from tests.support import assert_same_rows, configured, collect_rows, count_shuffles


@pytest.fixture(scope="module")
def sales(spark):
    """Synthetic sales skewed towards one product, one retailer and one region."""
    return materialise(
        spark.range(600).selectExpr(
            "id AS line_id",
            "IF(id % 2 = 0, 'hot', string(id % 41)) AS product_code",
            "IF(id % 3 = 0, 'big', string(id % 53)) AS retailer_id",
            "nullif(string(least(id % 7, 3)), '1') AS buyer_region",
            "timestamp_ntz '2024-01-01' + make_dt_interval(pmod(hash(id), 400)) AS order_ts",
            "1 + id % 11 AS order_quantity",
            "double(1 + id % 13) / 4 AS price_per_unit",
        )
    )


@pytest.mark.parametrize(
    ("point_in_time", "listed_pieces", "shuffles"),
    [(False, 512, 2), (True, 512, 3), (False, 8, 2)],
)
def test_combined_features_share_shuffles(
    spark, sales, large_scale_paths, point_in_time, listed_pieces, shuffles
):
    history = History.of(sales, point_in_time)
    expected_df = history.with_product_history(history.with_new_buyer_flag(sales))
    expected_df = history.with_retailer_history(
        history.with_region_average(expected_df)
    )
    with configured(spark, {settings.INLINE_CHUNKS: str(listed_pieces)}):
        actual_df = History.of(sales, point_in_time).with_everything(sales)
        assert count_shuffles(actual_df, "line_id") == shuffles
        assert sorted(actual_df.columns) == sorted(expected_df.columns)
        assert_same_rows(
            actual_df.select(*expected_df.columns), collect_rows(expected_df)
        )


@pytest.mark.parametrize(
    ("point_in_time", "listed_pieces"), [(False, 512), (True, 512), (True, 8)]
)
def test_row_numbering_adds_no_shuffle(
    spark, sales, large_scale_paths, point_in_time, listed_pieces
):
    date_filter = F.expr("order_ts >= timestamp_ntz '2024-03-01'")
    expected_df = materialise(
        History.of(sales, point_in_time).with_totals(sales).filter(date_filter)
    )
    expected_df = split_by_time(expected_df, TRAIN_VALIDATION_TEST_SPLIT)
    with configured(spark, {settings.INLINE_CHUNKS: str(listed_pieces)}):
        actual_df = History.of(sales, point_in_time).with_totals(
            sales, numbered=date_filter
        )
        actual_df = split_by_time(
            actual_df.filter(date_filter), TRAIN_VALIDATION_TEST_SPLIT
        )
        assert count_shuffles(actual_df, "line_id") == 2
        assert sorted(actual_df.columns) == sorted(expected_df.columns)
        assert_same_rows(
            actual_df.select(*expected_df.columns), collect_rows(expected_df)
        )


@pytest.mark.parametrize(("in_order", "shuffles"), [(True, 0), (False, 1)])
def test_time_ordered_features_are_split_without_shuffle(
    spark, sales, large_scale_paths, in_order, shuffles
):
    history = History.of(sales)
    expected_df = split_by_time(
        materialise(history.with_everything(sales)), TRAIN_VALIDATION_TEST_SPLIT
    )
    actual_df = split_by_time(
        materialise(history.with_everything(sales, in_order)),
        TRAIN_VALIDATION_TEST_SPLIT,
        is_parquet=True,
    )
    assert count_shuffles(actual_df, "product_revenue") == shuffles
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_rows(actual_df.select(*expected_df.columns), collect_rows(expected_df))
