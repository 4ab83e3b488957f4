"""Tests that feature sort tasks stay small, even when the session uses few shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from ordertide import settings
from ordertide.operators.history import History
from ordertide.sources.scratch import materialise
from tests.support import configured

ROWS, PIECE_ROWS = 4000, 200


@pytest.mark.parametrize("in_order", [False, True])
def test_partition_size_is_bounded_by_chunk_size(spark, in_order):
    sales_df = spark.range(ROWS).selectExpr(
        "id AS line_id",
        "string(id % 997) AS product_code",
        "string(id % 53) AS retailer_id",
        "string(id % 3) AS buyer_region",
        "timestamp_ntz '2024-01-01' + make_dt_interval(pmod(hash(id), 400)) AS order_ts",
        "1 + id % 11 AS order_quantity",
        "double(1 + id % 13) AS price_per_unit",
    )
    sales_df = materialise(sales_df)
    chunk_conf = dict.fromkeys(
        [settings.MIN_CHUNK_ROWS, settings.MAX_CHUNK_ROWS], str(PIECE_ROWS)
    )
    with configured(spark, chunk_conf):
        features = History.of(sales_df).with_everything(sales_df, in_order)
        partition_sizes = (
            features.withColumn("task", F.spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
    assert partition_sizes.sum() == ROWS
    assert partition_sizes.max() <= 3 * PIECE_ROWS


@pytest.mark.parametrize("listed_pieces", [512, 8])
def test_skewed_product_gets_dedicated_partition_per_time_range(spark, listed_pieces):
    sales_df = spark.range(ROWS).selectExpr(
        "id AS line_id",
        "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 997) END AS product_code",
        "string(id % 53) AS retailer_id",
        "string(id % 3) AS buyer_region",
        "timestamp_ntz '2024-01-01' + make_dt_interval(pmod(hash(id), 400)) AS order_ts",
        "1 + id % 11 AS order_quantity",
        "double(1 + id % 13) AS price_per_unit",
    )
    sales_df = materialise(sales_df)
    chunk_conf = dict.fromkeys(
        [settings.MIN_CHUNK_ROWS, settings.MAX_CHUNK_ROWS], str(PIECE_ROWS)
    )
    with configured(spark, chunk_conf | {settings.INLINE_CHUNKS: str(listed_pieces)}):
        features = (
            History.of(sales_df)
            .with_everything(sales_df)
            .withColumn("task", F.spark_partition_id())
        )
        features = (
            features.fillna({"product_code": "none"})
            .toPandas()
            .sort_values(["order_ts", "line_id"])
        )
    assert len(features) == ROWS
    assert list(features.product_order_freq) == list(
        features.groupby("product_code").cumcount()
    )
    assert features.task.value_counts().max() <= 2 * PIECE_ROWS
    hot_key_partitions = features.task[features.product_code.isin(["hot", "none"])]
    for _, partition_rows in features[features.task.isin(hot_key_partitions)].groupby(
        "task"
    ):
        assert partition_rows.product_code.nunique() == 1
        assert partition_rows.product_order_freq.diff().dropna().eq(1).all()
