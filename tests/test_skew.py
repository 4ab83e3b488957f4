"""Test that skewed keys are distributed across tasks without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordertide import settings
from ordertide.operators.joins import lookup_join, lookup_column, anti_join_history
from ordertide.operators.running import (
    max_measure,
    line_count,
    sum_measure,
    aggregate_by_key,
    with_running_measures,
)
from ordertide.operators.skew import SkewSample, with_range_bucket
from ordertide.sources.scratch import materialise
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    get_query_plan,
    collect_rows,
)

ROW_COUNT = 3000
ORDER_COLUMNS = ["time", "id"]

pytestmark = pytest.mark.usefixtures("large_scale_paths")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and time, and a third have a null key."""
    return materialise(
        spark.range(ROW_COUNT).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
            "IF(id % 3 = 0, 7, hash(id) % 50) AS time",
            "nullif(id % 11, 0) AS amount",
        )
    )


@pytest.fixture(params=["listed", "tabled", "shuffled"])
def cuts(request, spark):
    """Run with range boundaries inlined in the plan, in broadcast tables, or in shuffle-joined tables."""
    table_conf = {settings.INLINE_CHUNKS: "8"}
    conf_by_strategy = {
        "listed": {},
        "tabled": table_conf,
        "shuffled": table_conf | NO_BROADCAST_CONF,
    }
    with configured(spark, conf_by_strategy[request.param]):
        yield


def make_measures():
    return {
        "n": line_count(),
        "sum": sum_measure(F.col("amount")),
        "top": max_measure(F.col("amount")),
    }


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "amount"]])
def test_running_measures_match_native_window(skewed, cuts, keys):
    partition_window = Window.partitionBy(*keys)
    preceding_window = partition_window.orderBy(*ORDER_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = skewed.withColumns(
        {
            "n": F.count("*").over(preceding_window),
            "sum": F.zeroifnull(F.sum("amount").over(preceding_window)),
            "top": F.max("amount").over(preceding_window),
            "all": F.count("*").over(partition_window),
        }
    )
    result = with_running_measures(
        skewed, keys, ORDER_COLUMNS, make_measures(), {"all": line_count()}
    )
    assert_same_rows(result, collect_rows(expected))


def test_running_measures_resume_from_opening_totals(skewed, cuts):
    earlier_df = skewed.filter("time < 0")
    later_df = skewed.filter("time >= 0")
    opening_df = aggregate_by_key(earlier_df, ["key"], make_measures())
    expected = with_running_measures(
        skewed, ["key"], ORDER_COLUMNS, make_measures()
    ).filter("time >= 0")
    result = with_running_measures(
        later_df, ["key"], ORDER_COLUMNS, make_measures(), opening=opening_df
    )
    assert_same_rows(result, collect_rows(expected))


def test_twenty_thousand_chunks_match_native_window_without_bloating_plan(spark):
    df = spark.range(700_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 50) AS key", "hash(id) AS time"
    )
    with configured(
        spark, {settings.MAX_CHUNK_ROWS: "32", "spark.sql.shuffle.partitions": "8"}
    ):
        sample = SkewSample.of(df, df.columns)
        chunked_df = sample.pieces(["key"], ORDER_COLUMNS).assign(df, "piece")
        assert chunked_df.agg(F.max("piece")).first()[0] > 20_000
        result = with_running_measures(
            df, ["key"], ORDER_COLUMNS, {"n": line_count()}, sample=sample
        )
        expected_count = (
            F.row_number().over(Window.partitionBy("key").orderBy(*ORDER_COLUMNS)) - 1
        )
        comparison_df = result.select((F.col("n") == expected_count).alias("same"))
        assert comparison_df.groupBy("same").count().collect() == [(True, 700_000)]
    assert len(get_query_plan(result)) < 50_000


def test_range_bucket_filter_limits_boundary_comparisons(skewed):
    first_bucket_df = with_range_bucket(skewed, ["id"], 500, "run").filter("run = 0")
    assert get_query_plan(first_bucket_df).count("<=") < 50
    assert sorted(row.id for row in first_bucket_df.collect()) == list(
        range(ROW_COUNT // 500)
    )


def test_chunk_size_does_not_exceed_average_rows_per_task(spark, skewed):
    chunks = SkewSample.of(skewed, skewed.columns).pieces(["key"], ORDER_COLUMNS)
    chunk_sizes_df = chunks.assign(skewed, "piece").groupBy("key", "piece").count()
    max_chunk_size = chunk_sizes_df.agg(F.max("count")).first()[0]
    assert len(chunks.by_key) == 2
    assert max_chunk_size <= ROW_COUNT / spark.sparkContext.defaultParallelism


def test_range_buckets_are_ordered_and_balanced_regardless_of_partitioning(
    skewed, cuts
):
    def collect_buckets(df):
        bucketed_rows = with_range_bucket(
            df.select(*ORDER_COLUMNS), ORDER_COLUMNS, 9, "run"
        ).collect()
        return [
            sorted(row[:2] for row in bucketed_rows if row.run == bucket_id)
            for bucket_id in range(9)
        ]

    buckets = collect_buckets(skewed)
    assert buckets == collect_buckets(skewed.repartition(5))
    assert sum(buckets, []) == sorted(skewed.select(*ORDER_COLUMNS).collect())
    assert all(abs(len(bucket) - ROW_COUNT / 9) < ROW_COUNT / 30 for bucket in buckets)


def test_dimension_is_broadcast_only_when_small(spark, skewed):
    dim_df = materialise(skewed.filter("id < 100").groupBy("key").count())
    count_by_key = dict(dim_df.collect())
    expected = [
        row | {"count": count_by_key.get(row["key"])} for row in collect_rows(skewed)
    ]

    inlined_df = lookup_column(skewed, dim_df, "key", "count")
    broadcast_df = lookup_join(skewed, dim_df, ["key"])
    assert "Join" not in get_query_plan(
        inlined_df
    ) and "BroadcastHashJoin" in get_query_plan(broadcast_df)
    assert_same_rows(inlined_df, expected)
    assert_same_rows(broadcast_df, expected)
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        salted_df = lookup_column(skewed, dim_df, "key", "count")
        assert "Broadcast" not in get_query_plan(salted_df)
        assert_same_rows(salted_df, expected)
        rows_with_partition_id = collect_rows(
            salted_df.withColumn("task", F.spark_partition_id())
        )
        assert (
            len({row["task"] for row in rows_with_partition_id if row["key"] == "hot"})
            > 1
        )


def test_anti_join_history_keeps_only_new_keys(spark, skewed):
    batch_df = spark.range(ROW_COUNT - 2, ROW_COUNT + 2)
    assert sorted(
        row.id for row in anti_join_history(batch_df, skewed, ["id"]).collect()
    ) == [ROW_COUNT, ROW_COUNT + 1]


def test_range_bucket_filter_does_not_duplicate_boundary_search(skewed):
    bucketed_df = with_range_bucket(skewed, ORDER_COLUMNS, 9, "piece")
    assert len(get_query_plan(bucketed_df.filter("piece > 0"))) < 2 * len(
        get_query_plan(bucketed_df)
    )
