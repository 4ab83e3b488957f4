"""Test that micro-batch running totals shuffle only the required columns."""

from ordertide.operators.ordering import filter_split
from ordertide.plans.inputs import JobInputs
from ordertide.sources.store import Store
from ordertide.streaming import adaptive
from tests.support import column, count_shuffles


def test_profile_line_counts_do_not_shuffle_feature_columns(
    spark, sample_dir, tmp_path, monkeypatch
):
    shuffle_counts = []
    original_with_profile_lines = adaptive._with_profile_lines

    def spy_with_profile_lines(store, batch_df):
        result_df = original_with_profile_lines(store, batch_df)
        shuffle_counts.append(count_shuffles(result_df, "lag_7"))
        return result_df

    monkeypatch.setattr(adaptive, "_with_profile_lines", spy_with_profile_lines)
    input_df = JobInputs(spark, sample_dir).model_input(carry=["buyer_region"])
    store = Store(spark, f"{tmp_path}/store", adaptive.ADAPTIVE_TABLES)
    test_df = filter_split(input_df, "test")
    adaptive.bootstrap_adaptive(filter_split(input_df, "train"), store)
    test_df.write.parquet(f"{tmp_path}/landing")
    stream_df = spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/landing")
    adaptive.start_adaptive_learning(stream_df, store).awaitTermination()
    assert shuffle_counts == [0]
    assert column(store.read("update_log"), "actual") == column(
        test_df, "order_quantity"
    )
