"""Online learning on order lines with precomputed features: predict, log, train and update profiles.

Each micro-batch commits its weights, log entries and profile changes atomically, so no line is
logged, trained on or counted twice after a restart.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.concurrency import run_concurrently
from ordertide.models.linear import LinearModel
from ordertide.models.online import fit_online, learn_in_order
from ordertide.operators.metrics import accuracy
from ordertide.operators.ordering import filter_split
from ordertide.operators.profiles import PRODUCT_PROFILE, RETAILER_PROFILE
from ordertide.operators.running import line_count, with_running_measures
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import (
    DOUBLE,
    LONG,
    SAVED_MODELS_SCHEMA,
    TIMESTAMP_NTZ,
    EVENT_TIME_ORDER,
    struct,
)
from ordertide.sources import profile_store
from ordertide.sources.scratch import materialise
from ordertide.sources.store import Store, Table
from ordertide.sources.tables import JobOutputs
from ordertide.streaming.runner import TableChanges, replay_table, start_query

MODEL_TABLE = Table(SAVED_MODELS_SCHEMA, ["model_name"])
ADAPTIVE_TABLES = {
    **profile_store.define_profile_tables(RETAILER_PROFILE),
    **profile_store.define_profile_tables(PRODUCT_PROFILE),
    "model": MODEL_TABLE,
    "update_log": Table(
        struct(
            line_id=LONG,
            actual=DOUBLE,
            predicted=DOUBLE,
            error=DOUBLE,
            retailer_lines=LONG,
            product_lines=LONG,
            logged_at=TIMESTAMP_NTZ,
        )
    ),
}


class NotFittedError(RuntimeError):
    """Raised when the online model is used before its initial fit."""


def load_current_model(store: Store) -> LinearModel:
    """Load the model weights and scaler from the store's latest commit."""
    model_rows = store.read("model").collect()
    if not model_rows:
        raise NotFittedError(
            f"{store.folder} holds no model: bootstrap it from history first"
        )
    return LinearModel.from_row(model_rows[0])


def bootstrap_adaptive(train: DataFrame, store: Store) -> None:
    """Initialise an ``ADAPTIVE_TABLES`` store from model input rows that include ``buyer_region``."""
    model, retailer_tables, product_tables = run_concurrently(
        store.spark,
        partial(fit_online, train),
        partial(profile_store.built_profiles, RETAILER_PROFILE, train),
        partial(profile_store.built_profiles, PRODUCT_PROFILE, train),
    )
    store.replace(
        {**retailer_tables, **product_tables, "model": model.to_table(store.spark)}
    )


def start_adaptive_learning(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Train on a stream of model input rows in ``row_index`` order. The store must be bootstrapped."""
    load_current_model(store)

    def update_model(batch: DataFrame) -> TableChanges:
        # Materialise the sorted features so that both training passes share a single shuffle.
        model, log_df = learn_in_order(
            load_current_model(store), materialise(batch.sort("row_index"))
        )
        keys_df = batch.select(
            "row_index", RETAILER_PROFILE.key, PRODUCT_PROFILE.key, *EVENT_TIME_ORDER
        )
        counts_df = _with_profile_lines(store, keys_df).select(
            "row_index", "retailer_lines", "product_lines"
        )
        log_df = log_df.join(counts_df, "row_index").withColumn(
            "logged_at", F.localtimestamp()
        )
        return {"model": model.to_table(store.spark), "update_log": log_df}

    def compute_changes(batch: DataFrame) -> TableChanges:
        model_changes, retailer_changes, product_changes = run_concurrently(
            store.spark,
            partial(update_model, batch),
            partial(profile_store.profile_changes, store, RETAILER_PROFILE, batch),
            partial(profile_store.profile_changes, store, PRODUCT_PROFILE, batch),
        )
        return {**model_changes, **retailer_changes, **product_changes}

    return start_query(
        lines.dropDuplicates(["line_id"]), store, compute_changes, interval
    )


def run_adaptive_learning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bootstrap profiles and the online model on the training split, then stream the test split."""
    outputs = JobOutputs(spark, output_dir)
    input_df = JobInputs(spark, data_dir).model_input(carry=["buyer_region"])
    store = Store(spark, outputs.path("adaptive_store"), ADAPTIVE_TABLES)
    if not store.version():
        bootstrap_adaptive(filter_split(input_df, "train"), store)
    replay_table(
        filter_split(input_df, "test"),
        store,
        partial(start_adaptive_learning, store=store),
        EVENT_TIME_ORDER,
    )
    log_df = store.read("update_log")
    outputs.write_all(
        adaptive_accuracy=accuracy(log_df),
        profile_summary=profile_store.summarize_stores(store, store),
        slow_movers=store.read(PRODUCT_PROFILE.name).filter("is_slow_mover"),
        top_retailers=profile_store.get_top_retailers(store),
    )
    return log_df.drop("logged_at")


def _with_profile_lines(store: Store, batch: DataFrame) -> DataFrame:
    """Add the retailer and product profiles' running line counts, including the current line."""
    df = batch
    for spec, stored_col, output_col in (
        (RETAILER_PROFILE, "order_count", "retailer_lines"),
        (PRODUCT_PROFILE, "total_orders", "product_lines"),
    ):
        state_df = store.read(spec.name, only=batch).withColumnRenamed(
            stored_col, output_col
        )
        df = with_running_measures(
            df,
            [spec.key],
            EVENT_TIME_ORDER,
            {output_col: line_count()},
            opening=state_df,
        )
        df = df.withColumn(output_col, F.col(output_col) + 1)
    return df
