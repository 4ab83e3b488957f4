"""Live forecasts for raw feed lines: validate, compute features from state, predict, then train.

Every distinct line is written to exactly one of two tables. Each new sale goes to ``forecasts``,
regardless of its quantity or price; the outlier fences only determine whether the model trains on it.
All other lines go to ``quarantine`` with a rejection reason.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.concurrency import run_concurrently
from ordertide.models.online import fit_online, learn_in_order
from ordertide.operators.cleaning import Cleaning
from ordertide.operators.features import feature_means, model_input_from_cleaned
from ordertide.operators.sentiment import Scorer
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import (
    BOOLEAN,
    DOUBLE,
    BASE_LINE_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from ordertide.sources.scratch import materialise
from ordertide.sources.store import Store, Table
from ordertide.sources.tables import JobOutputs
from ordertide.streaming import features
from ordertide.streaming.adaptive import MODEL_TABLE, load_current_model
from ordertide.streaming.runner import TableChanges, replay_table, start_query

FORECAST_LINE_SCHEMA = struct(
    line_id=LONG,
    received_at=TIMESTAMP_NTZ,
    order_ts=TIMESTAMP_NTZ,
    product_code=STRING,
    retailer_id=STRING,
    accepted=BOOLEAN,
)
FORECAST_TABLES = {
    **features.FEATURE_STATE,
    "model": MODEL_TABLE,
    "forecasts": Table(
        struct(FORECAST_LINE_SCHEMA, actual=DOUBLE, predicted=DOUBLE, error=DOUBLE)
    ),
    "quarantine": Table(
        struct(BASE_LINE_SCHEMA, received_at=TIMESTAMP_NTZ, rule_name=STRING)
    ),
}


def bootstrap_forecasts(
    history_df: DataFrame, region_map: DataFrame, scorer: Scorer, store: Store
) -> None:
    """Initialise a ``FORECAST_TABLES`` store from raw history, fitting the model on point-in-time features."""
    cleaning = Cleaning.fit(history_df)
    cleaned_df, codes = cleaning.coded_survivors(region_map)
    train_df = materialise(
        model_input_from_cleaned(cleaned_df, scorer, point_in_time=True)
    )
    fill_values = feature_means(train_df)
    model, feature_state = run_concurrently(
        store.spark,
        lambda: fit_online(train_df.fillna(fill_values)),
        lambda: features.starting_feature_state(
            history_df, cleaned_df, cleaning.fences, codes, fill_values
        ),
    )
    store.replace({**feature_state, "model": model.to_table(store.spark)})


def start_live_forecasts(
    feed: DataFrame,
    region_map: DataFrame,
    scorer: Scorer,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Forecast each new sale and train on those within the outlier fences. Quarantine all other lines."""
    load_current_model(store)

    def compute_changes(batch: DataFrame) -> TableChanges:
        validated_df = features.judge_lines(store, batch, region_map)
        new_sales_df = validated_df.filter(F.isnull("rule_name"))
        features_df = materialise(features.live_features(store, new_sales_df, scorer))
        model, forecasts_df = learn_in_order(
            load_current_model(store),
            features_df,
            FORECAST_LINE_SCHEMA.names,
            learns=F.col("accepted"),
        )
        return {
            **features.feature_state_changes(new_sales_df, features_df),
            "model": model.to_table(store.spark),
            "forecasts": forecasts_df,
            "quarantine": validated_df.dropna(subset="rule_name"),
        }

    return start_query(
        feed.dropDuplicates(["line_id"]), store, compute_changes, interval
    )


def stream_live_order_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each raw incoming line from incrementally updated features, then train on it."""
    inputs = JobInputs(spark, data_dir)
    store = Store(
        spark, JobOutputs(spark, output_dir).path("forecast_stream"), FORECAST_TABLES
    )
    if not store.version():
        bootstrap_forecasts(inputs.order_lines, inputs.region_map, inputs.scorer, store)
    start_stream = partial(
        start_live_forecasts,
        region_map=inputs.region_map,
        scorer=inputs.scorer,
        store=store,
    )
    replay_table(inputs.table("order_feed"), store, start_stream)
    return store.read("forecasts")
