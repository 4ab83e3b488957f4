"""Jobs that score data with saved models and evaluate logged predictions."""

import re
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.literals import empty_table
from ordertide.models.linear import LinearModel, with_problem
from ordertide.models.online import learn_in_order
from ordertide.operators.joins import lookup_join
from ordertide.operators.metrics import accuracy, forecast_error, clean_prediction_log
from ordertide.operators.ordering import top_n_rows, with_row_index
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import DOUBLE, LONG, STRING, TARGET_COLUMN, struct
from ordertide.sources.scratch import materialise
from ordertide.sources.tables import JobOutputs

CURRENT_ONLINE_MODEL = "online_v2"
CHART_POINTS = 300
TAIL_ENTRIES = 10
UNKNOWN_PRODUCT = "unknown"
# Number of models scored per scan. More would exceed Spark's codegen size limit for a projection.
MODELS_PER_SCAN = 8

MODEL_PREDICTIONS_SCHEMA = struct(
    model_name=STRING, line_id=LONG, actual=DOUBLE, predicted=DOUBLE
)
UPDATE_LOG_SCHEMA = struct(
    line_id=LONG, row_index=LONG, actual=DOUBLE, predicted=DOUBLE, error=DOUBLE
)


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Score every order line with each valid saved linear model, and report the invalid models."""
    inputs = JobInputs(spark, data_dir, stage_dir)
    models_df = with_problem(inputs.table("saved_models"))
    input_df = inputs.model_input(with_keys=False)
    valid_models = map(
        LinearModel.from_row, models_df.filter(F.isnull("reason")).toLocalIterator()
    )

    def predict(models: tuple[LinearModel, ...]) -> DataFrame:
        model_columns = {f"model_{index}": model for index, model in enumerate(models)}
        wide_df = input_df.select(
            "line_id",
            F.col(TARGET_COLUMN).alias("actual"),
            *(model.prediction().alias(name) for name, model in model_columns.items()),
        )
        by_model = F.map_from_arrays(
            F.lit([m.model_name for m in models]), F.array(*model_columns)
        )
        return wide_df.select(
            "line_id", "actual", F.explode(by_model).alias("model_name", "predicted")
        )

    predictions_df = reduce(
        DataFrame.unionByName,
        map(predict, batched(valid_models, MODELS_PER_SCAN)),
        empty_table(spark, MODEL_PREDICTIONS_SCHEMA),
    )
    return JobOutputs(spark, output_dir).write_all(
        saved_model_predictions=predictions_df,
        unusable_models=models_df.dropna(subset="reason").select(
            "model_name", "reason"
        ),
    )["saved_model_predictions"]


def replay_online_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CURRENT_ONLINE_MODEL,
    stage_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Replay all historical lines through the saved online model, predicting each before training on it.

    Writes the update log and saves the final weights as the next model version. If ``model_dir``
    (the output directory of a previous run) is given, training resumes from the version saved there.
    """
    inputs = JobInputs(spark, data_dir, stage_dir)
    outputs = JobOutputs(spark, output_dir)
    if model_dir:
        initial_model = LinearModel.load(spark, f"{model_dir}/models/{model_name}")
    elif not (initial_model := find_model(inputs.table("saved_models"), model_name)):
        return outputs.write("update_log", empty_table(spark, UPDATE_LOG_SCHEMA))
    trained_model, log_df = learn_in_order(initial_model, inputs.model_input())
    next_model = replace(trained_model, model_name=get_next_version_name(model_name))
    next_model.save(spark, outputs.path(f"models/{next_model.model_name}"))
    return outputs.write("update_log", log_df.select(*UPDATE_LOG_SCHEMA.names))


def find_model(models_df: DataFrame, model_name: str) -> LinearModel | None:
    """Return the saved model with the given name, or None if it is missing or invalid."""
    row = (
        with_problem(models_df)
        .filter((F.col("model_name") == model_name) & F.isnull("reason"))
        .first()
    )
    return row and LinearModel.from_row(row)


def get_next_version_name(model_name: str) -> str:
    """Increment the version suffix, e.g. ``online_v2`` to ``online_v3``. No suffix means version 1."""
    base_name, version = re.fullmatch(r"(?s)(.*?)(?:_v(\d+))?", model_name).groups("1")
    return f"{base_name}_v{int(version) + 1}"


def regression_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute RMSE, MAE and R2 for each logged model, rank by RMSE, and write the result as CSV."""
    log_df = clean_prediction_log(JobInputs(spark, data_dir).table("prediction_log"))
    metrics_df = materialise(accuracy(log_df, ["model_name"]))
    ranked_df = with_row_index(metrics_df, ["rmse", "model_name"])
    ranked_df = ranked_df.select(
        *metrics_df.columns, (F.col("row_index") + 1).cast("int").alias("rmse_rank")
    )
    JobOutputs(spark, output_dir).write_csv("regression_metrics", ranked_df)
    return ranked_df


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's first 300 predictions by order time, with the actual quantities."""
    log_df = _enrich_log_entries(JobInputs(spark, data_dir), "order_ts").dropna(
        subset="order_ts"
    )
    order_by = ["order_ts", "line_id", "log_id"]
    points_df = top_n_rows(
        log_df, order_by, CHART_POINTS, "point_no", ["model_name"], start=0
    )
    return points_df.select(
        "model_name", "point_no", "line_id", "order_ts", "actual", "predicted"
    )


def update_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ten latest log entries with their absolute errors."""
    log_df = clean_prediction_log(
        JobInputs(spark, data_dir).table("prediction_log").dropna(subset="logged_at")
    )
    order_by = [F.desc("logged_at"), F.desc("log_id")]
    latest_df = top_n_rows(
        log_df.drop("line_id"), order_by, TAIL_ENTRIES, "recency", ["model_name"]
    )
    return latest_df.withColumn("error", F.abs(forecast_error()))


def forecast_error_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate over-forecast units, under-forecast units and MAE by model and product."""
    log_df = _enrich_log_entries(JobInputs(spark, data_dir), "product_code")
    log_df = log_df.fillna({"product_code": UNKNOWN_PRODUCT})
    error, zero = forecast_error(), F.lit(0.0)
    return log_df.groupBy("model_name", "product_code").agg(
        F.count("*").alias("n_scored"),
        F.sum("actual").alias("actual_units"),
        F.sum(F.greatest(zero, error)).alias("over_units"),
        F.sum(F.greatest(zero, -error)).alias("under_units"),
        F.avg(F.abs(error)).alias("mae"),
    )


def _enrich_log_entries(inputs: JobInputs, column: str) -> DataFrame:
    log_df = inputs.table("prediction_log")
    lines_df = inputs.order_lines.select("line_id", column)
    return lookup_join(
        clean_prediction_log(log_df), lines_df, ["line_id"], key_source=log_df
    )
