"""Forecast accuracy metrics, computed from the ``actual`` and ``predicted`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import is_finite


def forecast_error() -> Column:
    """Return the signed error, which is positive when the forecast is too high."""
    return F.col("predicted") - F.col("actual")


def clean_prediction_log(log_df: DataFrame) -> DataFrame:
    """Drop invalid rows from a batch or streaming prediction log and deduplicate retried writes."""
    is_valid = F.isnotnull("model_name") & is_finite("actual") & is_finite("predicted")
    return log_df.filter(is_valid).dropDuplicates(["log_id"])


def accuracy(
    predictions_df: DataFrame, keys: Sequence[str] = (), decimals: int | None = 4
) -> DataFrame:
    """Compute RMSE, MAE and R2 per key, rounded to ``decimals``. R2 is null if the actuals are constant."""
    error = forecast_error()
    mse = F.avg(error * error)
    r2 = F.when(
        F.min("actual") < F.max("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
    )
    metrics = {"rmse": F.sqrt(mse), "mae": F.avg(F.abs(error)), "r2": r2}
    return predictions_df.groupBy(*keys).agg(
        F.count("*").alias("n_scored"),
        *(
            (metric if decimals is None else F.bround(metric, decimals)).alias(name)
            for name, metric in metrics.items()
        ),
    )
