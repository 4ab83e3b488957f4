"""Tests for the least-squares and online models, with NumPy and plain-loop reference implementations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from ordertide.plans import scoring
from ordertide.schemas import MODEL_FEATURES, TARGET_COLUMN
from ordertide.sources.scratch import materialise

FEATURE_COLUMNS = list(MODEL_FEATURES)


def reference_least_squares(
    train_pdf: pd.DataFrame, eval_pdf: pd.DataFrame
) -> np.ndarray:
    non_constant_cols = [
        name for name in FEATURE_COLUMNS if train_pdf[name].nunique() > 1
    ]
    mean = train_pdf[non_constant_cols].mean()
    std = train_pdf[non_constant_cols].std()
    x = (train_pdf[non_constant_cols] - mean) / std
    y = train_pdf[TARGET_COLUMN] - train_pdf[TARGET_COLUMN].mean()
    weights, *_ = np.linalg.lstsq(x, y)
    return (
        (eval_pdf[non_constant_cols] - mean) / std
    ).to_numpy() @ weights + train_pdf[TARGET_COLUMN].mean()


def build_prediction_rows(
    eval_pdf: pd.DataFrame, predictions, **extra_cols
) -> list[dict]:
    result_pdf = eval_pdf[["line_id"]].assign(
        actual=eval_pdf[TARGET_COLUMN], predicted=predictions, **extra_cols
    )
    return result_pdf.to_dict("records")


def reference_sgd(intercept: float, weights: np.ndarray, features: np.ndarray, targets):
    """Run SGD row by row and return the prediction made before each update, plus the final parameters."""
    predictions = []
    for x, y in zip(features, targets):
        predictions.append(intercept + x @ weights)
        error = predictions[-1] - y
        intercept = intercept - 0.01 * error
        weights = 0.999999 * weights - 0.01 * error * x
    return np.array(predictions), intercept, weights


def test_unusable_saved_models_are_reported(spark, awkward_dir, tmp_path):
    scoring.score_with_saved_models(spark, awkward_dir, str(tmp_path))
    assert dict(spark.read.parquet(f"{tmp_path}/unusable_models").collect()) == {
        "no_terms": "no_terms",
        "null_term": "bad_weight",
        "endless": "bad_intercept",
        "retired": "unknown_feature",
        "damaged": "bad_weight",
    }
    assert (
        scoring.replay_online_updates(spark, awkward_dir, model_name="damaged").count()
        == 0
    )
