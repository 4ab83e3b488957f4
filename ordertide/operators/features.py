"""Assembly of the feature table and the model input."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ordertide.concurrency import run_concurrently
from ordertide.functions.dates import calendar_columns
from ordertide.operators.daily import (
    after_warm_up,
    daily_totals,
    demand_series,
    drop_warm_up,
    with_daily_columns,
)
from ordertide.operators.history import History
from ordertide.operators.ordering import TRAIN_VALIDATION_TEST_SPLIT, split_by_time
from ordertide.operators.sentiment import Scorer, attach_scores, name_scores
from ordertide.schemas import (
    DOUBLE,
    FEATURES_SCHEMA,
    MODEL_FEATURES,
    MODEL_INPUT_SCHEMA,
    STRING,
    TARGET_COLUMN,
    SchemaError,
    struct,
)
from ordertide.sources.scratch import materialise

FILL_VALUE_SCHEMA = struct(feature=STRING, fill_value=DOUBLE)

_NUMERIC_COLUMNS = (*MODEL_FEATURES, TARGET_COLUMN)


@dataclass(frozen=True)
class DemandContext:
    """Sales with daily, promotion, product, region and retailer features, plus their demand series."""

    lines: DataFrame
    series: DataFrame

    @classmethod
    def of(
        cls, sales: DataFrame, point_in_time: bool = False, in_order: bool = False
    ) -> "DemandContext":
        lines, series_df = run_concurrently(
            sales.sparkSession,
            lambda: History.of(sales, point_in_time).with_everything(sales, in_order),
            partial(_materialise_demand_series, sales, point_in_time),
        )
        return cls(with_daily_columns(lines, series_df), series_df)

    def feature_table(self) -> DataFrame:
        """Build the features stage table. Warm-up lines contribute to history before being dropped."""
        lines = drop_warm_up(self.lines).withColumns(calendar_columns("order_ts"))
        return lines.selectExpr(*FEATURES_SCHEMA.names)


def cast_model_columns(lines: DataFrame) -> DataFrame:
    """Cast the features and the target to double."""
    if missing_columns := sorted(set(_NUMERIC_COLUMNS) - set(lines.columns)):
        raise SchemaError(
            f"The model input lacks the columns {', '.join(missing_columns)}"
        )
    return lines.selectExpr(
        *(
            f"double({name}) AS {name}" if name in _NUMERIC_COLUMNS else f"`{name}`"
            for name in lines.columns
        )
    )


def model_input(scored_features_df: DataFrame, is_parquet: bool = False) -> DataFrame:
    """Build the model input from a stored sentiment table.

    Casts the model columns to double, drops rows where any is null or NaN, then indexes the rows
    and splits them by time. See ``split_by_time`` for ``is_parquet``.
    """
    lines = cast_model_columns(scored_features_df)
    has_missing_sql = " OR ".join(
        f"isnull({name}) OR isnan({name})" for name in _NUMERIC_COLUMNS
    )
    # The filter reads every feature and defeats column pruning in later scans, so apply it only if needed.
    if lines.filter(has_missing_sql).count():
        lines = lines.dropna(subset=list(_NUMERIC_COLUMNS))
    return split_by_time(
        lines, TRAIN_VALIDATION_TEST_SPLIT, is_parquet=is_parquet
    ).selectExpr(*MODEL_INPUT_SCHEMA.names)


def model_input_from_cleaned(
    cleaned_df: DataFrame,
    scorer: Scorer,
    point_in_time: bool = False,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the model input in one query plan, without writing the two intermediate stage tables.

    To keep shuffled rows narrow, names are replaced by their scores before the first shuffle, and
    lines are indexed before the flags and daily columns are added. Point-in-time features are null
    where there is no history; all others are non-null. ``passthrough_columns`` lists additional
    cleaned columns to keep.
    """
    history, is_after_warm_up, series_df, scores = run_concurrently(
        cleaned_df.sparkSession,
        partial(History.of, cleaned_df, point_in_time),
        partial(after_warm_up, cleaned_df),
        partial(_materialise_demand_series, cleaned_df, point_in_time),
        partial(name_scores, cleaned_df, scorer),
    )
    lines = history.with_totals(
        attach_scores(cleaned_df, scores, scorer), cleaned_df, numbered=is_after_warm_up
    )
    lines = split_by_time(
        lines.filter(is_after_warm_up),
        TRAIN_VALIDATION_TEST_SPLIT,
        history.sample,
        cleaned_df.filter(is_after_warm_up),
    )
    lines = with_daily_columns(history.with_flags(lines), series_df)
    lines = cast_model_columns(lines.withColumns(calendar_columns("order_ts")))
    return lines.selectExpr(*MODEL_INPUT_SCHEMA.names, *passthrough_columns)


def feature_means(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> dict[str, float]:
    """Return each feature's mean for imputing missing values, or 0 if it has no non-null values."""
    means_df = df.selectExpr(
        *(f"coalesce(avg({name}), 0D) AS {name}" for name in features)
    )
    return means_df.collect()[0].asDict()


def _materialise_demand_series(sales: DataFrame, point_in_time: bool) -> DataFrame:
    return materialise(demand_series(daily_totals(sales), point_in_time=point_in_time))
