"""Edge-case tests for the business rules, with hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from ordertide.functions.dates import calendar_columns
from ordertide.operators.cleaning import Cleaning
from ordertide.operators.daily import daily_totals, demand_series
from ordertide.operators.features import DemandContext, model_input
from ordertide.operators.history import History
from ordertide.operators.metrics import accuracy
from ordertide.operators.ordering import (
    TRAIN_VALIDATION_TEST_SPLIT,
    TimeCuts,
    split_by_time,
)
from ordertide.operators.profiles import (
    PRODUCT_PROFILE,
    RETAILER_PROFILE,
    update_profiles,
)
from ordertide.operators.scaling import Ranges
from ordertide.operators.sentiment import WordWeightScorer, with_sentiment
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import (
    ARRIVAL_ORDER,
    MODEL_FEATURES,
    MODEL_INPUT_SCHEMA,
    ORDER_FEED_SCHEMA,
    SchemaError,
)
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    make_order_line,
    collect_rows,
)


@pytest.fixture
def five_sales(spark):
    sales = [
        ("2011-01-01", "B", "r1", 2, 10.0),
        ("2011-01-02", "A", "r2", 4, 10.0),
        ("2011-03-02", "A", "r2", 6, 10.0),
        ("2011-05-01", "A", "r1", 8, 4.0),
        ("2011-05-01", "A", "r1", 11, 8.0),
    ]
    col_names = (
        "order_ts",
        "product_code",
        "retailer_id",
        "order_quantity",
        "price_per_unit",
    )
    lines = [
        make_order_line(i, **dict(zip(col_names, sale))) for i, sale in enumerate(sales)
    ]
    return make_df(spark, lines).withColumnRenamed("country", "buyer_region")


def test_history_counts_only_strictly_earlier_lines(five_sales):
    rows = collect_rows(
        History.of(five_sales).with_everything(five_sales).orderBy("line_id")
    )
    expected = {
        "is_promoted": [0, 0, 0, 1, 0],
        "discount_depth": [0, 0, 0, 0.5, 0],
        "product_total_demand": [0, 0, 4, 10, 18],
        "product_unique_buyers": [0, 0, 1, 1, 2],
        "product_revenue": [0, 0, 40, 100, 132],
        "days_since_last_order": [999, 999, 59, 60, 0],
        "is_slow_mover": [1, 1, 0, 1, 0],
        "region_avg_order_value": [55, 48, 40, 50, 44],
        "retailer_avg_quantity": [7, 5, 4, 2, 5],
        "retailer_total_spend": [0, 0, 40, 20, 52],
    }
    assert {name: [row[name] for row in rows] for name in expected} == expected


def test_point_in_time_features_do_not_leak_future_sales(spark, awkward_dir):
    sales_df = JobInputs(spark, awkward_dir).regional_sales()
    before_cutoff = "order_ts < '2023-09-01 12:00'"

    def build_features(df):
        return (
            DemandContext.of(df, point_in_time=True)
            .lines.filter(before_cutoff)
            .drop("daily_demand")
        )

    assert_same_rows(
        build_features(sales_df),
        collect_rows(build_features(sales_df.filter(before_cutoff))),
    )


def test_constant_price_has_zero_discount(spark):
    sales_df = make_df(
        spark, [make_order_line(i, price_per_unit=1e12 + 0.1) for i in range(100)]
    )
    assert set(
        column(History.of(sales_df).with_promotions(sales_df), "discount_depth")
    ) == {0.0}


def test_outlier_bounds_are_fitted_sequentially_on_remaining_rows(spark):
    quantity_price_pairs = zip([1, 2, 3, 4, 5, 100], [1.0, 1.0, 1.0, 1.0, 9.0, 9.0])
    lines = [
        make_order_line(n, order_quantity=q, price_per_unit=p)
        for n, (q, p) in enumerate(quantity_price_pairs)
    ]
    cleaning = Cleaning.fit(make_df(spark, lines))
    assert [fence[1:] for fence in cleaning.fences] == [
        (-1.5, 8.5),
        (1, 1),
        (-0.5, 5.5),
    ]
    assert column(cleaning.survivors(), "line_id") == [0, 1, 2, 3]
    assert column(cleaning.removed_lines(), "rule_name") == [
        "price_outlier",
        "quantity_outlier",
    ]


def test_removed_lines_match_audit_counts(spark, awkward_dir):
    cleaning = Cleaning.fit(JobInputs(spark, awkward_dir).order_lines)
    audit_df = (
        cleaning.audit().filter("rows_removed > 0").select("rule_name", "rows_removed")
    )
    assert dict(
        cleaning.removed_lines().groupBy("rule_name").count().collect()
    ) == dict(audit_df.collect())


def test_sunday_january_first_is_in_last_iso_week_of_previous_year(spark):
    calendar_cols = calendar_columns("order_ts")
    row = (
        make_df(spark, [make_order_line(1, "2023-01-01 23:59")])
        .select(*calendar_cols.values())
        .first()
    )
    assert row[1:] == (2023, 1, 1, 52, "Sunday", 6, 1)


def test_rolling_statistics_include_days_without_sales(spark):
    quantity_by_day = {"2010-12-31": 6, "2011-01-02 23:00": 2, "2011-01-04": 4}
    sales_df = make_df(
        spark,
        [
            make_order_line(q, day, order_quantity=q)
            for day, q in quantity_by_day.items()
        ],
    )
    series = demand_series(daily_totals(sales_df)).orderBy("order_date").collect()
    assert [row.daily_demand for row in series] == [6, 0, 2, 0, 4]
    assert [row.rolling_7_avg for row in series] == pytest.approx([6, 3, 8 / 3, 2, 2.4])
    expected_std = [None, 4.2426, 3.0551, 2.8284, 2.6077]
    assert [row.rolling_7_std for row in series] == pytest.approx(
        expected_std, abs=1e-4
    )


def test_split_boundaries_use_double_precision_arithmetic(spark):
    lines_df = make_df(spark, [make_order_line(i) for i in range(90)])
    expected = ["train"] * 62 + ["validation"] * 14 + ["test"] * 14
    assert (
        column(split_by_time(lines_df, TRAIN_VALIDATION_TEST_SPLIT), "split")
        == expected
    )
    split_df = lines_df.withColumn(
        "split",
        TimeCuts.find(lines_df, TRAIN_VALIDATION_TEST_SPLIT).split_name(
            TRAIN_VALIDATION_TEST_SPLIT
        ),
    )
    assert column(split_df, "split") == expected


def test_scaling_is_not_clipped_and_zero_range_divides_by_one(spark):
    df = spark.range(1, 5).selectExpr("2 * id AS rising", "IF(id < 4, 5, 8) AS flat")
    ranges = Ranges.fit(df.filter("rising < 8"), df.columns)
    assert df.select(*map(ranges.scaled, df.columns)).collect() == [
        (0, 0),
        (0.5, 0),
        (1, 0),
        (1.5, 3),
    ]


def test_model_input_drops_incomplete_rows_and_raises_on_missing_columns(spark):
    default_features = dict.fromkeys(MODEL_FEATURES, 1.0)
    overrides = [{}, {"lag_7": None}, {"discount_depth": float("nan")}, {}]
    df = make_df(
        spark,
        [
            make_order_line(n, **default_features | override)
            for n, override in enumerate(overrides)
        ],
        MODEL_INPUT_SCHEMA,
    )
    assert dict(model_input(df).select("line_id", "row_index").collect()) == {
        0: 0,
        3: 1,
    }
    with pytest.raises(SchemaError, match="lag_14"):
        model_input(df.drop("lag_14"))


def test_profiles_keep_latest_quantities_and_positive_reorder_intervals(spark):
    daily_timestamps = [datetime(2024, 1, 1, 23) + timedelta(day) for day in range(35)]
    timestamps = [*daily_timestamps, daily_timestamps[-1] + timedelta(hours=2)]
    sales_df = make_df(
        spark,
        [
            make_order_line(n, t.isoformat(), order_quantity=n + 1)
            for n, t in enumerate(timestamps)
        ],
    )
    (profile,) = update_profiles(RETAILER_PROFILE, sales_df).collect()
    assert profile.demand_history == list(range(7, 37))
    assert profile.reorder_pattern == [1] * 10


def test_out_of_order_arrival_gives_negative_days_since_last_sale(spark):
    lines = [
        make_order_line(1, "2024-01-05 10:00:00.000001", received_at="2024-02-01"),
        make_order_line(2, "2024-01-05 10:00:00", received_at="2024-02-02"),
    ]
    (profile,) = update_profiles(
        PRODUCT_PROFILE, make_df(spark, lines, ORDER_FEED_SCHEMA), ARRIVAL_ORDER
    ).collect()
    assert (profile.days_since_last_sale, profile.is_slow_mover) == (-1, False)


def test_names_sharing_a_product_code_are_scored_separately(spark, awkward_dir):
    terms_df = JobInputs(spark, awkward_dir).table("sentiment_terms")
    lines_df = make_df(
        spark,
        [
            make_order_line(1, product_name=" Lovely"),
            make_order_line(2, product_name="a " * 512 + "broken"),
        ],
    )

    def get_scores(scorer):
        return column(with_sentiment(lines_df, scorer), "sentiment_score")

    assert get_scores(WordWeightScorer(terms_df)) == pytest.approx(
        [0.8176, 0], abs=1e-4
    )
    assert get_scores(WordWeightScorer(terms_df, None)) == pytest.approx(
        [0.8176, -0.8176], abs=1e-4
    )


def test_accuracy_metrics_match_hand_computed_values(spark):
    forecasts_df = spark.sql("VALUES (1D, 1D), (2D, 2D), (3D, 5D)").toDF(
        "actual", "predicted"
    )
    assert accuracy(forecasts_df).collect() == [(3, 1.1547, 0.6667, -1.0)]
