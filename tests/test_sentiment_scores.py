"""Tests that product names are scored without a shuffle when the score lookup is too large to broadcast."""

from ordertide.operators import sentiment
from ordertide.operators.sentiment import attach_scores, name_scores
from ordertide.plans.inputs import JobInputs
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    collect_rows,
    count_shuffles,
)


def test_scoring_without_broadcast_does_not_shuffle_lines(spark, data_dir):
    inputs = JobInputs(spark, data_dir)
    lines_df = inputs.order_lines
    scores_df = name_scores(inputs.order_lines, inputs.scorer)
    expected = collect_rows(attach_scores(lines_df, scores_df))
    assert any(row["sentiment_score"] for row in expected)
    with configured(spark, NO_BROADCAST_CONF):
        scored_df = attach_scores(lines_df, scores_df, inputs.scorer)
        assert count_shuffles(scored_df, "line_id") == 0
        assert_same_rows(scored_df, expected, tolerance=0)


def test_large_term_list_is_not_inlined_in_query_plan(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(sentiment, "INLINE_TERMS", 1)
    assert JobInputs(spark, awkward_dir).scorer.row_score is None
