"""Tests that jobs that only fit or apply a model prune unused columns before materialising."""

import pytest

from ordertide.plans import inputs
from ordertide.plans.scoring import score_with_saved_models
from ordertide.schemas import MODEL_FEATURES, TARGET_COLUMN
from tests.support import make_order_line, write_tables


@pytest.mark.parametrize("job", [score_with_saved_models])
def test_materialises_only_model_input_columns(spark, tmp_path, monkeypatch, job):
    materialised_dfs = []
    original_materialise = inputs.materialise

    def materialise_spy(df):
        materialised_dfs.append(original_materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(inputs, "materialise", materialise_spy)
    lines = [make_order_line(month, f"2024-{month:02d}-01") for month in range(1, 13)]
    job(spark, write_tables(tmp_path, order_lines=lines))
    (model_input_df,) = materialised_dfs
    assert model_input_df.columns == [
        "line_id",
        "row_index",
        "split",
        *MODEL_FEATURES,
        TARGET_COLUMN,
    ]
    assert sorted(row.line_id for row in model_input_df.collect()) == list(range(2, 13))
