import pytest

from ordertide.__main__ import main
from ordertide.catalog import discover_jobs
from tests.support import assert_same_rows, run_reference_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_result_and_reports(spark, sample_dir, tmp_path, capsys):
    main(["run", "regression_metrics", "--data", sample_dir, "--output", str(tmp_path)])
    assert "rmse_rank" in capsys.readouterr().out
    assert list(tmp_path.glob("regression_metrics/*.csv"))
    result_df = spark.read.parquet(f"{tmp_path}/results/regression_metrics")
    assert_same_rows(result_df, run_reference_sql(sample_dir, "regression_metrics"))
