"""Tests for query plan properties that affect performance at scale."""

import re

import pytest

from ordertide.catalog import discover_jobs
from tests.support import get_query_plan

JOBS = discover_jobs()


@pytest.mark.parametrize("name", ["update_log_tail", "actual_vs_predicted"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(JOBS[name](spark, sample_dir))
    )
