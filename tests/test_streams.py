"""Test that streaming results are independent of batch boundaries, redeliveries and restarts."""

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from ordertide import settings
from ordertide.catalog import discover_jobs
from ordertide.operators.cleaning import CONTENT_COLUMNS
from ordertide.sources.files import ManifestLog
from ordertide.sources.profile_store import define_profile_tables
from ordertide.sources.store import Store
from ordertide.streaming import adaptive, forecasts, monitors
from tests.support import (
    assert_same_rows,
    configured,
    collect_rows,
    run_reference_sql,
    read_table_rows,
    write_table,
)

LIVE_FORECASTS_JOB = "stream_live_order_forecasts"


class FaultInjectingStore(Store):
    """Store that fails each batch's first attempt: before the commit for batch 0, after it otherwise."""

    def __init__(self, *args):
        super().__init__(*args)
        self.attempted = set()

    def commit(self, label, changes, number=0):
        should_fail = number not in self.attempted
        self.attempted.add(number)
        if not (should_fail and number == 0):
            super().commit(label, changes, number)
        if should_fail:
            raise RuntimeError("stopped")


def expected_new_sale_ids(data_dir):
    """Return the IDs of feed sales absent from history, deduplicated by content keeping the first arrival."""
    history_ids = {row["line_id"] for row in read_table_rows(data_dir, "order_lines")}
    first_id_by_content = {}
    new_sale_ids = {
        row["line_id"] for row in run_reference_sql(data_dir, "feed_sales")
    } - history_ids
    for row in sorted(
        read_table_rows(data_dir, "order_feed"),
        key=lambda r: (r["received_at"], r["line_id"]),
    ):
        if row["line_id"] in new_sale_ids:
            filled_row = (
                row | {"product_name": "Unknown"}
                if row["product_name"] is None
                else row
            )
            first_id_by_content.setdefault(
                tuple(filled_row[name] for name in CONTENT_COLUMNS), row["line_id"]
            )
    return sorted(first_id_by_content.values())


def assert_every_line_is_accounted_for(store, data_dir):
    forecast_rows, quarantined_rows = (
        collect_rows(store.read(name)) for name in ("forecasts", "quarantine")
    )
    feed_ids = {row["line_id"] for row in read_table_rows(data_dir, "order_feed")}
    assert sorted(row["line_id"] for row in forecast_rows + quarantined_rows) == sorted(
        feed_ids
    )
    assert not any(row["rule_name"].endswith("outlier") for row in quarantined_rows)


def test_rerunning_completed_replay_is_idempotent(spark, sample_dir, tmp_path):
    first_run_rows = collect_rows(
        monitors.stream_error_drift(spark, sample_dir, str(tmp_path))
    )
    assert_same_rows(
        monitors.stream_error_drift(spark, sample_dir, str(tmp_path)), first_run_rows
    )
    assert (
        Store(spark, f"{tmp_path}/drift_stream", monitors.DRIFT_TABLES).version() == 3
    )
    assert "RocksDB" in (tmp_path / "drift_stream/checkpoint/offsets/0").read_text()


def test_replays_recover_from_second_batch_failure_with_same_results(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_publish = ManifestLog.publish
    failed_dirs = set()

    def publish_with_one_failure(self, number, content):
        # At this point the batch's tables are written, but its manifest is not yet published.
        if (
            "broken" in self.folder
            and content["numbers"].get("batch") == 1
            and self.folder not in failed_dirs
        ):
            failed_dirs.add(self.folder)
            raise RuntimeError("stopped")
        return original_publish(self, number, content)

    def run_with_restart(job_name):
        session = spark.newSession()
        output_dir = f"{tmp_path}/broken/{job_name}"
        with pytest.raises(StreamingQueryException, match="stopped"):
            catalog[job_name](session, sample_dir, output_dir)
        return collect_rows(catalog[job_name](session, sample_dir, output_dir))

    def run_uninterrupted(job_name):
        return collect_rows(catalog[job_name](spark.newSession(), sample_dir))

    monkeypatch.setattr(ManifestLog, "publish", publish_with_one_failure)
    catalog = discover_jobs()
    job_names = [
        "run_adaptive_learning",
        "stream_profile_lookups",
        "stream_export_ingest",
        "stream_error_drift",
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        for actual, expected in zip(
            pool.map(run_with_restart, job_names),
            pool.map(run_uninterrupted, job_names),
        ):
            assert_same_rows(actual, expected)


def test_longer_feed_is_replayed_in_more_micro_batches(spark, awkward_dir, tmp_path):
    with configured(spark, {settings.REPLAY_BATCH_ROWS: "300"}):
        result = monitors.stream_error_drift(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result, run_reference_sql(awkward_dir, "stream_error_drift"))
    assert (
        Store(spark, f"{tmp_path}/drift_stream", monitors.DRIFT_TABLES).version() == 5
    )


def test_adaptive_learning_raises_before_initial_fit(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store", adaptive.ADAPTIVE_TABLES)
    with pytest.raises(adaptive.NotFittedError):
        adaptive.start_adaptive_learning(spark.readStream.format("rate").load(), store)
