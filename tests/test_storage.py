"""Test the table store, scratch storage, schema validation and stage CSV output."""

import os
from datetime import datetime
from itertools import product
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from ordertide import settings
from ordertide.schemas import LONG, ORDER_LINES_SCHEMA, SchemaError, struct
from ordertide.sources import store as store_module
from ordertide.sources.scratch import materialise, scratch_scope, get_scratch_root
from ordertide.sources.store import Store, Table
from ordertide.sources.tables import JobOutputs
from tests.support import assert_same_rows, configured, make_df, make_order_line

PAIRS_SCHEMA = struct(key=LONG, amount=LONG)
TABLES = {
    "appended": Table(PAIRS_SCHEMA),
    "replaced": Table(PAIRS_SCHEMA, ["key"]),
    "summed": Table.of_totals(struct(key=LONG), struct(amount=LONG)),
}


def make_pairs_df(spark, keys, amount):
    return make_df(
        spark, [{"key": key, "amount": amount} for key in keys], PAIRS_SCHEMA
    )


def test_commits_append_upsert_and_sum_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_RUNS", 2)
    store = Store(spark, str(tmp_path), TABLES)
    assert store.read("summed").collect() == []
    for amount, keys in (
        (1, [None, 1]),
        (10, [1, 2]),
        (100, []),
        (1000, [2]),
        (5, [None, 3]),
    ):
        store.commit(
            "test",
            dict.fromkeys(TABLES, make_pairs_df(spark, keys, amount)) if keys else {},
        )
    assert store.read("appended").count() == 7
    assert dict(store.read("replaced").collect()) == {None: 5, 1: 10, 2: 1000, 3: 5}
    assert dict(store.read("summed").collect()) == {None: 6, 1: 11, 2: 1010, 3: 5}
    assert store.read("summed", only=make_pairs_df(spark, [1, 1, 9], 0)).collect() == [
        (1, 11)
    ]

    snapshot_df = store.read("appended")
    store.replace({"summed": make_pairs_df(spark, [4], 2)})
    assert store.read("summed").collect() == [(4, 2)]
    assert (store.read("appended").count(), snapshot_df.count()) == (0, 7)


def test_lookup_prunes_buckets_and_small_commits_are_compacted(spark, tmp_path):
    store = Store(spark, str(tmp_path), TABLES)
    single_key_df = make_pairs_df(spark, [77], 1)
    with configured(spark, {settings.BUCKET_BYTES: "60000"}):
        store.replace(
            {"summed": spark.range(100_000).selectExpr("id AS key", "id AS amount")}
        )
        all_files, (bucket_file,) = (
            store.read("summed").inputFiles(),
            store.read("summed", single_key_df).inputFiles(),
        )
        assert len(all_files) >= 8
        for _ in range(50):
            store.commit("test", {"summed": single_key_df})
    assert store.read("summed", single_key_df).collect() == [(77, 127)]
    assert store.read("summed", single_key_df.limit(0)).collect() == []
    assert store.read("summed").count() == 100_000
    assert set(all_files) & set(store.read("summed", single_key_df).inputFiles()) == {
        bucket_file
    }
    assert len(list(tmp_path.glob("summed/*"))) <= 2 * store_module.MAX_RUNS
    assert len(list(tmp_path.glob("commits/0*"))) == store_module.RETAINED_COMMITS + 1


def test_compaction_does_not_rewrite_large_appended_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_RUNS", 2)
    store = Store(spark, str(tmp_path), TABLES)
    large_files = set()
    with configured(spark, {settings.BUCKET_BYTES: "20000"}):
        for _ in range(3):
            store.commit(
                "test",
                {"appended": spark.range(9000).selectExpr("id AS key", "id AS amount")},
            )
            large_files |= set(store.read("appended").inputFiles())
        for key in range(5):
            store.commit("test", {"appended": make_pairs_df(spark, [key], 1)})
    all_files = set(store.read("appended").inputFiles())
    assert large_files < all_files and len(all_files - large_files) <= 2
    assert store.read("appended").count() == 27_005


def test_store_preserves_files_written_by_previous_process(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "RETAINED_COMMITS", 0)
    Store(spark, str(tmp_path), TABLES).replace(
        {"appended": make_pairs_df(spark, [1], 1)}
    )
    existing_paths = set(tmp_path.rglob("*"))
    Store(spark, str(tmp_path), TABLES).replace({})
    assert existing_paths < set(tmp_path.rglob("*"))


def test_failed_commit_preserves_previous_state(spark, tmp_path):
    store = Store(spark, str(tmp_path), TABLES)
    store.commit("first", {"replaced": make_pairs_df(spark, [1], 1)})
    failing_df = spark.range(1).selectExpr(
        "id AS key", "bigint(raise_error('stop')) AS amount"
    )
    with pytest.raises(PySparkException):
        store.commit(
            "second", {"replaced": make_pairs_df(spark, [1], 2), "summed": failing_df}
        )
    store.commit("third", {"appended": make_pairs_df(spark, [1], 3)})
    assert store.read("replaced").collect() == [(1, 1)]
    assert (store.last_number("first"), store.last_number("second")) == (0, -1)


def test_scratch_scope_uses_shared_root_and_deletes_only_its_own_files(spark):
    def materialise_and_get_path(df):
        return urlparse(materialise(df).inputFiles()[0]).path

    unscoped_path = materialise_and_get_path(spark.range(3))
    with scratch_scope(spark):
        scoped_path = materialise_and_get_path(spark.range(3))
    assert scoped_path.startswith(urlparse(get_scratch_root(spark)).path)
    assert os.path.exists(unscoped_path) and not os.path.exists(scoped_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_write_refuses_to_overwrite_non_table_directory(spark, tmp_path):
    notes_path = tmp_path / "cleaned" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        JobOutputs(spark, str(tmp_path)).write("cleaned", spark.range(1))
    assert notes_path.read_text() == "keep"


def test_read_reports_all_missing_or_mistyped_columns(spark):
    outputs = JobOutputs(spark)
    lines_df = make_df(spark, [make_order_line(1)])
    outputs.write(
        "lines",
        lines_df.drop("country").withColumn("line_id", lines_df.line_id.cast("string")),
    )
    with pytest.raises(
        SchemaError, match="line_id is string, not bigint; column country is missing"
    ):
        outputs.read("lines", ORDER_LINES_SCHEMA)


def test_stage_csv_round_trip_is_lossless(spark):
    # Synthetic names: every combination of up to three characters that are special in CSV.
    tokens = [
        "",
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "#",
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    names = [
        None,
        "NA",
        "\\N",
        "null",
        "x" * 200_000,
        *{"".join(p) for p in product(tokens, repeat=3)},
    ]
    rows = [
        make_order_line(line_id, product_name=name, country=name)
        for line_id, name in enumerate(names)
    ]
    rows += [
        make_order_line(-1, price_per_unit=5e-324) | {"order_ts": datetime.min},
        make_order_line(-2, price_per_unit=1.7976931348623157e308)
        | {"order_ts": datetime.max},
    ]
    outputs = JobOutputs(spark)
    outputs.write_csv("stage", make_df(spark, rows[:5]))
    assert_same_rows(
        outputs.write_csv("stage", make_df(spark, rows)), rows, tolerance=0
    )


def test_stage_csv_is_split_into_files_for_parallel_reads(spark):
    with configured(spark, {settings.CSV_FILE_ROWS: "100"}):
        stored_df = JobOutputs(spark).write_csv(
            "stage", spark.range(950, numPartitions=1)
        )
    assert len(stored_df.inputFiles()) == 10
    assert sorted(row.id for row in stored_df.collect()) == list(range(950))
