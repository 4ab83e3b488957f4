"""Streaming order ingestion from CSV exports in a landing folder and from the order feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.orders import first_violation, sale_rules
from ordertide.operators.cleaning import CONTENT_COLUMNS
from ordertide.operators.joins import anti_join
from ordertide.operators.ordering import top_n_rows
from ordertide.operators.preparation import fill_product_name, enrich_order_lines
from ordertide.plans.inputs import JobInputs
from ordertide.schemas import (
    ARRIVAL_ORDER,
    DOUBLE,
    BASE_LINE_SCHEMA,
    LONG,
    ORDER_FEED_SCHEMA,
    PREPARED_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from ordertide.sources import csv_records, exports
from ordertide.sources.scratch import materialise
from ordertide.sources.store import Store, Table
from ordertide.sources.tables import JobOutputs
from ordertide.streaming.runner import (
    REPLAY_BATCH_COLUMN,
    TableChanges,
    replay,
    replay_table,
    start_query,
)

FILE_DEDUP_KEYS = ("file_name", "digest")
EXPORT_TABLES = {
    "prepared": Table(struct(struct(file_id=LONG), PREPARED_SCHEMA)),
    "quarantine": Table(exports.REJECTED_RECORD),
    "quarantined_files": Table(exports.REJECTED_FILE),
    "loaded_files": Table(
        struct(file_id=LONG, file_name=STRING, digest=STRING, record_count=LONG),
        FILE_DEDUP_KEYS,
        write_once=True,
    ),
    "counters": Table.of_totals(keys=struct(counter=STRING), sums=struct(amount=LONG)),
}
CLEAN_TABLES = {
    "clean": Table(
        struct(
            BASE_LINE_SCHEMA,
            buyer_region=STRING,
            order_value_ghs=DOUBLE,
            received_at=TIMESTAMP_NTZ,
        )
    ),
    "quarantine": Table(struct(ORDER_FEED_SCHEMA, rule_name=STRING)),
}


def start_export_ingest(
    landing_dir: str, region_map: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append the orders from each new CSV file in ``landing_dir`` to an ``EXPORT_TABLES`` store.

    A file with the same name and content as an earlier one is a duplicate and is skipped entirely.
    All other files are loaded, regardless of their modification time.
    """

    def compute_changes(batch: DataFrame) -> TableChanges:
        records_df = exports.parse_records(batch)
        files_df = exports.describe_files(records_df)
        deduped_df = materialise(
            top_n_rows(files_df, ["arrival", "file_id"], 1, "copy_no", FILE_DEDUP_KEYS)
        )
        new_files_df = materialise(
            anti_join(
                deduped_df, store.read("loaded_files", only=deduped_df), FILE_DEDUP_KEYS
            )
        )
        line_offset = dict(store.read("counters").collect()).get("lines") or 0
        validated_records = exports.JudgedRecords.of(
            records_df, new_files_df, line_offset
        )
        return {
            "prepared": enrich_order_lines(validated_records.accepted(), region_map),
            "quarantine": validated_records.rejected(),
            "quarantined_files": validated_records.rejected_files(),
            "loaded_files": new_files_df,
            "counters": new_files_df.selectExpr(
                "'lines' AS counter", "sum(last_line_no) AS amount"
            ),
        }

    raw_lines_df = csv_records.read_lines(store.spark.readStream, landing_dir)
    return start_query(
        raw_lines_df,
        store,
        compute_changes,
        interval,
        on_read=csv_records.with_read_order,
    )


def validate_and_deduplicate(feed: DataFrame) -> DataFrame:
    """Return an update-mode stream of each sale's first occurrence, plus invalid lines with their failed rule."""
    validated_df = fill_product_name(feed).withColumns(
        {
            "rule_name": first_violation(sale_rules()),
            "batch_time": F.current_timestamp(),
        }
    )
    # Unlike dropDuplicates, an aggregation keeps the earliest record and combines duplicates before the
    # shuffle. Update mode emits every group that a batch updates; new groups have only one batch_time.
    invalid_id = F.when(F.isnotnull("rule_name"), F.col("line_id")).alias("invalid_id")
    deduped_df = validated_df.groupBy(*CONTENT_COLUMNS, "rule_name", invalid_id).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return deduped_df.filter("is_new").select("first.*", *CONTENT_COLUMNS, "rule_name")


def start_cleaning(
    feed: DataFrame, region_map: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated valid lines to a ``CLEAN_TABLES`` store and quarantine invalid lines."""

    def compute_changes(batch: DataFrame) -> TableChanges:
        return {
            "clean": enrich_order_lines(
                batch.filter(F.isnull("rule_name")), region_map
            ),
            "quarantine": batch.dropna(subset="rule_name"),
        }

    return start_query(
        validate_and_deduplicate(feed),
        store,
        compute_changes,
        interval,
        output_mode="update",
    )


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV export exactly once as it lands in a folder, skipping duplicate files."""
    inputs = JobInputs(spark, data_dir)
    store = Store(
        spark, JobOutputs(spark, output_dir).path("export_stream"), EXPORT_TABLES
    )
    landing_dir = f"{store.folder}/landing"
    start_stream = partial(start_export_ingest, landing_dir, inputs.region_map, store)
    stage_files = partial(exports.land_exports, by=REPLAY_BATCH_COLUMN)
    replay(
        inputs.table("export_files"),
        ["received_at", "file_id"],
        landing_dir,
        stage_files,
        start_stream,
    )
    return store.read("prepared").drop("line_id")


def stream_clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate order lines as they arrive, quarantining invalid ones."""
    inputs = JobInputs(spark, data_dir)
    store = Store(
        spark, JobOutputs(spark, output_dir).path("clean_stream"), CLEAN_TABLES
    )
    start_stream = partial(start_cleaning, region_map=inputs.region_map, store=store)
    replay_table(inputs.table("order_feed"), store, start_stream)
    return store.read("clean")
