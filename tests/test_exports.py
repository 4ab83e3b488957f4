import csv
import io
import os
import random
import re
from datetime import datetime

from ordertide.operators.preparation import default_region_map
from ordertide.sources.store import Store
from ordertide.streaming.orders import (
    EXPORT_TABLES,
    start_export_ingest,
    stream_export_ingest,
)
from tests.awkward import CSV_HEADER
from tests.support import assert_same_rows, column, read_table_rows


def parse_quantity(text):
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    raise ValueError(text)


def parse_time(text):
    return datetime.strptime(
        text, "%m/%d/%Y %H:%M" if "/" in text else "%Y-%m-%d %H:%M:%S"
    )


def parse_price(text):
    if set(text) <= set("+-.0123456789"):
        return float(text)
    raise ValueError(text)


def reference_parse_csv(file):
    """Yield the validation status and fields of each record, parsed with Python's ``csv`` module."""
    text = file["csv_bytes"].decode("utf-8-sig", "replace")
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    parsers = {3: ("bad_quantity", parse_quantity), 4: ("bad_date", parse_time)}
    parsers[5] = ("bad_price", parse_price)
    for record in records[1:]:
        fields = [
            None if field in ("", "NA", "N/A", "NULL", "NaN") else field
            for field in record
        ]
        errors = ["bad_header"] * (records[0] != CSV_HEADER.split(","))
        errors += ["bad_field_count"] * (len(fields) != 8)
        for index, (error_code, parse) in parsers.items():
            try:
                if not errors and fields[index] is not None:
                    fields[index] = parse(fields[index])
            except ValueError:
                errors.append(error_code)
        yield (*errors, "accepted")[0], fields


def expected_prepared_rows(data_dir, files):
    region_by_country = {
        row["country"]: row["buyer_region"]
        for row in read_table_rows(data_dir, "region_map")
    }
    accepted_records = [
        (file["file_id"], *fields)
        for file in sorted(files, key=lambda file: file["file_id"])
        for status, fields in reference_parse_csv(file)
        if status == "accepted"
    ]
    return [
        {
            "file_id": file_id,
            "order_id": order,
            "product_code": code,
            "product_name": name,
            "order_quantity": quantity,
            "order_ts": order_ts,
            "price_per_unit": price,
            "retailer_id": retailer and retailer.removesuffix(".0"),
            "buyer_region_original": country,
            "buyer_region": region_by_country.get(country, country),
            "order_value_ghs": None if None in (quantity, price) else quantity * price,
            "order_month": order_ts and order_ts.month,
            "order_day": order_ts and f"{order_ts:%A}",
            "order_year": order_ts and order_ts.year,
        }
        for file_id, order, code, name, quantity, order_ts, price, retailer, country in accepted_records
    ]


def test_stream_skips_resent_files(spark, data_dir):
    unique_files = {}
    files = read_table_rows(data_dir, "export_files")
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        unique_files.setdefault((file["file_name"], file["csv_bytes"]), file)
    expected = expected_prepared_rows(data_dir, unique_files.values())
    assert_same_rows(stream_export_ingest(spark, data_dir), expected)


def write_export_file(path, order):
    path.parent.mkdir(parents=True)
    path.write_text(f"{CSV_HEADER}\n{order},A,MUG,6,12/31/2010 8:26,2.5,501,France\n")


def test_stream_ingests_old_file_once_and_quarantines_malformed_input(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store", EXPORT_TABLES)

    def run_ingest():
        start_export_ingest(
            f"{tmp_path}/in", default_region_map(spark), store
        ).awaitTermination()

    write_export_file(tmp_path / "in/fresh/a.csv", "1")
    run_ingest()
    write_export_file(old_file := tmp_path / "in/restored/b.csv", "2")
    os.utime(old_file, (old_file.stat().st_mtime - 400 * 86_400,) * 2)
    # Both files are deliberately malformed: CR-only line endings make each parse as one huge record.
    records = "3,A,MUG,6,12/31/2010 8:26,2.5,501,France\r" * 40_000
    (tmp_path / "in/all.csv").write_text(f"{CSV_HEADER}\r{records}")
    (tmp_path / "in/body.csv").write_text(f"{CSV_HEADER}\n{records}")
    run_ingest()
    run_ingest()
    assert column(store.read("prepared"), "order_id") == ["1", "2"]
    assert [row.reason for row in store.read("quarantine").collect()] == [
        "bad_field_count"
    ]
    assert [
        row.path.rpartition("/")[2] for row in store.read("quarantined_files").collect()
    ] == ["all.csv"]


def test_running_stream_ingests_files_with_special_characters_in_path(spark, tmp_path):
    write_export_file(tmp_path / "in/day 1/100% é.csv", "1")
    store = Store(spark, f"{tmp_path}/store", EXPORT_TABLES)
    query = start_export_ingest(
        f"{tmp_path}/in", default_region_map(spark), store, interval="1 second"
    )
    try:
        query.processAllAvailable()
        write_export_file(tmp_path / "later/resent/100% é.csv", "1")
        write_export_file(tmp_path / "later/changed/100% é.csv", "2")
        (tmp_path / "later").rename(tmp_path / "in/day 2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(store.read("prepared").select("line_id", "order_id").collect()) == {
        1: "1",
        2: "2",
    }
