"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import re
import string

import pytest
from pyspark.sql import functions as F

from ordertide.llm import jobs
from ordertide.llm.secret_scan import (
    SECRET_KINDS,
    MarkovRatio,
    build_training_samples,
    redact_secrets,
    find_secret_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_random_text,
    make_prose,
)
from tests.support import get_query_plan, read_table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX_DIGITS = "0123456789abcdef"


def reference_spans(text):
    rules = [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": SECRET_KINDS[kind_index], "start": start, "end": end}
        for start, kind_index, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return MarkovRatio.fit(
        build_training_samples(
            make_corpus(spark, [None, *(make_prose(400, seed) for seed in range(20))])
        )
    )


def scan_texts(spark, model, texts):
    rows = collect_sorted_by_id(
        make_corpus(spark, texts).withColumn(
            "spans", find_secret_spans(F.col("text"), model)
        )
    )
    return [row["spans"] for row in rows]


def test_known_pattern_spans_match_regex_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é PassWord : 'hunter2' 😀 api_key=abcde apikey=abcdef",
        "token=token =abcdefgh paſſword=abcdefgh toKen=abcdefgh",
        f"AKIA{'X' * 15} AKIA{'X' * 16} AKIAAKIA{'1' * 30}",
        f'{make_random_text(23, 1, HEX_DIGITS)} {make_random_text(24, 2, HEX_DIGITS)}x secret="{make_random_text(40, 3, HEX_DIGITS)}"',
        *(
            "é".join(make_random_text(24, n, HEX_DIGITS) for n in range(count))
            for count in (127, 128, 129, 3000)
        ),
    ]
    actual = [
        [span for span in spans if span["kind"] != "random"]
        for spans in scan_texts(spark, model, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]


def test_markov_model_distinguishes_unseen_random_strings_from_identifiers(
    spark, model
):
    alphabets = [
        HEX_DIGITS,
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    random_keys = [
        make_random_text(20 + seed % 4, seed, alphabets[seed % 3])
        for seed in range(300)
    ]
    phrases = [make_prose(8, 1000 + seed).replace("é", "e") for seed in range(100)]
    identifiers = [text.title().replace(" ", "") for text in phrases] + [
        text.replace(" ", "_") for text in phrases
    ]
    identifiers += [
        "getElementsByClassName",
        "DEFAULT_RETRY_INTERVAL_SECONDS",
        "internationalisation",
        "=" * 40,
    ]
    flagged = [
        bool(spans) for spans in scan_texts(spark, model, random_keys + identifiers)
    ]
    assert sum(flagged[: len(random_keys)]) >= 0.97 * len(random_keys)
    assert not any(flagged[len(random_keys) :])


def test_model_without_valid_samples_flags_no_random_strings(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("abc", None)], "sample string, is_random boolean"
    )
    assert scan_texts(
        spark, MarkovRatio.fit(samples_df), [make_random_text(40, 1)]
    ) == [[]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        f"{bom}😀 token={make_random_text(40, 1, HEX_DIGITS)}{bom} and {make_random_text(32, 2)}": f"{bom}😀 [SECRET]{bom} and [SECRET]",
        " ".join([make_random_text(24, 3, HEX_DIGITS)] * 300): " ".join(
            ["[SECRET]"] * 300
        ),
        make_prose(50_000, 4): make_prose(50_000, 4),
        "": "",
        None: None,
    }
    documents_df = make_corpus(spark, list(cases)).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    result_df = redact_secrets(documents_df, model)
    assert result_df.dtypes == documents_df.dtypes
    expected = [
        (redacted, -1 if redacted == original else len(redacted), "kept")
        for original, redacted in cases.items()
    ]
    assert [
        (row["text"], row["n_chars"], row["cleaned"])
        for row in collect_sorted_by_id(result_df)
    ] == expected


def test_job_avoids_python_udfs_and_reports_all_known_patterns(spark, sample_dir):
    result_df = jobs.secret_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_sorted_by_id(result_df)
    assert [row["doc_id"] for row in rows] == sorted(texts)
    for row in rows:
        expected_spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in reference_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(SECRET_KINDS[:3])
        ] == expected_spans
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in expected_spans)
            for kind in SECRET_KINDS[:3]
        )
