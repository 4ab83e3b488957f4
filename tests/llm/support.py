"""Helpers for building small synthetic test corpora."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = [
    "document",
    "fingerprint",
    "score",
    "spans",
    "row",
    "cleaned",
    "seed",
    "head",
    "part",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Two WORDS",
    "nul\0inside \0",
    "é e\N{COMBINING ACUTE ACCENT} İstanbul ΟΔΟΣ ǅ ß ﬁ 😀👍🏽 中文字 ½ ٣",
    "a\N{NO-BREAK SPACE}b \N{NO-BREAK SPACE} \N{EM SPACE} c\x85d \x1c e\N{IDEOGRAPHIC SPACE}  f \n g  ",
    "\N{ZERO WIDTH NO-BREAK SPACE}it's I'LL 'tis  1234 -- <|endoftext|><|startoftext|>x <|ENDOFTEXT|>",
    " \N{COMBINING ACUTE ACCENT}a" + "a" * 300 + " " + "ab" * 33 + " " + "=" * 64,
]


def make_prose(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ren",
        "mo",
        "ion",
        "ke",
        "lu",
        "st",
        "an",
        "é",
        "or",
        "the",
        "ing",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_random_text(
    length: int, seed: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_corpus(
    spark: SparkSession, texts: list, ids: list | None = None, key: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of texts plus ``CONFLICTING_COLUMNS``. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    columns = {key: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["kept"] * len(texts), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(2)


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
