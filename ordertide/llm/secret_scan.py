"""Detect and redact credentials using only Spark's built-in functions.

Three regexes match known secret formats. Other long tokens are scored with two character-level
Markov chains, one trained on random strings and one on ordinary identifiers. A token is flagged if
it is more likely under the random model. Transition counting and token scoring run in the JVM, and
scanning requires no shuffle.
"""

import codecs
import json
import math
import operator
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.ordering import sample_exactly

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = r"[0-9a-f]{24,}"
MIN_ASSIGNED_VALUE_LENGTH = 6
SECRET_KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[SECRET]"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"
_SCAN_BLOCK_SIZE = 128
_NUM_CODE_PHRASES = 1_000

# Common source code words, so the model learns typical identifiers even from a prose-only corpus.
_CODE_WORDS = """abstract account adapter add application array attribute buffer build cache callback
    check class client collection column command config connection context controller count create
    data default delete directory document download element error event exception factory file filter
    format function get group handler header index input instance interface item key length list load
    manager maximum message method module name network number object option output package parameter
    path policy property provider query queue read request resource response result schema server
    service session set size source state status stream string system table test thread timeout type
    update user util value version view window with worker write"""


@dataclass(frozen=True)
class MarkovRatio:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram, in hundredths of a bit."""

    centibits: tuple[int, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "MarkovRatio":
        """Fit both chains from the bigram counts of the ``sample`` strings, labelled by ``is_random``.

        Rows containing a null and bigrams with a character outside the key alphabets are ignored.
        With no samples the two chains are identical, so no token is classified as random.
        """
        bigrams = F.regexp_extract_all("sample", F.lit(f"(?=([{_ALPHABET}]{{2}}))"), 1)
        grouped = samples.select("is_random", F.explode(bigrams).alias("pair")).groupBy(
            "is_random", "pair"
        )
        counts = {
            (label, bigram): count for label, bigram, count in grouped.count().collect()
        }
        random_probs, ordinary_probs = (
            [
                p
                for a in _ALPHABET
                for p in _smooth_probabilities(
                    {b: counts.get((label, a + b), 0) for b in _ALPHABET}
                )
            ]
            for label in (True, False)
        )
        return cls(
            tuple(
                round(100 * math.log2(p / q))
                for p, q in zip(random_probs, ordinary_probs)
            )
        )

    def bits_per_character(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio of a token of two or more key-alphabet characters."""
        score_table = F.from_json(F.lit(json.dumps(self.centibits)), "array<int>")

        def compute_mean_score(token_bytes: Column) -> Column:
            def get_char_index(pos: Column) -> Column:
                return (
                    F.position(
                        F.substring(token_bytes, pos, 1).cast("string"),
                        F.lit(_ALPHABET),
                    )
                    - 1
                )

            def add_score(acc: Column, pos: Column) -> Column:
                return acc + F.get(
                    score_table,
                    get_char_index(pos) * len(_ALPHABET) + get_char_index(pos + 1),
                )

            num_bigrams = F.length(token_bytes) - 1
            return (
                F.aggregate(
                    F.sequence(F.lit(1), num_bigrams), F.lit(0).cast("long"), add_score
                )
                / num_bigrams
                / 100
            )

        return _evaluate_once(token.cast("binary"), compute_mean_score)


def build_training_samples(
    documents: DataFrame,
    sample_rows: int = 100,
    random_rows: int = 4_000,
    seed: int = 42,
) -> DataFrame:
    """Generate training samples for a corpus that has no labelled secrets.

    Ordinary samples are words from ``sample_rows`` documents and common source code words, joined
    in each of the usual identifier styles. Random samples are ``random_rows`` digests, each encoded
    in the usual key alphabets.
    """
    spark = documents.sparkSession
    sampled_ids = sample_exactly(
        documents.select("doc_id").dropna(), sample_rows, seed, "doc_id"
    )
    trigrams = F.regexp_extract_all(
        "text", F.lit(r"\b[A-Za-z]++(?:[\s,.]++[A-Za-z]++){2}\b"), 0
    )
    corpus_phrases = documents.join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    ).select(F.explode(trigrams))
    vocabulary = F.split(F.lit(_CODE_WORDS), r"\s+")
    sampled_words = (
        F.get(vocabulary, F.pmod(F.hash(F.lit(seed + i), "id"), F.size(vocabulary)))
        for i in range(3)
    )
    phrases = corpus_phrases.union(
        spark.range(_NUM_CODE_PHRASES).select(F.concat_ws(" ", *sampled_words))
    ).toDF("phrase")
    words = F.split(F.lower("phrase"), r"[\s,.]+")
    numeric_suffix = F.pmod(F.xxhash64("phrase"), F.lit(2100))
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    identifiers = [
        F.array_join(words, ""),
        F.array_join(words, "_"),
        F.array_join(words, "/"),
        F.upper(F.array_join(words, "")),
        F.upper(F.array_join(words, "_")),
        pascal_case,
        F.concat(F.lit("get"), pascal_case, (numeric_suffix % 100).cast("string")),
        F.concat_ws("-", words, numeric_suffix.cast("string")),
    ]
    ordinary_samples = phrases.select(F.explode(F.array(*identifiers)), F.lit(False))

    digest = F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    keys = [
        F.substring(digest, 1, 16),
        base64,
        url_safe,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    random_samples = spark.range(random_rows).select(
        F.explode(F.array(*keys)), F.lit(True)
    )
    return ordinary_samples.union(random_samples).toDF("sample", "is_random")


def find_secret_spans(
    text: Column, model: MarkovRatio, min_length: int = 20, min_bits: float = 0.5
) -> Column:
    """Return a text's secrets as (kind, start, end), sorted by start and then by ``SECRET_KINDS`` order.

    Positions are 0-based code point offsets, end exclusive. Spans of the same kind are leftmost,
    non-overlapping matches; spans of different kinds may overlap. A ``random`` span is a token of at
    least ``min_length`` characters that scores at least ``min_bits`` per character. Null text yields
    no spans.
    """
    text = F.coalesce(text, F.lit(""))
    detectors = [
        (
            ASSIGNMENT_PATTERN,
            lambda m: F.length(F.regexp_extract(m, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH,
        ),
        (ACCESS_KEY_PATTERN, lambda m: F.lit(True)),
        (HEX_KEY_PATTERN, lambda m: F.lit(True)),
        (
            f"[A-Za-z0-9+/_-]{{{max(2, min_length)},}}",
            lambda m: model.bits_per_character(m) >= min_bits,
        ),
    ]
    spans_by_kind = [
        _find_match_spans(text, rank, *detector)
        for rank, detector in enumerate(detectors)
    ]

    def label_span(span: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), span["rank"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(F.sort_array(F.concat(*spans_by_kind)), label_span)


def redact_spans(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping spans with one placeholder. ``spans`` must be sorted by start."""

    def replace_spans(spans: Column, utf32: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length rather than its offset.
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            gap = slice_text(max_ends[i], span["start"])
            return F.when(
                span["start"] >= max_ends[i], F.concat(gap, F.lit(placeholder))
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    def redact_if_needed(spans: Column) -> Column:
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        max_ends = _running(spans["end"], F.greatest)
        redacted = _evaluate_once(
            utf32,
            lambda utf32: _evaluate_once(
                max_ends, lambda max_ends: replace_spans(spans, utf32, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return _evaluate_once(spans, redact_if_needed)


def redact_secrets(documents: DataFrame, model: MarkovRatio) -> DataFrame:
    """Redact the secrets in each row's ``text``. No rows are dropped, and null text stays null.

    If present, ``n_chars`` is recomputed for rows whose text changed. Other columns are unchanged.
    """
    wrapped = documents.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    redacted = wrapped.withColumn(
        "cleaned", redact_spans(text, find_secret_spans(text, model))
    )
    updated_row = F.col("row").withField("text", F.col("cleaned"))
    if "n_chars" in documents.columns:
        redacted_length = F.length("cleaned").cast(documents.schema["n_chars"].dataType)
        n_chars = F.when(F.col("cleaned") != text, redacted_length).otherwise(
            F.col("row.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    return redacted.select(updated_row.alias("row")).select("row.*")


def _smooth_probabilities(counts: dict[str, int]) -> list[float]:
    """Return next-character probabilities, interpolated with character-class ones for unseen bigrams."""
    total = sum(counts.values())
    return [
        0.7 * (counts[char] + 1 / len(counts)) / (total + 1)
        + 0.3
        * (sum(map(counts.get, char_class)) + 1)
        / (total + len(_CHARACTER_CLASSES))
        / len(char_class)
        for char_class in _CHARACTER_CLASSES
        for char in char_class
    ]


def _find_match_spans(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans of the matches that satisfy ``predicate``, using cumulative match and gap lengths."""

    def build_spans(matches: Column, ends: Column) -> Column:
        def to_span(match: Column, i: Column) -> Column:
            return F.when(
                predicate(match),
                F.struct(ends[i + 1] - F.length(match), F.lit(rank), ends[i + 1]),
            )

        return F.filter(
            F.transform(matches, to_span), lambda span: span.isNotNull()
        ).cast(_SPANS_TYPE)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _running(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        spans = _evaluate_once(ends, lambda ends: build_spans(matches, ends))
        return F.when(F.exists(matches, predicate), spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return _evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan (running aggregate) of ``values`` under ``combine``, starting with 0.

    Each append copies the array, so long arrays are scanned in blocks, followed by the block totals.
    """

    def scan(items: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(F.lit(0)), append_next)

    def scan_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK_SIZE))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(block, 1, _SCAN_BLOCK_SIZE), lambda item: combine(carry, item)
        )

    def merge_blocks(blocks: Column) -> Column:
        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return _evaluate_once(_evaluate_once(values, scan_blocks), merge_blocks)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark would otherwise recompute it inside lambdas."""
    return F.transform(F.array(value), body)[0]
