"""Sentiment scoring for product names. Names are deduplicated so that each is scored only once."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ordertide.functions.literals import struct_array
from ordertide.functions.text import strip_whitespace, words
from ordertide.operators.inspection import fingerprint, measure_uncompressed_bytes
from ordertide.operators.joins import lookup_join
from ordertide.schemas import STRING, struct
from ordertide.settings import BROADCAST_BYTES, get_setting
from ordertide.sources.scratch import materialise

MISSING_NAME_TEXT = "unknown product"
# Maximum input length of BERT-style models. WordWeightScorer uses it too, so both score the same text.
MAX_INPUT_LENGTH = 512
# Maximum number of terms to inline in the query plan as a literal.
INLINE_TERMS = 20_000

_TERM_BUCKETS = 256


class Scorer(Protocol):
    def __call__(self, names_df: DataFrame) -> DataFrame:
        """Add ``sentiment_score`` to distinct rows that have a ``product_name`` column."""

    def identity(self) -> str:
        """Return a cache key that changes whenever the scores would, invalidating stored scores."""


def scored_text() -> Column:
    """Return the text to score: the trimmed ``product_name``, or a placeholder if it is null."""
    return F.coalesce(strip_whitespace(F.col("product_name")), F.lit(MISSING_NAME_TEXT))


@dataclass(frozen=True)
class WordWeightScorer:
    """Lexicon-based scorer that converts the summed log-odds of a name's words to a signed confidence.

    ``terms`` holds lower-case words and their weights in hundredths. No neural network is required,
    and the scores will not match those of one. Set ``max_words=None`` to disable truncation.
    """

    terms: DataFrame
    max_words: int | None = MAX_INPUT_LENGTH

    def __call__(self, names_df: DataFrame) -> DataFrame:
        words_df = names_df.withColumn("word", F.explode_outer(self._words()))
        weighted_df = lookup_join(
            words_df.withColumn("term", F.lower("word")), self.terms, ["term"]
        )
        return weighted_df.groupBy(*names_df.columns).agg(
            _signed_confidence(F.sum("weight")).alias("sentiment_score")
        )

    def identity(self) -> str:
        return f"{fingerprint(self.terms)} {self.max_words}"

    @cached_property
    def row_score(self) -> Column | None:
        """The score as a per-row expression, or None if there are too many terms to inline."""

        def hash_bucket(term: Column) -> Column:
            return F.pmod(F.hash(term), F.lit(_TERM_BUCKETS))

        terms_df = (
            self.terms.dropna(subset="term")
            .groupBy("term")
            .agg(F.sum("weight").alias("weight"))
        )
        term_rows = terms_df.select(hash_bucket(F.col("term")), "term", "weight").take(
            INLINE_TERMS + 1
        )
        if len(term_rows) > INLINE_TERMS:
            return None
        # Spark map lookups are linear scans, so bucket the terms into many small maps.
        buckets = [{} for _ in range(_TERM_BUCKETS)]
        for bucket_id, term, weight in term_rows:
            buckets[bucket_id][term] = weight
        weight_type = terms_df.schema["weight"].dataType
        hash_table = struct_array(
            zip(buckets), struct(weights=MapType(STRING, weight_type))
        )

        def add_term_weight(weight: Column, term: Column) -> Column:
            return weight + F.zeroifnull(
                F.try_element_at(F.get(hash_table, hash_bucket(term))["weights"], term)
            )

        tokens = F.transform(self._words(), lambda word: F.lower(word))
        return F.aggregate(
            tokens, F.lit(0).cast(weight_type), add_term_weight, _signed_confidence
        )

    def _words(self) -> Column:
        tokens = words(scored_text())
        return tokens if self.max_words is None else F.slice(tokens, 1, self.max_words)


def name_counts(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return lines.groupBy(*keys, "product_name").agg(F.count("*").alias("line_count"))


def name_scores(lines: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each distinct product name and materialise the result."""
    return materialise(scorer(lines.select("product_name").distinct()))


def attach_scores(
    lines: DataFrame, scores: DataFrame, scorer: Scorer | None = None
) -> DataFrame:
    """Add each order line's sentiment score by product name, defaulting to 0.

    The join key is the name, so a product code with several names does not cause fan-out.

    Joining scores that are too large to broadcast would shuffle every line. In that case, if ``scorer``
    has a ``row_score``, it is evaluated instead. Pass ``scorer`` only if ``scores`` is its
    ``name_scores`` result for these lines.
    """
    is_large = scorer and measure_uncompressed_bytes(scores) > get_setting(
        scores.sparkSession, BROADCAST_BYTES
    )
    if is_large and (score_expr := getattr(scorer, "row_score", None)) is not None:
        scored_df = lines.withColumn("sentiment_score", score_expr)
    else:
        scored_df = lookup_join(lines, scores, ["product_name"])
    return scored_df.fillna({"sentiment_score": 0.0})


def with_sentiment(lines: DataFrame, scorer: Scorer) -> DataFrame:
    return attach_scores(lines, name_scores(lines, scorer))


def product_name_scores(lines: DataFrame, scorer: Scorer) -> DataFrame:
    """Return ``line_count``, ``scored_text`` and the score for each distinct product code and name."""
    counts_df = materialise(name_counts(lines, ["product_code"]))
    return with_sentiment(counts_df.withColumn("scored_text", scored_text()), scorer)


def _signed_confidence(weight: Column) -> Column:
    log_odds = F.zeroifnull(weight) / 100
    return F.signum(log_odds) / (1 + F.exp(-F.abs(log_odds)))
