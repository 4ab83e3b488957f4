"""Strict parsing and word splitting. The parsers return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?\d+\z"
_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_TIME = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"
# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_SPACE = r"(?U)^\s+|(?<!\s)\s+\z"
_WORD = r"[\p{L}\p{N}]+"


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def parse_iso_time(text: Column) -> Column:
    """Parse a timestamp such as ``2023-01-02 08:05:00``."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_time(text: Column) -> Column:
    """Parse ``1/2/2023 8:05`` (month first) or ``2023-01-02 08:05:00``."""
    year_first_text = F.regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4:00")
    month_first_ts = F.when(
        text.rlike(_MONTH_FIRST_TIME), year_first_text.try_cast("timestamp_ntz")
    )
    return month_first_ts.otherwise(parse_iso_time(text))


def strip_suffix(text: Column, suffix: str) -> Column:
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def words(text: Column) -> Column:
    """Extract the words of a string, defined as runs of Unicode letters and digits."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)
