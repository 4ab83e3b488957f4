"""Match URLs against a large set of allow/block rules, evaluating only a few rules per URL.

Each rule is indexed by the rarest token that every matching URL must contain. A URL's tokens are
looked up in this inverted index, and only the candidate rules' regular expressions are evaluated.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import map_texts

MAX_RULE_BYTES = 64 << 20

_TOKEN = "[A-Za-z0-9]+"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_OR_SUBDOMAIN = r"^(?:[^/?]*\.)?"
_WILDCARDS = {"*": ".*?", "^": r"(?:[^A-Za-z0-9_.%-]|\Z)"}
_VERDICT_TYPE = pa.struct(
    [("rule", pa.string()), ("kind", pa.string()), ("verdict", pa.string())]
)


@dataclass(frozen=True)
class Rule:
    """A URL rule. ``expression`` searches the host, path and query; matching URLs contain all ``tokens``."""

    name: str
    kind: str
    verdict: str
    expression: str
    tokens: frozenset[str]

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"Rule {self.name} must allow or block, not {self.verdict!r}"
            )

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> "Rule":
        """Create a rule matching a host and its subdomains, with ``path`` as a case-sensitive path prefix."""
        if not path.startswith("/") or "?" in path:
            raise ValueError(f"{path!r} is no path")
        name = host.lower() + path
        return cls(
            name,
            "site",
            verdict,
            _HOST_OR_SUBDOMAIN + re.escape(name),
            _extract_complete_tokens(f"{name}*"),
        )

    @classmethod
    def pattern(cls, verdict: str, pattern: str) -> "Rule":
        """Create a case-insensitive rule that matches anywhere in the URL.

        ``*`` matches any text, and ``^`` matches a separator or the end. A leading ``||`` anchors the
        pattern to the start of the host or of one of its labels, and a trailing ``|`` to the end.
        """
        body = pattern.removeprefix("||").removesuffix("|")
        host_anchored = pattern.startswith("||")
        end_anchored = pattern.endswith("|")
        first, *rest = (
            "".join(
                _WILDCARDS.get(character) or re.escape(character)
                for character in segment
            )
            for segment in re.split(r"(?=\*)", body)
        )
        # The first match of each inner segment is enough, so atomic groups prevent backtracking on long URLs.
        tail = "".join(f"(?>{segment})" for segment in rest[:-1]) + "".join(rest[-1:])
        expression = (
            "(?ais)"
            + _HOST_OR_SUBDOMAIN * host_anchored
            + first
            + tail
            + r"\Z" * end_anchored
        )
        tokens = _extract_complete_tokens(
            "*" * (not host_anchored) + body + "*" * (not end_anchored)
        )
        return cls(pattern, "pattern", verdict, expression, tokens)


class RuleIndex:
    """An inverted index of rules. Precedence: site over pattern, then longer over shorter, then allow over block."""

    def __init__(self, rules: Sequence[Rule], url_counts: Mapping[str, int]):
        ranked = sorted(
            set(rules),
            key=lambda r: (r.kind != "site", -len(r.name), r.verdict, r.name),
        )
        rule_counts = Counter(token for rule in ranked for token in rule.tokens)

        def frequency_key(token: str) -> tuple:
            return url_counts.get(token, 0), rule_counts[token], -len(token), token

        # Rules without a complete token are indexed under the empty string, which is looked up for every URL.
        self.by_token: dict[str, list[int]] = defaultdict(list)
        for rank, rule in enumerate(ranked):
            self.by_token[min(rule.tokens, key=frequency_key, default="")].append(rank)
        self.rulings = pa.array(
            [(rule.name, rule.kind, rule.verdict) for rule in ranked], _VERDICT_TYPE
        )
        self._expressions: list[str | re.Pattern] = [rule.expression for rule in ranked]

    @classmethod
    def fit(cls, rules: Sequence[Rule], pages: DataFrame) -> "RuleIndex":
        """Build an index from the number of page URLs containing each token. The index is sent to every task."""
        if (
            sum(len(rule.name) + len(rule.expression) for rule in rules)
            > MAX_RULE_BYTES
        ):
            raise ValueError(
                f"Rules of more than {MAX_RULE_BYTES} bytes are too large to send to every task"
            )
        tokens = pa.array(
            sorted({token for rule in rules for token in rule.tokens}), pa.string()
        )
        rule_tokens_df = pages.sparkSession.createDataFrame(pa.table({"token": tokens}))
        url_tokens = F.array_distinct(
            F.regexp_extract_all(_ascii_lower(_normalise_url("url")), F.lit(_TOKEN), 0)
        )
        matched_df = pages.select(F.explode(url_tokens).alias("token")).join(
            F.broadcast(rule_tokens_df), "token"
        )
        return cls(rules, dict(matched_df.groupBy("token").count().collect()))

    def candidates(self, normalised_url: str) -> list[int]:
        """Return the ranks of the rules indexed under the URL's tokens, highest precedence first."""
        tokens = {"", *map(str.lower, re.findall(_TOKEN, normalised_url))}
        return sorted(rank for token in tokens for rank in self.by_token.get(token, ()))

    def strongest(self, normalised_url: str) -> int | None:
        for rank in self.candidates(normalised_url):
            if isinstance(self._expressions[rank], str):
                self._expressions[rank] = re.compile(self._expressions[rank])
            if self._expressions[rank].search(normalised_url):
                return rank
        return None


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the matched ``rule``, its ``rule_kind`` and the ``verdict``.

    If no rule matches, the rule is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. Columns with these names are overwritten; others are preserved.
    """

    def match_rules(urls: pa.Array) -> pa.Array:
        ranks = [
            index.strongest(url.decode(errors="replace")) for url in urls.to_pylist()
        ]
        return index.rulings.take(pa.array(ranks, pa.int32()))

    matched_rule = map_texts(
        match_rules, _normalise_url("url"), "rule string, kind string, verdict string"
    )
    return pages.withColumns(
        {
            "host": extract_host("url"),
            "path": _extract_url_part("url", 2),
            "rule": matched_rule["rule"],
            "rule_kind": matched_rule["kind"],
            "verdict": F.coalesce(matched_rule["verdict"], F.lit(default)),
        }
    )


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group), F.lit(""))


def _normalise_url(url: Column | str) -> Column:
    return F.concat(
        extract_host(url), _extract_url_part(url, 2), _extract_url_part(url, 3)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_complete_tokens(pattern: str) -> frozenset[str]:
    """Return the tokens that are not adjacent to a ``*`` and so cannot be part of a longer URL token."""
    return frozenset(
        token.lower()
        for token in re.findall("[A-Za-z0-9*]+", pattern)
        if "*" not in token
    )
