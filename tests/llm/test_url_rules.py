"""Tests for URL allow and block rules. All URLs are synthetic."""

import random
import re
from importlib import resources

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordertide.llm import jobs
from ordertide.llm.url_rules import Rule, RuleIndex, apply_url_rules
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    read_table_rows,
)

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://a.net?x=/",
        "http://anet/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/1",
        "http://example.net/EN/",
        "http://notexample.net/en/",
        "http://.net/",
    ),
    *(
        "http://example.net:80/en/",
        "http://me@example.com/de/",
        "http://É.org/fr/#x",
        "http://a\n.net/\n",
    ),
    *(
        "x?u=http://a.org/fr/://b.net/",
        "http://a.com/b.net/",
        "http://a.com#.net/",
        "http://a.org/fr",
    ),
    "http://a.net/" + "very-long/" * 50_000,
]


def test_job_matches_reference_sql_for_longest_site_rule(spark, sample_dir, tmp_path):
    urls = EDGE_CASE_URLS * 2 + [
        row["url"] for row in read_table_rows(sample_dir, "pages")
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    query = (
        resources.files("ordertide.llm")
        .joinpath("sql/site_rule_verdicts.sql")
        .read_text()
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/pages.parquet").create_view("pages")
        expected = conn.sql(query).to_arrow_table().to_pylist()
    result_df = jobs.url_verdicts(spark, str(tmp_path))
    assert "Exchange" not in get_query_plan(result_df)
    actual = collect_rows(result_df)
    for row in actual:
        pattern = row.pop("pattern")
        if row["rule"] is None:
            assert row["verdict"] == ("block" if pattern else "allow")
            row["verdict"] = None
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("pattern", "fitting", "other"),
    [
        ("||ads.", "www.ads.test/", "roads.test/ads.html"),
        (".exe^", "a.test/SETUP.EXE?v=1", "a.test/a.exec"),
        ("/ad*/*.gif|", "a.test/advert/x.gif/y.gif", "a.test/advert/x.gif?v=1"),
        ("/a*a*a*a*a*b|", "a.test/aaaaab", "a.test/" + "a" * 3000),
    ],
)
def test_pattern_syntax(pattern, fitting, other):
    index = RuleIndex([Rule.pattern("block", pattern)], {})
    assert (index.strongest(fitting), index.strongest(other)) == (0, None)


def test_index_lookup_matches_linear_scan():
    rng = random.Random(0)
    words = ["ad", "ads", "img", "x1", "Shop", "de"]

    def make_text(num_words, separators):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(num_words)
        )

    patterns = {
        rng.choice(["", "||", "/"])
        + make_text(3, [*"/.-*^", ""])
        + rng.choice(["", "|"])
        for _ in range(400)
    }
    rules = [
        Rule.pattern(rng.choice(["allow", "block"]), pattern)
        for pattern in sorted(patterns)
    ]
    index = RuleIndex(rules, {"ad": 9, "img": 3})
    num_matched = 0
    for url in (make_text(8, "/.-?") for _ in range(400)):
        matching_rules = [rule for rule in rules if re.search(rule.expression, url)]
        best_rule = min(
            matching_rules,
            key=lambda rule: (-len(rule.name), rule.verdict, rule.name),
            default=None,
        )
        rank = index.strongest(url)
        assert (None if rank is None else index.rulings[rank]["rule"].as_py()) == (
            best_rule and best_rule.name
        )
        num_matched += bool(best_rule)
    assert 40 < num_matched < 400


def test_rules_are_indexed_by_rarest_token(spark):
    urls = [f"http://shop.test/common/{i}" for i in range(30)] + [
        "http://shop.test/common/ad/"
    ]
    rows = [(url, "old", "old") for url in urls]
    pages_df = spark.createDataFrame(rows, "url string, host string, rule string")
    index = RuleIndex.fit([Rule.pattern("block", "/common/ad/")], pages_df)
    assert dict(index.by_token) == {"ad": [0]}
    assert index.candidates("shop.test/common/1") == []
    blocked_df = (
        apply_url_rules(pages_df, index)
        .filter("verdict = 'block'")
        .select("url", "host", "rule")
    )
    assert blocked_df.collect() == [(urls[-1], "shop.test", "/common/ad/")]
    assert (
        apply_url_rules(
            pages_df.limit(0), RuleIndex.fit([], pages_df.limit(0))
        ).collect()
        == []
    )
    assert apply_url_rules(pages_df, RuleIndex([], {}), "block").filter(
        "verdict = 'block'"
    ).count() == len(urls)
