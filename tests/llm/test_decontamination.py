import random
from itertools import combinations

import pytest

from ordertide.llm import jobs
from ordertide.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_prose,
)
from tests.support import NO_BROADCAST_CONF, configured, read_table_rows

BENCHMARK_ITEM = [f"word{number}" for number in range(13)]


def substitute_words(positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(BENCHMARK_ITEM)
    )


def reference_contamination(text, items):
    """Find overlaps by brute force, checking every window of every item-to-text alignment."""
    words, overlaps = text.split(), []
    for item_id, item in enumerate(item.split() for item in items):
        for shift in range(-len(item), len(words)) if len(item) >= 8 else ():
            matches = [
                pos
                for pos, word in enumerate(item, shift)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            windows = (
                [pos for pos in matches if start <= pos < start + 13]
                for start in matches
            )
            overlaps += [
                (item_id, window)
                for window in windows
                if len(window) >= min(11, len(item))
            ]
    return {
        "contaminated": bool(overlaps),
        "item_id": min((item_id for item_id, _ in overlaps), default=None),
        "first_word": min((window[0] for _, window in overlaps), default=None),
        "end_word": max((window[-1] + 1 for _, window in overlaps), default=None),
        "matched_words": max((len(window) for _, window in overlaps), default=None),
    }


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_report_matches_brute_force_reference(spark, settings):
    rng = random.Random(1)
    items = [" ".join(rng.choices("ab", k=length)) for length in (5, 8, 10, 12, 13, 20)]
    items += [" ".join(BENCHMARK_ITEM)] * 2
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(150)]
    texts += [
        f"a {substitute_words(positions)} b"
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    with configured(spark, settings):
        actual = collect_sorted_by_id(
            contamination_report(
                make_corpus(spark, texts), make_corpus(spark, items, key="item_id")
            )
        )
    assert actual == [
        {"doc_id": n} | reference_contamination(text, items)
        for n, text in enumerate(texts)
    ]
    assert 10 < sum(row["contaminated"] for row in actual[:150]) < 140
    assert sum(row["contaminated"] for row in actual[150:]) == 78


def test_drops_contaminated_regardless_of_case_punctuation_length_or_null_ids(spark):
    cjk_text = "".join(chr(0x4E00 + 7 * i) for i in range(15))
    contaminated = [
        f"“{'—'.join(BENCHMARK_ITEM).upper()}”",
        f"{make_prose(100_000, 1)} {substitute_words([6])}",
        f"前{cjk_text}后",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(BENCHMARK_ITEM[:7]),
        " ".join(BENCHMARK_ITEM[7:]),
        " ".join(BENCHMARK_ITEM[::-1]),
    ]
    documents_df = make_corpus(
        spark,
        contaminated * 2 + clean,
        [None, 1, 2] * 2 + [None, *range(1, len(clean))],
    )
    benchmark_df = make_corpus(
        spark,
        [None, "", " ".join(BENCHMARK_ITEM), cjk_text],
        [1, 2, None, 3],
        "item_id",
    )
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert sorted(
        (row.text for row in decontaminated_df.collect()), key=repr
    ) == sorted(clean, key=repr)
    assert (
        drop_contaminated(documents_df, benchmark_df.limit(0)).count()
        == documents_df.count()
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask would hit"):
        OverlapConfig(masks=("11111111",))


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(row["text"].lower().split()[:-1])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    texts = {
        r["doc_id"]: " ".join(r["text"].lower().split())
        for r in read_table_rows(sample_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_sorted_by_id(jobs.benchmark_leaks(spark, sample_dir))
        if row["contaminated"]
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(expected_ids)
    )
