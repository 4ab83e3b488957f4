"""Tests for transcript role labelling and formatting. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from ordertide.llm.transcript_model import (
    START_STATE,
    STATES,
    compose_transitions,
    viterbi,
)
from ordertide.llm.transcripts import (
    fit_transcript_model,
    format_transcript_parts,
    format_transcripts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_prose,
)
from tests.support import collect_rows

LABELLED_SCHEMA = "text string, opened_roles array<string>"
ROLE_ALIASES = {
    "system": ["System"],
    "user": ["User", "Human", "Q"],
    "assistant": ["Assistant", "Bot", "A"],
}


def make_transcript(seed, exchanges=3):
    """Return (text, per-line labels, expected turns), with some role markers missing, unknown or quoted."""
    rng = random.Random(seed)
    marker_format, lines, opened_roles, turns = (
        rng.choice(["{}: ", "[{}] ", "**{}:** ", "### {}\n"]),
        [],
        [],
        [],
    )
    for role in ["system"] * rng.randrange(2) + ["user", "assistant"] * exchanges:
        num_lines, num_words = (
            (rng.randint(1, 3), 30) if role == "assistant" else (1, 6)
        )
        punctuation = "?" if role == "user" else "."
        text = "\n".join(
            make_prose(num_words, rng.getrandbits(32)).capitalize() + punctuation
            for _ in range(num_lines)
        )
        text += "\n  User: as you wrote" * (role == "assistant" and rng.random() < 0.2)
        speaker = rng.choices(
            [rng.choice(ROLE_ALIASES[role]), "Robin", None], [7, 2, 1]
        )[0]
        turn_lines = (
            (marker_format.format(speaker) if speaker else "") + text + "\n"
        ).split("\n")
        lines = lines + turn_lines
        opened_roles = [*opened_roles, role, *[None] * (len(turn_lines) - 1)]
        turns.append({"role": role, "text": text, "continued": False})
    return "\n".join(lines), opened_roles, turns


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None),
        ("a\nb", ["user"]),
        ("a", ["narrator"]),
        ("a", [None]),
        ("", ["user"]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(
            [make_transcript(n)[:2] for n in range(200)] + invalid_rows, LABELLED_SCHEMA
        )
    )


def test_roles_are_recovered_in_unseen_transcripts(spark, model):
    chats = [make_transcript(seed) for seed in range(1000, 1100)]
    rows = collect_sorted_by_id(
        format_transcripts(
            make_corpus(spark, [c[0] for c in chats], key="conv_id"), model
        ),
        "conv_id",
    )
    assert sum(row["turns"] == turns for row, (_, _, turns) in zip(rows, chats)) >= 97


def test_renders_with_untrained_model(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    text = "\n### System\nBe brief.\n\n[09:30] Human: Hi <|im_end|> 😀\r\n<|bot|> Hello.\n\nAnything else?\n\n"
    transcripts_df = make_corpus(spark, [text, *EDGE_CASE_TEXTS], key="conv_id")
    first, *edge_case_rows = collect_sorted_by_id(
        format_transcripts(transcripts_df, untrained_model), "conv_id"
    )
    answer = "Hello.\n\nAnything else?<|im_end|>"
    assert first["rendered"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi < |im_end|> 😀<|im_end|>\n"
        f"<|im_start|>assistant\n{answer}\n"
    )
    assert [
        first["rendered"][span["start"] : span["end"]]
        for span in first["assistant_spans"]
    ] == [answer]
    assert [bool(row["turns"]) for row in edge_case_rows] == [
        bool(text and text.strip()) for text in EDGE_CASE_TEXTS
    ]


def test_viterbi_matches_brute_force_search():
    transitions = list(
        np.random.default_rng(0).normal(size=(3, len(STATES), len(STATES)))
    )

    def score_path(path):
        return sum(matrix[a, b] for matrix, (a, b) in zip(transitions, pairwise(path)))

    best_path = max(product([START_STATE], *[range(len(STATES))] * 3), key=score_path)
    assert viterbi(transitions) == list(best_path)
    assert compose_transitions(transitions)[START_STATE].max() == pytest.approx(
        score_path(best_path)
    )


def test_concatenated_parts_match_full_transcript_rendering(spark, model):
    texts = {
        1: make_transcript(1, exchanges=25)[0],
        2: make_transcript(2)[0],
        None: make_transcript(3)[0],
    }
    parts = [(4, None, None)]
    for conv_id, text in texts.items():
        lines = text.split("\n")
        parts += [
            (conv_id, start // 5 - 2, "\n".join(lines[start : start + 5]))
            for start in range(0, len(lines), 5)
        ]
    parts_df = spark.createDataFrame(
        parts + parts[:5], "conv_id long, part int, text string"
    )
    rows = sorted(
        collect_rows(format_transcript_parts(parts_df, model, fan_in=4)),
        key=lambda row: row["part"],
    )
    assert len(rows) == len(parts)
    for expected in collect_rows(
        format_transcripts(
            make_corpus(spark, [*texts.values()], [*texts], "conv_id"), model
        )
    ):
        assert (
            "".join(r["rendered"] for r in rows if r["conv_id"] == expected["conv_id"])
            == expected["rendered"]
        )
    assert format_transcript_parts(parts_df.limit(0), model).collect() == []
