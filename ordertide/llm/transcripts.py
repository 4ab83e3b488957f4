"""Parse plain-text chat transcripts into turns and render them in a canonical format.

A transcript is one row or, if too long, several *parts* split on line boundaries. Parts are never
collected in one place: each is reduced to a small matrix of best scores, the matrices determine the
best path's entry and exit state for each part, and each part is then decoded independently.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.llm.transcript_model import (
    FEATURES,
    START_STATE,
    STATES,
    VALUES,
    TranscriptModel,
    compose_transitions,
    labels_to_states,
    line_features,
    split_marker,
    viterbi,
)
from ordertide.sources.scratch import materialise

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_FORMATTED_SCHEMA = (
    "conv_id long, part long, turns array<struct<role: string, text: string, continued: boolean>>, "
    "rendered string, assistant_spans array<struct<start: int, end: int>>"
)
_SCORE_SCHEMA = "conv_id long, part long, scores binary"
_BOUNDARY_SCHEMA = "conv_id long, part long, entry int, exit int, is_last boolean"
_ROW_BATCH_SIZE = 256


def fit_transcript_model(labelled_df: DataFrame) -> TranscriptModel:
    """Fit a model on all rows of ``text`` and ``opened_roles`` (per line, the role it opens, or null).

    Rows whose labels are null, contain an unknown role or do not match their lines are ignored.
    """
    # Transitions are counted as an extra feature whose value is the previous state.
    shape = (FEATURES + 1, max(VALUES, len(STATES)), len(STATES))

    def count_features(rows: Iterable[dict]) -> Iterator[dict]:
        counts = np.zeros(shape, np.int64)
        for row in rows:
            lines = _split_lines(row["text"])
            if states := labels_to_states(lines, row["opened_roles"] or []):
                values = np.column_stack(
                    [list(map(line_features, lines)), [START_STATE, *states[:-1]]]
                )
                np.add.at(
                    counts,
                    (np.arange(FEATURES + 1), values, np.array(states)[:, None]),
                    1,
                )
        return (
            {"cell": cell, "lines": counts.flat[cell]}
            for cell in np.flatnonzero(counts)
        )

    partial_counts = _map_rows(
        labelled_df.select("text", "opened_roles"),
        count_features,
        "cell long, lines long",
    )
    counts = np.zeros(shape)
    for cell, line_count in partial_counts.groupBy("cell").sum("lines").collect():
        counts.flat[cell] = line_count
    return TranscriptModel.from_counts(
        counts[FEATURES, : len(STATES)], counts[:FEATURES, :VALUES]
    )


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Decode each row of ``conv_id`` and ``text`` as a complete transcript, without a shuffle.

    Returns ``conv_id``, the ``turns``, their ``rendered`` text, and the ``assistant_spans`` of that
    text to train on, in code points and including the end delimiter. Speaker markers and blank lines
    between turns are dropped, and turn delimiters inside a turn are escaped by inserting a space.
    Null or blank text yields no turns. Other columns are ignored.
    """
    boundaries = (
        f"{START_STATE} AS entry",
        "CAST(NULL AS INT) AS exit",
        "TRUE AS is_last",
    )
    return _decode_parts(
        transcripts.selectExpr("conv_id", "0L AS part", "text", *boundaries), model
    ).drop("part")


def format_transcript_parts(
    parts: DataFrame, model: TranscriptModel, fan_in: int = 256
) -> DataFrame:
    """Like ``format_transcripts``, but take rows of ``conv_id``, ``part`` and ``text`` and return one per part.

    Concatenating ``rendered`` in ``part`` order gives the full rendered transcript. A turn that began
    in an earlier part is flagged as ``continued``. A null part is treated as 0, and null ids form one
    transcript. Rows of the same part are deduplicated, sorted by text and concatenated.
    """
    group_keys = [
        "conv_id",
        F.coalesce(F.col("part").cast("long"), F.lit(0)).alias("part"),
    ]
    parts = parts.groupBy(*group_keys).agg(
        F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")
    )

    def score_parts(rows: Iterable[dict]) -> Iterator[dict]:
        return (
            row
            | {
                "scores": compose_transitions(
                    model.steps(_split_lines(row["text"]))
                ).tobytes()
            }
            for row in rows
        )

    scores = materialise(_map_rows(parts, score_parts, _SCORE_SCHEMA))
    min_part, max_part = scores.agg(F.min("part"), F.max("part")).first()
    return _decode_parts(
        _with_boundary_states(
            parts,
            _compute_boundary_states(scores, (max_part or 0) - (min_part or 0), fan_in),
        ),
        model,
    )


def render_transcript(lines: list[str], path: list[int], is_last: bool) -> dict:
    """Build the turns and canonical text of ``lines``. ``path`` is the entry state, then each line's state."""
    starts_mid_turn = path[0] != START_STATE
    turns = (
        [{"role": STATES[path[0]][0], "lines": [], "continued": True}]
        if starts_mid_turn
        else []
    )
    for line, (prev_state, state) in zip(lines, pairwise(path)):
        role, phase = STATES[state]
        if phase in ("heading", "opening"):
            text = split_marker(line)[1] if phase == "opening" else ""
            turns.append({"role": role, "lines": [text], "continued": False})
        elif phase == "body":
            turns[-1]["lines"].append(
                line if STATES[prev_state][1] == "heading" else f"\n{line}"
            )
    segments, spans, offset = [], [], 0
    for turn in turns:
        turn["text"] = "".join(turn.pop("lines"))
        for delimiter in (TURN_START, TURN_END):
            turn["text"] = turn["text"].replace(
                delimiter, f"{delimiter[0]} {delimiter[1:]}"
            )
        is_closed = is_last or turn is not turns[-1]
        header = "" if turn["continued"] else f"{TURN_START}{turn['role']}\n"
        content = turn["text"] + TURN_END * is_closed
        if turn["role"] == "assistant" and content:
            spans.append(
                {
                    "start": offset + len(header),
                    "end": offset + len(header) + len(content),
                }
            )
        segments.append(header + content + "\n" * is_closed)
        offset += len(segments[-1])
    turns = [turn for turn in turns if turn["text"] or not turn["continued"]]
    return {"turns": turns, "rendered": "".join(segments), "assistant_spans": spans}


def _decode_parts(parts: DataFrame, model: TranscriptModel) -> DataFrame:
    def decode(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            lines = _split_lines(row["text"])
            yield row | render_transcript(
                lines,
                viterbi(model.steps(lines), row["entry"], row["exit"]),
                row["is_last"],
            )

    return _map_rows(parts, decode, _FORMATTED_SCHEMA)


def _compute_boundary_states(
    scores: DataFrame, part_span: int, fan_in: int
) -> DataFrame:
    """Compute each part's entry and exit state using a tree with at most ``fan_in`` children per node."""

    def load_steps(row: dict) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(member["scores"]).reshape(len(STATES), -1)
            for member in row["members"]
        )

    def compose_scores(rows: Iterable[dict]) -> Iterator[dict]:
        return (
            row | {"scores": compose_transitions(load_steps(row)).tobytes()}
            for row in rows
        )

    def propagate_states(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            path = viterbi(load_steps(row), row["entry"], row["exit"])
            members = row["members"]
            for member, (entry_state, exit_state) in zip(members, pairwise(path)):
                is_last = row["is_last"] and member is members[-1]
                yield row | {
                    "part": member["part"],
                    "entry": entry_state,
                    "exit": exit_state,
                    "is_last": is_last,
                }

    is_root = part_span < max(4, fan_in)
    shift = max(2, fan_in.bit_length() - 1)
    parent = F.lit(0).cast("long") if is_root else F.shiftright("part", shift)
    members = F.sort_array(F.collect_list(F.struct("part", "scores"))).alias("members")
    groups = (
        scores.groupBy("conv_id", parent.alias("parent"))
        .agg(members)
        .toDF("conv_id", "part", "members")
    )
    if is_root:
        groups = groups.selectExpr(
            "*",
            f"{START_STATE} AS entry",
            "CAST(NULL AS INT) AS exit",
            "TRUE AS is_last",
        )
    else:
        groups = materialise(groups)
        boundaries = _compute_boundary_states(
            _map_rows(groups, compose_scores, _SCORE_SCHEMA),
            (part_span >> shift) + 1,
            fan_in,
        )
        groups = _with_boundary_states(groups, boundaries)
    return _map_rows(groups, propagate_states, _BOUNDARY_SCHEMA)


def _with_boundary_states(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    join_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"), "part")
    keyed_boundaries = boundaries.withColumn("key", join_key).drop("conv_id", "part")
    return df.withColumn("key", join_key).join(keyed_boundaries, "key").drop("key")


def _split_lines(text: str | None) -> list[str]:
    return re.split(r"\r?\n", text or "")


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dictionaries, dropping output keys not in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for offset in range(0, len(batch), _ROW_BATCH_SIZE):
                yield from batch.slice(offset, _ROW_BATCH_SIZE).to_pylist()

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(func(iter_rows(batches)), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(map_batches, schema)
