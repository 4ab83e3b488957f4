"""A hidden Markov model over the lines of a chat transcript.

A line's hidden state is a role and a phase of that role's turn: a *heading* is a speaker marker
alone on its line, an *opening* starts a turn with text, a *body* line continues the turn, and a *gap*
is a blank line after it. The observed features are the line's marker and indentation, and the length,
first character and last character of its remaining text. This lets the model detect turns with a
missing or unknown marker and ignore quoted markers.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

# Speaker names commonly used for each role in transcripts.
SPEAKER_ALIASES = {
    "system": ("system", "sys", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "question", "q", "me", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "a",
        "response",
    ),
}
START_STATE = 0
STATES = [
    (None, "gap"),
    *product(SPEAKER_ALIASES, ("heading", "opening", "body", "gap")),
]

_NAME = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,20})?)"
_TIME = r"(?:\[\d\d?:\d\d(?::\d\d)?\] )?"
_MARKER_STYLES = (
    "{}:",
    r"\[{}\]:?",
    r"<\|?{}\|?>",
    r"\*\*{}(?::\*\*|\*\*:)",
    "#+ {}(?::|$)",
)
_MARKER = re.compile(
    rf"\s*{_TIME}(?:{'|'.join(style.format(_NAME) for style in _MARKER_STYLES)})(?: |$)"
)
_SPEAKER_CODES = {
    name: 2 + code
    for code, names in enumerate(SPEAKER_ALIASES.values())
    for name in names
}
_INDENTED = 2 + len(SPEAKER_ALIASES)
_BLANK, _BARE_MARKER, _TEXT = range(3)
_LINE_TYPES = {
    "heading": [_BARE_MARKER],
    "opening": [_TEXT],
    "body": [_BLANK, _BARE_MARKER, _TEXT],
    "gap": [_BLANK],
}
_END_PUNCTUATION = ".?!:,"
_PSEUDOCOUNT = 0.1
FEATURES, VALUES = 5, 12


def split_marker(line: str) -> tuple[str | None, str]:
    """Split a line into its candidate speaker name, if any, and the text after the marker."""
    marker = _MARKER.match(line)
    return (marker[marker.lastindex], line[marker.end() :]) if marker else (None, line)


def line_features(line: str) -> tuple[int, ...]:
    """Extract a line's features. They are assumed independent, so speaker and indentation share one feature."""
    speaker, text = split_marker(line)
    text = text.strip()
    speaker_code = _SPEAKER_CODES.get(speaker.lower(), 1) if speaker else 0
    first_char = text[:1]
    return (
        _TEXT if text else _BARE_MARKER if speaker else _BLANK,
        speaker_code + _INDENTED * line[:1].isspace(),
        min(len(text).bit_length(), VALUES - 1),
        [first_char.isupper(), first_char.islower(), first_char.isdigit(), True].index(
            True
        ),
        _END_PUNCTUATION.find(text[-1:] or " ") + 1,
    )


def labels_to_states(
    lines: Sequence[str], opened_roles: Sequence[str | None]
) -> list[int] | None:
    """Convert per-line labels (the role whose turn the line opens) to states, or return None if invalid."""
    if len(lines) != len(opened_roles) or not set(opened_roles) <= {
        None,
        *SPEAKER_ALIASES,
    }:
        return None
    states, role = [], None
    for line, opened_role in zip(lines, opened_roles):
        role = opened_role or role
        line_type = line_features(line)[0]
        if (line_type == _BLANK and opened_role) or (line_type != _BLANK and not role):
            return None
        states.append(
            [
                role,
                (
                    ("opening" if line_type == _TEXT else "heading")
                    if opened_role
                    else "body"
                ),
            ]
        )
    ends_turn = True
    for line, state in zip(reversed(lines), reversed(states)):
        if ends_turn and not line.strip():
            state[1] = "gap"
        ends_turn = state[1] != "body"
    return [STATES.index(tuple(state)) for state in states]


@dataclass(frozen=True)
class TranscriptModel:
    """Transition and emission log-probabilities, indexed by (state, next state) and (feature, value, state).

    They are scaled and rounded to integers so that sums are exact in any order.
    """

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls, transitions: np.ndarray, emissions: np.ndarray
    ) -> "TranscriptModel":
        """Estimate a model from counts, smoothed with a weak prior that a marker indicates the role it names."""
        valid_mask = np.array(
            [
                [_is_valid_transition(source, target) for target in STATES]
                for source in STATES
            ]
        )
        prior = np.full(emissions.shape, _PSEUDOCOUNT)
        for state, (role, phase) in enumerate(STATES):
            prior[0, :, state] = np.isin(np.arange(VALUES), _LINE_TYPES[phase])
            speaker_code = (
                _SPEAKER_CODES[role] if phase in ("heading", "opening") else 0
            )
            prior[1, [speaker_code, speaker_code + _INDENTED], state] = 10, 1
        transitions, emissions = (
            transitions + _PSEUDOCOUNT
        ) * valid_mask, emissions + prior
        with np.errstate(divide="ignore"):
            distributions = (
                counts / counts.sum(axis=1, keepdims=True)
                for counts in (transitions, emissions)
            )
            return cls(*(np.round(65_536 * np.log(probs)) for probs in distributions))

    def steps(self, lines: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield a (previous state, state) matrix of transition plus emission scores for each line."""
        features = np.array([line_features(line) for line in lines], np.intp).reshape(
            -1, FEATURES
        )
        emission_scores = sum(
            table[values] for table, values in zip(self.emissions, features.T)
        )
        return (self.transitions + scores for scores in emission_scores)


def compose_transitions(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Return the max-plus product of the step matrices: the best score from each entry to each exit state."""
    best_scores = np.where(np.eye(len(STATES)), 0.0, -np.inf)
    for step in steps:
        best_scores = (best_scores[:, :, None] + step).max(axis=1)
    return best_scores


def viterbi(
    steps: Iterable[np.ndarray],
    start_state: int = START_STATE,
    end_state: int | None = None,
) -> list[int]:
    """Return the best path: ``start_state``, then the state after each step, ending in ``end_state`` if given."""
    scores = np.where(np.arange(len(STATES)) == start_state, 0.0, -np.inf)
    backpointers = []
    for step in steps:
        candidate_scores = scores[:, None] + step
        backpointers.append(candidate_scores.argmax(axis=0).astype(np.uint8).tobytes())
        scores = candidate_scores.max(axis=0)
    path = [int(scores.argmax()) if end_state is None else end_state]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return path[::-1]


def _is_valid_transition(source: tuple, target: tuple) -> bool:
    if target[1] in ("heading", "opening"):
        return True
    return source[0] == target[0] and (source[1], target[1]) != ("gap", "body")
