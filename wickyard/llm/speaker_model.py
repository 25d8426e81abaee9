"""A hidden Markov model over the lines of a transcript.

A line's hidden state is its role and whether it starts or continues a turn. The observations are its
speaker marker, if one is detected, and its layout features, assumed conditionally independent given the state.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")
# Aliases used for each role in chat logs and instruction data.
ROLE_NAMES = {
    "system": ("system", "sys", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "me",
        "q",
        "question",
        "prompt",
        "instruction",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "model",
        "agent",
        "a",
        "answer",
        "response",
    ),
}

_NAME = r"([^\W\d_][\w.'-]{0,23}(?: \w[\w.'-]{0,23})?)"
_MARKER = re.compile(
    "|".join(
        [
            rf"<\|im_start\|>{_NAME}$",
            rf"<\|?{_NAME}\|?> ?",
            rf"#{{1,4}} {_NAME}(?:: ?|$)",
            rf"\*\*{_NAME}(?::\*\*|\*\*:) ?",
            rf"\[{_NAME}\]:? ?",
            rf"\[[\d:./ -]{{4,24}}\] {_NAME}: ?",
            rf"{_NAME}:(?: |$)",
        ]
    )
)
_END_MARKS = ("<|im_end|>", "<|end|>", "</s>")

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
# Speaker feature values: a known role, the first or second unrecognized name, any other name, or no marker.
_FIRST_NAME, _SECOND_NAME, _OTHER_NAME, _NOBODY = range(len(ROLES), len(ROLES) + 4)
# Feature cardinalities: speaker, unusual marker style, inside a code fence, after a blank line, length, question.
_FEATURE_SIZES = (_NOBODY + 1, 2, 2, 2, 6, 2)
# The count matrix has one row per state: its initial count, transition counts, and emission counts per feature.
_OFFSETS = np.cumsum([1, _NUM_STATES, *_FEATURE_SIZES])
COUNTS_SHAPE = (_NUM_STATES, int(_OFFSETS[-1]))


class TranscriptLines(NamedTuple):
    """A transcript's lines, their marker lengths, and their features as column indices into the count matrix."""

    texts: list[str]
    marker_ends: list[int]
    features: np.ndarray


def parse_lines(transcript: str) -> TranscriptLines:
    texts = re.split("\r?\n", transcript)
    markers = list(map(_MARKER.match, texts))
    fence_counts = np.cumsum([text.startswith("```") for text in texts])
    is_fenced = (fence_counts % 2 == 1) & (fence_counts < fence_counts[-1])
    speakers, dominant_style = _identify_speakers(
        [marker for marker, fenced in zip(markers, is_fenced) if marker and not fenced]
    )
    marker_ends = [marker.end() if marker else 0 for marker in markers]
    features = [
        (
            (
                speakers.get(marker[marker.lastindex].lower(), _OTHER_NAME)
                if marker
                else _NOBODY
            ),
            bool(marker) and marker.lastindex != dominant_style,
            fenced,
            not prev_text.strip(),
            min(((len(text) - end).bit_length() + 1) // 2, 5),
            text.endswith("?"),
        )
        for prev_text, text, marker, end, fenced in zip(
            ["", *texts], texts, markers, marker_ends, is_fenced
        )
    ]
    return TranscriptLines(texts, marker_ends, np.array(features) + _OFFSETS[1:-1])


def _identify_speakers(
    markers: Sequence[re.Match],
) -> tuple[dict[str, int], int | None]:
    """Return the speaker feature value for each name, and the transcript's dominant marker style."""
    speakers = {
        name: role_index
        for role_index, role in enumerate(ROLES)
        for name in ROLE_NAMES[role]
    }
    parsed_markers = [
        (marker.lastindex, marker[marker.lastindex].lower()) for marker in markers
    ]
    style_counts = Counter(
        style
        for i, (style, name) in enumerate(parsed_markers)
        if i == 0 or name in speakers
    )
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    names = dict.fromkeys(
        name for style, name in parsed_markers if style == dominant_style
    )
    roles = {ROLES[speakers[name]] for name in names if name in speakers}
    unassigned = [
        value
        for role, value in (("user", _FIRST_NAME), ("assistant", _SECOND_NAME))
        if role not in roles
    ]
    return (
        speakers
        | dict(zip((name for name in names if name not in speakers), unassigned)),
        dominant_style,
    )


def count_events(
    lines: TranscriptLines, turn_starts: Mapping[int, str], counts: np.ndarray
) -> None:
    """Add a transcript to `counts`, given the role of each line that starts a turn. Unknown roles are skipped."""
    states, role = np.full(len(lines.texts), -1), None
    for i in range(len(states)):
        role = turn_starts.get(i, role)
        if role in ROLES:
            states[i] = 2 * ROLES.index(role) + (i not in turn_starts)
    is_known = states >= 0
    is_known_transition = is_known[:-1] & is_known[1:]
    counts[states[0], 0] += is_known[0]
    np.add.at(
        counts,
        (states[:-1][is_known_transition], 1 + states[1:][is_known_transition]),
        1,
    )
    np.add.at(counts, (states[is_known, None], lines.features[is_known]), 1)


def _prior_counts() -> np.ndarray:
    """Return pseudocounts that encode common transcript conventions, so the model works without training."""
    counts = np.full(COUNTS_SHAPE, 5.0)
    initial, transitions, speaker, unusual_style, fenced, *_ = np.split(
        counts, _OFFSETS[:-1], axis=1
    )
    initial[:, 0] = [3, 0, 6, 0, 1, 0]
    transitions[:, 0::2] = np.repeat(
        [[0.1, 4, 0.5], [0.1, 0.3, 4], [0.1, 4, 0.3]], 2, axis=0
    )
    transitions[:, 1::2] = np.repeat(6 * np.eye(len(ROLES)), 2, axis=0)
    speaker[0::2] = [
        [10, 0.001, 0.001, 0.05, 0.01, 0.1, 0.2],
        [0.001, 10, 0.001, 3, 0.01, 0.1, 0.2],
        [0.001, 0.001, 10, 0.01, 3, 0.1, 0.2],
    ]
    speaker[1::2] = [0.01, 0.01, 0.01, 0.02, 0.02, 0.5, 12]
    unusual_style[0::2], unusual_style[1::2] = [10, 0.001], [10, 1]
    fenced[0::2], fenced[1::2] = [10, 0.0001], [10, 1]
    return counts


class SpeakerModel:
    """HMM log-probabilities estimated from the prior and the `counts` of labelled lines."""

    def __init__(self, counts: np.ndarray | float = 0):
        initial, *tables = np.split(_prior_counts() + counts, _OFFSETS[:-1], axis=1)
        with np.errstate(divide="ignore"):
            probs = [
                initial / initial.sum(),
                *(table / table.sum(axis=1, keepdims=True) for table in tables),
            ]
            self.log_shares = np.log(np.hstack(probs))

    def best_states(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence using the Viterbi algorithm. Ties go to the lower state."""
        emissions = self.log_shares.T[features].sum(axis=1)
        transitions = self.log_shares[:, 1 : 1 + _NUM_STATES]
        best_scores = self.log_shares[:, 0] + emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            path_scores = best_scores[:, None] + transitions
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + emission
        states = [best_scores.argmax()]
        for backpointer in reversed(backpointers):
            states.append(backpointer[states[-1]])
        return states[::-1]

    def turns(self, transcript: str) -> list[dict[str, str]]:
        """Return each turn's `role` and `text`, stripped of speaker markers, end markers and surrounding newlines."""
        if not transcript.strip():
            return []
        lines = parse_lines(transcript.lstrip())
        turns = []
        for state, text, marker_end in zip(
            self.best_states(lines.features), lines.texts, lines.marker_ends
        ):
            if state % 2:
                turns[-1][1].append(text)
            else:
                turns.append((ROLES[state // 2], [text[marker_end:]]))
        return [
            {"role": role, "text": _trim_text("\n".join(texts))}
            for role, texts in turns
        ]


def _trim_text(text: str) -> str:
    for end_marker in _END_MARKS:
        text = text.strip("\n").removesuffix(end_marker)
    return text.strip("\n")
