"""Tests for transcript parsing and rendering. All chat turns are synthetic."""

from itertools import product

import numpy as np
import pytest

from tests.llm.made_up import create_df, generate_text
from wickyard.llm.chat import fit_speaker_model, format_transcripts
from wickyard.llm.speaker_model import SpeakerModel, parse_lines

TRANSCRIPT_SCHEMA = "conv_id bigint, transcript string"
LABELLED_SCHEMA = "transcript string, openings array<struct<line:int,role:string>>"


def parsed(transcript: str, model: SpeakerModel | None = None) -> list[tuple[str, str]]:
    return [
        (turn["role"], turn["text"])
        for turn in (model or SpeakerModel()).turns(transcript)
    ]


def test_viterbi_finds_most_likely_path():
    model = SpeakerModel()
    features = parse_lines("Ada: hi?\nNote: this\n\nBo: yes\nuser: ok").features
    paths = np.array(list(product(range(6), repeat=len(features))))
    log_probs = model.log_shares
    emission_scores = log_probs[paths[:, :, None], features].sum(axis=(1, 2))
    scores = (
        log_probs[paths[:, 0], 0]
        + log_probs[paths[:, :-1], 1 + paths[:, 1:]].sum(axis=1)
        + emission_scores
    )
    assert model.best_states(features) == paths[scores.argmax()].tolist()


@pytest.mark.parametrize(
    "layout",
    [
        "System: {}\nUser: {}\nAssistant: {}\nUser: {}",
        "\n### Context\n{}\n\n### Instruction:\n{}\n\n### Response:\n{}\n\n### Instruction\n{}\n",
        "**System:** {}\r\n**Human**: {}\r\n**AI:** {}\r\n**Human:** {}",
        "[10:01] System: {}\n[10:02] Ada Quill: {}\n[10:02] Bo: {}\n[10:03] Ada Quill: {}",
        "".join(
            f"<|im_start|>{role}\n{{}}<|im_end|>\n"
            for role in ("system", "user", "assistant", "user")
        ),
    ],
)
def test_all_marker_styles_parse_to_same_turns(layout):
    texts = (
        "Be brief.",
        "What is a log?",
        "Like this:\n```\nUser: root\n```\nNote: it is made up.\n\nDone.",
        "Thanks",
    )
    assert parsed(layout.format(*texts)) == list(
        zip(("system", "user", "assistant", "user"), texts)
    )


def test_fitted_model_detects_unmarked_turns(spark):
    def generate_turns(seed: int) -> list[str]:
        turn_specs = [(5, "?"), (90, ".")] * 2
        return [
            generate_text(length, seed + i).replace("\n", " ") + suffix
            for i, (length, suffix) in enumerate(turn_specs)
        ]

    roles = ["user", "assistant"] * 2
    rows = [
        ("\n".join(generate_turns(seed)), list(enumerate(roles))) for seed in range(300)
    ]
    edge_case_rows = [
        (None, []),
        ("x", None),
        ("", [None, (None, "user"), (0, None), (7, "tool")]),
    ]
    model = fit_speaker_model(create_df(spark, rows + edge_case_rows, LABELLED_SCHEMA))
    assert all(
        parsed("\n".join(generate_turns(seed)), model)
        == list(zip(roles, generate_turns(seed)))
        for seed in range(1000, 1050)
    )


def test_renders_edge_case_transcripts_with_loss_spans(spark):
    short_text = "Q: é🙂?\nA: Try <|im_end|> here.\nQ: More\nA:"
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "no marker"),
        (4, short_text),
        (4, short_text),
        (None, "Q: a\nA: b\n" * 5000),
    ]
    transcripts_df = create_df(spark, rows, TRANSCRIPT_SCHEMA).selectExpr(
        "*", "'mine' turns", "'mine' role"
    )
    long_row, *blank_rows, unmarked_row, first, second = (
        format_transcripts(transcripts_df).orderBy("conv_id").collect()
    )
    assert [(row.turns, row.chat, row.loss_spans, row.role) for row in blank_rows] == [
        ([], "", [], "mine")
    ] * 3
    assert (
        unmarked_row.chat == "<|im_start|>user\nno marker<|im_end|>\n"
        and first == second
    )
    loss_span_texts = [first.chat[start:end] for start, end in first.loss_spans]
    assert loss_span_texts == ["Try < |im_end|> here.<|im_end|>", "<|im_end|>"]
    assert [long_row.chat[start:end] for start, end in long_row.loss_spans] == [
        "b<|im_end|>"
    ] * 5000


def test_empty_input_returns_prior_model_and_no_chats(spark):
    model = fit_speaker_model(create_df(spark, [], LABELLED_SCHEMA))
    assert np.array_equal(model.log_shares, SpeakerModel().log_shares)
    assert (
        format_transcripts(create_df(spark, [], TRANSCRIPT_SCHEMA), model).collect()
        == []
    )
