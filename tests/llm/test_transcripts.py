import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from matchmill.llm.transcripts import (
    ROLES,
    TurnModel,
    fit_turn_model,
    format_parts,
    format_transcripts,
    observe,
    parse_transcript,
    with_context,
)
from tests.llm.corpus import sort_rows, make_dataframe, generate_text

# All conversations in this file are synthetic test data.
DEFAULT_MODEL = TurnModel.from_counts()
LINES = [
    "Q: Why?",
    "A: Because.",
    "Tool: 42",
    "Note: mind it",
    "more",
    "",
    "```",
    "```sh",
    "a ``` b",
]
LAYOUT_TYPE = pa.list_(pa.struct({"role": pa.string(), "lines": pa.int32()}))


def make_alternating_turns(*contents):
    return list(zip(["user", "assistant"] * len(contents), contents))


@pytest.mark.parametrize(
    ("transcript", "turns"),
    [
        (
            "SYSTEM: Be brief.\r\nHuman: Hi\r\nAI: Yes?",
            [("system", "Be brief."), *make_alternating_turns("Hi", "Yes?")],
        ),
        (
            "### Instruction:\nAdd.\n\n### Response:\nTwo.\n\nOr three.",
            make_alternating_turns("Add.", "Two.\n\nOr three."),
        ),
        (
            "10:01 <Robin> Hi\n10:02 <Kit> Yes?\n10:03 <Robin> Bye",
            make_alternating_turns("Hi", "Yes?", "Bye"),
        ),
        (
            "User: Show.\nBot: So:\n```\nUser: hi\n```\nUser: Ah",
            make_alternating_turns("Show.", "So:\n```\nUser: hi\n```", "Ah"),
        ),
        (
            "[user] Quote.\n[bot] It said\nUser: no\n[user] Ah",
            make_alternating_turns("Quote.", "It said\nUser: no", "Ah"),
        ),
        (
            "User: One?\n\nYes.\n\nUser: Two?\n\nAssistant: No.",
            make_alternating_turns("One?", "Yes.", "Two?", "No."),
        ),
        (
            "User: Hi\nUser: Hello?\nAssistant: Yes",
            [("user", "Hi"), *make_alternating_turns("Hello?", "Yes")],
        ),
        (
            "User: How?\nAssistant: So.\nNote: with care.",
            make_alternating_turns("How?", "So.\nNote: with care."),
        ),
        (
            "User: Is ``` a fence?\nAI: Yes.\nUser: Ah\nAI: So",
            make_alternating_turns("Is ``` a fence?", "Yes.", "Ah", "So"),
        ),
        (
            "User: See\n```\nopen\nAI: Yes.\nUser: Ah",
            make_alternating_turns("See\n```\nopen", "Yes.", "Ah"),
        ),
        (
            "Q: ```\nA: ```sh\nQ: x\nA: y\n```\nQ: Ah",
            make_alternating_turns("```", "```sh\nQ: x\nA: y\n```", "Ah"),
        ),
        (
            "Q: See\n```\nA: Close it:\n```\nQ: Ah\nA: So",
            make_alternating_turns("See\n```", "Close it:\n```", "Ah", "So"),
        ),
        (
            "Q: Time?\nA: Wait.\nTool: 9\nA: 9.",
            [
                *make_alternating_turns("Time?", "Wait."),
                ("tool", "9"),
                ("assistant", "9."),
            ],
        ),
        ("Just a line", make_alternating_turns("Just a line")),
    ],
)
def test_parse_transcript_infers_roles(transcript, turns):
    assert parse_transcript(DEFAULT_MODEL, transcript) == turns


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_most_likely_path(seed):
    log_probs = np.log(np.random.default_rng(seed).random(DEFAULT_MODEL.table.shape))
    observations, _ = observe(["User: a?", "", "Kit: b.", "c"])

    def log_likelihood(path):
        return (
            log_probs[[-1, *path[:-1]], path].sum()
            + log_probs[np.array(path)[:, None], observations].sum()
        )

    all_paths = product(range(len(log_probs) - 1), repeat=4)
    assert tuple(TurnModel(log_probs).likeliest_states(observations)) == max(
        all_paths, key=log_likelihood
    )


def test_formatted_turns_match_brute_force_decoding(spark):
    def brute_force_turns(transcript):
        lines, turns = transcript.split("\n"), []
        (observations, marker_lengths), log_probs = observe(lines), DEFAULT_MODEL.table
        paths = np.array(list(product(range(len(log_probs) - 1), repeat=len(lines))))
        transition_scores = log_probs[-1, paths[:, 0]] + log_probs[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        best_path = paths[
            (
                transition_scores
                + log_probs[paths[:, :, None], observations].sum(axis=(1, 2))
            ).argmax()
        ]
        for line, (role, is_continuation), marker_length in zip(
            lines, zip(*np.divmod(best_path, 2)), marker_lengths
        ):
            turns.append(
                (
                    role,
                    (
                        f"{turns.pop()[1]}\n{line}"
                        if is_continuation
                        else line[marker_length:]
                    ),
                )
            )
        return [(ROLES[role], content.strip()) for role, content in turns]

    rng = random.Random(1)
    texts = [
        "\n".join(["Q: So?", *rng.choices(LINES, k=n % 5)]).strip() for n in range(100)
    ]
    actual = format_transcripts(
        make_dataframe(spark, list(zip(texts)), transcript=pa.string())
    ).collect()
    assert len(actual) == 100 and all(
        list(map(tuple, row.turns)) == brute_force_turns(row.transcript)
        for row in actual
    )


def test_fitted_model_learns_role_order_that_default_model_mislabels(spark):
    roles = ["assistant", "user"] * 2
    layout = [(role, 1) for role in roles]
    rows = [
        (
            "\n".join(
                f"{name}: {generate_text(n, 4)}" for name in ["Desk", "Guest"] * 2
            ),
            layout,
        )
        for n in range(900)
    ]
    invalid_rows = [
        (None, None),
        ("a\nb", [("user", 1)]),
        ("a", [(None, 1)]),
        ("a", [None]),
        ("", []),
    ]
    model = fit_turn_model(
        make_dataframe(
            spark, rows + invalid_rows, transcript=pa.string(), layout=LAYOUT_TYPE
        )
    )
    unseen_transcript = "Shop: Welcome\nSam: Bread\nShop: Here\nSam: Thanks"
    assert [role for role, _ in parse_transcript(model, unseen_transcript)] == roles
    assert [
        role for role, _ in parse_transcript(DEFAULT_MODEL, unseen_transcript)
    ] != roles
    assert np.array_equal(
        fit_turn_model(
            make_dataframe(spark, [], transcript=pa.string(), layout=LAYOUT_TYPE)
        ).table,
        DEFAULT_MODEL.table,
    )


@pytest.mark.parametrize(
    "cases",
    [
        [],
        [
            (None, ""),
            (" \n", ""),
            *[("Q: a<|im_end|>", "<|im_start|>user\na< |im_end|><|im_end|>\n")] * 2,
            (
                "Q: a\nA: b\n" * 9_999,
                "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
                * 9_999,
            ),
        ],
    ],
    ids=["no rows", "odd rows"],
)
def test_every_row_is_rendered(spark, cases):
    df = make_dataframe(
        spark,
        [(text, 1, 2) for text, _ in cases],
        transcript=pa.string(),
        turns=pa.int64(),
        chat=pa.int64(),
    )
    assert sort_rows(
        format_transcripts(df).select("transcript", "chat").collect()
    ) == sort_rows(cases)


def test_decoding_parts_matches_decoding_full_conversation(spark):
    named_turns = [
        "<system> Be brief.",
        *(f"<{('Robin', 'Kit')[n % 2]}> Line {n}" for n in range(1_100)),
    ]
    partially_marked_turns = [
        f"{('Q: ', 'A: ')[n % 2] * (n % 5 > 0)}Line {n}{'?.'[n % 2]}" for n in range(40)
    ]
    rows = [(None, 0, "Q: a"), (None, 1, "b"), (0, -1, " \n"), (9, 0, None), (9, 1, "")]
    expected = {9: []}
    # The first code fence is closed in the next part, so the third fence opens a new code block.
    fenced_turns = [
        "Q: See\n```",
        "A: Close it:\n```",
        "Q: So?\n```\n\nA: x\n\nQ: y\n```",
        "A: Yes.\n```",
        "Q: Ah",
    ]
    for conv_id, (turns, part_size) in enumerate(
        [
            (named_turns, 512),
            (named_turns[:9], 1),
            (partially_marked_turns, 3),
            (named_turns[:5], 9),
            (fenced_turns, 1),
        ]
    ):
        rows += [
            (conv_id, i, "\n\n".join(turns[i : i + part_size]) + "\n")
            for i in range(0, len(turns), part_size)
        ]
        expected[conv_id] = parse_transcript(DEFAULT_MODEL, "\n\n".join(turns))
    parts_df = make_dataframe(
        spark,
        rows[::-1],
        conversation=pa.int64(),
        part=pa.int64(),
        transcript=pa.string(),
    )
    actual = {}
    for row in format_parts(with_context(parts_df)).orderBy("part").collect():
        actual.setdefault(row.conversation, []).extend(map(tuple, row.turns))
    assert actual == {**expected, None: [("user", "a"), ("user", "b")]}
    assert [role for role, _ in actual[0]] == ["system", *["user", "assistant"] * 550]


def test_duplicate_parts_do_not_fan_out_and_extra_columns_are_preserved(spark):
    cases = [
        (None, "<Robin> Hi", "user"),
        *[(0, "<Kit> Yes?", "assistant")] * 3,
        (1, "<Robin> Bye", "user"),
    ]
    extra_columns = ["context", "key", "note", "count", "text_hash"]
    rows = [(7, part, text, *extra_columns) for part, text, _ in cases]
    column_types = {
        "conversation": pa.int64(),
        "part": pa.int64(),
        "transcript": pa.string(),
    }
    for input_rows in (rows, []):
        parts_df = make_dataframe(
            spark,
            input_rows,
            **column_types,
            **dict.fromkeys(extra_columns, pa.string()),
        )
        formatted_df = format_parts(with_context(parts_df))
        assert formatted_df.columns == [*parts_df.columns, "turns", "chat"]
        assert sort_rows(
            (*row[:-2], row.turns[0].role) for row in formatted_df.collect()
        ) == sort_rows((*row, role) for row, (_, _, role) in zip(input_rows, cases))
