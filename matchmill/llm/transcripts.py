"""Parse raw chat transcripts into canonical turns with a line-level hidden Markov model (HMM).

A line's hidden state is its speaker's role and whether it starts a turn. The observed features are its speaker marker,
if any, its layout and its shape. Viterbi decoding combines these with the transition probabilities, so it recovers
turns whose marker is missing or only a name, and ignores markers that are merely quoted.

A long conversation may be split into parts. Parts are processed map-side, and only compact summaries are grouped by
conversation to propagate speaker names, open code fences and the Viterbi path across part boundaries.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmill.functions.columns import get_unique_column_name
from matchmill.llm.frames import stage
from matchmill.operators.joins import skew_join
from matchmill.operators.sieve import split_by_bloom_filter

ROLES = ("system", "user", "assistant", "tool")
# Common speaker labels for each role.
SPEAKER_ALIASES = {
    "system": ("system", "developer", "instructions", "context"),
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
        "agent",
        "model",
        "a",
        "answer",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Name of the column added by `with_context`.
CONTEXT_COLUMN = "_conversation_context"

_ROLE_BY_SPEAKER = {
    speaker: role for role, speakers in SPEAKER_ALIASES.items() for speaker in speakers
}
_NAME_PATTERN = r"([^\W\d_][\w.-]{0,19}(?: \w{1,12})?)"
_TIMESTAMP_PATTERN = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
_MARKER_STYLES = (
    rf"{_NAME_PATTERN}:",
    rf"\[{_NAME_PATTERN}\]:?",
    rf"<\|?{_NAME_PATTERN}\|?>",
    rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"#+ {_NAME_PATTERN}(?::|$)",
)
_MARKER_PATTERN = re.compile(
    rf"{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_STYLES)})(?: |$)"
)
# Backticks alone on a line open or close a code fence; followed by a language, they can only open one.
_CODE_FENCE_PATTERN = re.compile(r"`{3,}([\w+#-]*)")

_STATES = list(product(ROLES, (True, False)))
_NAME_MARKERS = ("first name", "second name", "other name")
_MARKER_TYPES = ("none", *ROLES, *_NAME_MARKERS, "stray label")
_LAYOUTS = (
    "first",
    "blank",
    "fenced",
    "marked",
    "crowded",
    "running",
    "after gap",
    "after gap, no markers",
)
_LINE_SHAPES = list(product(("?", ".", ""), ("short", "medium", "long")))
# Marker type and layout are not independent, so they form one joint feature.
_CUES = list(product(_MARKER_TYPES, _LAYOUTS))
_FEATURES = (_CUES, _LINE_SHAPES)
_OFFSETS = np.cumsum([0, len(_STATES), *map(len, _FEATURES)])
_PRIOR_LINES = 100
_START_STATE = len(_STATES)


class ConversationContext(NamedTuple):
    """Conversation-level state needed to parse one part.

    ``names`` holds the first two named speakers, or None if names are not used as turn markers. ``in_fence`` is whether
    a code fence is open before the part, and ``closes_later`` whether a later part closes one left open after it.
    ``entry`` and ``exit`` are the hidden states of the line before the part and of the part's last line.
    """

    style: int | None
    uses_gaps: bool
    names: list[str] | None
    is_first: bool
    is_last: bool
    after_gap: bool
    in_fence: bool
    closes_later: bool
    entry: int = _START_STATE
    exit: int | None = None


class TurnModel(NamedTuple):
    """HMM log probabilities. Rows are the states, then the start state; columns are transitions, then emissions."""

    table: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0.0) -> "TurnModel":
        """Build a model from observed counts plus the built-in prior. Without counts, use the prior alone."""
        blocks = np.split(_prior_counts() + counts, _OFFSETS[1:-1], axis=1)
        with np.errstate(divide="ignore"):
            return cls(
                np.log(
                    np.hstack(
                        [block / block.sum(axis=1, keepdims=True) for block in blocks]
                    )
                )
            )

    def likeliest_states(
        self,
        observations: np.ndarray,
        entry_state: int = _START_STATE,
        exit_state: int | None = None,
    ) -> list[int]:
        """Return the Viterbi path from ``entry_state`` for per-line feature indices. Ties go to the lower state."""
        transitions = self.table[:-1, : len(_STATES)]
        emissions = self.table[:-1].T[observations].sum(axis=1)
        scores = self._openings()[entry_state] + emissions[0]
        backpointers = np.zeros(emissions.shape, np.int8)
        for i in range(1, len(emissions)):
            path_scores = scores[:, None] + transitions
            backpointers[i], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emissions[i],
            )
        states = [int(scores.argmax()) if exit_state is None else exit_state]
        for prev_states in backpointers[:0:-1]:
            states.append(int(prev_states[states[-1]]))
        return states[::-1]

    def crossings(self, observations: np.ndarray) -> np.ndarray:
        """Return the best path's log probability over the lines for each pair of entry state and exit state."""
        transitions = self.table[:-1, : len(_STATES)]
        emissions = self.table[:-1].T[observations].sum(axis=1)
        scores = self._openings() + emissions[0]
        for emission in emissions[1:]:
            scores = (scores[:, :, None] + transitions).max(axis=1) + emission
        return scores

    def _openings(self) -> np.ndarray:
        """Return the transitions into a part's first line, which must start a turn as parts are split between turns."""
        transitions = self.table[:, : len(_STATES)].copy()
        transitions[:_START_STATE, [not starts_turn for _, starts_turn in _STATES]] = (
            -np.inf
        )
        return transitions


def with_context(parts: DataFrame) -> DataFrame:
    """Add the `CONTEXT_COLUMN` that `fit_turn_model` and `format_parts` need to ``conversation, part, transcript`` rows.

    Conversations must be split at turn boundaries. Parts are ordered by ``part``, nulls first, then by text hash, and
    duplicate parts count once. The context is null for standalone rows: single-part conversations, blank parts, and
    rows with a null conversation. Other columns are preserved, whatever their names. Empty input returns an empty
    DataFrame.
    """
    transcripts = parts.select("conversation", "part", "transcript")
    multipart_ids = stage(
        transcripts.dropna(subset="conversation")
        .groupBy("conversation")
        .count()
        .filter("count > 1")
        .drop("count")
    )

    def summarize(text: str, _: None) -> dict:
        lines = _split_lines(text.lstrip())
        return _summarize_markers(
            lines, [_MARKER_PATTERN.match(line) for line in lines]
        )

    return _join_context(
        parts,
        _propagate_context(
            skew_join(transcripts, multipart_ids, "conversation"),
            summarize,
            _build_contexts,
        ),
    )


def fit_turn_model(labeled_df: DataFrame) -> TurnModel:
    """Fit the model by counting transitions and emissions over all ``transcript, layout`` rows.

    ``layout`` lists the ``role`` and number of ``lines`` of each turn. Rows whose layout is null, has an unknown role
    or does not match the transcript's line count are skipped. Empty input returns the prior model. Pass multi-part
    conversations through `with_context` first.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(_STATES) + 1, _OFFSETS[-1]))
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            lines, turns = _split_lines(row["transcript"] or ""), row["layout"] or []
            is_valid = all(
                turn and turn["role"] in ROLES and (turn["lines"] or 0) > 0
                for turn in turns
            )
            if is_valid and sum(turn["lines"] for turn in turns) == len(lines):
                states = [
                    _STATES.index((turn["role"], i == 0))
                    for turn in turns
                    for i in range(turn["lines"])
                ]
                context = _parse_context(row["context"])
                counts[_START_STATE, states[0]] += not context or context.is_first
                np.add.at(counts, (np.array(states)[:-1], np.array(states)[1:]), 1)
                np.add.at(
                    counts, (np.array(states)[:, None], observe(lines, context)[0]), 1
                )
        yield pa.record_batch({"cell": np.arange(counts.size), "seen": counts.ravel()})

    training_df = labeled_df.select(
        "transcript", "layout", _context_column(labeled_df).alias("context")
    )
    partial_counts = training_df.mapInArrow(count_partition, "cell long, seen double")
    totals = np.zeros((len(_STATES) + 1, _OFFSETS[-1]))
    for cell, count in partial_counts.groupBy("cell").sum("seen").collect():
        totals.flat[cell] = count
    return TurnModel.from_counts(totals)


def format_transcripts(
    transcripts: DataFrame, model: TurnModel | None = None
) -> DataFrame:
    """Parse ``transcript`` into ``turns`` (``role, content``) and ``chat`` (see `render_turns`), without a shuffle.

    Markers are stripped and content is trimmed. If both user and assistant are labeled by role, any label not in
    `SPEAKER_ALIASES` stays in its turn's content. A marker inside a closed code fence is probably quoted, but can still
    start a turn if the transition probabilities favor it.

    A null or blank transcript yields no turns and an empty chat, and long ones are decoded in full. Rows are parsed
    independently, and all other columns are preserved. Empty input returns an empty DataFrame.
    """
    return _parse_and_render(
        transcripts, model or TurnModel.from_counts(), F.lit(None).cast("string")
    )


def format_parts(parts: DataFrame, model: TurnModel | None = None) -> DataFrame:
    """Format the output of `with_context` like `format_transcripts`, using one Viterbi path per conversation.

    Returns one row per input row, with identical results for duplicates. Drops `CONTEXT_COLUMN` and keeps other columns.
    """
    model = model or TurnModel.from_counts()

    def summarize(text: str, context: ConversationContext) -> list:
        return [
            context,
            model.crossings(
                observe(_trimmed_lines(text, context), context)[0]
            ).tolist(),
        ]

    parts_with_states = _join_context(
        parts,
        _propagate_context(
            parts.filter(F.isnotnull(CONTEXT_COLUMN)), summarize, _with_end_states
        ),
    )
    return _parse_and_render(parts_with_states, model, F.col(CONTEXT_COLUMN)).drop(
        CONTEXT_COLUMN
    )


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML. Delimiters inside the content are escaped to prevent turn injection."""

    def render(turn: Column) -> Column:
        content = F.replace(turn["content"], F.lit("<|"), F.lit("< |"))
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(turns, render), "")


def parse_transcript(
    model: TurnModel, transcript: str, context: ConversationContext | None = None
) -> list[tuple[str, str]]:
    """Parse one transcript, or one part given its ``context``, into ``(role, content)`` turns."""
    if not transcript.strip():
        return []
    lines = _trimmed_lines(transcript, context)
    turns = []
    observations, marker_lengths = observe(lines, context)
    boundary_states = (context.entry, context.exit) if context else ()
    for line, state, marker_length in zip(
        lines, model.likeliest_states(observations, *boundary_states), marker_lengths
    ):
        role, starts_turn = _STATES[state]
        if starts_turn:
            turns.append((role, []))
        turns[-1][1].append(line[marker_length * starts_turn :])
    return [(role, "\n".join(content).strip()) for role, content in turns]


def observe(
    lines: list[str], context: ConversationContext | None = None
) -> tuple[np.ndarray, list[int]]:
    """Return each line's features, as column indices into the model table, and each line's marker length."""
    markers = [_MARKER_PATTERN.match(line) for line in lines]
    context = context or _build_contexts([_summarize_markers(lines, markers)])[0]
    style = context.style
    uses_gaps = context.uses_gaps
    has_names = context.names is not None
    marker_type_by_name = dict(zip(context.names or (), _NAME_MARKERS))
    observations = []
    in_code = _in_closed_fences(_classify_fences(lines, markers), context)
    for i, (line, marker, is_fenced) in enumerate(
        zip(map(str.strip, lines), markers, in_code)
    ):
        marker_type = "stray label" if marker else "none"
        if marker and marker.lastindex == style:
            name = marker[style].lower()
            if name in _ROLE_BY_SPEAKER or has_names:
                marker_type = _ROLE_BY_SPEAKER.get(name) or marker_type_by_name.get(
                    name, _NAME_MARKERS[-1]
                )
        is_marked = marker_type not in ("none", "stray label")
        after_gap = not lines[i - 1].strip() if i else context.after_gap
        layouts = {
            "first": i == 0 and context.is_first,
            "blank": not line,
            "fenced": is_fenced,
            "marked": is_marked and (after_gap or not uses_gaps),
            "crowded": is_marked,
            "running": not after_gap,
            "after gap": bool(style),
        }
        layout = next(
            (name for name, applies in layouts.items() if applies),
            "after gap, no markers",
        )
        length_bucket = (
            "short" if len(line) < 40 else "medium" if len(line) < 200 else "long"
        )
        shape = (line[-1] if line.endswith(("?", ".")) else "", length_bucket)
        observations.append(
            (_CUES.index((marker_type, layout)), _LINE_SHAPES.index(shape))
        )
    return np.array(observations) + _OFFSETS[1:-1], [
        marker.end() if marker else 0 for marker in markers
    ]


def _parse_and_render(
    transcripts: DataFrame, model: TurnModel, context: Column
) -> DataFrame:
    parse = partial(parse_transcript, model)
    turn_type = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))

    @F.arrow_udf("array<struct<role: string, content: string>>")
    def parse_turns_udf(texts: pa.Array, contexts: pa.Array) -> pa.Array:
        return pa.array(
            [parse(*row) for row in _iter_texts_with_context(texts, contexts)],
            turn_type,
        )

    parsed = transcripts.withColumn(
        "turns", parse_turns_udf(_valid_utf8_transcript(), context)
    )
    return parsed.withColumn("chat", render_turns(F.col("turns")))


def _propagate_context(
    parts: DataFrame,
    summarize: Callable,
    combine: Callable[[list], list[ConversationContext]],
) -> DataFrame:
    """Return ``key, context`` for each distinct non-blank part, built from its conversation's ordered part summaries."""

    @F.arrow_udf("string")
    def summarize_udf(texts: pa.Array, contexts: pa.Array) -> pa.Array:
        summaries = [
            json.dumps(summarize(*row)) if row[0].strip() else ""
            for row in _iter_texts_with_context(texts, contexts)
        ]
        return pa.array(summaries, pa.string())

    def combine_summaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.filter(
            [bool(summary) for summary in summaries["note"].to_pylist()]
        )
        summaries = summaries.sort_by(
            [("part", "ascending"), ("text_hash", "ascending")],
            null_placement="at_start",
        )
        contexts = (
            combine([json.loads(summary) for summary in summaries["note"].to_pylist()])
            if len(summaries)
            else []
        )
        return summaries.set_column(
            3, "context", pa.array(map(json.dumps, contexts), pa.string())
        )

    summaries_df = parts.select(
        *_part_key(),
        summarize_udf(_valid_utf8_transcript(), _context_column(parts)).alias("note"),
    ).distinct()
    schema = summaries_df.withColumnRenamed("note", "context").schema
    contexts = summaries_df.groupBy("conversation").applyInArrow(
        combine_summaries, schema
    )
    return stage(
        contexts.select(F.struct(*contexts.columns[:-1]).alias("key"), "context")
    )


def _join_context(parts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Set each row's `CONTEXT_COLUMN`. A Bloom filter lets the many single-part conversations skip the join."""
    join_key = get_unique_column_name(parts, "key")
    keyed_parts = parts.drop(CONTEXT_COLUMN).withColumn(
        join_key, F.struct(*_part_key())
    )
    contexts = contexts.toDF(join_key, CONTEXT_COLUMN)
    candidates, unmatched = split_by_bloom_filter(keyed_parts, contexts, [join_key])
    return (
        candidates.join(contexts, join_key, "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .drop(join_key)
    )


def _part_key() -> list[Column]:
    return [
        F.col("conversation"),
        F.col("part"),
        F.xxhash64("transcript").alias("text_hash"),
    ]


def _context_column(parts: DataFrame) -> Column:
    return (
        F.col(CONTEXT_COLUMN)
        if CONTEXT_COLUMN in parts.columns
        else F.lit(None).cast("string")
    )


def _summarize_markers(lines: list[str], markers: list[re.Match | None]) -> dict:
    """Summarize marker, gap and fence usage. ``speakers`` keeps the role aliases and first two names of each style."""
    speakers = []
    name_counts = {}
    fences = [fence for fence in _classify_fences(lines, markers) if fence]
    for style, name in dict.fromkeys(
        (marker.lastindex, marker[marker.lastindex].lower())
        for marker in markers
        if marker
    ):
        name_counts[style] = name_counts.get(style, 0) + (name not in _ROLE_BY_SPEAKER)
        if name in _ROLE_BY_SPEAKER or name_counts[style] < len(_NAME_MARKERS):
            speakers.append((style, name))
    return {
        "opening": markers[0] and markers[0].lastindex,
        "speakers": speakers,
        "gapped": list(
            {
                marker.lastindex
                for line, marker in zip(lines, markers[1:])
                if marker and not line.strip()
            }
        ),
        "ends_in_gap": not lines[-1].strip(),
        "first_fence": next(iter(fences), None),
        "leaves_open": [
            reduce(_is_fence_open_after, fences, was_open) for was_open in (False, True)
        ],
    }


def _classify_fences(
    lines: list[str], markers: list[re.Match | None]
) -> list[str | None]:
    """Classify the text after each line's marker as a "bare" fence, an "opening" fence, or None."""
    fence_matches = [
        _CODE_FENCE_PATTERN.fullmatch(line[marker.end() if marker else 0 :].strip())
        for line, marker in zip(lines, markers)
    ]
    return [
        fence and ("opening" if fence[1] or marker else "bare")
        for fence, marker in zip(fence_matches, markers)
    ]


def _is_fence_open_after(was_open: bool, fence: str | None) -> bool:
    return fence == "opening" or was_open != (fence == "bare")


def _closing_fence_ahead(fences: list[str | None], closes_later: bool) -> list[bool]:
    """Return, for each position including the end, whether the next fence at or after it could close a code block."""
    reversed_flags = accumulate(
        fences[::-1],
        lambda acc, fence: fence == "bare" if fence else acc,
        initial=closes_later,
    )
    return list(reversed_flags)[::-1]


def _in_closed_fences(
    fences: list[str | None], context: ConversationContext
) -> list[bool]:
    """Return whether each line is inside a code fence that is closed on that line or later."""
    open_flags = accumulate(fences, _is_fence_open_after, initial=context.in_fence)
    return [
        is_open and will_close
        for is_open, will_close in zip(
            open_flags, _closing_fence_ahead(fences, context.closes_later)
        )
    ]


def _build_contexts(parts: list[dict]) -> list[ConversationContext]:
    """Build each part's context from the `_summarize_markers` results for the whole conversation."""
    speakers = [speaker for part in parts for speaker in part["speakers"]]
    known_speakers = [speaker for speaker in speakers if speaker[1] in _ROLE_BY_SPEAKER]
    style = parts[0]["opening"] or next(
        (speaker_style for speaker_style, _ in known_speakers or speakers), None
    )
    labels = dict.fromkeys(
        name for speaker_style, name in speakers if speaker_style == style
    )
    # If both user and assistant are labeled by role, treat any other label as content.
    has_names = not {"user", "assistant"} <= set(map(_ROLE_BY_SPEAKER.get, labels))
    names = (
        [name for name in labels if name not in _ROLE_BY_SPEAKER][
            : len(_NAME_MARKERS) - 1
        ]
        if has_names
        else None
    )
    gaps = [False, *(part["ends_in_gap"] for part in parts[:-1])]
    uses_gaps = any(
        style in part["gapped"] or (gap and part["opening"] == style)
        for gap, part in zip(gaps, parts)
    )
    in_fence = accumulate(
        parts, lambda was_open, part: part["leaves_open"][was_open], initial=False
    )
    closes_later = _closing_fence_ahead([part["first_fence"] for part in parts], False)[
        1:
    ]
    boundary_flags = enumerate(zip(gaps, in_fence, closes_later))
    return [
        ConversationContext(
            style, uses_gaps, names, i == 0, i == len(parts) - 1, *flags
        )
        for i, flags in boundary_flags
    ]


def _with_end_states(parts: list[list]) -> list[ConversationContext]:
    """Run Viterbi over each part's `TurnModel.crossings` and return the contexts with entry and exit states set."""
    scores = np.array(parts[0][1])[_START_STATE]
    backpointers = []
    for _, part_scores in parts[1:]:
        path_scores = scores[:, None] + np.array(part_scores)[:_START_STATE]
        backpointers.append(path_scores.argmax(axis=0))
        scores = path_scores.max(axis=0)
    exit_states = [int(scores.argmax())]
    for prev_states in backpointers[::-1]:
        exit_states.append(int(prev_states[exit_states[-1]]))
    boundary_states = pairwise([_START_STATE, *exit_states[::-1]])
    return [
        ConversationContext(*context)._replace(entry=entry_state, exit=exit_state)
        for (context, _), (entry_state, exit_state) in zip(parts, boundary_states)
    ]


def _valid_utf8_transcript() -> Column:
    return F.make_valid_utf8(F.col("transcript").cast("string"))


def _iter_texts_with_context(
    texts: pa.Array, contexts: pa.Array
) -> Iterator[tuple[str, ConversationContext | None]]:
    return (
        (text.as_py() or "", _parse_context(context.as_py()))
        for text, context in zip(texts, contexts)
    )


def _parse_context(context_json: str | None) -> ConversationContext | None:
    return ConversationContext(*json.loads(context_json)) if context_json else None


def _trimmed_lines(transcript: str, context: ConversationContext | None) -> list[str]:
    """Trim the transcript and split it into lines, keeping trailing whitespace if another part follows."""
    return _split_lines(
        transcript.lstrip() if context and not context.is_last else transcript.strip()
    )


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _prior_counts() -> np.ndarray:
    """Return the prior as pseudocounts, equivalent to `_PRIOR_LINES` observed lines per state."""

    def to_pseudocounts(
        categories: Iterable, overrides: dict, default_weight: float
    ) -> np.ndarray:
        weights = np.array(
            [overrides.get(category, default_weight) for category in categories], float
        )
        return _PRIOR_LINES * weights / weights.sum()

    rows = []
    for role, starts_turn in _STATES:
        reply_role, name_marker = (
            ("assistant", "first name")
            if role in ("user", "tool")
            else ("user", "second name")
        )
        transitions = {
            **{(next_role, True): 0.5 for next_role in ROLES},
            (reply_role, True): 30,
            (role, False): 70,
        }
        if starts_turn:
            name_weight = 15 if role in ("user", "assistant") else 1
            markers = to_pseudocounts(
                _MARKER_TYPES,
                {role: 60, name_marker: name_weight, "none": 15, "other name": 3},
                0.2,
            )
            layouts = to_pseudocounts(
                _LAYOUTS,
                {
                    "first": 20,
                    "marked": 65,
                    "after gap": 3,
                    "after gap, no markers": 12,
                },
                0.02,
            )
        else:
            markers = to_pseudocounts(
                _MARKER_TYPES, {"none": 95, "other name": 2, "stray label": 1}, 0.5
            )
            layouts = to_pseudocounts(
                _LAYOUTS,
                {
                    "blank": 30,
                    "fenced": 8,
                    "running": 45,
                    "after gap": 12,
                    "crowded": 3,
                },
                0.2,
            )
        cues = np.outer(markers, layouts).ravel() / _PRIOR_LINES
        rows.append(
            [
                *to_pseudocounts(_STATES, transitions, 0),
                *cues,
                *to_pseudocounts(_LINE_SHAPES, {}, 1),
            ]
        )
    start_counts = to_pseudocounts(
        _STATES, {("system", True): 20, ("user", True): 75, ("assistant", True): 5}, 0
    )
    return np.array([*rows, [*start_counts, *np.ones(_OFFSETS[-1] - len(_STATES))]])
