import hashlib
import random
import re

import pyarrow as pa
import pytest

from matchmill.llm.infilling import Sentinels, fill_in_middle, restore_texts
from tests.llm.corpus import sort_rows, documents, make_dataframe, generate_text

# Synthetic texts built from line breaks, multibyte characters and partial sentinels.
TEXT_FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    "a",
    "word ",
    "é",
    "😀",
    " ",
    "\0",
    "<",
    "<P",
    "S>",
    "M>",
    ">",
]
FUZZ_TEXTS = [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 23)) for n in range(400)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    "\n\n\n",
    "one line",
    "a\n<P>\nb",
    "<S>",
    "a\nb<M>",
    generate_text(1, 400_000).replace("a", "\n"),
]
ROWS = [
    *enumerate(FUZZ_TEXTS + EDGE_CASE_TEXTS, -5),
    (None, "a\nb\nc"),
    (None, None),
    (2**63 - 1, "a\nb"),
    *[(999, "a\nb\nc\n")] * 2,
]


def reference_infill(
    doc_id,
    text,
    seed=0,
    percent=100,
    spm_percent=50,
    unit="line",
    sentinels=Sentinels(),
):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(sentinels, parts)
    )
    form, context = (
        ("spm", suffix + prefix)
        if draws[3] % 100 < spm_percent
        else ("psm", prefix + suffix)
    )
    return doc_id, len(units), form, len(parts[0]), len(parts[1]), context + middle


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"seed": 7, "percent": 60, "spm_percent": 20},
        {"unit": "character", "sentinels": Sentinels("<|before|>", "<|gap|>", "§")},
    ],
    ids=["lines", "some rows", "characters"],
)
def test_samples_match_reference_and_round_trip(spark, options):
    samples = fill_in_middle(documents(spark, ROWS), **options)
    actual = restore_texts(samples, options.get("sentinels", Sentinels())).collect()
    assert sort_rows(actual) == sort_rows(
        (*reference_infill(*row, **options), row[1] or "") for row in ROWS
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_malformed_sample_restores_to_null_without_affecting_other_rows(spark):
    # Synthetic samples, most of them deliberately malformed.
    rows = [
        ("psm", "<P>a<S>c<M>b", "abc"),
        ("psm", "<S>c<P>a<M>b", None),
        ("spm", "<S>c<P>a<M>b", "abc"),
        ("spm", "<S>c<P>a", None),
        ("psm", "x<P>a<S>c<M>b", None),
        ("psm", "<P>a<S>c<M>b<M>", None),
        ("psm", "<P><S><M>", ""),
        ("psm", "", None),
        ("plain", "<P>a<S>c<M>b", "<P>a<S>c<M>b"),
        ("plain", None, None),
        ("other", "<S>c<P>a<M>b", None),
        (None, "a", None),
    ]
    samples = make_dataframe(
        spark, rows, form=pa.string(), output=pa.string(), restored=pa.string()
    ).coalesce(1)
    assert sort_rows(
        restore_texts(samples.fillna({"restored": "stale"})).collect()
    ) == sort_rows(rows)


def test_invalid_utf8_round_trips_unchanged(spark):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "string(unhex('80FF0AC30A41')) AS text"
    )
    for unit in ("line", "character"):
        restored = restore_texts(fill_in_middle(docs, unit=unit)).selectExpr(
            "hex(restored)"
        )
        assert sort_rows(restored.distinct().collect()) == [("80FF0AC30A41",)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_input(spark, rows):
    actual = restore_texts(fill_in_middle(documents(spark, rows))).collect()
    assert sort_rows(actual) == [
        (doc_id, 0, "plain", None, None, "", "") for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "word"},
        {"percent": 101},
        {"sentinels": Sentinels(prefix="")},
        {"sentinels": Sentinels(prefix="<M>")},
        {"sentinels": Sentinels(prefix="##")},
    ],
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        fill_in_middle(documents(spark, []), **options)


def test_plan_has_no_shuffle(spark, capsys):
    restore_texts(
        fill_in_middle(spark.range(3).selectExpr("id AS doc_id", "'a' AS text"))
    ).explain()
    assert "Exchange" not in capsys.readouterr().out
