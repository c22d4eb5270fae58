import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matchmill.llm import licenses
from matchmill.llm.license_notices import LICENSE_NAMES, NOTICES, LicenseNotice
from matchmill.llm.licenses import scan_licenses
from matchmill.llm.queries import run_license_scan
from tests.llm.corpus import (
    sort_rows,
    documents,
    reference_tokenize,
    generate_text,
    sample,
)


def find_license_mentions(text):
    words = reference_tokenize(text)
    names = [(reference_tokenize(name), label) for name, label in LICENSE_NAMES.items()]
    return [
        (start, label)
        for start in range(len(words))
        for name, label in names
        if words[start : start + len(name)] == name
    ]


def collect_license_matches(spark, texts):
    return [
        row.matches
        for row in sorted(
            scan_licenses(documents(spark, list(enumerate(texts)))).collect()
        )
    ]


def test_repeated_indexed_word_is_scanned_in_bounded_memory():
    notice = max(NOTICES, key=lambda notice: len(notice.text))
    vocabulary = sorted(set(reference_tokenize(notice.text)))
    template = licenses._build_template(
        notice, False, vocabulary, np.ones(len(vocabulary))
    )
    repeated_text = (
        f"{vocabulary[template.codes[template.indexed[0]]].decode()} " * 200_000
    )
    tracemalloc.start()
    try:
        actual = licenses._scan_batch(
            vocabulary,
            [template],
            0.6,
            pa.array([f"{repeated_text} {generate_text(1, 20)} {notice.text}"]),
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [match["start"] for match in actual["matches"][0].as_py()] == [
        200_020
    ] and peak_bytes < 40 * 2**20


def test_finds_all_license_mentions_in_edge_case_rows(spark):
    rows = [
        (1, "CC BY cc-by cc cc_by MIT\nLicense"),
        (1, "CC BY cc-by cc cc_by MIT\nLicense"),
        *[(2, "license or the apache")] * 7,
        (
            3,
            "GNU General Public gnu general public license; permit license, mit licenses, émit license",
        ),
        (None, "Apache License"),
        (4, None),
        (5, ""),
        (6, generate_text(1, 200_000) + " mit license"),
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(match.start, match.label) for match in row.matches if match.by_name],
        )
        for row in scan_licenses(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(reference_tokenize(text)), find_license_mentions(text))
        for doc_id, text in rows
    )


def test_each_notice_matches_exactly_at_expected_offset(spark):
    actual = collect_license_matches(
        spark,
        [
            f"{generate_text(1, 7)} {notice.text} {generate_text(2, 7)}"
            for notice in NOTICES
        ],
    )
    for notice, matches in zip(NOTICES, actual):
        assert [tuple(match) for match in matches].count(
            (notice.label, False, 7, 1.0)
        ) == 1


def test_match_tolerates_rewording_but_requires_key_phrases(spark):
    text = next(notice.text for notice in NOTICES if notice.label == "mit")
    reworded, missing_key_phrase, large_gap, key_phrases_only = collect_license_matches(
        spark,
        [
            text.replace("any person", "every single body").replace("associated ", ""),
            text.replace("without restriction", "with restriction"),
            text.replace("a copy", generate_text(1, 30)),
            f"Permission is hereby granted {generate_text(1, 24)} without restriction",
        ],
    )
    assert [match.label for match in reworded] == ["mit"] and 0.8 < reworded[
        0
    ].score < 1
    assert missing_key_phrase == large_gap == key_phrases_only == []


def test_rare_words_have_higher_weight_than_common_words(spark):
    texts = [
        "x Lesser General Public License",
        "GNU Lesser General Public x",
        *["license"] * 50,
    ]
    score_without_rare, score_without_common = (
        matches[0].score for matches in collect_license_matches(spark, texts)[:2]
    )
    assert score_without_rare < score_without_common < 1


def test_handles_empty_input_and_rejects_notice_missing_key_phrase(spark):
    assert collect_license_matches(spark, []) == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            documents(spark, []), [LicenseNotice("odd", ("elsewhere",), "some text")]
        )


def test_query_on_sample_documents(spark, small_dir):
    texts = dict(sample(small_dir))
    actual = run_license_scan(spark, small_dir).collect()
    assert len(actual) == len(texts) and any(row.n_base for row in actual)
    for row in actual:
        mentions = dict(find_license_mentions(texts[row.doc_id]))
        assert (row.first_word, row.last_word) == (
            min(mentions, default=None),
            max(mentions, default=None),
        )
        assert (row.n_base, row.base_labels) == (
            len(mentions),
            ",".join(sorted({*mentions.values()})),
        )
        assert set(mentions.values()) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)
