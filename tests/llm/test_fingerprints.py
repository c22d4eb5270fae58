import hashlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from matchmill.llm import fingerprints
from matchmill.llm.fingerprints import (
    K,
    S,
    best_alignment,
    evaluate_edit_sensitivity,
    fingerprint_documents,
    syncmers,
)
from matchmill.llm.queries import run_fingerprints
from tests.llm.corpus import sort_rows, documents, make_dataframe, generate_text, sample

SPARK_SEED = 42
EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    "ab" * 40,
    "😀é" * 30,
    *[generate_text(n, 30)[:n] for n in range(18, 70)],
    generate_text(1, 20_000),
]


def short_hash(data):
    return xxhash.xxh64_intdigest(data, SPARK_SEED) >> 32


def brute_force_anchors(spark, texts):
    """Compute reference anchors for each text, using Spark only to hash the s-mers."""
    encoded = {
        text: fingerprints.PADDING * (K - 1) + (text or "").encode() for text in texts
    }
    smers = {(data[i : i + S],) for data in encoded.values() for i in range(len(data))}
    hash_by_smer = dict(
        make_dataframe(spark, list(smers), inner=pa.binary())
        .select("inner", F.hash("inner"))
        .collect()
    )

    def iter_anchors(data):
        hashes = [hash_by_smer[data[i : i + S]] for i in range(len(data))]
        for i in range(len(data) - K + 1):
            if min(hashes[i : i + K - S + 1]) in (hashes[i], hashes[i + K - S]):
                yield (i + 1) << 32 | short_hash(data[i : i + K])

    return {text: list(iter_anchors(data)) for text, data in encoded.items()}


def replace_last_quarter(text, next_text):
    return text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]


def test_anchors_match_closed_syncmers_for_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[-2]),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    expected = brute_force_anchors(spark, EDGE_CASE_TEXTS)
    actual = fingerprint_documents(documents(spark, rows)).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (doc_id, expected[text]) for doc_id, text in rows
    )
    assert all(
        [int(anchor, 16) for anchor in row.fingerprint.split()] == row.anchors
        for row in actual
    )


def test_anchors_are_consistent_across_prefix_lengths(spark):
    text = generate_text(1, 40)
    actual = sorted(
        fingerprint_documents(
            documents(spark, [(n, text[:n]) for n in range(len(text) + 1)])
        ).collect()
    )
    assert all(
        row.anchors
        == [anchor for anchor in actual[-1].anchors if anchor >> 32 <= row.doc_id]
        for row in actual
    )
    assert all(row.anchors for row in actual[1:])


def test_aligns_shared_passage_of_guaranteed_length_in_any_context(spark):
    passages = [generate_text(n, 20)[: 2 * K - S - 1] for n in range(100)]
    rows = [
        (n, f"{'<' * 9}{passage}>", f"{'(' * n}{passage}))")
        for n, passage in enumerate(passages)
    ]
    pairs = make_dataframe(
        spark,
        [*rows, (-1, generate_text(1, 50), None)],
        n=pa.int64(),
        one=pa.string(),
        other=pa.string(),
    )
    alignment = best_alignment(
        *(syncmers(F.col(column).cast("binary")) for column in ("one", "other"))
    )
    assert dict(pairs.select("n", alignment["shift"]).collect()) == {
        -1: None,
        **{n: n - 9 for n in range(100)},
    }


@pytest.mark.parametrize("ranges", [1, 5, 1_000])
def test_edits_spliced_from_next_document_match_reference(spark, monkeypatch, ranges):
    monkeypatch.setattr(fingerprints, "MAX_RANGES", ranges)
    rows = [
        (None, generate_text(5, 40)),
        *[(n**7 - 50, text) for n, text in enumerate(EDGE_CASE_TEXTS[:-1])],
    ]
    texts = [text or "" for _, text in rows]
    edited_texts = [
        replace_last_quarter(text, next_text)
        for text, next_text in zip(texts, texts[1:] + texts[:1])
    ]
    expected = brute_force_anchors(spark, edited_texts)
    actual = evaluate_edit_sensitivity(
        documents(spark, rows + rows[::3] + rows[7:8] * 40)
    ).collect()
    assert sort_rows(
        (row.doc_id, row.edited, row.edited_anchors) for row in actual
    ) == sort_rows(
        (doc_id, text, expected[text]) for (doc_id, _), text in zip(rows, edited_texts)
    )


def test_short_texts_are_more_similar_to_their_edits_than_to_next_document(spark):
    actual = evaluate_edit_sensitivity(
        documents(spark, [(n, generate_text(n, 30)[:n]) for n in range(1, 80)])
    ).collect()
    assert (
        len(actual) == 79
        and [row.doc_id for row in actual if row.near_edited <= row.near_next] == []
    )


def test_short_text_stays_similar_after_appending_one_character(spark):
    text = generate_text(1, 30)
    short_anchors, long_anchors = (
        fingerprint_documents(documents(spark, [(n, text[:n])])).first().anchors
        for n in (49, 50)
    )
    pair = spark.createDataFrame([(short_anchors, long_anchors)], ["one", "other"])
    assert (
        pair.select(
            fingerprints.fingerprint_similarity(F.col("one"), F.col("other"))
        ).first()[0]
        >= 0.5
    )


def test_edit_sensitivity_handles_single_document_and_empty_input(spark):
    assert [
        row.near_next
        for row in evaluate_edit_sensitivity(
            documents(spark, [(1, generate_text(1, 50))] * 2)
        ).collect()
    ] == [1.0]
    assert evaluate_edit_sensitivity(documents(spark, [])).collect() == []


def test_query_on_sample_documents_uses_no_python_udfs(spark, small_dir, capsys):
    query = run_fingerprints(spark, small_dir)
    texts = [text for _, text in sorted(sample(small_dir))]
    query.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "SinglePartition")
    )
    actual = sorted(query.collect())
    digests = [
        hashlib.sha256(replace_last_quarter(*pair).encode()).hexdigest()
        for pair in zip(texts, texts[1:] + texts[:1])
    ]
    assert [(row.n_chars, row.edited_sha256) for row in actual] == list(
        zip(map(len, texts), digests)
    )
    assert len({*zip(texts, (row.fingerprint for row in actual))}) == len(set(texts))
    assert np.mean([0 <= row.near_next < row.near_edited <= 1 for row in actual]) > 0.95
