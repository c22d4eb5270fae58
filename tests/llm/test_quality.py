import random
import re
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from matchmill.llm.quality import (
    DIAGONAL,
    POOLING,
    STATISTICS,
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
    quality_scores,
)
from matchmill.llm.queries import run_quality_scores
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    sort_rows,
    documents,
    make_dataframe,
    generate_text,
    sample,
)

# Synthetic documents; every fourth one is low quality (uppercase with exclamation marks).
ROWS = [
    (
        n,
        (
            generate_text(n, 30 + n)
            if n % 4
            else generate_text(n, 30 + n).upper().replace(" ", "!! ")
        ),
    )
    for n in range(120)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(120)]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labels_df(spark, labels):
    return make_dataframe(spark, labels, doc_id=pa.int64(), quality=pa.int32())


def collect_quality_scores(spark, rows, labels):
    return (
        quality_scores(documents(spark, rows), make_labels_df(spark, labels))
        .select("doc_id", "score")
        .collect()
    )


def reference_text_statistics(text):
    words = text.encode().split()
    lowercase_words = [word.lower() for word in words]
    smoothed_count = len(words) + 4
    patterns = [
        rb"[.,;:?]",
        rb".[A-Z]",
        rb"\d",
        rb"[#$%&*<=>[\\\]^_`{|}~]",
        rb"!",
        rb"\A[^a-zA-Z0-9\x80-\xff]+\Z",
    ]
    counts = [
        sum(len(word) <= 3 for word in words),
        *(
            sum(bool(re.search(pattern, word)) for word in words)
            for pattern in patterns
        ),
        sum(left == right for left, right in pairwise(lowercase_words)),
        *(
            len(values) - len(set(values))
            for values in (lowercase_words, list(pairwise(lowercase_words)))
        ),
    ]
    sizes = [
        1 + len(words),
        (sum(map(len, words)) + 20) / smoothed_count,
        1 + len(words) / (text.count("\n") + 1),
    ]
    return [*np.log(sizes), *np.sqrt(np.array(counts) / smoothed_count)]


def reference_scores(classes, features, pooling, diagonal):
    train_features, densities = np.vstack(classes), []
    pooled_covariance = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in classes
    ) / len(train_features)
    for rows in classes:
        class_cov_weight = (1 - pooling) * len(rows) / (len(rows) + len(STATISTICS))
        centered = features - rows.mean(axis=0)
        covariance = (1 - diagonal) * (
            class_cov_weight * np.cov(rows.T, bias=True)
            + (1 - class_cov_weight) * pooled_covariance
        )
        covariance += diagonal * np.diag(np.maximum(train_features.var(axis=0), 0.01))
        squared_distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.pinv(covariance), centered
        )
        densities.append(
            len(rows)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.eigvalsh(covariance).prod())
        )
    return densities[1] / sum(densities)


def test_statistics_match_hand_computed_values(spark):
    rows = [(0, "go go"), (1, "Go go go NOW!!\n| a1 b# ends."), (2, "ends. ends.")]
    actual = sorted(
        compute_document_statistics(documents(spark, rows).coalesce(1)).collect()
    )[1].statistics
    assert np.exp(actual[:3]) == pytest.approx([9, 41 / 12, 5])
    assert np.square(actual[3:]) * 12 == pytest.approx([6, 1, 1, 1, 2, 1, 1, 2, 2, 1])


def test_model_scores_match_reference_formula(spark):
    num_features = len(STATISTICS)
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(0.3, 2, (80, num_features)),
        rng.normal(0, 1, (200, num_features)),
    ]
    features = np.vstack(classes)
    statistics = make_dataframe(
        spark,
        list(enumerate(features.tolist())),
        doc_id=pa.int64(),
        statistics=pa.list_(pa.float64()),
    )
    model = fit_quality_model(
        statistics,
        make_labels_df(spark, [(n, int(n >= 80)) for n in range(280)]),
        0.2,
        0.1,
    )

    assert model.scores(features) == pytest.approx(
        reference_scores(classes, features, 0.2, 0.1)
    )


def test_text_scores_match_reference_end_to_end(spark):
    # Synthetic texts with overlapping classes, so that many scores are far from both 0 and 1.
    rng, words = random.Random(
        1
    ), "a Be the Mill wheel, turns. NOW x1 a#b wow! - | é \n McCoy why?".split(" ")
    rows = [
        (n, " ".join(rng.choices(words + words[:2] * (n % 2), k=rng.randrange(60))))
        for n in range(400)
    ]
    features = np.array([reference_text_statistics(text) for _, text in rows])
    classes = [
        features[[n for n in range(label, 400, 2) if not held_out(n)]]
        for label in (0, 1)
    ]
    expected = reference_scores(classes, features, POOLING, DIAGONAL)
    labels = [(n, n % 2) for n in range(400)]
    assert [
        score for _, score in sorted(collect_quality_scores(spark, rows, labels))
    ] == pytest.approx(expected)
    retained_rows = (
        drop_low_quality(documents(spark, rows), make_labels_df(spark, labels))
        .select("doc_id")
        .collect()
    )
    assert (
        sorted(retained_rows) == [(n,) for n in np.flatnonzero(expected >= 0.3)]
        and 200 < len(retained_rows) < 380
    )


def test_training_ignores_held_out_null_and_conflicting_labels(spark):
    flipped_labels = [(n, 1 - label if held_out(n) else label) for n, label in LABELS]
    noisy_labels = (
        flipped_labels
        + flipped_labels[:9]
        + [(1, None), (None, 1), (200, 0), (200, 1), (201, 0), (201, 1), (999, 0)]
    )
    rows = ROWS + [(200, "a b"), (201, "c d")]
    assert dict(collect_quality_scores(spark, rows, noisy_labels)) == pytest.approx(
        dict(collect_quality_scores(spark, rows, LABELS))
    )


def test_edge_case_row_scores_depend_only_on_text(spark):
    edge_cases = [
        (200, None),
        (201, ""),
        (202, ROWS[1][1]),
        (202, ROWS[1][1]),
        (None, ROWS[4][1]),
        (203, generate_text(1, 200_000)),
    ]
    actual = collect_quality_scores(spark, ROWS + edge_cases, LABELS)
    scores = dict(actual)
    assert len(actual) == 126 and all(0 <= row.score <= 1 for row in actual)
    assert (scores[200], scores[202], scores[None]) == pytest.approx(
        (scores[201], scores[1], scores[4])
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [(ROWS, []), (ROWS, [(1, 1), (2, 1)]), ([], LABELS), ([(1, None)], [])],
)
def test_scores_default_to_half_when_a_class_is_missing(spark, rows, labels):
    assert [
        row.score for row in collect_quality_scores(spark, rows, labels)
    ] == pytest.approx([0.5] * len(rows))


def test_drop_low_quality_preserves_high_quality_rows_and_all_columns(spark):
    filtered_df = drop_low_quality(
        documents(spark, ROWS), make_labels_df(spark, LABELS)
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        (*row, *INTERNAL_COLUMN_NAMES) for row in ROWS if row[0] % 4
    )


def test_model_trained_on_separate_documents_ignores_input_ids(spark):
    swapped_df = documents(spark, [(0, ROWS[1][1]), (1, ROWS[0][1])])
    filtered_df = drop_low_quality(
        swapped_df, make_labels_df(spark, LABELS), documents(spark, ROWS)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    true_labels = dict(sample(medium_dir, "labels", "doc_id", "quality"))
    actual = run_quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in actual
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in actual
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
