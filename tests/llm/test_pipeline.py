from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchmill.llm.frames import stage
from matchmill.llm.mixing import SCHEDULE_COLUMNS
from matchmill.llm.quality import MIN_SCORE, quality_scores
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    sort_rows,
    documents,
    edited,
    generate_text,
    measure_shuffle_bytes,
)

BENCHMARK_ITEM = generate_text(900, 25)
# Synthetic documents; the credential is fake.
CLEAN_DOCS = [(n, generate_text(n, 100 + 3 * n)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n, 90 + 9 * n).upper().replace(" ", "!! "))
    for n in range(25)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[3][1]),
    (201, edited(CLEAN_DOCS[50][1], 1, 2)),
    CLEAN_DOCS[7],
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(300, 80)} {BENCHMARK_ITEM} {generate_text(301, 80)}")
]
SECRET_DOCS = [
    (400, f"{generate_text(400, 200)} token=k2vq9zslm4xw"),
    (None, generate_text(401, 150)),
]


def write_and_read_documents(spark, data_dir, rows):
    records = [
        (doc_id, text, None, f"src{(doc_id or 0) % 3 or ''}", len(text or ""))
        for doc_id, text in rows
    ]
    docs = documents(
        spark, records, lang=pa.string(), source=pa.string(), n_chars=pa.int64()
    )
    docs.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = {
        "doc_id": [n for n, _ in CLEAN_DOCS + LOW_QUALITY_DOCS],
        "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    docs = write_and_read_documents(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + SECRET_DOCS,
    )
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    stage_outputs[-1] = [row for row in stage_outputs[-1] if row.epoch == 0]
    remaining_by_stage = [
        DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CONTAMINATED_DOCS,
        [],
        [],
        [],
    ]
    for rows, remaining in zip(stage_outputs, remaining_by_stage, strict=True):
        assert sorted(str(row.doc_id) for row in rows) == sorted(
            str(row[0]) for row in CLEAN_DOCS + SECRET_DOCS + remaining
        )
    expected = dict(CLEAN_DOCS + SECRET_DOCS) | {
        400: f"{generate_text(400, 200)} token=[SECRET]"
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_outputs[-1]} == {
        n: (t, len(t)) for n, t in expected.items()
    }


def test_unlabelled_edge_case_rows_pass_through(spark, tmp_path):
    rows = [(1000, None), (1001, ""), (1002, generate_text(1, 100_000)), (None, None)]
    write_and_read_documents(spark, tmp_path, rows)
    assert {
        row[:2] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(rows)


def test_handles_edge_case_rows_mixed_with_labelled_rows(spark, tmp_path):
    edge_cases = [
        (1000, None),
        (1001, ""),
        (1002, generate_text(1002, 100_000)),
        (None, None),
        (None, LOW_QUALITY_DOCS[0][1]),
        (5, LOW_QUALITY_DOCS[1][1]),
    ]
    docs = write_and_read_documents(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + edge_cases
        + [CLEAN_DOCS[9], LOW_QUALITY_DOCS[9]],
    )
    scores = quality_scores(
        documents(spark, edge_cases[:4]),
        spark.read.parquet(str(tmp_path / "labels.parquet")),
        docs,
    )
    accepted_ids = {row.doc_id for row in scores.collect() if row.score >= MIN_SCORE}
    actual = corpus_pipeline.run(spark, str(tmp_path)).filter("epoch = 0").collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        CLEAN_DOCS + [row for row in edge_cases[:4] if row[0] in accepted_ids]
    )
    assert all(
        row[name] == name
        for row in actual
        for name in INTERNAL_COLUMN_NAMES
        if name not in SCHEDULE_COLUMNS
    )


def test_only_mixing_shuffles_all_texts_and_only_once(spark, tmp_path):
    large_docs = [(n, generate_text(n, 9_000)) for n in range(500, 650)]
    docs = write_and_read_documents(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + SECRET_DOCS
        + large_docs,
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: docs.repartition("doc_id")
    )
    stage_shuffle_bytes = [
        measure_shuffle_bytes(spark, partial(transform, spark, docs, str(tmp_path)))
        for _, transform in corpus_pipeline.STAGES
    ]
    assert [size / full_shuffle_bytes for size in stage_shuffle_bytes] == pytest.approx(
        [0, 0, 0, 0, 1], abs=0.2
    )


def test_handles_empty_input(spark, tmp_path):
    write_and_read_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
