"""Cross-query tests for SQL parity, the CLI, and query plan scalability."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchmill import cli
from matchmill.jobs import get_module_jobs
from matchmill.llm import queries, sql
from tests.compare import (
    capture_query_plans,
    answer,
    assert_tables_equal,
    simulate_cluster,
    lose_one_map_output,
)
from tests.llm.corpus import generate_text

QUERIES = get_module_jobs(queries)
# Synthetic documents with one known test case per query; the credential is fake.
ITEM = generate_text(9, 12)
PLAIN = generate_text(1, 90)
TEXTS = [
    PLAIN,
    PLAIN,
    f"{generate_text(2, 40)}\n{ITEM}",
    "MIT License, token=k2vq9zslm4xw",
    "A!! " * 40,
    "",
    None,
]
EXPECTED_BY_QUERY = {
    "repeated_passages": ("n_removed", [0, len(PLAIN), 0, 0, 0, 0, 0]),
    "benchmark_overlap": ("n_hit", [0, 0, 12, 0, 0, 0, 0]),
    "license_scan": ("labels", ["", "", "", "mit", "", "", ""]),
    "source_mixture": ("target_weight", [1.0] * 7),
    "quality_scores": (
        "if(doc_id IN (0, 1, 4), predicted, NULL)",
        [1, 1, None, None, 0, None, None],
    ),
    "page_text": ("text", [" ".join((text or "").split()) for text in TEXTS]),
    "secret_scan": ("spans", ["", "", "", "assign:13:31", "", "", ""]),
    "fingerprints": (
        "near_next > 0.5",
        [True, False, False, False, False, True, False],
    ),
    "near_duplicates": ("component_id", [0, 0, 2, 3, 4, 5, 6]),
    "simhash_groups": ("component_id", [0, 0, 2, 3, 4, 5, 5]),
    "fill_in_middle": ("n", [1, 1, 2, 1, 1, 0, 0]),
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    ids = range(len(TEXTS))
    pages = [text and f"<nav>Home, and more.</nav><p>{text}" for text in TEXTS]
    tables = {
        "documents": {"doc_id": ids, "text": TEXTS, "source": ["web"] * len(TEXTS)},
        "pages": {"page_id": ids, "url": list(map(str, ids)), "html": pages},
        "labels": {"doc_id": [0, 1, 2, 4], "quality": [1, 1, 1, 0]},
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_values_for_known_case(spark, planted_dir, name):
    result, (column, expected) = (
        QUERIES[name](spark, planted_dir),
        EXPECTED_BY_QUERY[name],
    )
    assert sorted(set(result.selectExpr(result.columns[0], column).collect())) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicates", "fill_in_middle"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    with simulate_cluster(spark):
        assert_tables_equal(
            QUERIES[name](spark, medium_dir),
            answer(medium_dir, getattr(sql, name.upper())),
        )


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_cartesian_joins_and_row_at_a_time_udfs(spark, small_dir, name):
    with simulate_cluster(spark):
        plans = capture_query_plans(spark, lambda: QUERIES[name](spark, small_dir))
    assert "Scan parquet" in plans and not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", plans
    )


@pytest.mark.parametrize(
    "name", ["repeated_passages", "source_mixture", "secret_scan", "fingerprints"]
)
def test_recomputed_tasks_do_not_drop_or_duplicate_rows(spark, small_dir, name):
    context = spark.sparkContext._jsc.sc()
    with simulate_cluster(spark):
        result = QUERIES[name](spark, small_dir)
        first_shuffle_id = context.newShuffleId()
        expected = result.toArrow()
        count_recomputed = lose_one_map_output(
            context, range(first_shuffle_id, context.newShuffleId())
        )
        assert_tables_equal(result, expected)
    assert count_recomputed() > 0


def test_cli_runs_query(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["license_scan", small_dir], QUERIES)
    assert "base_labels" in capsys.readouterr().out
