import hashlib
import random

import pyarrow as pa
import pytest

from matchmill.llm import decontamination
from matchmill.llm.decontamination import benchmark_overlap, drop_contaminated
from matchmill.llm.queries import run_benchmark_overlap
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    sort_rows,
    documents,
    make_dataframe,
    reference_tokenize,
    generate_text,
    sample,
)


def brute_force_overlap(rows, items, width=10):
    ngram_index = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words, matched_positions, matched_ids = reference_tokenize(text), set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            str(item) for item in matched_ids - {None}
        )


def benchmark(spark, items):
    return make_dataframe(
        spark,
        [(*item, 0) for item in items],
        item_id=pa.int64(),
        text=pa.string(),
        window=pa.int64(),
    )


def assert_matches_reference(spark, rows, items, width=10):
    actual = benchmark_overlap(documents(spark, rows), benchmark(spark, items), width)
    assert sort_rows(
        actual.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == sort_rows(brute_force_overlap(rows, items, width))


def test_overlap_handles_edge_case_rows_short_items_and_ngram_boundaries(spark):
    item_words = generate_text(1, 30).split()
    items = [
        (9, " ".join(item_words)),
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:15])),
        (2, "Lone"),
        (3, "two Wörds"),
    ]
    items += [
        (4, "a b c d e f"),
        (None, "nameless item"),
        (5, None),
        (6, ""),
        (7, "?!"),
    ]
    rows = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:19])),
        (
            3,
            "-- "
            + ",\n".join(item_words[3:17]).upper()
            + " x "
            + " ".join(item_words[20:]),
        ),
        (4, "lone, TWO wörds; two WÖRDS"),
        (4, "lone, TWO wörds; two WÖRDS"),
        (4, "a b c d e"),
        (5, "f a b c d e f"),
        (None, "a nameless_item"),
        (6, None),
        (7, ""),
        (8, generate_text(2, 200_000) + " " + " ".join(item_words)),
    ]
    assert_matches_reference(spark, rows, items)


def test_overlap_is_exact_with_small_vocabulary_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", 64)
    rng = random.Random(1)
    rows = [(n, generate_text(n, rng.randrange(40), 3)) for n in range(150)]
    assert_matches_reference(
        spark,
        rows,
        [(n, generate_text(500 + n, 3 + n % 9, 3)) for n in range(20)],
        width=6,
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "word")]), ([(1, "word")], [])])
def test_overlap_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_matches_reference(spark, rows, items)


def test_drop_contaminated_filters_rows_with_duplicate_ids_independently(spark):
    rows = [(1, "a leak here"), (1, "clean"), (None, "leak"), (None, None)]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, "leak")])
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        [(1, "clean", *INTERNAL_COLUMN_NAMES), (None, None, *INTERNAL_COLUMN_NAMES)]
    )


def test_query_matches_reference_on_sample_documents(spark, medium_dir):
    overlaps = brute_force_overlap(
        sample(medium_dir), sample(medium_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(run_benchmark_overlap(spark, medium_dir).collect()) == sort_rows(
        expected
    )
