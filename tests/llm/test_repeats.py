import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmill.llm import bwt, repeats
from matchmill.llm.queries import run_repeated_passages
from matchmill.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import sort_rows, documents, edited, generate_text, sample


def brute_force_remove_repeats(rows, width):
    rows, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[offset : offset + width], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[offset : offset + width]] < doc_id
            ):
                removal_mask[offset : offset + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, rows, width, **options):
    actual = remove_duplicate_substrings(
        documents(spark, rows), width, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, width))


short_strings = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=14).map(bytes)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(short_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 16),
)
def test_bwt_merge_matches_naive_suffix_order_and_lcp(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        symbols, _ = bwt.encode_symbols(pa.array(strings, pa.binary()))
        suffix_array, shard_suffixes = bwt.build_suffix_array(symbols), [
            s[i:] for s in strings for i in range(len(s) + 1)
        ]
        assert suffix_array.tolist() == sorted(
            range(len(shard_suffixes)), key=shard_suffixes.__getitem__
        )
        transforms.append(symbols[suffix_array - 1])
        suffixes += [shard_suffixes[i][:depth] for i in suffix_array]
    interleave, lcp = bwt.merge_transforms(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes) and np.array_equal(
        np.sort(interleave), np.arange(len(suffixes))
    )
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_handles_edge_case_rows_and_minimum_match_length(spark):
    text = generate_text(1, 40)
    long_text = generate_text(2, 30_000)
    rows = [
        (5, text),
        (5, text),
        (5, "same id " + text),
        (6, "<" + text[:49] + ">"),
        (7, "<" + text[:50] + ">"),
        (8, text[:50] + text[100:150] + "|" + text[60:110]),
        (9, text[:30]),
        (10, text[30:60]),
        (None, text),
        (None, generate_text(3, 20)),
        (11, generate_text(3, 20) * 3),
        (12, None),
        (13, ""),
        (-1, "é" * 40 + "\0" * 70),
        (14, "è" + "é" * 30 + "ê" + "\0" * 200),
        (2**62, long_text),
        (2**62 + 1, edited(long_text, 4, 300)),
    ]
    assert_matches_reference(spark, rows, 50, block_bytes=20_000)


def test_detects_frequent_passage_split_across_buckets(spark):
    passage = generate_text(1, 25)
    rows = [
        (
            n,
            f"{generate_text(n + 10, n % 7)} {passage[n % 40 :]} {generate_text(-n, n % 5, 4)}",
        )
        for n in range(400)
    ]
    assert_matches_reference(
        spark,
        rows + [(n, passage) for n in range(400, 600)],
        50,
        block_bytes=9_000,
        crowded_pieces=8,
    )


def make_block(texts):
    (packed,) = repeats._pack_blocks(
        2**30, [pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})]
    )
    return next(repeats._unpack_blocks([packed.append_column("block", pa.array([0]))]))


def test_block_with_hot_anchors_is_deduplicated_exactly_in_bounded_memory():
    texts = [generate_text(1, 100)] * 3_000
    block = make_block(texts)
    block.answers["crowding"] = np.full(len(texts[0]), repeats._CROWDED, np.int8)
    segment_batches = [
        columns for _, columns in repeats._iter_distinct_segments(50, block)
    ]
    segment_columns = [
        pa.concat_arrays([pa.array(batch[name]) for batch in segment_batches])
        for name in ("piece", "owner", "key")
    ]
    block.answers["repeated"] = repeats._find_duplicate_windows(50, *segment_columns)
    tracemalloc.start()
    deduplicated = repeats._remove_duplicate_spans(50, block)["kept"]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        len(segment_batches) > 1
        and deduplicated.to_pylist() == [texts[0].encode()] + [b""] * 2_999
    )
    assert peak_bytes < 50 * len(block.data)


@pytest.mark.parametrize("copies", [1, 2])
def test_same_passage_in_many_blocks_does_not_create_hot_anchors(copies):
    ((_, columns),) = repeats._anchor_loads(
        50, make_block([generate_text(1, 100)] * copies)
    )
    replicated_columns = [
        pa.array(np.tile(column, 3_000)) for column in columns.values()
    ]
    assert set(
        repeats._classify_anchor_loads(
            repeats.HOT_ANCHOR_THRESHOLD, *replicated_columns
        )
    ) == {repeats._SHARED}


def test_single_byte_windows_respect_document_boundaries(spark):
    assert_matches_reference(spark, [(n, "abc"[: 1 + n % 3]) for n in range(30)], 1)


@pytest.mark.parametrize("width", [3, 13])
def test_two_letter_alphabet_matches_reference(spark, width):
    rng = random.Random(width)
    rows = [
        (rng.randrange(60), "".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(80)
    ]
    assert_matches_reference(spark, rows, width, block_bytes=500, crowded_pieces=20)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input(spark, rows):
    assert_matches_reference(spark, rows, 50)


def test_query_on_sample_documents(spark, small_dir):
    rows = sample(small_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(rows, 50)
    ]
    assert any(row[2] for row in expected)
    assert sort_rows(run_repeated_passages(spark, small_dir).collect()) == sort_rows(
        expected
    )
