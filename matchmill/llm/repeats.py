"""Exact substring deduplication by merging the Burrows-Wheeler transforms (BWTs) of shards.

A window is a substring of ``min_bytes`` bytes. Merging BWTs takes one pass per window byte, and on a cluster each pass
would shuffle the whole corpus. Instead, windows are first partitioned so that equal windows land in the same bucket,
and each bucket merges the BWTs of its own shards in memory (`bwt.find_duplicate_windows`):

1. Pack documents into blocks of bounded size. A window's anchor (minimizer) is its substring with the lowest hash, so
   equal windows have equal anchors. Consecutive windows with the same anchor form a segment.
2. Count anchors across the corpus. A segment whose anchor occurs once cannot contain a duplicate. A segment with a hot
   anchor, one shared by many distinct segments, is split into single windows that are keyed by their own hash to
   avoid bucket skew. Copies of the same segment do not make an anchor hot, however many blocks contain them.
3. Shuffle segments to their buckets. Identical segments are deduplicated before and after the shuffle, keeping the one
   with the smallest document id and marking those of later documents as duplicates. Distinct segments that share a key
   are indexed: the repeated intervals of the merged BWT identify the windows that also occur in an earlier document.
   Those windows are then removed from each block.

Hashes are only used for partitioning; equality is always checked on the bytes themselves.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffer,
    changes,
    distinct,
    to_list_array,
    mixed,
    iter_chunk_ranges,
    ragged_indices,
    split_batches_by_size,
    to_byte_buffer,
)
from matchmill.llm.bwt import SHARD_SYMBOLS, find_duplicate_windows
from matchmill.llm.frames import select_keyed_texts, stage, stage_with_row_ids
from matchmill.operators.unions import union_by_name

DEFAULT_BLOCK_BYTES = 4 * 2**20
HOT_ANCHOR_THRESHOLD = 2_000
# Small enough for the merge passes to fit in the CPU cache.
MERGE_SYMBOLS = 4 * SHARD_SYMBOLS
# A segment's windows are reported as a bitmask in a single integer.
_PIECE_WINDOWS, _ALL_WINDOWS = 31, 2**31 - 1
_UNIQUE, _SHARED, _CROWDED = range(3)
_HASH_BATCH_SIZE = 2**15
# Single windows add up to many times the size of their block, so materialize only this many segment bytes at a time.
_SUBSTRING_BATCH_BYTES = 8 * 2**20
# If an anchor has one distinct segment in a block, its load is negative: ~(content_tag << 1 | is_repeated).
_TAG_BITS = 14
# The high bits of a key determine the bucket, so only the low bits are shuffled.
_ANCHOR_LISTS_SCHEMA = "anchor array<int>, load array<short>"
_SEGMENT_LISTS_SCHEMA = "piece array<binary>, owner array<long>, key array<int>"


class _Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    bounds: np.ndarray
    data: np.ndarray
    answers: dict[str, bytes]


class _Segments(NamedTuple):
    """Runs of consecutive windows in a block, each with its partition key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    crowded_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id, n_bytes, spans, kept, text`` for each input row. ``spans`` are the maximal removed ranges as UTF-8
    offsets, end exclusive; ``kept`` holds the remaining bytes and ``text`` decodes them, with U+FFFD where a removal
    split a character. ``block_bytes`` and ``crowded_pieces`` only affect performance.

    Duplicates are detected on the original input and never span document boundaries. Null text is treated as empty,
    and long texts are not truncated. Rows with the same id, such as duplicate rows, are not deduplicated against each
    other. Rows with a null id are excluded from matching. Other columns are ignored, regardless of name. Empty input
    produces empty output.
    """
    validate_positive_ints(
        min_bytes=min_bytes, block_bytes=block_bytes, crowded_pieces=crowded_pieces
    )
    if min_bytes > SHARD_SYMBOLS:
        raise ValueError(f"min_bytes must be at most {SHARD_SYMBOLS}, not {min_bytes}")
    packed = (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(
            partial(_pack_blocks, block_bytes),
            "doc_ids array<long>, bounds array<long>, size long, body binary",
        )
    )
    blocks = stage_with_row_ids(packed, large_rows=True).withColumnRenamed(
        "row", "block"
    )
    corpus_bytes = blocks.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        corpus_bytes // block_bytes,
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )

    anchor_requests = _build_bucket_requests(
        blocks, partial(_anchor_loads, min_bytes), _ANCHOR_LISTS_SCHEMA, num_buckets
    )
    anchor_classes = _process_bucket_requests(
        anchor_requests, partial(_classify_anchor_loads, crowded_pieces), "crowding"
    )
    segment_requests = _build_bucket_requests(
        _attach_responses(blocks, anchor_classes),
        partial(_iter_distinct_segments, min_bytes),
        _SEGMENT_LISTS_SCHEMA,
        num_buckets,
    )
    duplicate_masks = _process_bucket_requests(
        segment_requests, partial(_find_duplicate_windows, min_bytes), "repeated"
    )
    deduplicated = _attach_responses(
        blocks, anchor_classes, duplicate_masks
    ).mapInArrow(
        lambda batches: (
            _remove_duplicate_spans(min_bytes, block)
            for block in _unpack_blocks(batches)
        ),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _build_bucket_requests(
    blocks: DataFrame, request_fn: Callable, schema: str, num_buckets: int
) -> DataFrame:
    """Build each block's request rows, partitioned by bucket. ``request_fn`` yields sorted keys and aligned columns."""

    def route_to_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpack_blocks(batches):
            num_requests = 0
            for keys, columns in request_fn(block):
                bucket_ids = ((keys >> 32) * num_buckets >> 32).astype(np.int32)
                starts = np.flatnonzero(changes(bucket_ids))
                payload = {
                    name: to_list_array(np.append(starts, len(keys)), values)
                    for name, values in columns.items()
                }
                request_ids = {
                    "block": np.full(len(starts), block.number),
                    "parcel": num_requests + np.arange(len(starts)),
                }
                yield pa.record_batch(
                    {"bucket": bucket_ids[starts], **request_ids, **payload}
                )
                num_requests += len(starts)

    num_partitions = min(
        num_buckets,
        4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return blocks.mapInArrow(
        route_to_buckets, f"bucket int, block long, parcel long, {schema}"
    ).repartitionById(num_partitions, "bucket")


def _process_bucket_requests(
    requests: DataFrame, response_fn: Callable, output_col: str
) -> DataFrame:
    """Apply ``response_fn`` per bucket. Returns ``block, parcel, <output_col>``, with each response array as bytes."""
    payload_cols = requests.columns[3:]

    def process_bucket(bucket: pa.Table) -> pa.Table:
        responses = response_fn(
            *(
                pc.list_flatten(bucket[column]).combine_chunks()
                for column in payload_cols
            )
        )
        offsets = (
            sizes_to_offsets(pc.list_value_length(bucket[payload_cols[0]]).to_numpy())
            * responses.itemsize
        )
        return bucket.select(["block", "parcel"]).append_column(
            output_col, from_byte_buffer(responses.view(np.uint8), offsets)
        )

    return stage(
        requests.groupBy("bucket").applyInArrow(
            process_bucket, f"block long, parcel long, {output_col} binary"
        )
    )


def _attach_responses(blocks: DataFrame, *responses: DataFrame) -> DataFrame:
    """Sort each block right after its responses, in request order. Unlike collected lists, a sort can spill to disk."""
    return (
        union_by_name([blocks, *responses])
        .repartition("block")
        .sortWithinPartitions("block", F.asc_nulls_last("parcel"))
    )


def _pack_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, block_bytes):
        data, offsets = to_byte_buffer(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": to_list_array([0, len(batch)], batch["doc_id"]),
                "bounds": to_list_array([0, len(offsets)], offsets),
                "size": [len(data)],
                "body": [pa.compress(data, "zstd", asbytes=True)],
            }
        )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    """Yield each decompressed block along with the responses that precede it."""
    responses = defaultdict(bytes)
    for batch in batches:
        is_block = batch["body"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in iter_chunk_ranges(is_block, 1):
            for name in {"crowding", "repeated"} & set(batch.column_names):
                responses[name] += to_byte_buffer(batch[name][start:end])[0].tobytes()
            if is_block[end - 1]:
                row = batch.to_struct_array()[end - 1]
                data = np.frombuffer(
                    pa.decompress(row["body"].as_buffer(), row["size"].as_py(), "zstd"),
                    np.uint8,
                )
                offsets = row["bounds"].values.to_numpy()
                yield _Block(
                    row["block"].as_py(),
                    row["doc_ids"].values,
                    offsets,
                    data,
                    responses,
                )
                responses = defaultdict(bytes)


def _sliding_uint64(data: np.ndarray, width: int) -> np.ndarray:
    """Return the eight bytes at each offset as a uint64, zero-padded for one window past the end."""
    return np.ndarray(len(data) + width, "<u8", np.pad(data, (0, width + 8)), strides=1)


def _hash_substrings(
    uint64_view: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes starting at each of ``positions``."""
    hashes = mixed(
        uint64_view[max(length - 8, 0) :][positions] << 8 * max(8 - length, 0)
    )
    for offset in range(0, length - 8, 8):
        hashes = mixed(hashes ^ uint64_view[offset:][positions])
    return hashes


def _anchor_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor hash of the window at each position."""
    num_candidates = min(width // 2 + 1, _PIECE_WINDOWS)
    uint64_view = _sliding_uint64(data, width)
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _HASH_BATCH_SIZE):
        count = min(_HASH_BATCH_SIZE, len(data) - start)
        aligned = uint64_view[start : start + count + width].copy()
        min_hashes = _hash_substrings(
            aligned, slice(count + num_candidates - 1), width - num_candidates + 1
        )
        num_covered = 1
        while step := min(num_covered, num_candidates - num_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered = num_covered + step
        anchors[start : start + count] = min_hashes
    return anchors


def _split_segments(
    segments: _Segments, max_windows: np.ndarray
) -> tuple[_Segments, np.ndarray]:
    """Split each segment into parts of at most ``max_windows`` windows. Also returns each part's parent index."""
    parent_idx, part_idx = ragged_indices(-(-segments.windows // max_windows))
    offsets = part_idx * max_windows[parent_idx]
    window_counts = np.minimum(
        segments.windows[parent_idx] - offsets, max_windows[parent_idx]
    )
    return (
        _Segments(
            segments.starts[parent_idx] + offsets,
            window_counts,
            segments.keys[parent_idx],
        ),
        parent_idx,
    )


def _extract_segments(width: int, block: _Block) -> _Segments:
    anchors = _anchor_hashes(block.data, width)
    doc_starts = block.bounds[:-1]
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    window_stops = (
        doc_starts + np.maximum(np.diff(block.bounds) - width + 1, 0) * has_id
    )
    is_boundary = np.append(changes(anchors), True)
    is_boundary[doc_starts] = is_boundary[window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    is_valid = boundaries[:-1] < np.repeat(
        window_stops, np.diff(np.searchsorted(boundaries, block.bounds))
    )
    starts = boundaries[:-1][is_valid]
    runs = _Segments(starts, np.diff(boundaries)[is_valid], mixed(anchors[starts]))
    return _split_segments(runs, np.full(len(starts), _PIECE_WINDOWS))[0]


def _anchor_loads(width: int, block: _Block) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield a block's anchors, each with its distinct segment count, or a content tag if that count is one."""
    starts, window_counts, keys = _extract_segments(width, block)
    uint64_view = _sliding_uint64(block.data, width)
    content_hashes = mixed(
        _hash_substrings(uint64_view, starts, width)
    ) ^ _hash_substrings(uint64_view, starts + window_counts - 1, width)
    anchors, anchor_idx, occurrences = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    repeated_idx = np.flatnonzero(occurrences[anchor_idx] > 1)
    distinct_idx = repeated_idx[
        np.unique(content_hashes[repeated_idx], return_index=True)[1]
    ]
    counts = np.bincount(anchor_idx[distinct_idx], minlength=len(anchors))
    tags = np.empty(len(anchors), np.int64)
    tags[anchor_idx] = content_hashes >> 64 - _TAG_BITS
    loads = np.where(
        counts > 1, np.minimum(counts, 2**15 - 1), ~(tags << 1 | (occurrences > 1))
    )
    yield anchors, {"anchor": anchors.astype(np.int32), "load": loads.astype(np.int16)}


def _classify_anchor_loads(
    crowded_pieces: int, anchors: pa.Array, loads: pa.Array
) -> np.ndarray:
    """Classify a bucket's anchors as unique, shared or hot by corpus-wide load. Hash collisions only overestimate it."""
    anchor_idx = anchors.dictionary_encode().indices.to_numpy().astype(np.int64)
    loads = loads.to_numpy()
    is_tagged = loads < 0
    totals = np.bincount(anchor_idx, np.where(is_tagged, 1 + (~loads & 1), loads))
    anchor_tags = distinct(anchor_idx[is_tagged] << _TAG_BITS | ~loads[is_tagged] >> 1)
    tag_counts = np.bincount(anchor_tags >> _TAG_BITS, minlength=len(totals))
    # Once over half of the tag space is used, the tag count is no longer a reliable estimate of distinct segments.
    is_hot = (
        tag_counts + np.bincount(anchor_idx, loads * ~is_tagged) > crowded_pieces
    ) | (tag_counts > 2 ** (_TAG_BITS - 1))
    return np.select([totals == 1, is_hot], [_UNIQUE, _CROWDED], _SHARED).astype(
        np.int8
    )[anchor_idx]


def _find_candidate_segments(width: int, block: _Block) -> _Segments:
    """Return the segments that may contain a duplicate, splitting those with hot anchors into single windows."""
    segments = _extract_segments(width, block)
    anchor_classes = np.frombuffer(block.answers["crowding"], np.int8)[
        np.unique(segments.keys, return_inverse=True)[1]
    ]
    is_candidate = anchor_classes != _UNIQUE
    segments = _take_segments(segments, is_candidate)
    is_hot = anchor_classes[is_candidate] == _CROWDED
    offsets = sizes_to_offsets(np.where(is_hot, segments.windows, 1))
    uint64_view = _sliding_uint64(block.data, width)
    candidates = _Segments(
        *(np.empty(offsets[-1], dtype) for dtype in (np.int32, np.int8, np.uint64))
    )
    for start, end in iter_chunk_ranges(np.diff(offsets), _HASH_BATCH_SIZE):
        parts, parent_idx = _split_segments(
            _take_segments(segments, slice(start, end)),
            np.where(is_hot[start:end], 1, _PIECE_WINDOWS),
        )
        needs_rehash = is_hot[start:end][parent_idx]
        parts.keys[needs_rehash] = mixed(
            _hash_substrings(uint64_view, parts.starts[needs_rehash], width)
        )
        for column, values in zip(candidates, parts):
            column[offsets[start] : offsets[end]] = values
    return candidates


def _iter_candidate_batches(
    width: int, block: _Block
) -> Iterator[tuple[_Segments, pa.Array, np.ndarray]]:
    """Yield size-limited batches of candidate segments in key order, with their bytes and document ids."""
    candidates = _find_candidate_segments(width, block)
    doc_ids = block.doc_ids.fill_null(0).to_numpy()
    order = np.argsort(candidates.keys, kind="stable")
    batch_size = _SUBSTRING_BATCH_BYTES // (width + _PIECE_WINDOWS)
    for offset in range(0, len(order), batch_size):
        starts, window_counts, keys = _take_segments(
            candidates, order[offset : offset + batch_size]
        )
        segments = _Segments(
            starts.astype(np.int64), window_counts.astype(np.int64), keys
        )
        owners = doc_ids[np.searchsorted(block.bounds, segments.starts, "right") - 1]
        yield segments, _extract_substrings(
            block.data, segments.starts, segments.windows + width - 1
        ), owners


def _take_segments(segments: _Segments, indexer: np.ndarray | slice) -> _Segments:
    return _Segments(*(column[indexer] for column in segments))


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = lengths.max(initial=1)
    rows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    mask = np.arange(max_length, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]
    return from_byte_buffer(rows[mask], sizes_to_offsets(lengths))


def _deduplicate_strings(
    strings: pa.Array, owners: np.ndarray, keys: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct strings in key order, their smallest document ids, their keys and the inverse indices."""
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    min_doc_ids = np.full(num_distinct, np.iinfo(np.int64).max)
    key_by_code = np.empty(num_distinct, keys.dtype)
    np.minimum.at(min_doc_ids, codes, owners)
    key_by_code[codes] = keys
    order = np.argsort(key_by_code, kind="stable")
    ranks = np.empty(num_distinct, np.int64)
    ranks[order] = np.arange(num_distinct)
    return (
        encoded.dictionary.take(order),
        min_doc_ids[order],
        key_by_code[order],
        ranks[codes],
    )


def _iter_distinct_segments(
    width: int, block: _Block
) -> Iterator[tuple[np.ndarray, dict]]:
    for segments, strings, owners in _iter_candidate_batches(width, block):
        strings, min_doc_ids, keys, _ = _deduplicate_strings(
            strings, owners, segments.keys
        )
        yield keys, {
            "piece": strings,
            "owner": min_doc_ids,
            "key": keys.astype(np.int32),
        }


def _find_duplicate_windows(
    width: int, strings: pa.Array, owners: pa.Array, keys: pa.Array
) -> np.ndarray:
    """For each segment in a bucket, return a bitmask of the windows that also occur in a document with a smaller id."""
    owners = owners.to_numpy()
    strings, min_doc_ids, keys, inverse = _deduplicate_strings(
        strings, owners, keys.to_numpy()
    )
    # Equal windows have equal keys, so a segment whose key is unique after deduplication needs no comparison.
    is_key_start = changes(keys)
    shared_key_idx = np.flatnonzero(~(is_key_start & np.append(is_key_start[1:], True)))
    strings = strings.take(shared_key_idx)
    key_offsets = np.append(
        np.flatnonzero(is_key_start[shared_key_idx]), len(shared_key_idx)
    )
    duplicate_masks = np.zeros(len(keys), np.int64)
    for start, end in iter_chunk_ranges(
        np.diff(to_byte_buffer(strings)[1][key_offsets]), MERGE_SYMBOLS
    ):
        chunk = slice(key_offsets[start], key_offsets[end])
        string_idx, window_offsets = find_duplicate_windows(
            strings[chunk], min_doc_ids[shared_key_idx[chunk]], width
        )
        np.add.at(
            duplicate_masks, shared_key_idx[chunk][string_idx], 1 << window_offsets
        )
    return np.where(
        owners > min_doc_ids[inverse], _ALL_WINDOWS, duplicate_masks[inverse]
    ).astype(np.int32)


def _find_duplicate_runs(width: int, block: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of the first and last window in each run of duplicate windows within a document."""
    responses = np.frombuffer(block.answers["repeated"], np.int32)
    is_duplicate = np.zeros(len(block.data) + 1, bool)
    for segments, strings, owners in _iter_candidate_batches(width, block):
        _, min_doc_ids, _, inverse = _deduplicate_strings(
            strings, owners, segments.keys
        )
        duplicate_masks = np.where(
            owners > min_doc_ids[inverse], _ALL_WINDOWS, responses[inverse]
        )
        responses = responses[len(min_doc_ids) :]
        bits = (
            np.unpackbits(
                duplicate_masks.astype("<u4").view(np.uint8), bitorder="little"
            )
            .reshape(-1, 32)
            .view(bool)
        )
        for offset in range(segments.windows.max()):
            is_duplicate[
                segments.starts[bits[:, offset] & (offset < segments.windows)] + offset
            ] = True
    is_boundary = changes(is_duplicate)
    is_boundary[block.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    is_duplicate_run = is_duplicate[boundaries[:-1]]
    return boundaries[:-1][is_duplicate_run], boundaries[1:][is_duplicate_run] - 1


def _remove_duplicate_spans(width: int, block: _Block) -> pa.RecordBatch:
    first_windows, last_windows = _find_duplicate_runs(width, block)
    doc_idx = np.searchsorted(block.bounds, first_windows, "right") - 1
    is_span_start = changes(doc_idx) | (
        first_windows - np.roll(last_windows, 1) > width
    )
    doc_idx = doc_idx[is_span_start]
    starts = first_windows[is_span_start]
    ends = last_windows[np.roll(is_span_start, -1)] + width
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(block.bounds)))
    spans = pa.StructArray.from_arrays(
        [starts - block.bounds[doc_idx], ends - block.bounds[doc_idx]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "spans": to_list_array(span_offsets, spans),
            "kept": from_byte_buffer(
                kept_bytes, block.bounds - sizes_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
