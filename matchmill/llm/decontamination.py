"""Detect benchmark contamination in a corpus with a prefix-filtered set join (Chaudhuri et al. 2006; Xiao et al. 2008).

Each window of a benchmark item is a set of word shingles. A document that contains the window contains all of them, so
with shingles ordered by ascending corpus frequency, the required prefix of a window is its single rarest shingle. Only
prefix shingles are joined. Length and position filters then prune candidates that cannot fit the document, and the
rest are verified word by word.

The benchmark is never collected or broadcast, and may be of any size. Corpus scans skip irrelevant shingles with a
fixed-size Bloom filter; a saturated filter slows the job down but does not change the results.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.llm.arrays import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    ragged_indices,
    hash_shingles,
    split_batches_by_size,
    split_words,
    hash_words,
)
from matchmill.llm.frames import (
    join_document_results,
    select_keyed_texts,
    map_texts,
    stage,
    stage_with_row_ids,
)
from matchmill.operators.joins import skew_join

SHINGLE_WORDS = 4
FILTER_BITS = 2**26
_PROBES = "n_words long, probes array<struct<shingle: long, at: int, context_at: int, context: array<string>>>"


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find the passages each document shares with a benchmark of ``item_id, text`` rows.

    Returns ``doc_id, text_hash, n_words, n_hit, item_ids, hits`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole of a shorter item. ``hits`` lists the window matches as
    word offsets, end exclusive; ``n_hit`` counts the words they cover.

    Texts that are null or have no words match nothing, on either side, and long texts are not truncated. Duplicate
    documents get identical results, and duplicate item ids are reported once. An item with a null id produces hits but
    is omitted from ``item_ids``. Other columns of either table are ignored, regardless of name. An empty benchmark
    produces no hits; an empty corpus returns no rows.
    """
    validate_positive_ints(window_words=window_words)
    items = benchmark.select(
        *[F.col(name).cast("string").alias(name) for name in ("item_id", "text")]
    )
    item_windows = map_texts(
        items,
        partial(_extract_windows, window_words),
        "windows array<struct<words: array<string>, shingles: array<long>>>",
    )
    windows = stage(
        item_windows.select("item_id", F.inline("windows")).withColumn(
            "window", F.array_join("words", " ")
        )
    )
    widths = [
        row[0]
        for row in windows.select(F.size("words") - F.size("shingles") + 1)
        .distinct()
        .collect()
    ]
    exploded_shingles = F.posexplode("shingles").alias("offset", "shingle")
    tokens = windows.select(
        "window", F.size("words").alias("length"), exploded_shingles
    )

    texts = select_keyed_texts(docs)
    partial_counts = texts.select("text").mapInArrow(
        partial(_count, widths, _broadcast_bloom_filter(tokens)),
        "shingle long, seen long",
    )
    prefixes = stage(
        _select_prefix_shingles(
            tokens, partial_counts.groupBy("shingle").agg(F.sum("seen").alias("seen"))
        )
    )
    candidates = stage_with_row_ids(
        map_texts(
            texts,
            partial(
                _find_prefix_candidates,
                window_words,
                widths,
                _broadcast_bloom_filter(prefixes),
            ),
            _PROBES,
        )
    )

    matches = _find_window_matches(candidates, prefixes)
    hit = F.struct("start", "end")
    hits_by_row = (
        skew_join(matches, windows.select("window", "item_id").distinct(), "window")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_set(hit)).alias("hits"),
        )
    )
    hits = F.coalesce("hits", F.array())
    coverage = F.aggregate(
        hits,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda acc, span: F.struct(
            (
                acc.words
                + F.greatest(span.end - F.greatest(span.start, acc.reach), F.lit(0))
            ).alias("words"),
            F.greatest(acc.reach, span.end).alias("reach"),
        ),
    )
    return candidates.join(hits_by_row, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        coverage["words"].cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        hits.alias("hits"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents in which `benchmark_overlap` finds a match, preserving all columns."""
    contaminated = benchmark_overlap(docs, benchmark, window_words).filter(
        F.col("n_hit") > 0
    )
    return join_document_results(
        docs, stage(contaminated.select("doc_id", "text_hash").distinct()), "left_anti"
    )


def _select_prefix_shingles(tokens: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return ``window, length, shingle, offset`` for the rarest shingle of each distinct window.

    Windows with a shingle that never occurs in the corpus are dropped.
    """
    sort_key = F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle", "offset")
    return (
        skew_join(tokens, frequencies, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.seen") > 0)
        .select("window", "length", "rarest.shingle", "rarest.offset")
    )


def _find_window_matches(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix shingles, check bounds, and return the exact matches as ``row, window, start, end``."""
    start = F.col("at") - F.col("offset")
    length = F.col("length")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    candidate_text = F.array_join(
        F.slice("context", start - F.col("context_at") + 1, length), " "
    )
    return (
        skew_join(
            candidates.select("row", "n_words", F.inline("probes")), prefixes, "shingle"
        )
        .filter(F.when(in_bounds, candidate_text == F.col("window")))
        .select("row", "window", start.alias("start"), (start + length).alias("end"))
    )


def _broadcast_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of `FILTER_BITS` bits, setting one bit per shingle."""
    bit_index = F.pmod("shingle", F.lit(FILTER_BITS))
    nonzero_words = (
        shingles.select(bit_index.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(FILTER_BITS // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitset)


def _extract_windows(window_words: int, texts: pa.Array) -> dict:
    words = split_words(texts, NON_ALPHANUMERIC)
    word_counts = np.diff(words.bounds)
    window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
    item_idx, window_offsets = ragged_indices(window_counts)
    starts = words.bounds[item_idx] + window_offsets
    lengths = np.minimum(word_counts, window_words)[item_idx]
    widths = np.minimum(lengths, SHINGLE_WORDS)
    window_idx, shingle_offsets = ragged_indices(lengths - widths + 1)
    shingles = hash_shingles(
        hash_words(words), starts[window_idx] + shingle_offsets, widths[window_idx]
    )
    fields = [
        _slice_word_lists(words, starts, lengths),
        to_list_array(sizes_to_offsets(lengths - widths + 1), shingles),
    ]
    return {
        "windows": to_list_array(
            sizes_to_offsets(window_counts),
            pa.StructArray.from_arrays(fields, ["words", "shingles"]),
        )
    }


def _slice_word_lists(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    slice_idx, offsets = ragged_indices(lengths)
    return to_list_array(
        sizes_to_offsets(lengths),
        words.values.take(starts[slice_idx] + offsets).view(pa.string()),
    )


def _filter_shingles(
    words: TokenizedTexts, widths: list[int], bits: np.ndarray
) -> np.ndarray:
    """Return the start, width and hash of the shingles that pass the Bloom filter, as a 3 x N array in text order."""
    word_hashes = hash_words(words)
    candidates = [np.empty((3, 0), np.int64)]
    for width in widths:
        shingles = hash_shingles(word_hashes, np.arange(len(word_hashes)), width)
        starts = np.flatnonzero(
            bits[(shingles & (FILTER_BITS - 1)) >> 6] >> (shingles & 63) & 1
        )
        starts = starts[starts + width <= words.bounds[words.text_of(starts) + 1]]
        candidates.append([starts, np.full(len(starts), width), shingles[starts]])
    candidates = np.concatenate(candidates, axis=1)
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _count(
    widths: list[int], bits: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        _, _, shingles = _filter_shingles(
            split_words(batch["text"], NON_ALPHANUMERIC), widths, bits.value
        )
        yield pa.record_batch(
            list(np.unique(shingles, return_counts=True)), ["shingle", "seen"]
        )


def _find_prefix_candidates(
    window_words: int, widths: list[int], bits: Broadcast, texts: pa.Array
) -> dict:
    """Find each text's candidate prefix shingles, along with the context words that a matching window could span."""
    words = split_words(texts, NON_ALPHANUMERIC)
    starts, width, shingles = _filter_shingles(words, widths, bits.value)
    text_idx = words.text_of(starts)
    margin = (window_words - width) * (width == SHINGLE_WORDS)
    context_starts = np.maximum(starts - margin, words.bounds[text_idx])
    context = _slice_word_lists(
        words,
        context_starts,
        np.minimum(starts + width + margin, words.bounds[text_idx + 1])
        - context_starts,
    )
    offsets, context_offsets = (
        np.stack([starts, context_starts]) - words.bounds[text_idx]
    ).astype(np.int32)
    probes = pa.StructArray.from_arrays(
        [shingles, offsets, context_offsets, context],
        ["shingle", "at", "context_at", "context"],
    )
    return {
        "n_words": np.diff(words.bounds),
        "probes": to_list_array(np.searchsorted(starts, words.bounds), probes),
    }
