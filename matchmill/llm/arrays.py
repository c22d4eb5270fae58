"""Array helpers for work inside a task: texts as bytes, words and shingle hashes, a whole batch at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2**20
WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character but letters and digits. Other scripts count as letters.
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# The golden ratio as a 64-bit fraction, the usual multiplier for hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of several texts end to end. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of these words belongs to."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where things of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(i, j)`` for every ``j < counts[i]``, in order."""
    parents = np.repeat(np.arange(len(counts)), counts)
    return parents, np.arange(len(parents)) - sizes_to_offsets(counts)[parents]


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for hashes, much faster than ``numpy.unique``."""
    values = np.sort(values)
    return values[changes(values)]


def iter_chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges that cover everything, each of total size below ``limit`` plus its last item."""
    starts = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """The values cut into lists at the bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text. A longer text stays whole."""
    for batch in batches:
        for start, end in iter_chunk_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their bounds. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """The maximal runs of bytes that are not separators, with A-Z in lower case."""
    data, bounds = to_byte_buffer(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_edge = np.append(changes(in_word), True)
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    is_word = in_word[edges[:-1]]
    values = from_byte_buffer(
        raw.translate(None, separators).lower(),
        sizes_to_offsets(np.diff(edges)[is_word]),
    )
    return TokenizedTexts(values, np.searchsorted(edges[:-1][is_word], bounds))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """A 64-bit hash of each word, the same in every batch."""
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()]


def hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """A hash of the ``widths`` consecutive words from each start, given the hashes of all words."""
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(np.max(widths, initial=0)):
        longer = mixed(shingles ^ hashes.take(starts + step, mode="clip"))
        shingles = np.where(step < widths, longer, shingles)
    return shingles.view(np.int64)
