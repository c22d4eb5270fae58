"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014), with the extensions of Egidi and Manzini (2017): the pass that separates
two adjacent rows gives their longest common prefix (LCP) length, and later passes skip rows whose position is final.
"""

import numpy as np
import pyarrow as pa

from matchmill.llm.arrays import (
    sizes_to_offsets,
    changes,
    iter_chunk_ranges,
    to_byte_buffer,
)

END = 0
SHARD_SYMBOLS = 2**15
# A sort key packs five 9-bit symbols, or two ranks, above a 19-bit position.
_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 5
_POSITION_BITS = 19


def encode_symbols(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each byte as its value plus one and append `END` to each string. Return the symbols and string offsets."""
    data, offsets = to_byte_buffer(strings)
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END), offsets + np.arange(
        len(offsets)
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build one shard's suffix array by prefix doubling. Suffixes terminate at `END`, and ties keep input order."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _PACKED_SYMBOLS))
    key = np.zeros(size, np.uint64)
    unterminated = np.ones(size, bool)
    for step in range(_PACKED_SYMBOLS):
        unterminated &= padded[step : step + size] != END
        key = key << _SYMBOL_BITS | padded[step : step + size] * unterminated

    suffix_array = np.arange(size)
    rank = np.empty(size, np.uint64)
    tied = np.arange(size)
    depth = _PACKED_SYMBOLS
    while len(tied):
        packed = np.sort(key << _POSITION_BITS | suffix_array[tied].view(np.uint64))
        suffix_array[tied] = suffixes = (packed & (2**_POSITION_BITS - 1)).view(
            np.int64
        )
        is_group_start = changes(packed >> _POSITION_BITS) | ~unterminated[suffixes]
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~_singleton_mask(is_group_start))
        key = (
            rank[suffix_array[tied]] << _POSITION_BITS
            | rank[suffix_array[tied] + depth]
        )
        depth *= 2
    return suffix_array


def merge_transforms(
    transforms: list[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by their first ``depth`` symbols, using only the transforms.

    Rows are numbered consecutively across all transforms. Returns the row at each merged position and its LCP length
    with the previous row, capped at ``depth``. Suffixes are never compared directly: each pass stably sorts the rows
    by their preceding symbol, which extends an ordering by ``n`` symbols to an ordering by ``n + 1``.
    """
    bwt = np.concatenate(transforms)
    offsets = sizes_to_offsets([len(transform) for transform in transforms])
    size = len(bwt)
    num_strings = np.count_nonzero(bwt == END)
    inverse_lf = np.concatenate(
        [
            offset + np.argsort(transform, kind="stable")
            for offset, transform in zip(offsets, transforms)
        ]
    )
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[inverse_lf] = np.arange(size)

    first_column = bwt[inverse_lf]
    interleave = np.argsort(first_column, kind="stable")
    lcp = np.where(changes(first_column[interleave]), 0, depth).astype(np.int32)
    lcp[:num_strings] = 0
    active_positions = targets = np.arange(size)
    for prefix_length in range(1, depth):
        if not len(active_positions):
            break
        rows = interleave[active_positions]
        is_group_start = lcp[active_positions] < prefix_length
        sort_order = np.argsort(bwt[rows], kind="stable")
        # Skip rows preceded by END: each is a complete string, so its suffix cannot be extended.
        num_skipped = np.searchsorted(targets, num_strings)
        sources = sort_order[num_skipped:]
        destinations = targets[num_skipped:]
        interleave[destinations] = lf_mapping[rows][sources]
        boundaries = destinations.compress(
            changes(np.cumsum(is_group_start, dtype=np.int32)[sources])
        )
        lcp[boundaries] = np.minimum(lcp[boundaries], prefix_length)
        is_tied = ~_singleton_mask(is_group_start)
        active_positions = active_positions.compress(is_tied)
        targets = targets.compress(is_tied[sort_order])
    return interleave, lcp


def find_duplicate_windows(
    strings: pa.Array,
    owner_ids: np.ndarray,
    width: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and offset of each ``width``-byte window also found in a string with a lower owner id."""
    symbols, offsets = encode_symbols(strings)
    transforms, suffixes = [], []
    for start, end in iter_chunk_ranges(np.diff(offsets), shard_symbols):
        shard = symbols[offsets[start] : offsets[end]]
        suffix_array = build_suffix_array(shard)
        transforms.append(shard[suffix_array - 1])
        suffixes.append(offsets[start] + suffix_array)
    interleave, lcp = merge_transforms(transforms, width)

    is_group_start = lcp < width
    is_repeated = ~_singleton_mask(is_group_start)
    positions = np.concatenate(suffixes)[interleave[is_repeated]]
    is_group_start = is_group_start[is_repeated]
    string_indices = np.searchsorted(offsets, positions, "right") - 1
    min_owner_ids = np.minimum.reduceat(
        owner_ids[string_indices], np.flatnonzero(is_group_start)
    )
    is_duplicate = (
        owner_ids[string_indices] > min_owner_ids[np.cumsum(is_group_start) - 1]
    )
    return (
        string_indices[is_duplicate],
        (positions - offsets[string_indices])[is_duplicate],
    )


def _singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that form single-row groups, given a mask of group starts."""
    return is_group_start & np.append(is_group_start[1:], True)
