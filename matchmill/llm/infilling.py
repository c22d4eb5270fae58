"""Fill-in-the-middle (FIM) training samples (Bavarian et al. 2022), built with a vectorized scatter.

Each text is split at two points and its middle is moved to the end, with a sentinel before each segment. This needs no
string slicing. All bytes of a segment shift by the same offset, so offset changes are stored in a batch-wide difference
array whose cumulative sum gives the output index of every byte. A single scatter then builds all outputs, and a single
gather over the same indices restores all texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffer,
    split_batches_by_size,
    to_byte_buffer,
)

FIM_FORMATS = ("plain", "psm", "spm")
SPLIT_UNITS = ("line", "character")
_PLAIN, _PSM, _SPM = range(3)
# Output position of the prefix, middle and suffix in each format.
_SEGMENT_RANKS = np.array([[0, 1, 2], [0, 2, 1], [1, 2, 0]])
_SAMPLES_SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each segment of a sample."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def encoded(self) -> list[bytes]:
        """Return the sentinels as bytes. They must not overlap, or text adjacent to one could complete another."""
        is_nested = any(left in right for left, right in permutations(self, 2))
        has_overlap = any(
            right.startswith(left[i:])
            for left, right in product(self, self)
            for i in range(1, len(left))
        )
        if is_nested or has_overlap:
            raise ValueError(
                "No sentinel may be empty, contain another, or end the way that any of them begins"
            )
        return [sentinel.encode() for sentinel in self]


class _Layout(NamedTuple):
    """Byte layout of a batch: size and output offset of each row's prefix, middle and suffix, plus row offsets."""

    sizes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, formats: np.ndarray, sizes: np.ndarray, sentinels: list[bytes]
    ) -> "_Layout":
        """Build a contiguous layout with segments in format order, each preceded by its sentinel."""
        sentinel_lengths = _get_sentinel_lengths(formats, sentinels)
        ranks = _SEGMENT_RANKS[formats]
        offsets = sizes_to_offsets(
            np.take_along_axis(
                sentinel_lengths + sizes, ranks.argsort(axis=1), axis=1
            ).ravel()
        )
        return cls(
            sizes,
            np.take_along_axis(offsets[:-1].reshape(-1, 3), ranks, axis=1)
            + sentinel_lengths,
            offsets[::3],
        )

    def places(self) -> np.ndarray:
        """Return the output index of each input byte: the previous index plus one, plus any change in shift."""
        offsets = sizes_to_offsets(self.sizes.ravel())
        deltas = np.ones(offsets[-1] + 1, np.intp)
        np.add.at(
            deltas, offsets[:-1], np.diff(self.starts.ravel() - offsets[:-1], prepend=1)
        )
        return np.cumsum(deltas, out=deltas)[:-1]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 0,
    percent: int = 100,
    spm_percent: int = 50,
    unit: str = "line",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Return ``doc_id, n_units, form, prefix_chars, middle_chars, output`` for each input row, without a shuffle.

    Texts are split on ``unit`` boundaries: lines (including the line feed) or code points. Of the ``percent`` of
    documents that are transformed, ``spm_percent`` use the "spm" format (suffix, prefix, middle) and the rest "psm".
    Split points and format are derived from the SHA-256 of ``<seed>:<doc_id>``, so they are deterministic across runs
    and retries.

    Texts that are empty, null or contain a sentinel stay "plain": the output is the text, and the segment lengths are
    null. Equal split points produce an empty middle, and long texts are not truncated. A null id is hashed as an empty
    string, and duplicate rows get identical results. Other columns are ignored regardless of name. Empty input
    produces empty output.
    """
    if unit not in SPLIT_UNITS or not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError(
            f"unit must be one of {SPLIT_UNITS}, and both percentages between 0 and 100"
        )
    doc_id = F.col("doc_id").cast("long")
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    input_df = docs.select(
        doc_id.alias("doc_id"),
        F.unhex(digest).alias("draws"),
        F.col("text").cast("string"),
    )
    return input_df.mapInArrow(
        partial(_generate_samples, percent, spm_percent, unit, sentinels.encoded()),
        _SAMPLES_SCHEMA,
    )


def restore_texts(samples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add a ``restored`` column with the original text decoded from ``output`` and ``form``, without a shuffle.

    The result is null if either input is null, the format is unknown, or a FIM output is malformed. A well-formed
    output starts with a sentinel and contains each one exactly once, in format order. An existing ``restored`` column
    is replaced; all other columns are preserved.
    """
    encoded_sentinels = sentinels.encoded()

    @F.arrow_udf("string")
    def restore_udf(formats: pa.Array, outputs: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"form": formats, "text": outputs})]
        )
        return pa.concat_arrays(
            [
                _decode_samples(batch["form"], batch["text"], encoded_sentinels)
                for batch in batches
            ]
        )

    return samples.withColumn(
        "restored",
        restore_udf(F.col("form").cast("string"), F.col("output").cast("string")),
    )


def _generate_samples(
    percent: int,
    spm_percent: int,
    unit: str,
    sentinels: list[bytes],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        data, offsets = to_byte_buffer(batch["text"])
        random_ints = (
            to_byte_buffer(batch["draws"])[0]
            .view(">u4")
            .reshape(len(batch), -1)
            .astype(np.int64)
        )
        is_plain = (np.diff(offsets) == 0) | (random_ints[:, 2] % 100 >= percent)
        is_plain |= _search_sentinels(pc.match_substring, data, offsets, sentinels).any(
            axis=1
        )
        formats = np.select(
            [is_plain, random_ints[:, 3] % 100 < spm_percent], [_PLAIN, _SPM], _PSM
        )

        is_continuation_byte = data & 0xC0 == 0x80
        is_unit_start = (
            np.append(True, data == ord("\n"))
            if unit == "line"
            else np.append(~is_continuation_byte, True)
        )
        is_unit_start[offsets] = True
        unit_starts = np.flatnonzero(is_unit_start)
        unit_offsets = np.searchsorted(unit_starts, offsets)
        n_units = np.diff(unit_offsets)
        split_points = unit_starts[
            unit_offsets[:-1, None]
            + np.sort(random_ints[:, :2] % (n_units[:, None] + 1), axis=1)
        ]
        segment_offsets = np.column_stack([offsets[:-1], split_points, offsets[1:]])
        char_counts = np.diff(
            segment_offsets
            - np.searchsorted(np.flatnonzero(is_continuation_byte), segment_offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": n_units,
                "form": pa.array(FIM_FORMATS).take(formats),
                "prefix_chars": pa.array(char_counts[:, 0], mask=is_plain),
                "middle_chars": pa.array(char_counts[:, 1], mask=is_plain),
                "output": _encode_samples(
                    data, formats, np.diff(segment_offsets), sentinels
                ),
            }
        )


def _encode_samples(
    data: np.ndarray, formats: np.ndarray, sizes: np.ndarray, sentinels: list[bytes]
) -> pa.Array:
    layout = _Layout.of(formats, sizes, sentinels)
    outputs = np.empty(layout.bounds[-1], np.uint8)
    outputs[layout.places()] = data
    for starts, sentinel in zip(layout.starts[formats != _PLAIN].T, sentinels):
        outputs[starts[:, None] + np.arange(-len(sentinel), 0)] = np.frombuffer(
            sentinel, np.uint8
        )
    return from_byte_buffer(outputs, layout.bounds).view(pa.string())


def _decode_samples(
    format_names: pa.Array, outputs: pa.Array, sentinels: list[bytes]
) -> pa.Array:
    data, offsets = to_byte_buffer(outputs)
    formats = pc.index_in(format_names, pa.array(FIM_FORMATS)).fill_null(-1).to_numpy()
    sentinel_positions = _search_sentinels(pc.find_substring, data, offsets, sentinels)
    ordered_positions = np.take_along_axis(
        sentinel_positions, _SEGMENT_RANKS[formats].argsort(axis=1), axis=1
    )
    is_valid_fim = (ordered_positions[:, 0] == 0) & (
        np.diff(ordered_positions) > 0
    ).all(axis=1)
    is_valid_fim &= (formats > _PLAIN) & (
        _search_sentinels(pc.count_substring, data, offsets, sentinels) == 1
    ).all(axis=1)
    is_decodable = (is_valid_fim | (formats == _PLAIN)) & outputs.is_valid().to_numpy(
        zero_copy_only=False
    )

    # Treat anything other than a valid FIM sample as one plain segment, so it does not shift other rows' offsets.
    formats = np.where(is_valid_fim, formats, _PLAIN)
    ordered_positions = ordered_positions * is_valid_fim[:, None]
    span_lengths = np.diff(ordered_positions, append=np.diff(offsets)[:, None])
    sizes = np.take_along_axis(
        span_lengths, _SEGMENT_RANKS[formats], axis=1
    ) - _get_sentinel_lengths(formats, sentinels)
    texts = from_byte_buffer(
        data[_Layout.of(formats, sizes, sentinels).places()],
        sizes_to_offsets(sizes.sum(axis=1)),
    )
    return pc.if_else(is_decodable, texts, None).view(pa.string())


def _get_sentinel_lengths(formats: np.ndarray, sentinels: list[bytes]) -> np.ndarray:
    """Return the byte length of the sentinel before each segment of each row (0 for plain rows)."""
    return np.outer(formats != _PLAIN, [len(sentinel) for sentinel in sentinels])


def _search_sentinels(
    kernel, data: np.ndarray, offsets: np.ndarray, sentinels: list[bytes]
) -> np.ndarray:
    """Apply an Arrow substring kernel to every (text, sentinel) pair."""
    texts = from_byte_buffer(data, offsets)
    return np.column_stack(
        [
            kernel(texts, sentinel).to_numpy(zero_copy_only=False)
            for sentinel in sentinels
        ]
    )
