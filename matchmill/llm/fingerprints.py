"""Document fingerprinting with closed syncmers (Edgar 2021), using only built-in Spark functions.

A k-mer of the UTF-8 bytes is a closed syncmer if its first or last s-mer has the minimum hash of all its s-mers.
Unlike winnowing, selection depends only on the k-mer itself, so a passage gets the same anchors in every document.
Any shared passage of ``2k - s - 1`` bytes contains an anchor, and about 2 in ``k - s + 1`` positions are anchors.

An anchor is packed into one long: its 1-based position in the high bits and its k-mer's hash in the low 32 bits.

Every text is left-padded with ``k - 1`` bytes, so a k-mer ends at each of its bytes and short texts need no special
case. The padding has a low hash, so most of the leading k-mers are anchors and even a single word gets a few.
"""

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmill.llm.frames import select_keyed_texts

K, S = 22, 5
# This byte never occurs in valid UTF-8.
PADDING = b"\xfe"
MAX_RANGES = 65_536
_RANGES_PER_PARTITION = 16
_POSITION = 2**32


def syncmers(data: Column, k: int = K, s: int = S) -> Column:
    """Return the anchors of a binary column in text order, or an empty array if it is null or shorter than ``k``."""
    if not 1 <= s <= k - 2:
        raise ValueError("s must be at least 1 and at most k - 2")

    def select_anchors(content: Column, hashes: Column) -> Column:
        def anchor_if_closed(edge_hash: Column, idx: Column) -> Column:
            # Right-nested ANDs short-circuit at the first lower hash, which on average is about the fifth.
            conditions = [
                edge_hash <= hashes[idx + offset] for offset in range(k - s - 1, 0, -1)
            ]
            is_closed = reduce(lambda acc, condition: condition & acc, conditions)
            return F.when(
                is_closed, _encode_anchor(idx + 1, F.substring(content, idx + 1, k))
            )

        last_hashes = F.slice(hashes, k - s + 1, F.size(hashes))
        edge_hashes = F.transform(
            last_hashes, lambda last_hash, idx: F.least(hashes[idx], last_hash)
        )
        return F.array_compact(F.transform(edge_hashes, anchor_if_closed))

    def compute_anchors(content: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(content) - s + 1)
        hashes = F.transform(
            starts, lambda start: F.hash(F.substring(content, start, s))
        )
        return F.when(
            F.octet_length(content) >= k,
            _let(hashes, lambda bound: select_anchors(content, bound)),
        )

    return F.coalesce(_let(data, compute_anchors), F.array())


def text_anchors(data: Column, k: int = K, s: int = S) -> Column:
    """Return the `syncmers` of a left-padded text. Each position is that of the k-mer's last byte in the original."""
    return syncmers(_left_pad(data, k), k, s)


def splice_anchors(
    head: Column,
    head_anchors: Column,
    tail: Column,
    tail_anchors: Column,
    k: int = K,
    s: int = S,
) -> Column:
    """Compute the `text_anchors` of ``head`` followed by ``tail``, reusing those of two texts with these prefixes.

    Anchors are context-independent, so only the k-mers that span the boundary are recomputed.
    """
    boundary_anchors = syncmers(
        F.concat(
            F.substring(_left_pad(head, k), 1 - k, k - 1), F.substring(tail, 1, k - 1)
        ),
        k,
        s,
    )
    head_len, tail_len = (F.octet_length(part).cast("long") for part in (head, tail))
    return F.concat(
        _filter_anchors_in_range(head_anchors, 1, head_len),
        _shift_anchors(
            F.concat(
                boundary_anchors, _filter_anchors_in_range(tail_anchors, k, tail_len)
            ),
            head_len,
        ),
    )


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as a string of space-separated hexadecimal anchors."""
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, with or without anchor positions, whichever is higher.

    Only an empty text has no anchors, and two empty fingerprints have a similarity of 1.
    """

    def jaccard(left: Column, right: Column) -> Column:
        intersection_size = F.size(F.array_intersect(left, right))
        total_size = F.size(left) + F.size(right)
        return F.when(total_size == 0, 1.0).otherwise(
            _let(intersection_size, lambda shared: shared / (total_size - shared))
        )

    hashes = F.array(
        *(
            F.array_distinct(F.transform(side, lambda anchor: anchor % _POSITION))
            for side in (one, other)
        )
    )
    return F.greatest(
        jaccard(one, other), _let(hashes, lambda sides: jaccard(sides[0], sides[1]))
    )


def best_alignment(one: Column, other: Column) -> Column:
    """Return ``shift, anchors``: the most common byte offset between matching anchors, and the count at that offset.

    A positive shift means the anchors occur later in ``other``. Each hash counts once, using its last position in
    ``one`` and its first in ``other``. Ties go to the lower shift, and the shift is null if nothing matches.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors, lambda a: F.array(a % _POSITION, F.lit(side), F.shiftright(a, 32))
        )

    def compute_shifts(merged: Column) -> Column:
        def shift_if_match(entry: Column, idx: Column) -> Column:
            previous = F.get(merged, idx - 1)
            return F.when(
                (previous[0] == entry[0]) & (previous[1] < entry[1]),
                entry[2] - previous[2],
            )

        return F.sort_array(F.array_compact(F.transform(merged, shift_if_match)))

    def update_longest_run(acc: Column, shift: Column) -> Column:
        run = make_alignment(
            shift, F.when(acc[0]["shift"] == shift, acc[0]["anchors"] + 1).otherwise(1)
        )
        return F.array(
            run, F.when(run["anchors"] > acc[1]["anchors"], run).otherwise(acc[1])
        )

    def make_alignment(shift: Column, anchor_count: Column) -> Column:
        return F.struct(
            shift.cast("long").alias("shift"), anchor_count.alias("anchors")
        )

    initial = F.array_repeat(make_alignment(F.lit(None), F.lit(0)), 2)
    return F.aggregate(
        _let(
            F.sort_array(F.concat(tag_with_side(one, 0), tag_with_side(other, 1))),
            compute_shifts,
        ),
        initial,
        update_longest_run,
    )[1]


def fingerprint_documents(docs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Return ``doc_id, anchors, fingerprint`` for each input row, without a shuffle.

    Null texts are treated as empty, long texts are not truncated, and equal texts have equal fingerprints. A k-mer is
    still selected if its first or last s-mer only ties for the minimum hash. Ids are passed through. Other columns are
    ignored, regardless of name. Empty input returns no rows.
    """
    fingerprint = format_fingerprint(F.col("anchors")).alias("fingerprint")
    return _with_anchors(_prepare_texts(docs), k, s).select(
        "doc_id", "anchors", fingerprint
    )


def evaluate_edit_sensitivity(docs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Measure how well fingerprints distinguish an edited copy of a document from a different document.

    The edit replaces the last quarter of a text's code points with as many from the start of the next document, or
    with all of it if it is shorter. Documents are ordered by ``doc_id``, wrapping around from last to first. Returns
    ``doc_id, text, edited, anchors, edited_anchors``, plus the `fingerprint_similarity` of the text to its edited copy
    and to the next document as ``near_edited, near_next``.

    Null ids sort first. Rows that share an id are ordered by text hash, and rows with the same id and text are
    deduplicated. Other columns are ignored. Otherwise behaves like `fingerprint_documents`.
    """
    range_window = Window.partitionBy("range").orderBy("is_guest", "wrapped", "key")
    deduplicated = (
        _partition_with_overlap(_prepare_texts(docs))
        .withColumn(
            "is_repeat",
            F.lag("key").over(range_window).eqNullSafe(F.col("key"))
            & ~F.col("is_guest"),
        )
        .filter("NOT is_repeat")
    )
    edit_length = F.expr("int(length(text) div 4)")
    head = F.col("head").cast("binary")
    tail = F.col("tail").cast("binary")
    return (
        _with_anchors(deduplicated, k, s)
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(range_window)
                for name in ("text", "anchors")
            }
        )
        .filter("NOT is_guest")
        .withColumns(
            {
                "head": F.left("text", F.length("text") - edit_length),
                "tail": F.left("next_text", edit_length),
            }
        )
        .withColumn("edited", F.concat("head", "tail"))
        .withColumn(
            "edited_anchors",
            splice_anchors(head, F.col("anchors"), tail, F.col("next_anchors"), k, s),
        )
        .select(
            "doc_id",
            "text",
            "edited",
            "anchors",
            "edited_anchors",
            fingerprint_similarity(F.col("anchors"), F.col("edited_anchors")).alias(
                "near_edited"
            ),
            fingerprint_similarity(F.col("anchors"), F.col("next_anchors")).alias(
                "near_next"
            ),
        )
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(
        docs.select(
            "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
        )
    )


def _with_anchors(texts: DataFrame, k: int, s: int) -> DataFrame:
    return texts.withColumn("anchors", text_anchors(F.col("text").cast("binary"), k, s))


def _partition_with_overlap(texts: DataFrame) -> DataFrame:
    """Range-partition the documents, adding to each range an ``is_guest`` copy of the next range's first document.

    The last range wraps around to the first. This co-locates each document with its successor in one shuffle and avoids
    a global window. Range boundaries are sampled keys, at a rate that gives about `MAX_RANGES` at most; the sample does
    not affect the results. A heavily duplicated row is almost certain to be sampled, and is then deduplicated before
    the shuffle.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_ranges = min(num_partitions * _RANGES_PER_PARTITION, MAX_RANGES)
    keys = texts.select("doc_id", "text_hash")
    sampled_keys = keys.sample(
        target_ranges / max(keys.count(), target_ranges), seed=0
    ).collect() or keys.take(1)
    range_starts = sorted(
        set(sampled_keys),
        key=lambda row: (row.doc_id is not None, row.doc_id or 0, row.text_hash),
    )
    bounds_json = json.dumps([row.asDict() for row in range_starts])
    bounds = F.from_json(
        F.lit(bounds_json), "array<struct<doc_id long, text_hash long>>"
    )

    key = F.col("key")
    num_ranges = max(len(range_starts), 1)
    search_steps = F.lit(
        [2**power for power in reversed(range(num_ranges.bit_length()))]
    )
    range_idx = F.aggregate(
        search_steps,
        F.lit(-1),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= key, idx + step
        ).otherwise(idx),
    )
    bucketed = texts.withColumn("key", F.struct("doc_id", "text_hash")).withColumn(
        "at", range_idx
    )
    is_boundary = F.get(bounds, F.col("at")).eqNullSafe(key)
    boundary_rows = (
        bucketed.filter(is_boundary)
        .dropDuplicates(["at"])
        .withColumn("is_guest", F.explode(F.lit([False, True])))
    )
    return (
        bucketed.filter(~is_boundary)
        .withColumn("is_guest", F.lit(False))
        .unionByName(boundary_rows)
        .withColumn(
            "range",
            F.pmod(F.col("at") - F.col("is_guest").cast("int"), F.lit(num_ranges)),
        )
        .withColumn("wrapped", F.col("at") < 0)
        .repartitionById(num_partitions, "range")
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would re-evaluate it at each reference in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _encode_anchor(position: Column, kmer: Column) -> Column:
    return position.cast("long") * _POSITION + F.shiftrightunsigned(
        F.xxhash64(kmer), 32
    )


def _left_pad(data: Column, k: int) -> Column:
    return F.concat(F.lit(PADDING * (k - 1)), data)


def _filter_anchors_in_range(anchors: Column, first: int, last: Column) -> Column:
    """Keep the anchors at positions ``first`` through ``last``, inclusive."""
    return _let(
        (last + 1) * _POSITION,
        lambda end: F.filter(anchors, lambda a: (a < end) & (a >= first * _POSITION)),
    )


def _shift_anchors(anchors: Column, offset: Column) -> Column:
    return _let(
        offset * _POSITION,
        lambda delta: F.transform(anchors, lambda anchor: anchor + delta),
    )
