"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling (Baruah et al. 1996).

Each source is shuffled and split into blocks. Block ``j`` of a source with weight ``w`` is released at slot
``floor(j / w)`` and due before ``ceil((j + 1) / w)``, and each slot is assigned to the released block with the earliest
deadline. After any number of slots, every source therefore deviates from its share by less than one block.

Sources of equal weight have equal deadlines, so they are scheduled as one group, called a lane, and served round-robin
within it. Each block's slot still falls within its own scheduling window, so the bound holds for every source,
regardless of how many there are.

Release times and deadlines use arbitrary-precision integers, so the bound holds for mixtures of any length. Each task
schedules its own slot range: documents, sources and slots are never sorted or numbered in a single partition.

The schedule is built from keys and sizes only. Texts are joined to it in one shuffle and duplicated only afterwards.
"""

import heapq
import logging
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.columns import quoted, get_unique_column_name
from matchmill.llm.frames import stage, with_row_keys
from matchmill.operators.joins import skew_join
from matchmill.operators.sequences import (
    running_count,
    running_sum,
    with_running_measures,
)

log = logging.getLogger(__name__)

SLOTS_PER_TASK = 100_000
# Longer schedules use larger slot ranges, which bounds the number of backlog minima collected to the driver.
MAX_STRETCHES = 10_000
# Training on the same text for more than about this many epochs has negligible benefit (Muennighoff et al. 2023).
USEFUL_EPOCHS = 16
SCHEDULE_COLUMNS = (
    "target_weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)
_CALENDAR_COLUMNS = ("lane", "lane_block", "release", "deadline", "slot")
_MAX_LONG = 2**63 - 1


class _Recipe(NamedTuple):
    """The `mix_sources` options that determine the schedule."""

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    block_size: int = 8
    repeat: bool = True
    max_epochs: int | None = None

    def checked(self) -> "_Recipe":
        """Validate the options and return self."""
        validate_positive_ints(
            block_size=self.block_size,
            max_epochs=1 if self.max_epochs is None else self.max_epochs,
        )
        if self.temperature <= 0 or not all(
            0 <= weight < math.inf for weight in (self.weights or {}).values()
        ):
            raise ValueError(
                "temperature must be positive, and weights finite and not negative"
            )
        if self.max_epochs and self.weights is not None:
            raise ValueError(
                "max_epochs adjusts the default weights, so it cannot be combined with given ones"
            )
        return self


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    block_size: int = 8,
    size: Column | None = None,
    repeat: bool = True,
    seed: int = 0,
    max_epochs: int | None = None,
) -> DataFrame:
    """Return the mixed documents with `SCHEDULE_COLUMNS` appended. Read them ordered by ``slot``, then ``position``.

    ``weights`` maps each ``source`` to its share. Unlisted sources are excluded, and weights are renormalized over the
    sources present in the data. By default a share is proportional to the source's size raised to ``1 / temperature``.
    ``target_weight`` is the normalized, unrounded share. A block holds ``block_size`` documents, or that many units of
    ``size``, such as tokens.

    With ``repeat``, the mixture runs until every document has been used, and exhausted sources start another
    ``epoch``. Otherwise it ends when the first source is exhausted. Mixing many tiny sources with a large one can make
    the output far larger than the corpus: the expansion factor is logged before any text is shuffled, and
    `plan_mixture` reports it per source. ``max_epochs`` caps each default share at what that many epochs of the source
    can fill (Chung et al. 2023), and leaves a partial block rather than start another epoch. Every document is still
    used.

    Null is treated as a regular source. Null ids, null or long texts and duplicate rows are scheduled normally, and a
    size that is null or below 1 counts as 1. Deadline ties are broken by larger source, then by name. Input columns
    that collide with the schedule columns are replaced. There is no limit on the number of sources. Empty input
    produces empty output.
    """
    config = _Recipe(weights, temperature, block_size, repeat, max_epochs).checked()
    docs = docs.drop(*SCHEDULE_COLUMNS)
    join_key = get_unique_column_name(docs, "row")
    keyed_df = with_row_keys(docs, join_key)
    random_sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    rows = stage(
        keyed_df.select(
            F.col(join_key).alias("row"),
            random_sort_key.alias("draw"),
            *_source_and_size(size),
        )
    )
    sources, slots_df = _build_plan(rows, config)
    cumulative_df = with_running_measures(
        rows, ["source"], ["draw", "size", "row"], end=running_sum(F.col("size"))
    )
    schedule_df = (
        skew_join(
            cumulative_df.withColumn("offset", F.col("end") - F.col("size")),
            sources,
            "source",
        )
        .filter("offset < wanted")
        .withColumn(
            "epoch", F.expr("explode(sequence(0L, (wanted - 1 - offset) div total))")
        )
        .withColumn("position", F.expr("epoch * total + offset"))
        .withColumn("block", F.expr(f"position div {block_size}"))
        .withColumn("lane_block", F.expr("block * members + member"))
        .join(slots_df, ["lane", "lane_block"])
    )
    joined_df = skew_join(
        keyed_df,
        schedule_df.select(F.col("row").alias(join_key), *SCHEDULE_COLUMNS),
        join_key,
    )
    return joined_df.select(*map(quoted, docs.columns), *SCHEDULE_COLUMNS)


def plan_mixture(docs: DataFrame, size: Column | None = None, **options) -> DataFrame:
    """Return ``source, size, target_weight, scheduled, epochs``: how much of each source `mix_sources` would emit.

    Accepts the same options except ``seed``, and reads only the sources and sizes.
    """
    sources, _ = _build_plan(
        docs.select(*_source_and_size(size)), _Recipe(**options).checked()
    )
    return sources.select(
        F.expr("substr(nullif(source, ''), 2)").alias("source"),
        F.col("total").alias("size"),
        "target_weight",
        F.col("wanted").alias("scheduled"),
        (F.col("wanted") / F.col("total")).alias("epochs"),
    )


def schedule_pfair_slots(
    shares: Sequence[int],
    start: int,
    stop: int,
    minima: Iterable[tuple[int, int]] | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(slot, lane, lane_block)`` for each slot in ``[start, stop)``, scheduling earliest deadline first.

    Earlier slots matter only through their backlog minima (see `find_backlog_minima`). ``minima`` optionally supplies
    these for all earlier slot ranges, in order.
    """
    total_shares = sum(shares)
    blocks = _count_scheduled_blocks(
        shares,
        start,
        find_backlog_minima(shares, 0, start) if minima is None else minima,
    )
    pending_heap = sorted(
        (blocks[lane] * total_shares // share, lane)
        for lane, share in enumerate(shares)
    )
    ready_heap = []
    for slot in range(start, stop):
        while pending_heap and pending_heap[0][0] <= slot:
            _, lane = heapq.heappop(pending_heap)
            heapq.heappush(
                ready_heap,
                (_compute_deadline(blocks[lane], shares[lane], total_shares), lane),
            )
        _, lane = heapq.heappop(ready_heap)
        yield slot, lane, blocks[lane]
        blocks[lane] += 1
        heapq.heappush(
            pending_heap, (blocks[lane] * total_shares // shares[lane], lane)
        )


def find_backlog_minima(
    shares: Sequence[int], start: int, stop: int
) -> list[tuple[int, int]]:
    """Return ``(slot, backlog)`` for each slot in ``(start, stop]`` whose backlog is a strict suffix minimum.

    The backlog is the number of blocks released before a slot but not yet scheduled. Every slot serves one block, so
    the backlog is independent of scheduling order and can be computed separately for each slot range.
    """
    total_shares = sum(shares)
    first_blocks = _count_released_blocks(shares, start)
    lanes = zip(shares, first_blocks, _count_released_blocks(shares, stop))
    release_counts = Counter(
        block * total_shares // share
        for share, first, end in lanes
        for block in range(first, end)
    )
    backlogs = accumulate(
        (release_counts[slot] - 1 for slot in range(start, stop)),
        initial=sum(first_blocks) - start,
    )
    return _find_suffix_minima(islice(enumerate(backlogs, start), 1, None))


def _find_suffix_minima(backlogs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    minima = []
    for slot, backlog in backlogs:
        while minima and minima[-1][1] >= backlog:
            minima.pop()
        minima.append((slot, backlog))
    return minima


def _count_scheduled_blocks(
    shares: Sequence[int], slot: int, minima: Iterable[tuple[int, int]]
) -> list[int]:
    """Count the blocks scheduled for each lane before ``slot``.

    The blocks still queued are those with the latest deadlines that fit within every backlog since their release.
    """
    total_shares, blocks, capacity = (
        sum(shares),
        _count_released_blocks(shares, slot),
        dict(_find_suffix_minima([(0, 0), *minima])),
    )
    deadlines = [
        (_compute_deadline(blocks[lane] - 1, share, total_shares), lane)
        for lane, share in enumerate(shares)
    ]
    for _, lane in sorted(deadlines, reverse=True):
        release = (blocks[lane] - 1) * total_shares // shares[lane]
        reduced_capacity = {
            slot_idx: remaining - 1
            for slot_idx, remaining in capacity.items()
            if slot_idx > release
        }
        if min(reduced_capacity.values()) >= 0:
            capacity |= reduced_capacity
            blocks[lane] -= 1
    return blocks


def _count_released_blocks(shares: Sequence[int], slot: int) -> list[int]:
    total_shares = sum(shares)
    return [-(-slot * share // total_shares) for share in shares]


def _compute_deadline(block: int, share: int, total_shares: int) -> int:
    return min(-(-(block + 1) * total_shares // share), _MAX_LONG)


def _source_key(source: Column) -> Column:
    """Encode a source name as a non-null join key, so that null joins like any other source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _source_and_size(size: Column | None) -> list[Column]:
    clamped_size = F.greatest(F.lit(1) if size is None else size, F.lit(1)).cast("long")
    return [_source_key(F.col("source")).alias("source"), clamped_size.alias("size")]


def _build_plan(rows: DataFrame, config: _Recipe) -> tuple[DataFrame, DataFrame]:
    """Return the aggregated sources, with ``target_weight`` and scheduled size (``wanted``), and the slot schedule."""
    spark = rows.sparkSession
    sources = stage(_aggregate_sources(rows, config.weights))
    lanes = _build_lanes(sources, config.block_size)
    shares = _compute_integer_shares(lanes, config)
    slots_df = _build_schedule(spark, lanes, shares, config.repeat)
    block_counts = dict(slots_df.groupBy("lane").count().collect())
    total_shares = sum(shares)
    expansion = (
        sum(block_counts.values())
        * config.block_size
        / max(sum(lane.total for lane in lanes), 1)
    )
    log.info(
        "The mixture has %d blocks, with room for %.2f times its sources",
        sum(block_counts.values()),
        expansion,
    )
    lane_stats = {
        "lane": pa.array([lane.lane for lane in lanes], pa.int64()),
        "members": pa.array([lane.members for lane in lanes], pa.int64()),
        "served": pa.array(
            [block_counts.get(lane.lane, 0) for lane in lanes], pa.int64()
        ),
        "target_weight": pa.array(
            [
                share / (total_shares * lane.members)
                for lane, share in zip(lanes, shares)
            ],
            pa.float64(),
        ),
    }
    capacity = F.expr(
        f"(served - member + members - 1) div members * {config.block_size}"
    )
    scheduled_size = (
        F.least(capacity, F.col("total") * config.max_epochs)
        if config.max_epochs
        else capacity
    )
    sources = sources.join(
        F.broadcast(spark.createDataFrame(pa.table(lane_stats))), "lane"
    )
    return sources.withColumn("wanted", scheduled_size), slots_df


def _aggregate_sources(
    rows: DataFrame, weights: Mapping[str | None, float] | None
) -> DataFrame:
    """Return ``source, total, weight, lane, member`` per source with nonzero weight. ``member`` is 0-based per lane."""
    stats_df = rows.groupBy("source").agg(F.sum("size").alias("total"))
    if weights is None:
        stats_df = stats_df.withColumns(
            {"weight": F.col("total"), "lane": F.col("total")}
        )
    else:
        lane_by_weight = {
            weight: lane for lane, weight in enumerate(sorted(set(weights.values())))
        }
        weight_rows = [
            (source, float(weight), lane_by_weight[weight])
            for source, weight in weights.items()
            if weight
        ]
        weights_df = rows.sparkSession.createDataFrame(
            weight_rows, "source string, weight double, lane long"
        )
        stats_df = stats_df.join(
            weights_df.withColumn("source", _source_key(F.col("source"))), "source"
        )
    sortable_df = stats_df.withColumn("smallness", -F.col("total"))
    ranked_df = with_running_measures(
        sortable_df, ["lane"], ["smallness", "source"], place=running_count()
    )
    return ranked_df.select(*stats_df.columns, (F.col("place") - 1).alias("member"))


def _build_lanes(sources: DataFrame, block_size: int) -> list[Row]:
    """Collect one row per lane (distinct size or explicit weight), with the largest source's lane first.

    ``last_new`` is the index of the lane's last block containing unseen data. ``first_short`` is the index of its
    first block that the source cannot fill without repeating data.
    """
    member_counts = sources.groupBy("lane").agg(F.count("*").alias("members"))
    lanes = (
        sources.join(F.broadcast(member_counts), "lane")
        .groupBy("lane", "members")
        .agg(
            F.sum("total").alias("total"),
            F.max("weight").alias("weight"),
            F.expr(f"max((total - 1) div {block_size} * members + member)").alias(
                "last_new"
            ),
            F.expr(f"min(total div {block_size} * members + member)").alias(
                "first_short"
            ),
            F.min(F.struct(-F.col("total"), "source")).alias("leader"),
        )
    )
    return sorted(lanes.collect(), key=lambda lane: lane.leader)


def _compute_integer_shares(lanes: Sequence[Row], config: _Recipe) -> list[int]:
    """Return integers proportional to the lane weights. Weights are parsed as decimals, so 0.7:0.3 is exactly 7:3."""
    exponent = 1 / Decimal(str(config.temperature if config.weights is None else 1))
    source_shares = [Fraction(Decimal(str(lane.weight)) ** exponent) for lane in lanes]
    if config.max_epochs and lanes:
        # The share that yields one block in the time the slowest source takes to complete an epoch.
        share_per_block = min(
            share * config.block_size / lane.weight
            for lane, share in zip(lanes, source_shares)
        )
        max_blocks = [
            -(-config.max_epochs * lane.weight // config.block_size) for lane in lanes
        ]
        source_shares = [
            min(share, limit * share_per_block)
            for share, limit in zip(source_shares, max_blocks)
        ]
    lane_shares = [lane.members * share for lane, share in zip(lanes, source_shares)]
    denominator = math.lcm(*(share.denominator for share in lane_shares))
    return [int(share * denominator) for share in lane_shares]


def _build_schedule(
    spark: SparkSession, lanes: Sequence[Row], shares: Sequence[int], repeat: bool
) -> DataFrame:
    """Return `_CALENDAR_COLUMNS` for each slot. Release and deadline refer to the source's block, not the lane's."""
    schema = ", ".join(f"{name} long" for name in _CALENDAR_COLUMNS)
    if not lanes:
        return spark.createDataFrame([], schema)
    total_shares = sum(shares)
    final_blocks = [lane.last_new if repeat else lane.first_short for lane in lanes]
    horizon = (max if repeat else min)(
        _compute_deadline(block, share, total_shares)
        for block, share in zip(final_blocks, shares)
    )
    range_size = max(SLOTS_PER_TASK, -(-horizon // MAX_STRETCHES))
    range_starts = spark.range(0, horizon, range_size, -(-horizon // range_size))
    minima = (
        _lows_before(range_starts.filter(F.col("id") > 0), shares, range_size)
        if horizon > range_size
        else []
    )
    lane_specs = [
        (lane.lane, lane.members, share, block)
        for lane, share, block in zip(lanes, shares, final_blocks)
    ]

    def generate_slot_rows(start: int) -> Iterator[tuple]:
        prior_minima = (minimum for minimum in minima if minimum[0] <= start)
        for slot, lane_idx, lane_block in schedule_pfair_slots(
            shares, start, min(start + range_size, horizon), prior_minima
        ):
            lane, n_members, share, final_block = lane_specs[lane_idx]
            block = lane_block // n_members
            scaled_total = total_shares * n_members
            yield lane, lane_block, block * scaled_total // share, _compute_deadline(
                block, share, scaled_total
            ), slot, lane_block == final_block

    def schedule_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in batch["id"].to_pylist()
            for row in generate_slot_rows(start)
        )
        while chunk := list(islice(rows, SLOTS_PER_TASK)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)],
                [*_CALENDAR_COLUMNS, "is_final"],
            )

    slots_df = stage(
        range_starts.mapInArrow(schedule_partition, f"{schema}, is_final boolean")
    )
    n_slots = (
        slots_df.filter("is_final")
        .agg(F.max("slot") + 1 if repeat else F.min("slot"))
        .first()[0]
    )
    return slots_df.filter(F.col("slot") < n_slots).drop("is_final")


def _lows_before(
    ends: DataFrame, shares: Sequence[int], stretch: int
) -> list[tuple[int, int]]:
    """Collect the sorted backlog minima of the slot ranges ending at each ``id``: at most one per lane per range."""

    def compute_minima(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for end in (end for batch in batches for end in batch["id"].to_pylist()):
            yield pa.record_batch(
                list(map(list, zip(*find_backlog_minima(shares, end - stretch, end)))),
                ["slot", "backlog"],
            )

    return sorted(
        map(tuple, ends.mapInArrow(compute_minima, "slot long, backlog long").collect())
    )
