import logging
import math
from collections import Counter
from fractions import Fraction
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchmill.llm import mixing
from matchmill.llm.mixing import mix_sources, schedule_pfair_slots, plan_mixture
from matchmill.llm.queries import run_source_mixture
from tests.compare import simulate_cluster
from tests.llm.corpus import sort_rows, documents, generate_text, sample

ROWS = [
    (n, "x" * (n % 50), "big" if n < 500 else "mid" if n < 580 else None)
    for n in range(600)
]
WEIGHTS = {"big": 3, "mid": 2, None: 1}


def make_documents_with_source(spark, rows):
    return documents(spark, rows, source=pa.string())


def assert_fair_schedule(rows):
    """Assert contiguous single-source slots, blocks within their windows, and lag under one block in every prefix."""
    slots = sorted({(row.slot, str(row.source)) for row in rows})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    slot_sources = np.array([slot_source for _, slot_source in slots])
    for source, weight in {(str(row.source), row.target_weight) for row in rows}:
        cumulative_blocks = np.cumsum(slot_sources == source)
        assert (
            np.abs(cumulative_blocks - weight * np.arange(1, len(slots) + 1)).max()
            < 1 - 1e-9
        )


def earliest_deadline_first(shares):
    """Yield (slot, source index, block), picking the released block with the earliest deadline for each slot."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    blocks = [0] * len(shares)
    for slot in count():
        released = [
            i
            for i, weight in enumerate(weights)
            if math.floor(blocks[i] / weight) <= slot
        ]
        source_idx = min(
            released, key=lambda i: math.ceil((blocks[i] + 1) / weights[i])
        )
        yield slot, source_idx, blocks[source_idx]
        blocks[source_idx] += 1


@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(1, 90), min_size=1, max_size=6), st.integers(0, 300))
def test_slot_range_matches_reference_scheduler(shares, start):
    expected = islice(earliest_deadline_first(shares), start, start + 50)
    assert list(schedule_pfair_slots(shares, start, start + 50)) == list(expected)


def test_mixture_matches_sequential_reference(spark):
    docs = make_documents_with_source(spark, ROWS)
    sources = list(WEIGHTS)
    hash_ordered_rows = sorted(
        docs.selectExpr(
            "shiftrightunsigned(xxhash64(5, doc_id, text), 1)", "doc_id", "source"
        ).collect()
    )
    ids_by_source = [
        [row.doc_id for row in hash_ordered_rows if row.source == source]
        for source in sources
    ]
    expected = []
    unscheduled_ids = set(range(len(ROWS)))
    for slot, source_idx, block in earliest_deadline_first(list(WEIGHTS.values())):
        for position in range(3 * block, 3 * block + 3):
            epoch, offset = divmod(position, len(ids_by_source[source_idx]))
            expected.append(
                (ids_by_source[source_idx][offset], epoch, block, slot, position)
            )
            unscheduled_ids.discard(ids_by_source[source_idx][offset])
        if not unscheduled_ids:
            break
    actual = mix_sources(docs, WEIGHTS, block_size=3, seed=5).select(
        "doc_id", "epoch", "block", "slot", "position"
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_small_weights_do_not_increase_slots_per_task(spark, monkeypatch):
    docs = make_documents_with_source(spark, ROWS)
    weights = {"big": 997, "mid": 2, None: 1}
    monkeypatch.setattr(mixing, "SLOTS_PER_TASK", 50)
    range_sizes, original_fn = [], mixing._lows_before
    monkeypatch.setattr(
        mixing,
        "_lows_before",
        lambda *args: range_sizes.append(args[-1]) or original_fn(*args),
    )
    actual = sorted(
        mix_sources(docs, weights, block_size=1, repeat=False)
        .select("slot", "source", "block")
        .collect()
    )
    expected = islice(earliest_deadline_first(list(weights.values())), 501)
    assert actual == [
        (slot, list(weights)[source_idx], block) for slot, source_idx, block in expected
    ] and range_sizes == [50]


def test_oversampling_is_logged_during_planning_and_capped_by_max_epochs(spark, caplog):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id < 2000, string(id), NULL) AS source"
    )
    with caplog.at_level(logging.INFO, "matchmill"):
        assert plan_mixture(docs).groupBy().sum("scheduled").first()[0] > 17 * 12_000
    assert "room for 17.50 times" in caplog.text
    actual = mix_sources(docs, max_epochs=4).collect()
    doc_counts = Counter(row.doc_id for row in actual)
    assert (
        len(doc_counts) == 12_000
        and max(doc_counts.values()) == 4
        and len(actual) < 18_100
    )
    assert all(row.release <= row.slot < row.deadline for row in actual)
    planned = plan_mixture(docs, max_epochs=4).select("source", "scheduled").collect()
    assert dict(planned) == Counter(row.source for row in actual)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_lag_stays_below_one_block_for_every_source(shares):
    slots_by_source = [[] for _ in shares]
    period = sum(shares)
    for slot, source_idx, _ in schedule_pfair_slots(shares, 0, period):
        slots_by_source[source_idx].append(slot)
    assert sorted(
        slot for source_slots in slots_by_source for slot in source_slots
    ) == list(range(period))
    for source_slots, share in zip(slots_by_source, shares):
        times = np.arange(period + 1)
        assert (
            np.abs(np.searchsorted(source_slots, times) * period - share * times).max()
            < period
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=12), st.integers(0, 1_000))
def test_slot_range_matches_slice_of_full_schedule(shares, start):
    assert (
        list(schedule_pfair_slots(shares, start, start + 200))
        == list(schedule_pfair_slots(shares, 0, start + 200))[start:]
    )


def test_long_mixture_does_not_drift_from_target_weights(spark):
    docs = spark.range(330_000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id % 11 = 0, 'small', 'big') AS source"
    )
    mixed_df = mix_sources(docs, {"big": 10, "small": 1}, block_size=1).selectExpr(
        "slot", "source = 'small' AS small"
    )
    slots, is_small = (
        column.to_numpy() for column in mixed_df.toArrow().sort_by("slot").columns
    )
    assert np.abs(11 * np.cumsum(is_small) - (slots + 1)).max() < 11
    assert np.array_equal(slots, np.arange(330_000))


def test_similarly_sized_sources_keep_distinct_weights(spark):
    rows = [
        (n, "", source) for n, source in enumerate(Counter(a=1_000, b=1_004).elements())
    ]
    actual = mix_sources(
        make_documents_with_source(spark, rows), temperature=1, block_size=1
    ).collect()
    assert_fair_schedule(actual)
    assert {row.source: row.target_weight for row in actual} == {
        "a": 1_000 / 2_004,
        "b": 1_004 / 2_004,
    }


def test_repeat_schedules_every_document_in_full_blocks_regardless_of_partitioning(
    spark,
):
    actual = mix_sources(
        make_documents_with_source(spark, ROWS), WEIGHTS, block_size=4
    ).collect()
    assert_fair_schedule(actual)
    assert {row.source: row.target_weight for row in actual} == pytest.approx(
        {k: v / 6 for k, v in WEIGHTS.items()}
    )
    assert sorted(row.doc_id for row in actual if row.epoch == 0) == list(range(600))
    assert set(Counter(row.slot for row in actual).values()) == {4}
    assert sort_rows(
        mix_sources(
            make_documents_with_source(spark, ROWS[::-1]).repartition(7),
            WEIGHTS,
            block_size=4,
        ).collect()
    ) == sort_rows(actual)


def test_mixture_without_repeat_stops_at_first_exhausted_source(spark):
    actual = mix_sources(
        make_documents_with_source(spark, ROWS),
        {"big": 1, "mid": 1, "absent": 5},
        block_size=4,
        repeat=False,
    ).collect()
    assert_fair_schedule(actual)
    assert (
        Counter(row.source for row in actual) == {"big": 84, "mid": 80}
        and len({row.doc_id for row in actual}) == 164
    )


def test_blocks_can_be_measured_in_characters(spark):
    actual = mix_sources(
        make_documents_with_source(spark, ROWS),
        WEIGHTS,
        block_size=200,
        size=F.length("text"),
    ).collect()
    assert_fair_schedule(actual)
    spans = sorted(
        (row.position, max(len(row.text), 1)) for row in actual if row.source == "mid"
    )
    assert all(
        start + size == next_start
        for (start, size), (next_start, _) in zip(spans, spans[1:])
    )


def test_weights_and_fairness_hold_with_many_sources(spark):
    sizes = {"large": 16, **{f"site{n}": 1 + n % 4 for n in range(1_200)}}
    rows = [(n, "", source) for n, source in enumerate(Counter(sizes).elements())]
    actual = mix_sources(
        make_documents_with_source(spark, rows), block_size=2
    ).collect()
    assert_fair_schedule(actual)
    total_weight = sum(size**0.5 for size in sizes.values())
    expected = {source: size**0.5 / total_weight for source, size in sizes.items()}
    assert {row.source: row.target_weight for row in actual} == pytest.approx(
        expected, rel=0.01
    )
    assert sorted(row.doc_id for row in actual if row.epoch == 0) == list(
        range(len(rows))
    )


def test_schedules_all_edge_case_rows(spark):
    rows = [(1, "twin", "a")] * 30 + [(None, None, "b")] * 20
    rows += [
        (2, "", None),
        (3, generate_text(1, 99_999), "c"),
        (4, "", "d"),
        (5, "", ""),
    ]
    actual = mix_sources(
        make_documents_with_source(spark, rows), block_size=1
    ).collect()
    assert_fair_schedule(actual)
    assert sort_rows(row[:3] for row in actual if row.epoch == 0) == sort_rows(rows)
    assert sorted(row.slot for row in actual) == list(range(len(actual)))
    assert {(row["a.b"], row.lane) for row in actual} == {("a.b", "lane")}


def test_heavily_duplicated_row_is_distributed_across_tasks_without_changing_schedule(
    spark,
):
    num_duplicates = 4_000
    docs = make_documents_with_source(
        spark, ROWS + [(None, "", "big")] * num_duplicates
    ).select("doc_id", "text", "source")
    expected = mix_sources(docs, WEIGHTS).collect()
    with simulate_cluster(spark):
        actual = (
            mix_sources(docs, WEIGHTS)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_fair_schedule(actual)
    assert sort_rows(row[:-1] for row in actual) == sort_rows(expected)
    duplicates_per_task = Counter(
        row.task for row in actual if row.doc_id is None and row.epoch == 0
    )
    assert (
        duplicates_per_task.total() == num_duplicates
        and max(duplicates_per_task.values()) < 0.6 * num_duplicates
    )


def test_handles_empty_input_and_rejects_invalid_options(spark):
    assert (
        mix_sources(make_documents_with_source(spark, [])).collect()
        == mix_sources(make_documents_with_source(spark, ROWS), {}).collect()
        == []
    )
    for options in [
        {"weights": {"big": -1}},
        {"max_epochs": 0},
        {"weights": WEIGHTS, "max_epochs": 2},
    ]:
        with pytest.raises(ValueError):
            mix_sources(make_documents_with_source(spark, ROWS), **options)


def test_query_on_sample_documents(spark, medium_dir):
    actual = run_source_mixture(spark, medium_dir).collect()
    assert_fair_schedule(actual)
    assert {row.doc_id for row in actual} == set(dict(sample(medium_dir)))
