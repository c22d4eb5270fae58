"""Test that skewed match IDs with many champions are split into slices without changing results."""

import pytest
from pyspark.sql import functions as F

from matchmill import facts
from tests.builders import header, seat, write_tables
from tests.compare import (
    JOBS,
    REFERENCE_SQL,
    answer,
    assert_tables_equal,
    simulate_cluster,
)

LINEUP_JOBS = [
    "champion_matchups",
    "champion_synergy",
    "frequent_team_cores",
    "champion_patch_trends",
    "champion_win_rate_by_length",
]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write ten matches of each kind: two oversized teams, one regular and one oversized, and two regular."""
    lineups = [
        (range(40), range(30, 60)),
        (range(5), range(3, 50)),
        (range(5, 10), range(5)),
    ] * 10
    rows = [
        seat(f"M{match_index}", "p", f"name{champion_id}", win)
        for match_index, teams in enumerate(lineups)
        for champion_ids, win in zip(teams, (True, False))
        for champion_id in champion_ids
    ]
    headers = [header(f"M{match_index}") for match_index in range(len(lineups))]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), participants=rows * 2, match_headers=headers
    )


@pytest.mark.parametrize("name", LINEUP_JOBS)
def test_splitting_skewed_matches_preserves_results(
    spark, crowded_dir, monkeypatch, name
):
    monkeypatch.setattr(facts, "NAMES_PER_SLICE", facts.SAMPLED_PER_SLICE)
    expected = answer(crowded_dir, REFERENCE_SQL[name])
    assert len(expected) > 0
    with simulate_cluster(spark):
        assert_tables_equal(JOBS[name](spark, crowded_dir), expected)


def test_lineup_array_size_is_bounded_for_skewed_match(spark):
    num_champions = 50_000
    lineups_df = facts.build_lineups(
        spark.range(num_champions).selectExpr(
            "'M' AS match_id", "string(id) AS champion", "id < 3 AS win"
        )
    )
    sizes = [
        row[0]
        for row in lineups_df.select(F.size("winners") + F.size("losers")).collect()
    ]
    assert sum(sizes) == num_champions and max(sizes) < 2 * facts.NAMES_PER_SLICE
    assert tuple(
        facts.count_head_to_head_wins(lineups_df)
        .agg(F.count("*"), F.max("matches"))
        .first()
    ) == (3 * (num_champions - 3), 1)


def test_regular_matches_are_paired_without_a_join(spark, crowded_dir):
    assert (
        "Join"
        not in JOBS["champion_matchups"](spark, crowded_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
