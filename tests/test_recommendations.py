"""Test champion recommendations against a dense NumPy reference implementation."""

import numpy as np
import pytest

from matchmill.models.recommendations import champion_recommendations
from tests.compare import assert_rows, assert_tables_equal, simulate_cluster, work_done


@pytest.mark.parametrize(
    "large_pools", [[], [65, 140, 148]], ids=["small pools", "large pools"]
)
def test_recommendations_match_dense_reference(spark, large_pools):
    rng = np.random.default_rng(0)
    pool_sizes = [1, 2, 3, *[20] * 60, *large_pools]
    num_champions = 150
    picks = np.zeros((len(pool_sizes), num_champions), int)
    for player, pool_size in enumerate(pool_sizes):
        picks[player, rng.choice(num_champions, pool_size, replace=False)] = (
            rng.integers(1, 30, pool_size)
        )
    weights = np.sqrt(picks)
    player_counts = (picks > 0).sum(axis=0)
    scores = np.round(weights @ (weights.T @ weights / weights.sum(axis=0)[:, None]), 9)
    expected = []
    for player in np.flatnonzero(np.array(pool_sizes) >= 3):
        unplayed = [
            champion
            for champion in np.lexsort((-player_counts, -scores[player]))
            if not picks[player, champion]
        ]
        expected += [
            (f"p{player}", rank, f"{champion:03d}")
            for rank, champion in enumerate(unplayed[:5], 1)
        ]

    rows = [
        (f"p{player}", f"{champion:03d}", int(picks[player, champion]))
        for player, champion in np.argwhere(picks)
    ]
    with simulate_cluster(spark):
        assert_rows(
            champion_recommendations(
                spark.createDataFrame(rows, ["puuid", "champion", "picks"])
            ),
            expected,
        )


def make_four_picks_per_player(spark, num_players, num_champions):
    pick_exprs = (
        f"string(pmod(hash(id), {num_champions})) AS champion",
        "1 + id % 7 AS picks",
    )
    return spark.range(4 * num_players).selectExpr(
        "string(id div 4) AS puuid", *pick_exprs
    )


def test_score_contributions_are_not_shuffled(spark):
    num_players, num_champions = 10_000, 200
    with simulate_cluster(spark), work_done(spark) as metrics:
        assert (
            len(
                champion_recommendations(
                    make_four_picks_per_player(spark, num_players, num_champions)
                ).toArrow()
            )
            == 5 * num_players
        )
    assert metrics.bytes_shuffled < 5 * num_players * num_champions


def test_join_based_and_in_task_recommendations_match(spark, monkeypatch):
    history = make_four_picks_per_player(spark, 60, 150)
    in_task_result = champion_recommendations(history).toArrow()
    monkeypatch.setattr("matchmill.models.recommendations.MAX_NAMES_IN_A_MATRIX", 10)
    assert_tables_equal(champion_recommendations(history), in_task_result)
