"""Compare every job that has a reference SQL query against DuckDB on sample, adversarial and empty data."""

import pytest

from matchmill.operators import joins
from matchmill.sources.schemas import STORED_TABLES
from tests.compare import (
    JOBS,
    REFERENCE_SQL,
    answer,
    assert_tables_equal,
    simulate_cluster,
)

ORDERED_JOBS = {
    "champion_stats",
    "combat_stats",
    "duration_histogram",
    "game_mode_counts",
    "matches_by_day",
    "participants_per_match",
    "player_stats",
    "region_match_counts",
    "region_summary",
    "top_game_versions",
    "value_counts",
    "vision_ranking",
    "win_distribution",
}
ONE_ROW_PER_TABLE = {"compact_stored_tables"}


def check(spark, job_name, data_dir):
    expected = answer(data_dir, REFERENCE_SQL[job_name])
    assert_tables_equal(
        JOBS[job_name](spark, data_dir), expected, ordered=job_name in ORDERED_JOBS
    )
    return len(expected)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_sample_data(spark, medium_dir, name):
    assert check(spark, name, medium_dir) > 0


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_adversarial_data_in_many_partitions(spark, hostile_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with simulate_cluster(spark):
        assert check(spark, name, hostile_dir) > 0


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_dir, name):
    if name in REFERENCE_SQL:
        check(spark, name, empty_dir)
    else:
        assert JOBS[name](spark, empty_dir).count() == len(STORED_TABLES) * (
            name in ONE_ROW_PER_TABLE
        )
