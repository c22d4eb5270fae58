"""Test that results stay correct when part of every shuffle is recomputed after simulated executor loss."""

import pytest

from matchmill.operators import joins
from tests.compare import (
    JOBS,
    REFERENCE_SQL,
    answer,
    assert_tables_equal,
    simulate_cluster,
    lose_one_map_output,
)


@pytest.mark.parametrize(
    "name",
    ["data_quality_audit", "match_dimension", "play_sessions", "player_recent_form"],
)
def test_recomputed_tasks_do_not_drop_or_duplicate_rows(
    spark, hostile_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    context = spark.sparkContext._jsc.sc()
    with simulate_cluster(spark):
        result_df = JOBS[name](spark, hostile_dir)
        first_shuffle_id = context.newShuffleId()
        result_df.toArrow()
        count_recomputed = lose_one_map_output(
            context, range(first_shuffle_id, context.newShuffleId())
        )
        assert_tables_equal(result_df, answer(hostile_dir, REFERENCE_SQL[name]))
    assert count_recomputed() > 0
