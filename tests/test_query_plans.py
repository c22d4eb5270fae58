"""Test the physical plan properties that jobs need to scale to large datasets."""

import inspect
import re

import pytest

from tests.builders import fetch, write_landing_file
from tests.compare import JOBS, capture_query_plans, simulate_cluster

TOP_N_JOBS = [
    "champion_stats",
    "player_stats",
    "combat_stats",
    "top_game_versions",
    "value_counts",
]
DECLARATIVE_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("ingest", "reports", "analysis")
    and "out_dir" not in inspect.signature(job).parameters
]


def get_executed_plan(spark, data_dir, name, **options):
    return (
        JOBS[name](spark, data_dir, **options)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("name", DECLARATIVE_JOBS)
def test_plans_have_no_python_udfs_or_cartesian_products(spark, small_dir, name):
    plans = capture_query_plans(spark, lambda: JOBS[name](spark, small_dir))
    with simulate_cluster(spark):
        plans += capture_query_plans(spark, lambda: JOBS[name](spark, small_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("name", TOP_N_JOBS)
def test_top_n_jobs_avoid_global_sort(spark, small_dir, name):
    assert "TakeOrderedAndProject" in get_executed_plan(spark, small_dir, name)


def test_top_n_per_region_applies_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(spark, small_dir, "best_players_by_region"),
    )


@pytest.mark.parametrize(
    "name", ["top_ladder_players", "match_details", "canonical_json"]
)
def test_row_by_row_jobs_do_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in get_executed_plan(spark, small_dir, name)


def test_documents_are_repartitioned_only_with_fewer_files_than_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in range(1, num_cores + 1):
        write_landing_file(tmp_path, "match_documents", [fetch(num_files, "M", "{}")])
        assert (
            "Exchange"
            in get_executed_plan(spark, str(tmp_path), "flatten_participants")
        ) == (num_files < num_cores)


@pytest.mark.parametrize(
    "name",
    ["flatten_participants", "match_dimension", "player_dimension", "team_results"],
)
def test_documents_are_parsed_once(spark, small_dir, name):
    assert get_executed_plan(spark, small_dir, name).count("parseJson") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "ReadSchema: struct<win:boolean>" in get_executed_plan(
        spark, small_dir, "win_distribution"
    )
    assert "body" not in get_executed_plan(spark, small_dir, "crawl_frontier")
    filtered_plan = get_executed_plan(
        spark, small_dir, "filtered_champion_stats", champion="Ana"
    )
    assert "EqualTo(champion,Ana)" in filtered_plan
    assert "EqualTo(game_mode,CLASSIC)" in filtered_plan
