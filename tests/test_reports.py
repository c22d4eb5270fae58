"""Test the dashboard reports against a small dataset with hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchmill.sources.warehouse import MissingTablesError
from tests.builders import arrow, write_tables
from tests.compare import JOBS, assert_rows, to_tuples

PLAYERS = [("p1",), ("p2",), ("p3",), ("p3",), ("p9",)]
HEADERS = [
    ("EUW1_1", "CLASSIC", "14.1", 1800, 1704067200000),
    ("NA1_2", "ARAM", "14.1", 1200, 1704153599),
    ("jp1_3", "CLASSIC", "14.2", 1500, 1704153600000),
    ("EUW1_5", None, None, None, None),
]
PARTICIPANTS = [
    ("EUW1_1", "p1", "Ana", 10, 2, 5, 12000, 30000, 20, True),
    ("EUW1_1", "p2", "Bo", 3, 4, 1, 9000, 15000, 10, False),
    ("EUW1_1", "p3", "Cy", 1, 0, 14, 7000, 6000, 60, True),
    ("NA1_2", "p1", "Ana", 4, 6, 8, 10000, 20000, 0, False),
    ("NA1_2", "p1", "Ana", 4, 6, 8, 10000, 20000, 0, False),
    ("KR_4", "p4", "Bo", 2, 1, 2, 8000, 11000, 14, None),
]
ANA_COMBAT_STATS = ("Ana", 3, 6.0, 4.67, 7.0, 23333.33, 10666.67, 6.67)
BO_COMBAT_STATS = ("Bo", 2, 2.5, 2.5, 1.5, 13000.0, 8500.0, 12.0)

EXPECTED = [
    ("overview", {}, [(3, 2, 7, 3, 26.67, 42.86)]),
    ("win_distribution", {}, [("true", 2), ("false", 3), (None, 1)]),
    (
        "match_details",
        {},
        [
            (*HEADERS[0][:4], 30.0, datetime(2024, 1, 1)),
            (*HEADERS[1][:4], 20.0, datetime(2024, 1, 1, 23, 59, 59)),
            (*HEADERS[2][:4], 25.0, datetime(2024, 1, 2)),
            (*HEADERS[3][:4], None, None),
        ],
    ),
    ("duration_histogram", {"bins": 2}, [(0, 20.0, 25.0, 1), (1, 25.0, 30.0, 2)]),
    ("game_mode_counts", {}, [("CLASSIC", 2), ("ARAM", 1), (None, 1)]),
    ("top_game_versions", {"top_n": 2}, [("14.1", 2), ("14.2", 1)]),
    ("matches_by_day", {}, [(date(2024, 1, 1), 2), (date(2024, 1, 2), 1), (None, 1)]),
    (
        "champion_stats",
        {"min_games": 1},
        [
            ("Ana", 3, 33.33, 6.0, 4.67, 7.0, 2.79, 10666.67, 23333.33, 6.67),
            ("Bo", 2, 0.0, 2.5, 2.5, 1.5, 1.6, 8500.0, 13000.0, 12.0),
            ("Cy", 1, 100.0, 1.0, 0.0, 14.0, None, 7000.0, 6000.0, 60.0),
        ],
    ),
    (
        "player_stats",
        {"min_games": 2},
        [("p1", 2, 33.33, 18, 14, 21, 2.79, 10666.67, 23333.33, 6.67, "p1...")],
    ),
    ("combat_stats", {"min_games": 1, "top_n": 2}, [ANA_COMBAT_STATS, BO_COMBAT_STATS]),
    (
        "vision_ranking",
        {"min_games": 1, "top_n": 2},
        [(*BO_COMBAT_STATS, 1), (*ANA_COMBAT_STATS, 2)],
    ),
    (
        "duplicate_keys",
        {},
        [("players", 5, 4, 1), ("match_headers", 4, 4, 0), ("participants", 6, 5, 1)],
    ),
    (
        "orphan_rows",
        {},
        [("participants_without_match", 1), ("participants_without_player", 1)],
    ),
    ("participants_per_match", {}, [(1, 1), (2, 1), (3, 1)]),
    (
        "region_summary",
        {},
        [
            ("Europe", 2, 3, 3, 3, 66.67, 30.0),
            ("North America", 1, 2, 1, 1, 0.0, 20.0),
            ("Other", 1, 1, 1, 1, 0.0, None),
        ],
    ),
    (
        "value_counts",
        {"table": "match_headers", "column": "game_mode", "top_n": None},
        [("CLASSIC", 2), ("ARAM", 1)],
    ),
    (
        "filtered_champion_stats",
        {"region": None, "game_mode": "ARAM", "puuid": "p1", "min_games": 1},
        [("Ana", 2, 1, 0.0, 2.0, 20000.0)],
    ),
    (
        "filtered_champion_stats",
        {"region": "Other", "game_mode": None, "champion": "Bo", "min_games": 1},
        [("Bo", 1, 1, 0.0, 4.0, 11000.0)],
    ),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path, players=PLAYERS, match_headers=HEADERS, participants=PARTICIPANTS
    )


@pytest.mark.parametrize(
    ("name", "options", "expected"), EXPECTED, ids=[case[0] for case in EXPECTED]
)
def test_report(spark, data_dir, name, options, expected):
    assert_rows(JOBS[name](spark, data_dir, **options), expected, ordered=True)


def test_histogram_of_equal_durations_has_one_bin(spark, tmp_path):
    data_dir = write_tables(tmp_path, match_headers=HEADERS[:1] * 3)
    assert_rows(JOBS["duration_histogram"](spark, data_dir), [(0, 30.0, 30.0, 3)])


@pytest.mark.parametrize(("rows", "expected_count"), [(4, 4), (10, 6)])
def test_preview_returns_subset_of_table_rows(spark, data_dir, rows, expected_count):
    preview_rows = to_tuples(JOBS["table_preview"](spark, data_dir, rows=rows))
    assert len(preview_rows) == expected_count
    assert Counter(preview_rows) <= Counter(PARTICIPANTS)


def test_unknown_region_raises_error(spark, data_dir):
    with pytest.raises(ValueError, match="Europe"):
        JOBS["filtered_champion_stats"](spark, data_dir, region="EUW1")


@pytest.mark.parametrize("name", ["table_profile", "dashboard_refresh", "overview"])
def test_error_lists_all_missing_tables(spark, tmp_path, name):
    with pytest.raises(MissingTablesError, match="players, participants"):
        JOBS[name](spark, write_tables(tmp_path, match_headers=HEADERS))


def test_reads_files_with_short_column_names_and_float_counts(spark, tmp_path):
    table = arrow("participants_extract", PARTICIPANTS)
    pq.write_table(
        table.set_column(3, "kills", table["kills"].cast(pa.float64())),
        tmp_path / "participants.parquet",
    )
    stats_df = JOBS["player_stats"](spark, str(tmp_path), min_games=2)
    assert dict(stats_df.dtypes)["kills"] == "bigint"
    assert_rows(stats_df.select("kills", "avg_gold"), [(18, 10666.67)])


def test_missing_column_raises_error_instead_of_filling_nulls(spark, tmp_path):
    pq.write_table(
        arrow("participants", PARTICIPANTS).drop(["deaths"]),
        tmp_path / "participants.parquet",
    )
    with pytest.raises(ValueError, match="deaths"):
        JOBS["champion_stats"](spark, str(tmp_path))
