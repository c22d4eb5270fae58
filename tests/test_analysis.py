"""Test analysis jobs on small inputs with hand-computed results, covering ties, nulls and threshold boundaries."""

import json
from datetime import date

from pyspark.sql import functions as F

from matchmill.analysis.metrics import (
    fit_damage_gold_regression,
    metric_win_correlation,
)
from matchmill.sources.schemas import METRICS
from tests.builders import body, fetch, header, ladder, naive_timestamp, seat
from tests.compare import assert_rows, simulate_cluster


def match(match_id, winners, losers=""):
    """Build one participant row per letter, using the letter as both player ID and champion name."""
    return [
        seat(match_id, name, name, win)
        for win, team in ((True, winners), (False, losers))
        for name in team
    ]


def test_retention_weeks_start_at_midnight_on_monday(run):
    headers = [
        header("sun", days=7, seconds=-1),
        header("mon", days=7),
        header("later", days=21),
    ]
    participants = (
        match("sun", "ab") * 2
        + match("mon", "ac")
        + match("later", "b")
        + match("no start", "d")
    )
    first_week = date(2025, 3, 3)
    second_week = date(2025, 3, 10)
    assert_rows(
        run("weekly_retention", participants=participants, match_headers=headers),
        [
            (first_week, 0, 2, 2, 100.0),
            (first_week, 1, 1, 2, 50.0),
            (first_week, 3, 1, 2, 50.0),
            (second_week, 0, 1, 1, 100.0),
        ],
    )


def test_top_champions_limits_to_ten_and_breaks_ties_by_name(run):
    participants = match("euw1_1", "kjihgfedcba") * 2 + [
        seat("EUW1_2", "x", "k", None),
        seat(None, "x", "a"),
    ]
    participants += [seat(f"X{n}", "x", "a") for n in range(4)]
    tied = [
        ("Europe", rank, name, 1, 100 / 12, 6.25, 100.0)
        for rank, name in enumerate("bcdefghi", 3)
    ]
    leaders = [
        ("Europe", 1, "k", 2, 100 / 6, 12.5, 50.0),
        ("Europe", 2, "a", 1, 100 / 12, 31.25, 100.0),
    ]
    other_region = ("Other", 1, "a", 4, 100.0, 31.25, 100.0)
    assert_rows(
        run("region_top_champions", participants=participants),
        [*leaders, *tied, other_region],
    )


def test_patch_versions_are_ordered_numerically(run):
    versions = [
        ("M1", "31.9.1"),
        ("M1", "31.10"),
        ("M2", "31.10.5"),
        ("M3", "31.10"),
        ("M4", "31.x"),
    ]
    headers = [(match_id, None, version) for match_id, version in versions]
    participants = (
        match("M1", "a")
        + match("M2", "a", "a")
        + match("M3", "", "b")
        + match("M4", "a")
    )
    assert_rows(
        run("champion_patch_trends", participants=participants, match_headers=headers),
        [
            (31, 9, "a", 1, 100.0, 100.0, None, None),
            (31, 10, "a", 2, 50.0, 50.0, -50.0, -50.0),
            (31, 10, "b", 1, 50.0, 0.0, None, None),
        ],
    )


def test_duration_buckets_include_lower_bound_and_last_is_unbounded(run):
    durations = [
        ("M1", 599),
        ("M2", 10),
        ("M2", 600),
        ("M3", 2400),
        ("M4", 9000),
        ("M5", 0),
    ]
    headers = [(match_id, None, None, seconds) for match_id, seconds in durations]
    participants = (
        match("M1", "a")
        + match("M2", "", "a")
        + match("M3", "a")
        + match("M4", "", "a")
        + match("M5", "a")
    )
    assert_rows(
        run(
            "champion_win_rate_by_length",
            participants=participants,
            match_headers=headers,
        ),
        [
            ("a", 0, 1, 1, 100.0, 50.0),
            ("a", 10, 1, 0, 0.0, 50.0),
            ("a", 40, 2, 1, 50.0, 50.0),
        ],
    )


def test_champion_bans_are_counted_once_per_match(run):
    teams_by_match = {
        "M1": [{"bans": ["a", "b"]}, {"bans": ["a", None]}],
        "M2": [None, {"bans": ["a"]}],
        "M3": [{}],
        "M4": None,
    }
    headers = [
        {"match_id": match_id, "teams": teams}
        for match_id, teams in teams_by_match.items()
    ]
    assert_rows(
        run("champion_ban_rates", match_headers_extract=headers * 2),
        [("a", 2, 100.0), ("b", 1, 50.0)],
    )


def test_item_win_rates_include_rare_items(run):
    participants = [
        seat("M1", "p", item_ids=[1, 1, 2]),
        seat("M1", "q", "Bo", None, item_ids=[1, None]),
        seat("M2", "p"),
    ]
    assert_rows(
        run("item_win_rates", participants_extract=participants * 2),
        [(1, 2, 2, 50.0), (2, 1, 1, 100.0)],
    )


def test_matchups_and_synergy_require_ten_games(run):
    participants = [row for n in range(7) for row in match(f"W{n}", "ab", "cd")] * 2
    participants += (
        match("L1", "cd", "ab")
        + match("L2", "cd", "ab")
        + match("L3", "c", "ab")
        + match("alone", "a")
    )
    assert_rows(
        run("champion_matchups", participants=participants),
        [
            ("a", "c", 10, 7, 70.0),
            ("b", "c", 10, 7, 70.0),
            ("c", "a", 10, 3, 30.0),
            ("c", "b", 10, 3, 30.0),
        ],
    )
    assert_rows(
        run("champion_synergy", participants=participants),
        [("a", "b", 10, 7, 70.0, (800 / 11 + 70) / 2)],
    )


def test_frequent_team_cores_require_three_full_teams(run):
    participants = (
        match("M1", "abcde", "abcde")
        + match("M2", "abcdf", "abcd")
        + match("M3", "abcxy", "abcdeg")
    )
    min_support_cores = [
        (*core, None, None, 3, 3, 200 / 3) for core in ("abd", "acd", "bcd")
    ] + [(*"abcd", None, 4, 3, 200 / 3)]
    assert_rows(
        run("frequent_team_cores", participants=participants),
        [(*"abc", None, None, 3, 4, 75.0), *min_support_cores],
    )


def test_tied_players_share_rank_and_snapshots_are_ordered_by_time(run):
    ladders = [
        ladder(1, [("a", 5), ("b", 9), ("c", 9)], days=1),
        ladder(2, [("a", 1), ("a", 7), ("b", None)]),
    ]
    assert_rows(
        run("ladder_movement", ladders=ladders).drop("region", "queue", "fetched_at"),
        [
            (2, "a", 7, 1, None, None, naive_timestamp(days=1)),
            (1, "a", 5, 3, -2, 2, None),
            (1, "b", 9, 1, None, None, None),
            (1, "c", 9, 1, None, None, None),
        ],
    )


def test_as_of_join_includes_snapshot_at_exact_match_start(run):
    ladders = [
        ladder(1, [("a", 10)]),
        ladder(2, [("a", 8)]),
        ladder(3, [("a", 99), ("b", 99)], microseconds=1),
    ]
    ladders += [ladder(4, [("b", 99)], queue="FLEX"), ladder(5, [("c", 3)], days=-400)]
    assert_rows(
        run(
            "points_at_match_time",
            ladders=ladders,
            participants=match("M", "abc"),
            match_headers=[header("M")],
        ),
        [
            ("a", "M", naive_timestamp(), 8, naive_timestamp()),
            ("b", "M", naive_timestamp(), None, None),
            ("c", "M", naive_timestamp(), 3, naive_timestamp(days=-400)),
        ],
    )


def test_metric_win_correlation(run):
    values = [
        (True, 4, 1),
        (True, 2, None),
        (False, 2, None),
        (False, 0, None),
        (None, 99, 1),
    ]
    participants = [
        seat("M", "p", win=win, kills=kills, deaths=deaths, assists=7)
        for win, kills, deaths in values
    ]
    null_metrics = [(metric, 0, None, None, None) for metric in METRICS[3:]]
    assert_rows(
        run("metric_win_correlation", participants=participants + participants[:1]),
        [
            ("kills", 4, 3.0, 1.0, 0.5**0.5),
            ("deaths", 1, 1.0, None, None),
            ("assists", 4, 7.0, 7.0, None),
            *null_metrics,
        ],
    )


def test_zero_variance_returns_null_instead_of_rounding_noise(spark):
    row_id = F.col("id")
    df = spark.range(0, 40_009, 1, 13).select(
        row_id, (row_id % 3 == 0).alias("win"), (row_id % 40).alias("champion")
    )
    constant_metrics_df = df.withColumns(
        dict(zip(METRICS, map(F.lit, [12_345, 7, 99_991, 3, 10**9 + 7, 1_001])))
    )
    constant = 12_345 + 977 * F.col("champion")

    def fit_regression(gold, damage):
        fitted_df = fit_damage_gold_regression(
            df.withColumns({"gold_earned": gold, "total_damage_to_champions": damage})
        )
        return fitted_df.select(
            F.round("slope", 9),
            F.round(F.col("intercept") - constant, 5),
            F.round("r_squared", 9),
        )

    with simulate_cluster(spark):
        assert_rows(
            metric_win_correlation(constant_metrics_df).select("correlation"),
            [(None,)] * 6,
        )
        assert_rows(fit_regression(constant, row_id), [(None, None, None)] * 40)
        assert_rows(fit_regression(row_id, constant), [(0.0, 0.0, None)] * 40)
        assert_rows(
            fit_regression(row_id, constant + 2 * row_id), [(2.0, 0.0, 1.0)] * 40
        )


def test_outliers_require_ten_rows_and_lie_strictly_outside_iqr_bounds(run):
    damage_by_champion = {
        "Ana": [69, 70, 100, 101, 102, 103, 104, 110, 140, 141],
        "Few": [1] * 8 + [999],
    }
    participants = [
        seat("M", f"p{n}", champion, total_damage_to_champions=value)
        for champion, values in damage_by_champion.items()
        for n, value in enumerate(values)
    ]
    expected = [("M", "p0", "Ana", 69, 100, 110), ("M", "p9", "Ana", 141, 100, 110)]
    assert_rows(run("performance_outliers", participants=participants * 2), expected)


def test_best_players_require_five_games_and_nonzero_deaths(run):
    players = [
        ("b", 5, 2, 1),
        ("a", 5, 4, 2),
        ("c", 6, 9, 1),
        ("few", 4, 99, 1),
        ("immortal", 5, 99, 0),
    ]
    participants = [
        seat(f"JP1_{n}", puuid, win=n < 3, kills=kills, deaths=deaths)
        for puuid, games, kills, deaths in players
        for n in range(games)
    ]
    assert_rows(
        run("best_players_by_region", participants=participants + participants[:1]),
        [
            ("Japan", 1, "c", 6, 9.0, 50.0),
            ("Japan", 2, "a", 5, 2.0, 60.0),
            ("Japan", 3, "b", 5, 2.0, 60.0),
        ],
    )


def test_main_champion_ties_are_broken_by_code_point(run):
    participants = [
        seat(f"M{n}", "p", champion)
        for n, champion in enumerate(["ana", "ana", "Zed", "Zed", "Zed ", None])
    ]
    assert_rows(
        run("player_champion_pool", participants=participants + participants[:1]),
        [("p", 5, 3, "Zed", 40.0)],
    )


def test_role_distribution_uses_first_document_per_match(run):
    participants = [
        {
            "championName": "Ana",
            "teamPosition": "TOP",
            "win": True,
            "totalMinionsKilled": 10,
        },
        {
            "championName": "Ana",
            "teamPosition": "",
            "win": "true",
            "totalMinionsKilled": "5",
        },
        {"championName": "Ana", "teamPosition": 7},
        {"championName": "Ana", "win": True},
        {"teamPosition": "TOP"},
    ]
    documents = [
        fetch(1, "M", body("M", participants)),
        fetch(2, "M", body("M", participants[:1])),
    ]
    expected = [
        ("Ana", "TOP", 1, 25.0, 100.0, 10.0),
        ("Ana", "NONE", 3, 75.0, 100 / 3, None),
    ]
    assert_rows(run("role_distribution", match_documents=documents), expected)


def test_team_counts_as_winner_if_any_player_won(run):
    first_match = [
        {"teamId": 100, "win": True, "kills": 3, "goldEarned": 10},
        {"teamId": 100, "win": False, "kills": "9"},
    ]
    second_match = [{"teamId": 100, "kills": 2}, {"teamId": "200", "win": True}]
    documents = [
        fetch(1, "NA1_1", body("NA1_1", first_match)),
        fetch(2, "NA1_2", body("NA1_2", second_match, gameMode=5)),
    ]
    assert_rows(
        run("team_results", match_documents=documents),
        [("North America", None, 100, 2, 1, 50.0, 2.5, 5.0)],
    )


def test_objectives_allow_any_name_but_require_integer_kills(run):
    teams = [
        {
            "win": True,
            "objectives": {"tower": {"kills": 2}, "a.b": {"kills": 1, "first": True}},
        },
        {
            "win": False,
            "objectives": {
                "tower": {"kills": 2, "first": "true"},
                "baron": {"kills": "1"},
            },
        },
        {"win": None, "objectives": {"tower": {"kills": 2}}},
    ]
    documents = [
        fetch(1, "M", body("M", [], teams=teams)),
        fetch(2, "N", json.dumps({"info": {"teams": teams}})),
    ]
    expected = [("tower", 2, False, 2, 1, 50.0), ("a.b", 1, True, 1, 1, 100.0)]
    assert_rows(run("objective_win_rates", match_documents=documents), expected)


def test_gold_leads_are_rounded_down_and_require_two_full_teams(run):
    def make_match(gold_lead, num_players=10):
        return [
            seat(
                f"M{gold_lead}",
                f"p{n}",
                win=n < 5,
                gold_earned=5_000 + gold_lead * (n == 0),
            )
            for n in range(num_players)
        ]

    participants = (
        make_match(999) * 2
        + make_match(1_000)
        + make_match(-1_999)
        + make_match(0)
        + make_match(5, num_players=9)
    )
    assert_rows(
        run("gold_lead_win_rate", participants=participants),
        [(0, 1, 1, 100.0), (1_000, 2, 1, 50.0)],
    )


def test_recent_form_uses_ten_game_window_and_streaks_break_time_ties_by_match_id(run):
    outcomes = [
        True,
        True,
        True,
        False,
        None,
        True,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    tables = {
        "match_headers": [header(f"M{n:02d}", days=n // 2) for n in range(12)],
        "participants": [
            seat(f"M{n:02d}", "p", win=win) for n, win in enumerate(outcomes)
        ]
        + match("M00", "", "pq"),
    }
    recent_form_df = (
        run("player_recent_form", **tables)
        .filter("game_number >= 10")
        .drop("puuid", "start_time")
    )
    expected = [
        ("M09", 10, False, 40.0, 40.0),
        ("M10", 11, True, 40.0, 500 / 11),
        ("M11", 12, True, 40.0, 50.0),
    ]
    assert_rows(recent_form_df, expected)
    assert_rows(
        run("player_streaks", **tables), [("p", 12, 3, 4, 2), ("q", 1, 0, 1, -1)]
    )


def test_gap_of_exactly_ninety_minutes_continues_session(run):
    headers = [
        header("M1"),
        header("M2", minutes=90),
        header("M3", minutes=180, milliseconds=1),
    ]
    participants = match("M1", "p") + match("M2", "", "p") + match("M3", "p")
    second_session_start = naive_timestamp(minutes=180, milliseconds=1)
    assert_rows(
        run("play_sessions", participants=participants * 2, match_headers=headers),
        [
            ("p", 1, naive_timestamp(), naive_timestamp(minutes=90), 2, 1),
            ("p", 2, second_session_start, second_session_start, 1, 1),
        ],
    )


def test_scoreboard_filters_select_whole_teams(run):
    participants = [
        seat("JP1_1", "p", "Bo", team_id=100, gold=7, kills=1),
        seat("JP1_1", "q", "Ana", False, team_id=100, gold=3),
        seat("JP1_1", "r", None, None, team_id=200, gold=4),
        seat("JP1_1", "s", gold=99),
        seat("NA1_2", "p", team_id=100),
    ] * 2
    japan_team = ("JP1_1", 100, 2, "Ana|Bo", True, 1, 0, 0, 10, 0, 0, 6)
    team_without_opponent = ("NA1_2", 100, 1, "Ana", True, 0, 0, 0, 0, 0, 0, None)
    assert_rows(
        run("team_scoreboards", participants_extract=participants),
        [japan_team, team_without_opponent],
    )
    assert_rows(
        run(
            "team_scoreboards",
            {"champion": "Ana", "region": "Japan"},
            participants_extract=participants,
        ),
        [japan_team],
    )
    assert_rows(
        run(
            "team_scoreboards",
            {"team_id": None, "puuid": "r"},
            participants_extract=participants,
        ),
        [("JP1_1", 200, 1, "", False, 0, 0, 0, 4, 0, 0, -6)],
    )
