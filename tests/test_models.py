"""Test models and estimates against brute-force NumPy references on sample and adversarial data."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmill.facts_sql import (
    DISTINCT_PARTICIPANTS,
    GAMES,
    MATCH_STARTS,
    PICKS,
    REGION,
)
from matchmill.models import draft, ratings, recommendations
from matchmill.models.playstyles import playstyle_clusters
from matchmill.models.similarity import similar_players
from matchmill.models.strength import fit_bradley_terry, champion_strength
from matchmill.models.win_factors import win_factor_model
from matchmill.sources.schemas import METRICS
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import Warehouse
from tests.builders import make_dataframe, seat
from tests.compare import (
    JOBS,
    answer,
    assert_rows,
    simulate_cluster,
    to_tuples,
    work_done,
)

METRIC_LIST = ", ".join(METRICS)
HUMAN_PICKS_SQL = """(
    SELECT DISTINCT puuid, match_id, champion FROM participants
    WHERE puuid <> 'BOT' AND match_id IS NOT NULL AND champion IS NOT NULL)"""


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request, spark, medium_dir, hostile_dir):
    if request.param == "sample":
        yield medium_dir
    else:
        with simulate_cluster(spark):
            yield hostile_dir


def query_rows(data_dir, query):
    return to_tuples(answer(data_dir, query))


def standardise(values):
    values = np.array(values, float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def roc_area(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_strengths_solve_the_bradley_terry_equations(spark, data_dir):
    champions, games, strength = zip(
        *to_tuples(JOBS["champion_strength"](spark, data_dir))
    )
    assert dict(zip(champions, games)) == dict(
        query_rows(data_dir, f"SELECT champion, count(*) FROM {PICKS} GROUP BY 1")
    )
    wins = np.full((len(champions),) * 2, 0.5)
    strength = np.array(strength)
    matchups_sql = f"""SELECT a.champion, b.champion, count(*) FROM {PICKS} a JOIN {PICKS} b USING (match_id)
                   WHERE a.win AND NOT b.win GROUP BY 1, 2"""
    for winner, loser, count in query_rows(data_dir, matchups_sql):
        wins[champions.index(winner), champions.index(loser)] += count
    np.fill_diagonal(wins, 0)
    expected_wins = (
        (wins + wins.T) * strength[:, None] / np.add.outer(strength, strength)
    ).sum(axis=1)
    assert expected_wins == pytest.approx(wins.sum(axis=1), rel=1e-9)
    assert np.log(strength).mean() == pytest.approx(0, abs=1e-12)


def test_strength_handles_single_and_undefeated_champions(spark):
    assert_rows(
        champion_strength(make_dataframe(spark, "participants", [seat("M", "a")])),
        [("Ana", 1, 1.0)],
    )
    wins_df = spark.createDataFrame(
        [("a", "b", 10**9)], "winner string, loser string, matches long"
    )
    (_, winner_strength), (_, loser_strength) = sorted(
        to_tuples(
            fit_bradley_terry(
                spark.createDataFrame([("a",), ("b",)], ["champion"]), wins_df
            )
        )
    )
    assert winner_strength / loser_strength == pytest.approx(2e9)


def test_strength_fit_does_not_collect_all_champions_to_driver(spark, monkeypatch):
    num_champions, collected_sizes = 1_000, []
    rows = [
        seat(f"M{n}", "p", str(champion_id), win)
        for n in range(1, num_champions)
        for champion_id, win in ((n // 2, True), (n, False))
    ]
    participants_df = make_dataframe(spark, "participants", rows)

    def track_result_size(action):
        def wrapper(self):
            result = action(self)
            collected_sizes.append(len(result))
            return result

        return wrapper

    for method in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(participants_df),
            method,
            track_result_size(getattr(type(participants_df), method)),
        )
    assert champion_strength(participants_df).count() == num_champions
    assert max(collected_sizes) < num_champions / 2


def test_strength_fit_converges_for_five_thousand_champions(spark):
    rng = np.random.default_rng(1)
    num_champions = 5_000
    winners = np.concatenate([np.arange(num_champions), rng.integers(0, 5, 40_000)])
    losers = (winners + rng.integers(1, 20, len(winners))) % num_champions
    matchups = enumerate(zip(winners, losers))
    rows = [
        seat(f"M{n}", "p", f"{champion_id:04d}", win)
        for n, matchup in matchups
        for champion_id, win in zip(matchup, (True, False))
    ]
    strength = np.array(
        [
            row[2]
            for row in sorted(
                to_tuples(
                    champion_strength(make_dataframe(spark, "participants", rows))
                )
            )
        ]
    )
    residuals = strength[losers] / (strength[winners] + strength[losers])
    prior_residuals = [
        (0.5 - own_strength / (own_strength + strength)).sum()
        for own_strength in strength
    ]
    assert (
        np.abs(
            np.bincount(winners, residuals)
            - np.bincount(losers, residuals, num_champions)
            + prior_residuals
        ).max()
        < 1e-5
    )
    assert len(strength) == num_champions and strength.max() > 2


def test_strength_fit_on_sample_data_runs_few_spark_jobs(spark, medium_dir):
    with work_done(spark) as metrics:
        JOBS["champion_strength"](spark, medium_dir).collect()
    assert metrics.jobs < 80


def test_ratings_match_weekly_elo_reference(spark, data_dir, monkeypatch):
    monkeypatch.setattr(ratings, "MAX_ROWS_IN_WINDOW", 20)
    matches_sql = f"""
        SELECT date_trunc('week', start_time), list(DISTINCT puuid) FILTER (win), list(DISTINCT puuid) FILTER (NOT win)
        FROM participants JOIN {MATCH_STARTS} USING (match_id) WHERE puuid IS NOT NULL
        GROUP BY 1, match_id ORDER BY 1"""
    rating = defaultdict(lambda: 1500.0)
    games = Counter()
    for _, weekly_matches in groupby(
        query_rows(data_dir, matches_sql), key=lambda row: row[0]
    ):
        changes = []
        for _, winners, losers in weekly_matches:
            if winners and losers and "BOT" not in winners + losers:
                rating_diff = np.mean([rating[puuid] for puuid in winners]) - np.mean(
                    [rating[puuid] for puuid in losers]
                )
                delta = 16 / (1 + 10 ** (rating_diff / 400))
                changes += [(puuid, delta) for puuid in winners] + [
                    (puuid, -delta) for puuid in losers
                ]
        for puuid, change in changes:
            rating[puuid] += change
            games[puuid] += 1
    assert games
    assert_rows(
        JOBS["weekly_player_ratings"](spark, data_dir),
        [(p, games[p], rating[p]) for p in games],
    )


def test_win_factors_match_l2_regularised_logistic_regression(spark, data_dir):
    complete_rows_sql = f"FROM (SELECT win, {METRIC_LIST} FROM {DISTINCT_PARTICIPANTS}) WHERE COLUMNS(*) IS NOT NULL"
    rows = query_rows(data_dir, complete_rows_sql)
    labels = np.array([row[0] for row in rows])
    features = np.column_stack(
        [standardise([row[1:] for row in rows]), np.ones(len(rows))]
    )
    weights = np.zeros(7)
    ridge = np.diag([0.001] * 6 + [0])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            rows
        ) + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) / len(rows) + ridge @ weights
        )
    terms, coefficients, row_counts = zip(
        *to_tuples(JOBS["win_factor_model"](spark, data_dir))
    )
    assert (terms, set(row_counts)) == ((*METRICS, "intercept"), {len(rows)})
    assert coefficients == pytest.approx(weights, abs=0.001)


def test_win_factors_with_constant_metrics_or_single_class(spark):
    metrics = dict.fromkeys(METRICS, 7)
    participants_df = make_dataframe(
        spark,
        "participants",
        [seat(f"M{n}", "a", win=n > 0, **metrics) for n in range(4)],
    )
    assert [
        row.coefficient for row in win_factor_model(participants_df).collect()
    ] == pytest.approx([0] * 6 + [np.log(3)])
    assert win_factor_model(participants_df.where("win")).isEmpty()


def test_playstyle_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data_dir):
    means_sql = f"""SELECT puuid, count(*), avg(COLUMNS(* EXCLUDE (puuid)))
                FROM (SELECT puuid, {METRIC_LIST} FROM {DISTINCT_PARTICIPANTS}) WHERE COLUMNS(*) IS NOT NULL
                GROUP BY 1 HAVING count(*) >= 5"""
    players = sorted(query_rows(data_dir, means_sql))
    actual = sorted(to_tuples(JOBS["playstyle_clusters"](spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in players]
    points = standardise([row[2:] for row in players])

    def compute_distances(labels):
        _, labels = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
        )
        all_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        return all_distances, all_distances[np.arange(len(points)), labels]

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
        labels = np.linalg.norm(points[:, None] - initial_centroids, axis=2).argmin(
            axis=1
        )
        for _ in range(100):
            labels = compute_distances(labels)[0].argmin(axis=1)
        return (compute_distances(labels)[1] ** 2).sum()

    all_distances, assigned_distances = compute_distances([row[2] for row in actual])
    assert {row[2] for row in actual} == set(range(6))
    assert [row[3] for row in actual] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= all_distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 1.15 * min(
        map(compute_kmeans_inertia, range(10))
    )


def test_playstyles_with_fewer_players_than_clusters(spark):
    rows = [
        seat(f"M{game}", puuid, **dict.fromkeys(METRICS, 1))
        for game in range(5)
        for puuid in "ab"
    ]
    assert_rows(
        playstyle_clusters(make_dataframe(spark, "participants", rows)),
        [("a", 5, 0, 0.0), ("b", 5, 0, 0.0)],
    )


def test_similar_players_approximate_exact_nearest_neighbours(spark, data_dir):
    picks = answer(
        data_dir,
        f"FROM {HUMAN_PICKS_SQL} QUALIFY count(DISTINCT match_id) OVER (PARTITION BY puuid) >= 5",
    )
    profiles = (
        picks.to_pandas().groupby(["puuid", "champion"]).size().unstack(fill_value=0)
    )
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    get_index = profiles.index.get_loc
    actual = sorted(to_tuples(JOBS["similar_players"](spark, data_dir)))
    assert [row[:2] for row in actual] == [
        (puuid, rank) for puuid in profiles.index for rank in range(1, 6)
    ]
    assert len({(puuid, neighbour) for puuid, _, neighbour, _ in actual}) == len(actual)
    similarity = np.array([row[3] for row in actual])
    assert similarity == pytest.approx(
        [
            cosines[get_index(puuid), get_index(neighbour)]
            for puuid, _, neighbour, _ in actual
        ]
    )
    assert (np.diff(similarity.reshape(-1, 5)) <= 0).all()
    assert similarity.sum() >= 0.98 * np.sort(cosines)[:, -5:].sum()


@pytest.mark.parametrize(("players", "neighbours_each"), [(1, 0), (3, 2), (1027, 5)])
def test_identical_profiles_get_expected_neighbour_count(
    spark, players, neighbours_each
):
    rows = [seat(f"M{game}", f"p{n}") for game in range(5) for n in range(players)]
    actual = to_tuples(similar_players(make_dataframe(spark, "participants", rows)))
    assert [row[3] for row in actual] == [1.0] * players * neighbours_each


def test_draft_model_auc_is_comparable_to_smoothed_win_rate_baseline(
    spark, data_dir, tmp_path
):
    matches = query_rows(
        data_dir,
        f"""SELECT match_id, list_sort(list(champion) FILTER (win)) AS w,
                   list_sort(list(champion) FILTER (NOT win)) AS l
            FROM {PICKS} JOIN {MATCH_STARTS} USING (match_id) GROUP BY match_id, start_time
            HAVING len(w) = 5 AND len(l) = 5 AND w <> l ORDER BY start_time, match_id""",
    )
    train_matches = matches[: len(matches) * 4 // 5]
    holdout_matches = sorted(matches[len(matches) * 4 // 5 :])
    wins, losses = (
        Counter(champion for match in train_matches for champion in match[team_index])
        for team_index in (1, 2)
    )

    def score_team(team):
        return sum(
            (wins[champion] + 10) / (wins[champion] + losses[champion] + 20)
            for champion in team
        )

    predictions = sorted(
        to_tuples(JOBS["draft_win_prediction"](spark, data_dir, str(tmp_path)))
    )
    assert [row[:2] for row in predictions] == [
        (match_id, winners < losers) for match_id, winners, losers in holdout_matches
    ]
    _, labels, probabilities = zip(*predictions)
    assert all(0 < probability < 1 for probability in probabilities)
    quality = Warehouse(spark, tmp_path).read(draft.QUALITY_TABLE).first()
    assert (quality.matches, quality.roc_area) == (
        len(predictions),
        pytest.approx(roc_area(probabilities, labels), abs=0.01),
    )
    if len(predictions) >= 400:
        baseline_scores = [
            score_team(min(teams)) - score_team(max(teams))
            for _, *teams in holdout_matches
        ]
        assert quality.roc_area >= roc_area(baseline_scores, labels) - 0.03


def test_holdout_labels_do_not_leak_into_draft_model(spark, small_dir):
    participants_df, headers_df = read_tables(
        spark, small_dir, "participants", "match_headers"
    )
    original_predictions = to_tuples(
        draft.draft_win_prediction(participants_df, headers_df)
    )
    is_holdout = F.col("match_id").isin([row[0] for row in original_predictions])
    result_df = draft.draft_win_prediction(
        participants_df.withColumn("win", F.col("win") != is_holdout), headers_df
    )
    assert_rows(
        result_df,
        [
            (match_id, not a_won, probability)
            for match_id, a_won, probability in original_predictions
        ],
    )


def test_recommendations_use_rarest_of_two_thousand_champions(spark):
    common_picks_df = spark.range(6_000).selectExpr(
        "string(id div 4) AS puuid", "string(id % 2000) AS champion", "1 AS picks"
    )
    rare_picks = [
        ("fan", "rare", 9),
        ("fan", "rarer", 9),
        ("new", "rare", 9),
        ("new", "0", 1),
        ("new", "1", 1),
    ]
    result_df = recommendations.champion_recommendations(
        common_picks_df.union(spark.createDataFrame(rare_picks)), count=3
    )
    assert_rows(
        result_df.where("puuid = 'new'").drop("puuid"),
        [(1, "rarer"), (2, "2"), (3, "3")],
    )


def test_recommendations_are_unplayed_and_no_worse_than_popularity_baseline(
    spark, data_dir, tmp_path
):
    picks_sql = f"SELECT puuid, champion, start_time FROM {HUMAN_PICKS_SQL} JOIN {MATCH_STARTS} USING (match_id)"
    picks = query_rows(data_dir, picks_sql)
    cutoff = max(start for *_, start in picks) - timedelta(days=28)
    train_picks = defaultdict(set)
    holdout_picks = defaultdict(set)
    recommended = defaultdict(list)
    for puuid, champion, start in picks:
        (train_picks if start <= cutoff else holdout_picks)[puuid].add(champion)
    player_counts = Counter(
        champion for pool in train_picks.values() for champion in pool
    )
    popularity_ranking = sorted(
        player_counts, key=lambda champion: (-player_counts[champion], champion)
    )
    unplayed = {
        puuid: [name for name in popularity_ranking if name not in pool]
        for puuid, pool in train_picks.items()
        if len(pool) >= 3
    }

    for puuid, rank, champion in sorted(
        to_tuples(JOBS["champion_recommendations"](spark, data_dir, str(tmp_path)))
    ):
        recommended[puuid].append(champion)
        assert rank == len(set(recommended[puuid])) and champion in unplayed[puuid]
    assert all(
        len(recommended[puuid]) == len(champions[:5])
        for puuid, champions in unplayed.items()
    )
    hits = sum(
        len(holdout_picks[puuid].intersection(champions))
        for puuid, champions in recommended.items()
    )
    assert (
        Warehouse(spark, tmp_path).read(recommendations.QUALITY_TABLE).first().hits
        == hits
    )
    assert hits >= sum(
        len(holdout_picks[puuid].intersection(champions[:5]))
        for puuid, champions in unplayed.items()
    )


def test_approx_active_players_are_close_to_exact_counts(spark, data_dir):
    exact_counts_sql = f"""
        SELECT region, period, period_start, count(DISTINCT puuid)
        FROM (SELECT {REGION} AS region, puuid, unnest(['day', 'week', 'all']) AS period,
                     unnest([start_time::DATE, date_trunc('week', start_time)::DATE, NULL]) AS period_start
              FROM {GAMES})
        GROUP BY ALL"""
    estimates = {
        row[:3]: row[3]
        for row in to_tuples(JOBS["approx_active_players"](spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in query_rows(data_dir, exact_counts_sql)}, rel=0.03
    )


def test_approx_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    groups_sql = """SELECT champion, metric, list_sort(list(value))
                FROM (UNPIVOT participants ON gold_earned, total_damage_to_champions, vision_score
                      INTO NAME metric VALUE value)
                WHERE champion IS NOT NULL GROUP BY ALL"""
    sorted_values_by_group = {
        row[:2]: row[2] for row in query_rows(data_dir, groups_sql)
    }
    for champion, metric, count, *percentiles in to_tuples(
        JOBS["approx_metric_percentiles"](spark, data_dir)
    ):
        values = sorted_values_by_group.pop((champion, metric))
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = int(np.floor((quantile - 0.005) * count))
            max_rank = int(np.ceil((quantile + 0.005) * count))
            assert value in values[max(min_rank - 1, 0) : max_rank]
    assert not sorted_values_by_group
