import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matchmill.network import reach
from matchmill.network.groups import (
    _find_connected_groups,
    player_communities,
    premade_groups,
)
from matchmill.network.links import (
    MAX_REGULAR_MATCH_ROWS,
    build_teammate_edges,
    build_teammate_network,
)
from matchmill.network.reach import crawl_reach
from matchmill.operators import components, modularity
from matchmill.sources.scratch import staged
from matchmill.sources.tables import read_table
from tests.builders import make_dataframe, ladder, seat
from tests.compare import (
    JOBS,
    assert_rows,
    assert_tables_equal,
    simulate_cluster,
    to_tuples,
)


def brute_force_edges(participants, min_matches=3):
    teams = defaultdict(set)
    shared_matches = defaultdict(set)
    for row in to_tuples(participants.select("match_id", "win", "puuid")):
        if None not in row and row[2] != "BOT":
            teams[row[:2]].add(row[2])
    for (match_id, _), team in teams.items():
        for pair in combinations(sorted(team), 2):
            shared_matches[pair].add(match_id)
    return [
        (*pair, len(matches))
        for pair, matches in shared_matches.items()
        if len(matches) >= min_matches
    ]


def make_three_shared_matches(*players):
    return [seat(f"{players}-{game}", puuid) for game in range(3) for puuid in players]


@pytest.mark.parametrize("min_matches", [1, 3, 5])
def test_edges_are_exact_with_oversized_matches(spark, hostile_dir, min_matches):
    participants = read_table(spark, hostile_dir, "participants")
    assert_rows(
        build_teammate_edges(participants, min_matches),
        brute_force_edges(participants, min_matches),
    )


@pytest.mark.parametrize("oversized", [1, 2, 4])
def test_edges_are_exact_when_few_pairs_reach_min_matches(spark, oversized):
    rng = random.Random(oversized)
    sizes = [MAX_REGULAR_MATCH_ROWS + 1] * oversized + [6] * 150
    rows = [
        seat(f"M{match_index}", f"p{rng.randrange(40)}", win=rng.random() < 0.6)
        for match_index, size in enumerate(sizes)
        for _ in range(size)
    ]
    participants = make_dataframe(spark, "participants", rows)
    assert_rows(build_teammate_edges(participants), brute_force_edges(participants))


def test_two_oversized_matches_count_toward_edges_without_pair_expansion(spark):
    """Expanding these matches into player pairs would produce ten billion rows."""
    oversized_df = spark.range(200_000).select(
        (F.col("id") % 2).cast("string").alias("match_id"),
        F.floor(F.col("id") / 2).cast("string").alias("puuid"),
        F.lit(True).alias("win"),
    )
    regular_df = make_dataframe(
        spark,
        "participants",
        [seat("small", puuid) for puuid in ("7", "8", "outsider")],
    )
    assert_rows(
        build_teammate_edges(
            regular_df.unionByName(oversized_df, allowMissingColumns=True)
        ),
        [("7", "8", 3)],
    )


def test_oversized_match_does_not_stage_every_one_off_pair(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        "matchmill.network.links.staged",
        lambda df: staged_dfs.append(staged(df)) or staged_dfs[-1],
    )
    rows = [seat(f"M{n // 5}", f"p{n}") for n in range(5_000)] + [
        seat("again", "p0"),
        seat("again", "p1"),
    ]
    rows += [
        seat("giant", f"p{n}") for n in range(MAX_REGULAR_MATCH_ROWS + 1)
    ] + make_three_shared_matches("a", "b")
    assert_rows(
        build_teammate_edges(make_dataframe(spark, "participants", rows)),
        [("a", "b", 3), ("p0", "p1", 3)],
    )
    assert max(df.count() for df in staged_dfs) < 500


def test_groups_are_connected_components_of_pairs_with_three_shared_matches(run):
    two_matches = [
        row
        for row in make_three_shared_matches("c", "twice")
        if not row["match_id"].endswith("2")
    ]
    opponents = [
        seat(f"R{n}", puuid, win=puuid == "a")
        for n in range(3)
        for puuid in ("a", "rival")
    ]
    rows = (
        make_three_shared_matches("b", "a") * 2
        + make_three_shared_matches("b", "c")
        + make_three_shared_matches("c", "BOT")
        + make_three_shared_matches("BOT", "y", "Z")
        + two_matches * 2
        + opponents
    )
    expected = [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("y", "Z", 2, 1),
        ("Z", "Z", 2, 1),
    ]
    assert_rows(run("premade_groups", participants=rows), expected)


def test_groups_and_communities_handle_100k_players_sharing_three_matches(spark):
    oversized_df = spark.range(300_000).selectExpr(
        "string(id % 3) AS match_id", "string(id div 3) AS puuid", "true AS win"
    )
    participants = make_dataframe(
        spark, "participants", make_three_shared_matches("7", "8", "outsider")
    ).unionByName(oversized_df, allowMissingColumns=True)
    result = (
        premade_groups(participants)
        .groupBy("group_id", "group_size", "partners")
        .count()
    )
    assert_rows(
        result,
        [
            ("0", 100_001, 99_999, 99_998),
            ("0", 100_001, 100_000, 2),
            ("0", 100_001, 2, 1),
        ],
    )
    assert_rows(
        player_communities(participants)
        .groupBy("community_id", "inside_share")
        .count(),
        [("0", 100.0, 100_001)],
    )


def test_edges_and_groups_are_exact_when_classes_span_many_slices(spark, monkeypatch):
    monkeypatch.setattr("matchmill.network.links.CLASSES_PER_SLICE", 5)
    rng = random.Random(1)
    rows = [
        seat(f"M{n % 9}", f"p{rng.randrange(230)}", win=rng.random() < 0.5)
        for n in range(9 * 70)
    ]
    participants = make_dataframe(spark, "participants", rows)
    expected, groups, degrees = brute_force_edges(participants), {}, Counter()
    for *pair, _ in expected:
        degrees.update(pair)
        merged_group = set(pair).union(*(groups.get(puuid, ()) for puuid in pair))
        groups |= dict.fromkeys(merged_group, merged_group)
    assert len(set(map(min, groups.values()))) == 3
    assert_rows(build_teammate_edges(participants), expected)
    assert_rows(
        premade_groups(participants),
        [(p, min(groups[p]), len(groups[p]), degrees[p]) for p in groups],
    )


def test_edges_of_20k_distinct_teammates_are_not_materialized(spark):
    """All players share three matches, giving 200 million edges; each has two more for their grid row and column."""
    match_id_expr = "explode(array('A', 'B', 'C', concat('row', id div 100), concat('column', id % 100))) AS match_id"
    participants = spark.range(20_000).selectExpr(
        match_id_expr, "string(id) AS puuid", "true AS win"
    )
    network = build_teammate_network(participants, summed=True)
    assert (
        network.twins.select("representative").distinct().count() == 20_000
        and network.crowds.count() < 500_000
    )
    assert_rows(
        _find_connected_groups(network).groupBy("group_size", "partners").count(),
        [(20_000, 19_999, 20_000)],
    )


def test_connected_components_converge_in_few_passes_on_chains_and_stars(
    spark, monkeypatch
):
    node = F.col("id")
    chain = spark.range(3000).select(node.alias("node"), (node + 1).alias("neighbour"))
    star = spark.range(5000, 6500).select(
        node.alias("node"), F.lit(-1).alias("neighbour")
    )
    passes, original_compose = [], components.composed
    monkeypatch.setattr(
        components,
        "composed",
        lambda mappings: passes.extend(mappings) or original_compose(mappings),
    )
    with simulate_cluster(spark):
        labels = components.connected_components(chain.union(star), edges_per_chunk=100)
        assert_rows(
            labels.groupBy("label").agg(F.min("node"), F.count("*")).drop("label"),
            [(0, 3001), (-1, 1501)],
        )
    assert 1 < len(passes) < 16


def test_reach_follows_chains_but_excludes_bots(spark):
    chain = [
        seat(f"M{step}", f"p{step + side}", win=bool(side))
        for step in range(5)
        for side in (0, 1)
    ]
    participants = make_dataframe(
        spark,
        "participants",
        [*chain, seat("M0", "BOT"), seat("far", "BOT"), seat("far", "alone")],
    )
    ladders = make_dataframe(
        spark,
        "ladders",
        [
            ladder(1, [("p1", None), ("idle", 1)]),
            ladder(2, [("alone", 1)], queue="FLEX"),
        ],
    )
    assert_rows(
        crawl_reach(participants, ladders),
        [*[(f"p{n}", abs(n - 1)) for n in range(6)], ("alone", None)],
    )


@pytest.mark.parametrize(("length", "small_piece"), [(500, 100_000), (7, 8)])
def test_reach_completes_long_chains_per_component(
    spark, monkeypatch, length, small_piece
):
    monkeypatch.setattr(reach, "STEPS_BETWEEN_SPLITS", 2)
    monkeypatch.setattr(reach, "MAX_SEATS_IN_SMALL_PIECE", small_piece)
    chain = [
        seat(f"{step}", f"{step + side}") for step in range(length) for side in (0, 1)
    ]
    ring = [
        seat(f"ring{step}", f"r{(step + side) % 9}")
        for step in range(9)
        for side in (0, 1)
    ]
    participants = make_dataframe(
        spark, "participants", [*chain, *chain, *ring, seat("island", "alone")]
    )
    expected = [(f"{n}", n) for n in range(length + 1)] + [
        (f"r{n}", min(n, 9 - n)) for n in range(9)
    ]
    result = crawl_reach(
        participants,
        make_dataframe(spark, "ladders", [ladder(1, [("0", 1), ("r0", 1)])]),
    )
    assert_rows(result, [*expected, ("alone", None)])


def test_communities_recover_planted_cliques_without_splitting_small_groups(spark):
    cliques = [[f"c{clique}-{member}" for member in range(5)] for clique in range(8)]
    rows = [row for clique in cliques for row in make_three_shared_matches(*clique)]
    rows += [
        row
        for index, clique in enumerate(cliques)
        for row in make_three_shared_matches(clique[0], cliques[index - 1][1])
    ]
    rows += [
        row
        for step in range(5)
        for row in make_three_shared_matches(f"path{step}", f"path{step + 1}")
    ]
    result = player_communities(make_dataframe(spark, "participants", rows)).select(
        "puuid", "community_id", "group_size"
    )
    expected = [(member, clique[0], 40) for clique in cliques for member in clique]
    assert_rows(result, expected + [(f"path{step}", "path0", 6) for step in range(6)])


def test_communities_split_large_groups_and_keep_most_edge_weight_internal(
    spark, medium_dir
):
    rows_by_puuid = {
        row.puuid: row
        for row in JOBS["player_communities"](spark, medium_dir).collect()
    }
    internal_weight = Counter()
    total_weight = Counter()
    edges = brute_force_edges(read_table(spark, medium_dir, "participants"))
    for src, dst, weight in edges:
        community_ids = rows_by_puuid[src].community_id, rows_by_puuid[dst].community_id
        for community in community_ids:
            total_weight[community] += weight
            internal_weight[community] += weight * (
                community_ids[0] == community_ids[1]
            )
    assert set(rows_by_puuid) == {puuid for edge in edges for puuid in edge[:2]}
    for row in rows_by_puuid.values():
        assert row.community_inside_share == pytest.approx(
            100 * internal_weight[row.community_id] / total_weight[row.community_id]
        )
        assert row.community_inside_share > 50
        assert rows_by_puuid[row.community_id].group_id == row.group_id
    assert (
        max(row.community_size for row in rows_by_puuid.values())
        < max(row.group_size for row in rows_by_puuid.values()) / 2
    )


def compute_modularity(edges, labels):
    total_volume = 2 * sum(weight for *_, weight in edges)
    volumes = Counter()
    for *endpoints, weight in edges:
        for node in endpoints:
            volumes[labels[node]] += weight
    internal_weight = 2 * sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    return (
        internal_weight / total_volume
        - sum(volume**2 for volume in volumes.values()) / total_volume**2,
        volumes,
    )


def greedy_modularity(edges):
    labels, total_volume = {node: node for edge in edges for node in edge[:2]}, 2 * sum(
        edge[2] for edge in edges
    )
    while True:
        (score, volumes), pair_weights = compute_modularity(edges, labels), Counter()
        for *endpoints, weight in edges:
            pair_weights[tuple(sorted(map(labels.get, endpoints)))] += weight
        gains = [
            (weight - volumes[a] * volumes[b] / total_volume, a, b)
            for (a, b), weight in pair_weights.items()
            if a != b
        ]
        gain, target_label, source_label = max(gains, default=(0, None, None))
        if gain <= 0:
            return score
        labels = {
            node: target_label if label == source_label else label
            for node, label in labels.items()
        }


def test_community_modularity_is_close_to_greedy_baseline(spark, medium_dir):
    rows_by_puuid = {
        row.puuid: row
        for row in JOBS["player_communities"](spark, medium_dir).collect()
    }
    edges = brute_force_edges(read_table(spark, medium_dir, "participants"))
    for group_id in {
        row.group_id for row in rows_by_puuid.values() if row.group_size > 30
    }:
        group_edges = [
            edge for edge in edges if rows_by_puuid[edge[0]].group_id == group_id
        ]
        score, _ = compute_modularity(
            group_edges,
            {puuid: row.community_id for puuid, row in rows_by_puuid.items()},
        )
        assert score >= greedy_modularity(group_edges) - 0.05


def test_join_based_and_in_task_communities_match(spark, monkeypatch):
    rng = random.Random(1)
    rings = [("large", 90), ("small", 12)]
    edge_rows = [
        (f"{name}{n}", f"{name}{(n + step) % size}", rng.randint(3, 6), name)
        for name, size in rings
        for n in range(size)
        for step in (1, rng.randint(2, 5))
    ]
    edges = components.symmetrize_edges(
        spark.createDataFrame(edge_rows, ["node", "neighbour", "weight", "component"])
    )
    in_task_result = modularity.modularity_communities(edges).toArrow()
    monkeypatch.setattr(modularity, "MAX_EDGES_IN_A_TASK", 15)
    assert_tables_equal(modularity.modularity_communities(edges), in_task_result)
