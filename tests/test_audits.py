"""Test crawl reports, data quality audits and table repair against hand-computed results."""

import random

import pytest

from matchmill.plans.conform import conform_delivery
from matchmill.plans.repair import REPORT_TABLE, QUARANTINE_TABLE, repair_tables
from matchmill.sources.warehouse import Warehouse
from tests.builders import (
    at,
    body,
    entry,
    fetch,
    make_dataframe,
    header,
    naive_timestamp,
    seat,
    write_tables,
)
from tests.compare import (
    JOBS,
    capture_query_plans,
    assert_rows,
    simulate_cluster,
    work_done,
)

LADDERS = [
    (
        1,
        "euw1",
        "Q",
        at(),
        [("p", "s1", "Pat", 9, 2, 1), None, ("p", "s1", None, None, 0, 0)],
    ),
    (2, "na1", "Q", at(), [("x", "s1", "", 1, 1, 1)]),
    (3, "na1", "Q", at(), None),
]


def test_crawl_frontier_excludes_stored_and_successfully_fetched_matches(run):
    histories = [
        (1, "a", at(days=1), ["new", "new", "failed", None]),
        (2, "b", at(), ["new", "stored", "served"]),
        (3, "a", at(days=2), ["new"]),
    ]
    documents = [
        fetch(1, "failed", None, 429, hours=1),
        fetch(2, "failed", None, 500),
        fetch(3, "served", "junk"),
    ]
    assert_rows(
        run(
            "crawl_frontier",
            histories=histories,
            match_documents=documents,
            match_headers=[header("stored")],
        ),
        [
            ("new", 2, naive_timestamp(), 0, None),
            ("failed", 1, naive_timestamp(days=1), 2, 429),
        ],
    )


def test_ladder_entries_explode_to_one_row_per_element(run):
    assert_rows(
        run("ladder_entries", ladders=LADDERS).drop("queue", "fetched_at"),
        [
            (1, 1, "euw1", "p", "Pat", 9, 2, 1),
            (1, 2, "euw1", None, None, None, None, None),
            (1, 3, "euw1", "p", None, None, 0, 0),
            (2, 1, "na1", "x", "", 1, 1, 1),
        ],
    )


def test_summoner_ids_resolve_only_in_their_region(run):
    resolved_df = run(
        "resolve_puuid", ladders=LADDERS, summoners=[("s1", "euw1", "found")] * 2
    )
    assert_rows(resolved_df, [("euw1", "s1", "found", 2), ("na1", "s1", None, 1)])


def test_retries_are_grouped_by_earliest_status(run):
    requests = [
        ("A", 200, 30),
        ("A", 429, 0),
        ("B", 429, 0),
        ("B", 500, 5),
        ("C", 429, 0),
        ("D", None, 0),
    ]
    requests += [("E", 200, 0), ("E", 429, 9)]
    documents = [
        fetch(n, match_id, None, status, seconds=offset)
        for n, (match_id, status, offset) in enumerate(requests)
    ]
    expected = [(429, 3, 2, 1, 30.0, 50.0), (None, 1, 0, 0, None, None)]
    assert_rows(run("fetch_retry_outcomes", match_documents=documents), expected)


def test_corrections_match_participants_by_puuid_not_position(run):
    before = [
        entry("a", kills=7),
        entry("b"),
        entry("BOT"),
        entry("BOT"),
        entry("gone"),
    ]
    after = [
        entry("new", kills=None),
        entry("b"),
        entry("a", kills=7),
        entry("BOT"),
        entry("BOT", kills=2),
    ]
    documents = [
        fetch(1, "M", body("M", before)),
        fetch(2, "M", body("M", [])),
        fetch(4, "N", body("N", before)),
    ]
    corrections_df = run(
        "document_corrections",
        match_documents=[*documents, fetch(3, "M", body("M", after, gameMode="ARAM"))],
    )
    assert_rows(
        corrections_df.groupBy("puuid").count(),
        [(None, 1), ("BOT", 1), ("gone", 8), ("new", 8)],
    )
    assert_rows(
        corrections_df.filter("column_name IN ('kills', 'game_mode')"),
        [
            ("M", None, None, "changed", "game_mode", None, "ARAM"),
            ("M", "BOT", 2, "changed", "kills", "1", "2"),
            ("M", "gone", 1, "removed", "kills", "1", None),
            ("M", "new", 1, "added", "kills", None, None),
        ],
    )


def test_new_sessions_accept_duplicate_json_keys_and_reject_trailing_text(
    spark, tmp_path
):
    valid_body = body("M", [entry("a")])
    bodies = [
        valid_body[:-1] + ',"x":1,"x":2}',
        *[valid_body + suffix for suffix in (',"x":1', "}]] <html>", "]", ",0]", ",0")],
    ]
    data_dir = write_tables(
        tmp_path,
        ladders=[],
        histories=[],
        match_documents=[fetch(n, "M", text) for n, text in enumerate(bodies)],
    )
    rejects_df = JOBS["ingest_rejects"](spark.newSession(), data_dir).select(
        "source_id", "reason"
    )
    assert_rows(rejects_df, [(n, "bad_json") for n in range(1, 6)])
    for job_name in ("flatten_participants", "stream_ingest_documents"):
        assert_rows(
            JOBS[job_name](spark.newSession(), data_dir).select("puuid"), [("a",)]
        )


def test_change_report_assigns_each_status(run):
    stored = [
        seat("known", "a"),
        seat("known", "b"),
        seat("extended", None),
        seat("conflict", "a"),
        seat("other", "a"),
    ]
    extract = [
        seat("new", "a"),
        seat("known", "a", team_id=1),
        seat("extended", None),
        seat("extended", "b"),
    ]
    extract += [seat("conflict", "a", gold=1), seat(None, "a")]
    assert_rows(
        run(
            "extract_change_report",
            participants=stored * 2,
            participants_extract=extract * 2,
        ),
        [
            ("new", 0, 1, 0, "new"),
            ("known", 1, 0, 1, "known"),
            ("extended", 1, 1, 0, "extended"),
            ("conflict", 0, 1, 1, "conflict"),
        ],
    )


def test_region_counts_include_duplicates_and_totals_use_distinct_rows(run):
    headers = [("jp1_1", "A", "", 10)] * 2 + [
        ("jp1_1", "A", "", 20),
        ("JP1", None, "", 90),
        ("X_JP1", "A"),
        (None,),
    ]
    assert_rows(
        run("region_match_counts", match_headers=headers),
        [("Japan", 4), ("Other", 2)],
        ordered=True,
    )
    assert_rows(
        run("region_mode_totals", match_headers=headers),
        [
            ("region_mode", "Japan", "A", 1, 15.0, 15.0),
            ("region_mode", "Japan", None, 1, 90.0, 90.0),
            ("region_mode", "Other", "A", 1, None, None),
            ("region", "Japan", None, 2, 40.0, 20.0),
            ("region", "Other", None, 1, None, None),
            ("mode", None, "A", 2, 15.0, 15.0),
            ("mode", None, None, 1, 90.0, 90.0),
            ("all", None, None, 3, 40.0, 20.0),
        ],
    )


def test_match_is_valid_only_if_all_quality_checks_pass(run):
    puuids = list("abcdefghij")
    players_by_match = {
        "sound": puuids,
        "two headers": puuids,
        "stranger": [*puuids[:9], "z"],
        "repeat": [*puuids[:9], "a"],
        None: [None],
    }
    participants = [
        seat(match_id, puuid)
        for match_id, players in players_by_match.items()
        for puuid in players
    ]
    headers = [
        header(match_id) for match_id in [*players_by_match, "two headers", "empty"]
    ]
    assert_rows(
        run(
            "data_quality_audit",
            players=[(puuid,) for puuid in puuids * 2],
            match_headers=headers,
            participants=participants,
        ),
        [
            ("sound", 1, 1, 10, 10, 10, 0, True),
            ("two headers", 2, 1, 10, 10, 10, 0, False),
            ("stranger", 1, 1, 10, 10, 10, 1, False),
            ("repeat", 1, 1, 10, 9, 9, 0, False),
            (None, 1, 1, 1, 1, 0, 1, False),
            ("empty", 1, 1, 0, 0, 0, 0, False),
        ],
    )


def test_repair_keeps_most_complete_row_and_quarantines_the_rest(spark, run, tmp_path):
    participants = [
        seat("M", "a"),
        seat("M", "a", kills=5),
        *[seat("M", "a", kills=3)] * 2,
        seat("M", "a", deaths=0),
    ]
    participants += [
        seat("M", "BOT"),
        seat("M", "BOT", None),
        seat("M", None),
        seat("lost", "b"),
    ]
    tables = {
        "players": [("a",), ("a",), (None,)],
        "match_headers": [("M", "B"), ("M", "A"), ("M",)],
    }
    repaired_df = run(
        "repair_stored_tables",
        {"out_dir": str(tmp_path)},
        participants=participants,
        **tables,
    )
    assert_rows(
        repaired_df.select("puuid", "champion", "kills", "game_mode"),
        [("a", "Ana", 3, "A"), ("BOT", "Ana", None, "A"), ("BOT", None, None, "A")],
    )
    output = Warehouse(spark, tmp_path)
    expected = [
        ("players", 1, 2, 1),
        ("match_headers", 1, 2, 0),
        ("participants", 3, 6, 0),
    ]
    assert_rows(output.read(REPORT_TABLE), expected)
    reason_counts_df = output.read(QUARANTINE_TABLE).groupBy("reason").sum("copies")
    assert_rows(
        reason_counts_df, [("null_key", 2), ("no_match", 1), ("repeated_key", 7)]
    )


def test_repair_does_not_shuffle_full_valid_rows(spark):
    rng, name_bytes = random.Random(0), 400
    participants = [
        seat(f"M{n // 10}", f"p{n % 50}", rng.randbytes(name_bytes // 2).hex())
        for n in range(10_000)
    ]
    participants_df = make_dataframe(
        spark,
        "participants",
        [*participants, *participants[:7], seat("lost", "p0"), seat("M0", None)],
    )
    headers_df = make_dataframe(
        spark, "match_headers", [header(f"M{n}") for n in range(1_000)]
    )
    with simulate_cluster(spark), work_done(spark) as metrics:
        report_df = repair_tables(
            make_dataframe(spark, "players", [("p0",)]), headers_df, participants_df
        )[REPORT_TABLE]
        assert_rows(
            report_df,
            [
                ("players", 1, 0, 49),
                ("match_headers", 1_000, 0, 0),
                ("participants", 10_000, 9, 0),
            ],
        )
    assert metrics.bytes_shuffled < len(participants) * name_bytes / 4


def test_repair_backfills_only_players_with_valid_rows_and_counts_null_and_duplicate_ids(
    spark, run, tmp_path
):
    participants = [
        *[seat("M", "twice")] * 2,
        seat("M", "partly"),
        seat("lost", "partly"),
        seat(None, "partly"),
    ]
    participants += [
        *[seat("lost", "orphan")] * 2,
        seat(None, "unplaced"),
        seat(None, None),
        seat("M", None),
    ]
    # Match IDs and player IDs are separate key spaces, so equal values must not collide.
    participants += [seat("M", "M"), seat("known", "known"), seat("", "")]
    players = [("known",), ("idle",), ("idle",), (None,), (None,)]
    headers = [header("M"), header(""), header(""), header("unplayed"), header(None)]
    run(
        "repair_stored_tables",
        {"out_dir": str(tmp_path)},
        players=players,
        match_headers=headers,
        participants=participants,
    )
    output = Warehouse(spark, tmp_path)
    assert_rows(
        output.read("players"),
        [(puuid,) for puuid in ("known", "idle", "twice", "partly", "M", "")],
    )
    expected = [
        ("players", 2, 3, 4),
        ("match_headers", 3, 2, 0),
        ("participants", 4, 9, 0),
    ]
    assert_rows(output.read(REPORT_TABLE), expected)
    reason_counts_df = (
        output.read(QUARANTINE_TABLE)
        .filter("table_name = 'participants'")
        .groupBy("reason")
        .sum("copies")
    )
    assert_rows(
        reason_counts_df, [("null_key", 4), ("no_match", 4), ("repeated_key", 1)]
    )


@pytest.mark.parametrize("seats", [[], [seat("M", "a")]])
def test_repair_reports_on_empty_tables(spark, seats):
    tables = (
        make_dataframe(spark, "players", []),
        make_dataframe(spark, "match_headers", []),
        make_dataframe(spark, "participants", seats),
    )
    expected = [
        ("players", 0, 0, 0),
        ("match_headers", 0, 0, 0),
        ("participants", 0, len(seats), 0),
    ]
    assert_rows(repair_tables(*tables)[REPORT_TABLE], expected)


@pytest.mark.parametrize(
    ("large", "most_scans"), [("players", 3), ("match_headers", 3), ("participants", 4)]
)
def test_repair_limits_scans_per_input_table(spark, tmp_path, large, most_scans):
    num_rows = 10_000
    valid_tables = {
        "players": [(f"p{n}",) for n in range(num_rows)],
        "match_headers": [header(f"M{n}") for n in range(num_rows)],
        "participants": [seat(f"M{n // 100}", f"p{n % 100}") for n in range(num_rows)],
    }
    tables = {
        name: rows if name == large else rows[:100]
        for name, rows in valid_tables.items()
    }
    inputs = Warehouse(spark, write_tables(tmp_path / "in", **tables)).read_all(
        list(tables)
    )
    with simulate_cluster(spark), work_done(spark) as metrics:
        Warehouse(spark, tmp_path / "out").replace(repair_tables(**inputs))
    assert 0 < metrics.rows_read // num_rows <= most_scans


def test_repair_aggregates_report_in_one_shuffle_and_skips_ranking_duplicate_players(
    spark,
):
    players_df = make_dataframe(
        spark,
        "players",
        [("a",), ("a",), ("a",), ("",), ("",), (None,), (None,), ("idle",)],
    )
    headers_df = make_dataframe(
        spark, "match_headers", [("M", "B"), ("M", "A"), (None,)]
    )
    participants_df = make_dataframe(
        spark,
        "participants",
        [seat("M", "a"), seat("M", "a", kills=1), seat("M", "new"), seat(None, "x")],
    )
    tables = {}

    def build_report():
        tables.update(repair_tables(players_df, headers_df, participants_df))
        return tables[REPORT_TABLE]

    ranking_lines = [
        line
        for line in capture_query_plans(spark, build_report).splitlines()
        if "min(struct(" in line
    ]
    assert ranking_lines and all("match_id" in line for line in ranking_lines)
    assert (
        tables[REPORT_TABLE]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_repair_deduplicates_players_and_quarantines_duplicates_and_nulls(spark):
    players_df = make_dataframe(
        spark,
        "players",
        [("a",), ("a",), ("a",), ("",), ("",), (None,), (None,), ("A",)],
    )
    tables = repair_tables(
        players_df,
        make_dataframe(spark, "match_headers", []),
        make_dataframe(spark, "participants", []),
    )
    assert_rows(tables["players"], [("a",), ("",), ("A",)])
    assert_rows(
        tables[QUARANTINE_TABLE].drop("table_name"),
        [
            ("repeated_key", '{"puuid":"a"}', 2),
            ("repeated_key", '{"puuid":""}', 1),
            ("null_key", '{"puuid":null}', 2),
        ],
    )
    expected = [
        ("players", 3, 5, 0),
        ("match_headers", 0, 0, 0),
        ("participants", 0, 0, 0),
    ]
    assert_rows(tables[REPORT_TABLE], expected, ordered=True)
    count_dtypes = [
        (f"rows_{outcome}", "bigint") for outcome in ("kept", "set_aside", "added")
    ]
    assert tables[REPORT_TABLE].dtypes == [("table_name", "string"), *count_dtypes]


def test_player_directory_uses_latest_name_and_breaks_ties_alphabetically(run):
    documents = [
        fetch(
            1,
            "NA1_1",
            body(
                "NA1_1", [{"puuid": "a", "summonerName": "New", "teamPosition": "TOP"}]
            ),
            days=1,
        ),
        fetch(
            2,
            "JP1_1",
            body(
                "JP1_1",
                [{"puuid": "a", "summonerName": "Old", "teamPosition": "MIDDLE"}],
            ),
        ),
        fetch(
            3,
            "X",
            body(
                "X",
                [{"puuid": "a", "summonerName": "", "teamPosition": ""}, {"puuid": 5}],
            ),
            days=2,
        ),
        fetch(4, "X", body("X", [{"puuid": "second copy"}])),
    ]
    participants = [seat("NA1_1", "a"), seat(None, "b")]
    assert_rows(
        run(
            "player_directory",
            players=[("c",), (None,)],
            participants=participants,
            match_documents=documents,
        ),
        [
            ("a", "New", "Japan", "MIDDLE", 3),
            ("b", None, None, None, 0),
            ("c", None, None, None, 0),
        ],
    )


def test_conform_delivery_maps_columns_to_stored_schema_or_reports_all_errors(
    spark, tmp_path
):
    participants_df = make_dataframe(
        spark, "participants", [seat("M", "a"), seat("N", None)]
    )
    output = Warehouse(spark, tmp_path)
    source_tables = {
        "players": spark.sql(
            "VALUES ('Al', 'a'), ('Al', 'a'), ('Nobody', null) AS t(nick, player_id)"
        ),
        "match_headers": make_dataframe(
            spark, "match_headers", [header("M")]
        ).withColumnRenamed("match_id", "game_id"),
        "participants": participants_df.select(
            *reversed(participants_df.columns)
        ).withColumnRenamed("champion", "hero"),
    }
    conformed_df = conform_delivery(source_tables, output, {"hero": "champion"})
    assert conformed_df.columns == [*participants_df.columns, "has_match", "has_player"]
    assert_rows(
        conformed_df.select("champion", "has_match", "has_player"),
        [("Ana", True, True), ("Ana", False, False)],
    )
    assert output.read("players").columns == ["puuid", "nick"]
    with pytest.raises(
        ValueError,
        match="players.puuid is delivered twice; participants.champion is missing",
    ):
        conform_delivery(source_tables, output, {"nick": "puuid"})
