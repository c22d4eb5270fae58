import json

import pytest

from matchmill.ingest.crawl import SKIPS_TABLE
from matchmill.ingest.documents import (
    flatten_participants,
    match_dimension,
    parse_documents,
    parse_headers,
)
from matchmill.ingest.ladders import top_ladder_players
from matchmill.ingest.rejects import QUARANTINE_TABLE, get_document_rejects
from matchmill.sources.warehouse import Warehouse
from tests.builders import at, body, entry, fetch, make_dataframe, ladder, write_tables
from tests.compare import JOBS, assert_rows


def documents(spark, *payloads):
    return make_dataframe(
        spark,
        "match_documents",
        [
            fetch(fetch_id, "asked", payload)
            for fetch_id, payload in enumerate(payloads)
        ],
    )


def test_flatten_stops_at_first_participant_with_missing_key(spark):
    entries = [
        entry("a", kills=None),
        entry(7, win="yes", deaths="2"),
        entry("c", without="kills"),
        entry("d"),
    ]
    assert_rows(
        flatten_participants(parse_documents(documents(spark, body("M", entries)))),
        [
            (0, 1, "M", "a", "Ana", None, 2, 3, 4, 5, 6, True),
            (0, 2, "M", None, "Ana", 1, None, 3, 4, 5, 6, None),
        ],
    )


def test_invalid_documents_get_first_applicable_reject_reason(spark):
    # These payloads are intentionally malformed.
    valid_payload = body("M", [entry("a")])
    expected_rejects = {
        None: ("bad_json", 0),
        valid_payload[:-1]: ("bad_json", 0),
        valid_payload + "}": ("bad_json", 0),
        f"[{valid_payload}]": ("bad_json", 0),
        '{"metadata": {"matchId": 5}}': ("no_match_id", 0),
        '{"metadata": {"matchId": "M"}, "info": []}': ("no_info", 0),
        body("M", {"0": entry("a")}): ("no_participants", 0),
        body("M", [entry("a"), None, entry("b")]): ("missing_key", 1),
        body("M", [json.dumps(entry("a"))]): ("missing_key", 0),
    }
    rejects_df = get_document_rejects(
        parse_documents(
            documents(spark, *expected_rejects, valid_payload, body("M", []))
        )
    )
    assert_rows(
        rejects_df,
        [
            ("match", fetch_id, "asked", *reject)
            for fetch_id, reject in enumerate(expected_rejects.values())
        ],
    )


def test_header_comes_from_first_document_even_without_participants(spark):
    documents_df = documents(
        spark,
        "cut off",
        body("M", [], gameDuration=9),
        body("M", [entry("a")], gameMode="ARAM"),
    )
    assert_rows(
        match_dimension(parse_headers(documents_df)), [("M", None, None, 9, None)]
    )


def test_large_documents_are_fully_parsed(spark):
    info = {"events": ["x" * 50] * 40_000, "participants": [entry("a")]}
    payload = json.dumps({"info": info, "metadata": {"matchId": "M"}})
    assert flatten_participants(parse_documents(documents(spark, payload))).count() == 1


def test_top_players_break_ties_by_list_order(spark):
    points = [
        ("none", None),
        ("z", 5),
        ("a", 5),
        ("best", 2**63 - 1),
        ("worst", -(2**63)),
    ]
    rows = [
        ladder(1, points),
        ladder(2, points, queue="FLEX"),
        ladder(3, points, region="kr"),
    ]
    top_players_df = top_ladder_players(
        make_dataframe(spark, "ladders", rows), 2**40, region="euw1"
    ).select("player_rank", "puuid")
    assert_rows(
        top_players_df, list(enumerate(["best", "z", "a", "worst", "none"], start=1))
    )


@pytest.fixture
def crawl_dir(tmp_path):
    return write_tables(
        tmp_path / "landed",
        ladders=[
            ladder(1, [("ann", 9), ("bob", 8), (None, 7), ("idle", 6), ("unknown", 5)])
        ],
        histories=[
            (1, "ann", at(hours=1), ["shared", None, "lost", "refused"]),
            (2, "ann", at(hours=0), ["stale"]),
            (3, "ann", at(hours=2), None),
            (4, "bob", at(hours=0), ["shared"]),
            (5, "idle", at(hours=0), []),
        ],
        match_documents=[
            fetch(1, "shared", None, status=429),
            fetch(
                2,
                "shared",
                body(
                    "shared",
                    [entry("ann"), entry("bob", without="win")],
                    gameMode="ARAM",
                ),
            ),
            fetch(3, "shared", body("shared", [entry("later")])),
            fetch(4, "refused", None, status=404),
            fetch(5, "stale", body("stale", [entry("old")])),
        ],
    )


EXPECTED_SKIPS = [
    (None, None, "no_puuid"),
    ("idle", None, "empty_history"),
    ("unknown", None, "no_history"),
    ("ann", None, "null_match_id"),
    ("ann", "lost", "never_requested"),
    ("ann", "refused", "failed_request"),
]


def test_shared_match_appears_for_each_player_and_skips_are_recorded(
    spark, crawl_dir, tmp_path
):
    result_df = JOBS["top_player_matches"](spark, crawl_dir, str(tmp_path))
    assert_rows(result_df, [(1, rank, 1, "shared", 2, "ARAM", None) for rank in (1, 2)])
    assert_rows(Warehouse(spark, tmp_path).read(SKIPS_TABLE), EXPECTED_SKIPS)


def test_crawl_extract_writes_all_tables_and_overwrites_on_rerun(
    spark, crawl_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "matchmill")
    for _ in range(2):
        JOBS["crawl_extract"](spark, crawl_dir, str(tmp_path))
    output = Warehouse(spark, tmp_path)
    assert_rows(
        output.read("participants").select("match_id", "puuid"), [("shared", "ann")]
    )
    assert_rows(output.read("players"), [("ann",)])
    assert_rows(output.read("match_headers"), [("shared", "ARAM", None, None, None)])
    assert_rows(
        output.read(QUARANTINE_TABLE), [("match", 2, "shared", "missing_key", 1)]
    )
    assert_rows(output.read(SKIPS_TABLE), EXPECTED_SKIPS)
    assert "'participants': 1" in caplog.text


@pytest.mark.parametrize(
    "name", ["crawl_extract", "top_player_match_ids", "top_player_matches"]
)
def test_rejects_invalid_count_arguments(spark, crawl_dir, name):
    with pytest.raises(ValueError, match="players_count"):
        JOBS[name](spark, crawl_dir, players_count=0)
    with pytest.raises(TypeError, match="matches_per_player"):
        JOBS[name](spark, crawl_dir, matches_per_player="5")


def test_reads_responses_from_json_lines(spark, tmp_path):
    record = {
        "history_id": 1,
        "puuid": "ann",
        "fetched_at": "2025-03-03T00:00:00Z",
        "match_ids": ["b", "a", "c"],
    }
    (tmp_path / "histories.json").write_text(json.dumps(record))
    assert_rows(
        JOBS["recent_match_ids"](spark, str(tmp_path), 2),
        [("ann", 1, "b"), ("ann", 2, "a")],
    )


def test_field_faults_report_field_path_and_dropped_row_count(run):
    header = {
        "gameMode": "ARAM",
        "gameVersion": "31.1",
        "gameDuration": 9,
        "gameStartTimestamp": 1,
    }
    invalid_entries = [
        entry("a", kills="3"),
        entry("b", "win", deaths=None),
        entry("c", "win"),
        entry("d", "assists", kills=1.5),
    ]
    documents = [
        fetch(1, "A", body("A", invalid_entries, **header)),
        fetch(
            2,
            "B",
            body(
                "B", [entry("a"), 7, entry("b", "win")], **header | {"gameMode": None}
            ),
        ),
        fetch(3, "C", body("C", {}, gameMode="ARAM", gameVersion=31, gameDuration=9)),
        fetch(4, "D", body("D", [entry("a")], **header)),
        fetch(5, "E", body("E", invalid_entries), status=429),
        fetch(6, "F", "<html>"),
    ]
    expected = [
        ("participants[].kills", "mistyped", 1, 2, 0, 1, 1),
        ("participants[].deaths", "null", 1, 1, 0, 1, 1),
        ("participants[].win", "absent", 2, 3, 3, 1, 2),
        ("participants[].assists", "absent", 1, 1, 0, 1, 1),
        ("participants[]", "mistyped", 1, 1, 2, 2, 2),
        ("gameMode", "null", 1, 1, 0, 2, 2),
        ("gameVersion", "mistyped", 1, 1, 0, 3, 3),
        ("gameStartTimestamp", "absent", 1, 1, 0, 3, 3),
        ("participants", "mistyped", 1, 1, 0, 3, 3),
    ]
    assert_rows(run("document_field_faults", match_documents=documents), expected)
