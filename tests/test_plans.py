"""Test idempotency, failure handling, recovery and on-disk output of the jobs that write data."""

import csv

import pytest

from matchmill.ingest.rejects import QUARANTINE_TABLE
from matchmill.plans import extract as extraction
from matchmill.plans import load, refresh
from matchmill.plans.corrections import UNKEYED_TABLE
from matchmill.plans.export import PARTITIONED_TABLE
from matchmill.plans.load import generate_temp_database_name
from matchmill.plans.merge import merge_into
from matchmill.sources.arrivals import FileChangeTracker
from matchmill.sources.schemas import STORED_TABLES
from matchmill.sources.warehouse import MissingTablesError, Warehouse
from tests.builders import (
    at,
    body,
    entry,
    fetch,
    header,
    ladder,
    write_landing_file,
    seat,
    write_tables,
)
from tests.compare import (
    JOBS,
    REFERENCE_SQL,
    answer,
    assert_rows,
    assert_tables_equal,
    simulate_cluster,
    work_done,
)

INPUT_TABLES = {
    "players": [("a",)],
    "match_headers": [header("EUW1_1")],
    "participants": [seat("EUW1_1", "a")] * 2,
}


def stop(*_, **__):
    raise InterruptedError


@pytest.mark.parametrize(
    "name",
    [
        "merge_schema_drift",
        "replace_reloaded_matches",
        "incremental_champion_totals",
        "csv_export",
    ],
)
def test_write_jobs_are_idempotent(spark, hostile_dir, tmp_path, name):
    JOBS[name](spark, hostile_dir, str(tmp_path))
    assert_tables_equal(
        JOBS[name](spark, hostile_dir, str(tmp_path)),
        answer(hostile_dir, REFERENCE_SQL[name]),
    )


def test_upsert_is_idempotent(spark, hostile_dir, tmp_path):
    first_result = JOBS["upsert_match_headers"](spark, hostile_dir, str(tmp_path))
    expected = first_result.replace("inserted", "updated", "action").toArrow()
    assert_tables_equal(
        JOBS["upsert_match_headers"](spark, hostile_dir, str(tmp_path)), expected
    )


def test_extract_can_be_merged_in_place_and_used_in_reports(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landed",
        match_documents=[fetch(1, "JP1_2", body("JP1_2", [entry("b")]))],
    )
    warehouse_dir = write_tables(tmp_path / "stored", **INPUT_TABLES)
    extract_dir = str(tmp_path / "extract")
    JOBS["documents_to_tables"](spark, landing_dir, extract_dir)
    merge_stats = JOBS["merge_regional_extract"](
        spark, warehouse_dir, warehouse_dir, extract_dir=extract_dir
    )
    assert_rows(
        merge_stats.select(
            "table_name", "old_rows", "new_rows", "final_rows", "duplicates_removed"
        ),
        [
            ("players", 1, 1, 2, 0),
            ("match_headers", 1, 1, 2, 0),
            ("participants", 2, 1, 2, 1),
        ],
    )
    summary = JOBS["region_summary"](spark, warehouse_dir)
    assert_rows(
        summary.select("region", "participant_rows"), [("Europe", 1), ("Japan", 1)]
    )


def test_subsequent_merges_only_append_unless_schema_changes(spark, tmp_path):
    target = Warehouse(spark, write_tables(tmp_path, players=[("a",), ("a",)]))

    def merge_and_list_files(extract_sql):
        merge_into(target, {"players": spark.sql(extract_sql)})
        return set(target.read("players").inputFiles())

    initial_files = merge_and_list_files("SELECT 'b' AS puuid")
    assert (
        merge_and_list_files("VALUES ('b'), ('c'), ('c') AS t(puuid)") > initial_files
    )
    assert_rows(target.read("players"), [("a",), ("b",), ("c",)])
    assert merge_and_list_files("SELECT 'c' AS puuid, 'Cy' AS name").isdisjoint(
        initial_files
    )
    target.append({"players": target.read("players")})
    merge_and_list_files("SELECT 'a' AS puuid")
    assert_rows(
        target.read("players"), [("a", None), ("b", None), ("c", None), ("c", "Cy")]
    )


def test_ban_and_item_reports_match_reference_after_merge(spark, hostile_dir, tmp_path):
    JOBS["merge_regional_extract"](spark, hostile_dir, str(tmp_path))
    for name, table in {
        "champion_ban_rates": "match_headers",
        "item_win_rates": "participants",
    }.items():
        assert_tables_equal(
            JOBS[name](spark, str(tmp_path), table),
            answer(hostile_dir, REFERENCE_SQL[name]),
        )


def test_merge_fails_when_target_or_extract_is_missing(spark, tmp_path):
    with pytest.raises(
        MissingTablesError,
        match="players_extract, match_headers_extract, participants_extract",
    ):
        JOBS["merge_regional_extract"](
            spark, write_tables(tmp_path / "a", **INPUT_TABLES)
        )
    with pytest.raises(MissingTablesError, match="participants"):
        JOBS["merge_schema_drift"](
            spark, write_tables(tmp_path / "b", participants_extract=[])
        )


def test_reloaded_rows_with_null_match_id_are_quarantined(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **INPUT_TABLES,
        participants_extract=[seat(None, "lost"), seat("EUW1_1", "b")],
    )
    assert_rows(
        JOBS["replace_reloaded_matches"](spark, data_dir, data_dir).select("puuid"),
        [("b",)],
    )
    assert_rows(
        Warehouse(spark, data_dir).read(UNKEYED_TABLE).select("puuid"), [("lost",)]
    )


def test_incremental_totals_deduplicate_overlapping_extracts(spark, tmp_path):
    for extract in (
        [seat("EUW1_1", "a"), seat("M2", "b")],
        [seat("M2", "b"), seat("M3", "c", win=False)],
    ):
        data_dir = write_tables(
            tmp_path / "in", **INPUT_TABLES, participants_extract=extract
        )
        totals = JOBS["incremental_champion_totals"](
            spark, data_dir, str(tmp_path / "out")
        )
    assert_rows(totals, [("Ana", 3, 2, 0, 0, 0, 2)])


def test_incremental_totals_match_full_recompute_after_appends_failures_and_rewrites(
    spark, tmp_path, monkeypatch
):
    def compute_totals():
        return JOBS["incremental_champion_totals"](
            spark, str(tmp_path), str(tmp_path / "out")
        )

    def append_and_count_games(stored_puuids, extracted_puuids):
        write_landing_file(
            tmp_path, "participants", [seat("M1", puuid) for puuid in stored_puuids]
        )
        write_landing_file(
            tmp_path,
            "participants_extract",
            [seat("M1", puuid) for puuid in extracted_puuids],
        )
        return compute_totals().select("games", "added_games")

    assert_rows(append_and_count_games("a", "b"), [(2, 1)])
    assert_rows(append_and_count_games("c", "c"), [(3, 1)])
    assert_rows(append_and_count_games("abd", "ef"), [(6, 2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileChangeTracker, "record", stop)
        append_and_count_games("g", "")
    assert_rows(append_and_count_games("", ""), [(7, 2)])
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(
        {"participants": warehouse.read("participants").filter("puuid != 'a'")}
    )
    assert_tables_equal(
        compute_totals(), answer(tmp_path, REFERENCE_SQL["incremental_champion_totals"])
    )


def test_catalog_table_reflects_added_and_dropped_columns(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    database = generate_temp_database_name()
    for columns in ["'a' AS puuid", "'b' AS puuid, 1 AS level", "2 AS level"]:
        load.load_tables(
            {"players": spark.sql(f"SELECT {columns}")}, warehouse, database
        )
        assert_tables_equal(
            spark.table(f"{database}.players"), spark.sql(f"SELECT {columns}")
        )


def test_rebuild_replaces_tables_but_only_when_all_inputs_exist(spark, tmp_path):
    options = {
        "out_dir": str(tmp_path / "store"),
        "database": generate_temp_database_name(),
    }
    JOBS["rebuild_tables"](
        spark, write_tables(tmp_path / "first", **INPUT_TABLES), **options
    )
    JOBS["rebuild_tables"](
        spark,
        write_tables(tmp_path / "second", **INPUT_TABLES | {"players": [("b",)]}),
        **options,
    )
    with pytest.raises(MissingTablesError, match="participants"):
        JOBS["rebuild_tables"](
            spark,
            write_tables(tmp_path / "third", players=[("c",)], match_headers=[]),
            **options,
        )
    assert_rows(spark.sql(f"SELECT * FROM {options['database']}.players"), [("b",)])


def test_rebuild_does_not_drop_a_managed_table(spark, tmp_path):
    database = generate_temp_database_name()
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.players")
    with pytest.raises(ValueError, match="players"):
        JOBS["rebuild_tables"](
            spark, write_tables(tmp_path, **INPUT_TABLES), database=database
        )
    assert spark.table(f"{database}.players").count() == 3


def test_interrupted_load_completes_on_rerun(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, **INPUT_TABLES)
    options = {"database": generate_temp_database_name(), "suffixes": [""]}
    original_register = load.register_tables
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            load,
            "register_tables",
            lambda warehouse, database, _: stop(
                original_register(warehouse, database, ["players"])
            ),
        )
        JOBS["load_tables_if_absent"](spark, data_dir, **options)
    assert_rows(
        JOBS["load_tables_if_absent"](spark, data_dir, **options),
        [
            (1, "players", "skipped", 1),
            (1, "match_headers", "loaded", 1),
            (1, "participants", "loaded", 2),
        ],
    )


def test_sql_over_views_binds_parameters(spark, tmp_path):
    query = "SELECT count(*) FROM participants JOIN players USING (puuid) WHERE champion = :name"
    assert_rows(
        JOBS["sql_over_views"](
            spark, write_tables(tmp_path, **INPUT_TABLES), query, {"name": "Ana"}
        ),
        [(2,)],
    )


def test_csv_export_round_trips_special_characters_in_spark_and_python(spark, tmp_path):
    texts = [" a ", "null", '"', '""', 'a,"b"', "\\", '\\"']
    texts += ["a\nb", "a\r\nb", "a\rb", "\r", "\n", "#x", "\t", "é😀", "\0"]
    data_dir = write_tables(
        tmp_path,
        participants=[seat(text, text, text) for text in [*texts, ""]],
        match_headers=[],
    )
    for _ in range(2):
        result = JOBS["csv_export"](spark, data_dir, data_dir)
    assert_rows(
        result.select("match_id", "champion"), [(text, text) for text in [*texts, None]]
    )
    (csv_path,) = tmp_path.glob("participants.csv/**/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert [row["champion"] for row in csv.DictReader(file)] == [*texts, ""]


def test_single_region_and_date_partition_can_be_read_directly(spark, tmp_path):
    rows = [seat("EUW1_1", "a"), seat("NA1_2", "b"), seat("NA1_3", "c")]
    data_dir = write_tables(
        tmp_path,
        participants=rows,
        match_headers=[header("EUW1_1"), header("NA1_2", hours=47)],
    )
    for _ in range(2):
        JOBS["partitioned_export"](spark, data_dir, data_dir)
    location = f"{data_dir}/{PARTITIONED_TABLE}.parquet"
    assert spark.read.parquet(location).count() == 3
    assert_rows(
        spark.read.parquet(
            f"{location}/region=North America/game_date=2025-03-04"
        ).select("puuid"),
        [("b",)],
    )


def test_dashboard_publishes_each_report_under_its_name(spark, small_dir, tmp_path):
    row_counts = dict(
        JOBS["dashboard_refresh"](
            spark, small_dir, str(tmp_path), champion_top_n=3, player_top_n=4
        ).collect()
    )
    assert (
        len(row_counts),
        row_counts.pop("champion_stats"),
        row_counts.pop("player_stats"),
    ) == (13, 3, 4)
    for name in row_counts:
        assert_tables_equal(
            Warehouse(spark, tmp_path).read(name),
            answer(small_dir, REFERENCE_SQL[name]),
        )


def test_dashboard_scans_the_participants_at_most_five_times(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **INPUT_TABLES | {"participants": INPUT_TABLES["participants"] * 5_000},
    )
    with simulate_cluster(spark), work_done(spark) as metrics:
        JOBS["dashboard_refresh"](spark, data_dir)
    assert 0 < metrics.rows_read // 10_000 <= 5


@pytest.mark.parametrize("step", ["merge_into", "register_tables"])
def test_interrupted_refresh_resumes_without_repeating_extraction(
    spark, hostile_dir, tmp_path, monkeypatch, step
):
    job = JOBS["end_to_end_refresh"]
    database = generate_temp_database_name()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, step, stop)
        job(spark, hostile_dir, str(tmp_path), database)
    monkeypatch.setattr(extraction, "parse_documents", stop)
    assert_tables_equal(
        job(spark, hostile_dir, str(tmp_path), database),
        answer(hostile_dir, REFERENCE_SQL["end_to_end_refresh"]),
    )
    assert all(
        spark.catalog.tableExists(f"{database}.{name}") for name in STORED_TABLES
    )
    assert not Warehouse(spark, tmp_path).read(QUARANTINE_TABLE).isEmpty()


def test_refresh_ingests_documents_added_since_last_run(spark, tmp_path):
    data_dir = write_tables(tmp_path / "team's data", **INPUT_TABLES)
    database = generate_temp_database_name()
    for fetch_id in (1, 2):
        write_landing_file(
            data_dir,
            "match_documents",
            [fetch(fetch_id, "JP1_9", body("JP1_9", [entry(f"new{fetch_id}")]))],
        )
        JOBS["end_to_end_refresh"](spark, data_dir, data_dir, database)
    assert_rows(spark.table(f"{database}.players"), [("a",), ("new1",), ("new2",)])


def test_incremental_refresh_parses_only_new_files_without_rewrites(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, **INPUT_TABLES)
    parsed_counts = []
    original_parse = extraction.parse_documents
    monkeypatch.setattr(
        extraction,
        "parse_documents",
        lambda df: parsed_counts.append(df.count()) or original_parse(df),
    )

    def ingest_and_list_files(*fetch_ids):
        write_landing_file(
            data_dir,
            "match_documents",
            [
                fetch(n, f"JP1_{n}", body(f"JP1_{n}", [entry(f"p{n}")]))
                for n in fetch_ids
            ],
        )
        JOBS["end_to_end_refresh"](spark, data_dir, data_dir)
        return {
            file
            for name in STORED_TABLES
            for file in tmp_path.glob(f"{name}.parquet/*.parquet")
        }

    assert ingest_and_list_files(1, 2, 3) < ingest_and_list_files(4)
    assert parsed_counts == [3, 1]
    assert spark.read.parquet(f"{data_dir}/participants.parquet").count() == 5


def test_crawl_parses_only_matches_listed_in_histories(spark, tmp_path, monkeypatch):
    parsed_counts = []
    original_parse = extraction.parse_documents
    monkeypatch.setattr(
        extraction,
        "parse_documents",
        lambda df: parsed_counts.append(df.count()) or original_parse(df),
    )
    data_dir = write_tables(
        tmp_path,
        ladders=[ladder(1, [("a", 9)])],
        histories=[(1, "a", at(), ["M2", None])],
        match_documents=[
            fetch(n, f"M{n}", body(f"M{n}", [entry("a")])) for n in range(9)
        ],
    )
    assert_rows(JOBS["crawl_extract"](spark, data_dir).select("match_id"), [("M2",)])
    assert parsed_counts == [1]
