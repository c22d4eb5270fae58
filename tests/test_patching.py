"""Test that corrections and backfills rewrite only affected files and produce the same rows as a full rewrite."""

import random
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchmill.plans.backfill import backfill_participant_details, with_details
from matchmill.plans.corrections import replace_reloaded_matches, upsert_match_headers
from matchmill.plans.merge import is_merged, merge_into
from matchmill.sources import compaction
from matchmill.sources.folders import Folder
from matchmill.sources.warehouse import Warehouse, open_input, open_output
from tests.builders import (
    arrow,
    body,
    entry,
    fetch,
    make_dataframe,
    header,
    write_landing_file,
    seat,
    write_tables,
)
from tests.compare import (
    JOBS,
    assert_rows,
    assert_tables_equal,
    simulate_cluster,
    to_tuples,
    work_done,
)

ROWS_BY_FILE = [
    [seat("A", "a"), seat(None, "x"), seat("B", "b")],
    [seat("C", "c")] * 2,
    [seat("B", "b2"), seat("D", "d")],
]
STORED_ROWS = [row for rows in ROWS_BY_FILE for row in rows]
RELOADED_ROWS = [seat("B", "new"), seat("E", "e")]
EXPECTED_ROWS = [row for row in STORED_ROWS if row["match_id"] != "B"] + RELOADED_ROWS


def get_file_mtimes(folder, name="participants"):
    return {
        path.name: path.stat().st_mtime_ns
        for path in folder.glob(f"{name}.parquet/*.parquet")
    }


def landed(spark, folder, files=ROWS_BY_FILE, name="participants"):
    for rows in files:
        write_landing_file(folder, name, rows)
    return Warehouse(spark, folder)


def reload_matches(warehouse, rows):
    replace_reloaded_matches(
        warehouse, make_dataframe(warehouse.spark, "participants_extract", rows)
    )


def test_reload_rewrites_only_affected_files_and_rerun_writes_nothing(spark, tmp_path):
    warehouse = landed(spark, tmp_path)
    before = get_file_mtimes(tmp_path)
    reload_matches(warehouse, RELOADED_ROWS * 2)
    after = get_file_mtimes(tmp_path)
    assert [name for name, _ in before.items() & after.items()] == ["part-002.parquet"]
    assert_tables_equal(
        pq.read_table(tmp_path / "participants.parquet"),
        arrow("participants", EXPECTED_ROWS),
    )
    for rerun_rows in (RELOADED_ROWS, []):
        reload_matches(warehouse, rerun_rows)
        assert get_file_mtimes(tmp_path) == after


def test_upsert_distinguishes_unchanged_headers_from_duplicated_and_corrected_ones(
    spark, tmp_path
):
    files = [
        [header("same")],
        [header("twice")] * 2,
        [header("wrong"), header("other"), header(None)],
    ]
    updates_df = make_dataframe(
        spark,
        "match_headers",
        [header("same"), header("twice"), header("new"), header("wrong", days=1)],
    )
    result = upsert_match_headers(
        landed(spark, tmp_path, files, "match_headers"), updates_df
    )
    actions = {
        "same": "updated",
        "twice": "updated",
        "new": "inserted",
        "other": "kept",
        None: "kept",
    }
    expected = [(*header(match_id), action) for match_id, action in actions.items()]
    assert_rows(result, [*expected, (*header("wrong", days=1), "updated")])
    assert [
        path.name for path in tmp_path.glob("match_headers.parquet/part-???.parquet")
    ] == ["part-001.parquet"]


def test_random_reloads_match_reference_and_limit_file_count(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)

    def make_random_rows(num_rows, num_matches):
        match_ids = [None, "", "m1", *(f"M{n}" for n in range(num_matches))]
        return [
            seat(rng.choice(match_ids), rng.choice(["a", None]))
            for _ in range(num_rows)
        ]

    monkeypatch.setattr(compaction, "MAX_NEW_FILES", 4)
    files = [make_random_rows(3, 12) for _ in range(10)]
    warehouse, expected = landed(spark, tmp_path, files), to_tuples(
        arrow("participants", sum(files, []))
    )
    for _ in range(3):
        reload_matches(warehouse, extract := make_random_rows(6, 20))
        new_rows = {
            row
            for row in to_tuples(arrow("participants", extract))
            if row[0] is not None
        }
        expected = [
            row
            for row in expected
            if row[0] not in {new_row[0] for new_row in new_rows}
        ] + list(new_rows)
        assert_rows(warehouse.read("participants"), expected)
    assert len(get_file_mtimes(tmp_path)) <= 4


def test_reload_is_atomic_when_interrupted_at_any_rename(spark, tmp_path, monkeypatch):
    outcomes = []
    for max_renames in count():
        folder, allowed_renames = tmp_path / str(max_renames), iter(range(max_renames))

        def move_or_interrupt(
            self,
            name,
            new_name,
            original_move=Folder.move,
            allowed_renames=allowed_renames,
        ):
            if (
                "participants.parquet" in new_name
                and next(allowed_renames, None) is None
            ):
                raise InterruptedError
            original_move(self, name, new_name)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move", move_or_interrupt)
            try:
                reload_matches(landed(spark, folder), RELOADED_ROWS)
                break
            except InterruptedError:
                snapshot = open_input(spark, folder).read("participants").toArrow()
        outcomes.append(is_committed := "new" in snapshot["puuid"].to_pylist())
        assert_tables_equal(
            snapshot,
            arrow("participants", EXPECTED_ROWS if is_committed else STORED_ROWS),
        )
        open_output(spark, folder)
        assert_tables_equal(pq.read_table(folder / "participants.parquet"), snapshot)
    assert outcomes == sorted(outcomes) and set(outcomes) == {False, True}


def test_incremental_totals_of_distinct_rows_reflect_patched_files(spark, tmp_path):
    def compute_game_counts():
        totals = JOBS["incremental_champion_totals"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return totals.select("champion", "games")

    warehouse = landed(spark, write_tables(tmp_path, participants_extract=[]))
    assert_rows(compute_game_counts(), [("Ana", 6)])
    reload_matches(warehouse, [seat("C", "c", "Bo")])
    assert_rows(compute_game_counts(), [("Ana", 5), ("Bo", 1)])


def test_merged_table_accepts_nested_values_and_stays_merged(spark, tmp_path):
    warehouse = landed(spark, tmp_path)
    merge_into(
        warehouse,
        {
            "participants": make_dataframe(
                spark, "participants_extract", [seat("E", "e", item_ids=[1])]
            )
        },
    )
    reload_matches(warehouse, [seat("E", "e", item_ids=[2])] * 2)
    assert_rows(
        warehouse.read("participants").filter("match_id = 'E'").select("item_ids"),
        [("[2]",)],
    )
    assert is_merged(warehouse, "participants")


def test_reload_handles_special_file_names_and_extra_columns_in_other_files(
    spark, tmp_path
):
    warehouse = landed(spark, tmp_path, [[seat("A", "a")]])
    table_dir = tmp_path / "participants.parquet"
    pq.write_table(
        arrow("participants", [seat("B", "old")]), table_dir / "día 1+2 100%25.parquet"
    )
    pq.write_table(
        pa.table({"match_id": ["C"], "sign": ["s"], "row": [7]}),
        table_dir / "wider.parquet",
    )
    reload_matches(warehouse, [seat("B", "new")])
    expected = [("A", "a", None, None), ("B", "new", None, None), ("C", None, "s", 7)]
    assert_rows(
        warehouse.read("participants").select("match_id", "puuid", "sign", "row"),
        expected,
    )
    assert "wider.parquet" in get_file_mtimes(tmp_path)


@pytest.mark.parametrize("layout", ["partitioned", "mixed types"])
def test_partitioned_and_mixed_type_tables_fall_back_to_full_rewrite(
    spark, tmp_path, layout
):
    table_dir = tmp_path / "participants.parquet"
    if layout == "partitioned":
        pq.write_to_dataset(
            arrow("participants", STORED_ROWS), table_dir, partition_cols=["champion"]
        )
    else:
        write_landing_file(tmp_path, "participants", STORED_ROWS)
        pq.write_table(
            pa.table({"match_id": ["B"], "kills": [1.0]}), table_dir / "floats.parquet"
        )
    reload_matches(Warehouse(spark, tmp_path), RELOADED_ROWS)
    columns = ["match_id", "puuid", "champion"]
    assert_tables_equal(
        pq.read_table(table_dir, columns=columns),
        arrow("participants", EXPECTED_ROWS).select(columns),
    )


def test_incremental_backfill_rewrites_only_files_affected_by_new_documents(
    spark, tmp_path
):
    def make_documents(*participant_keys):
        bodies = [
            (match_id, body(match_id, [entry(puuid, teamId=100)]))
            for match_id, puuid in participant_keys
        ]
        return make_dataframe(
            spark, "match_documents", [fetch(n, *pair) for n, pair in enumerate(bodies)]
        )

    (table_dir := tmp_path / "participants.parquet").mkdir()
    enriched = (
        with_details(
            make_dataframe(spark, "participants", STORED_ROWS), make_documents("Aa")
        )
        .toArrow()
        .sort_by("match_id")
    )
    for n in range(len(enriched)):
        pq.write_table(enriched.slice(n, 1), table_dir / f"{n}.parquet")
    warehouse = Warehouse(spark, tmp_path)
    before = get_file_mtimes(tmp_path)
    documents = make_documents("Aa", "Cc", "Dz", "Zz")
    assert backfill_participant_details(warehouse, documents) == (3, 4)
    after = get_file_mtimes(tmp_path)
    assert before.keys() - after.keys() == {"3.parquet", "4.parquet"}
    assert_tables_equal(
        warehouse.read("participants"),
        with_details(
            make_dataframe(spark, "participants", STORED_ROWS), documents
        ).toArrow(),
    )
    assert (
        backfill_participant_details(warehouse, documents) == (3, 4)
        and get_file_mtimes(tmp_path) == after
    )


def test_small_reload_shuffles_only_a_fraction_of_a_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "TARGET_BYTES", 50_000)
    files = [
        [seat(f"EUW1_{week}{n:06d}", f"p{n}") for n in range(5_000)]
        for week in range(10, 25)
    ]
    warehouse = landed(spark, tmp_path, files)
    before = get_file_mtimes(tmp_path)
    table_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("participants.parquet/*")
    )
    with simulate_cluster(spark), work_done(spark) as metrics:
        reload_matches(warehouse, [seat("EUW1_17000042", "new")])
    assert (
        len(before.keys() - get_file_mtimes(tmp_path).keys()) == 1
        and metrics.bytes_shuffled < table_bytes / 4
    )
    assert warehouse.read("participants").count() == 75_000
