"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from matchmill.ingest.rejects import QUARANTINE_TABLE
from matchmill.sources.warehouse import Warehouse
from matchmill.streaming.parts import HashPartitionedTable
from matchmill.streaming.runner import read_stream
from matchmill.streaming.tables import ingest_documents
from tests.builders import (
    at,
    body,
    entry,
    fetch,
    header,
    write_landing_file,
    write_tables,
)
from tests.compare import (
    JOBS,
    REFERENCE_SQL,
    answer,
    assert_rows,
    assert_tables_equal,
    settings,
    work_done,
)
from tests.hostile import generate_adversarial_tables

INPUTS = {
    "stream_champion_stats": ["participants"],
    "stream_fetch_health": ["match_documents"],
    "stream_ingest_documents": ["match_documents"],
    "stream_ladder_standings": ["ladders"],
    "stream_matches_by_day": ["match_headers"],
    "stream_merge_extract": ["match_headers_extract"],
    "stream_unfetched_matches": ["histories", "match_documents"],
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.mark.parametrize("name", INPUTS)
def test_handles_out_of_order_input_and_crash_between_sink_and_checkpoint(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_adversarial_tables()
    stream_inputs = {
        table: random.Random(1).sample(tables[table], len(tables[table]))
        for table in INPUTS[name]
    }
    data_dir = write_tables(
        tmp_path / "in",
        **{table: rows for table, rows in tables.items() if table not in stream_inputs},
    )
    out_dir = str(tmp_path / "out")

    def write_batch_and_run(batch_index):
        for table, rows in stream_inputs.items():
            write_landing_file(data_dir, table, rows[batch_index::3])
        return JOBS[name](spark, data_dir, out_dir, files_per_batch=1)

    def crash_after_sink(
        writer, sink, original_foreach_batch=DataStreamWriter.foreachBatch
    ):
        def write_then_crash(*batch_args):
            sink(*batch_args)
            raise OSError("lost the cluster")

        return original_foreach_batch(writer, write_then_crash)

    write_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", crash_after_sink)
        write_batch_and_run(1)
    assert_tables_equal(write_batch_and_run(2), answer(data_dir, REFERENCE_SQL[name]))

    if name == "stream_ingest_documents":
        output = Warehouse(spark, out_dir)
        expected_rejects = answer(
            data_dir, f"FROM ({REFERENCE_SQL['ingest_rejects']}) WHERE stage = 'match'"
        )
        assert_tables_equal(
            output.read("players"), answer(data_dir, REFERENCE_SQL["player_dimension"])
        )
        assert_tables_equal(
            output.read("match_headers"),
            answer(data_dir, REFERENCE_SQL["match_dimension"]),
        )
        assert_tables_equal(output.read(QUARANTINE_TABLE), expected_rejects)


def test_late_arriving_fetch_with_event_time_within_deadline_clears_unfetched_flag(
    spark, tmp_path
):
    def get_unfetched_match_ids():
        return JOBS["stream_unfetched_matches"](
            spark, str(tmp_path), str(tmp_path / "out")
        ).select("match_id")

    write_landing_file(
        tmp_path, "histories", [(1, "ann", at(), ["early", "just_in_time", "too_late"])]
    )
    write_landing_file(tmp_path, "match_documents", [fetch(1, "early", "", days=-30)])
    assert_rows(get_unfetched_match_ids(), [("just_in_time",), ("too_late",)])
    write_landing_file(
        tmp_path,
        "match_documents",
        [fetch(2, "just_in_time", "", hours=1), fetch(3, "too_late", "", seconds=3601)],
    )
    assert_rows(get_unfetched_match_ids(), [("too_late",)])


def test_running_stream_continues_after_table_compaction(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    write_landing_file(
        tmp_path,
        "match_documents",
        [fetch(1, "M", body("M", [entry("a")], gameMode="first"))],
    )
    query = ingest_documents(
        read_stream(spark, tmp_path, "match_documents"),
        Warehouse(spark, out_dir),
        "1 second",
    )
    try:
        query.processAllAvailable()
        JOBS["dedupe_stored_tables"](spark, out_dir, out_dir)
        write_landing_file(
            tmp_path,
            "match_documents",
            [fetch(2, "M", body("M", [entry("a"), entry("b")], gameMode="second"))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        Warehouse(spark, out_dir).read("participants").select("puuid"), [("a",), ("b",)]
    )
    assert_rows(
        Warehouse(spark, out_dir).read("match_headers").select("game_mode"),
        [("first",)],
    )


def test_stream_rejects_source_table_that_jobs_overwrite(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, participants=[]))
    warehouse.replace(warehouse.read_all(["participants"]))
    with pytest.raises(ValueError, match="landing folder"):
        JOBS["stream_champion_stats"](spark, str(tmp_path))


def test_partitions_are_rewritten_independently_and_can_become_empty(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(HashPartitionedTable, "_count", lambda _: 128)
    table = HashPartitionedTable(
        Warehouse(spark, tmp_path), "steps", "key int, step int", "key"
    )
    expected = {}
    table.create_if_absent()
    for step, (key, is_deleted) in enumerate(
        [(1, False), (2, False), (1, True), (2, False), (1, False), (2, True)]
    ):
        update_df = spark.sql(f"SELECT {key} AS key, {step} AS step")
        table.rewrite(update_df.filter(f"NOT {is_deleted}"), table.parts_of(update_df))
        expected[key] = None if is_deleted else step
        assert_rows(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert len(list(tmp_path.glob("**/part=*"))) == 1


def test_growing_table_is_repartitioned_then_rewritten_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("matchmill.streaming.parts.PART_BYTES", 20_000)
    table = HashPartitionedTable(
        Warehouse(spark, tmp_path), "steps", "key long, step int", "key"
    )
    table.create_if_absent()
    input_df = spark.range(30_000).selectExpr("id AS key", "0 AS step")
    table.rewrite(input_df, table.parts_of(input_df))
    files_before = set(tmp_path.glob("steps.parquet/*/*.parquet"))
    partitions = table.parts_of(input_df.filter("key = 7"))
    table.rewrite(
        table.read(partitions).selectExpr("key", "int(key = 7) AS step"), partitions
    )
    assert (
        len(files_before) == 8
        and len(files_before & set(tmp_path.glob("steps.parquet/*/*.parquet"))) == 7
    )
    assert_rows(table.read(), [(key, int(key == 7)) for key in range(30_000)])
    deleted_count = table.read(partitions).count()
    table.rewrite(input_df.limit(0), partitions)
    assert table.read().count() == 30_000 - deleted_count


@pytest.mark.parametrize("name", INPUTS)
def test_empty_landing_folder_is_treated_as_empty_input(spark, tmp_path, name):
    existing_tables = (
        {"match_headers": [header("M")] * 2} if name == "stream_merge_extract" else {}
    )
    for table in INPUTS[name]:
        (tmp_path / "in" / f"{table}.parquet").mkdir(parents=True)
    expected = answer(
        write_tables(
            tmp_path / "no rows", **existing_tables, **dict.fromkeys(INPUTS[name], [])
        ),
        REFERENCE_SQL[name],
    )
    assert_tables_equal(
        JOBS[name](spark, write_tables(tmp_path / "in", **existing_tables)), expected
    )


def test_merge_reads_only_matching_id_ranges_after_compaction(spark, tmp_path):
    """By the 20th batch, the matching rows are compacted with 16 other batches, so page-level skipping is required."""
    data_dir = write_tables(tmp_path / "in", match_headers=[])
    out_dir = tmp_path / "out"
    batch_size = 10_000

    def write_batches_and_run(*batch_indices):
        for batch_index in batch_indices:
            write_landing_file(
                data_dir,
                "match_headers_extract",
                [header(f"JP1_{batch_index + 10}{n:06d}") for n in range(batch_size)],
            )
        return JOBS["stream_merge_extract"](
            spark, data_dir, str(out_dir), files_per_batch=1
        )

    write_batches_and_run(*range(19))
    with work_done(spark) as scan_metrics:
        merged_df = write_batches_and_run(7)
    assert 2 * batch_size <= scan_metrics.rows_read < 4 * batch_size
    assert merged_df.count() == 19 * batch_size
    assert not [
        path
        for path in out_dir.glob("*/*")
        if path.is_dir() and path.parent.name != "_streams"
    ]
