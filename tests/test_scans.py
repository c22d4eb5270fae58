"""Test that partitioned tables and files with mixed column types read like flat tables, in full or file by file."""

from collections import defaultdict
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchmill.operators.unions import IncompatibleColumnsError
from matchmill.sources.schemas import METRICS
from matchmill.sources.tables import read_table
from matchmill.sources.warehouse import Warehouse
from tests.builders import (
    arrow,
    body,
    entry,
    fetch,
    header,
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
    work_done,
)

PARTITION_COLUMNS = {
    "participants": ["champion", "win"],
    "participants_extract": ["champion"],
    "match_headers": ["game_mode"],
    "match_headers_extract": ["game_mode"],
    "match_documents": ["status"],
}
# Synthetic champion names that look numeric or need escaping in partition paths.
PARTICIPANT_ROWS = [seat("EUW1_1", "a", "007", kills=2)] * 2 + [
    seat("JP1_2", "b", "1e3", False),
    seat(None, "c", None, None),
]
FIRST_BATCH = {
    "players": [("a",)],
    "participants": PARTICIPANT_ROWS,
    "participants_extract": [PARTICIPANT_ROWS[0], seat("NA1_3", "d", "007")],
    "match_headers": [header("EUW1_1")] * 2,
    "match_headers_extract": [header("EUW1_1"), header("NA1_3")],
    "match_documents": [
        fetch(1, "JP1_9", body("JP1_9", [entry("e", championName="")])),
        fetch(2, "M", None, None),
    ],
}
SECOND_BATCH = {
    "participants": [
        seat("NA1_3", "d", "007"),
        seat("NA1_4", "f", "K'Sa / 100% [x]", deaths=1),
    ],
    "match_headers_extract": [{"match_id": "NA1_4"}],
    "match_documents": [
        fetch(3, "NA1_8", body("NA1_8", [entry("g")])),
        fetch(4, "M", "{}", 429),
    ],
}


def write_partitioned_files(base_dir, table_name, rows):
    """Write the rows to Hive-style partition directories, adding one file per affected partition."""
    table = arrow(table_name, rows)
    partition_columns = PARTITION_COLUMNS.get(table_name, [])
    indices_by_partition = defaultdict(list)
    for index, row in enumerate(table.to_pylist()):
        values = {
            column: "__HIVE_DEFAULT_PARTITION__" if row[column] is None else row[column]
            for column in partition_columns
        }
        indices_by_partition[
            "/".join(
                f"{column}={quote(str(value), ' ')}" for column, value in values.items()
            )
        ].append(index)
    for partition_path, indices in indices_by_partition.items():
        partition_dir = base_dir / f"{table_name}.parquet" / partition_path
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(indices).drop_columns(partition_columns),
            partition_dir / f"{len(list(partition_dir.iterdir()))}.parquet",
        )


def test_partition_columns_keep_type_and_position_for_any_file_subset(spark, tmp_path):
    write_partitioned_files(tmp_path, "participants", PARTICIPANT_ROWS)
    warehouse = Warehouse(spark, tmp_path)
    assert_tables_equal(
        warehouse.read("participants"), arrow("participants", PARTICIPANT_ROWS)
    )
    for file, rows in zip(
        sorted(warehouse.files("participants")),
        [PARTICIPANT_ROWS[:2], PARTICIPANT_ROWS[2:3], PARTICIPANT_ROWS[3:]],
        strict=True,
    ):
        assert_tables_equal(
            warehouse.read("participants", [file]), arrow("participants", rows)
        )


def test_spark_file_listing_matches_filesystem_listing(spark, tmp_path, monkeypatch):
    write_partitioned_files(
        tmp_path / "team's data",
        "participants",
        PARTICIPANT_ROWS + SECOND_BATCH["participants"],
    )
    (tmp_path / "team's data/participants.parquet/_SUCCESS").write_text("done")
    filesystem_listing = Warehouse(spark, tmp_path / "team's data").files(
        "participants"
    )
    monkeypatch.setattr("matchmill.sources.scans.MAX_FILES_ASKED_FOR", 1)
    assert sorted(
        Warehouse(spark, tmp_path / "team's data").files("participants")
    ) == sorted(filesystem_listing)
    assert len(filesystem_listing) == 4


def test_merges_extract_with_null_type_columns(spark, tmp_path):
    write_tables(tmp_path, match_headers=[header("M")])
    extract = pa.table(
        {"match_id": ["N"], "game_mode": pa.nulls(1), "remark": pa.nulls(1)}
    )
    pq.write_table(extract, tmp_path / "match_headers_extract.parquet")
    for _ in range(2):
        merged_df = JOBS["merge_schema_drift"](
            spark, str(tmp_path), str(tmp_path), table="match_headers"
        )
        assert_rows(
            merged_df.select(extract.column_names),
            [("M", "CLASSIC", None), ("N", None, None)],
        )


def test_filter_prunes_partitions(spark, tmp_path):
    write_partitioned_files(tmp_path, "participants", PARTICIPANT_ROWS)
    with work_done(spark) as scan_metrics:
        assert (
            len(
                Warehouse(spark, tmp_path)
                .read("participants")
                .where("champion = '1e3'")
                .collect()
            )
            == 1
        )
    assert scan_metrics.rows_read == 1


def test_appended_rows_are_visible_and_preserve_empty_strings(spark, tmp_path):
    write_partitioned_files(tmp_path, "participants", PARTICIPANT_ROWS)
    warehouse = Warehouse(spark, tmp_path)
    new_rows = [seat("M", "e", "")]
    warehouse.append(
        {"participants": spark.createDataFrame(arrow("participants", new_rows))}
    )
    assert_tables_equal(
        pq.read_table(tmp_path / "participants.parquet"),
        arrow("participants", PARTICIPANT_ROWS + new_rows),
    )


def test_reads_files_with_different_pandas_dtypes_as_one_table(spark, tmp_path):
    complete_rows = [seat(f"M{n}", "a", **dict.fromkeys(METRICS, n)) for n in range(6)]
    batches = [
        complete_rows[:1],
        complete_rows[1:2],
        [complete_rows[2], seat("M", "b")],
        complete_rows[3:],
        [seat("M", "c", champion=None, win=None)],
    ]
    table_dir = tmp_path / "participants.parquet"
    table_dir.mkdir()
    for index, rows in enumerate(batches):
        arrow("participants", rows).to_pandas().to_parquet(
            table_dir / f"{index}.parquet"
        )
    result_df = read_table(spark, str(tmp_path), "participants")
    assert_tables_equal(
        result_df, arrow("participants", [row for rows in batches for row in rows])
    )
    with work_done(spark) as scan_metrics:
        assert len(result_df.where("match_id = 'M1'").collect()) == 1
    assert scan_metrics.rows_read == 1

    pq.write_table(pa.table({"kills": ["many"]}), table_dir / "text.parquet")
    with pytest.raises(IncompatibleColumnsError, match="kills"):
        read_table(spark, str(tmp_path), "participants")


@pytest.mark.parametrize(
    "name",
    [
        "incremental_champion_totals",
        "end_to_end_refresh",
        "merge_schema_drift",
        "stream_champion_stats",
        "stream_ingest_documents",
        "stream_merge_extract",
    ],
)
def test_incremental_job_gives_same_result_for_partitioned_and_flat_input(
    spark, tmp_path, name
):
    # Jobs that keep a working copy of participants do not see rows added to the source later.
    copied_table = (
        "participants" if name in ("end_to_end_refresh", "merge_schema_drift") else None
    )
    for tables in (
        FIRST_BATCH,
        {table: rows for table, rows in SECOND_BATCH.items() if table != copied_table},
    ):
        for table, rows in tables.items():
            write_landing_file(tmp_path / "flat", table, rows)
            write_partitioned_files(tmp_path / "partitioned", table, rows)
        result_df = JOBS[name](
            spark, str(tmp_path / "partitioned"), str(tmp_path / "out")
        )
        assert_tables_equal(result_df, answer(tmp_path / "flat", REFERENCE_SQL[name]))
