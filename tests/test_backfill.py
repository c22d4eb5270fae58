import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchmill.operators import joins
from matchmill.plans import backfill
from matchmill.plans.backfill import (
    backfill_participant_details,
    participant_details,
    with_details,
)
from matchmill.sources.warehouse import Warehouse
from tests.builders import arrow, body, entry, fetch, make_dataframe, seat, write_tables
from tests.compare import (
    assert_rows,
    assert_tables_equal,
    simulate_cluster,
    to_tuples,
    work_done,
)

NULL_BACKFILL_VALUES = (None, None, None, None)
ENTRIES = [
    "not an object",
    {"puuid": "ann", "teamId": 100, "teamPosition": "", "totalMinionsKilled": 0},
    entry("ann", teamId=200, teamPosition="TOP"),
    entry("bob", teamId="200", teamPosition=5, totalMinionsKilled=1.5),
    entry("BOT", teamId=100, totalMinionsKilled=1),
    entry("BOT", win=False, teamId=200, totalMinionsKilled=2),
    entry("BOT", championName=None, teamId=100),
    entry(None, teamId=100),
]
DOCUMENTS = [
    fetch(1, "M", body("M", [entry("ann", teamId=1)]), status=429),
    fetch(2, "asked for another", body("M", ENTRIES)),
    fetch(3, "M", body("M", [entry("ann", teamId=3), entry("cy", teamId=3)])),
]
CASES = [
    *[(seat("M", "ann", "Other", None, kills=4), (100, "", 0, 2))] * 2,
    (seat("M", "bob"), (None, None, None, 2)),
    (seat("M", "BOT"), (100, None, 1, 2)),
    (seat("M", "BOT", win=False), (200, None, 2, 2)),
    *[
        (seat("M", "BOT", champion, win), NULL_BACKFILL_VALUES)
        for champion, win in [("ana", True), (None, True), ("Ana", None)]
    ],
    *[
        (seat(*ids), NULL_BACKFILL_VALUES)
        for ids in [
            ("M", "cy"),
            ("m", "ann"),
            ("M", None),
            (None, "ann"),
            ("M", "trueAna"),
        ]
    ],
]
STORED_ROWS = [row for row, _ in CASES]


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, write_tables(tmp_path, participants=STORED_ROWS))


def test_backfill_uses_first_matching_entry_and_is_idempotent(spark, store):
    expected = [
        (*row, *details)
        for row, (_, details) in zip(
            to_tuples(arrow("participants", STORED_ROWS)), CASES
        )
    ]
    for _ in range(2):
        assert backfill_participant_details(
            store, make_dataframe(spark, "match_documents", DOCUMENTS)
        ) == (5, 8)
        assert_rows(store.read("participants"), expected)


def test_rows_without_source_document_keep_existing_team_id(spark):
    participants_df = make_dataframe(
        spark, "participants", [seat("M", "ann"), seat("N", "ann")]
    )
    merged_df = participants_df.withColumns(
        {"team_id": F.lit(7).cast("long"), "seat": F.lit("x"), "details": F.lit("y")}
    )
    result_df = with_details(
        merged_df, make_dataframe(spark, "match_documents", DOCUMENTS)
    )
    assert_rows(
        result_df.drop(*participants_df.columns),
        [(100, "x", "y", "", 0, 2), (7, "x", "y", None, None, None)],
    )


def test_failed_write_leaves_table_unchanged(spark, store, tmp_path, monkeypatch):
    failing_predicate = F.isnull(F.raise_error("disk full"))
    monkeypatch.setattr(
        backfill,
        "with_details",
        lambda *tables: with_details(*tables).filter(failing_predicate),
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION. disk full"):
        backfill_participant_details(
            store, make_dataframe(spark, "match_documents", DOCUMENTS)
        )
    assert_tables_equal(
        pq.read_table(tmp_path / "participants.parquet"),
        arrow("participants", STORED_ROWS),
    )


def test_rows_without_match_document_are_not_shuffled(spark):
    participants_df = spark.range(200_000).selectExpr(
        "md5(string(id)) AS match_id", "'ann' AS puuid", "'' champion", "true win"
    )
    with simulate_cluster(spark), work_done(spark) as metrics:
        assert (
            len(
                with_details(
                    participants_df, make_dataframe(spark, "match_documents", DOCUMENTS)
                ).toArrow()
            )
            == 200_000
        )
    assert metrics.bytes_shuffled < 20_000


def test_match_prefilter_does_not_compute_participant_key(spark, store):
    result_df = with_details(
        store.read("participants"), make_dataframe(spark, "match_documents", DOCUMENTS)
    )
    probes = [
        line
        for line in result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "xxhash64" in line
    ]
    assert probes and not any(
        "xxhash64(seat" in line or "xxhash64(concat" in line for line in probes
    )


def test_unmatched_participants_of_skewed_match_are_not_shuffled(spark):
    participants_df = spark.range(200_000).selectExpr(
        "'M' AS match_id",
        "if(id = 0, 'ann', md5(string(id))) AS puuid",
        "'' champion",
        "true win",
    )
    with simulate_cluster(spark), work_done(spark) as metrics:
        team_ids = with_details(
            participants_df, make_dataframe(spark, "match_documents", DOCUMENTS)
        ).toArrow()["team_id"]
    assert len(team_ids) == 200_000 and team_ids.drop_null().to_pylist() == [100]
    assert metrics.bytes_shuffled < 50_000


def test_unmatched_participants_keep_existing_values(spark):
    keys = [
        ("M", "ann"),
        ("M", "stranger"),
        ("M", None),
        ("M", ""),
        ("", "ann"),
        (None, "ann"),
        (None, None),
    ] * 2
    participants_df = make_dataframe(
        spark, "participants", [seat(*key) for key in keys]
    )
    merged_df = participants_df.withColumns(
        {"team_id": F.lit(7).cast("long"), "match": F.lit("x")}
    )
    with simulate_cluster(spark):
        result_df = with_details(
            merged_df, make_dataframe(spark, "match_documents", DOCUMENTS)
        )
        assert_rows(
            result_df.select("match_id", "puuid", "match", "team_id", backfill.SOURCE),
            [
                (*key, "x", *((100, 2) if key == ("M", "ann") else (7, None)))
                for key in keys
            ],
        )


def test_numeric_match_ids_join_to_documents(spark):
    participants_df = make_dataframe(
        spark, "participants", [seat("12", "ann"), seat("13", "ann")]
    )
    documents_df = make_dataframe(
        spark,
        "match_documents",
        [fetch(1, "12", body("12", [entry("ann", teamId=100)]))],
    )
    result_df = with_details(
        participants_df.withColumn("match_id", F.col("match_id").cast("long")),
        documents_df,
    )
    assert_rows(result_df.select("match_id", "team_id"), [(12, 100), (13, None)])


def test_document_entries_are_shuffled_once(spark):
    details_df = participant_details(
        make_dataframe(spark, "match_documents", DOCUMENTS)
    )
    assert (
        details_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_keeps_first_entry_per_match_and_player(spark):
    def make_entries(*puuids):
        return [entry(puuid, teamId=index) for index, puuid in enumerate(puuids)]

    payloads = [
        ("M", make_entries("a", "a", None, "=a")),
        ("M=", make_entries(None, "a", "a")),
        ("", make_entries("", "", "a")),
    ]
    payloads += [
        ("M", make_entries("late", "a")),
        (None, make_entries("a")),
        ("empty", []),
        ("empty", make_entries("a")),
        ("bare", None),
    ]
    documents = [
        fetch(n, "asked", body(*payload)) for n, payload in enumerate(payloads)
    ] + [fetch(99, "M", None)]
    with simulate_cluster(spark):
        details_df = participant_details(
            make_dataframe(spark, "match_documents", documents * 2).repartition(4)
        )
        assert_rows(
            details_df.select(
                "match_id", "details.team_id", f"details.{backfill.SOURCE}"
            ),
            [("M", 0, 0), ("M", 3, 0), ("M=", 1, 1), ("", 0, 2), ("", 2, 2)],
        )


def test_backfill_counts_all_rows_without_rereading_output(spark, tmp_path):
    num_rows = 10_000
    store = Warehouse(
        spark,
        write_tables(
            tmp_path,
            participants=STORED_ROWS + [seat(f"N{n}", "ann") for n in range(num_rows)],
        ),
    )
    with simulate_cluster(spark), work_done(spark) as metrics:
        counts = backfill_participant_details(
            store, make_dataframe(spark, "match_documents", DOCUMENTS)
        )
    assert counts == (5, 8 + num_rows) and 0 < metrics.rows_read // num_rows <= 3


def test_hot_key_detection_does_not_build_prefilter(spark):
    documents_df = make_dataframe(spark, "match_documents", DOCUMENTS)
    with simulate_cluster(spark), work_done(spark) as metrics:
        with_details(make_dataframe(spark, "participants", STORED_ROWS), documents_df)
    assert metrics.rows_read == 0


def test_hot_key_is_salted_across_partitions_and_all_duplicates_are_backfilled(
    spark, monkeypatch
):
    partition_ids = []
    original_join = backfill.salted_join

    def spy_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        partition_ids.extend(
            to_tuples(joined_df.filter("puuid = 'ann'").select(F.spark_partition_id()))
        )
        return joined_df

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(backfill, "salted_join", spy_join)
    participants_df = make_dataframe(
        spark,
        "participants",
        [seat("M", "ann"), seat("N", "ann"), seat("M", None)] * 400,
    ).repartition(8)
    with simulate_cluster(spark):
        result_df = with_details(
            participants_df, make_dataframe(spark, "match_documents", DOCUMENTS)
        )
        assert_rows(result_df.groupBy("team_id").count(), [(100, 400), (None, 800)])
    assert len(set(partition_ids)) > 2


@pytest.mark.parametrize(
    ("stored", "documents", "expected"),
    [
        ([], DOCUMENTS, (0, 0)),
        (STORED_ROWS, [], (0, 13)),
        ([], [], (0, 0)),
        ([seat(None, None)] * 2, DOCUMENTS, (0, 2)),
    ],
)
def test_counts_handle_empty_tables_and_null_ids(
    spark, tmp_path, stored, documents, expected
):
    store = Warehouse(spark, write_tables(tmp_path, participants=stored))
    assert (
        backfill_participant_details(
            store, make_dataframe(spark, "match_documents", documents)
        )
        == expected
    )
    assert store.read("participants").count() == len(stored)


def test_row_with_existing_source_counts_as_matched(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    participants_df = make_dataframe(
        spark, "participants", [seat("M", "ann"), seat("N", "ann")]
    )
    store.replace(
        {
            "participants": participants_df.withColumn(
                backfill.SOURCE, F.lit(9).cast("long")
            )
        }
    )
    assert backfill_participant_details(
        store, make_dataframe(spark, "match_documents", DOCUMENTS)
    ) == (2, 0)
    assert_rows(
        store.read("participants").select("match_id", backfill.SOURCE),
        [("M", 2), ("N", 9)],
    )
