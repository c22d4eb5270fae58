"""Test that ID lookups return all matching rows while skipping most other data."""

import random

import pytest
from pyspark.sql import functions as F

from matchmill.operators.joins import prefilter_by_keys
from matchmill.plans.merge import merge_into
from matchmill.sources.compaction import MAX_NEW_FILES
from matchmill.sources.layout import build_id_range_filter
from matchmill.sources.warehouse import Warehouse
from tests.builders import make_dataframe, header
from tests.compare import to_tuples, work_done

# Synthetic ID fragments, including characters that a filter must escape or compare in byte order.
ID_FRAGMENTS = [
    "EUW1_",
    "euw1_",
    "7",
    "000000",
    "999999",
    "'",
    "\\",
    "%",
    "\0",
    "é",
    "￿",
    "😀",
    " ",
]


@pytest.mark.parametrize(
    ("table", "key"), [("players", "puuid"), ("match_headers", "match_id")]
)
@pytest.mark.parametrize("wanted", [0, 1, 20, 400])
def test_range_filter_keeps_all_lookup_ids_and_prunes_some_others(
    spark, table, key, wanted
):
    rng = random.Random(wanted)
    ids = list(
        {"".join(rng.choices(ID_FRAGMENTS, k=n % 5)) or None: n for n in range(2_000)}
    ) + [""]
    lookup_ids = {*rng.sample(ids, wanted), *[None, ""][: wanted // 10]}
    stored_df, incoming_df = (
        make_dataframe(spark, table, [{key: value} for value in values]).select(key)
        for values in (ids, lookup_ids)
    )
    assert (
        lookup_ids
        <= {
            value
            for (value,) in to_tuples(
                stored_df.filter(build_id_range_filter(incoming_df, key))
            )
        }
        < set(ids)
    )


@pytest.mark.parametrize("odd", ["string(X'FF41')", "repeat('x', 10000)"])
def test_prefilter_keeps_invalid_utf8_and_oversized_ids(spark, tmp_path, odd):
    spark.sql(f"SELECT explode(array('a', 'z', {odd})) AS puuid").write.parquet(
        str(tmp_path / "ids")
    )
    stored_df = spark.read.parquet(str(tmp_path / "ids"))
    assert (
        prefilter_by_keys(stored_df, stored_df.filter("puuid != 'z'"), "puuid").count()
        == 2
    )


def test_match_id_ranges_are_bounded_by_incoming_ids(spark):
    stored_df = make_dataframe(
        spark,
        "match_headers",
        [header(f"{platform}_7{n:06d}") for platform in "AB" for n in range(100)],
    )
    incoming_df = make_dataframe(
        spark,
        "match_headers",
        [header("A_7000010"), header("A_7000019"), header("B_7000050")],
    )
    assert (
        stored_df.filter(build_id_range_filter(incoming_df, "match_id")).count() == 11
    )


def test_repeated_small_merges_bound_file_count_and_preserve_data_skipping(
    spark, tmp_path
):
    def make_players(start, end):
        return spark.range(start, end, numPartitions=1).select(
            F.md5(F.col("id").cast("string")).alias("puuid")
        )

    store = Warehouse(spark, tmp_path)
    initial_count = 500_000
    max_file_count = 0
    store.replace({"players": make_players(0, initial_count)})
    for batch in range(50):
        merge_into(
            store,
            {
                "players": make_players(
                    initial_count + 3 * batch - 2, initial_count + 3 * batch + 3
                )
            },
        )
        max_file_count = max(max_file_count, len(store.files("players")))
    with work_done(spark) as metrics:
        merge_into(store, {"players": make_players(-3, 2)})
    assert max_file_count <= MAX_NEW_FILES + 2
    assert 0 < metrics.rows_read < initial_count / 10
    assert to_tuples(
        store.read("players").selectExpr("count(*)", "count(DISTINCT puuid)")
    ) == [(initial_count + 153,) * 2]
