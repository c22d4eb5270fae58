import random
from collections import Counter
from itertools import groupby, takewhile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchmill.operators import joins
from matchmill.operators.order_statistics import values_at_ranks
from matchmill.operators.sequences import (
    lead_value,
    sum_per_key,
    last_non_null,
    lag_value,
    running_count,
    running_sum,
    streak,
    trailing_sum,
    with_running_measures,
)
from matchmill.operators.unions import IncompatibleColumnsError, merged
from tests.compare import assert_rows, simulate_cluster, settings, to_tuples


def sequential_reference(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [row[2] for row in group]
        for row_number, row in enumerate(group, start=1):
            prefix = values[:row_number]
            yield (
                *row,
                row_number,
                sum(prefix),
                sum(values),
                sum(prefix[-10:]),
                len(list(takewhile(bool, reversed(prefix)))),
                prefix[-2] if row_number > 1 else None,
                values[row_number] if row_number < len(values) else None,
                next((value for value in reversed(prefix) if value > 17), None),
            )


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_running_measures_are_independent_of_partition_boundaries(spark, slices):
    rng = random.Random(slices)
    rows = [
        (rng.choice(["hot"] * 9 + ["a", "b", None]), step, rng.randrange(20))
        for step in range(200)
    ]
    rows.append(("single", 0, 3))
    value = F.col("value")
    with simulate_cluster(spark), settings(
        spark, {"spark.sql.shuffle.partitions": slices}
    ):
        result = with_running_measures(
            spark.createDataFrame(pa.table(list(zip(*rows)), ["key", "step", "value"])),
            ["key"],
            ["step"],
            place=running_count(),
            so_far=running_sum(value),
            overall=sum_per_key(value),
            lately=trailing_sum(value, 10),
            run=streak(value > 0),
            before=lag_value(value),
            after=lead_value(value),
            last_high=last_non_null(F.when(value > 17, value)),
        )
        assert_rows(result, list(sequential_reference(rows)))


def test_single_key_is_distributed_across_partitions(spark):
    with simulate_cluster(spark), settings(spark, {"spark.sql.shuffle.partitions": 32}):
        numbered_df = with_running_measures(
            spark.range(32_000).withColumn("key", F.lit("BOT")),
            ["key"],
            ["id"],
            n=running_count(),
        )
        partition_sizes = (
            numbered_df.filter("n = id + 1")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(size for _, size in partition_sizes) == 32_000
    assert max(size for _, size in partition_sizes) < 32_000 / 5


def test_values_at_ranks_are_exact(spark):
    df = spark.range(1, 1001).select(
        (F.col("id") % 2).alias("key"), F.greatest("id", F.lit(400)).alias("value")
    )
    with simulate_cluster(spark):
        result = values_at_ranks(
            df,
            ["key"],
            "value",
            low=lambda n: F.lit(200),
            mid=lambda n: n / 2,
            high=lambda n: n,
        )
        assert_rows(result, [(0, 500, 400, 500, 1000), (1, 500, 400, 499, 999)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_a_hot_key_where_a_plain_join_cannot(spark, how):
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    lookup = spark.range(50_000).groupBy((F.col("id") % 40_000).alias("key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with simulate_cluster(spark), settings(spark, low_skew_thresholds):
        plain_join_df = facts.join(lookup, "key", how)
        skew_join_df = joins.skew_join(facts, lookup, "key", how)
        assert sorted(to_tuples(skew_join_df)) == sorted(to_tuples(plain_join_df))
    assert (
        "skew=true" not in plain_join_df._jdf.queryExecution().executedPlan().toString()
    )
    assert "skew=true" in skew_join_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -7 WHEN 2 THEN id END AS key"
    facts = spark.range(0, 16_000, 1, 16).selectExpr(key_expr)
    lookup = spark.range(12_000).selectExpr("int(id % 9000) AS key", "id AS found")
    with simulate_cluster(spark), settings(spark, {"spark.sql.shuffle.partitions": 32}):
        joined_rows = to_tuples(
            joins.salted_join(facts, lookup, "key", how).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        to_tuples(facts.join(lookup, "key", how))
    )
    for hot_key in {7, -7, None} & {row[0] for row in joined_rows}:
        assert len({row[-1] for row in joined_rows if row[0] == hot_key}) > 8


@pytest.mark.parametrize("limit", [0, 2**20])
def test_lookups_match_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    stored = spark.sql("VALUES ('a', 1), (null, 1), ('z', null) AS t(key, n)")
    incoming = spark.sql(
        "VALUES ('a', 1), ('a', 2), ('a', 2), (null, 1), (null, null) AS t(key, n)"
    )
    assert_rows(joins.unseen_rows(incoming, stored, "key"), [("a", 2), (None, None)])
    assert_rows(
        joins.broadcast_or_salted_join(
            stored, incoming.select("key"), "key", "left_anti"
        ),
        [(None, 1), ("z", None)],
    )


def test_merge_compares_nested_columns_by_value(spark):
    stored = spark.sql(
        "SELECT 1 AS id, map('a', 1, 'b', 2) AS tags, array(1, 2) AS items, double('NaN') AS `x.y`"
    )
    extract = spark.sql(
        "VALUES (1L, map('b', 2, 'a', 1), array(1, 2)), (1L, null, array(2, 1)) AS t(id, tags, items)"
    )
    expected = [(1, '{"a": 1, "b": 2}', "[1, 2]", None), (1, None, "[2, 1]", None)]
    assert_rows(merged(stored, extract), expected)
    assert_rows(merged(merged(stored, extract), extract), expected)


def test_merge_rejects_incompatible_column_types(spark):
    with pytest.raises(
        IncompatibleColumnsError,
        match=r"Kills \(int and string\), win \(boolean and int\)",
    ):
        merged(
            spark.sql("SELECT 1 AS kills, true AS win"),
            spark.sql("SELECT '1' AS Kills, 1 AS win"),
        )
