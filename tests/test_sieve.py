import pytest

from matchmill.operators import sieve
from matchmill.operators.sieve import split_by_bloom_filter
from tests.compare import simulate_cluster, to_tuples


@pytest.mark.parametrize(
    ("words", "most_others"), [(sieve.WORDS, 5), (256, 190), (1, 19_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(sieve, "WORDS", words)
    candidates, unmatched = (
        set(to_tuples(df))
        for df in split_by_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 20), ["id"]
        )
    )
    true_matches = {(n,) for n in range(0, 20_000, 20)}
    assert true_matches <= candidates and len(candidates - true_matches) <= most_others
    assert len(candidates | unmatched) == len(candidates) + len(unmatched) == 20_000


def test_matches_null_keys_and_preserves_duplicates_and_non_key_columns(spark):
    rows = [(None, "a", 1, 2), (None, "a", 1, 2), (1, None, 3, 4), (1, "a", 5, 6)]
    input_df = spark.createDataFrame(
        rows, "`a.b` long, name string, sifted int, sieve_word int"
    )
    keys_df = spark.createDataFrame(
        [(None, "a"), (1, None), (1, None)], "`a.b` long, name string"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        input_df, keys_df, ["a.b", "name"]
    )
    assert (to_tuples(candidates_df), to_tuples(unmatched_df)) == (rows[:3], rows[3:])
    assert candidates_df.columns == unmatched_df.columns == input_df.columns
    assert [
        df.count() for df in split_by_bloom_filter(input_df, keys_df.limit(0), ["name"])
    ] == [0, 4]


def test_shuffles_only_bloom_filter_words(spark):
    with simulate_cluster(spark):
        plan = (
            split_by_bloom_filter(spark.range(100), spark.range(10), ["id"])[0]
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
