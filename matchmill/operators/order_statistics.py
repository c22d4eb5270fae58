"""Exact medians and quartiles for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmill.operators.sequences import (
    sum_per_key,
    running_sum,
    with_running_measures,
)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column]
) -> DataFrame:
    """Return each key's non-null values at the given ascending ranks, and its non-null count as ``values_count``.

    Each rank function maps that count to a 1-based rank. Spark's built-in ``percentile`` holds all distinct values of
    a group in one task's memory. This builds a histogram first and computes cumulative counts across tasks.
    """
    frequency = F.col("_copies")
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative = with_running_measures(
        histogram,
        keys,
        [value_col],
        _reached=running_sum(frequency),
        _size=sum_per_key(frequency),
    )
    return cumulative.groupBy(*keys).agg(
        F.max("_size").alias("values_count"),
        *[
            F.min(
                F.when(F.col("_reached") >= rank_fn(F.col("_size")), F.col(value_col))
            ).alias(name)
            for name, rank_fn in rank_fns.items()
        ],
    )
