"""Clustering of the stored tables on write, and range filters for data skipping on read.

Parquet stores min/max statistics for every row group and page. Writing rows sorted by id keeps those ranges narrow, so
a pushed-down id range filter reads only the pages that could contain a matching id.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_RANGES = 2_000
MAX_ID_BYTES = 256


class _ClusteringSpec(NamedTuple):
    """SQL expressions that group ids into files on write (``together``) and into filter ranges on read (``sought``)."""

    together: str
    sought: str
    most_ranges: int


# Match ids increase within each platform, so an id without its last six digits identifies a platform and about a week.
_MATCH_ID_PREFIX_SQL = r"regexp_replace(match_id, r'[0-9]{1,6}\z', '')"
# Player ids are random and have no locality, so each one gets a point lookup.
_CLUSTERING_SPECS = {
    "match_id": _ClusteringSpec(_MATCH_ID_PREFIX_SQL, _MATCH_ID_PREFIX_SQL, 32),
    "puuid": _ClusteringSpec("left(puuid, 3)", "puuid", 128),
}


def match_id_prefix() -> Column:
    """Return the match id prefix shared by about one week of matches on one platform."""
    return F.expr(_MATCH_ID_PREFIX_SQL)


def cluster_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Cluster and sort each table by match id, falling back to player id. Tables with neither are unchanged.

    This single shuffle halves file sizes, lets downstream jobs partially aggregate a match's rows before shuffling,
    and lets `build_id_range_filter` skip pages. Rebalancing also evens out file sizes and splits skewed ranges.
    """

    def cluster(df: DataFrame) -> DataFrame:
        key = next((key for key in _CLUSTERING_SPECS if key in df.columns), None)
        if key is None:
            return df
        with_id_range = df.withColumn(
            "_id_range", F.expr(_CLUSTERING_SPECS[key].together)
        )
        return (
            with_id_range.hint("rebalance", "_id_range")
            .drop("_id_range")
            .sortWithinPartitions(key)
        )

    return {name: cluster(df) for name, df in tables.items()}


def build_id_range_filter(incoming_df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown filter that matches every ``key`` value in ``incoming_df``, including null.

    If the ids form more ranges than the key's limit, the closest ranges are merged. The filter matches all rows if
    the key is not a clustering key, if there are more than `MAX_FILTER_RANGES` ranges before merging, or if an id is
    longer than `MAX_ID_BYTES` or is not valid UTF-8.
    """
    if key not in _CLUSTERING_SPECS:
        return F.lit(True)
    is_valid_id = f"is_valid_utf8({key}) AND octet_length({key}) <= {MAX_ID_BYTES}"
    range_rows = (
        incoming_df.selectExpr(
            f"isnull({key}) AS is_null", f"if({is_valid_id}, {key}, NULL) AS {key}"
        )
        .groupBy("is_null", F.expr(_CLUSTERING_SPECS[key].sought))
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .limit(MAX_FILTER_RANGES + 1)
        .collect()
    )
    non_null_ranges = [(row.low, row.high) for row in range_rows if not row.is_null]
    if len(range_rows) > MAX_FILTER_RANGES or not all(
        isinstance(low, str) for low, _ in non_null_ranges
    ):
        return F.lit(True)
    ranges = _merge_ranges(
        [(low.encode(), high.encode()) for low, high in non_null_ranges],
        _CLUSTERING_SPECS[key].most_ranges,
    )
    predicate = (
        f"{key} >= {_sql_string_literal(ranges[0][0])} AND {_binary_search_sql(key, ranges)}"
        if ranges
        else "false"
    )
    return F.expr(
        f"{predicate} OR isnull({key})"
        if len(non_null_ranges) < len(range_rows)
        else predicate
    )


def _merge_ranges(
    ranges: Sequence[tuple[bytes, bytes]], max_ranges: int
) -> list[tuple[bytes, bytes]]:
    """Merge ``ranges`` into at most ``max_ranges`` sorted, disjoint ranges, splitting at the widest gaps."""

    def to_int(value: bytes) -> int:
        return int.from_bytes(value.ljust(MAX_ID_BYTES, b"\0"), "big")

    lows = sorted(low for low, _ in ranges)
    highs = sorted(high for _, high in ranges)
    gaps = {
        i: to_int(lows[i]) - to_int(highs[i - 1])
        for i in range(1, len(ranges))
        if lows[i] > highs[i - 1]
    }
    split_points = sorted(
        {0, *heapq.nlargest(max_ranges - 1, gaps, gaps.get), len(ranges)}
    )
    return [(lows[start], highs[end - 1]) for start, end in pairwise(split_points)]


def _binary_search_sql(key: str, ranges: Sequence[tuple[bytes, bytes]]) -> str:
    """Build a SQL predicate that tests range membership by binary search, to limit comparisons per row.

    Assumes ``key`` is at or above the lower bound of the first range.
    """
    if len(ranges) == 1:
        return f"{key} <= {_sql_string_literal(ranges[0][1])}"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    pivot = _sql_string_literal(upper[0][0])
    return f"({key} < {pivot} AND {_binary_search_sql(key, lower)} OR {key} >= {pivot} AND {_binary_search_sql(key, upper)})"


def _sql_string_literal(value: bytes) -> str:
    return f"string(X'{value.hex()}')"
