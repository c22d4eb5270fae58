"""Joins between a large fact table with hot keys and a lookup table that also grows with the data.

* `salted_join` is for rows read directly from a stored table, which may contain any number of duplicates.
* `skew_join` is for derived rows that are already deduplicated, and needs no extra scan.
* `broadcast_or_salted_join` is for a lookup table that is likely, but not guaranteed, to be small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.functions.columns import quoted
from matchmill.functions.measures import total
from matchmill.operators.sieve import split_by_bloom_filter
from matchmill.sources.layout import build_id_range_filter

SALT = "_salt"
ROWS_PER_SALT, SAMPLED_PER_SALT = 10_000, 5
MAX_SALTS_PER_KEY = 10_000
# A key outside the top 100 holds under 1% of the rows, and adaptive query execution (AQE) can still split it.
MAX_SALTED_KEYS = 100
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 32


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that lets AQE split a hot key of ``facts`` across tasks.

    Spark splits a skewed join only if both sides are shuffled specifically for it and no downstream operator relies on
    its partitioning. A lookup aggregated by the join key, the usual case here, breaks the first condition, and a
    downstream aggregation by that key breaks the second. Adding the key's hash to the join condition gives the join
    its own partitioning without changing the result. A lookup that turns out to be small is still broadcast.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    condition = " AND ".join(
        "{0} = {1} AND hash(string({0})) = hash(string({1}))".format(
            *map(quoted, names)
        )
        for names in key_aliases.items()
    )
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keep_salt: bool = False,
    hot: Mapping[str | None, int] | None = None,
) -> DataFrame:
    """Detect and salt the hot keys of ``facts``, including null, then perform a `skew_join`.

    AQE measures skew in compressed bytes, so it misses skew from heavily duplicated rows. The salt is derived from the
    input partition id: unlike a random number it is stable across task retries, and unlike a hash it can separate
    identical rows. The lookup rows of a hot key are replicated for each salt value.

    ``keep_salt`` retains the `SALT` column for a later shuffle. If ``facts`` comes from an expensive filter on a table,
    pass that table's `detect_hot_keys` result as ``hot`` to avoid evaluating the filter just to detect them.
    """
    hot = detect_hot_keys(facts, key) if hot is None else hot
    if not hot:
        joined = skew_join(facts, lookup, key, how).withColumn(SALT, F.lit(0))
    else:
        map_literals = [
            F.lit(value)
            for pair in hot.items()
            if pair[0] is not None
            for value in pair
        ]
        salts_for_key = (
            F.try_element_at(F.create_map(*map_literals), F.col(key))
            if map_literals
            else F.lit(None)
        )
        num_salts = F.when(F.isnull(key), hot.get(None, 1)).otherwise(
            F.coalesce(salts_for_key, F.lit(1))
        )
        salted_facts = facts.withColumn(SALT, F.spark_partition_id() % num_salts)
        joined = skew_join(
            salted_facts,
            lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
            [key, SALT],
            how,
        )
    return joined if keep_salt else joined.drop(SALT)


def detect_hot_keys(facts: DataFrame, *keys: str) -> dict[str | None, int]:
    """Estimate the salt count for each hot value in ``keys``. A small sample suffices, as salting changes no result."""
    samples_per_salt = min(SAMPLED_PER_SALT, ROWS_PER_SALT)
    num_salts = F.least(
        F.floor(F.count("*") / samples_per_salt), F.lit(MAX_SALTS_PER_KEY)
    )
    sample = facts.select(*keys).sample(samples_per_salt / ROWS_PER_SALT, seed=0)
    salt_counts = (
        sample.select(F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(num_salts.alias("parts"))
    )
    return dict(
        salt_counts.filter(F.col("parts") > 1)
        .orderBy(F.desc("parts"), "key")
        .limit(MAX_SALTED_KEYS)
        .collect()
    )


def broadcast_or_salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup passes `fits_broadcast`; otherwise fall back to `salted_join`."""
    if fits_broadcast(lookup):
        return skew_join(facts, F.broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of a DataFrame with a flat schema is at most `MAX_BROADCAST_BYTES`.

    Spark would also detect this, but only after starting to shuffle the large side of the join.
    """
    row_bytes = (
        F.octet_length(F.concat_ws("", *map(quoted, rows.columns))) + _BYTES_PER_ROW
    )
    return rows.agg(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def prefilter_by_keys(stored: DataFrame, arrivals: DataFrame, key: str) -> DataFrame:
    """Prefilter ``stored`` before it is shuffled with a much smaller table.

    Keeps every row whose key (including null) occurs in ``arrivals``, plus any Bloom filter false positives. For match
    and player ids, predicate pushdown skips pages that contain only other id ranges.
    """
    return split_by_bloom_filter(
        stored.filter(build_id_range_filter(arrivals, key)), arrivals, [key]
    )[0]


def unseen_rows(arrivals: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of ``arrivals`` not in ``stored`` (null-safe). ``key`` can be any selective column."""
    columns = list(map(quoted, arrivals.columns))
    candidates = prefilter_by_keys(stored.select(*columns), arrivals, key)
    combined = arrivals.withColumn("_stored", F.lit(False)).unionByName(
        candidates.withColumn("_stored", F.lit(True))
    )
    return (
        combined.groupBy(*columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter(~F.col("_stored"))
        .drop("_stored")
    )
