"""A blocked Bloom filter that finds the rows of a large table that may have a join match, without shuffling it.

Each key sets a few bits in one 64-bit word (Putze et al. 2007). The filter has at most `WORDS` rows regardless of the
number of keys, which bounds the broadcast size. The false positive rate is below 1% for up to 4 million keys. More
keys raise that rate, which slows the downstream exact join but never drops a matching row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmill.functions.columns import quoted, get_unique_column_name

WORDS = 2**20
_BITS_PER_KEY = 4


def with_bloom_filter_flag(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every row whose keys occur in ``build_df`` and false for most others.

    Key comparison is null-safe. The keys must have the same types in both tables.
    """
    word_col = get_unique_column_name(rows, "sieve_word")
    bits_col = get_unique_column_name(rows, "sieve_bits")
    word_idx, mask = _bloom_word_and_mask(keys)
    bloom_df = build_df.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return (
        rows.join(F.broadcast(bloom_df), word_idx == F.col(word_col), "left")
        .withColumn(flag_col, might_match)
        .drop(word_col, bits_col)
    )


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may have a match in ``build_df`` and those that definitely do not."""
    flag_col = get_unique_column_name(rows, "sifted")
    flagged_df = with_bloom_filter_flag(rows, build_df, keys, flag_col)
    return flagged_df.filter(F.col(flag_col)).drop(flag_col), flagged_df.filter(
        ~F.col(flag_col)
    ).drop(flag_col)


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Derive the word index from the key hash's low bits and the bit mask from its high bits. Shifts are modulo 64."""
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({hash_expr}, {58 - 6 * n})))"
        for n in range(_BITS_PER_KEY)
    ]
    return F.expr(f"pmod({hash_expr}, {WORDS})"), F.expr(" | ".join(bit_exprs))
