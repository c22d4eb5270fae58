"""First, last and top-N row selection. Rows are pruned before the shuffle, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _one_per_key(
        df, keys, F.min_by(_other_columns(df, keys), F.struct(*order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _one_per_key(
        df, keys, F.max_by(_other_columns(df, keys), F.struct(*order_by))
    )


def top(df: DataFrame, order_by: str, tie_break: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows by descending ``order_by``, then ascending ``tie_break``. Nulls sort last in both."""
    validate_positive_ints(top_n=top_n)
    return df.orderBy(F.desc_nulls_last(order_by), F.asc_nulls_last(tie_break)).limit(
        top_n
    )


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: str,
    tie_break: str,
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the `top` rows of each group, with their 1-based rank in the new column ``rank_col``."""
    validate_positive_ints(top_n=top_n)
    window = Window.partitionBy(group_col).orderBy(
        F.desc_nulls_last(order_by), F.asc_nulls_last(tie_break)
    )
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= top_n
    )


def _other_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def _one_per_key(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_chosen")).select(*keys, "_chosen.*")
