"""Rates, ratios and rounding as the reports define them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_ID_LENGTH = 12


def two_decimals(value: Column) -> Column:
    """Round a double by scaling it first, as most SQL engines do.

    ``round(value, 2)`` goes by the printed digits instead, and turns 201/200 into 1.01 where they give 1.0.
    """
    return F.round(value * 100, 0) / 100


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part`` as a percentage of ``whole``; null if that is zero."""
    return 100 * F.try_divide(part, whole)


def win_rate(win: Column | str = "win") -> Column:
    """Aggregate: the percentage of rows won. A row without an outcome is a loss."""
    return percent(F.count_if(win), F.count("*"))


def kda() -> Column:
    """Aggregate: kills plus assists per death, as a ratio of sums. Null without deaths."""
    return F.try_divide(F.sum("kills") + F.sum("assists"), F.sum("deaths"))


def total(column: Column | str) -> Column:
    """Aggregate: a sum that is 0, not null, without values."""
    return F.coalesce(F.sum(column), F.lit(0))


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate: whether two values differ. A floating variance cannot tell, being rarely exactly 0 once merged."""
    return F.min(column) < F.max(column)


def short_id(column: Column | str) -> Column:
    """An id cut to the length of a chart label."""
    return F.concat(F.substring(column, 1, SHORT_ID_LENGTH), F.lit("..."))
