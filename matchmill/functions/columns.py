"""Helpers for column names and expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark reads it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def all_not_null(*columns: Column | str) -> Column:
    """Return a predicate that is true when none of the columns is null."""
    return reduce(and_, (F.isnotnull(column) for column in columns))


def prevent_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown and avoid recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse a document once
    per reference. A filter on a generator's output cannot be pushed below the generator.
    """
    return F.explode(F.array(value))


def first_elements(array: Column | str, count: int) -> Column:
    """Return the first ``count`` elements of an array, or the whole array if it is shorter."""
    return F.slice(array, 1, F.least(F.size(array), F.lit(count)).cast("int"))
