"""Feature vectors for the MLlib models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmill.functions.measures import has_multiple_values


def standardize_features(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the columns as an array of z-scores, using each one's mean and population standard deviation in ``df``.

    A constant column becomes 0. MLlib's StandardScaler uses the sample standard deviation instead.
    """
    stats = df.agg(
        *[
            F.array(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in columns
        ]
    ).first()
    return F.array(
        *[
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(columns, stats)
        ]
    )
