"""UTC timestamp and date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start times come in two units: epoch values above this threshold are milliseconds, the rest are seconds.
EPOCH_MILLIS_THRESHOLD = 10**12
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400


def instant_of(epoch: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    is_millis = epoch.between(
        EPOCH_MILLIS_THRESHOLD + 1, MAX_EPOCH_SECONDS * 1000 + 999
    )
    is_seconds = epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.timestamp_millis(F.when(is_millis, epoch).when(is_seconds, epoch * 1000))


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(periods_since_epoch(timestamp, 3600) * 3600)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def start_of_week(date: Column | str) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.date_sub(date, F.weekday(date))
