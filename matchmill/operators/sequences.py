"""Skew-resistant running measures that do not need all rows of a key in one task.

``Window.partitionBy(player)`` sends all bot games to a single task. This module instead range-partitions the rows by
(key, order) into slices of similar size, so a hot key spans many slices. Each measure is computed in three steps:

1. aggregate each key's rows within each slice into a summary;
2. combine the summaries of the key's other slices into one carry value;
3. evaluate the window within the slice, starting from the carry value.

Only the first and last key of a slice can cross its boundaries, so each slice needs at most two carry values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchmill.sources.scratch import checkpoint_dataframe

_SLICE_COLUMN = "_slice"
_ROWS_FROM_END_COLUMN = "_from_end"
_RUNNING_COUNT_COLUMN = "_rows_so_far"
# `monotonically_increasing_id` stores the row number within the partition in the low 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class RunningMeasure:
    """The three steps of a running measure.

    ``carry`` receives an ordered window over a key's slices, and ``finish`` one over the key's rows within a slice.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows sorted ascending by ``order_by``."""
    sliced_df = checkpoint_dataframe(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*[F.desc(name) for name in (*keys, *order_by)])
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                _ROWS_FROM_END_COLUMN: F.monotonically_increasing_id().bitwiseAND(
                    _ROW_NUMBER_MASK
                ),
            }
        )
    )
    join_key = F.struct(*keys, _SLICE_COLUMN)
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carry_df = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            F.count("*").alias("_rows"),
            *[m.summary.alias(f"_summary_{name}") for name, m in measures.items()],
        )
        .withColumn(
            _RUNNING_COUNT_COLUMN, F.sum("_rows").over(_cumulative_frame(slice_window))
        )
        .select(
            join_key.alias("_part"),
            F.count("*").over(_unbounded_frame(slice_window)).alias("_slices"),
            *[
                m.carry(F.col(f"_summary_{name}"), slice_window).alias(
                    f"_carried_{name}"
                )
                for name, m in measures.items()
            ],
        )
        .filter(F.col("_slices") > 1)
    )
    row_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(
        F.desc(_ROWS_FROM_END_COLUMN)
    )
    measure_cols = [
        m.finish(F.col(f"_carried_{name}"), row_window).alias(name)
        for name, m in measures.items()
    ]
    # Repartition for the window before the join to keep the carry values out of the shuffle.
    joined_df = sliced_df.repartition(*keys, _SLICE_COLUMN).join(
        F.broadcast(carry_df), join_key == F.col("_part"), "left"
    )
    return joined_df.select(*df.columns, *measure_cols)


def running_sum(value: Column) -> RunningMeasure:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return RunningMeasure(
        F.sum(value),
        lambda sums, slice_window: F.sum(sums).over(_preceding_frame(slice_window)),
        lambda carried, row_window: _zero_if_null(carried)
        + F.sum(value).over(_cumulative_frame(row_window)),
    )


def running_count() -> RunningMeasure:
    """Compute the 1-based row number within each key."""
    return running_sum(F.lit(1))


def sum_per_key(value: Column) -> RunningMeasure:
    """Sum a non-null value over all rows of each key."""
    return RunningMeasure(
        F.sum(value),
        lambda sums, slice_window: F.sum(sums).over(_unbounded_frame(slice_window)),
        lambda carried, row_window: F.coalesce(
            carried, F.sum(value).over(_unbounded_frame(row_window))
        ),
    )


def trailing_sum(value: Column, window_size: int) -> RunningMeasure:
    """Compute the rolling sum of a non-null integer over the current row and up to ``window_size - 1`` preceding rows."""
    lookback = window_size - 1
    tail = F.collect_list(
        F.when(
            F.col(_ROWS_FROM_END_COLUMN) < lookback,
            F.struct(_ROWS_FROM_END_COLUMN, value.alias("value")),
        )
    )

    def finish(latest_first: Column, row_window: WindowSpec) -> Column:
        num_missing = F.greatest(
            window_size - F.row_number().over(row_window), F.lit(0)
        )
        carried_sum = F.aggregate(
            F.slice(latest_first, 1, num_missing),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return _zero_if_null(carried_sum) + F.sum(value).over(
            row_window.rowsBetween(-lookback, 0)
        )

    return RunningMeasure(
        F.sort_array(tail, asc=False)["value"],
        lambda tails, slice_window: F.reverse(
            F.flatten(
                F.collect_list(tails).over(slice_window.rowsBetween(-window_size, -1))
            )
        ),
        finish,
    )


def streak(condition: Column) -> RunningMeasure:
    """Count the consecutive rows, ending at the current row, for which a non-null condition is true."""
    break_position = F.when(~condition, F.col(_ROWS_FROM_END_COLUMN))

    def carry(rows_after_break: Column, slice_window: WindowSpec) -> Column:
        last_break = F.max(F.col(_RUNNING_COUNT_COLUMN) - rows_after_break).over(
            _preceding_frame(slice_window)
        )
        return F.lag(_RUNNING_COUNT_COLUMN).over(slice_window) - _zero_if_null(
            last_break
        )

    def finish(carried: Column, row_window: WindowSpec) -> Column:
        rows_since_break = F.min(break_position).over(
            _cumulative_frame(row_window)
        ) - F.col(_ROWS_FROM_END_COLUMN)
        return F.coalesce(
            rows_since_break, _zero_if_null(carried) + F.row_number().over(row_window)
        )

    return RunningMeasure(
        F.min(break_position) - F.min(_ROWS_FROM_END_COLUMN), carry, finish
    )


def lag_value(value: Column) -> RunningMeasure:
    """Get the value from the previous row, or null for a key's first row."""
    return RunningMeasure(
        F.min_by(value, _ROWS_FROM_END_COLUMN),
        lambda last_values, slice_window: F.lag(last_values).over(slice_window),
        lambda carried, row_window: F.when(
            _is_slice_boundary(F.lag, row_window), carried
        ).otherwise(F.lag(value).over(row_window)),
    )


def lead_value(value: Column) -> RunningMeasure:
    """Get the value from the next row, or null for a key's last row."""
    return RunningMeasure(
        F.max_by(value, _ROWS_FROM_END_COLUMN),
        lambda first_values, slice_window: F.lead(first_values).over(slice_window),
        lambda carried, row_window: F.when(
            _is_slice_boundary(F.lead, row_window), carried
        ).otherwise(F.lead(value).over(row_window)),
    )


def last_non_null(value: Column) -> RunningMeasure:
    """Forward-fill with the latest non-null value up to and including the current row."""
    return RunningMeasure(
        F.min_by(value, F.when(value.isNotNull(), F.col(_ROWS_FROM_END_COLUMN))),
        lambda last_values, slice_window: F.last(last_values, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
        lambda carried, row_window: F.coalesce(
            F.last(value, ignorenulls=True).over(_cumulative_frame(row_window)), carried
        ),
    )


def _is_slice_boundary(
    offset_fn: Callable[[str], Column], row_window: WindowSpec
) -> Column:
    return offset_fn(_ROWS_FROM_END_COLUMN).over(row_window).isNull()


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
