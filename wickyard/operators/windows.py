"""Skew-resistant ordered windows that avoid processing an entire key in one task.

Each key's rows are split into consecutive slices, and the window is partitioned by key and slice.
State from earlier slices is passed in as extra rows that are dropped afterwards:

* `with_lookback` replicates the trailing rows of the previous slice, for bounded window frames;
* `with_running` adds one row that aggregates all earlier slices, for unbounded preceding frames.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, lit, sequence

from wickyard.functions.logic import ColumnOrName, to_column
from wickyard.functions.numbers import floor_div

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


class RunningAggregate(NamedTuple):
    """A running `F.sum`, `F.min` or `F.max` of `value` over preceding rows, plus the current row if `inclusive`."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    inclusive: bool = False


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_id: ColumnOrName,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows, sorted by `order`.

    `slice_id` must be non-decreasing along `order`. It may be null for all rows of a
    key that is too small to need slicing. `df` is read twice.
    """
    input_cols = {name: f"_{name}_input" for name in aggregates}
    sliced_df = df.withColumns(
        {
            "_part": to_column(slice_id),
            **{
                input_cols[name]: to_column(spec.value)
                for name, spec in aggregates.items()
            },
        }
    )

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = {
        input_cols[name]: spec.aggregate(input_cols[name])
        for name, spec in aggregates.items()
    }
    carry_in_df = (
        sliced_df.filter(col("_part").isNotNull())
        .groupBy(*keys, "_part")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prior_slices_window) for name, expr in agg_exprs.items()}
        )
    )

    slice_window = Window.partitionBy(*keys, "_part").orderBy("_own", *order)
    result_exprs = {
        name: spec.aggregate(input_cols[name]).over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, 0 if spec.inclusive else -1
            )
        )
        for name, spec in aggregates.items()
    }
    return (
        sliced_df.withColumn("_own", lit(True))
        .unionByName(
            carry_in_df.withColumn("_own", lit(False)), allowMissingColumns=True
        )
        .withColumns(result_exprs)
        .filter("_own")
        .select(*df.columns, *aggregates)
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    lookback: int,
    slice_length: int,
    *steps: WindowColumns,
) -> DataFrame:
    """Add window columns whose frames extend back by at most `lookback` along the integer `position`.

    Each step receives the window ordered by position, defines its own frames and may use columns from
    earlier steps; `lookback` must cover all steps combined. The single shuffle moves
    `1 + lookback / slice_length` times the input row count.
    """
    if lookback > slice_length:
        raise ValueError(
            f"A reach of {lookback} does not fit into slices of length {slice_length}."
        )
    primary_slice = floor_div("_position", slice_length)
    target_slices = sequence(
        primary_slice, floor_div(col("_position") + lookback, slice_length)
    )
    sliced_df = df.withColumn("_position", position).withColumn(
        "_part", explode(target_slices)
    )
    for step in steps:
        sliced_df = sliced_df.withColumns(
            step(Window.partitionBy(*keys, "_part").orderBy("_position"))
        )
    return sliced_df.filter(col("_part") == primary_slice).drop("_position", "_part")
