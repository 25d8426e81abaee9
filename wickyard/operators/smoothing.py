"""Parallel exponential smoothing of sequences of any length, without Python UDFs.

The recurrence `s[i] = decay * s[i - 1] + x[i]` is linear. Within a block it is a running sum of
rescaled inputs, and the carry-in from earlier blocks is computed from one total per block.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wickyard.functions.numbers import floor_div

_MAX_BLOCK_LENGTH = 2048
# Cap the rescaling factor at e^460 (about 1e200) to stay well clear of double overflow.
_MAX_LOG_GROWTH = 460


class Recurrence(NamedTuple):
    """The recurrence `s[i] = decay * s[i - 1] + addend[i]`, with initial state 0 and decay between 0 and 1."""

    decay: float
    addend: Column


def with_recurrences(
    df: DataFrame, keys: Sequence[str], index: str, **recurrences: Recurrence
) -> DataFrame:
    """Add a column for each recurrence. `index` is the zero-based row index per key; `df` is read twice."""
    min_decay = min(decay for decay, _ in recurrences.values())
    block_length = min(_MAX_BLOCK_LENGTH, int(_MAX_LOG_GROWTH / -math.log(min_decay)))
    step = col("_step")

    scaled_df = df.withColumns(
        {"_block": floor_div(index, block_length), "_step": col(index) % block_length}
    ).withColumns(
        {
            name: addend * F.pow(lit(decay), -step)
            for name, (decay, addend) in recurrences.items()
        }
    )
    carry_in_df = (
        scaled_df.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in recurrences))
        .withColumns(
            {
                name: _block_carry_in(name, decay**block_length, keys)
                for name, (decay, _) in recurrences.items()
            }
        )
        .withColumn("_step", lit(-1))
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_exprs = {
        name: F.sum(name).over(running_window) * F.pow(lit(decay), step)
        for name, (decay, _) in recurrences.items()
    }
    return (
        scaled_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(result_exprs)
        .filter(step >= 0)
        .drop("_block", "_step")
    )


def _block_carry_in(
    block_total_col: str, block_decay: float, keys: Sequence[str]
) -> Column:
    """Return the contribution of all earlier blocks at the start of a block.

    The lookback extends until even the largest double would decay to zero, so it includes every
    contribution that a row-by-row loop would retain.
    """
    log_double_range = math.log(sys.float_info.max) - math.log(math.ulp(0.0))
    block_window = Window.partitionBy(*keys).orderBy("_block")
    carry_in = lit(0.0)
    for lag in range(math.ceil(log_double_range / -math.log(block_decay)), 0, -1):
        carry_in = (
            carry_in + F.lag(block_total_col, lag, 0.0).over(block_window)
        ) * block_decay
    return carry_in
