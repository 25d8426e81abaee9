"""Window functions over candle series, partitioned into time slices to spread a long series over many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, log, unix_micros, when

from wickyard.functions.logic import ColumnOrName
from wickyard.functions.numbers import ratio
from wickyard.functions.times import HOUR, WEEK, period_index
from wickyard.operators.windows import (
    RunningAggregate,
    WindowColumns,
    with_lookback,
    with_running,
)
from wickyard.schemas import HOURLY_SERIES, SERIES

OPEN_TIME = "open_time_utc"
# A series has one candle per open time, so a slice's duration bounds its row count.
SLICE_LENGTH = 8 * WEEK
_CANDLES_PER_SLICE = 2048


def with_running_aggregates(
    facts: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each series' whole history."""
    return with_running(
        facts, keys, [OPEN_TIME], period_index(OPEN_TIME, SLICE_LENGTH), **aggregates
    )


def with_row_index(facts: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
    """Add `index`, the number of earlier candles in the series, and any other running aggregates."""
    return with_running_aggregates(
        facts, SERIES, index=RunningAggregate(F.sum, lit(1)), **aggregates
    ).fillna(0, ["index"])


def with_time_window(
    hourly_df: DataFrame, lookback_hours: int, columns: WindowColumns
) -> DataFrame:
    """Add window columns with a time-based lookback. Range frame bounds are in microseconds."""
    return with_lookback(
        hourly_df,
        HOURLY_SERIES,
        unix_micros(OPEN_TIME),
        lookback_hours * HOUR,
        SLICE_LENGTH,
        columns,
    )


def with_row_window(
    facts: DataFrame, lookback_rows: int, *steps: WindowColumns
) -> DataFrame:
    """Add `index` and window columns with a row-based lookback, ignoring time gaps."""
    return with_lookback(
        with_row_index(facts),
        SERIES,
        col("index"),
        lookback_rows,
        _CANDLES_PER_SLICE,
        *steps
    )


def lag_by_hours(value: ColumnOrName, hours: int, window: WindowSpec) -> Column:
    """Return `value` from the candle that opens exactly `hours` earlier. For use within `with_time_window`."""
    return first(value).over(window.rangeBetween(-hours * HOUR, -hours * HOUR))


def with_previous_hour(hourly_df: DataFrame, **lag_cols: ColumnOrName) -> DataFrame:
    """Add values from the candle exactly one hour earlier, or null if that candle is missing."""
    return with_time_window(
        hourly_df,
        1,
        lambda window: {
            name: lag_by_hours(value, 1, window) for name, value in lag_cols.items()
        },
    )


def filter_positive_closes(facts: DataFrame) -> DataFrame:
    """Keep facts with a positive close price and add that price as the double column `close`."""
    return facts.filter(col("close_price") > 0).withColumn(
        "close", col("close_price").cast("double")
    )


def compute_hourly_price_ratios(
    hourly_df: DataFrame, **lag_cols: ColumnOrName
) -> DataFrame:
    """Add the `ratio` of each close to the previous hour's, keeping only rows where both exist and are positive."""
    lagged_df = with_previous_hour(
        filter_positive_closes(hourly_df), previous_close="close", **lag_cols
    )
    return lagged_df.filter(col("previous_close").isNotNull()).withColumn(
        "ratio", col("close") / col("previous_close")
    )


def has_valid_range() -> Column:
    """Check that a candle's low is positive and does not exceed its high."""
    return (col("low_price") > 0) & (col("high_price") >= col("low_price"))


def log_range() -> Column:
    """Return ln(high / low), or null if the price range is invalid."""
    return when(has_valid_range(), log(ratio("high_price", "low_price")))
