"""Technical indicators, computed over consecutive rows of each series regardless of time gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wickyard.analytics.series import (
    OPEN_TIME,
    filter_positive_closes,
    with_running_aggregates,
    with_row_index,
    with_row_window,
)
from wickyard.functions.logic import all_positive
from wickyard.functions.numbers import fraction_part, sign_of_parts, whole_part
from wickyard.operators.smoothing import Recurrence, with_recurrences
from wickyard.operators.windows import RunningAggregate
from wickyard.schemas import FACT_KEY, SERIES
from wickyard.scratch import materialize
from wickyard.sources.tables import read_table


def bands(facts: DataFrame, period: int = 20, num_stddev: float = 2.0) -> DataFrame:
    """Compute Bollinger bands: the mean of the last `period` closes, plus or minus `num_stddev` standard deviations."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - period, 0)
        return {
            "middle_band": avg("close").over(rolling_window),
            "width": stddev_pop("close").over(rolling_window) * num_stddev,
        }

    middle = col("middle_band")
    width = col("width")
    return (
        with_row_window(
            filter_positive_closes(facts), period - 1, compute_rolling_stats
        )
        .filter(col("index") >= period - 1)
        .withColumns({"upper_band": middle + width, "lower_band": middle - width})
        .select(*FACT_KEY, "close_price", "middle_band", "upper_band", "lower_band")
    )


def find_crossovers(facts: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Return the candles where the fast moving average crosses the slow moving average."""
    parts = {
        "whole": whole_part("close_price"),
        "fraction": fraction_part("close_price"),
    }
    side = col("side")

    def compute_rolling_sums(window: WindowSpec) -> dict[str, Column]:
        def cumulative_sum(part: str, lag: int) -> Column:
            return coalesce(
                F.sum(part).over(window.rowsBetween(Window.unboundedPreceding, -lag)),
                lit(0),
            )

        return {
            f"{part}_{period}": cumulative_sum(part, 0) - cumulative_sum(part, period)
            for part in parts
            for period in (fast, slow)
        }

    def compute_side(window: WindowSpec) -> dict[str, Column]:
        spread_sign = sign_of_parts(
            *(
                col(f"{part}_{fast}") * slow - col(f"{part}_{slow}") * fast
                for part in parts
            )
        )
        return {
            "side": when(col("index") >= slow - 1, signum(spread_sign)).otherwise(0.0)
        }

    def compute_sma(period: int) -> Column:
        return sum(col(f"{part}_{period}").cast("double") for part in parts) / period

    # The averages can stay equal indefinitely, so only the few candles where `side` changes to a
    # nonzero value are compared across slices.
    closes = (
        facts.filter(col("close_price") > 0)
        .select(*FACT_KEY, "close_price")
        .withColumns(parts)
    )
    closes_with_side = with_row_window(
        closes,
        slow,
        compute_rolling_sums,
        compute_side,
        lambda window: {"last": F.lag(side).over(window)},
    )
    side_changes = materialize(
        closes_with_side.filter((side != 0) & (side != col("last")))
    )
    return (
        with_running_aggregates(
            side_changes,
            SERIES,
            before=RunningAggregate(F.max, struct(OPEN_TIME, side)),
        )
        .filter(side != col("before.side"))
        .select(
            *FACT_KEY,
            when(side > 0, "up").otherwise("down").alias("direction"),
            "close_price",
            compute_sma(fast).alias("fast_average"),
            compute_sma(slow).alias("slow_average"),
        )
    )


def macd(
    facts: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference `macd`, and the signal line `macd_signal`.

    By partial fractions, an EMA of an EMA is a fixed linear combination of the two single EMAs of the same
    input. The signal line therefore needs only a third EMA of the close rather than a second pass.
    """
    if len({fast, slow, signal}) < 3 or min(fast, slow, signal) < 2:
        raise ValueError("The three lengths must differ and be at least 2.")
    decay = {period: 1 - 2 / (period + 1) for period in (fast, slow, signal)}
    ema = {period: col(f"ema_{period}") for period in decay}

    def build_ema_recurrence(period: int) -> Recurrence:
        return Recurrence(
            decay[period],
            col("close") * when(col("index") == 0, 1.0).otherwise(1 - decay[period]),
        )

    def compute_signal_term(period: int) -> Column:
        coefficient = (
            decay[period] * (1 - decay[signal]) / (decay[period] - decay[signal])
        )
        return (ema[period] - ema[signal]) * coefficient

    ema_df = with_recurrences(
        with_row_index(filter_positive_closes(facts)),
        SERIES,
        "index",
        **{f"ema_{period}": build_ema_recurrence(period) for period in decay},
    )
    return ema_df.select(
        *FACT_KEY,
        ema[fast],
        ema[slow],
        (ema[fast] - ema[slow]).alias("macd"),
        (compute_signal_term(fast) - compute_signal_term(slow)).alias("macd_signal"),
    )


def compute_rsi_and_atr(facts: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range, starting at each series' candle `period + 1`."""
    prices = {
        name: col(f"{name}_price").cast("double") for name in ("high", "low", "close")
    }
    candles = with_row_index(
        facts.filter(
            all_positive("high_price", "low_price", "close_price")
        ).withColumns(prices),
        before=RunningAggregate(F.max, struct(OPEN_TIME, "close")),
    )
    high, low, close, prev_close = (
        col(name) for name in ("high", "low", "close", "before.close")
    )
    index, decay = col("index"), 1 - 1 / period

    def build_wilder_recurrence(value: Column) -> Recurrence:
        # Cancel the decay on the initial values so the recurrence is seeded with their simple average.
        weight = (
            when(index == 0, 0.0)
            .when(index < period, F.pow(lit(decay), index - period))
            .otherwise(1.0)
        )
        return Recurrence(decay, value * weight / period)

    smoothed_df = with_recurrences(
        candles,
        SERIES,
        "index",
        gain=build_wilder_recurrence(greatest(close - prev_close, lit(0.0))),
        loss=build_wilder_recurrence(greatest(prev_close - close, lit(0.0))),
        atr=build_wilder_recurrence(
            greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
        ),
    )
    rsi = coalesce(try_divide(col("gain") * 100, col("gain") + col("loss")), lit(50.0))
    return smoothed_df.filter(index >= period).select(
        *FACT_KEY, rsi.alias("rsi"), "atr"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-period Bollinger bands for every stored series."""
    return bands(read_table(spark, data_dir, "fact_candle"))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 20-period and 50-period moving averages in every stored series."""
    return find_crossovers(read_table(spark, data_dir, "fact_candle"))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD (12, 26, 9) over the full history of every stored series."""
    return macd(read_table(spark, data_dir, "fact_candle"))


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14-period RSI and ATR over the full history of every stored series."""
    return compute_rsi_and_atr(read_table(spark, data_dir, "fact_candle"))
