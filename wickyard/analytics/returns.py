"""Returns and the risk measures built on them."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    log,
    max_by,
    min_by,
    percentile_approx,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    var_pop,
    when,
)

from wickyard.analytics.series import (
    OPEN_TIME,
    compute_hourly_price_ratios,
    lag_by_hours,
    log_range,
    filter_positive_closes,
    with_running_aggregates,
    with_previous_hour,
    with_time_window,
)
from wickyard.functions.numbers import ratio
from wickyard.functions.times import utc_date
from wickyard.operators.joins import join_per_key
from wickyard.operators.windows import RunningAggregate
from wickyard.schemas import HOURLY_SERIES, SERIES
from wickyard.scratch import materialize
from wickyard.sources.tables import read_table
from wickyard.warehouse.star import read_hourly_facts

RETURN_HORIZON_HOURS = (1, 24, 168)
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_horizon_returns(hourly_df: DataFrame) -> DataFrame:
    """Compute returns over exactly an hour, a day and a week, and cumulative growth, for each positive close."""
    closes_df = filter_positive_closes(hourly_df)
    close = col("close")
    first_closes_df = closes_df.groupBy(*HOURLY_SERIES).agg(
        min_by("close_price", OPEN_TIME).cast("double").alias("first")
    )
    ratios_df = with_time_window(
        join_per_key(closes_df, first_closes_df, HOURLY_SERIES),
        max(RETURN_HORIZON_HOURS),
        lambda window: {
            f"ratio_{hours}": close / lag_by_hours(close, hours, window)
            for hours in RETURN_HORIZON_HOURS
        },
    )
    return ratios_df.select(
        *HOURLY_SERIES,
        OPEN_TIME,
        *(
            (col(f"ratio_{hours}") - 1).alias(f"return_{hours}h")
            for hours in RETURN_HORIZON_HOURS
        ),
        log("ratio_1").alias("log_return"),
        (close / col("first")).alias("growth"),
    )


def compute_daily_volatility(hourly_df: DataFrame) -> DataFrame:
    """Compute realized (squared log return) and Parkinson (high-low range) volatility per series and day."""
    close = when(col("close_price") > 0, col("close_price").cast("double"))
    candles_df = hourly_df.select(
        *HOURLY_SERIES, OPEN_TIME, close.alias("close"), log_range().alias("range")
    )
    return (
        with_previous_hour(candles_df, previous_close="close")
        .withColumn("return", log(col("close") / col("previous_close")))
        .groupBy(*HOURLY_SERIES, utc_date(OPEN_TIME).alias("day"))
        .agg(
            count("return").alias("return_hours"),
            count("range").alias("range_hours"),
            sqrt(F.sum(col("return") ** 2)).alias("realized_vol"),
            sqrt(F.sum(col("range") ** 2) / (4 * math.log(2))).alias("range_vol"),
        )
    )


def compute_max_drawdowns(facts_df: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown from a running peak and the time it first recovered.

    A series is split into episodes that each end when the close regains the peak. The recovery is
    therefore in the same episode as the trough, which avoids a second pass over the candles.
    """
    close = col("close_price")
    open_time = col(OPEN_TIME)
    candles_df = with_running_aggregates(
        facts_df.filter(close > 0),
        SERIES,
        peak=RunningAggregate(
            F.max, struct(close, (-unix_micros(open_time)).alias("earliness"))
        ),
        last_at_peak=RunningAggregate(F.max, struct(close, open_time)),
    )
    peak_price = col("peak.close_price")
    drawdown = 1 - ratio(close, peak_price)
    trough = struct(
        F.round(drawdown, 12).alias("depth"),
        (-unix_micros(open_time)).alias("earliness"),
        drawdown.alias("max_drawdown"),
        timestamp_micros(-col("peak.earliness")).alias("peak_time"),
        peak_price.alias("peak_price"),
        open_time.alias("trough_time"),
        close.alias("trough_price"),
    )
    episodes_df = candles_df.groupBy(*SERIES, f"last_at_peak.{OPEN_TIME}").agg(
        F.max(when(close < peak_price, trough)).alias("trough"),
        F.min(when(close >= peak_price, open_time)).alias("recovery_time"),
    )
    max_drawdowns_df = episodes_df.groupBy(*SERIES).agg(
        F.max("trough").alias("trough"),
        max_by("recovery_time", "trough").alias("recovery_time"),
    )
    return (
        max_drawdowns_df.select(*SERIES, "trough.*", "recovery_time")
        .drop("depth", "earliness")
        .fillna(0.0, ["max_drawdown"])
    )


def compute_betas(hourly_df: DataFrame, min_hours: int = 48) -> DataFrame:
    """Compute the beta and correlation of each series' log returns against the other coins' mean log return."""
    # Decimal sums are exact, so subtracting a coin's return from the market total adds no rounding error.
    decimal_return = col("own").cast("decimal(27, 24)")
    returns_df = materialize(
        compute_hourly_price_ratios(hourly_df)
        .select(*HOURLY_SERIES, OPEN_TIME, log("ratio").alias("own"))
        .withColumn("exact", decimal_return)
    )
    market_totals_df = returns_df.groupBy("currency_id", OPEN_TIME).agg(
        F.sum("exact").alias("total"), count("*").alias("coins")
    )
    moments_df = (
        join_per_key(
            returns_df,
            market_totals_df.filter(col("coins") > 1),
            ["currency_id", OPEN_TIME],
        )
        .withColumn("market", ratio(col("total") - col("exact"), col("coins") - 1))
        .groupBy(*HOURLY_SERIES)
        .agg(
            count("*").alias("hours"),
            covar_pop("own", "market").alias("covariance"),
            _variance_unless_constant("own").alias("own_variance"),
            _variance_unless_constant("market").alias("market_variance"),
        )
    )
    return moments_df.filter(col("hours") >= min_hours).select(
        *HOURLY_SERIES,
        "hours",
        ratio("covariance", "market_variance").alias("beta"),
        ratio("covariance", sqrt(col("own_variance") * col("market_variance"))).alias(
            "correlation"
        ),
    )


def _variance_unless_constant(col_name: str) -> Column:
    return when(F.max(col_name) > F.min(col_name), var_pop(col_name))


def estimate_return_quantiles(hourly_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate hourly return quantiles per currency and day, with a relative rank error of at most `1 / accuracy`."""
    daily_df = (
        compute_hourly_price_ratios(hourly_df)
        .groupBy("currency_id", utc_date(OPEN_TIME).alias("day"))
        .agg(
            count("*").alias("observations"),
            percentile_approx(
                col("ratio") - 1, list(QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
    )
    return daily_df.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns for the stored hourly candles. A return is null if its reference candle is missing."""
    return compute_horizon_returns(read_hourly_facts(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized and Parkinson volatility for each stored hourly series."""
    return compute_daily_volatility(read_hourly_facts(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest peak-to-trough loss of each stored series."""
    return compute_max_drawdowns(read_table(spark, data_dir, "fact_candle"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the other coins quoted in the same currency."""
    return compute_betas(read_hourly_facts(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of hourly returns across all coins."""
    return estimate_return_quantiles(read_hourly_facts(spark, data_dir))
