"""Latest prices, rolling 24-hour statistics and candle resampling."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    max_by,
    trunc,
    when,
)

from wickyard.analytics.series import OPEN_TIME, with_time_window
from wickyard.functions.candles import amount_if_traded, price_and_volume_rollup
from wickyard.functions.numbers import ratio
from wickyard.functions.times import DAY, micros_between, utc_date
from wickyard.schemas import HOURLY_SERIES
from wickyard.scratch import materialize
from wickyard.sources.tables import read_tables
from wickyard.warehouse.star import read_hourly_facts


def get_latest_closes(hourly_df: DataFrame) -> DataFrame:
    """Return each series' latest positive close and its `change` from the latest one at least a day older."""
    closes_df = hourly_df.filter(col("close_price") > 0)
    latest_df = materialize(
        closes_df.groupBy(*HOURLY_SERIES).agg(
            F.max(OPEN_TIME).alias("latest_time"),
            max_by("close_price", OPEN_TIME).alias("latest_price"),
        )
    )
    earlier_time = when(micros_between(OPEN_TIME, "latest_time") >= DAY, col(OPEN_TIME))
    return (
        closes_df.join(latest_df, list(HOURLY_SERIES))
        .groupBy(*latest_df.columns)
        .agg(
            F.max(earlier_time).alias("reference_time"),
            max_by("close_price", earlier_time).alias("reference_price"),
        )
        .withColumnsRenamed({"latest_time": OPEN_TIME, "latest_price": "close_price"})
        .withColumn("change", ratio("close_price", "reference_price") - 1)
    )


def resample(hourly_df: DataFrame) -> DataFrame:
    """Resample to daily, weekly and monthly candles. Weeks and months roll up from days in the same scan."""

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    additive_cols = (
        "quote_asset_volume",
        "number_of_trades",
        "traded_turnover",
        "traded_volume",
    )
    daily_df = (
        hourly_df.withColumns(
            {
                "traded_turnover": amount_if_traded("quote_asset_volume"),
                "traded_volume": amount_if_traded("volume"),
            }
        )
        .groupBy(*HOURLY_SERIES, utc_date(OPEN_TIME).alias("day"))
        .agg(
            count("*").alias("hours"),
            *price_and_volume_rollup(OPEN_TIME),
            *sum_columns(*additive_cols)
        )
    )
    period_starts = create_map(
        lit("day"),
        "day",
        lit("week"),
        trunc("day", "week"),
        lit("month"),
        trunc("day", "month"),
    )
    return (
        daily_df.select("*", explode(period_starts).alias("period", "period_start"))
        .groupBy(*HOURLY_SERIES, "period", "period_start")
        .agg(
            *sum_columns("hours"),
            *price_and_volume_rollup("day"),
            *sum_columns(*additive_cols)
        )
        .withColumn("vwap", ratio("traded_turnover", "traded_volume"))
        .drop("traded_turnover", "traded_volume")
    )


def compute_rolling_24h_stats(hourly_df: DataFrame) -> DataFrame:
    """Compute price and volume statistics over the 24-hour window ending with each candle."""

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        window_24h = window.rangeBetween(1 - DAY, 0)
        return {
            "hours": count("*").over(window_24h),
            "high_24h": F.max("high_price").over(window_24h),
            "low_24h": F.min("low_price").over(window_24h),
            "volume_24h": F.sum("volume").over(window_24h),
            "trades_24h": F.sum("number_of_trades").over(window_24h),
            "vwap_24h": F.sum("traded_turnover").over(window_24h)
            / F.sum("traded_volume").over(window_24h),
        }

    traded_df = hourly_df.withColumns(
        {
            "traded_turnover": amount_if_traded("quote_asset_volume").cast("double"),
            "traded_volume": amount_if_traded("volume").cast("double"),
        }
    )
    return with_time_window(traded_df, 24, rolling_stats).select(
        *HOURLY_SERIES,
        OPEN_TIME,
        "hours",
        "high_24h",
        "low_24h",
        "volume_24h",
        "trades_24h",
        "vwap_24h"
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored price per coin and currency, with dimension attributes and the 24-hour change."""
    coins_df, currencies_df = read_tables(spark, data_dir, "dim_coin", "dim_currency")
    closes_df = get_latest_closes(read_hourly_facts(spark, data_dir))
    return (
        closes_df.join(currencies_df, "currency_id")
        .join(coins_df, "coin_id")
        .select(
            "coin_code",
            "currency_code",
            "symbol",
            "name",
            *closes_df.drop(*HOURLY_SERIES).columns
        )
    )


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored hourly candles to daily, weekly and monthly candles with VWAP."""
    return resample(read_hourly_facts(spark, data_dir))


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 24-hour ticker statistics for every stored hourly candle."""
    return compute_rolling_24h_stats(read_hourly_facts(spark, data_dir))
