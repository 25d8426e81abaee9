"""Market-wide reports across all coins quoted in each currency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exp,
    floor,
    lit,
    log,
    log2,
    lpad,
    max_by,
    min_by,
    row_number,
    when,
)

from wickyard.analytics.series import (
    OPEN_TIME,
    compute_hourly_price_ratios,
    with_running_aggregates,
)
from wickyard.functions.logic import all_positive, first_matching_label
from wickyard.functions.numbers import exceeds, ratio
from wickyard.functions.times import utc_date
from wickyard.operators.joins import join_per_key
from wickyard.operators.median import exact_median
from wickyard.operators.windows import RunningAggregate, with_running
from wickyard.schemas import HOURLY_SERIES
from wickyard.scratch import materialize
from wickyard.sources.tables import read_tables
from wickyard.warehouse.star import read_hourly_facts

# Log-scale buckets per doubling of turnover. Coins are ranked within buckets so no task sorts a whole market.
_BANDS_PER_DOUBLING = 16


def _with_calendar(hourly_facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    return hourly_facts.join(dim_time.withColumnRenamed("ts_utc", OPEN_TIME), OPEN_TIME)


def roll_up_turnover(
    hourly_facts: DataFrame, currencies: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Aggregate candle counts, active coins, turnover and trades per currency by day, month, year and overall."""
    daily_coin_stats = (
        _with_calendar(hourly_facts, dim_time)
        .groupBy("currency_id", "year", "month", "day", "coin_id")
        .agg(
            count("*").alias("candles"),
            bool_or(col("volume") > 0).alias("active"),
            F.sum("quote_asset_volume").alias("turnover"),
            F.sum("number_of_trades").alias("trades"),
        )
    )
    hierarchy = ["currency_id", "year", "month", "day"]
    totals = daily_coin_stats.groupingSets(
        [hierarchy[:depth] for depth in (1, 2, 3, 4)], *hierarchy
    ).agg(
        F.sum("candles").alias("candles"),
        count_distinct(when(col("active"), col("coin_id"))).alias("active_coins"),
        F.sum("turnover").alias("turnover"),
        F.sum("trades").alias("trades"),
    )
    pad_widths = {"year": 4, "month": 2, "day": 2}
    period = concat_ws(
        "-",
        *(
            lpad(col(part).cast("string"), width, "0")
            for part, width in pad_widths.items()
        ),
    )
    level = first_matching_label(
        {
            **{part: col(part).isNotNull() for part in reversed(pad_widths)},
            "currency": lit(True),
        }
    )
    return totals.join(currencies, "currency_id").select(
        "currency_code",
        when(col("year").isNull(), "all").otherwise(period).alias("period"),
        level.alias("level"),
        *totals.drop(*hierarchy).columns,
    )


def compute_weekly_activity_profile(
    hourly_facts: DataFrame, currencies: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Compute the mean, exact median and share of turnover per currency, day of week and hour."""
    candles = _with_calendar(
        hourly_facts.filter(col("quote_asset_volume") >= 0), dim_time
    ).withColumn("turnover", col("quote_asset_volume").cast("double"))
    turnover_stats = exact_median(
        candles,
        ["currency_id", "day_of_week", "hour"],
        "turnover",
        candles=count("*"),
        total=F.sum("turnover"),
    )
    return turnover_stats.join(currencies, "currency_id").select(
        "currency_code",
        "day_of_week",
        "hour",
        "candles",
        ratio("total", "candles").alias("mean_turnover"),
        col("median").alias("median_turnover"),
        ratio("total", F.sum("total").over(Window.partitionBy("currency_id"))).alias(
            "turnover_share"
        ),
    )


def find_top_movers(hourly_facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers per currency and day.

    Each task keeps only its local `top_n` rows per group before the shuffle.
    """
    daily_prices = (
        hourly_facts.filter(all_positive("open_price", "close_price"))
        .groupBy(*HOURLY_SERIES, utc_date(OPEN_TIME).alias("day"))
        .agg(
            min_by("open_price", OPEN_TIME).alias("day_open"),
            max_by("close_price", OPEN_TIME).alias("day_close"),
        )
    )
    is_gainer = col("day_close") > col("day_open")
    daily_returns = daily_prices.filter(
        col("day_close") != col("day_open")
    ).withColumns(
        {
            "side": when(is_gainer, "gainer").otherwise("loser"),
            "change": ratio("day_close", "day_open") - 1,
        }
    )
    rank_window = Window.partitionBy("currency_id", "day", "side").orderBy(
        F.round(F.abs("change"), 9).desc(), "coin_id"
    )
    return (
        daily_returns.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select(
            "currency_id",
            "day",
            "side",
            "rank",
            "coin_id",
            "day_open",
            "day_close",
            "change",
        )
    )


def measure_concentration(hourly_facts: DataFrame) -> DataFrame:
    """Measure turnover concentration per currency and day.

    Reports the top coin's share, the Herfindahl index and the number of coins needed to reach 90 percent of turnover.
    """
    market_keys = ["currency_id", "day"]
    turnover = col("turnover")
    coin_turnover = materialize(
        hourly_facts.filter(col("quote_asset_volume") > 0)
        .groupBy(*HOURLY_SERIES, utc_date(OPEN_TIME).alias("day"))
        .agg(F.sum("quote_asset_volume").alias("turnover"))
    )
    bucket = -floor(log2(turnover) * _BANDS_PER_DOUBLING)
    ranked = with_running(
        coin_turnover,
        market_keys,
        [turnover.desc(), "coin_id"],
        bucket,
        larger=RunningAggregate(F.sum, turnover),
    )
    totals = coin_turnover.groupBy(*market_keys).agg(F.sum(turnover).alias("total"))

    share = ratio(turnover, "total")
    in_top_90_percent = col("larger").isNull() | exceeds(9, "total", 10, "larger")
    return (
        join_per_key(ranked, totals, market_keys)
        .groupBy(*market_keys)
        .agg(
            count("*").alias("coins"),
            F.max(when(col("larger").isNull(), col("coin_id"))).alias("top_coin_id"),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("herfindahl"),
            count_if(in_top_90_percent).alias("coins_for_90_percent"),
        )
    )


def compute_chain_linked_index(
    hourly_facts: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a chain-linked index per currency from hourly price ratios weighted by the previous hour's turnover."""
    weight = col("weight")
    hourly_growth = (
        compute_hourly_price_ratios(
            hourly_facts.withColumn(
                "turnover", col("quote_asset_volume").cast("double")
            ),
            weight="turnover",
        )
        .filter(weight > 0)
        .groupBy("currency_id", OPEN_TIME)
        .agg(
            count("*").alias("constituents"),
            (F.sum(weight * col("ratio")) / F.sum(weight)).alias("growth"),
        )
    )
    log_level = RunningAggregate(F.sum, log("growth"), inclusive=True)
    cumulative_growth = with_running_aggregates(
        materialize(hourly_growth), ["currency_id"], log_level=log_level
    )
    return cumulative_growth.select(
        *hourly_growth.columns, (exp("log_level") * base_level).alias("index_level")
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily turnover with month, year and currency subtotals."""
    currencies, dim_time = read_tables(spark, data_dir, "dim_currency", "dim_time")
    return roll_up_turnover(read_hourly_facts(spark, data_dir), currencies, dim_time)


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trading activity per currency by day of week and hour."""
    currencies, dim_time = read_tables(spark, data_dir, "dim_currency", "dim_time")
    return compute_weekly_activity_profile(
        read_hourly_facts(spark, data_dir), currencies, dim_time
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers per currency."""
    return find_top_movers(read_hourly_facts(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of daily turnover across coins."""
    return measure_concentration(read_hourly_facts(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a turnover-weighted market index for each currency."""
    return compute_chain_linked_index(read_hourly_facts(spark, data_dir))
