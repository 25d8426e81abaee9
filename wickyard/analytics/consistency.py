"""Consistency checks between series for the same market, across intervals and currencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wickyard.analytics.series import OPEN_TIME, filter_positive_closes
from wickyard.functions.candles import price_and_volume_rollup
from wickyard.functions.logic import all_matching_labels, differs, first_matching_label
from wickyard.functions.numbers import floor_div
from wickyard.functions.times import HOUR
from wickyard.operators.median import exact_median
from wickyard.schemas import FACT_KEY, HOURLY_SERIES, MEASURES
from wickyard.scratch import materialize
from wickyard.sources.tables import read_table, read_tables
from wickyard.warehouse.star import HOURLY, filter_facts_by_interval, read_hourly_facts


def reconcile_with_hourly(facts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Reconcile each candle spanning multiple whole hours with the rollup of its series' hourly candles.

    `verdict` is `incomplete` if any hourly candle is missing, otherwise `agrees` or `differs`.
    `differing_measures` is populated only when the verdict is `differs`.
    """
    seconds = col("interval_seconds")
    multi_hour_intervals = intervals.filter(
        (seconds > HOURLY.seconds) & (seconds % HOURLY.seconds == 0)
    ).select("interval_id", floor_div(seconds, HOURLY.seconds).alias("expected_hours"))
    multi_hour_candles = facts.join(multi_hour_intervals, "interval_id")
    covered_hours = (
        multi_hour_candles.withColumn(
            "step", explode(sequence(lit(0), col("expected_hours") - 1))
        )
        .withColumn(
            OPEN_TIME, timestamp_micros(unix_micros(OPEN_TIME) + col("step") * HOUR)
        )
        .select("candle_id", *HOURLY_SERIES, OPEN_TIME)
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("quote_asset_volume", "number_of_trades")
    )
    rollups = (
        covered_hours.join(
            filter_facts_by_interval(facts, intervals).drop("candle_id"),
            [*HOURLY_SERIES, OPEN_TIME],
        )
        .groupBy("candle_id")
        .agg(
            count("*").alias("stored_hours"),
            struct(*price_and_volume_rollup(OPEN_TIME), *sum_exprs).alias("rollup"),
        )
    )
    mismatches = array_join(
        all_matching_labels(
            {name: differs(name, f"rollup.{name}") for name in MEASURES}
        ),
        ",",
    )
    is_complete = col("stored_hours") == col("expected_hours")
    verdict = first_matching_label(
        {"incomplete": ~is_complete, "agrees": mismatches == "", "differs": lit(True)}
    )
    return (
        multi_hour_candles.join(rollups, "candle_id", "left")
        .fillna(0, ["stored_hours"])
        .select(
            "candle_id",
            *FACT_KEY,
            "expected_hours",
            "stored_hours",
            verdict.alias("verdict"),
            when(is_complete & (mismatches != ""), mismatches).alias(
                "differing_measures"
            ),
        )
    )


def compute_implied_rates(
    hourly_facts: DataFrame, currencies: DataFrame, base_currency: str = "usd"
) -> DataFrame:
    """Compute hourly exchange rates per unit of `base_currency`, implied by coins quoted in both currencies.

    `rate` is the exact median across those coins, so it is robust to a few bad ticks. `lowest_rate` and
    `highest_rate` give the range of the implied rates.
    """
    closes = filter_positive_closes(hourly_facts).join(currencies, "currency_id")
    is_base = col("currency_code") == base_currency
    base_closes = closes.filter(is_base).select(
        "coin_id", OPEN_TIME, col("close").alias("base_close")
    )
    quotes = materialize(
        closes.filter(~is_base)
        .join(base_closes, ["coin_id", OPEN_TIME])
        .select(
            "currency_code",
            OPEN_TIME,
            (col("close") / col("base_close")).alias("quote"),
        )
    )
    rate_stats = {
        "coins": count("*"),
        "lowest_rate": F.min("quote"),
        "highest_rate": F.max("quote"),
    }
    return exact_median(
        quotes, ["currency_code", OPEN_TIME], "quote", **rate_stats
    ).withColumnRenamed("median", "rate")


def interval_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored multi-hour candles against the hourly candles they span."""
    return reconcile_with_hourly(
        *read_tables(spark, data_dir, "fact_candle", "dim_interval")
    )


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rates against `usd`, for comparing amounts across currencies and detecting mislabelled feeds."""
    return compute_implied_rates(
        read_hourly_facts(spark, data_dir), read_table(spark, data_dir, "dim_currency")
    )
