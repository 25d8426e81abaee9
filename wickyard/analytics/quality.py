"""Data quality checks for the validity and completeness of stored candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wickyard.analytics.series import OPEN_TIME, with_running_aggregates
from wickyard.functions.logic import all_matching_labels, all_not_null, any_of
from wickyard.functions.numbers import floor_div
from wickyard.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    is_hour_aligned,
    period_index,
    seconds_between,
)
from wickyard.operators.windows import RunningAggregate
from wickyard.schemas import AMOUNT, HOURLY_SERIES, MEASURES, PRICES, SERIES
from wickyard.sources.exchange import CANDLES_PER_REQUEST
from wickyard.sources.tables import read_tables
from wickyard.warehouse.star import read_hourly_facts

# Gaps are expanded in chunks of this many hours so that no single array has to hold a long gap.
_GRID_CHUNK_HOURS = 4096


def find_violations(facts_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return one row per fact and violated validation rule."""
    high = col("high_price")
    low = col("low_price")
    expected_duration = (col("interval_seconds").cast("long") - 1) * SECOND
    rules = {
        "null_measure": ~all_not_null(*MEASURES),
        "nonpositive_price": any_of(col(price) <= 0 for price in PRICES),
        "high_below_low": high < low,
        "outside_range": any_of(
            ~col(price).between(low, high) for price in ("open_price", "close_price")
        ),
        "negative_amount": any_of(
            col(name) < 0
            for name in ("volume", "quote_asset_volume", "number_of_trades")
        ),
        "volume_without_trades": (col("volume") > 0) & (col("number_of_trades") == 0),
        "wrong_length": micros_between(OPEN_TIME, "close_time_utc")
        != expected_duration,
    }
    return (
        facts_df.join(intervals_df, "interval_id", "left")
        .filter(any_of(rules.values()))
        .select(
            "candle_id",
            explode(all_matching_labels(rules)).alias("rule"),
            "coin_id",
            OPEN_TIME,
        )
    )


def _get_interval_steps(intervals_df: DataFrame) -> DataFrame:
    """Return the intervals of positive duration, with that duration as `step` in microseconds."""
    step = col("interval_seconds").cast("long") * SECOND
    return intervals_df.filter(step > 0).select("interval_id", step.alias("step"))


def find_gaps(facts_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive candles in a series that are more than one interval apart."""
    elapsed = micros_between("previous_open", OPEN_TIME)
    step = col("step")
    return (
        with_running_aggregates(
            facts_df, SERIES, previous_open=RunningAggregate(F.max, OPEN_TIME)
        )
        .join(_get_interval_steps(intervals_df), "interval_id")
        .filter(elapsed > step)
        .select(
            *SERIES,
            timestamp_micros(unix_micros("previous_open") + step).alias("gap_start"),
            col(OPEN_TIME).alias("resumes_at"),
            floor_div(elapsed - 1, step).alias("missing_candles"),
        )
    )


def measure_coverage(facts_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Compute each series' fraction of expected candles present and its lag behind the latest fact overall."""
    series_stats_df = facts_df.groupBy(*SERIES).agg(
        count("*").alias("candles"),
        count_if(all_not_null(*MEASURES)).alias("complete_candles"),
        F.min(OPEN_TIME).alias("first_open"),
        F.max(OPEN_TIME).alias("last_open"),
    )
    expected_count = (
        floor_div(micros_between("first_open", "last_open"), col("step")) + 1
    )
    return (
        series_stats_df.join(_get_interval_steps(intervals_df), "interval_id")
        .withColumn(
            "seconds_behind",
            seconds_between("last_open", facts_df.agg(F.max(OPEN_TIME)).scalar()),
        )
        .select(
            *series_stats_df.columns,
            expected_count.alias("expected_candles"),
            (col("candles") / expected_count).alias("coverage"),
            "seconds_behind",
            (col("seconds_behind") * SECOND > CANDLES_PER_REQUEST * col("step")).alias(
                "is_stale"
            ),
        )
    )


def forward_fill_hourly(hourly_df: DataFrame) -> DataFrame:
    """Return one row per whole hour in each series' time range, forward-filling the last known close.

    Each candle generates the rows since the previous candle, so the expanded grid is never shuffled.
    """
    current_close = when(
        col("close_price").isNotNull(), struct(OPEN_TIME, "close_price")
    )
    candles_df = with_running_aggregates(
        hourly_df,
        HOURLY_SERIES,
        previous_open=RunningAggregate(F.max, OPEN_TIME),
        carried=RunningAggregate(F.max, current_close),
    )
    last_hour = period_index(OPEN_TIME, HOUR)
    first_hour = coalesce(
        period_index("previous_open", HOUR) + 1,
        when(is_hour_aligned(OPEN_TIME), last_hour),
    )
    chunk_start = col("stretch")
    grid_df = (
        candles_df.filter(first_hour <= last_hour)
        .withColumn(
            "stretch", explode(sequence(first_hour, last_hour, lit(_GRID_CHUNK_HOURS)))
        )
        .withColumn(
            "hour",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _GRID_CHUNK_HOURS - 1, last_hour)
                )
            ),
        )
        .withColumn("hour_utc", timestamp_micros(col("hour") * HOUR))
    )
    is_filled = col("hour_utc") != col(OPEN_TIME)
    last_known_close = coalesce(when(~is_filled, current_close), "carried")
    return grid_df.select(
        *HOURLY_SERIES,
        "hour_utc",
        last_known_close["close_price"].alias("close_price"),
        last_known_close[OPEN_TIME].alias("source_time"),
        when(is_filled, lit(0).cast(AMOUNT)).otherwise(col("volume")).alias("volume"),
        is_filled.alias("is_filled"),
    )


def candle_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored candles with invalid or missing values, which the load does not reject."""
    return find_violations(*read_tables(spark, data_dir, "fact_candle", "dim_interval"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every range of missing candles within a stored series."""
    return find_gaps(*read_tables(spark, data_dir, "fact_candle", "dim_interval"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored series' completeness and whether a single fetch could bring it up to date."""
    return measure_coverage(
        *read_tables(spark, data_dir, "fact_candle", "dim_interval")
    )


def fill_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in the stored hourly series, for tools that need one row per hour."""
    return forward_fill_hourly(read_hourly_facts(spark, data_dir))
