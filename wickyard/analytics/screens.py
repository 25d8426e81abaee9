"""Anomaly detection for volume spikes and price jumps."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from wickyard.analytics.series import OPEN_TIME, SLICE_LENGTH
from wickyard.functions.logic import all_not_null, pushdown_barrier
from wickyard.functions.numbers import (
    exceeds,
    floor_div,
    fraction_part,
    ratio,
    sign_of_parts,
    whole_part,
)
from wickyard.functions.times import DAY, HOUR, micros_between, period_index
from wickyard.operators.windows import with_lookback
from wickyard.schemas import CANDLE_KEY, HOURLY_SERIES, LOAD_ORDER
from wickyard.warehouse.staging import read_staging
from wickyard.warehouse.star import Star, read_hourly_facts


def _find_spike_candidates(
    hourly_df: DataFrame, factor: int, days: int, min_baseline_hours: int
) -> DataFrame:
    """Return candidate spikes, each with the candles of its day and the preceding `days` in `around`.

    Every baseline is a subset of `around` that includes at least the full days in between, so one sort
    per day gives a lower bound for all of that day's medians. Few candles exceed `factor` times the bound.
    """

    def lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "around": flatten(
                collect_list("candles").over(window.rangeBetween(-days, 0))
            ),
            "certain": F.sum(size("candles")).over(window.rangeBetween(1 - days, 0))
            - size("candles"),
        }

    daily_df = (
        hourly_df.filter(col("volume") >= 0)
        .groupBy(*HOURLY_SERIES, period_index(OPEN_TIME, DAY).alias("day"))
        .agg(collect_list(struct(OPEN_TIME, "volume")).alias("candles"))
    )
    min_median_index = floor_div(
        greatest("certain", lit(min_baseline_hours)) - 1, 2
    ).cast("int")
    candidates = F.filter(
        "candles", lambda candle: exceeds(1, candle["volume"], factor, "bound")
    )
    return (
        with_lookback(
            daily_df,
            HOURLY_SERIES,
            col("day"),
            days,
            SLICE_LENGTH // DAY,
            lookback_columns,
        )
        .withColumn("bound", get(sort_array("around.volume"), min_median_index))
        .select(*HOURLY_SERIES, "around", inline(candidates))
    )


def find_volume_spikes(
    hourly_df: DataFrame, factor: int = 5, days: int = 7, min_baseline_hours: int = 24
) -> DataFrame:
    """Return candles whose volume exceeds `factor` times the exact median over the preceding `days`."""
    volume = col("volume")
    baseline_size = array_size("baseline")
    baseline_candles = F.filter(
        "around",
        lambda candle: micros_between(candle[OPEN_TIME], OPEN_TIME).between(
            1, days * DAY
        ),
    )
    median_low, median_high = (
        get("baseline", floor_div(n, 2).cast("int"))
        for n in (baseline_size - 1, baseline_size)
    )
    excess_parts = (
        part(volume) * 2 - (part(median_low) + part(median_high)) * factor
        for part in (whole_part, fraction_part)
    )
    median = (median_low.cast("double") + median_high.cast("double")) / 2
    return (
        _find_spike_candidates(hourly_df, factor, days, min_baseline_hours)
        .withColumn(
            "baseline", pushdown_barrier(sort_array(baseline_candles["volume"]))
        )
        .filter(
            (baseline_size >= min_baseline_hours)
            & (median_high > 0)
            & (sign_of_parts(*excess_parts) > 0)
        )
        .select(
            *HOURLY_SERIES,
            OPEN_TIME,
            volume,
            baseline_size.cast("long").alias("baseline_hours"),
            median.alias("median_volume"),
            ratio(volume, median).alias("ratio"),
        )
    )


def _build_price_validity_intervals(stored_df: DataFrame) -> DataFrame:
    """Return each positive close with the end of its validity interval (`until`), one row per `hour` spanned.

    This turns an as-of join into an equi-join on series and hour.
    """
    closes_df = stored_df.filter(col("close_price") > 0).select(
        col("coin_code").alias("coin_id"),
        col("currency_code").alias("vs_currency"),
        col(OPEN_TIME).alias("reference_time"),
        col("close_price").alias("reference_price"),
    )
    open_micros = unix_micros("reference_time")
    # The window is ordered by negated time, so lag() returns the next candle.
    validity_df = with_lookback(
        closes_df,
        ["coin_id", "vs_currency"],
        -open_micros,
        DAY,
        SLICE_LENGTH,
        lambda window: {
            "until": least(lag(open_micros).over(window), open_micros + DAY)
        },
    )
    return validity_df.withColumn(
        "hour",
        explode(
            sequence(floor_div(open_micros, HOUR), floor_div(col("until") - 1, HOUR))
        ),
    )


def find_price_jumps(
    staging_df: DataFrame, stored_df: DataFrame, threshold_pct: int = 5
) -> DataFrame:
    """Return staged rows whose close deviates from the reference price by more than `threshold_pct` percent.

    The reference price is the latest positive stored close in the preceding 24 hours.
    """
    open_micros = unix_micros("open_time")
    min_reference_time = staging_df.agg(
        timestamp_micros(F.min(open_micros) - DAY)
    ).scalar()
    max_open_time = stored_df.agg(
        timestamp_micros(unix_micros(F.max(OPEN_TIME)) + DAY)
    ).scalar()
    candidates_df = staging_df.filter(
        all_not_null(*CANDLE_KEY, "close_price") & (col("open_time") <= max_open_time)
    )
    reference_df = _build_price_validity_intervals(
        stored_df.filter(col(OPEN_TIME) >= min_reference_time)
    )

    is_jump_up = exceeds(100, "close_price", 100 + threshold_pct, "reference_price")
    is_jump_down = exceeds(100 - threshold_pct, "reference_price", 100, "close_price")
    return (
        candidates_df.withColumn("hour", floor_div(open_micros - 1, HOUR))
        .join(reference_df, ["coin_id", "vs_currency", "hour"])
        .filter(
            (col("reference_time") < col("open_time"))
            & (open_micros <= col("until"))
            & (is_jump_up | is_jump_down)
        )
        .select(
            *LOAD_ORDER,
            *CANDLE_KEY,
            "close_price",
            "reference_time",
            "reference_price",
            (ratio("close_price", "reference_price") - 1).alias("change"),
        )
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored hourly candles whose volume exceeds five times their series' trailing 7-day median."""
    return find_volume_spikes(read_hourly_facts(spark, data_dir))


def incoming_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose close deviates by more than five percent from the last stored price."""
    return find_price_jumps(
        read_staging(spark, data_dir), Star.from_folder(spark, data_dir).coded_facts()
    )
