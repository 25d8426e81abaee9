"""Convert staged rows to facts: dimension key lookup, change detection and surrogate key assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, when

from wickyard.functions.logic import all_matching_labels, differs, first_matching_label
from wickyard.operators.keys import assign_surrogate_keys, get_max_key
from wickyard.operators.merge import (
    UPDATED,
    apply_changes,
    compare_with_stored,
    only_changes,
)
from wickyard.operators.picking import keep_last
from wickyard.operators.sieve import sieve
from wickyard.schemas import FACT_KEY, FACT_VALUES, LOAD_ORDER, LONG, MEASURES
from wickyard.session import enable_skew_join_optimization
from wickyard.warehouse.staging import to_warehouse_candles, read_staging
from wickyard.warehouse.star import BUSINESS_KEY, HOURLY, Interval, Star, interval_id

# New candles are assigned ids in this order, so the ids do not depend on how the input was partitioned.
ID_ASSIGNMENT_ORDER = ("open_time_utc", "coin_code", "currency_code")
# Identifies a candle of any interval by natural keys rather than surrogate keys.
BUSINESS_KEY_WITH_INTERVAL = (*BUSINESS_KEY, "interval_name")


def get_latest_candles(
    staging: DataFrame,
    order_columns: Sequence[str] = LOAD_ORDER,
    key: Sequence[str] = BUSINESS_KEY,
) -> DataFrame:
    """Return the latest staged version of each loadable candle, equivalent to upserting the rows in order."""
    return keep_last(
        to_warehouse_candles(staging).select(*key, *FACT_VALUES, *order_columns),
        key,
        order_columns,
    ).drop(*order_columns)


def with_dimension_keys(candles: DataFrame, star: Star) -> DataFrame:
    """Add coin, currency and interval keys using the `BUSINESS_KEY_WITH_INTERVAL` codes, which must exist in the dimensions."""
    return (
        candles.join(star.intervals, "interval_name")
        .join(star.currencies, "currency_code")
        .join(star.coins.select("coin_id", "coin_code"), "coin_code")
    )


def prune_facts_for_candles(star: Star, candles: DataFrame) -> Star:
    """Prune the star's facts to those matching `candles` on `BUSINESS_KEY_WITH_INTERVAL`, allowing a few false positives."""
    candidates, _ = sieve(
        star.facts,
        with_dimension_keys(candles.select(*BUSINESS_KEY_WITH_INTERVAL), star),
        FACT_KEY,
    )
    return star._replace(facts=candidates)


def compare_with_facts(
    candles: DataFrame, star: Star, interval: Interval = HOURLY
) -> DataFrame:
    """Add the existing `candle_id`, existing values (`before`) and load `action` to the output of `get_latest_candles`.

    Joining on the business key rather than surrogate keys reuses the deduplication shuffle, and
    does not require new coins and currencies to have surrogate keys yet.
    """
    return compare_with_stored(
        candles, star.coded_facts(interval), "candle_id", BUSINESS_KEY, FACT_VALUES
    )


def detect_fact_changes(
    candles: DataFrame, star: Star, max_candle_id: int
) -> DataFrame:
    """Return the candles that insert or update a fact, with their id and `action`.

    `candles` must be unique on `BUSINESS_KEY_WITH_INTERVAL`. Updates keep their existing id.
    """
    comparison = compare_with_stored(
        candles,
        star.described_facts(),
        "candle_id",
        BUSINESS_KEY_WITH_INTERVAL,
        FACT_VALUES,
    )
    changes = only_changes(comparison).drop("before")
    return assign_surrogate_keys(
        changes, "candle_id", [*ID_ASSIGNMENT_ORDER, "interval_name"], max_candle_id
    )


def merge_facts(changes: DataFrame, star: Star) -> DataFrame:
    """Merge the output of `detect_fact_changes` into the star's facts. The dimensions must already contain its codes."""
    return apply_changes(star.facts, with_dimension_keys(changes, star), "candle_id")


def with_coin_key(staging: DataFrame, coins: DataFrame) -> DataFrame:
    """Add `coin_key`, which is null for codes missing from the dimension."""
    enable_skew_join_optimization(staging.sparkSession)
    coin_lookup = coins.select(
        col("coin_code").alias("coin_id"), col("coin_id").alias("coin_key")
    )
    return staging.join(coin_lookup, "coin_id", "left")


def with_currency_key(staging: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add `currency_id`, which is null for codes missing from the dimension."""
    return staging.join(
        currencies.withColumnRenamed("currency_code", "vs_currency"),
        "vs_currency",
        "left",
    )


def with_interval_key(
    rows: DataFrame, intervals: DataFrame, interval: Interval = HOURLY
) -> DataFrame:
    """Add the constant `interval_id` shared by all rows in a load."""
    return rows.withColumn(
        "interval_id", lit(interval_id(intervals, interval)).cast(LONG)
    )


def with_time_keys(staging: DataFrame, times: DataFrame) -> DataFrame:
    """Add `open_time_id` and `close_time_id`, which are null for timestamps missing from the dimension."""
    for time_column in ("open_time", "close_time"):
        time_lookup = times.select(
            col("ts_utc").alias(time_column), col("time_id").alias(f"{time_column}_id")
        )
        staging = staging.join(time_lookup, time_column, "left")
    return staging


def look_up_dimension_keys(
    staging: DataFrame, star: Star, interval: Interval = HOURLY
) -> DataFrame:
    """Look up each staged row's five keys in the current dimensions, reporting the first failed lookup in `missing`."""
    keyed_rows = (
        staging.transform(with_currency_key, star.currencies)
        .transform(with_time_keys, star.times)
        .transform(with_coin_key, star.coins)
        .transform(with_interval_key, star.intervals, interval)
    )
    key_columns = {
        "coin": "coin_key",
        "currency": "currency_id",
        "interval": "interval_id",
        "open_time": "open_time_id",
        "close_time": "close_time_id",
    }
    missing_dimension = first_matching_label(
        {dimension: col(key).isNull() for dimension, key in key_columns.items()}
    )
    return keyed_rows.select(
        *LOAD_ORDER, *key_columns.values(), missing_dimension.alias("missing")
    )


def describe_changes(
    staging: DataFrame, star: Star, interval: Interval = HOURLY
) -> DataFrame:
    """Return the net inserts and updates that loading staging would make, with the changed columns. Nothing is written."""
    comparison = compare_with_facts(get_latest_candles(staging), star, interval)
    is_update = col("action") == UPDATED
    changed_columns = all_matching_labels(
        {
            label: differs(f"before.{name}", name)
            for label, name in zip(("close_time", *MEASURES), FACT_VALUES)
        }
    )
    return only_changes(comparison).select(
        *BUSINESS_KEY,
        when(is_update, "update").otherwise("insert").alias("action"),
        "candle_id",
        when(is_update, array_join(changed_columns, ",")).alias("changed_columns"),
        col("before.close_price").alias("old_close_price"),
        col("close_price").alias("new_close_price"),
        col("before.volume").alias("old_volume"),
        col("volume").alias("new_volume"),
    )


def resolve_candle_ids(
    staging: DataFrame, star: Star, interval: Interval = HOURLY
) -> DataFrame:
    """Return each staged candle's existing id, or the id that a load would assign."""
    candles = (
        to_warehouse_candles(staging)
        .select(*BUSINESS_KEY)
        .distinct()
        .join(
            star.coded_facts(interval).select(*BUSINESS_KEY, "candle_id"),
            list(BUSINESS_KEY),
            "left",
        )
        .withColumn("is_new", col("candle_id").isNull())
    )
    return assign_surrogate_keys(
        candles, "candle_id", ID_ASSIGNMENT_ORDER, get_max_key(star.facts, "candle_id")
    )


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve dimension keys for staged rows, flagging rows that need a new dimension row before they can be loaded."""
    return look_up_dimension_keys(
        read_staging(spark, data_dir), Star.from_folder(spark, data_dir)
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that loading staging would make to the existing hourly facts."""
    return describe_changes(
        read_staging(spark, data_dir), Star.from_folder(spark, data_dir)
    )


def assign_candle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the ids of existing candles and assign consecutive ids above the current maximum to new ones."""
    return resolve_candle_ids(
        read_staging(spark, data_dir), Star.from_folder(spark, data_dir)
    )
