"""Dimension maintenance. Coin labels are overwritten (SCD Type 1); the other three dimensions are insert-only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    unix_seconds,
)

from wickyard.functions.logic import all_not_null
from wickyard.functions.times import calendar_columns
from wickyard.operators.keys import assign_surrogate_keys, get_max_key
from wickyard.operators.merge import (
    UNCHANGED,
    apply_changes,
    compare_with_stored,
    only_changes,
)
from wickyard.operators.picking import keep_last
from wickyard.schemas import LOAD_ORDER
from wickyard.scratch import materialize
from wickyard.sources.store import publish_table
from wickyard.sources.tables import read_table
from wickyard.warehouse.staging import read_staging
from wickyard.warehouse.star import DIM_COIN, DIM_CURRENCY, DIM_TIME, HOURLY, Interval

LABEL_COLUMNS = ("symbol", "name")


def select_coin_labels(
    staging: DataFrame, order_columns: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Select `coin_code`, the labels and `order_columns` from rows whose coin id and labels are all non-null."""
    labelled_rows = staging.filter(all_not_null("coin_id", *LABEL_COLUMNS))
    return labelled_rows.select(
        col("coin_id").alias("coin_code"), *LABEL_COLUMNS, *order_columns
    )


def detect_coin_changes(
    coins: DataFrame, staging: DataFrame, order_columns: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return new and relabelled coins with their surrogate key and `action`. Existing coins keep their key."""
    latest_labels = keep_last(
        select_coin_labels(staging, order_columns),
        ["coin_code"],
        [*order_columns, *LABEL_COLUMNS],
    )
    changes = only_changes(
        compare_with_stored(
            latest_labels, coins, "coin_id", ["coin_code"], LABEL_COLUMNS
        )
    )
    max_coin_id = get_max_key(coins, "coin_id")
    return assign_surrogate_keys(
        changes.select(*coins.columns, "action"), "coin_id", ["coin_code"], max_coin_id
    )


def get_staged_currencies(staging: DataFrame) -> DataFrame:
    """Return the distinct non-null currency codes, including those from otherwise incomplete rows."""
    return staging.select(col("vs_currency").alias("currency_code")).dropna().distinct()


def build_new_currency_rows(currencies: DataFrame, staging: DataFrame) -> DataFrame:
    """Build rows for staged currencies that are missing from the dimension."""
    new_currencies = get_staged_currencies(staging).join(
        currencies, "currency_code", "left_anti"
    )
    return assign_surrogate_keys(
        new_currencies,
        "currency_id",
        ["currency_code"],
        get_max_key(currencies, "currency_id"),
    )


def build_interval_row_if_missing(
    intervals: DataFrame, interval: Interval = HOURLY
) -> DataFrame:
    """Build the interval's row if its name is missing from the dimension. An existing duration is never updated."""
    stats = intervals.agg(
        coalesce(F.max("interval_id"), lit(0)).alias("highest"),
        count_if(col("interval_name") == interval.name).alias("stored"),
    )
    return stats.filter(col("stored") == 0).select(
        (col("highest") + 1).alias("interval_id"),
        lit(interval.name).alias("interval_name"),
        lit(interval.seconds).alias("interval_seconds"),
    )


def build_new_interval_rows(intervals: DataFrame, staging: DataFrame) -> DataFrame:
    """Build rows for staged intervals that are missing from the dimension."""
    staged_intervals = staging.select("interval_name", "interval_seconds").distinct()
    new_intervals = staged_intervals.join(intervals, "interval_name", "left_anti")
    return assign_surrogate_keys(
        new_intervals,
        "interval_id",
        ["interval_name"],
        get_max_key(intervals, "interval_id"),
    )


def get_staged_timestamps(staging: DataFrame) -> DataFrame:
    """Return the distinct non-null open and close times as `ts_utc`."""
    return (
        staging.select(explode(array("open_time", "close_time")).alias("ts_utc"))
        .dropna()
        .distinct()
    )


def build_calendar_rows(timestamps: DataFrame) -> DataFrame:
    """Build a time dimension row for each `ts_utc`, keyed by epoch seconds."""
    return timestamps.select(
        unix_seconds("ts_utc").alias("time_id"), "ts_utc"
    ).withColumns(calendar_columns("ts_utc"))


def build_new_time_rows(times: DataFrame, staging: DataFrame) -> DataFrame:
    """Build rows for staged timestamps that are missing from the dimension."""
    return build_calendar_rows(get_staged_timestamps(staging)).join(
        times, "time_id", "left_anti"
    )


def upsert_dim_coin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged coins into the coin dimension, publish it and return every coin with its `action`."""
    dim_coin = read_table(spark, data_dir, DIM_COIN.name)
    changes = detect_coin_changes(dim_coin, read_staging(spark, data_dir))
    updated_dim = publish_table(
        apply_changes(dim_coin, changes, "coin_id"), DIM_COIN.name, output_dir
    )
    return updated_dim.join(
        changes.select("coin_id", "action"), "coin_id", "left"
    ).select(
        "coin_code",
        "coin_id",
        *LABEL_COLUMNS,
        coalesce("action", lit(UNCHANGED)).alias("action")
    )


def insert_dim_currency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new staged codes into the currency dimension, publish it and return it with an `is_new` flag."""
    dim_currency = read_table(spark, data_dir, DIM_CURRENCY.name)
    updated_dim = dim_currency.unionByName(
        build_new_currency_rows(dim_currency, read_staging(spark, data_dir))
    )
    is_new = col("currency_id") > get_max_key(dim_currency, "currency_id")
    return publish_table(updated_dim, DIM_CURRENCY.name, output_dir).select(
        "currency_code", "currency_id", is_new.alias("is_new")
    )


def insert_dim_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new staged timestamps into the time dimension, publish it and return the inserted rows."""
    dim_time = read_table(spark, data_dir, DIM_TIME.name)
    new_rows = materialize(build_new_time_rows(dim_time, read_staging(spark, data_dir)))
    publish_table(dim_time.unionByName(new_rows), DIM_TIME.name, output_dir)
    return new_rows
