"""Ingestion volume metrics: staged row counts, distinct counts and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from wickyard.functions.logic import all_not_null
from wickyard.functions.times import utc_date
from wickyard.operators.joins import join_per_key
from wickyard.schemas import CANDLE_KEY
from wickyard.sources.store import publish_table
from wickyard.warehouse.staging import read_staging

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def daily_sketches(staging: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HyperLogLog sketches of candles and coins per extraction date."""
    return (
        staging.filter(all_not_null("extracted_at_utc", *CANDLE_KEY))
        .groupBy(utc_date("extracted_at_utc").alias("day"))
        .agg(
            count("*").alias("staged_rows"),
            hll_sketch_agg(xxhash64(*CANDLE_KEY), _SKETCH_BITS).alias("candles"),
            hll_sketch_agg(xxhash64("coin_id"), _SKETCH_BITS).alias("coins"),
        )
    )


def estimate_distinct(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Sum row counts and estimate distinct candles and coins from any subset of `daily_sketches`.

    Only the sketches are read, so staging is not rescanned.
    """
    return sketches.groupBy(*group_cols).agg(
        coalesce(F.sum("staged_rows"), lit(0)).alias("staged_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
            for name in ("candles", "coins")
        ),
    )


def find_heavy_hitter_coins(staging: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the coins that account for at least `min_percent` of an extraction date's rows.

    Partial aggregation reduces the data to one row per coin and day before the shuffle, so exact counts are cheap.
    """
    valid_df = staging.filter(all_not_null("coin_id", "extracted_at_utc")).withColumn(
        "day", utc_date("extracted_at_utc")
    )
    coin_counts = valid_df.groupBy("day", "coin_id").agg(
        count("*").alias("estimated_rows")
    )
    daily_counts = valid_df.groupBy("day").agg(count("*").alias("day_rows"))
    return (
        join_per_key(coin_counts, daily_counts, ["day"])
        .filter(col("estimated_rows") * 100 >= col("day_rows") * min_percent)
        .select("day", "coin_id", "day_rows", "estimated_rows")
    )


def approx_distinct_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches of staging and use them to estimate distinct candles per day and overall."""
    sketches = publish_table(
        daily_sketches(read_staging(spark, data_dir)), "daily_sketches", output_dir
    )
    daily_estimates = estimate_distinct(
        sketches.withColumn("period", col("day").cast("string")), "period"
    )
    return daily_estimates.unionByName(
        estimate_distinct(sketches).withColumn("period", lit("all"))
    )


def most_loaded_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins that account for a disproportionate share of each day's staged rows."""
    return find_heavy_hitter_coins(read_staging(spark, data_dir))
