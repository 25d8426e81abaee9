"""Relationships between coins: entity resolution, return correlation and intraday pattern similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    log,
    lower,
    map_from_entries,
    sequence,
    struct,
    transform,
    trim,
    trunc,
    try_element_at,
    weekday,
)

from wickyard.analytics.series import OPEN_TIME, compute_hourly_price_ratios
from wickyard.functions.logic import all_positive, pushdown_barrier
from wickyard.functions.numbers import ratio
from wickyard.functions.times import is_hour_aligned, utc_date, utc_hour
from wickyard.operators.components import find_connected_components
from wickyard.operators.neighbours import nearest_neighbours
from wickyard.operators.similarity import find_connecting_edges, find_similar_pairs
from wickyard.operators.vectors import divide_vectors, norm, collect_ordered_values
from wickyard.schemas import HOURLY_SERIES
from wickyard.scratch import materialize
from wickyard.sources.tables import read_tables
from wickyard.warehouse.star import read_hourly_facts

MARKET_WEEK_KEY = ("currency_id", "week_start")
_HOURS_PER_WEEK = 168


def resolve_coin_identities(staging_df: DataFrame, coins_df: DataFrame) -> DataFrame:
    """Group coin codes that are transitively linked by a shared normalised code or symbol.

    Each code is linked to its normalised form and its symbols rather than to other codes, so a symbol
    that many codes share costs one edge per code.
    """

    def node_id(kind: str, text: Column) -> Column:
        return concat(lit(f"{kind}:"), text)

    def normalise(name: str) -> Column:
        return lower(trim(name))

    code_symbols_df = materialize(
        staging_df.select(col("coin_id").alias("coin_code"), "symbol")
        .unionByName(coins_df.select("coin_code", "symbol"))
        .filter(col("coin_code").isNotNull())
        .distinct()
    )
    code_node = node_id("spelling", normalise("coin_code"))
    codes_df = (
        code_symbols_df.select("coin_code")
        .distinct()
        .select(col("coin_code").alias("member"), code_node.alias("node"))
    )
    edges_df = code_symbols_df.filter(normalise("symbol") != "").select(
        code_node.alias("source"),
        node_id("symbol", normalise("symbol")).alias("target"),
    )
    return find_connected_components(codes_df, edges_df).select(
        col("member").alias("coin_code"),
        col("leader").alias("group_code"),
        "group_size",
    )


def build_weekly_return_vectors(
    hourly_df: DataFrame, min_returns: int = 72
) -> DataFrame:
    """Build a vector of 168 hourly log returns per currency, week and coin (`id`).

    Vectors are mean-centred and L2-normalised, so their dot products are Pearson correlations.
    """
    day = utc_date(OPEN_TIME)
    returns_df = compute_hourly_price_ratios(
        hourly_df.filter(is_hour_aligned(OPEN_TIME))
    ).select(
        "currency_id",
        trunc(day, "week").alias("week_start"),
        col("coin_id").alias("id"),
        (weekday(day) * 24 + utc_hour(OPEN_TIME)).alias("hour"),
        log("ratio").alias("return"),
    )
    weekly_df = returns_df.groupBy(*MARKET_WEEK_KEY, "id").agg(
        count("*").alias("hours"),
        F.min("return").alias("lowest"),
        F.max("return").alias("highest"),
        (F.sum("return") / _HOURS_PER_WEEK).alias("mean"),
        map_from_entries(collect_list(struct("hour", "return"))).alias("by_hour"),
    )
    is_constant = (col("lowest") == col("highest")) & (
        (col("hours") == _HOURS_PER_WEEK) | (col("highest") == 0)
    )
    centred_returns = transform(
        sequence(lit(0), lit(_HOURS_PER_WEEK - 1)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0.0)) - col("mean"),
    )
    vectors_df = (
        weekly_df.filter((col("hours") >= min_returns) & ~is_constant)
        .withColumn("by_hour", pushdown_barrier(col("by_hour")))
        .select(*MARKET_WEEK_KEY, "id", centred_returns.alias("vector"))
    )
    return materialize(divide_vectors(vectors_df, norm("vector")))


def find_correlated_pairs(
    hourly_df: DataFrame, threshold: float = 0.7, miss_rate: float = 1e-4
) -> DataFrame:
    """Find coin pairs with correlated returns per currency and week.

    A pair at the threshold is missed with probability `miss_rate`.
    """
    pairs_df = find_similar_pairs(
        build_weekly_return_vectors(hourly_df), MARKET_WEEK_KEY, threshold, miss_rate
    )
    return pairs_df.withColumnsRenamed(
        {"source": "coin_a", "target": "coin_b", "similarity": "correlation"}
    )


def group_correlated_coins(hourly_df: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Assign each coin to its connected component in the correlation graph of each currency and week."""

    def node_id(coin_col: str) -> Column:
        return concat_ws("/", *MARKET_WEEK_KEY, coin_col)

    vectors_df = build_weekly_return_vectors(hourly_df)
    edges_df = find_connecting_edges(vectors_df, MARKET_WEEK_KEY, threshold)
    components_df = find_connected_components(
        vectors_df.select(
            *MARKET_WEEK_KEY, col("id").alias("member"), node_id("id").alias("node")
        ),
        edges_df.select(
            node_id("source").alias("source"), node_id("target").alias("target")
        ),
    )
    return components_df.drop("node").withColumnsRenamed(
        {"member": "coin_id", "leader": "group_coin_id"}
    )


def build_daily_return_vectors(hourly_df: DataFrame) -> DataFrame:
    """Build a unit vector of 24 hourly open-to-close log returns per series and complete day (`id`)."""
    daily_df = (
        hourly_df.filter(
            is_hour_aligned(OPEN_TIME) & all_positive("open_price", "close_price")
        )
        .groupBy(*HOURLY_SERIES, utc_date(OPEN_TIME).alias("day"))
        .agg(
            collect_ordered_values(
                utc_hour(OPEN_TIME), log(ratio("close_price", "open_price"))
            ).alias("vector")
        )
        .filter(array_size("vector") == 24)
    )
    return divide_vectors(daily_df, norm("vector")).select(
        struct(*HOURLY_SERIES, "day").alias("id"),
        col("coin_id").alias("owner"),
        "vector",
    )


def find_similar_days(hourly_df: DataFrame, top_k: int = 5) -> DataFrame:
    """For each complete day of each series, find the `top_k` days of other coins with the most similar returns."""
    return nearest_neighbours(build_daily_return_vectors(hourly_df), top_k).select(
        "id.*",
        "rank",
        *(
            col(f"match.{name}").alias(f"match_{name}")
            for name in (*HOURLY_SERIES, "day")
        ),
        "similarity",
    )


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and staged coin codes that probably refer to the same asset."""
    return resolve_coin_identities(
        *read_tables(spark, data_dir, "staging_candles", "dim_coin")
    )


def correlated_coin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's coin pairs whose hourly returns have a correlation of at least 0.7."""
    return find_correlated_pairs(read_hourly_facts(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly clusters of coins linked by strongly correlated returns."""
    return group_correlated_coins(read_hourly_facts(spark, data_dir))


def similar_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every stored trading day."""
    return find_similar_days(read_hourly_facts(spark, data_dir))
