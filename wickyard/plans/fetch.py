"""Fetch candles for a list of coins from the live exchange, in the same format as the recorded response log."""

from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from wickyard.ingest.runs import with_pair
from wickyard.operators.keys import assign_surrogate_keys
from wickyard.schemas import COIN_PAIRS, LONG, TEXT, schema
from wickyard.sources.exchange import Exchange, HttpTransport, Transport, fetch_klines
from wickyard.sources.tables import create_local_dataframe

DEFAULT_COINS = ("bitcoin",)
# Trading pairs for well-known coins whose ticker cannot be derived from their code.
KNOWN_PAIRS = {
    "bitcoin": "BTCUSDT",
    "ethereum": "ETHUSDT",
    "solana": "SOLUSDT",
    "cardano": "ADAUSDT",
    "dogecoin": "DOGEUSDT",
}


def coin_list(spark: SparkSession, coins: Iterable[str] = DEFAULT_COINS) -> DataFrame:
    """Create a DataFrame from a short list of coins, deduplicated and numbered in input order."""
    return create_local_dataframe(
        spark, schema(request_no=LONG, coin_id=TEXT), enumerate(dict.fromkeys(coins), 1)
    )


def pair_list(spark: SparkSession, pairs: Mapping[str, str] = KNOWN_PAIRS) -> DataFrame:
    """Create a lookup DataFrame mapping coin codes to trading pairs."""
    return create_local_dataframe(spark, COIN_PAIRS, pairs.items())


def with_run_metadata(requests: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Add `run_at` (the run's start time, defaulting to now) and `run_id` (that time in epoch microseconds)."""
    run_start = lit(run_at or datetime.now(UTC))
    return requests.withColumns({"run_at": run_start, "run_id": unix_micros(run_start)})


def fetch_latest(
    coins: DataFrame,
    pairs: DataFrame,
    exchange: Exchange,
    currency: str = "usd",
    run_at: datetime | None = None,
    connect: Callable[[Exchange], Transport] = HttpTransport,
) -> DataFrame:
    """Request the latest candles of each distinct `coin_id` as one run, and return the log of attempts.

    Coins are ordered by `request_no`, or by coin code if that column is absent.
    `currency` only labels the prices; no currency conversion is applied.
    """
    requests = with_pair(coins, pairs).withColumn("vs_currency", lit(currency))
    if "request_no" not in requests.columns:
        requests = assign_surrogate_keys(requests, "request_no", ["coin_id"])
    return fetch_klines(with_run_metadata(requests, run_at), exchange, connect)
