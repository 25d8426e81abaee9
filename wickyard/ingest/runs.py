"""Reconstruct requests and runs from the request attempt log.

A run fetches a list of coins. A request covers one coin in one run and may take several attempts.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from wickyard.functions.coins import pair_or_default
from wickyard.functions.json_text import parse_json_strictly
from wickyard.functions.logic import ColumnOrName, first_matching_label
from wickyard.functions.times import format_compact_timestamp
from wickyard.ingest.klines import decode_responses, delivery_faults
from wickyard.operators.joins import join_per_key
from wickyard.operators.picking import aggregate_with_last, keep_first, keep_last
from wickyard.schemas import TEXT
from wickyard.scratch import materialize
from wickyard.sources.exchange import BACKOFF_SECONDS, TOO_MANY_REQUESTS
from wickyard.sources.tables import read_documents, read_table
from wickyard.sources.tidy_csv import BATCH_PREFIX, CSV_SUFFIX

REQUEST_KEY = ("run_id", "coin_id")


def with_pair(
    df: DataFrame, pairs_df: DataFrame, coin_col: str = "coin_id"
) -> DataFrame:
    """Add the exchange `pair` for the coin code in `coin_col`. The lookup is case- and whitespace-sensitive."""
    lookup_df = pairs_df.select(col("coin_id").alias(coin_col), "pair")
    return df.join(lookup_df, coin_col, "left").withColumn(
        "pair", pair_or_default("pair", coin_col)
    )


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return each request's latest response with its decoded `klines`, their count and any failure `cause`.

    Deduplication runs first, so superseded attempts and duplicate rows are never decoded.
    """
    return _validate_responses(keep_last(responses_df, REQUEST_KEY, ["response_id"]))


def _validate_responses(responses_df: DataFrame) -> DataFrame:
    decoded_df = decode_responses(responses_df).withColumn(
        "kline_count", array_size("klines")
    )
    return decoded_df.select(
        *REQUEST_KEY,
        "response_id",
        "run_at",
        "vs_currency",
        "cause",
        "klines",
        "kline_count",
    )


def batch_name(compact_timestamp: ColumnOrName) -> Column:
    """Build a collector's batch file name from the run's compact timestamp."""
    return concat(lit(BATCH_PREFIX), compact_timestamp, lit(CSV_SUFFIX))


def get_run_timestamps(responses_df: DataFrame) -> DataFrame:
    """Return each run's `stamp`: the earliest `run_at` across its attempts, as a compact timestamp."""
    return responses_df.groupBy("run_id").agg(
        format_compact_timestamp(F.min("run_at")).alias("stamp")
    )


def summarize_runs(responses_df: DataFrame) -> DataFrame:
    """Aggregate responses to one row per run.

    A run stops at its first failed response: earlier snapshots are kept, but no batch is produced.
    `responses_df` must come from `with_first_failure`.
    """
    succeeded = col("failed_coin").isNull()
    return (
        responses_df.groupBy("run_id", "failed_coin", "failure_cause")
        .agg(
            format_compact_timestamp(F.min("run_at")).alias("stamp"),
            count("*").alias("requests"),
            count_if("before_stop").alias("snapshots"),
            F.sum("kline_count").alias("klines"),
        )
        .select(
            "run_id",
            "stamp",
            "requests",
            "snapshots",
            "failed_coin",
            "failure_cause",
            when(succeeded, col("klines")).otherwise(0).alias("row_count"),
            when(succeeded, batch_name("stamp")).alias("batch_name"),
        )
    )


def with_first_failure(responses_df: DataFrame) -> DataFrame:
    """Add `failed_coin` and `failure_cause` from each run's first failure, if any.

    `before_stop` is true if the response precedes that failure or the run has no failures.
    """
    failures_df = responses_df.filter(col("cause").isNotNull()).select(
        "run_id",
        col("response_id").alias("stopped_at"),
        col("coin_id").alias("failed_coin"),
        col("cause").alias("failure_cause"),
    )
    return (
        join_per_key(
            responses_df,
            keep_first(failures_df, ["run_id"], ["stopped_at"]),
            ["run_id"],
            "left",
        )
        .withColumn(
            "before_stop",
            col("stopped_at").isNull() | (col("response_id") < col("stopped_at")),
        )
        .drop("stopped_at")
    )


def get_terminal_attempts(log_df: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return each request's terminal attempt under the live source's retry policy, with its `attempts` count."""
    attempts_df = (
        log_df.distinct()
        .withColumn(
            "attempts",
            row_number().over(Window.partitionBy(*request_key).orderBy("response_id")),
        )
        .filter(col("attempts") <= len(BACKOFF_SECONDS) + 1)
    )
    # The terminal attempt is the first that was not rate-limited, or the last if all of them were.
    is_rate_limited = col("http_status").eqNullSafe(TOO_MANY_REQUESTS)
    precedence = struct(
        is_rate_limited,
        when(is_rate_limited, -col("attempts")).otherwise(col("attempts")),
    )
    return keep_first(
        attempts_df.withColumn("precedence", precedence), request_key, ["precedence"]
    ).drop("precedence")


def replay_retry_policy(responses_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Determine each request's outcome by applying the live source's retry policy to its logged attempts."""
    array_length = array_size(parse_json_strictly("body", ArrayType(TEXT)))
    terminal_df = get_terminal_attempts(
        responses_df.select(
            *REQUEST_KEY, "response_id", "http_status", array_length.alias("length")
        ),
        REQUEST_KEY,
    )
    cumulative_backoff = lit(list(accumulate(BACKOFF_SECONDS, initial=0)))
    failure_cause = first_matching_label(delivery_faults(col("length")))
    return with_pair(terminal_df, pairs_df).select(
        *REQUEST_KEY,
        "pair",
        "attempts",
        element_at(cumulative_backoff, col("attempts")).alias("backoff_seconds"),
        coalesce(failure_cause, lit("ok")).alias("outcome"),
        when(failure_cause.isNull(), col("length")).alias("klines"),
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged request's pair, attempt count, total backoff and outcome."""
    return replay_retry_policy(
        read_documents(spark, data_dir, "kline_responses"),
        read_table(spark, data_dir, "coin_pairs"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged run's timestamp, snapshot count, and either its batch name and size or the failed coin."""
    # Candles are not needed here, so validate before deduplicating to keep response bodies out of the shuffle.
    validated_df = _validate_responses(
        read_documents(spark, data_dir, "kline_responses")
    ).drop("klines")
    latest_df = aggregate_with_last(
        validated_df, REQUEST_KEY, ["response_id"], earliest=F.min("run_at")
    )
    flagged_df = with_first_failure(
        materialize(latest_df.withColumn("run_at", col("earliest")))
    )
    return summarize_runs(flagged_df).drop("failure_cause")
