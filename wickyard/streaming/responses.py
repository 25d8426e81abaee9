"""Streaming jobs over the exchange response log, where duplicates may arrive arbitrarily late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wickyard.functions.times import from_epoch_ms
from wickyard.ingest.klines import decode_responses
from wickyard.schemas import AMOUNTS, DOUBLE, INT, LONG, RESPONSES, TEXT, TIME, schema
from wickyard.scratch import new_output_folder
from wickyard.session import run_concurrently
from wickyard.sources.exchange import OK, TOO_MANY_REQUESTS
from wickyard.sources.store import Table, TableStore
from wickyard.sources.tables import read_table
from wickyard.streaming.repeats import deduplicate_micro_batch
from wickyard.streaming.replay import replay
from wickyard.streaming.sink import create_stream_writer

CANDLE_LOG = Table(
    "candle_log",
    schema(
        response_id=LONG,
        position=INT,
        coin_id=TEXT,
        vs_currency=TEXT,
        open_time=TIME,
        close_time=TIME,
        **dict.fromkeys(AMOUNTS, DOUBLE),
        number_of_trades=LONG,
    ),
    dated_by="open_time",
)
BAD_RESPONSES = Table(
    "bad_responses",
    StructType([*RESPONSES, *schema(cause=TEXT)]),
    dated_by="requested_at",
)

_COUNT_FIELDS = dict.fromkeys(
    ("attempts", "answered", "rate_limited", "timeouts", "other_errors"), LONG
)
FETCH_COUNTS = Table(
    "fetch_counts",
    schema(quarter=TIME, failed_coin=TEXT, **_COUNT_FIELDS),
    dated_by="quarter",
)
FETCH_HEALTH = Table(
    "fetch_health",
    schema(window_start=TIME, **_COUNT_FIELDS, affected_coins=LONG),
    dated_by="window_start",
)

_DEDUP_KEY_SCHEMA = schema(response_id=LONG, run_id=LONG, requested_at=TIME)
DECODED_RESPONSES = Table(
    "decoded_responses", _DEDUP_KEY_SCHEMA, dated_by="requested_at"
)
COUNTED_RESPONSES = Table(
    "counted_responses", _DEDUP_KEY_SCHEMA, dated_by="requested_at"
)


def log_candles(store: TableStore, decoded: DataFrame) -> None:
    """Append candles from new valid responses to `CANDLE_LOG`, and new invalid responses to `BAD_RESPONSES`."""
    responses = deduplicate_micro_batch(store, DECODED_RESPONSES, decoded)
    is_valid = col("cause").isNull()
    candles = (
        responses.filter(is_valid)
        .select("*", posexplode("klines").alias("position", "kline"))
        .select("*", "kline.*")
        .withColumns(
            {name: from_epoch_ms(name) for name in ("open_time", "close_time")}
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.append(CANDLE_LOG, candles),
        lambda: store.append(BAD_RESPONSES, responses.filter(~is_valid)),
    )


def keep_candle_log(responses: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that decodes and deduplicates responses. Only invalid ones retain their body."""
    decoded = decode_responses(responses).withColumn(
        "body", when(col("cause").isNotNull(), col("body"))
    )
    return create_stream_writer(decoded, location, CANDLE_LOG.name, log_candles)


def count_outcomes(responses: DataFrame) -> DataFrame:
    """Count outcomes per 15-minute window, also grouping by failed coin because distinct counts are not additive."""
    status = col("http_status")
    return responses.groupBy(
        window("requested_at", "15 minutes")["start"].alias("quarter"),
        when(~status.eqNullSafe(OK), col("coin_id")).alias("failed_coin"),
    ).agg(
        count("*").alias("attempts"),
        count_if(status == OK).alias("answered"),
        count_if(status == TOO_MANY_REQUESTS).alias("rate_limited"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(~status.isin(OK, TOO_MANY_REQUESTS)).alias("other_errors"),
    )


def update_fetch_health(store: TableStore, responses: DataFrame) -> None:
    """Append counts of new responses to `FETCH_COUNTS` and recompute the affected day partitions of `FETCH_HEALTH`."""
    store.append(
        FETCH_COUNTS,
        count_outcomes(deduplicate_micro_batch(store, COUNTED_RESPONSES, responses)),
    )

    def window_start(time_column: str) -> Column:
        return window(time_column, "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )

    days = FETCH_HEALTH.days_of(responses.select(window_start("requested_at")))
    # A day's last windows cross midnight, so read the next day's partition too.
    fetch_counts = store.read(
        FETCH_COUNTS,
        {day + timedelta(days=offset) for day in days for offset in (0, 1)},
    )
    health = fetch_counts.groupBy(window_start("quarter")).agg(
        *(F.sum(name).alias(name) for name in _COUNT_FIELDS),
        count_distinct("failed_coin").alias("affected_coins"),
    )
    store.replace_days(FETCH_HEALTH, health.filter(FETCH_HEALTH.day().isin(days)))


def keep_fetch_health(responses: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that maintains `FETCH_HEALTH`: outcomes per one-hour window, sliding every 15 minutes."""
    attempts = responses.select(*_DEDUP_KEY_SCHEMA.names, "coin_id", "http_status")
    return create_stream_writer(
        attempts, location, FETCH_HEALTH.name, update_fetch_health
    )


def stream_decode_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode and deduplicate incoming responses into a candle log, quarantining invalid ones.

    The recorded responses are replayed as the stream. Returns the log.
    """
    responses = read_table(spark, data_dir, "kline_responses")
    location = output_dir or new_output_folder(spark, CANDLE_LOG.name)
    return replay(responses, "response_id", keep_candle_log, location).read(CANDLE_LOG)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the collectors' rate limits, timeouts and errors in sliding one-hour windows.

    The recorded responses are replayed as the stream. Returns the health table.
    """
    responses = read_table(spark, data_dir, "kline_responses").drop("body")
    location = output_dir or new_output_folder(spark, FETCH_HEALTH.name)
    return replay(responses, "response_id", keep_fetch_health, location).read(
        FETCH_HEALTH
    )
