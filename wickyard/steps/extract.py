"""Extraction steps, from coin codes to snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode

from wickyard.functions.coins import name_of, symbol_of
from wickyard.ingest.klines import decode_responses
from wickyard.ingest.runs import (
    REQUEST_KEY,
    batch_name,
    get_latest_responses,
    get_run_timestamps,
    with_pair,
)
from wickyard.ingest.snapshots import build_snapshots, deduplicate_snapshots
from wickyard.plans.collect import read_recorded_runs
from wickyard.schemas import SNAPSHOT
from wickyard.scratch import new_output_folder
from wickyard.sources.json_documents import read_json_documents, write_json_documents
from wickyard.sources.tables import read_documents, read_table


def _read_requested_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kline_responses").select("coin_id").distinct()


def resolve_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading pair used to fetch each requested coin."""
    return with_pair(
        _read_requested_coins(spark, data_dir),
        read_table(spark, data_dir, "coin_pairs"),
    )


def base_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol assigned to each requested coin's candles."""
    return resolve_pair(spark, data_dir).select(
        "coin_id", symbol_of("pair").alias("symbol")
    )


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name assigned to each requested coin's candles."""
    return _read_requested_coins(spark, data_dir).withColumn("name", name_of("coin_id"))


def batch_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's timestamp and the batch name it gets if it succeeds."""
    return get_run_timestamps(
        read_table(spark, data_dir, "kline_responses")
    ).withColumn("batch_name", batch_name("stamp"))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all klines into numbers, including those in invalid responses. Rejected fields become null."""
    responses_df = read_table(spark, data_dir, "kline_responses").dropDuplicates(
        ["response_id"]
    )
    klines_df = decode_responses(responses_df).select(
        "response_id", posexplode("klines").alias("position", "kline")
    )
    return klines_df.select("response_id", "position", "kline.*")


def reject_empty_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that fail their run because the exchange returned no candles."""
    latest_responses_df = get_latest_responses(
        read_documents(spark, data_dir, "kline_responses")
    )
    return latest_responses_df.filter(col("cause") == "empty").select(
        *REQUEST_KEY, "response_id"
    )


def nest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot for each request whose latest response is valid, even if its run failed earlier."""
    responses_df, pairs_df = read_recorded_runs(spark, data_dir)
    return build_snapshots(
        get_latest_responses(responses_df).filter(col("cause").isNull()), pairs_df
    )


def decode_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the snapshots of valid responses into labelled candles."""
    return nest_snapshots(spark, data_dir).select("run_id", inline("market_data"))


def sink_snapshot_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed's deduplicated snapshots to a new folder as JSON documents and read them back."""
    folder = output_dir or new_output_folder(spark, "snapshots")
    snapshots_df = deduplicate_snapshots(
        read_table(spark, data_dir, "candle_snapshots")
    )
    write_json_documents(snapshots_df.select(*SNAPSHOT.names), folder)
    return read_json_documents(spark, folder, SNAPSHOT)
