"""Streaming jobs over staged candles. Both tolerate out-of-order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from wickyard.functions.candles import price_and_volume_rollup
from wickyard.functions.logic import all_not_null
from wickyard.operators.picking import aggregate_with_last, keep_last
from wickyard.schemas import (
    AMOUNT,
    CANDLE_KEY,
    DATE,
    INT,
    LOAD_ORDER,
    LONG,
    PRICES,
    TEXT,
    TIME,
    schema,
)
from wickyard.scratch import new_output_folder
from wickyard.sources.store import Table, TableStore
from wickyard.sources.tables import read_table
from wickyard.streaming.replay import replay
from wickyard.streaming.sink import create_stream_writer
from wickyard.warehouse.staging import cut_to_seconds, is_loadable

_SERIES_KEY_FIELDS = {"coin_id": TEXT, "vs_currency": TEXT}
_MEASURE_FIELDS = {
    **dict.fromkeys((*PRICES, "volume"), AMOUNT),
    "number_of_trades": LONG,
}
_RECENCY_ORDER = ("open_time", "extracted_at_utc", *LOAD_ORDER)
_PRICE_BOARD_INPUT_COLUMNS = (
    *_SERIES_KEY_FIELDS,
    *_RECENCY_ORDER,
    "close_price",
    "volume",
)

PRICE_BOARD = Table(
    "price_board",
    schema(
        **_SERIES_KEY_FIELDS,
        open_time=TIME,
        extracted_at_utc=TIME,
        batch_id=LONG,
        close_price=AMOUNT,
        volume=AMOUNT,
        rows_seen=LONG,
    ),
)
CURRENT_HOURS = Table(
    "current_hours",
    schema(
        **_SERIES_KEY_FIELDS,
        open_time=TIME,
        batch_id=LONG,
        line_no=INT,
        **_MEASURE_FIELDS,
    ),
    dated_by="open_time",
)
CURRENT_DAYS = Table(
    "current_days",
    schema(**_SERIES_KEY_FIELDS, day=DATE, hours=LONG, **_MEASURE_FIELDS),
    dated_by="day",
)


def keep_price_board(staged: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that upserts each series' latest candle into `PRICE_BOARD`. State is one row per series."""
    candles = staged.filter(all_not_null(*CANDLE_KEY, "close_price")).select(
        *_PRICE_BOARD_INPUT_COLUMNS
    )
    latest_candles = aggregate_with_last(
        candles, list(_SERIES_KEY_FIELDS), _RECENCY_ORDER, rows_seen=count("*")
    ).drop("line_no")

    def upsert_latest_candles(store: TableStore, batch_df: DataFrame) -> None:
        store.upsert(PRICE_BOARD, batch_df, list(_SERIES_KEY_FIELDS))

    return create_stream_writer(
        latest_candles,
        location,
        PRICE_BOARD.name,
        upsert_latest_candles,
        output_mode="update",
    )


def keep_daily_candles(staged: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that maintains daily candles in `CURRENT_DAYS`.

    A revised hourly candle can lower a high or a sum, and a running aggregate cannot retract the
    old value. The latest version of every hourly candle is therefore stored in `CURRENT_HOURS`, and
    the days affected by a micro-batch are re-aggregated from it.
    """

    def update_daily_candles(store: TableStore, batch_df: DataFrame) -> None:
        days = CURRENT_HOURS.days_of(batch_df)
        versions = store.read(CURRENT_HOURS, days).unionByName(batch_df)
        store.replace_days(CURRENT_HOURS, keep_last(versions, CANDLE_KEY, LOAD_ORDER))
        daily_candles = (
            store.read(CURRENT_HOURS, days)
            .groupBy(*_SERIES_KEY_FIELDS, CURRENT_HOURS.day().alias("day"))
            .agg(
                count("*").alias("hours"),
                *price_and_volume_rollup("open_time"),
                F.sum("number_of_trades").alias("number_of_trades"),
            )
        )
        store.replace_days(CURRENT_DAYS, daily_candles)

    candles = (
        cut_to_seconds(staged).filter(is_loadable()).select(*CURRENT_HOURS.schema.names)
    )
    return create_stream_writer(
        candles, location, CURRENT_DAYS.name, update_daily_candles
    )


def stream_latest_candle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest candle for each series. A late batch cannot overwrite newer data.

    The staged batches are replayed as the stream. Returns the `PRICE_BOARD` table.
    """
    staging = read_table(spark, data_dir, "staging_candles").select(
        *_PRICE_BOARD_INPUT_COLUMNS
    )
    location = output_dir or new_output_folder(spark, PRICE_BOARD.name)
    return replay(staging, "batch_id", keep_price_board, location).read(PRICE_BOARD)


def stream_daily_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily candles as hourly candles arrive and are revised.

    The staged batches are replayed as the stream. Returns the daily table.
    """
    staging = read_table(spark, data_dir, "staging_candles")
    location = output_dir or new_output_folder(spark, CURRENT_DAYS.name)
    return replay(staging, "batch_id", keep_daily_candles, location).read(CURRENT_DAYS)
