"""Alerts for feed gaps that are too long for a single fetch to backfill.

Gaps are measured in event time: "now" is the latest `received_at` of any snapshot, never the wall clock.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from wickyard.functions.logic import all_not_null
from wickyard.functions.times import DAY, micros_between, period_index, seconds_between
from wickyard.operators.joins import stack
from wickyard.schemas import LONG, TEXT, TIME, schema
from wickyard.scratch import new_output_folder
from wickyard.sources.store import Table, TableStore
from wickyard.sources.tables import read_table
from wickyard.streaming.replay import replay
from wickyard.streaming.sink import create_stream_writer

GAP_THRESHOLD = DAY
FEED_KEY = ("coin_id", "vs_currency")
LAST_SIGNALS = Table("last_signals", schema(coin_id=TEXT, vs_currency=TEXT, last=TIME))
SILENCES = Table(
    "silences",
    schema(
        coin_id=TEXT,
        vs_currency=TEXT,
        silent_from=TIME,
        resumed_at=TIME,
        silent_seconds=LONG,
    ),
)
_STREAM_END_KEY = "stream_end_micros"


def update_silences(store: TableStore, arrivals: DataFrame) -> None:
    """Close alerts for feeds that resumed, and open or extend alerts for feeds that are currently inactive."""
    event_times = [
        store.notes.get(_STREAM_END_KEY),
        arrivals.agg(F.max(unix_micros("received_at"))).first()[0],
    ]
    store.notes[_STREAM_END_KEY] = max(
        (ts for ts in event_times if ts is not None), default=None
    )
    max_event_time = timestamp_micros(lit(store.notes[_STREAM_END_KEY]).cast(LONG))

    # A gap longer than the threshold cannot fit in one threshold-sized period, so pre-aggregate to one row per period.
    periods = (
        arrivals.filter("is_signal")
        .groupBy(*FEED_KEY, period_index("received_at", GAP_THRESHOLD).alias("period"))
        .agg(
            F.min("received_at").alias("resumed_at"), F.max("received_at").alias("last")
        )
    )
    activity = stack([store.read(LAST_SIGNALS), periods])
    preceding_window = (
        Window.partitionBy(*FEED_KEY)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = activity.select(
        *FEED_KEY,
        F.max("last").over(preceding_window).alias("silent_from"),
        "resumed_at"
    )

    store.replace(
        LAST_SIGNALS, activity.groupBy(*FEED_KEY).agg(F.max("last").alias("last"))
    )
    open_gaps = store.read(LAST_SIGNALS).withColumnRenamed("last", "silent_from")
    gap_end = coalesce("resumed_at", max_event_time)
    alerts = (
        stack([gaps, open_gaps])
        .filter(micros_between("silent_from", gap_end) > GAP_THRESHOLD)
        .withColumn("silent_seconds", seconds_between("silent_from", gap_end))
    )
    store.replace(
        SILENCES,
        store.read(SILENCES).filter(col("resumed_at").isNotNull()).unionByName(alerts),
    )


def keep_silence_alerts(feed: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that maintains `SILENCES`. Snapshots must arrive in `received_at` order."""
    has_key_and_data = all_not_null(*FEED_KEY) & (array_size("market_data") > 0)
    arrivals = feed.select(
        *FEED_KEY, "received_at", has_key_and_data.alias("is_signal")
    )
    return create_stream_writer(arrivals, location, SILENCES.name, update_silences)


def stream_feed_silences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a coin's snapshots stop for longer than the next fetch can backfill.

    The stored feed is replayed as the stream. Returns both open and closed alerts.
    """
    feed = read_table(spark, data_dir, "candle_snapshots")
    location = output_dir or new_output_folder(spark, SILENCES.name)
    return replay(feed, "received_at", keep_silence_alerts, location).read(SILENCES)
