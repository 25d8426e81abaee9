"""Streaming jobs over the snapshot feed, which must arrive in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from wickyard.functions.logic import all_matching_labels, any_of
from wickyard.ingest.snapshots import ARRIVAL_ORDER, explode_candles
from wickyard.operators.picking import keep_first
from wickyard.plans.populate import open_warehouse
from wickyard.schemas import (
    AMOUNTS,
    CANDLE_KEY,
    DOUBLE,
    LONG,
    SNAPSHOT_FEED,
    TEXT,
    TIME,
    schema,
)
from wickyard.scratch import materialize, new_output_folder
from wickyard.session import run_concurrently
from wickyard.sources.store import Table, TableStore
from wickyard.sources.tables import read_table
from wickyard.streaming.repeats import deduplicate_micro_batch
from wickyard.streaming.replay import replay
from wickyard.streaming.sink import create_stream_writer
from wickyard.warehouse.load import STARTING_CANDLE_ID, load_rows
from wickyard.warehouse.staging import (
    has_measure_overflow,
    is_loadable,
    is_unlabelled,
    with_decimal_amounts,
)
from wickyard.warehouse.star import Star, with_double_amounts

LOADED_SNAPSHOTS = Table(
    "loaded_snapshots",
    schema(snapshot_id=LONG, received_at=TIME),
    dated_by="received_at",
)
QUARANTINED_SNAPSHOTS = Table(
    "quarantined_snapshots",
    StructType([*SNAPSHOT_FEED, *schema(reasons=ArrayType(TEXT))]),
    dated_by="received_at",
)
CLOSED_CANDLES = Table(
    "closed_candles",
    schema(
        coin_id=TEXT,
        vs_currency=TEXT,
        open_time=TIME,
        snapshot_id=LONG,
        close_time=TIME,
        **dict.fromkeys(AMOUNTS, DOUBLE),
        number_of_trades=LONG,
    ),
    dated_by="open_time",
)


def load_snapshots(store: TableStore, arrivals: DataFrame) -> None:
    """Upsert new snapshots into the warehouse, quarantining any snapshot with a candle that fails validation."""
    snapshots = materialize(deduplicate_micro_batch(store, LOADED_SNAPSHOTS, arrivals))
    candles = explode_candles(snapshots)
    rejection_rules = {
        "unlabelled_coin": is_unlabelled(),
        "oversized_measure": has_measure_overflow(),
    }
    rejected_snapshots = materialize(
        candles.filter(any_of(rejection_rules.values()))
        .groupBy("snapshot_id")
        .agg(
            all_matching_labels(
                {
                    reason: bool_or(condition)
                    for reason, condition in rejection_rules.items()
                }
            ).alias("reasons")
        )
    )
    accepted_candles = with_decimal_amounts(
        explode_candles(snapshots.join(rejected_snapshots, "snapshot_id", "left_anti"))
    )
    run_concurrently(
        store.spark,
        lambda: store.append(
            QUARANTINED_SNAPSHOTS, snapshots.join(rejected_snapshots, "snapshot_id")
        ),
        lambda: load_rows(store, accepted_candles, ARRIVAL_ORDER),
    )


def keep_warehouse(feed: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer for the warehouse at `location`. It has no watermark, so revisions of any age are applied."""
    return create_stream_writer(feed, location, "snapshot_load", load_snapshots)


def keep_closed_candles(feed: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that appends each candle's first closed version to `CLOSED_CANDLES`.

    Candles are deduplicated against the target table, so the stream is stateless and a micro-batch
    reads only the day partitions it touches.
    """

    def append_new_candles(store: TableStore, batch_df: DataFrame) -> None:
        existing_candles = store.read(CLOSED_CANDLES, CLOSED_CANDLES.days_of(batch_df))
        first_versions = keep_first(batch_df, CANDLE_KEY, ARRIVAL_ORDER)
        store.append(
            CLOSED_CANDLES,
            first_versions.join(existing_candles, list(CANDLE_KEY), "left_anti"),
        )

    candles = explode_candles(feed).filter(
        is_loadable() & (col("extracted_at_utc") > col("close_time"))
    )
    return create_stream_writer(
        candles.select("position", *CLOSED_CANDLES.schema.names),
        location,
        CLOSED_CANDLES.name,
        append_new_candles,
    )


def stream_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load snapshots into the warehouse, resolving overlaps and late revisions by upsert.

    The stored feed is replayed as the stream. Returns every committed fact.
    """
    location = open_warehouse(spark, data_dir, output_dir).location
    store = replay(
        read_table(spark, data_dir, "candle_snapshots"),
        "snapshot_id",
        keep_warehouse,
        location,
    )
    return with_double_amounts(
        Star.from_store(store).facts_after_load(store.notes.get(STARTING_CANDLE_ID, 0))
    )


def stream_closed_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each candle once, as soon as it is closed, for consumers that cannot handle revisions.

    The stored feed is replayed as the stream. Returns the append-only table.
    """
    feed = read_table(spark, data_dir, "candle_snapshots")
    location = output_dir or new_output_folder(spark, CLOSED_CANDLES.name)
    return replay(feed, "snapshot_id", keep_closed_candles, location).read(
        CLOSED_CANDLES
    )
