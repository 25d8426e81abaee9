"""Rebuild the warehouse from scratch using only the snapshot feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickyard.functions.logic import first_matching_label
from wickyard.ingest.snapshots import ARRIVAL_ORDER, explode_candles
from wickyard.schemas import INT, LONG, MEASURES, TEXT, TIME, schema
from wickyard.session import run_concurrently
from wickyard.sources.store import Table, TableStore, open_store
from wickyard.sources.tables import read_table
from wickyard.warehouse.load import LAST_CANDLE_ID, load_rows
from wickyard.warehouse.staging import has_measure_overflow, with_decimal_amounts
from wickyard.warehouse.star import STAR_TABLES, Star, with_double_amounts

IGNORED_CANDLES = Table(
    "ignored_candles",
    schema(
        snapshot_id=LONG,
        position=INT,
        coin_id=TEXT,
        vs_currency=TEXT,
        open_time=TIME,
        reason=TEXT,
    ),
)
_REQUIRED_COLUMNS = (
    "coin_id",
    "symbol",
    "name",
    "vs_currency",
    "open_time",
    "close_time",
)


def rebuild(store: TableStore, snapshots: DataFrame) -> None:
    """Rebuild and publish the warehouse with only the latest valid version of each candle.

    Invalid candles are recorded in `IGNORED_CANDLES`. An existing warehouse at the same location
    stays visible until the new one is complete.
    """
    for table in STAR_TABLES:
        store.clear(table)
    store.notes[LAST_CANDLE_ID] = 0

    null_checks = {f"null_{name}": col(name).isNull() for name in _REQUIRED_COLUMNS}
    rejection_reason = first_matching_label(
        {**null_checks, "oversized_measure": has_measure_overflow()}
    )
    # No need to deduplicate snapshots, since the load keeps only one version of each candle.
    candles = explode_candles(snapshots)
    invalid_candles = (
        candles.withColumn("reason", rejection_reason)
        .select(*IGNORED_CANDLES.schema.names)
        .dropna(subset="reason")
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(IGNORED_CANDLES, invalid_candles.distinct()),
        lambda: load_rows(
            store,
            with_decimal_amounts(candles.filter(rejection_reason.isNull())),
            ARRIVAL_ORDER,
        ),
    )
    store.publish()


def history_with_calendar(star: Star) -> DataFrame:
    """Return every fact with its coin, currency and the calendar attributes of its open time."""
    calendar = star.times.withColumnRenamed("ts_utc", "open_time_utc")
    return with_double_amounts(
        star.described_facts().join(calendar, "open_time_utc")
    ).select(
        "candle_id",
        "coin_id",
        "coin_code",
        "symbol",
        "name",
        "currency_code",
        "open_time_utc",
        "close_time_utc",
        "date",
        "hour",
        "day_of_week",
        "week_of_year",
        *MEASURES,
    )


def job_rebuild_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema from snapshots alone, for an initial load or disaster recovery.

    Returns each coin's current hourly history with its calendar attributes, from the published tables.
    """
    store = open_store(spark, output_dir, "warehouse")
    rebuild(store, read_table(spark, data_dir, "candle_snapshots"))
    return history_with_calendar(Star.from_store(store))
