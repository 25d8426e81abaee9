"""Build and incrementally refresh the daily candle table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, lit
from pyspark.sql.types import BooleanType

from wickyard.functions.candles import price_and_volume_rollup
from wickyard.functions.times import is_on_utc_dates, utc_date
from wickyard.operators.joins import stack
from wickyard.operators.picking import keep_last
from wickyard.schemas import AMOUNT, DATE, LOAD_ORDER, LONG, PRICES, TEXT, schema
from wickyard.scratch import materialize, scratch_scope
from wickyard.sources.store import Table, TableStore, open_store
from wickyard.warehouse.staging import to_warehouse_candles, read_staging
from wickyard.warehouse.star import BUSINESS_KEY, FACT_CANDLE, Star

DAILY_KEY = ("coin_code", "currency_code", "day")
DAILY_CANDLES = Table(
    "daily_candles",
    schema(
        coin_code=TEXT,
        currency_code=TEXT,
        day=DATE,
        hours=LONG,
        **dict.fromkeys((*PRICES, "volume"), AMOUNT),
        refreshed=BooleanType(),
    ),
    dated_by="day",
)


def build_daily_table(store: TableStore, hourly_facts: DataFrame) -> None:
    """Build and commit the full daily table from hourly facts that include coin and currency codes."""
    store.replace(
        DAILY_CANDLES, _aggregate_daily(hourly_facts.withColumn("staged", lit(False)))
    )
    store.publish()


def refresh_daily_table(
    store: TableStore, hourly_facts: DataFrame, staging: DataFrame
) -> None:
    """Recompute and commit the daily candles affected by staged rows, which take precedence over `hourly_facts`."""
    staged_candles = to_warehouse_candles(staging).select(
        *BUSINESS_KEY, *PRICES, "volume", *LOAD_ORDER, lit(True).alias("staged")
    )
    days = FACT_CANDLE.days_of(staged_candles)
    if not days:
        return
    existing_candles = hourly_facts.filter(
        is_on_utc_dates("open_time_utc", days)
    ).select(*BUSINESS_KEY, *PRICES, "volume", lit(False).alias("staged"))
    latest_candles = keep_last(
        stack([existing_candles, staged_candles]), BUSINESS_KEY, ["staged", *LOAD_ORDER]
    )
    with scratch_scope(store.spark):
        store.upsert(
            DAILY_CANDLES,
            materialize(_aggregate_daily(latest_candles).filter("refreshed")),
            DAILY_KEY,
        )
    store.publish()


def _aggregate_daily(hourly_candles: DataFrame) -> DataFrame:
    return hourly_candles.groupBy(
        "coin_code", "currency_code", utc_date("open_time_utc").alias("day")
    ).agg(
        count("*").alias("hours"),
        *price_and_volume_rollup("open_time_utc"),
        bool_or("staged").alias("refreshed"),
    )


def refresh_daily_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the daily table from staging, building it from the existing facts on the first run."""
    store = open_store(spark, output_dir, DAILY_CANDLES.name)
    hourly_facts = Star.from_folder(spark, data_dir).coded_facts()
    if not store.has(DAILY_CANDLES):
        build_daily_table(store, hourly_facts)
    refresh_daily_table(store, hourly_facts, read_staging(spark, data_dir))
    return store.read(DAILY_CANDLES)
