"""Backfill gaps in the stored hourly series from the exchange or a legacy fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wickyard.analytics.backfill import plan_requests
from wickyard.functions.logic import all_not_null
from wickyard.ingest.runs import with_pair
from wickyard.operators.keys import assign_surrogate_keys, get_max_key
from wickyard.plans.end_to_end import LoadSummary, load_responses
from wickyard.plans.fetch import with_run_metadata
from wickyard.plans.populate import open_warehouse
from wickyard.schemas import FACT_KEY, SERIES
from wickyard.scratch import scratch_scope
from wickyard.sources.exchange import Exchange, HttpTransport, Transport, fetch_klines
from wickyard.sources.store import TableStore
from wickyard.sources.tables import read_table
from wickyard.warehouse.integrity import FOREIGN_KEYS, validate_constraints
from wickyard.warehouse.legacy import purge_duplicates
from wickyard.warehouse.load import LAST_CANDLE_ID, create_missing_tables
from wickyard.warehouse.star import FACT_CANDLE, Star, filter_facts_by_interval


def build_gap_requests(star: Star, pairs: DataFrame, currency: str) -> DataFrame:
    """Build the fewest requests covering a currency's missing and incomplete hours, with one run per request."""
    target_currency = star.currencies.filter(col("currency_code") == currency)
    hourly_facts = filter_facts_by_interval(star.facts, star.intervals).join(
        target_currency, "currency_id", "left_semi"
    )
    requests = (
        plan_requests(hourly_facts)
        .join(with_pair(star.coins, pairs, "coin_code"), "coin_id")
        .select(
            col("coin_code").alias("coin_id"),
            "pair",
            lit(currency).alias("vs_currency"),
            "start_time",
        )
    )
    numbered_requests = with_run_metadata(
        assign_surrogate_keys(requests, "request_no", ["coin_id", "start_time"])
    )
    return numbered_requests.withColumn("run_id", col("run_id") + col("request_no"))


def refetch_gaps(
    store: TableStore,
    pairs: DataFrame,
    exchange: Exchange,
    currency: str = "usd",
    connect: Callable[[Exchange], Transport] = HttpTransport,
) -> LoadSummary:
    """Fetch and load all missing or incomplete hours. A failed request does not affect the others."""
    with scratch_scope(store.spark):
        responses = fetch_klines(
            build_gap_requests(Star.from_store(store), pairs, currency),
            exchange,
            connect,
        )
        return load_responses(store, responses, pairs)


def find_restorable_facts(legacy_facts: DataFrame, star: Star) -> DataFrame:
    """Return the latest legacy version of each missing candle whose five foreign keys all exist in the dimensions."""
    candles = purge_duplicates(legacy_facts.filter(all_not_null(*FACT_KEY))).join(
        star.facts, list(FACT_KEY), "left_anti"
    )
    tables = star.by_name()
    for foreign_key, (dimension, column) in FOREIGN_KEYS.items():
        candles = candles.join(
            tables[dimension].select(col(column).alias(foreign_key)),
            foreign_key,
            "left_semi",
        )
    return candles


def restore_from_legacy(store: TableStore, legacy_facts: DataFrame) -> None:
    """Append restorable facts with new surrogate keys and publish. Idempotent: existing facts are never modified."""
    create_missing_tables(store)
    last_id = store.notes[LAST_CANDLE_ID]
    with scratch_scope(store.spark):
        missing_facts = find_restorable_facts(
            legacy_facts, Star.from_store(store, FACT_CANDLE.days_of(legacy_facts))
        )
        restored_facts = assign_surrogate_keys(
            missing_facts.drop("candle_id"),
            "candle_id",
            ["open_time_utc", *SERIES],
            last_id,
        )
        store.append(FACT_CANDLE, restored_facts)
        store.notes[LAST_CANDLE_ID] = max(
            last_id, get_max_key(restored_facts, "candle_id")
        )
        validate_constraints(
            Star.from_store(store, FACT_CANDLE.days_of(restored_facts))
        )
    store.publish()


def job_restore_legacy_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore candles found only in the legacy table before it is retired, and return them from the warehouse."""
    store = open_warehouse(spark, data_dir, output_dir)
    last_stored_id = store.notes[LAST_CANDLE_ID]
    restore_from_legacy(store, read_table(spark, data_dir, "legacy_candles"))
    return store.read(FACT_CANDLE).filter(col("candle_id") > last_stored_id)
