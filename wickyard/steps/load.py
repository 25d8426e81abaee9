"""Load steps, from staging to the fact table. Only the steps that build facts exclude rejected batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wickyard.functions.numbers import overflows_int32
from wickyard.operators.joins import stack
from wickyard.operators.merge import INSERTED
from wickyard.plans.export import export_table
from wickyard.plans.populate import REJECTED_BATCHES, open_warehouse, populate
from wickyard.schemas import FACT_KEY, FACT_VALUES, FACTS, LOAD_ORDER
from wickyard.scratch import materialize
from wickyard.sources.database import Database, embedded_database
from wickyard.sources.store import publish_table
from wickyard.sources.tables import read_table
from wickyard.warehouse import dimensions, facts
from wickyard.warehouse.integrity import read_audited_tables, repeated_keys
from wickyard.warehouse.legacy import purge_duplicates
from wickyard.warehouse.load import (
    create_missing_tables,
    decisive_rows,
    extend_dimensions,
)
from wickyard.warehouse.staging import read_staging, split_batches
from wickyard.warehouse.star import BUSINESS_KEY, FACT_CANDLE, HOURLY, Star


def staging_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the pending batches, commit, and read it back."""
    return publish_table(
        read_table(spark, data_dir, "staging_candles"), "staged_batches", output_dir
    )


def warehouse_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the writable warehouse, preserving existing data, and return each table's row count."""
    store = open_warehouse(spark, data_dir, output_dir)
    create_missing_tables(store)
    store.publish()
    tables = Star.from_store(store).by_name().items()
    return stack(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables
    )


def sink_warehouse_jdbc(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Overwrite a relational database's staging table with all pending batches and read it back."""
    database = Database(url) if url else embedded_database(spark)
    staging_df = database.fitted(read_table(spark, data_dir, "staging_candles"))
    return materialize(export_table("staging_candles", staging_df, database))


def filter_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each staged row's non-null dimension keys into a `key` name and a `code` or `time` value."""
    staging_df = read_staging(spark, data_dir)
    codes_df = staging_df.unpivot(
        list(LOAD_ORDER), ["coin_id", "vs_currency"], "key", "code"
    )
    times_df = staging_df.unpivot(
        list(LOAD_ORDER), ["open_time", "close_time"], "key", "time"
    )
    return stack([codes_df.dropna(), times_df.dropna()])


def narrow_trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged trade count to the fact table's 32-bit integer type and flag whether it `overflows`."""
    return read_staging(spark, data_dir).select(
        *LOAD_ORDER,
        col("number_of_trades").try_cast("int"),
        overflows_int32("number_of_trades").alias("overflows")
    )


def distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged coin's distinct symbols and names, including incomplete ones that cause batch rejection."""
    labels_df = read_staging(spark, data_dir).select(
        col("coin_id").alias("coin_code"), *dimensions.LABEL_COLUMNS
    )
    return labels_df.dropna(subset="coin_code").distinct()


def distinct_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct currency codes in staging."""
    return dimensions.get_staged_currencies(read_staging(spark, data_dir))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that would be assigned to new coins in staging."""
    changes_df = dimensions.detect_coin_changes(
        read_table(spark, data_dir, "dim_coin"), read_staging(spark, data_dir)
    )
    return changes_df.filter(col("action") == INSERTED).select("coin_code", "coin_id")


def union_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct open and close timestamps of staged candles, at second precision."""
    return dimensions.get_staged_timestamps(read_staging(spark, data_dir))


def _build_calendar_attributes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return dimensions.build_calendar_rows(union_timestamps(spark, data_dir)).select(
        "ts_utc", *attributes
    )


def time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension key of each staged timestamp."""
    return _build_calendar_attributes(spark, data_dir, "time_id")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date parts and hour of each staged timestamp."""
    return _build_calendar_attributes(
        spark, data_dir, "date", "year", "month", "day", "hour"
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of week of each staged timestamp (Sunday = 0)."""
    return _build_calendar_attributes(spark, data_dir, "day_of_week")


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year and ISO week of each staged timestamp."""
    return _build_calendar_attributes(spark, data_dir, "year", "week_of_year")


def join_coin_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's coin key, dropping unmatched rows."""
    keyed_df = facts.with_coin_key(
        read_staging(spark, data_dir), read_table(spark, data_dir, "dim_coin")
    )
    return keyed_df.select(*LOAD_ORDER, "coin_key").dropna()


def join_currency_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's currency key, dropping unmatched rows."""
    keyed_df = facts.with_currency_key(
        read_staging(spark, data_dir), read_table(spark, data_dir, "dim_currency")
    )
    return keyed_df.select(*LOAD_ORDER, "currency_id").dropna()


def _get_seeded_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    existing_df = read_table(spark, data_dir, "dim_interval")
    return existing_df.unionByName(
        dimensions.build_interval_row_if_missing(existing_df)
    )


def seed_dim_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval dimension with a fact count per row, adding the hourly interval if it is missing."""
    fact_counts_df = (
        read_table(spark, data_dir, "fact_candle")
        .groupBy("interval_id")
        .agg(count("*").alias("facts"))
    )
    return (
        _get_seeded_intervals(spark, data_dir)
        .join(fact_counts_df, "interval_id", "left")
        .fillna(0, ["facts"])
    )


def join_interval_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the hourly interval key for each staged row, seeding the interval first if it is missing."""
    keyed_df = facts.with_interval_key(
        read_staging(spark, data_dir), _get_seeded_intervals(spark, data_dir)
    )
    return keyed_df.select(*LOAD_ORDER, "interval_id")


def join_time_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's open and close time keys, dropping rows where either is unmatched."""
    keyed_df = facts.with_time_keys(
        read_staging(spark, data_dir), read_table(spark, data_dir, "dim_time")
    )
    return keyed_df.select(*LOAD_ORDER, "open_time_id", "close_time_id").dropna()


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest version of each staged candle as new, changed or unchanged against the fact table."""
    candles_df = facts.get_latest_candles(read_staging(spark, data_dir))
    return facts.compare_with_facts(
        candles_df, Star.from_folder(spark, data_dir)
    ).select(*BUSINESS_KEY, "action")


def build_fact_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each candle in the accepted batches, with all five dimension keys.

    The dimensions are updated and committed first, along with the list of rejected batches.
    """
    store = open_warehouse(spark, data_dir, output_dir)
    accepted_df, rejected_df = split_batches(read_staging(spark, data_dir))
    candidates_df = materialize(
        decisive_rows(accepted_df.withColumns(HOURLY.columns()), LOAD_ORDER)
    )
    extend_dimensions(store, candidates_df, LOAD_ORDER)
    store.upsert(REJECTED_BATCHES, rejected_df, ["batch_id"])
    store.publish()

    star = Star.from_store(store, days=())
    keyed_df = facts.with_dimension_keys(
        facts.get_latest_candles(candidates_df, key=facts.BUSINESS_KEY_WITH_INTERVAL),
        star,
    )
    for time_col in ("open_time_utc", "close_time_utc"):
        keyed_df = keyed_df.join(
            star.times.select(col("ts_utc").alias(time_col)), time_col, "left_semi"
        )
    return keyed_df.to(FACTS).select(*FACT_KEY, *FACT_VALUES)


def upsert_fact_candle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged candles and return the committed fact table. Updates keep their IDs; inserts get the next ones."""
    store = open_warehouse(spark, data_dir, output_dir)
    populate(store, read_table(spark, data_dir, "staging_candles"))
    return store.read(FACT_CANDLE)


def purge_duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and keys of the duplicate legacy facts that a migration would remove."""
    legacy_df = (
        read_table(spark, data_dir, "legacy_candles")
        .select("candle_id", *FACT_KEY)
        .distinct()
    )
    return legacy_df.join(purge_duplicates(legacy_df), "candle_id", "left_anti")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs and natural keys, with counts, in the five warehouse tables and the legacy facts."""
    return repeated_keys(read_audited_tables(spark, data_dir))
