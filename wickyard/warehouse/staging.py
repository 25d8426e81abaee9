"""Validate and prepare staged rows before they are loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log2,
)

from wickyard.functions.logic import all_matching_labels, all_of, all_not_null
from wickyard.functions.numbers import overflows_int32
from wickyard.functions.times import truncate_to_seconds
from wickyard.operators.joins import join_per_key, stack
from wickyard.operators.keys import find_duplicate_keys
from wickyard.schemas import AMOUNT, AMOUNTS, CANDLE_KEY, LOAD_ORDER
from wickyard.scratch import materialize
from wickyard.sources.tables import read_table

BATCH_VALIDATION_CHECKS = (
    "unlabelled_coins",
    "conflicting_coins",
    "repeated_keys",
    "overflow_rows",
)


def cut_to_seconds(staging: DataFrame) -> DataFrame:
    """Truncate timestamps to seconds so that comparisons match the precision of the warehouse's time keys."""
    return staging.withColumns(
        {
            name: truncate_to_seconds(name)
            for name in ("extracted_at_utc", "open_time", "close_time")
        }
    )


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged batches with timestamps truncated to whole seconds."""
    return cut_to_seconds(read_table(spark, data_dir, "staging_candles"))


def is_loadable() -> Column:
    """Check whether a row can be loaded as a fact. Other rows still populate the dimensions."""
    return all_not_null(*CANDLE_KEY, "close_time")


def is_unlabelled() -> Column:
    """Check whether a row has a coin id but lacks the symbol or name required by the coin dimension."""
    return col("coin_id").isNotNull() & ~all_not_null("symbol", "name")


def has_measure_overflow() -> Column:
    """Check whether any measure overflows its fact table type. Spark treats NaN as larger than any number."""
    max_abs_amount = greatest(*(F.abs(name) for name in AMOUNTS), lit(0.0))
    return overflows_int32("number_of_trades") | (
        max_abs_amount >= 10.0 ** (AMOUNT.precision - AMOUNT.scale)
    )


def with_decimal_amounts(candles: DataFrame) -> DataFrame:
    """Cast the amount columns from double to the warehouse's decimal type."""
    return candles.withColumns({name: col(name).try_cast(AMOUNT) for name in AMOUNTS})


def to_warehouse_candles(staging: DataFrame) -> DataFrame:
    """Filter to loadable rows and rename their columns to match the warehouse schema."""
    return staging.filter(is_loadable()).withColumnsRenamed(
        {
            "coin_id": "coin_code",
            "vs_currency": "currency_code",
            "open_time": "open_time_utc",
            "close_time": "close_time_utc",
        }
    )


def load_sequence_number() -> Column:
    """Return a sequence number that is non-decreasing in load order. Stored rows have no batch and sort first."""
    # Log scaling keeps the lines of a large batch distinguishable even when a large batch id leaves few bits of precision.
    line_offset = log2(greatest("line_no", lit(1))) / 32
    return coalesce(col("batch_id") + line_offset, lit(-(2.0**64)))


def compute_batch_validation(staging: DataFrame) -> DataFrame:
    """Return each batch's row counts, violation counts for `BATCH_VALIDATION_CHECKS` and `accepted` flag."""
    candle_stats = staging.groupBy("batch_id", *CANDLE_KEY).agg(
        count("*").alias("rows"),
        count_if(is_loadable()).alias("loadable"),
        count_if(is_loadable() & overflows_int32("number_of_trades")).alias(
            "overflowing"
        ),
    )
    candle_violations = candle_stats.groupBy("batch_id").agg(
        F.sum("rows").alias("staged_rows"),
        F.sum(col("rows") - col("loadable")).alias("dropped_rows"),
        count_if(col("loadable") > 1).alias("repeated_keys"),
        F.sum("overflowing").alias("overflow_rows"),
    )
    coin_stats = (
        staging.select("batch_id", "coin_id", "symbol", "name")
        .distinct()
        .groupBy("batch_id", "coin_id")
        .agg(
            bool_or(is_unlabelled()).alias("unlabelled"),
            count_if(all_not_null("coin_id", "symbol", "name")).alias("labels"),
        )
    )
    coin_violations = coin_stats.groupBy("batch_id").agg(
        count_if("unlabelled").alias("unlabelled_coins"),
        count_if(col("labels") > 1).alias("conflicting_coins"),
    )
    is_accepted = all_of(col(check) == 0 for check in BATCH_VALIDATION_CHECKS)
    return candle_violations.join(coin_violations, "batch_id").select(
        "batch_id",
        "staged_rows",
        "dropped_rows",
        *BATCH_VALIDATION_CHECKS,
        is_accepted.alias("accepted")
    )


def get_rejected_batches(validation_results: DataFrame) -> DataFrame:
    """Return the `batch_id` and `reasons` of each batch rejected by `compute_batch_validation`."""
    reasons = all_matching_labels(
        {check: col(check) > 0 for check in BATCH_VALIDATION_CHECKS}
    )
    return validation_results.filter(~col("accepted")).select(
        "batch_id", reasons.alias("reasons")
    )


def split_batches(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of accepted batches, and the ids and rejection reasons of the other batches."""
    rejected_batches = materialize(
        get_rejected_batches(compute_batch_validation(staging))
    )
    return staging.join(rejected_batches, "batch_id", "left_anti"), rejected_batches


def find_invalid_rows(staging: DataFrame) -> DataFrame:
    """Return one row per staged row and failed check, with its `BATCH_VALIDATION_CHECKS` name in `fault`."""
    batch_coin_key = ["batch_id", "coin_id"]
    batch_candle_key = ["batch_id", *CANDLE_KEY]
    labelled = staging.filter(all_not_null("coin_id", "symbol", "name"))
    loadable = staging.filter(is_loadable())
    conflicting_coins = find_duplicate_keys(
        labelled.select(*batch_coin_key, "symbol", "name").distinct(), batch_coin_key
    )
    violations_by_check = {
        "unlabelled_coins": staging.filter(is_unlabelled()),
        "conflicting_coins": join_per_key(
            labelled, conflicting_coins, batch_coin_key, "left_semi"
        ),
        "repeated_keys": join_per_key(
            loadable,
            find_duplicate_keys(loadable, batch_candle_key),
            batch_candle_key,
            "left_semi",
        ),
        "overflow_rows": loadable.filter(overflows_int32("number_of_trades")),
    }
    return stack(
        df.select(*LOAD_ORDER, lit(check).alias("fault"), *CANDLE_KEY)
        for check, df in violations_by_check.items()
    )


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per staged batch, each type of violation that would abort its load."""
    return compute_batch_validation(read_staging(spark, data_dir))


def batch_fault_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that cause a batch to be rejected, so they can be corrected and the batch restaged."""
    return find_invalid_rows(read_staging(spark, data_dir))
