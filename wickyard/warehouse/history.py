"""Change history of candles and coin labels across batches, which the upsert load does not retain."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from wickyard.functions.times import HOUR, micros_between, seconds_between
from wickyard.operators.joins import join_per_key, stack
from wickyard.operators.picking import aggregate_with_last, keep_last
from wickyard.operators.skew import SLICE, slice_hot_keys
from wickyard.operators.versions import collapse_to_versions
from wickyard.operators.windows import RunningAggregate, with_running
from wickyard.schemas import CANDLE_KEY, LOAD_ORDER, MEASURES
from wickyard.sources.store import publish_table
from wickyard.sources.tables import read_table
from wickyard.warehouse.dimensions import LABEL_COLUMNS, select_coin_labels
from wickyard.warehouse.staging import is_loadable, load_sequence_number, read_staging
from wickyard.warehouse.star import DIM_COIN

DEFAULT_AS_OF_TIME = datetime(2021, 1, 10, tzinfo=UTC)
_VALIDITY_COLUMNS = {"valid_from": "from_batch_id", "valid_to": "to_batch_id"}


def candle_versions(staging: DataFrame) -> DataFrame:
    """Collapse each candle's consecutive unchanged rows into SCD Type 2 versions with batch validity ranges."""
    sliced_rows = slice_hot_keys(
        staging.filter(is_loadable()), CANDLE_KEY, load_sequence_number()
    )
    versions = collapse_to_versions(
        sliced_rows, CANDLE_KEY, LOAD_ORDER, ("close_time", *MEASURES), "batch_id"
    )
    return versions.withColumnsRenamed(
        {**_VALIDITY_COLUMNS, "observations": "deliveries"}
    )


def build_label_versions(staging: DataFrame, coins: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each coin's symbol and name, starting from the stored values."""
    labels = stack(
        [select_coin_labels(staging), coins.select("coin_code", *LABEL_COLUMNS)]
    )
    sliced_labels = slice_hot_keys(labels, ["coin_code"], load_sequence_number())
    versions = collapse_to_versions(
        sliced_labels, ["coin_code"], LOAD_ORDER, LABEL_COLUMNS, "batch_id"
    )
    return versions.withColumnsRenamed(_VALIDITY_COLUMNS).select(
        "coin_code", "version", *LABEL_COLUMNS, *_VALIDITY_COLUMNS.values()
    )


def find_stale_rows(staging: DataFrame) -> DataFrame:
    """Return rows for which an earlier batch already contained a newer extraction of the same candle."""
    loadable_rows = staging.filter(is_loadable()).select(
        *CANDLE_KEY, *LOAD_ORDER, "extracted_at_utc"
    )
    extraction_ranges = (
        slice_hot_keys(loadable_rows, CANDLE_KEY, col("batch_id"))
        .groupBy(*CANDLE_KEY, SLICE, "batch_id")
        .agg(
            F.min("extracted_at_utc").alias("oldest"),
            F.max("extracted_at_utc").alias("newest"),
        )
    )
    late_batches = (
        with_running(
            extraction_ranges,
            CANDLE_KEY,
            ["batch_id"],
            SLICE,
            known=RunningAggregate(F.max, "newest"),
        )
        .filter(col("oldest") < col("known"))
        .select(*CANDLE_KEY, "batch_id", "known")
    )
    stale_rows = join_per_key(
        loadable_rows, late_batches, [*CANDLE_KEY, "batch_id"]
    ).filter(col("extracted_at_utc") < col("known"))
    last_rows = loadable_rows.groupBy(*CANDLE_KEY).agg(
        F.max(struct(*LOAD_ORDER)).alias("last_row")
    )
    return join_per_key(stale_rows, last_rows, CANDLE_KEY).select(
        *LOAD_ORDER,
        *CANDLE_KEY,
        seconds_between("extracted_at_utc", "known").alias("seconds_behind"),
        (struct(*LOAD_ORDER) == col("last_row")).alias("still_current"),
    )


def find_unfinished_candles(staging: DataFrame) -> DataFrame:
    """Return candles still open when their last row was extracted, with the last batch holding a closed version."""
    loadable_rows = staging.filter(is_loadable()).select(
        *CANDLE_KEY,
        *LOAD_ORDER,
        seconds_between("extracted_at_utc", "close_time").alias("seconds_early"),
    )
    last_finished_batch_id = F.max(when(col("seconds_early") < 0, col("batch_id")))
    last_rows = aggregate_with_last(
        loadable_rows, CANDLE_KEY, LOAD_ORDER, finished_batch_id=last_finished_batch_id
    )
    return last_rows.filter(col("seconds_early") >= 0).drop("line_no")


def get_latest_candles_as_of(staging: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return each candle's latest extraction at or before `as_of_time`, breaking ties by load order."""
    available_rows = staging.filter(
        is_loadable() & (col("extracted_at_utc") <= lit(as_of_time))
    )
    versions = available_rows.select(
        *CANDLE_KEY, "extracted_at_utc", *LOAD_ORDER, "close_time", *MEASURES
    )
    return keep_last(versions, CANDLE_KEY, ["extracted_at_utc", *LOAD_ORDER]).drop(
        "line_no"
    )


def count_settling_hours(staging: DataFrame) -> DataFrame:
    """Count candles by how long they kept changing after close, using only post-close extractions.

    A candle's final values are those of its latest extraction. `hours_after_close` is the time from close
    to the last extraction with different values, rounded up to whole hours, or 0 if the values never changed.
    """
    value_columns = ["close_time", *MEASURES]
    last_seen = (
        staging.filter(is_loadable() & (col("extracted_at_utc") > col("close_time")))
        .groupBy(*CANDLE_KEY, *value_columns)
        .agg(F.max("extracted_at_utc").alias("seen"))
        .select(
            *CANDLE_KEY,
            "seen",
            ceil(micros_between("close_time", "seen") / HOUR).alias("hours"),
        )
    )
    recency_window = Window.partitionBy(*CANDLE_KEY).orderBy(desc("seen"), "hours")
    return (
        last_seen.withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= 2)
        .groupBy(*CANDLE_KEY)
        .agg(
            F.max(when(col("age") == 2, col("hours")).otherwise(0)).alias(
                "hours_after_close"
            )
        )
        .groupBy("hours_after_close")
        .agg(count("*").alias("candles"), count_distinct("coin_id").alias("coins"))
    )


def candle_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the revision history of each staged candle."""
    return publish_table(
        candle_versions(read_staging(spark, data_dir)), "candle_history", output_dir
    )


def coin_label_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each coin's symbol and name history as an SCD Type 2 dimension."""
    history = build_label_versions(
        read_staging(spark, data_dir), read_table(spark, data_dir, DIM_COIN.name)
    )
    return publish_table(history, "coin_history", output_dir)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows that overwrite a newer extraction because loads are last-write-wins."""
    return find_stale_rows(read_staging(spark, data_dir))


def unfinished_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candles that would be stored unfinished, and whether a finished version is available."""
    return find_unfinished_candles(read_staging(spark, data_dir))


def candle_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long candles are revised after close, to determine when they can be treated as final."""
    return count_settling_hours(read_staging(spark, data_dir))


def candles_as_of(
    spark: SparkSession, data_dir: str, as_of_time: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the candles at `as_of_time`, for research without look-ahead bias."""
    return get_latest_candles_as_of(read_staging(spark, data_dir), as_of_time)
