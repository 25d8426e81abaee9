"""End-to-end pipeline: exchange responses, snapshots, tidy CSV, staging, star schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit
from pyspark.sql.types import StructType

from wickyard.functions.logic import first_matching_label
from wickyard.functions.numbers import overflows_int32
from wickyard.ingest.csv_archive import STRICT_PARSERS, parse_columns
from wickyard.operators.picking import keep_first
from wickyard.plans.collect import TidySummary, extract_and_tidy, read_recorded_runs
from wickyard.plans.populate import open_warehouse
from wickyard.schemas import CANDLE_KEY, INT, LONG, STAGING, TEXT, schema
from wickyard.scratch import materialize
from wickyard.session import run_concurrently, reading_small_files
from wickyard.sources.store import Table, TableStore
from wickyard.sources.tidy_csv import read_tidy_csv
from wickyard.warehouse.load import LAST_CANDLE_ID, load_rows
from wickyard.warehouse.staging import is_unlabelled
from wickyard.warehouse.star import HOURLY, Interval, Star, with_double_amounts

STAGED_RUNS = Table(
    "staged_runs", StructType([*schema(run_id=LONG), *STAGING, *schema(bad_values=INT)])
)
FAILED_RUNS = Table(
    "failed_runs", schema(run_id=LONG, stage=TEXT, coin_id=TEXT, cause=TEXT)
)


@dataclass(frozen=True)
class LoadSummary(TidySummary):
    """Summary of the output of `load_responses`, including its failed runs as `FAILED_RUNS` rows."""

    failures: DataFrame


def find_invalid_runs(parsed_rows: DataFrame) -> DataFrame:
    """Return runs with a duplicate candle, a value invalid for the warehouse schema, or missing coin labels."""
    error_conditions = {
        "unfit_value": bool_or(
            (col("bad_values") > 0) | overflows_int32("number_of_trades")
        ),
        "repeated_open": count("open_time") > 1,
        "unlabelled_coin": bool_or(is_unlabelled()),
    }
    candles = parsed_rows.groupBy("run_id", *CANDLE_KEY).agg(
        first_matching_label(error_conditions).alias("cause")
    )
    invalid_candles = candles.filter(col("cause").isNotNull())
    return keep_first(invalid_candles, ["run_id"], CANDLE_KEY).select(
        "run_id", "coin_id", "cause"
    )


def load_tidy_runs(
    store: TableStore, csv_folder: str, interval: Interval = HOURLY
) -> DataFrame:
    """Overwrite `STAGED_RUNS` with a folder of tidy batches and load them without publishing.

    Later runs take precedence. Invalid runs are skipped, upserted into `FAILED_RUNS` and returned.
    """
    with reading_small_files(store.spark):
        store.replace(
            STAGED_RUNS,
            parse_columns(
                read_tidy_csv(store.spark, csv_folder, as_text=True), STRICT_PARSERS
            ),
        )
    staged_rows = store.read(STAGED_RUNS)
    failed_runs = materialize(
        find_invalid_runs(staged_rows).withColumn("stage", lit("staging"))
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert(FAILED_RUNS, failed_runs, ["run_id"]),
        lambda: load_rows(
            store,
            staged_rows.join(failed_runs, "run_id", "left_anti"),
            ["run_id"],
            interval,
        ),
    )
    return failed_runs


def load_responses(
    store: TableStore,
    responses: DataFrame,
    pairs: DataFrame,
    interval: Interval = HOURLY,
) -> LoadSummary:
    """Process every run through all stages and publish the warehouse once. Later runs take precedence.

    A run stops at its first failing stage and is recorded in `FAILED_RUNS`. Snapshots and CSV batches
    are stored under `<location>/collected`.
    """
    summary = extract_and_tidy(responses, pairs, f"{store.location}/collected")
    staging_failures = load_tidy_runs(store, summary.csv_folder, interval)
    extract_failures = summary.runs.filter(col("failed_coin").isNotNull()).select(
        "run_id",
        lit("extract").alias("stage"),
        col("failed_coin").alias("coin_id"),
        col("failure_cause").alias("cause"),
    )
    store.upsert(FAILED_RUNS, extract_failures, ["run_id"])
    store.publish()
    return LoadSummary(
        **vars(summary), failures=extract_failures.unionByName(staging_failures)
    )


def job_source_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from exchange responses to the star schema, skipping failed runs.

    Returns every published fact.
    """
    store = open_warehouse(spark, data_dir, output_dir)
    last_stored_id = store.notes[LAST_CANDLE_ID]
    load_responses(store, *read_recorded_runs(spark, data_dir))
    return with_double_amounts(
        Star.from_store(store).facts_after_load(last_stored_id)
    ).drop("symbol", "name")
