"""Load a backlog of staged batches, tracking progress in a ledger so that restarts are safe.

The ledger is published atomically with the warehouse tables, so a batch is in the ledger
if and only if its changes are visible, regardless of where a job is interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    when,
)

from wickyard.functions.logic import differs, first_matching_label
from wickyard.operators.joins import join_per_key, stack
from wickyard.operators.merge import INSERTED, UNCHANGED, UPDATED
from wickyard.operators.skew import SLICE, slice_hot_keys
from wickyard.operators.windows import RunningAggregate, with_running
from wickyard.plans.populate import REJECTED_BATCHES, open_warehouse
from wickyard.schemas import FACT_VALUES, LOAD_ORDER, LONG, TEXT, schema
from wickyard.scratch import materialize, scratch_scope
from wickyard.session import run_concurrently
from wickyard.sources.store import Table, TableStore
from wickyard.sources.tables import read_table
from wickyard.warehouse.facts import prune_facts_for_candles
from wickyard.warehouse.load import load_rows
from wickyard.warehouse.staging import (
    to_warehouse_candles,
    cut_to_seconds,
    compute_batch_validation,
    load_sequence_number,
    get_rejected_batches,
)
from wickyard.warehouse.star import BUSINESS_KEY, FACT_CANDLE, HOURLY, Star

EFFECTS = (INSERTED, UPDATED, UNCHANGED)
LEDGER = Table(
    "load_ledger", schema(batch_id=LONG, status=TEXT, **dict.fromkeys(EFFECTS, LONG))
)
# Batch ids that fit Spark's default broadcast threshold. A larger anti join shuffles, so its result is materialized.
_SMALL_BATCH_COUNT_LIMIT = 1_000_000


def count_effects(accepted_rows: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Count inserted, updated and unchanged facts per batch, as if the batches were loaded sequentially.

    Each row is compared with the previous staged version of its candle or, if there is none, with the
    row in `existing_facts` that has the same business key.
    """
    versions = stack([to_warehouse_candles(accepted_rows), existing_facts]).select(
        *BUSINESS_KEY, *LOAD_ORDER, struct(*FACT_VALUES).alias("values")
    )
    with_previous = with_running(
        slice_hot_keys(versions, BUSINESS_KEY, load_sequence_number()),
        BUSINESS_KEY,
        ["batch_id"],
        SLICE,
        before=RunningAggregate(F.max, struct("batch_id", "values")),
    )
    change_type = first_matching_label(
        {
            INSERTED: col("before").isNull(),
            UPDATED: differs("before.values", "values"),
            UNCHANGED: lit(True),
        }
    )
    return (
        with_previous.filter(col("batch_id").isNotNull())
        .select("batch_id", change_type.alias("effect"))
        .groupBy("batch_id")
        .agg(*(count_if(col("effect") == name).alias(name) for name in EFFECTS))
    )


def write_pending_batches(store: TableStore, staging: DataFrame) -> int:
    """Load and record the batches missing from the ledger, without publishing. Return the batch count."""
    ledger = store.read(LEDGER).select("batch_id")
    pending_ids = (
        staging.select("batch_id").distinct().join(ledger, "batch_id", "left_anti")
    )
    batch_count, min_batch_id = pending_ids.agg(count("*"), F.min("batch_id")).first()
    if not batch_count:
        return 0
    # This predicate is pushed down to the scan and leaves few, if any, ledger entries to join with the staged rows.
    batch_filter = col("batch_id") >= min_batch_id
    recent_rows = cut_to_seconds(staging).filter(batch_filter)
    processed_ids = ledger.filter(batch_filter)
    published_store = TableStore(store.spark, store.location)
    with scratch_scope(store.spark):
        validation = materialize(
            compute_batch_validation(recent_rows).join(
                processed_ids, "batch_id", "left_anti"
            )
        )
        excluded_ids = stack(
            [processed_ids, get_rejected_batches(validation).select("batch_id")]
        )
        accepted_rows = join_per_key(
            recent_rows, excluded_ids, ["batch_id"], "left_anti"
        )
        if excluded_ids.count() > _SMALL_BATCH_COUNT_LIMIT:
            accepted_rows = materialize(accepted_rows)

        def write_ledger() -> None:
            candles = to_warehouse_candles(accepted_rows).withColumns(HOURLY.columns())
            published_star = prune_facts_for_candles(
                Star.from_store(published_store, FACT_CANDLE.days_of(candles)), candles
            )
            status = when(col("accepted"), "loaded").otherwise("rejected")
            entries = validation.join(
                count_effects(accepted_rows, published_star.coded_facts()),
                "batch_id",
                "left",
            )
            store.append(
                LEDGER, entries.fillna(0, list(EFFECTS)).withColumn("status", status)
            )

        run_concurrently(
            store.spark,
            write_ledger,
            lambda: store.append(REJECTED_BATCHES, get_rejected_batches(validation)),
            lambda: load_rows(store, accepted_rows),
        )
    return batch_count


def resume_loads(staging: DataFrame, location: str) -> int:
    """Resume loading from the state persisted at `location` and return the number of newly processed batches.

    A late-arriving batch is loaded even if higher batch ids already were, and counts as the more recent load.
    """
    store = TableStore(staging.sparkSession, location)
    store.finish_interrupted()
    batch_count = write_pending_batches(store, staging)
    if batch_count:
        store.publish()
    return batch_count


def job_resume_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the backlog with simulated restarts and return the ledger.

    The first run loads half of the backlog and stops just before publishing. The second recovers from
    persisted state alone, completes that publish and loads the rest. The third must be a no-op.
    """
    staging = read_table(spark, data_dir, "staging_candles")
    store = open_warehouse(spark, data_dir, output_dir)
    median_batch_id = staging.agg(percentile_approx("batch_id", 0.5, 100)).first()[0]
    if write_pending_batches(
        store, staging.filter(col("batch_id") <= lit(median_batch_id))
    ):
        store.prepare()

    resume_loads(staging, store.location)
    if resume_loads(staging, store.location):
        raise RuntimeError(
            "Batches were still pending after the whole backlog had been loaded."
        )
    return TableStore(spark, store.location).read(LEDGER)
