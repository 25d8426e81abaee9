"""Load each folder's latest CSV batch into the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from wickyard.functions.logic import first_matching_label
from wickyard.ingest.csv_archive import (
    STRICT_PARSERS,
    is_batch_file,
    get_latest_files,
    parse_columns,
    extract_columns_by_position,
)
from wickyard.operators.keys import assign_surrogate_keys, get_max_key
from wickyard.plans.populate import REJECTED_BATCHES
from wickyard.schemas import INT, LONG, STAGING, TEXT, TIDY_COLUMNS, TIME, schema
from wickyard.scratch import materialize, scratch_scope
from wickyard.sources.store import Table, TableStore, open_store
from wickyard.sources.tables import read_documents
from wickyard.sources.tidy_csv import BATCH_PREFIX

STAGED_FILES = Table(
    "staging", StructType([*schema(file_id=LONG, record_no=INT), *STAGING])
)
STAGING_REPORT = Table(
    "staging_report",
    schema(
        folder=TEXT,
        file_id=LONG,
        file_name=TEXT,
        modified_at=TIME,
        status=TEXT,
        bad_records=LONG,
        first_bad_record=INT,
    ),
)


def stage_newest_batches(
    store: TableStore, files: DataFrame, prefix: str = BATCH_PREFIX
) -> None:
    """Overwrite the staging table with each folder's latest batch, using strict positional parsing.

    One malformed record rejects the whole file, with no fallback to an older file. `STAGING_REPORT`
    records each folder's status: `staged`, `rejected` or `no_batch`.
    """
    with scratch_scope(store.spark):
        latest_files = materialize(get_latest_files(files, is_batch_file(prefix)))
        records = materialize(
            parse_columns(
                extract_columns_by_position(
                    files.join(latest_files, "file_id", "left_semi")
                ),
                STRICT_PARSERS,
            )
        )
        error_summary = (
            records.filter(
                (col("field_count") != len(TIDY_COLUMNS)) | (col("bad_values") > 0)
            )
            .groupBy("file_id")
            .agg(
                count("*").alias("bad_records"),
                F.min("record_no").alias("first_bad_record"),
            )
        )
        status = first_matching_label(
            {
                "no_batch": col("file_id").isNull(),
                "rejected": col("bad_records") > 0,
                "staged": lit(True),
            }
        )
        store.replace(
            STAGING_REPORT,
            latest_files.join(error_summary, "file_id", "left").withColumn(
                "status", status
            ),
        )
        rejected_files = store.read(STAGING_REPORT).filter(col("status") == "rejected")
        store.replace(
            STAGED_FILES, records.join(rejected_files, "file_id", "left_anti")
        )
    store.publish()


def staged_batches(store: TableStore) -> DataFrame:
    """Return the staged rows as one batch per file, numbered oldest first after the highest rejected batch id."""
    files = store.read(STAGING_REPORT).filter(col("status") == "staged")
    max_rejected_id = get_max_key(store.read(REJECTED_BATCHES), "batch_id")
    batches = assign_surrogate_keys(
        files, "batch_id", ["modified_at", "file_name", "folder"], max_rejected_id
    )
    return (
        store.read(STAGED_FILES)
        .join(batches.select("file_id", "batch_id"), "file_id")
        .select("batch_id", col("record_no").alias("line_no"), *TIDY_COLUMNS)
    )


def job_load_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with each folder's latest CSV batch, rejecting files with malformed records.

    Returns the published staging table.
    """
    store = open_store(spark, output_dir, "staging")
    stage_newest_batches(store, read_documents(spark, data_dir, "csv_files"))
    return store.read(STAGED_FILES).drop("record_no")
