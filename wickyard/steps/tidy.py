"""Pipeline steps that convert snapshots to tidy CSV and repair CSV files."""

from pyspark.sql import DataFrame, SparkSession

from wickyard.ingest.snapshot_files import parse_snapshot_files
from wickyard.ingest.snapshots import filter_nonempty_snapshots, deduplicate_snapshots
from wickyard.ingest.tidy import (
    count_rows,
    stamp_runs,
    tidy_rows,
    unnest,
    with_iso_stamps,
    with_iso_times,
)
from wickyard.operators.joins import stack
from wickyard.plans.repair import PREVIEW, deliver_repaired_files, repair_newest_files
from wickyard.scratch import materialize, new_output_folder
from wickyard.sources.files import read_files
from wickyard.sources.filesystem import make_unique_path
from wickyard.sources.store import open_store
from wickyard.sources.tables import read_documents, read_table
from wickyard.sources.tidy_csv import read_tidy_csv, write_tidy_csv


def _read_snapshot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_snapshots(read_table(spark, data_dir, "candle_snapshots"))


def _read_valid_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        parse_snapshot_files(read_documents(spark, data_dir, "snapshot_files"))
    ).filter("readable")


def skip_empty_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope fields of the feed's non-empty snapshots."""
    return filter_nonempty_snapshots(_read_snapshot_feed(spark, data_dir)).drop(
        "market_data"
    )


def attach_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's raw candles with their snapshot's extraction timestamp and currency."""
    return unnest(_read_snapshot_feed(spark, data_dir), "snapshot_id")


def epoch_ms_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and close times of the feed's candles in the ISO format used by batches."""
    return with_iso_times(attach_envelope(spark, data_dir)).select(
        "snapshot_id", "open_time", "close_time"
    )


def compact_stamp_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO extraction timestamp of each readable, non-empty snapshot file."""
    return with_iso_stamps(
        filter_nonempty_snapshots(_read_valid_snapshot_files(spark, data_dir))
    ).select("file_id", "extracted_at_utc")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tidy rows of every readable snapshot file, even if another file causes its run to fail."""
    return tidy_rows(with_iso_stamps(_read_valid_snapshot_files(spark, data_dir)))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the candles from the feed and the readable files, keeping each row's source id."""
    return stack(
        [
            attach_envelope(spark, data_dir),
            unnest(_read_valid_snapshot_files(spark, data_dir), "file_id"),
        ]
    )


def sink_tidy_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readable snapshot files of all runs as CSV to a new directory and read the rows back."""
    output_path = output_dir or new_output_folder(spark, "tidy")
    snapshots = _read_valid_snapshot_files(spark, data_dir)
    runs = materialize(stamp_runs(snapshots))
    write_tidy_csv(
        tidy_rows(with_iso_stamps(snapshots)), runs, output_path, count_rows(snapshots)
    )
    return read_tidy_csv(spark, output_path)


def rewrite_with_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the repaired CSV files and their backups to the file system and read them back."""
    store = open_store(spark, output_dir, "repair")
    repair_newest_files(store, read_documents(spark, data_dir, "csv_files"))
    output_path = make_unique_path(store.location, "files")
    deliver_repaired_files(store, output_path)
    return read_files(spark, output_path).select("folder", "file_name", "content")


def preview_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the repair and return the first ten records it writes."""
    store = open_store(spark, output_dir, "repair")
    repair_newest_files(store, read_documents(spark, data_dir, "csv_files"))
    return store.read(PREVIEW)
