"""Rewrite legacy-format CSV files with ISO timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    regexp_count,
    transform,
    when,
)

from wickyard.functions.csv_text import (
    RECORD_PATTERN,
    as_chunks,
    parse_header,
    find_column_index,
    split_raw_fields,
    unquoted,
)
from wickyard.functions.logic import any_of
from wickyard.functions.numbers import parse_double, parse_long
from wickyard.functions.times import from_epoch_ms, format_iso_timestamp, parse_stamp
from wickyard.ingest.csv_archive import (
    is_csv,
    get_latest_files,
    extract_columns_by_name,
    split_records,
)
from wickyard.operators.vectors import collect_ordered_values
from wickyard.schemas import CSV_CHUNKS, INT, LONG, TEXT, schema
from wickyard.scratch import materialize, scratch_scope
from wickyard.sources.files import write_files
from wickyard.sources.store import Table, TableStore, open_store
from wickyard.sources.tables import read_documents

BACKUPS = Table("backups", CSV_CHUNKS)
REPAIRED_FILES = Table("repaired_files", CSV_CHUNKS)
FOLDERS_WITHOUT_CSV = Table("folders_without_csv", schema(folder=TEXT))
PREVIEW = Table("repair_preview", schema(file_id=LONG, record_no=INT, record=TEXT))
BACKUP_SUFFIX = ".bak"
PREVIEW_RECORDS = 10
RECORDS_PER_CHUNK = 20_000

# Parsers for each timestamp column's legacy format.
_LEGACY_TIME_PARSERS = {
    "extracted_at_utc": parse_stamp,
    **dict.fromkeys(
        ("open_time", "close_time"), lambda text: from_epoch_ms(parse_long(text))
    ),
}


def repair_contents(files: DataFrame) -> DataFrame:
    """Return the files as chunks with legacy timestamps converted to ISO format. Scans `files` multiple times.

    A column is converted only if all its non-empty values use the legacy format, so the repair is
    idempotent. Other fields are preserved verbatim, and files with nothing to convert are unchanged.
    """
    files, conversion_flags = as_chunks(files), materialize(
        detect_legacy_time_columns(files)
    )
    converted_files = _convert_flagged_columns(files.join(conversion_flags, "file_id"))
    return files.join(conversion_flags, "file_id", "left_anti").unionByName(
        converted_files
    )


def detect_legacy_time_columns(files: DataFrame) -> DataFrame:
    """Return the files that need repair, with a flag per timestamp column indicating whether to convert it."""
    flags = (
        bool_and(when(col(name).isNotNull(), parse(col(name)).isNotNull())).alias(name)
        for name, parse in _LEGACY_TIME_PARSERS.items()
    )
    return (
        extract_columns_by_name(files, list(_LEGACY_TIME_PARSERS))
        .groupBy("file_id")
        .agg(*flags)
        .filter(any_of(map(col, _LEGACY_TIME_PARSERS)))
    )


def _convert_flagged_columns(flagged_files: DataFrame) -> DataFrame:
    """Convert the flagged columns in each record and group the records into chunks of bounded size."""

    def convert_field(field: Column, position: Column) -> Column:
        timestamps = (
            when(position == col(name), parse(unquoted(field)))
            for name, parse in _LEGACY_TIME_PARSERS.items()
        )
        return coalesce(format_iso_timestamp(coalesce(*timestamps)), field)

    content = col("content")
    header = parse_header("header_record")
    positions = {
        name: when(col(name), find_column_index(header, name))
        for name in _LEGACY_TIME_PARSERS
    }
    line_end_columns = {
        "line_end": when(content.rlike(r"^[^\n]*\r\n"), "\r\n").otherwise("\n"),
        "unended": when(
            ~content.endswith("\n"),
            col("first_record") + regexp_count(content, lit(RECORD_PATTERN)) - 1,
        ),
    }
    converted_record = array_join(
        transform(split_raw_fields("record"), convert_field), ","
    )
    record = col("record")
    output_record = when(col("record_no") > 0, converted_record).otherwise(record)
    line_end = when(
        ~col("record_no").eqNullSafe(col("unended")) & ~record.endswith("\n"),
        col("line_end"),
    )
    chunk_index = floor(col("record_no") / RECORDS_PER_CHUNK)
    return (
        split_records(
            flagged_files.withColumns({**positions, **line_end_columns}),
            with_header=True,
        )
        .groupBy(
            "file_id",
            "folder",
            "file_name",
            "modified_at",
            "header_record",
            chunk_index,
        )
        .agg(
            array_join(
                collect_ordered_values(
                    col("record_no"), concat_ws("", output_record, line_end)
                ),
                "",
            ).alias("content"),
            F.min("record_no").alias("first_record"),
        )
        .select(*CSV_CHUNKS.names)
    )


def preview(files: DataFrame) -> DataFrame:
    """Return the first `PREVIEW_RECORDS` data records across the files for manual review."""
    return (
        split_records(files)
        .select(*PREVIEW.schema.names)
        .orderBy("file_id", "record_no")
        .limit(PREVIEW_RECORDS)
    )


def repair_newest_files(store: TableStore, files: DataFrame) -> None:
    """Back up each folder's latest CSV, then publish the repaired file under its original name.

    Backups are append-only and published first, so the originals survive both an interrupted job
    and subsequent repairs.
    """
    with scratch_scope(store.spark):
        latest_files = materialize(get_latest_files(files, is_csv()))
        originals = materialize(
            as_chunks(files).join(latest_files, "file_id", "left_semi")
        )
        backups = originals.withColumn(
            "file_name", concat("file_name", lit(BACKUP_SUFFIX))
        )
        store.append(
            BACKUPS,
            backups.join(store.read(BACKUPS), ["file_id", "modified_at"], "left_anti"),
        )
        store.replace(FOLDERS_WITHOUT_CSV, latest_files.filter(col("file_id").isNull()))
        store.publish()

        store.replace(REPAIRED_FILES, repair_contents(originals))
        store.replace(PREVIEW, preview(store.read(REPAIRED_FILES)))
        store.publish()


def deliver_repaired_files(store: TableStore, output_dir: str) -> None:
    """Export the files from the latest repair, alongside their backups, to the new folder `output_dir`."""
    repaired_files = store.read(REPAIRED_FILES)
    backups = store.read(BACKUPS).join(
        repaired_files, ["file_id", "modified_at"], "left_semi"
    )
    write_files(repaired_files.unionByName(backups), output_dir)


def job_repair_timestamps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite each folder's latest CSV with ISO timestamps so that legacy-format files can be loaded.

    The originals are kept as backups. Returns the main columns of the rewritten records.
    """
    store = open_store(spark, output_dir, "repair")
    repair_newest_files(store, read_documents(spark, data_dir, "csv_files"))
    output_columns = (
        "extracted_at_utc",
        "coin_id",
        "name",
        "open_time",
        "close_time",
        "close_price",
    )
    records = extract_columns_by_name(store.read(REPAIRED_FILES), output_columns)
    return records.drop("record").withColumn("close_price", parse_double("close_price"))
