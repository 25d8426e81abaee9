"""Select, profile and read the CSV files in the collectors' folders.

The input is a DataFrame of files (`file_id`, `folder`, `file_name`, `modified_at`, `content`):
either a table with one row per file, or the chunks that `wickyard.sources.files` reads from storage.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from wickyard.functions.csv_text import (
    as_chunks,
    field_at,
    parse_fields,
    parse_header,
    find_column_index,
    extract_records,
)
from wickyard.functions.logic import pushdown_barrier, first_matching_label
from wickyard.functions.numbers import (
    parse_amount,
    parse_double,
    parse_long,
    parse_whole,
)
from wickyard.functions.times import from_epoch_ms, parse_iso, parse_stamp
from wickyard.schemas import (
    AMOUNT,
    AMOUNTS,
    FILE_AGE_ORDER,
    LONG,
    STAGING,
    TEXT,
    TIDY_COLUMNS,
    TIME,
)
from wickyard.sources.store import publish_table
from wickyard.sources.tables import read_documents, read_table
from wickyard.sources.tidy_csv import BATCH_PREFIX, CSV_SUFFIX

Parsers = dict[str, Callable[[Column], Column]]

# Records from files above this size are repartitioned across tasks before parsing.
LARGE_FILE_BYTES = 4 * 2**20

# Load-time parsers for each data type in the staging schema. Strings pass through unchanged.
_STRICT_PARSERS_BY_TYPE = {TIME: parse_iso, AMOUNT: parse_amount, LONG: parse_long}
STRICT_PARSERS: Parsers = {
    field.name: _STRICT_PARSERS_BY_TYPE[field.dataType]
    for field in STAGING
    if field.dataType != TEXT
}
# Parsers that accept the value formats of all current and legacy schemas.
LENIENT_PARSERS: Parsers = {
    "extracted_at_utc": lambda text: coalesce(parse_iso(text), parse_stamp(text)),
    **dict.fromkeys(
        ("open_time", "close_time"),
        lambda text: coalesce(parse_iso(text), from_epoch_ms(parse_long(text))),
    ),
    **dict.fromkeys(AMOUNTS, parse_double),
    "number_of_trades": parse_whole,
}


def is_csv() -> Column:
    """Check whether the file name has the CSV extension (case-sensitive)."""
    return col("file_name").endswith(CSV_SUFFIX)


def is_batch_file(prefix: str = BATCH_PREFIX) -> Column:
    """Check whether the file name identifies a collector's tidy batch rather than an export or a backup."""
    return is_csv() & col("file_name").startswith(prefix)


def _latest_file_agg(is_eligible: Column) -> Column:
    return F.max(when(is_eligible, struct(*FILE_AGE_ORDER, "file_id")))


def get_latest_files(files: DataFrame, is_eligible: Column) -> DataFrame:
    """Return the timestamp, name and ID of each folder's latest eligible file (null if none), without reading content."""
    return (
        files.groupBy("folder")
        .agg(_latest_file_agg(is_eligible).alias("newest"))
        .select("folder", "newest.*")
    )


def summarize_folders(files: DataFrame) -> DataFrame:
    """Return each folder's latest batch and CSV, its older batch count, and whether name order picks another batch."""
    return files.groupBy("folder").agg(
        _latest_file_agg(is_batch_file())["file_id"].alias("batch_file_id"),
        _latest_file_agg(is_csv())["file_id"].alias("csv_file_id"),
        greatest(count_if(is_batch_file()) - 1, lit(0)).alias("passed_over"),
        coalesce(
            F.max(when(is_batch_file(), col("file_name")))
            > _latest_file_agg(is_batch_file())["file_name"],
            lit(False),
        ).alias("name_disagrees"),
    )


def split_records(files: DataFrame, with_header: bool = False) -> DataFrame:
    """Explode `content` into one row per record, with `record_no` (0 for the header), raw text and `fields`."""
    is_large = octet_length("content") > LARGE_FILE_BYTES
    small_file_records_df, large_file_records_df = (
        as_chunks(files.filter(size_filter))
        .select(
            "*", posexplode(extract_records("content")).alias("record_no", "record")
        )
        .withColumn("record_no", col("first_record") + col("record_no"))
        .drop("content", "first_record")
        for size_filter in (~is_large, is_large)
    )
    records = small_file_records_df.union(
        large_file_records_df.repartition("file_id", "record_no")
    )
    selected_df = records if with_header else records.filter(col("record_no") > 0)
    return selected_df.withColumn("fields", pushdown_barrier(parse_fields("record")))


def extract_columns_by_name(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Extract `column_names` from the data records as strings, resolving them against each file's header."""
    column_indices = struct(
        *(find_column_index("header", name).alias(name) for name in column_names)
    )
    indexed_df = (
        as_chunks(files)
        .withColumn("header", parse_header("header_record"))
        .withColumn("at", column_indices)
    )
    values = (field_at("fields", col("at")[name]).alias(name) for name in column_names)
    return split_records(indexed_df).select("file_id", "record_no", "record", *values)


def extract_columns_by_position(files: DataFrame) -> DataFrame:
    """Extract the tidy columns as strings by position, ignoring the header, and add each record's `field_count`."""
    values = (
        field_at("fields", position).alias(name)
        for position, name in enumerate(TIDY_COLUMNS)
    )
    return split_records(files).select(
        "file_id", "record_no", array_size("fields").alias("field_count"), *values
    )


def parse_columns(records: DataFrame, parsers: Parsers) -> DataFrame:
    """Parse string columns. Values that fail to parse become null and are counted in `bad_values`."""
    parsed = struct(*(parse(col(name)).alias(name) for name, parse in parsers.items()))
    failure_flags = (
        (col(name).isNotNull() & col("parsed")[name].isNull()).cast("int")
        for name in parsers
    )
    return (
        records.withColumn("parsed", pushdown_barrier(parsed))
        .withColumns(
            {
                "bad_values": sum(failure_flags),
                **{name: col("parsed")[name] for name in parsers},
            }
        )
        .drop("parsed")
    )


def conform_files(files: DataFrame) -> DataFrame:
    """Conform all CSV files to one typed schema. `original_record` keeps the raw text of records with invalid values."""
    records = parse_columns(
        extract_columns_by_name(files.filter(is_csv()), TIDY_COLUMNS), LENIENT_PARSERS
    )
    original_record = when(col("bad_values") > 0, col("record"))
    return records.select(
        "file_id",
        "record_no",
        *TIDY_COLUMNS,
        "bad_values",
        original_record.alias("original_record")
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values for each column of each CSV file."""
    chunks_df = as_chunks(files.filter(is_csv())).withColumn(
        "header", parse_header("header_record")
    )
    is_data_record = col("record_no") > 0
    cells_df = (
        split_records(chunks_df, with_header=True)
        .select("*", posexplode("header").alias("index", "column_name"))
        .withColumn(
            "value",
            pushdown_barrier(when(is_data_record, field_at("fields", col("index")))),
        )
    )
    column_stats_df = cells_df.groupBy(
        "file_id", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        count_if(is_data_record).alias("records"),
        count("value").alias("filled_values"),
        count(parse_long("value")).alias("integer"),
        count(parse_double("value")).alias("number"),
        count(parse_iso("value")).alias("timestamp"),
    )
    nonempty_count = col("filled_values")
    type_matches = {
        name: col(name) == nonempty_count for name in ("integer", "number", "timestamp")
    }
    return column_stats_df.select(
        "file_id",
        "position",
        "column_name",
        first_matching_label(
            {"empty": nonempty_count == 0, **type_matches, "string": lit(True)}
        ).alias("inferred_type"),
        nonempty_count,
        (col("records") - nonempty_count).alias("empty_values"),
    )


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each folder's latest batch and how many older batches a latest-only load skips."""
    return summarize_folders(read_table(spark, data_dir, "csv_files"))


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to detect legacy or malformed schemas."""
    return infer_column_types(read_documents(spark, data_dir, "csv_files"))


def conform_csv_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine CSV files of all schema versions and publish them as one typed table."""
    conformed_df = conform_files(read_documents(spark, data_dir, "csv_files"))
    return publish_table(conformed_df, "csv_archive", output_dir).drop(
        "original_record"
    )
