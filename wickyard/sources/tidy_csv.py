"""Read and write tidy CSV batches: one per run, with a header and the fourteen tidy columns in order.

A batch is a folder of part files named `market_tidy_<compact timestamp>_<run id>.csv`, so a large run can
be written in parallel. Loads discover a batch by that name, which it gets only after all parts are written.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    nullif,
    regexp_extract,
    struct,
    to_csv,
)

from wickyard.schemas import LONG, TEXT, TIDY, TIDY_COLUMNS, schema
from wickyard.session import reading_small_files, ship_task_code
from wickyard.sources.filesystem import (
    FileSystem,
    move_folder,
    get_arrow_filesystem,
    make_unique_path,
)

# Collectors name a batch `market_tidy_<compact timestamp>.csv`.
BATCH_PREFIX = "market_tidy_"
CSV_SUFFIX = ".csv"

_DRAFTS_DIR = "_drafts"
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
# Quoted fields may span lines, so files are not splittable and their size must be capped.
_RECORDS_PER_FILE = 1_000_000


def run_batch_name() -> Column:
    """Build a run's batch name from `stamp` and `run_id`, since the timestamp alone is not unique."""
    return format_string(f"{BATCH_PREFIX}%s_%d{CSV_SUFFIX}", "stamp", "run_id")


def write_tidy_csv(
    df: DataFrame, runs_df: DataFrame, folder: str, row_count: int
) -> None:
    """Write `df` to `folder` as one batch per run in `runs_df` (`run_id`, `stamp`), skipping existing batches.

    Empty strings are written as nulls. `row_count` only affects partitioning and may be an upper bound.
    """
    spark = df.sparkSession
    staging_dir = make_unique_path(_DRAFTS_DIR, "write")
    batch_names_df = runs_df.select("run_id", run_batch_name().alias("batch"))
    empty_to_null = {
        field.name: nullif(field.name, lit(""))
        for field in TIDY
        if field.dataType == TEXT
    }
    batched_df = (
        df.withColumns(empty_to_null)
        .join(batch_names_df, "run_id")
        .select(*TIDY_COLUMNS, "batch")
    )
    # Rebalancing splits a large run across tasks, but would coalesce a small write into a single task.
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = (
        batched_df.hint("rebalance", "batch")
        if row_count > _RECORDS_PER_FILE
        else batched_df.repartition(parallelism, "batch")
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    record = to_csv(struct(*TIDY_COLUMNS), {**_CSV_OPTIONS, **whitespace_options}).cast(
        "binary"
    )
    records_df = partitioned_df.sortWithinPartitions("batch").select(
        "batch", record.alias("record")
    )
    hadoop_fs = FileSystem(spark, folder)
    hadoop_fs.create_folder(f"{folder}/{staging_dir}")
    uri = hadoop_fs.uri(folder)

    def write_partition(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _write_parts(chunks, f"{uri}/{staging_dir}")
        yield from ()

    def commit_batches(batches: Iterable[Row]) -> None:
        filesystem, base_path = get_arrow_filesystem(uri)
        for _, batch_name in batches:
            move_folder(
                filesystem,
                f"{base_path}/{staging_dir}/batch={batch_name}",
                f"{base_path}/{batch_name}",
            )

    ship_task_code()
    records_df.mapInArrow(write_partition, schema(batch=TEXT)).collect()
    batch_names_df.repartition(parallelism).foreachPartition(commit_batches)


def _write_parts(chunks: Iterable[pa.RecordBatch], uri: str) -> None:
    """Stream one task's records, sorted by batch, into part files in each batch's folder.

    Spark's partitioned writer has high per-file overhead for small files and commits folders serially.
    Here each part file is renamed into place once complete, and a retried task overwrites it.
    """
    filesystem, staging_dir = get_arrow_filesystem(uri)
    task_context = TaskContext.get()
    header = ",".join(TIDY_COLUMNS).encode()
    keyed_records = chain.from_iterable(
        zip(chunk["batch"].to_pylist(), chunk["record"].to_pylist()) for chunk in chunks
    )
    for batch_name, group in groupby(keyed_records, itemgetter(0)):
        folder = f"{staging_dir}/batch={batch_name}"
        records = map(itemgetter(1), group)
        filesystem.create_dir(folder)
        for part_index, first_record in enumerate(records):
            temp_path = f"{folder}/.attempt-{task_context.taskAttemptId()}"
            with filesystem.open_output_stream(temp_path, buffer_size=2**16) as stream:
                for record in chain(
                    [header, first_record], islice(records, _RECORDS_PER_FILE - 1)
                ):
                    stream.write(record + b"\n")
            filesystem.move(
                temp_path,
                f"{folder}/part-{task_context.partitionId():05d}-{part_index:03d}{CSV_SUFFIX}",
            )


def read_batches(
    spark: SparkSession, folder: str, run_id: int | None = None, as_text: bool = False
) -> DataFrame:
    """Read all batches, or only one run's, deriving `run_id`, `stamp` and `batch_name` from the file path.

    Fields are matched by position, and malformed records fail the job. Numbers are parsed unless `as_text` is set.
    """
    csv_schema = schema(**dict.fromkeys(TIDY_COLUMNS, TEXT)) if as_text else TIDY
    with reading_small_files(spark):
        df = spark.read.csv(
            folder,
            csv_schema,
            multiLine=True,
            mode="FAILFAST",
            recursiveFileLookup=True,
            **_CSV_OPTIONS,
        )
    path = col("_metadata.file_path")
    run_id_pattern = r"-?\d+" if run_id is None else run_id
    pattern = rf"/({BATCH_PREFIX}([^_/]*)_({run_id_pattern})\{CSV_SUFFIX})/[^/]+\z"
    batch_name, timestamp, run_id_col = (
        regexp_extract(path, pattern, group) for group in (1, 2, 3)
    )
    return df.filter(path.rlike(pattern)).select(
        run_id_col.cast(LONG).alias("run_id"),
        timestamp.alias("stamp"),
        batch_name.alias("batch_name"),
        *TIDY_COLUMNS,
    )


def read_tidy_csv(
    spark: SparkSession, folder: str, run_id: int | None = None, as_text: bool = False
) -> DataFrame:
    """Return only `run_id` and the tidy columns from `read_batches`."""
    return read_batches(spark, folder, run_id, as_text).select("run_id", *TIDY_COLUMNS)
