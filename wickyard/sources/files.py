"""Read files into DataFrames and write them back, using the schemas of the file tables.

Listing, reading and writing run on the executors. As in Spark's own scans, names starting with a dot
or an underscore are ignored. A directory with a CSV suffix is treated as one file made of its part files.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    json_tuple,
    lit,
    nullif,
    regexp_extract,
    replace,
    translate,
    url_decode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, StructType

from wickyard.functions.csv_text import RECORD_PATTERN, as_chunks
from wickyard.operators.joins import stack
from wickyard.operators.picking import keep_last
from wickyard.schemas import (
    CSV_CHUNKS,
    CSV_FILES,
    FILE_AGE_ORDER,
    INT,
    SNAPSHOT_FILES,
    TEXT,
    TIME,
    schema,
)
from wickyard.scratch import materialize
from wickyard.session import ship_task_code
from wickyard.sources.filesystem import (
    FileSystem,
    get_arrow_filesystem,
    list_visible_entries,
)
from wickyard.sources.tables import create_local_dataframe
from wickyard.sources.tidy_csv import CSV_SUFFIX

CHUNK_BYTES = 8 * 2**20

_FILENAME_TIMESTAMP_PATTERN = r"_(\d{8}T\d{6}Z)\.json\z"
_LISTING_SCHEMA = schema(
    folder=TEXT, file_name=TEXT, modified_at=TIME, is_folder=BooleanType()
)
_READ_SCHEMA = StructType(
    [
        *CSV_FILES[:-1],
        *schema(content=BinaryType(), first_record=INT, header_record=BinaryType()),
    ]
)
_ROWS_PER_BATCH = 10_000


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root`, including empty ones.

    Returns `file_id`, `folder` (relative to `root`), `file_name` and `modified_at`.
    """
    ship_task_code()
    if not (hadoop_fs := FileSystem(spark, root)).exists(root):
        raise FileNotFoundError(root)
    root_uri = hadoop_fs.uri(root)
    arrow_schema = to_arrow_schema(_LISTING_SCHEMA)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = get_arrow_filesystem(root_uri)
        folders = (folder for batch in batches for folder in batch[0].to_pylist())
        entries = (
            entry
            for folder in folders
            for entry in _entries(filesystem, base_path, folder)
        )
        for entry_batch in batched(entries, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(entry_batch, arrow_schema)

    level_dfs = []
    pending_df = create_local_dataframe(spark, schema(folder=TEXT), [("",)])
    while not pending_df.isEmpty():
        level_dfs.append(
            materialize(pending_df.mapInArrow(list_folders, _LISTING_SCHEMA))
        )
        pending_df = (
            level_dfs[-1]
            .where("is_folder")
            .select(_relative_path())
            .repartition(_default_parallelism(spark))
        )
    files_df = stack(level_dfs).where("NOT is_folder")
    return files_df.select(
        xxhash64(_relative_path()).alias("file_id"), *_LISTING_SCHEMA.names[:-1]
    )


def _entries(filesystem: fs.FileSystem, base_path: str, folder: str) -> Iterator[dict]:
    for entry in list_visible_entries(filesystem, posixpath.join(base_path, folder)):
        is_folder = not entry.is_file and not entry.base_name.endswith(CSV_SUFFIX)
        parts = (
            [entry]
            if entry.is_file or is_folder
            else list_visible_entries(filesystem, entry.path)
        )
        modified_at = max((part.mtime for part in parts), default=entry.mtime)
        yield {
            "folder": folder,
            "file_name": entry.base_name,
            "modified_at": modified_at,
            "is_folder": is_folder,
        }


def _relative_path() -> Column:
    return concat_ws("/", nullif("folder", lit("")), "file_name")


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def read_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Read each file ending in `suffix` into one row with its full UTF-8 `content`. Intended for small documents."""
    files_df = list_files(spark, root).where(col("file_name").endswith(suffix))
    return _read(files_df, root, lambda blocks: [{"content": b"".join(blocks)}]).select(
        *CSV_FILES.names
    )


def read_csv_files(
    spark: SparkSession, root: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream CSV files of any size under `root` into `CSV_CHUNKS` rows of about `chunk_bytes` each."""
    return _read(
        list_files(spark, root).where(col("file_name").endswith(CSV_SUFFIX)),
        root,
        _split_csv_chunks,
        chunk_bytes,
    )


def read_newest_files(
    spark: SparkSession, root: str, predicate: Column, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each folder's latest file matching `predicate` as `CSV_CHUNKS`. Other files are listed but not opened."""
    files_df = list_files(spark, root)
    latest_df = keep_last(files_df.where(predicate), ["folder"], FILE_AGE_ORDER)
    return stack(
        [
            _read(latest_df, root, _split_csv_chunks, chunk_bytes),
            files_df.join(latest_df, "file_id", "left_anti"),
        ]
    )


def _read(
    files_df: DataFrame,
    root: str,
    chunker: Callable[[Iterator[bytes]], Iterable[dict]],
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each file's blocks to rows with `chunker`. The result is materialized so no file is opened twice."""
    root_uri = FileSystem(files_df.sparkSession, root).uri(root)
    arrow_schema = to_arrow_schema(_READ_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), rows, buffered_bytes = (
            get_arrow_filesystem(root_uri),
            [],
            0,
        )
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in chunker(
                _read_blocks(
                    filesystem,
                    posixpath.join(base_path, file["folder"], file["file_name"]),
                    block_bytes,
                )
            ):
                rows.append(file | row)
                buffered_bytes += len(row["content"])
                if buffered_bytes >= CHUNK_BYTES or len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    chunks_df = files_df.repartition(
        _default_parallelism(files_df.sparkSession)
    ).mapInArrow(read_partition, _READ_SCHEMA)
    return materialize(
        chunks_df.select(
            *(col(field.name).cast(field.dataType) for field in CSV_CHUNKS)
        )
    )


def _read_blocks(
    filesystem: fs.FileSystem, path: str, block_bytes: int
) -> Iterator[bytes]:
    """Yield byte blocks from a file or a folder's part files, skipping the header of every part after the first."""
    path_info = filesystem.get_file_info(path)
    for part_index, part in enumerate(
        [path_info] if path_info.is_file else list_visible_entries(filesystem, path)
    ):
        in_header = part_index > 0
        with filesystem.open_input_stream(part.path, compression=None) as stream:
            while block := stream.read(min(block_bytes, part.size)):
                if in_header:
                    _, line_end, block = block.partition(b"\n")
                    in_header = not line_end
                yield block


def _split_csv_chunks(blocks: Iterator[bytes]) -> Iterator[dict]:
    """Split CSV bytes into chunks at record boundaries. Concatenating the chunks reproduces the file exactly.

    The last buffered record is carried over because it may continue in the next block.
    """
    record_regex, buffer, first_record, header = (
        re.compile(RECORD_PATTERN.encode()),
        b"",
        0,
        None,
    )
    for block in blocks:
        offsets = [match.start() for match in record_regex.finditer(buffer)]
        if len(offsets) > 1:
            header = header or record_regex.match(buffer, offsets[0])[0]
            yield {
                "content": buffer[: offsets[-1]],
                "first_record": first_record,
                "header_record": header,
            }
            buffer, first_record = (
                buffer[offsets[-1] :],
                first_record + len(offsets) - 1,
            )
        buffer += block
    first_match = record_regex.search(buffer)
    yield {
        "content": buffer,
        "first_record": first_record,
        "header_record": header or (first_match and first_match[0]),
    }


def read_snapshot_files(
    spark: SparkSession, root: str, one_per_line: bool = False
) -> DataFrame:
    """Read the `*.json` files under `root` as one document per file, or as JSON Lines if `one_per_line` is set.

    Documents written by this library carry their run ID and are filtered out if that run failed. Otherwise,
    files named `<coin>_<compact timestamp>.json` are grouped into runs by timestamp, whose digits become the
    run ID. Any other file is treated as a separate run.
    """
    if one_per_line:
        lines_df = spark.read.text(
            root, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        documents_df = lines_df.where(col("value").rlike(r"\S")).select(
            xxhash64("_metadata.file_path").alias("file_id"),
            # Escape plus signs first, since `url_decode` would turn them into spaces.
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_modification_time").alias("modified_at"),
            col("value").alias("content"),
        )
    else:
        documents_df = read_files(spark, root, ".json")
    timestamp_digits = translate(
        regexp_extract("file_name", _FILENAME_TIMESTAMP_PATTERN, 1), "TZ", ""
    )
    return (
        documents_df.select(
            "*",
            json_tuple("content", "run_id", "run_failed").alias(
                "own_run", "run_failed"
            ),
        )
        .where(~col("run_failed").eqNullSafe("true"))
        .withColumn(
            "run_id",
            coalesce(
                col("own_run").try_cast("long"),
                timestamp_digits.try_cast("long"),
                "file_id",
            ),
        )
        .select(*SNAPSHOT_FILES.names)
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each file's `content` to `<root>/<folder>/<file_name>`, concatenating chunks in order.

    `root` must be new or empty. Each file is written to a temporary path and renamed once complete.
    """
    hadoop_fs = FileSystem(files_df.sparkSession, root)
    if hadoop_fs.names_in(root):
        raise FileExistsError(f"{root} is not empty.")
    hadoop_fs.create_folder(root)
    root_uri = hadoop_fs.uri(root)

    def write_partition(rows: Iterable[Row]) -> None:
        filesystem, base_path = get_arrow_filesystem(root_uri)
        for relative_path, chunks in groupby(
            rows, lambda row: f"{row.folder}/{row.file_name}"
        ):
            path = posixpath.normpath(f"{base_path}/{relative_path}")
            if not path.startswith(f"{base_path.rstrip('/')}/"):
                raise ValueError(f"{relative_path} lies outside the target folder.")
            filesystem.create_dir(posixpath.dirname(path))
            temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.writelines(chunk.content for chunk in chunks)
            filesystem.move(temp_path, path)

    ship_task_code()
    path_cols = "folder", "file_name"
    chunks_df = as_chunks(files_df).select(
        *path_cols, "first_record", col("content").cast("binary")
    )
    partitioned_df = chunks_df.repartition(
        _default_parallelism(files_df.sparkSession), *path_cols
    )
    partitioned_df.sortWithinPartitions(*path_cols, "first_record").foreachPartition(
        write_partition
    )
