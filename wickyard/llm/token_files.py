"""Write and read a tokenized corpus on the executors as seekable Zstandard files sorted by `doc_id`.

Each task attempt writes uniquely named files. The folder's `manifest` table is committed last and lists
only files from successful attempts, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from wickyard.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
)
from wickyard.llm.seekable import TokenFileReader, TokenFileWriter
from wickyard.llm.tables import select_id_and_text
from wickyard.llm.tokenizing import TOKEN_ID_DTYPE, append_end_id, broadcast_encoder
from wickyard.session import ship_task_code
from wickyard.sources.filesystem import FileSystem, get_arrow_filesystem

_WRITE_RESULT_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_READ_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_MAX_FILE_DOCS = 250_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize each document without truncation, append `end_id`, and write the token ids to `folder`.

    `folder` must not already contain a manifest. A file is closed once it reaches `file_tokens` tokens;
    documents are never split across files. A null or empty text is written as just `end_id`. Null
    `doc_id` values sort first, rows with duplicate ids are all written in text hash order, and other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder}/manifest")
    fs.create_folder(folder)
    uri = fs.uri(folder)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 1 << 16
        else 4
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_docs = _encode_documents(batches, get_encoder, end_id)
        arrow_fs, path = get_arrow_filesystem(uri)
        for file_index, first_doc in enumerate(encoded_docs):
            file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.zst"
            with arrow_fs.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                writer = TokenFileWriter(stream, id_bytes)
                for doc_id, token_ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, token_ids)
                    if (
                        writer.n_tokens >= file_tokens
                        or len(writer.doc_ids) >= _MAX_FILE_DOCS
                    ):
                        break
                writer.finish()
            file_stats = [
                writer.doc_ids[0],
                writer.doc_ids[-1],
                len(writer.doc_ids),
                writer.n_tokens,
            ]
            columns = [
                pa.array([file_name]),
                *(pa.array([stat], pa.int64()) for stat in file_stats),
            ]
            yield pa.record_batch(
                columns, ["file", "first_doc_id", "last_doc_id", "n_docs", "n_tokens"]
            )

    manifest = (
        select_id_and_text(docs)
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
    )
    # The unpartitioned window sees only one row per file, the same scale as Spark's own file listing.
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest.withColumn("first_token", first_token).write.parquet(f"{folder}/manifest")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], get_encoder: Callable, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in slice_batches(batches):
        token_ids, offsets = append_end_id(get_encoder()(batch["text"]), end_id)
        yield from zip(batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and packed `token_ids`.

    The read fails on a frame checksum mismatch.
    """
    ship_task_code()
    uri = FileSystem(spark, folder).uri(folder)
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(uri, entry)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _READ_SCHEMA
    )


def fetch_documents(requested_docs: DataFrame, folder: str) -> DataFrame:
    """Return the `read_token_files` rows whose `doc_id` is in `requested_docs`, reading only their frames."""
    ship_task_code()
    spark = requested_docs.sparkSession
    uri = FileSystem(spark, folder).uri(folder)
    manifest = (
        spark.read.parquet(f"{folder}/manifest")
        .filter(col("last_doc_id").isNotNull())
        .orderBy("file")
    )
    manifest_bc = spark.sparkContext.broadcast(
        manifest.fillna(np.iinfo(np.int64).min, "first_doc_id").toArrow()
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_ids = np.sort(batch["doc_id"].to_numpy())
            starts = np.searchsorted(
                sorted_ids, manifest_bc.value["first_doc_id"].to_numpy()
            )
            ends = np.searchsorted(
                sorted_ids, manifest_bc.value["last_doc_id"].to_numpy(), side="right"
            )
            for entry in manifest_bc.value.filter(starts < ends).to_pylist():
                yield from _read_file(uri, entry, batch["doc_id"])

    doc_ids = requested_docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.repartitionByRange("doc_id").mapInArrow(read_partition, _READ_SCHEMA)


def _read_file(
    uri: str, entry: dict, doc_ids: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    arrow_fs, path = get_arrow_filesystem(uri)
    with arrow_fs.open_input_file(f"{path}/{entry['file']}") as file:
        reader = TokenFileReader(file)
        doc_indices = (
            np.arange(len(reader.doc_ids))
            if doc_ids is None
            else np.flatnonzero(pc.is_in(reader.doc_ids, doc_ids))
        )
        lengths = np.diff(reader.token_bounds)
        slice_ids = (
            lengths_to_offsets(lengths[doc_indices])[:-1]
            * TOKEN_ID_DTYPE.itemsize
            // SLICE_BYTES
        )
        for indices in filter(
            len, np.split(doc_indices, np.flatnonzero(np.diff(slice_ids)) + 1)
        ):
            token_ids = np.concatenate(list(reader.read(indices)), dtype=TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids.take(indices),
                    "start": entry["first_token"] + reader.token_bounds[indices],
                    "n_tokens": lengths[indices],
                    "token_ids": to_binary_array(
                        token_ids, lengths_to_offsets(lengths[indices])
                    ),
                }
            )
