"""Array helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wickyard.session import ship_task_code

# Working memory is roughly 20x the input text size, so tasks process text in slices of this size.
SLICE_BYTES = 4 << 20
# Per-row overhead added to each value's size, which also bounds the row count when values are tiny.
_ROW_BYTES = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text i is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the task code and set the Arrow batch size limit to `SLICE_BYTES` unless it is already configured."""
    ship_task_code()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast `args` and return a getter that lazily computes and caches `factory(*args)` once per Python worker."""
    prepare_text_tasks(spark)
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into slices of `size` bytes of `column`, exceeding the limit by at most one value.

    Workers are reused across tasks, so unused memory is released after each slice.
    """
    pending, remaining_bytes = [], size
    for batch in batches:
        start = 0
        cumulative_bytes = get_byte_buffer(batch[column])[1] + _ROW_BYTES * np.arange(
            len(batch) + 1
        )
        while start < len(batch):
            end = min(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                ),
                len(batch),
            )
            pending.append(batch[start:end])
            start, remaining_bytes = end, remaining_bytes - (
                cumulative_bytes[end] - cumulative_bytes[start]
            )
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], size
                pa.default_memory_pool().release_unused()
    if pending:
        yield pa.concat_batches(pending)
        pa.default_memory_pool().release_unused()


def get_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into that view."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one value per segment `values[offsets[i]:offsets[i + 1]]`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.ravel())],
    )


def from_binary_array(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and segment offsets; the inverse of `to_binary_array`."""
    data, offsets = get_byte_buffer(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The segments must cover all of `values`."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], dtype=sums.dtype
    )
    return sums


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: spaces and the control characters from tab to carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_nonempty = np.diff(get_byte_buffer(words)[1]) > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(segment_sums(is_nonempty, offsets)),
    )


def lookup_indices(distinct_values: pa.Array, lookup_table: pa.Array) -> np.ndarray:
    """Return the index of each distinct value in the typically larger `lookup_table`, or -1 if not found."""
    reverse_indices = (
        pc.index_in(lookup_table, distinct_values)
        .fill_null(len(distinct_values))
        .to_numpy()
    )
    indices = np.full(len(distinct_values) + 1, -1)
    indices[reverse_indices] = np.arange(len(lookup_table))
    return indices[:-1]


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value, deterministic across tasks, from the sum of its (position, byte) hashes."""
    data, offsets = get_byte_buffer(values)
    byte_positions = np.arange(1, len(data) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return splitmix64_hash(
        segment_sums(
            splitmix64_hash((byte_positions << 8 | data).view(np.uint64)), offsets
        )
    )
