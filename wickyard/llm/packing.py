"""Pack documents into training sequences of bounded length, with little padding and few splits.

Documents longer than a sequence are always split. Shorter ones are split only if their length leaves gaps
that nothing else can fill, as can happen with many duplicates. A cutting-stock plan is built from the
histogram of piece lengths, and each piece is assigned to a sequence by its rank among pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from wickyard.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    slice_batches,
)
from wickyard.llm.cutting_stock import plan_bins, plan_with_cuts
from wickyard.llm.tables import select_id_and_text, unique_column_name
from wickyard.llm.tokenizing import TOKEN_ID_DTYPE, append_end_id, broadcast_encoder
from wickyard.operators.keys import assign_surrogate_keys
from wickyard.scratch import materialize
from wickyard.sources.tables import create_local_dataframe

# The linear program has one row per length, so at large capacities lengths are rounded up to at most this many sizes.
_MAX_SIZES = 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    max_padding: float = 0.01,
    content: Column | str = "token_ids",
) -> DataFrame:
    """Tokenize, split and pack documents. Return pieces as in `split_into_pieces`, plus `sequence_id` and `offset`.

    Pieces that pack poorly are split further until the planned padding is at most the fraction `max_padding`,
    plus part of one sequence. Above a capacity of 1,024, length rounding adds more padding. `content` selects
    what to keep of each piece's `token_ids`; passing a digest avoids shuffling the ids.

    Null or empty text is encoded as just `end_id`. Duplicate rows and rows with a null id are each packed in
    full. Other columns are ignored, and empty input returns no rows.
    """
    initial_pieces = split_into_pieces(docs, tokenizer_path, end_id, capacity)
    keyed = materialize(
        initial_pieces.withColumn("piece", monotonically_increasing_id())
    )
    step = _step(capacity)
    plan, splits = plan_with_cuts(
        _length_histogram(keyed, capacity), capacity // step, max_padding
    )
    pieces = _subdivide_pieces(keyed, splits, capacity).select(
        "piece", "doc_id", "start", "length", content, "doc_tokens"
    )
    return _place(pieces, "piece", plan, capacity)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result every `capacity` tokens.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and packed `token_ids`.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, offsets = append_end_id(get_encoder()(batch["text"]), end_id)
            doc_tokens = np.diff(offsets)
            first_piece_indices = lengths_to_offsets(-(-doc_tokens // capacity))
            doc_indices = segment_ids(first_piece_indices)
            starts = (
                np.arange(len(doc_indices)) - first_piece_indices[doc_indices]
            ) * capacity
            piece_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "token_ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a dense, zero-based `sequence_id` and a contiguous `offset`, without splitting it.

    Other columns are preserved. Pieces of equal `length` are ranked by `doc_id` and `start`, so the result is
    independent of partitioning. Ranking uses sorted ranges, which spread a skewed length across many tasks.
    """
    key_col = unique_column_name(pieces, "piece")
    keyed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, monotonically_increasing_id()
        )
    )
    return _place(
        keyed,
        key_col,
        plan_bins(_length_histogram(keyed, capacity), capacity // _step(capacity)),
        capacity,
    )


def _step(capacity: int) -> int:
    return -(-capacity // _MAX_SIZES)


def _size(capacity: int) -> Column:
    """Return a piece's `length` in steps, or null if it is not between 1 and `capacity`."""
    length, step = col("length"), _step(capacity)
    return when(
        length.between(1, capacity), least(ceil(length / step), lit(capacity // step))
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    histogram = dict(pieces.groupBy(_size(capacity)).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _subdivide_pieces(
    pieces: DataFrame, splits: Mapping[int, tuple[int, ...]], capacity: int
) -> DataFrame:
    """Split each piece whose size is in `splits` into one row per part."""
    step = _step(capacity)
    # A size has at most one part per step, so this is at most half a million rows, and usually only a few.
    rows = [
        (size, offset * step, part_size * step)
        for size, part_sizes in splits.items()
        for offset, part_size in zip(accumulate(part_sizes, initial=0), part_sizes)
    ]
    splits_df = create_local_dataframe(
        pieces.sparkSession,
        StructType.fromDDL("cut_size bigint, skipped int, room int"),
        rows,
    )
    part_offset = coalesce("skipped", lit(0))
    length = least(col("length") - part_offset, "room")
    token_ids = substring(
        "token_ids",
        part_offset * TOKEN_ID_DTYPE.itemsize + 1,
        length * TOKEN_ID_DTYPE.itemsize,
    )
    joined = pieces.join(
        broadcast(splits_df), _size(capacity) == col("cut_size"), "left"
    )
    updated_columns = {
        "start": col("start") + part_offset,
        "length": length,
        "token_ids": token_ids,
    }
    return joined.withColumns(updated_columns).select(pieces.columns)


def _place(
    pieces: DataFrame, key_col: str, plan: Counter[tuple[int, ...]], capacity: int
) -> DataFrame:
    """Assign pieces, uniquely identified by `key_col` and `start`, to the plan's sequences and drop `key_col`."""
    piece_sizes = pieces.select(
        key_col, "doc_id", "start", "length", _size(capacity).alias("size")
    )
    # Small enough to broadcast: at most about 3,000 patterns, each with at most 44 distinct sizes.
    slot_schema = "slot_size bigint, first_rank bigint, last_rank bigint, first_sequence bigint, sequences bigint"
    slots = create_local_dataframe(
        pieces.sparkSession, StructType.fromDDL(slot_schema), _iter_rank_ranges(plan)
    )
    rank, length = col("rank"), col("length")
    in_slot = (col("size") == col("slot_size")) & rank.between(
        col("first_rank"), col("last_rank")
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(length.desc(), "rank")
    assignments = (
        assign_surrogate_keys(
            piece_sizes, "rank", ["size", "doc_id", "start", key_col], after=-1
        )
        .join(broadcast(slots), in_slot)
        .withColumn(
            "sequence_id",
            col("first_sequence") + (rank - col("first_rank")) % col("sequences"),
        )
        .select(
            key_col,
            "start",
            "sequence_id",
            (F.sum(length).over(longest_first) - length).alias("offset"),
        )
    )
    return pieces.join(assignments, [key_col, "start"]).select(
        *pieces.drop(key_col).columns, "sequence_id", "offset"
    )


def _iter_rank_ranges(
    plan: Counter[tuple[int, ...]],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield, for each size in each pattern, the range of ranks assigned to that pattern's sequences."""
    patterns = sorted(plan, reverse=True)
    first_sequences = lengths_to_offsets(
        [plan[pattern] for pattern in patterns]
    ).tolist()
    rank = 0
    for size, first_sequence, n_sequences, pieces_per_sequence in sorted(
        (size, first_sequence, plan[pattern], pieces_per_sequence)
        for pattern, first_sequence in zip(patterns, first_sequences)
        for size, pieces_per_sequence in Counter(pattern).items()
    ):
        yield size, rank, rank + n_sequences * pieces_per_sequence - 1, first_sequence, n_sequences
        rank += n_sequences * pieces_per_sequence


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence with its `doc_ids`, their `offsets`, `n_tokens` and the packed `token_ids`.

    Sequences are padded to `capacity` unless their length is a power of two, which is already a valid batch shape.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        concat(
            aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)),
            padding,
        ).alias("token_ids"),
    )
