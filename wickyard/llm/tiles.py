"""Split the pairwise comparisons within a bucket of any size into tiles that each fit in one task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, when

TILE_KEY = ("low_block", "high_block")


def replicate_to_tiles(
    df: DataFrame, n_blocks: Column, n_active_blocks: Column
) -> DataFrame:
    """Replicate each row to one tile (`TILE_KEY`) per block that its `block` is paired with, including self-pairs.

    A bucket has `n_blocks` blocks, numbered from 0. Two are paired if either is among the first `n_active_blocks`.
    """
    block = col("block")
    n_partners = when(block < n_active_blocks, n_blocks).otherwise(n_active_blocks)
    replicated = df.withColumn(
        "partner", explode(sequence(lit(0).cast("long"), n_partners - 1))
    )
    return replicated.withColumns(
        dict(zip(TILE_KEY, [least(block, "partner"), greatest(block, "partner")]))
    ).drop("partner")


def map_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, list[int]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete tiles and their row offsets. `bucket_cols` must be numeric columns.

    Tiles are batched because most have few rows, so a Python call per tile would cost far more than the comparisons.
    """
    key_cols = [*bucket_cols, *TILE_KEY]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            buffered = pa.concat_batches([*pending, batch])
            keys = np.column_stack([buffered[name] for name in key_cols])
            offsets = [
                0,
                *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
            ]
            if offsets[-1]:
                yield func(buffered[: offsets[-1]], offsets)
            pending = [buffered[offsets[-1] :]]
        for last_tile in pending:
            yield func(last_tile, [0, len(last_tile)])

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
        .mapInArrow(process_partition, schema)
    )
