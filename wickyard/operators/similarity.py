"""Similarity self-join of unit vectors on a dot product threshold, within groups of any size.

Random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) assigns vectors to buckets, keeping
the work subquadratic. Each bucket is split into blocks, and each pair of blocks (a tile) is scored with
one matrix product in one task. Only matching pairs are emitted as rows.

The input has the group columns, a long `id` that is unique within its group and a `vector`.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from wickyard.functions.numbers import floor_div
from wickyard.operators.components import (
    find_connected_components,
    label_local_components,
)
from wickyard.operators.joins import join_per_key
from wickyard.operators.keys import assign_surrogate_keys
from wickyard.operators.vectors import as_matrix
from wickyard.schemas import DOUBLE, LONG, schema
from wickyard.scratch import materialize
from wickyard.session import ship_task_code

BLOCK_ROWS = 2048
_MAX_BITS = 32
# The LSH pass only needs enough edges to identify the large components.
_FIRST_PASS_MISS_RATE = 0.5


def find_similar_pairs(
    vectors_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    miss_rate: float = 1e-6,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each matching pair once (`source` < `target`) with its group columns and exact `similarity`.

    A pair exactly at the threshold is missed with probability `miss_rate`, more similar pairs less often.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, similarity = _find_tile_matches(tile, threshold)
        return _build_pair_table(tile, group_cols, left, right).append_column(
            "similarity", pa.array(similarity)
        )

    tiles_df = _build_lsh_tiles(
        vectors_df, group_cols, threshold, miss_rate, block_rows
    )
    pairs_df = _apply_per_tile(
        tiles_df, group_cols, find_tile_pairs, schema(similarity=DOUBLE)
    )
    return pairs_df.groupBy(*group_cols, "source", "target").agg(
        F.max("similarity").alias("similarity")
    )


def find_connecting_edges(
    vectors_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as the full similarity graph.

    A cheap LSH pass finds initial components. All tiles not contained in one of them are then searched,
    so the result is exact at any input size. Each task reduces its matches to at most one edge per
    vector, which keeps the output small for dense clusters.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_tile_matches(tile, threshold)
        labels = label_local_components(tile.num_rows, left, right)
        non_roots = np.flatnonzero(labels != np.arange(tile.num_rows))
        return _build_pair_table(tile, group_cols, labels[non_roots], non_roots)

    def build_node_id(id_col: str) -> Column:
        return to_json(struct(*group_cols, col(id_col).alias("id")))

    lsh_tiles_df = _build_lsh_tiles(
        vectors_df, group_cols, threshold, _FIRST_PASS_MISS_RATE, block_rows
    )
    lsh_edges_df = _apply_per_tile(lsh_tiles_df, group_cols, find_tile_edges, schema())
    members_df = vectors_df.select(
        *group_cols, col("id").alias("member"), build_node_id("id").alias("node")
    )
    components_df = find_connected_components(
        members_df,
        lsh_edges_df.select(
            build_node_id("source").alias("source"),
            build_node_id("target").alias("target"),
        ),
    )
    order = [*group_cols, "leader", "id"]
    positions_df = assign_surrogate_keys(
        components_df.withColumnRenamed("member", "id").select(*order), "place", order
    )
    component_edges_df = positions_df.filter("leader != id").select(
        *group_cols, col("leader").alias("source"), col("id").alias("target")
    )
    remaining_tiles_df = _build_cross_component_tiles(
        vectors_df, positions_df, group_cols, block_rows
    )
    return component_edges_df.union(
        _apply_per_tile(remaining_tiles_df, group_cols, find_tile_edges, schema())
    )


def _build_lsh_tiles(
    vectors_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    miss_rate: float,
    block_rows: int,
) -> DataFrame:
    """Assign each vector a block (`own`) per `bucket` and replicate it for every block (`other`) in that bucket."""
    bucket_keys = [*group_cols, "bucket"]
    bucketed_df = _assign_buckets(
        vectors_df.select(*group_cols, "id", "vector"),
        group_cols,
        threshold,
        miss_rate,
        block_rows,
    )
    block_counts_df = bucketed_df.groupBy(*bucket_keys).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    return (
        join_per_key(bucketed_df, block_counts_df, bucket_keys)
        .withColumn("own", pmod(xxhash64("id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    )


def _build_cross_component_tiles(
    vectors_df: DataFrame,
    positions_df: DataFrame,
    group_cols: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Split groups into blocks by `place` and build all tiles except those contained in a single component."""

    def add_position_range(
        df: DataFrame, keys: Sequence[str], prefix: str
    ) -> DataFrame:
        bounds = F.min("place").alias(f"{prefix}_start"), (F.max("place") + 1).alias(
            f"{prefix}_end"
        )
        return join_per_key(df, positions_df.groupBy(*keys).agg(*bounds), keys)

    def get_block_id(position: Column) -> Column:
        return floor_div(position - col("group_start"), block_rows)

    def is_within_component(block_col: str) -> Column:
        block_start = col("group_start") + col(block_col) * block_rows
        return (block_start >= col("own_start")) & (
            least(block_start + block_rows, "group_end") <= col("own_end")
        )

    ranges_df = add_position_range(
        add_position_range(positions_df, group_cols, "group"),
        [*group_cols, "leader"],
        "own",
    )
    return (
        ranges_df.join(
            vectors_df.select(*group_cols, "id", "vector"), [*group_cols, "id"]
        )
        .withColumns({"bucket": lit(0), "own": get_block_id(col("place"))})
        .withColumn(
            "other", explode(sequence(lit(0), get_block_id(col("group_end") - 1)))
        )
        .filter(~(is_within_component("own") & is_within_component("other")))
    )


def _apply_per_tile(
    tiles_df: DataFrame,
    group_cols: Sequence[str],
    tile_fn: Callable[[pa.Table], pa.Table],
    extra_columns: StructType,
) -> DataFrame:
    keyed_df = tiles_df.withColumns(
        {"low": least("own", "other"), "high": greatest("own", "other")}
    )
    output_schema = StructType(
        [
            *tiles_df.select(*group_cols).schema,
            *schema(source=LONG, target=LONG),
            *extra_columns,
        ]
    )
    return keyed_df.groupBy(*group_cols, "bucket", "low", "high").applyInArrow(
        tile_fn, output_schema
    )


def _find_tile_matches(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and similarities of matches between a tile's two blocks, or within its single block."""
    vectors = as_matrix(tile["vector"])
    block_ids = tile["own"].to_numpy()
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    similarities = vectors[left] @ vectors[right].T
    is_match = similarities >= threshold
    rows, columns = np.nonzero(
        np.triu(is_match, 1) if low_block == high_block else is_match
    )
    return left[rows], right[columns], np.minimum(similarities[rows, columns], 1.0)


def _build_pair_table(
    tile: pa.Table, group_cols: Sequence[str], left: np.ndarray, right: np.ndarray
) -> pa.Table:
    ids = tile["id"].to_numpy()
    endpoints = {
        "source": np.minimum(ids[left], ids[right]),
        "target": np.maximum(ids[left], ids[right]),
    }
    return pa.table(
        {**{name: tile[name].take(left) for name in group_cols}, **endpoints}
    )


def choose_lsh_params(
    group_size: int, threshold: float, miss_rate: float, block_rows: int
) -> tuple[int, int]:
    """Return the bits per hash and number of hashes that minimize replication of a group's vectors."""
    bit_collision_prob = 1 - math.acos(threshold) / math.pi
    candidate_params = [
        (
            num_bits,
            math.ceil(
                math.log(miss_rate) / math.log1p(-(bit_collision_prob**num_bits))
            ),
        )
        for num_bits in range(1, _MAX_BITS + 1)
    ]
    return min(
        candidate_params,
        key=lambda params: params[1]
        * math.ceil(group_size / 2 ** params[0] / block_rows),
    )


def _assign_buckets(
    vectors_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    miss_rate: float,
    block_rows: int,
) -> DataFrame:
    """Return one row per vector and hash function, with its LSH `bucket`."""
    ship_task_code()
    group_sizes_df = vectors_df.groupBy(*group_cols).agg(count("*").alias("size"))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_sizes = batch["size"].to_numpy()
            for size in np.unique(group_sizes):
                sub_batch = batch.filter(group_sizes == size)
                buckets = _hyperplane_hashes(
                    as_matrix(sub_batch["vector"]),
                    *choose_lsh_params(size, threshold, miss_rate, block_rows),
                )
                yield sub_batch.append_column("buckets", pa.array(list(buckets)))

    with_size_df = join_per_key(vectors_df, group_sizes_df, group_cols)
    hashed_df = materialize(
        with_size_df.mapInArrow(
            hash_batches,
            StructType([*with_size_df.schema, *schema(buckets=ArrayType(LONG))]),
        )
    )
    return hashed_df.select(*vectors_df.columns, explode("buckets").alias("bucket"))


def _hyperplane_hashes(
    vectors: np.ndarray, num_bits: int, num_hashes: int
) -> np.ndarray:
    """Return `num_hashes` bucket ids per vector. A fixed seed gives all tasks the same hyperplanes."""
    rng = np.random.default_rng(0)
    bit_weights = 1 << np.arange(num_bits)
    columns = [
        (hash_index << num_bits)
        + (vectors @ rng.standard_normal((vectors.shape[1], num_bits)) > 0)
        @ bit_weights
        for hash_index in range(num_hashes)
    ]
    return np.column_stack(columns)
