"""Approximate nearest neighbour search over unit vectors by cosine similarity.

Uses an inverted-file (IVF) index: each vector is assigned to its nearest cell, and each query probes
only its nearest few cells. The cell count grows with the input, and the probe count is calibrated on
a sample against an exact search. Cells are split into tiles of bounded size, each scored with one
matrix product in one task.

The input has a unique `id` of any type, a long `owner` and a `vector`. Vectors with the same owner
are never matched to each other.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from wickyard.functions.logic import all_positive
from wickyard.operators.cells import CellIndex
from wickyard.operators.joins import join_per_key
from wickyard.operators.vectors import as_matrix
from wickyard.schemas import DOUBLE, schema
from wickyard.scratch import materialize
from wickyard.session import ship_task_code

_TILE_ROWS = 2048
_SAMPLES_PER_CENTROID = 64
_CALIBRATION_QUERIES = 500


def nearest_neighbours(
    vectors_df: DataFrame, k: int, target_recall: float = 0.93, cell_rows: int = 1024
) -> DataFrame:
    """Return each `id`'s top `k` matches (all, if fewer exist) with `rank`, `match` and exact `similarity`.

    The fraction of matches that are true nearest neighbours is about `target_recall`. For n vectors, the
    index is trained on `64 * sqrt(n / cell_rows)` sampled rows and broadcasts 1/32 as many centroids.
    """
    ship_task_code()
    queries_df = materialize(vectors_df.select("id", "owner", "vector"))
    candidates_df = materialize(_drop_excess_duplicates(queries_df, k))
    num_centroids = math.ceil(math.sqrt(candidates_df.count() / cell_rows))
    if not num_centroids:
        return _exact_search(queries_df, candidates_df, k)

    sample = (
        _sample(candidates_df, _SAMPLES_PER_CENTROID * num_centroids, seed=0)
        .select("vector")
        .toArrow()
    )
    cell_index = CellIndex.train(as_matrix(sample["vector"]), num_centroids)
    num_probes = _probes_for_recall(
        queries_df, candidates_df, cell_index, k, target_recall
    )
    matches_df = materialize(
        _search(
            _assign_to_cells(queries_df, cell_index, num_probes),
            _assign_to_cells(candidates_df, cell_index, 1),
            k,
        )
    )

    complete_ids_df = matches_df.filter(col("rank") == k).select("id")
    incomplete_df = materialize(queries_df.join(complete_ids_df, "id", "left_anti"))
    if incomplete_df.isEmpty():
        return matches_df
    return matches_df.join(incomplete_df, "id", "left_anti").unionByName(
        _exact_search(incomplete_df, candidates_df, k)
    )


def _sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Select `size` rows by id hash, downsampling first to keep the sort small."""
    sampled_df = df.sample(min(1.0, (2 * size + 100) / df.count()), seed=seed)
    return sampled_df.orderBy(xxhash64(lit(seed), "id")).limit(size)


def _drop_excess_duplicates(vectors_df: DataFrame, k: int) -> DataFrame:
    """Keep only enough duplicates of a vector to give any owner `k` matches; the rest could only tie."""
    owner_window = Window.partitionBy("vector", "owner").orderBy("id")
    vector_window = Window.partitionBy("vector").orderBy("id")
    return (
        vectors_df.withColumn("copy", row_number().over(owner_window))
        .filter(col("copy") <= k)
        .withColumn("copy", row_number().over(vector_window))
        .filter(col("copy") <= 2 * k)
        .drop("copy")
    )


def _probes_for_recall(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    cell_index: CellIndex,
    k: int,
    target_recall: float,
) -> int:
    """Return the number of cells to probe to reach `target_recall` on a sample of queries."""
    sample_df = materialize(_sample(queries_df, _CALIBRATION_QUERIES, seed=1))
    ground_truth_df = materialize(
        _exact_search(sample_df, candidates_df, k).join(sample_df, "id")
    )
    neighbours_df = candidates_df.select(
        col("id").alias("match"), col("vector").alias("neighbour")
    )
    pairs = (
        ground_truth_df.join(neighbours_df, "match")
        .select("vector", "neighbour")
        .toArrow()
    )
    if not pairs.num_rows:
        return 1
    query_vectors = as_matrix(pairs["vector"])
    neighbour_cells = cell_index.nearest(as_matrix(pairs["neighbour"]), 1)
    num_probes = 1
    while (cell_index.nearest(query_vectors, num_probes) == neighbour_cells).any(
        axis=1
    ).mean() < target_recall:
        num_probes = min(math.ceil(1.2 * num_probes), cell_index.total)
    return num_probes


def _assign_to_cells(
    vectors_df: DataFrame, cell_index: CellIndex, num_probes: int
) -> DataFrame:
    """Explode each vector into one row per `cell` for its `num_probes` nearest cells."""
    broadcast_index = vectors_df.sparkSession.sparkContext.broadcast(tuple(cell_index))

    @arrow_udf("array<bigint>")
    def nearest_cells(column: pa.Array) -> pa.Array:
        return pa.array(
            list(
                CellIndex(*broadcast_index.value).nearest(as_matrix(column), num_probes)
            )
        )

    assigned_df = materialize(vectors_df.withColumn("cells", nearest_cells("vector")))
    return assigned_df.select(*vectors_df.columns, explode("cells").alias("cell"))


def _exact_search(queries_df: DataFrame, candidates_df: DataFrame, k: int) -> DataFrame:
    return _search(
        queries_df.withColumn("cell", lit(0)),
        candidates_df.withColumn("cell", lit(0)),
        k,
    )


def _search(queries_df: DataFrame, candidates_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` matches among the candidates that share a cell with it."""
    is_query = col("is_query")
    combined_df = queries_df.withColumn("is_query", lit(True)).unionByName(
        candidates_df.withColumn("is_query", lit(False))
    )
    block_counts_df = combined_df.groupBy("cell").agg(
        ceil(count_if(is_query) / _TILE_ROWS).alias("query_blocks"),
        ceil(count_if(~is_query) / _TILE_ROWS).alias("candidate_blocks"),
    )

    def explode_blocks(is_own_side: Column, block_count_col: str) -> Column:
        """Hash a row to one block on its own side, or replicate it to every block on the other side."""
        own_block = array(pmod(F.hash("id"), block_count_col))
        return explode(
            when(is_own_side, own_block).otherwise(
                sequence(lit(0), col(block_count_col) - 1)
            )
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _best_matches(tile, k)

    id_type = queries_df.schema["id"].dataType
    matches_df = (
        join_per_key(
            combined_df,
            block_counts_df.filter(all_positive("query_blocks", "candidate_blocks")),
            ["cell"],
        )
        .withColumn("query_block", explode_blocks(is_query, "query_blocks"))
        .withColumn("candidate_block", explode_blocks(~is_query, "candidate_blocks"))
        .groupBy("cell", "query_block", "candidate_block")
        .applyInArrow(search_tile, schema(id=id_type, match=id_type, similarity=DOUBLE))
    )
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "match")
    return matches_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _best_matches(tile: pa.Table, k: int) -> pa.Table:
    vectors = as_matrix(tile["vector"])
    owners = tile["owner"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    query_indices = np.flatnonzero(is_query)
    candidate_indices = np.flatnonzero(~is_query)
    scores = vectors[query_indices] @ vectors[candidate_indices].T
    scores[owners[query_indices, None] == owners[candidate_indices]] = -np.inf

    effective_k = min(k, len(candidate_indices))
    top_indices = (
        np.argpartition(scores, -effective_k)[:, -effective_k:]
        if effective_k
        else np.empty((len(query_indices), 0), int)
    )
    top_scores = np.take_along_axis(scores, top_indices, axis=1)
    rows, columns = np.nonzero(top_scores > -np.inf)
    return pa.table(
        {
            "id": tile["id"].take(query_indices[rows]),
            "match": tile["id"].take(candidate_indices[top_indices[rows, columns]]),
            "similarity": top_scores[rows, columns].clip(-1.0, 1.0),
        }
    )
