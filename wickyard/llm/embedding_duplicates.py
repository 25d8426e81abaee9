"""Near-duplicate embedding detection using p-stable LSH (Datar et al., 2004) and exact cosine similarity.

Unit vectors with cosine similarity c have Euclidean distance sqrt(2 - 2c). In each hash table, a vector's
bucket is a tuple of randomly shifted, quantized Gaussian projections. Identical vectors are deduplicated
first. Buckets are compared in tiles of bounded size, which emit a count and at most one edge per vector
instead of every pair. A pair is counted only in the first table where it collides, so a bucket with the
same members as an earlier one is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, erf, exp, log, pi, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from wickyard.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    splitmix64_hash,
)
from wickyard.llm.components import find_connected_components, with_component_id
from wickyard.llm.tiles import TILE_KEY, replicate_to_tiles, map_tiles
from wickyard.operators.components import label_local_components
from wickyard.scratch import materialize
from wickyard.session import ship_task_code, enable_skew_join_optimization

# Quantization width, as a multiple of the maximum distance between matching vectors.
_CELL_WIDTHS = 5
_FALSE_POSITIVES_PER_BUCKET = 0.1
_VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class PStableLsh:
    """LSH with `tables` hash tables, each using `projections` projections quantized into cells of size `width`."""

    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def for_search(cls, min_cosine: float, n_vectors: int, miss_rate: float) -> Self:
        """Choose enough projections to separate `n_vectors` orthogonal vectors and enough tables for `miss_rate`."""
        width = _CELL_WIDTHS * sqrt(max(2 - 2 * min_cosine, 1e-12))
        false_positive_rate = _FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1)
        projections = ceil(
            log(false_positive_rate) / log(collision_probability(width / sqrt(2)))
        )
        return cls(
            width,
            projections,
            ceil(
                log(miss_rate)
                / log(1 - collision_probability(_CELL_WIDTHS) ** projections)
            ),
        )

    def buckets(self, unit_vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return a bucket id per vector and table, hashing the group, dimension, table and quantized projections."""
        rng, (_, dimensions) = np.random.default_rng(self.seed), unit_vectors.shape
        table_salts = splitmix64_hash(
            np.arange(self.tables, dtype=np.uint64) + (dimensions << 32)
        )
        buckets = groups.view(np.uint64)[:, None] ^ table_salts
        for _ in range(self.projections):
            projected = unit_vectors @ rng.standard_normal((dimensions, self.tables))
            cells = np.floor(projected / self.width + rng.random(self.tables)).astype(
                np.int64
            )
            buckets = splitmix64_hash(buckets + cells.view(np.uint64))
        return buckets.view(np.int64)


def collision_probability(width_ratio: float) -> float:
    """Return the probability that two points collide in one projection, given cell width over their distance."""
    return erf(width_ratio / sqrt(2)) - sqrt(2 / pi) / width_ratio * (
        1 - exp(-(width_ratio**2) / 2)
    )


def embedding_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-5,
    block_vectors: int = 1024,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest id in its component) and `kept` for each row.

    Rows are linked if they share a `label` and the double-precision cosine similarity of their `embedding`s is at
    least `min_cosine`. At any input size, a pair exactly at the threshold is missed with probability `miss_rate`,
    and more similar pairs less often. Rows are never linked if the label is null or the vector is null, empty,
    zero or has a null or non-finite element, and neither are vectors of different dimensions. A row with a null id
    is kept, unlinked, with a null `component_id`. Duplicate rows count as separate vectors. Other columns are
    ignored, and empty input gives empty output.
    """
    ship_task_code()
    enable_skew_join_optimization(vectors.sparkSession)
    embedding = col("embedding").cast("array<double>")
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = has_id_and_label & is_finite & exists(embedding, lambda x: x != 0)
    cleaned = vectors.select(
        col("vec_id").cast("long"),
        xxhash64("label").alias("group"),
        when(is_valid, embedding).otherwise(array()).alias("embedding"),
    )
    max_group_size = cleaned.groupBy("group").count().agg(F.max("count")).first()[0]
    lsh = PStableLsh.for_search(min_cosine, max_group_size or 0, miss_rate)
    hashed = materialize(_hash_vectors(cleaned, lsh))

    by_fingerprint = hashed.filter(col("unit").isNotNull()).groupBy("fingerprint")
    exact_groups = materialize(
        by_fingerprint.agg(
            F.min("vec_id").alias("first_id"),
            F.min("row").alias("row"),
            count("*").alias("copies"),
        )
    )
    deduplicated = hashed.select("row", "group", "unit", "buckets").join(
        exact_groups.drop("fingerprint"), "row"
    )
    bucketed = deduplicated.select(
        "row", posexplode("buckets").alias("table", "bucket")
    )
    n_blocks = F.ceil(col("size") / block_vectors)
    blocked = bucketed.join(_distinct_buckets(bucketed), "bucket").withColumn(
        "block", pmod(xxhash64("row"), n_blocks)
    )
    members = blocked.join(deduplicated, "row").withColumn(
        "buckets", F.slice("buckets", 1, col("table"))
    )
    matches = materialize(
        _compare_tiles(replicate_to_tiles(members, n_blocks, n_blocks), min_cosine)
    )

    link_counts = matches.groupBy("row").agg(F.sum("links").alias("links"))
    linked = hashed.select("vec_id", "fingerprint").join(
        exact_groups.join(link_counts, "row", "left"), "fingerprint", "left"
    )
    components = find_connected_components(
        matches.select("node", "root").union(linked.select("vec_id", "first_id"))
    )
    return with_component_id(
        linked.fillna({"links": 0, "copies": 1}), col("vec_id"), components
    ).select(
        "vec_id",
        (col("links") + col("copies") - 1).alias("n_links"),
        "component_id",
        expr("vec_id <=> component_id").alias("kept"),
    )


def _hash_vectors(vectors: DataFrame, lsh: PStableLsh) -> DataFrame:
    """Compute each row's unit vector, LSH buckets and (vector, group) fingerprint; all null for an empty vector."""
    output_types = {
        "fingerprint": pa.binary(),
        "unit": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }

    def hash_batch(batch: pa.RecordBatch, dim: int) -> list[pa.Array]:
        if not dim:
            return [pa.nulls(len(batch), dtype) for dtype in output_types.values()]
        unit_vectors = batch["embedding"].flatten().to_numpy().reshape(-1, dim)
        offsets = np.arange(len(batch) + 1)
        # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
        unit_vectors = np.ldexp(
            unit_vectors, -np.frexp(np.abs(unit_vectors).max(axis=1, keepdims=True))[1]
        )
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        groups = batch["group"].to_numpy()
        fingerprints = map(
            xxhash.xxh3_128_digest,
            np.column_stack([unit_vectors.view(np.int64), groups]),
        )
        buckets = pa.ListArray.from_arrays(
            lsh.tables * offsets, lsh.buckets(unit_vectors, groups).ravel()
        )
        return [
            pa.array(fingerprints, pa.binary()),
            to_binary_array(unit_vectors, dim * offsets),
            buckets,
        ]

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims).tolist():
                for chunk in pa.table(batch.filter(dims == dim)).to_batches(
                    _VECTOR_BATCH_SIZE
                ):
                    yield pa.record_batch(
                        [*chunk.columns[:2], *hash_batch(chunk, dim)],
                        ["vec_id", "group", *output_types],
                    )

    schema = "vec_id bigint, group bigint, fingerprint binary, unit binary, buckets array<bigint>"
    return vectors.mapInArrow(hash_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _distinct_buckets(bucketed: DataFrame) -> DataFrame:
    """Return each multi-vector `bucket` and its `size`, deduplicated by membership, keeping the earliest table's."""
    members_hash = bit_xor(xxhash64("row")).alias("members")
    buckets = (
        bucketed.groupBy("bucket", "table")
        .agg(count("*").alias("size"), members_hash)
        .filter("size > 1")
    )
    return (
        buckets.groupBy("members", "size")
        .agg(min_by("bucket", "table").alias("bucket"))
        .drop("members")
    )


def _compare_tiles(seated: DataFrame, min_cosine: float) -> DataFrame:
    """For each vector with new links in a tile, return their count and an edge to its local component's smallest id.

    `seated` holds the vectors replicated to tiles, each with its `buckets` in the tables before the tile's table.
    """

    def compare_batch(tiles: pa.RecordBatch, tile_offsets: list[int]) -> pa.RecordBatch:
        blocks, low_blocks, high_blocks, tables = (
            tiles[name].to_numpy() for name in ("block", *TILE_KEY, "table")
        )
        ids = tiles["first_id"].to_numpy()
        copies = tiles["copies"].to_numpy()
        flat_vectors, vector_offsets = from_binary_array(tiles["unit"], np.float64)
        buckets = tiles["buckets"].flatten().to_numpy()
        bucket_offsets = lengths_to_offsets(tables)
        n_links = np.zeros(len(tiles), np.int64)
        roots = ids.copy()
        for start, end in pairwise(tile_offsets):
            order = np.argsort(ids[start:end])
            rows, size = start + order, end - start
            unit_vectors = flat_vectors[
                vector_offsets[start] : vector_offsets[end]
            ].reshape(size, -1)[order]
            block_rows = (
                np.flatnonzero(blocks[rows] == side[start])
                for side in (low_blocks, high_blocks)
            )
            earlier_buckets = buckets[
                bucket_offsets[start] : bucket_offsets[end]
            ].reshape(size, tables[start])[order]
            left, right = _find_new_similar_pairs(
                unit_vectors, *block_rows, earlier_buckets, min_cosine
            )
            if len(left):
                n_links[rows] = np.bincount(
                    np.append(left, right), copies[rows][np.append(right, left)], size
                )
                roots[rows] = ids[rows][label_local_components(size, left, right)]
        return pa.record_batch(
            {"row": tiles["row"], "links": n_links, "node": ids, "root": roots}
        ).filter(n_links > 0)

    bucket_key = "group", "table", "bucket"
    return map_tiles(
        seated,
        bucket_key,
        compare_batch,
        "row bigint, links bigint, node bigint, root bigint",
    )


def _find_new_similar_pairs(
    unit_vectors: np.ndarray,
    low_idx: np.ndarray,
    high_idx: np.ndarray,
    earlier_buckets: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return similar pairs across two blocks, or within one passed twice, that did not collide in an earlier table."""
    left, right = np.nonzero(
        unit_vectors[low_idx] @ unit_vectors[high_idx].T >= min_cosine
    )
    dedup_mask = left < right if np.array_equal(low_idx, high_idx) else slice(None)
    left = low_idx[left[dedup_mask]]
    right = high_idx[right[dedup_mask]]
    for buckets in earlier_buckets.T:
        if not len(left):
            break
        is_new = buckets[left] != buckets[right]
        left, right = left[is_new], right[is_new]
    return left, right
