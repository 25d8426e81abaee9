"""Group near-duplicate texts using MinHash LSH, match verification and connected components.

Candidate pairs are never materialized. Documents that share a bucket are compared in tiles of bounded
size, and each tile emits only the components it merges:

1. Documents with identical shingle sets are deduplicated to the one with the lowest id.
2. The lowest id in a bucket is its leader. Each document is compared with its lowest leader and with one
   tile's worth of that leader's other followers. This resolves a typical group in linear time.
3. Buckets that still span multiple components are searched exhaustively, so no match is missed. The search
   skips only documents with too many unshared shingles to match, and pairs within the largest component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from wickyard.llm.batches import (
    to_binary_array,
    prepare_text_tasks,
    get_byte_buffer,
    segment_sums,
    splitmix64_hash,
    slice_batches,
)
from wickyard.llm.components import find_connected_components, with_component_id
from wickyard.llm.shingles import MinHash, merge_linked_components
from wickyard.llm.tables import (
    select_id_and_text,
    broadcast_if_small,
    aggregate_by_key,
    unique_column_name,
)
from wickyard.llm.tiles import TILE_KEY, replicate_to_tiles
from wickyard.scratch import materialize

# Fixed overhead added to each document's shingle count. This also bounds the number of documents per block.
_DOCUMENT_WEIGHT = 1000


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_weight: int = 1_000_000
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in its group) and `kept` for each row.

    Texts are ASCII-lowercased and processed in full. A text that is null or has no words has no shingles and
    never matches. Rows with a null id never match either, and are kept with a null component. Rows sharing an
    id count as one document and get the same component. Other columns are ignored, and empty input returns
    no rows. `block_weight` bounds the shingles per block (half a tile) and does not affect the result.
    """
    prepare_text_tasks(docs.sparkSession)
    texts = select_id_and_text(docs)
    sketches = materialize(_compute_sketches(texts, minhash))
    eligible = sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    leaders = _find_shared_keys(eligible, "fingerprint")
    duplicates = materialize(
        eligible.select("doc_id", "fingerprint")
        .join(leaders, "fingerprint")
        .filter("doc_id > leader")
    )

    deduplicated = eligible.join(duplicates, ["doc_id", "fingerprint"], "left_anti")
    doc_buckets = deduplicated.select("doc_id", explode("buckets").alias("bucket"))
    members = materialize(
        doc_buckets.join(_find_shared_keys(doc_buckets, "bucket"), "bucket")
    )
    doc_leaders = broadcast_if_small(
        members.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    )
    sets = materialize(_build_shingle_sets(texts.join(doc_leaders, "doc_id"), minhash))

    edges = _merge_in_tiles(sets, _assign_leader_blocks(sets, block_weight), minhash)
    components = find_connected_components(
        edges.union(duplicates.select("doc_id", "leader"))
    )
    unresolved = _find_unresolved_sets(
        with_component_id(members, col("doc_id"), components), sets, minhash.min_percent
    )
    merged_components = find_connected_components(
        _merge_in_tiles(
            sets, _assign_cross_component_tiles(unresolved, block_weight), minhash
        )
    )

    first_pass = with_component_id(
        sketches.select("doc_id", "n_shingles"), col("doc_id"), components
    )
    final = with_component_id(
        first_pass.withColumnRenamed("component_id", "settled"),
        col("settled"),
        merged_components,
    )
    return final.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the lowest id in each group from `find_near_duplicate_groups`.

    If several rows share that id, the one with the lowest hash is kept. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, minhash).filter(col("doc_id").isNotNull())
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_rows = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    tied_rows = docs.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    row = struct(*(docs[f"`{column}`"] for column in docs.columns))
    row_col = unique_column_name(docs, "row")
    deduplicated = tied_rows.groupBy("doc_id").agg(
        min_by(row, xxhash64(to_json(row))).alias(row_col)
    )
    return deduplicated.select(f"{row_col}.*").unionByName(unique_rows)


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the `key` values shared by multiple documents, with the lowest `doc_id` as `leader`."""
    id_ranges = aggregate_by_key(
        df, key, F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter("leader < last").drop("last")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            fingerprints = np.column_stack(
                [
                    segment_sums(shingles, offsets),
                    segment_sums(splitmix64_hash(shingles), offsets),
                ]
            )
            buckets = minhash.buckets(minhash.signatures(shingles, offsets))
            row_indices = np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": to_binary_array(fingerprints, 2 * row_indices),
                    "buckets": pa.ListArray.from_arrays(
                        minhash.bands * row_indices, buckets.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )


def _build_shingle_sets(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Recompute shingle sets for the candidates. Shingles are larger than their text, so only these are stored."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            signatures = minhash.signatures(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "leader": batch["leader"],
                    "size": np.diff(offsets),
                    "signature": to_binary_array(
                        signatures, signatures.shape[1] * np.arange(len(offsets))
                    ),
                    "shingles": pa.ListArray.from_arrays(
                        offsets, shingles.view(np.int64)
                    ),
                }
            )

    schema = "doc_id bigint, leader bigint, size bigint, signature binary, shingles array<bigint>"
    sets = candidates.mapInArrow(shingle_batches, schema).filter("size > 0")
    return sets.withColumn("set_id", monotonically_increasing_id())


def _total_weight() -> Column:
    return F.sum(col("size") + _DOCUMENT_WEIGHT)


def _assign_leader_blocks(sets: DataFrame, block_weight: int) -> DataFrame:
    """Hash each follower into up to two of its leader's blocks, and replicate the leader to all of them.

    The overlap connects the blocks of a large group even if the leader turns out not to belong to that group.
    """
    block_counts = aggregate_by_key(
        sets, "leader", ceil(2 * _total_weight() / block_weight).alias("blocks")
    )
    columns = "set_id", "leader", col("doc_id").alias("component_id")
    followers = sets.filter("doc_id != leader").join(block_counts, "leader")
    leaders = sets.drop("leader").join(block_counts, col("doc_id") == col("leader"))
    block_ids = array_distinct(
        array(*(pmod(xxhash64("doc_id", lit(salt)), "blocks") for salt in (0, 1)))
    )
    assignments = followers.select(*columns, explode(block_ids).alias("block")).union(
        leaders.select(
            *columns, explode(sequence(lit(0).cast("long"), col("blocks") - 1))
        )
    )
    return assignments.withColumns(dict.fromkeys(TILE_KEY, col("block")))


def _find_unresolved_sets(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the sets in multi-component buckets, per leader, excluding those sharing too few shingles to match."""
    mixed = aggregate_by_key(
        members,
        "bucket",
        (F.min("component_id") < F.max("component_id")).alias("mixed"),
    ).filter("mixed")
    mixed_members = materialize(
        members.join(mixed, "bucket")
        .select("leader", "doc_id", "component_id")
        .distinct()
    )
    candidates = sets.drop("leader").join(
        broadcast_if_small(mixed_members.select("doc_id").distinct()), "doc_id"
    )
    unshared = (
        candidates.select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(count("*").alias("unshared"))
    )
    set_stats = (
        candidates.select("doc_id", "set_id", "size")
        .join(unshared, "set_id", "left")
        .fillna(0, "unshared")
    )
    eligible = set_stats.filter(
        100 * (col("size") - col("unshared")) >= min_percent * col("size")
    )
    return materialize(mixed_members.join(eligible, "doc_id"))


def _assign_cross_component_tiles(
    unresolved: DataFrame, block_weight: int
) -> DataFrame:
    """Assign tiles so that, per leader, each set outside the largest component is compared with every other set."""
    weights = unresolved.groupBy("leader", "component_id").agg(
        _total_weight().alias("weight")
    )
    block_counts = aggregate_by_key(
        weights,
        "leader",
        F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        ceil(F.max("weight") / block_weight).alias("inner_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer_blocks"),
    )
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    doc_hash = xxhash64("doc_id")
    in_largest = col("component_id") == col("largest")
    block = when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    assignments = unresolved.join(
        block_counts.filter(n_outer > 0), "leader"
    ).withColumn("block", block)
    return replicate_to_tiles(assignments, n_inner + n_outer, n_outer)


def _merge_in_tiles(sets: DataFrame, seats: DataFrame, minhash: MinHash) -> DataFrame:
    """Merge components within the tiles assigned by `seats`, returning edges from each to its lowest merged id."""
    min_percent = minhash.min_percent
    min_agreement = minhash.least_agreement()

    def merge_tile(tile: pa.Table) -> pa.Table:
        labels, blocks, low, high = (
            tile[name].to_numpy() for name in ("component_id", "block", *TILE_KEY)
        )
        signatures = (
            get_byte_buffer(tile["signature"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(len(tile), -1)
        )
        shingles = tile["shingles"].combine_chunks()
        query_indices = np.flatnonzero(blocks == low)
        merged = merge_linked_components(
            shingles,
            signatures,
            labels,
            query_indices,
            blocks == high,
            min_percent,
            min_agreement,
        )
        nodes, row_indices = np.unique(labels, return_index=True)
        return pa.table({"node": nodes, "root": merged[row_indices]}).filter(
            nodes != merged[row_indices]
        )

    seats = broadcast_if_small(
        seats.select("set_id", "leader", "component_id", "block", *TILE_KEY)
    )
    tiled_sets = sets.select("set_id", "signature", "shingles").join(seats, "set_id")
    return tiled_sets.groupBy("leader", *TILE_KEY).applyInArrow(
        merge_tile, "node bigint, root bigint"
    )
