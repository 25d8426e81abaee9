"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration labels every node with the lowest-hash node connected to it within any one task, then
relabels the edges to match. Even if tasks see only individual edges, every component, including a
long chain, shrinks by a constant factor per iteration. Convergence is faster when a task sees more
of a component.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from wickyard.operators.joins import join_per_key
from wickyard.schemas import TEXT, schema
from wickyard.scratch import materialize
from wickyard.session import ship_task_code, enable_skew_join_optimization

# Limits the edges a task holds in memory: one million with Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def find_connected_components(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the component's smallest member (`leader`) and member count (`group_size`) to each `member`.

    Each member belongs to a `node` with a string or numeric id; a node may have zero or more
    members. `edges_df` connects nodes through its `source` and `target` columns.
    """
    labelled_df = members_df.withColumn("label", col("node").cast(TEXT))
    for mapping_df in _contract_edges(
        edges_df.select(col("source").cast(TEXT), col("target").cast(TEXT))
    ):
        labelled_df = _relabel(labelled_df, "label", mapping_df)
    components_df = labelled_df.groupBy("label").agg(
        F.min("member").alias("leader"), F.count("*").alias("group_size")
    )
    return join_per_key(labelled_df, components_df, ["label"]).drop("label")


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its component, in memory within one task."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _contract_edges(edges_df: DataFrame) -> Iterator[DataFrame]:
    """Yield one mapping from `node` to `merged` per iteration until no edges remain."""
    ship_task_code()
    enable_skew_join_optimization(edges_df.sparkSession)
    min_node = least("source", "target")
    max_node = greatest("source", "target")
    for seed in map(lit, count()):
        edges_df = materialize(
            edges_df.filter(min_node != max_node)
            .select(min_node.alias("source"), max_node.alias("target"))
            .distinct()
        )
        if edges_df.isEmpty():
            return
        endpoints_df = edges_df.select(
            array("source", "target").alias("nodes"),
            array(xxhash64(seed, "source"), xxhash64(seed, "target")).alias("hashes"),
        )
        mapping_df = materialize(
            endpoints_df.mapInArrow(_propose_labels, schema(node=TEXT, name=TEXT))
            .groupBy("node")
            .agg(min_by("name", xxhash64(seed, "name")).alias("merged"))
        )
        yield mapping_df
        edges_df = _relabel(
            _relabel(edges_df, "source", mapping_df), "target", mapping_df
        )


def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints, hashes = (
            column.combine_chunks().flatten()
            for column in pa.Table.from_batches(chunk).columns
        )
        hash_order = np.argsort(hashes.to_numpy())
        # Dictionary encoding assigns indices in order of appearance, so the lowest index has the lowest hash.
        encoded = endpoints.take(hash_order).dictionary_encode()
        node_indices = np.empty(len(endpoints), dtype=int)
        node_indices[hash_order] = encoded.indices.to_numpy()
        nodes = encoded.dictionary
        labels = label_local_components(
            len(nodes), node_indices[0::2], node_indices[1::2]
        )
        yield pa.record_batch({"node": nodes, "name": nodes.take(labels)})


def _relabel(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        mapping_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn(node_col, coalesce("merged", node_col)).drop("merged")
