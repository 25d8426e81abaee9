"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each step computes a per-node minimum, using partial aggregation, followed by a join whose skewed
partitions Spark splits for high-degree nodes. A node's neighbours are never collected in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wickyard.llm.tables import aggregate_by_key
from wickyard.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` also has the columns `node` and `root` and is undirected. Self-loops, duplicates and nulls are ignored.
    """
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges = materialize(
        edges.filter(col("node") != col("root")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def with_component_id(df: DataFrame, node: Column, components: DataFrame) -> DataFrame:
    """Add `component_id`: the root of `node` in the result of `find_connected_components`, or the node itself."""
    joined = df.join(components, node == col("node"), "left")
    return joined.withColumn("component_id", coalesce("root", node)).drop(
        "node", "root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by_key(
        edges, "node", F.min("root").alias("smallest")
    ).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_by_key(edges, "node", F.min("root").alias("smallest"))
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(source.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return degrees.filter((col("is_larger") == 1) & (col("degree") > 1)).count() == 0
