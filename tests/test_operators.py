"""Tests for the generic operators against plain Python reference implementations on skewed data."""

import statistics
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when
from pyspark.sql.types import ArrayType

from tests.support.comparing import assert_same_rows, records
from tests.support.frames import create_df
from wickyard.operators.components import find_connected_components
from wickyard.operators.joins import join_per_key
from wickyard.operators.keys import assign_surrogate_keys
from wickyard.operators.median import exact_median
from wickyard.operators.neighbours import nearest_neighbours
from wickyard.operators.similarity import (
    choose_lsh_params,
    find_connecting_edges,
    find_similar_pairs,
)
from wickyard.operators.skew import SLICE, slice_hot_keys
from wickyard.operators.smoothing import Recurrence, with_recurrences
from wickyard.operators.versions import collapse_to_versions
from wickyard.operators.windows import RunningAggregate, with_lookback, with_running
from wickyard.schemas import DOUBLE, LONG, schema

SEQUENCE_SCHEMA = schema(key=LONG, index=LONG, value=LONG)
VECTOR_SCHEMA = schema(group=LONG, id=LONG, owner=LONG, vector=ArrayType(DOUBLE))


@pytest.fixture(scope="module")
def sequences():
    """Return a sequence for each key, with runs of repeated values. Key 0 is the hot key."""
    rng = Random(1)
    run_counts = {0: 2000, 1: 1, **dict.fromkeys(range(2, 40), 20)}
    return {
        key: [v for _ in range(runs) for v in [rng.randrange(3)] * rng.randint(1, 5)]
        for key, runs in run_counts.items()
    }


@pytest.fixture(scope="module")
def rows(spark, sequences):
    data = [
        {"key": key, "index": i, "value": v}
        for key, values in sequences.items()
        for i, v in enumerate(values)
    ]
    return create_df(spark, SEQUENCE_SCHEMA, Random(2).sample(data, len(data)))


def test_only_hot_key_is_split_into_balanced_slices(rows, sequences):
    sizes = Counter(
        (row["key"], row[SLICE])
        for row in records(slice_hot_keys(rows, ["key"], col("index")))
    )
    assert {key for key, slice_id in sizes if slice_id is not None} == {0}
    assert max(sizes.values()) < len(sequences[0]) / 4


def test_running_aggregates_carry_across_slices(rows, sequences):
    result_df = with_running(
        slice_hot_keys(rows, ["key"], col("index")),
        ["key"],
        ["index"],
        SLICE,
        total=RunningAggregate(F.sum, "value", inclusive=True),
        previous=RunningAggregate(F.max, "index"),
    )
    expected = (
        {
            "key": key,
            "index": index,
            "total": total,
            "previous": index - 1 if index else None,
        }
        for key, values in sequences.items()
        for index, total in enumerate(accumulate(values))
    )
    assert_same_rows(result_df.drop("value", SLICE), expected)


@pytest.mark.parametrize("slice_length", [7, 100])
def test_lookback_includes_rows_from_previous_slice(rows, sequences, slice_length):
    result_df = with_lookback(
        rows,
        ["key"],
        col("index"),
        7,
        slice_length,
        lambda w: {"value": F.sum("value").over(w.rangeBetween(-7, 0))},
    )
    expected = (
        {
            "key": key,
            "index": index,
            "value": sum(values[max(index - 7, 0) : index + 1]),
        }
        for key, values in sequences.items()
        for index in range(len(values))
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("slice_length", [1, 2, 50])
def test_versions_continue_across_slices(rows, sequences, slice_length):
    sliced_df = rows.withColumn(
        SLICE, when(col("key") < 5, floor(col("index") / slice_length))
    )
    expected = []
    for key, values in sequences.items():
        start = 0
        for version, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            validity = {
                "valid_from": start,
                "valid_to": end if end < len(values) else None,
            }
            expected.append(
                {
                    "key": key,
                    "version": version,
                    **validity,
                    "observations": end - start,
                    "value": value,
                }
            )
            start = end
    assert_same_rows(
        collapse_to_versions(sliced_df, ["key"], ["index"], ["value"], "index"),
        expected,
    )


@pytest.mark.parametrize("decay", [0.3, 0.93, 0.99])
def test_recurrence_matches_sequential_loop_over_long_history(spark, decay):
    addends = [1e20] + [0.0] * 4500 + [1.0, 2.0] * 2000
    input_df = create_df(
        spark,
        schema(key=LONG, index=LONG, x=DOUBLE),
        ({"key": 1, "index": i, "x": x} for i, x in enumerate(addends)),
    )
    result_df = with_recurrences(
        input_df, ["key"], "index", s=Recurrence(decay, col("x"))
    ).orderBy("index")
    expected = list(accumulate(addends, lambda acc, x: decay * acc + x))
    np.testing.assert_allclose(
        [row["s"] for row in records(result_df)], expected, rtol=1e-11, atol=1e-290
    )


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    existing_key = when(col("id") % 7 == 0, -col("id"))
    unkeyed_ids = [row_id for row_id in range(3000) if row_id % 7]
    expected = {
        **{row_id: -row_id for row_id in range(3000)},
        **{row_id: key for key, row_id in enumerate(unkeyed_ids, 11)},
    }
    for num_partitions in (1, 13):
        df = (
            spark.range(3000)
            .repartition(num_partitions)
            .withColumns({"key": existing_key, "tied": lit(0)})
        )
        keyed_df = assign_surrogate_keys(df, "key", ["tied", "id"], after=10)
        assert {row["id"]: row["key"] for row in records(keyed_df)} == expected


def test_median_is_exact(spark):
    rng = np.random.default_rng(3)
    groups = [
        rng.lognormal(size=size).round(digits)
        for size in (1, 2, 3, 4, 60_000, 60_001)
        for digits in (0, 9)
    ]
    df = create_df(
        spark,
        schema(key=LONG, x=DOUBLE),
        ({"key": key, "x": x} for key, xs in enumerate(groups) for x in xs),
    )
    medians = {
        row["key"]: row["median"]
        for row in records(exact_median(df.repartition(8), ["key"], "x"))
    }
    assert medians == {
        key: statistics.median(values) for key, values in enumerate(groups)
    }


def test_uses_skew_join_when_aggregate_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(200_000, numPartitions=8).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(1)
    )
    joined_df = join_per_key(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("coalesce", ["true", "false"], ids=["one_task", "many_tasks"])
def test_connected_components_handle_long_chains_and_large_stars(
    spark, configure, coalesce
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    chain = [(node, node + 1) for node in range(299)]
    star = [(500, node) for node in range(300, 600)]
    edges_df = create_df(
        spark,
        schema(source=LONG, target=LONG),
        ({"source": a, "target": b} for a, b in chain + star),
    )
    members_df = spark.range(601).select(
        col("id").alias("member"), col("id").alias("node")
    )
    groups = Counter(
        (row["leader"], row["group_size"])
        for row in records(find_connected_components(members_df, edges_df))
    )
    assert groups == {(0, 300): 300, (300, 300): 300, (600, 1): 1}


def make_unit_vectors(count: int, dimensions: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(num_clusters, dimensions))[
        rng.integers(num_clusters, size=count)
    ]
    vectors += rng.normal(scale=0.8, size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_vector_df(spark, vectors, owners=None):
    owners = np.arange(len(vectors)) if owners is None else owners
    return create_df(
        spark,
        VECTOR_SCHEMA,
        (
            {"group": 1, "id": i, "owner": owners[i], "vector": list(v)}
            for i, v in enumerate(vectors)
        ),
    )


def brute_force_similar_pairs(vectors: np.ndarray) -> set[tuple[int, int]]:
    return set(zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.7, 1))))


def test_blockwise_search_finds_each_similar_pair_once(spark):
    vectors = make_unit_vectors(500, 40, 30)
    pairs = records(
        find_similar_pairs(
            create_vector_df(spark, vectors), ["group"], 0.7, block_rows=64
        )
    )
    assert sorted((row["source"], row["target"]) for row in pairs) == sorted(
        brute_force_similar_pairs(vectors)
    )
    assert all(
        row["similarity"]
        == pytest.approx(vectors[row["source"]] @ vectors[row["target"]])
        for row in pairs
    )


def test_lsh_has_high_recall_and_no_false_positives(spark):
    vectors = make_unit_vectors(3000, 40, 200)
    assert choose_lsh_params(len(vectors), 0.7, 0.02, 64)[0] > 0
    pairs_df = find_similar_pairs(
        create_vector_df(spark, vectors), ["group"], 0.7, miss_rate=0.02, block_rows=64
    )
    actual = [(row["source"], row["target"]) for row in records(pairs_df)]
    expected = brute_force_similar_pairs(vectors)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("copies, block_rows", [(0, 200), (300, 32)])
def test_connecting_edges_yield_same_components_as_all_similar_pairs(
    spark, copies, block_rows
):
    vectors = make_unit_vectors(500, 40, 10)
    vectors[:copies] = vectors[0]
    edge_rows = records(
        find_connecting_edges(
            create_vector_df(spark, vectors), ["group"], 0.7, block_rows=block_rows
        )
    )

    def find_components(edges):
        components = {node: frozenset([node]) for node in range(len(vectors))}
        for source, target in edges:
            components.update(
                dict.fromkeys(merged := components[source] | components[target], merged)
            )
        return set(components.values())

    assert find_components(
        (row["source"], row["target"]) for row in edge_rows
    ) == find_components(brute_force_similar_pairs(vectors))
    assert len(edge_rows) < len(brute_force_similar_pairs(vectors))


def test_indexed_neighbours_meet_recall_target_with_owner_skew_and_duplicates(spark):
    vectors = make_unit_vectors(6000, 24, 3000)
    vectors[4000:] = vectors[4000]
    owners = np.where(np.arange(6000) % 3 == 0, 0, np.arange(6000) // 10)
    matches = records(
        nearest_neighbours(create_vector_df(spark, vectors, owners), 5, cell_rows=100)
    )

    scores = np.where(owners[:, None] == owners, -np.inf, vectors @ vectors.T)
    fifth_best = np.partition(scores, -5)[:, -5]
    assert (
        len({(row["id"], row["match"]) for row in matches})
        == len(matches)
        == 5 * len(vectors)
    )
    assert all(
        abs(row["similarity"] - scores[row["id"], row["match"]]) < 1e-12
        for row in matches
    )
    assert (
        np.mean([row["similarity"] >= fifth_best[row["id"]] - 1e-12 for row in matches])
        >= 0.88
    )


def test_falls_back_to_exact_search_with_too_few_candidates_from_other_owners(spark):
    owners = (np.arange(900) < 3).astype(int)
    matches = records(
        nearest_neighbours(
            create_vector_df(spark, make_unit_vectors(900, 24, 50), owners),
            5,
            cell_rows=50,
        )
    )
    assert Counter(row["id"] for row in matches) == {
        index: 5 if owner else 3 for index, owner in enumerate(owners)
    }
