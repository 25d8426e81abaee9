"""Tests for connected components and text and embedding near-duplicate detection against brute-force references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from duckdb import connect

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_df,
    split_lowercase_words,
    generate_text,
    reference_connected_components,
    split_words,
)
from wickyard.llm import embedding_duplicates, near_duplicates
from wickyard.llm.components import find_connected_components
from wickyard.llm.embedding_duplicates import (
    PStableLsh,
    collision_probability,
    embedding_duplicate_groups,
)
from wickyard.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wickyard.llm.queries import near_duplicate_documents, near_duplicate_embeddings
from wickyard.llm.shingles import MinHash
from wickyard.sql_files import get_query_sql

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicate_groups(rows, shingle_size: int) -> Counter:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [
        (doc_id, build_shingles(split_lowercase_words(text))) for doc_id, text in rows
    ]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    roots = reference_connected_components(dict(sets_with_id), edges)
    return Counter(
        (doc_id, len(shingles), roots.get(doc_id), doc_id == roots.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_finds_connected_components_in_chains_hubs_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((999, leaf) for leaf in range(500, 600)),
        *((rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)),
        (-5, -7),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        create_df(
            spark,
            [*edges, *edges[:5], (1, None), (700, 700)],
            "node bigint, root bigint",
        )
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(shingle_words=1, bands=200)
    words = [f"w{i}" for i in range(1000)]
    shingle_sets = minhash.shingle_sets(
        pa.array([" ".join(words[:800]), " ".join(words[200:])])
    )
    left, right = minhash.signatures(*shingle_sets)
    assert (left == right).mean() == pytest.approx(0.6, abs=0.05)


@pytest.mark.parametrize("block_weight", [1_000_000, 12_000])
def test_finds_near_threshold_duplicates_in_large_buckets(spark, block_weight):
    rng = random.Random(1)
    passage = generate_text(150, 0)
    chain = [generate_text(120, 1)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    threshold_texts = [
        " ".join(f"w{i}" for i in range(length)) for length in (44, 54, 67)
    ]
    texts = [
        *(apply_random_edits(passage, rng.randint(1, 5), rng) for _ in range(90)),
        *(
            generate_text(100, 2) + generate_text(rng.randint(8, 50), 10 + i)
            for i in range(60)
        ),
        *[chain[5].upper()] * 80,
        *chain,
        *threshold_texts,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    groups_df = find_near_duplicate_groups(
        create_df(spark, rows), block_weight=block_weight
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        rows, 5
    )


def test_large_group_avoids_exhaustive_search_when_bucket_leader_is_not_a_member(
    spark, monkeypatch
):
    rng = random.Random(2)
    passage = generate_text(400, 0)
    row_counts = []
    original_merge = near_duplicates._merge_in_tiles

    def merge_spy(shingle_sets, assignments_df, minhash):
        row_counts.append(assignments_df.count())
        return original_merge(shingle_sets, assignments_df, minhash)

    monkeypatch.setattr(near_duplicates, "_merge_in_tiles", merge_spy)
    texts = [
        passage + generate_text(130, 1),
        *(apply_random_edits(passage, 1, rng) for _ in range(1000)),
    ]
    groups_df = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)), block_weight=100_000
    )
    assert Counter(row.component_id for row in groups_df.collect()) == {0: 1, 1: 1000}
    assert sum(row_counts) < 2.1 * len(texts)


def test_edge_case_groups_match_brute_force(odd_docs):
    assert Counter(
        map(tuple, find_near_duplicate_groups(odd_docs).collect())
    ) == brute_force_duplicate_groups(EDGE_CASE_ROWS, 5)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {doc_id for doc_id, _ in EDGE_CASE_ROWS} - {4}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).collect() == []
    assert (
        embedding_duplicate_groups(create_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )


def test_lsh_collision_rate_matches_theoretical_probability():
    lsh = PStableLsh(width=1.0, projections=1, tables=20_000)
    angle = 2 * np.arcsin(0.1)
    left, right = lsh.buckets(
        np.array([[1, 0], [np.cos(angle), np.sin(angle)]]), np.zeros(2, np.int64)
    )
    assert (left == right).mean() == pytest.approx(collision_probability(5), abs=0.01)


@pytest.mark.parametrize("block_vectors", [1024, 40])
def test_similar_vector_pairs_are_counted_once(spark, configure, block_vectors):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(43, 32)), [150, 30, 2, *[1] * 40], axis=0)
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.05, 0.2, (len(centroids), 1)
    )
    vectors = rng.permutation([*vectors, *[vectors[0]] * 50, 3 * vectors[160]])
    labels = rng.integers(0, 2, len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = create_df(
        spark, zip(roots, vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    actual = sorted(
        map(
            tuple,
            embedding_duplicate_groups(
                vectors_df, block_vectors=block_vectors
            ).collect(),
        )
    )
    assert actual == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_tight_cluster_is_compared_once_across_lsh_tables(spark, monkeypatch):
    row_counts = []
    original_compare = embedding_duplicates._compare_tiles

    def compare_spy(assignments_df, min_cosine):
        row_counts.append(assignments_df.count())
        return original_compare(assignments_df, min_cosine)

    monkeypatch.setattr(embedding_duplicates, "_compare_tiles", compare_spy)
    vectors = 1 + 1e-9 * np.random.default_rng(0).normal(size=(200, 16))
    groups_df = embedding_duplicate_groups(
        create_df(
            spark,
            [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
            VECTOR_SCHEMA,
        )
    )
    assert {(row.n_links, row.component_id) for row in groups_df.collect()} == {
        (199, 0)
    } and row_counts == [200]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)),
        *[
            (20, [1.0, 2.0], None),
            (21, [1.0, 2.0], None),
            (22, [1.0, 2.0], 2),
            (23, [1.0, 2.0, 0.0], 1),
        ],
        *[
            (None, [1.0, 2.0], 1),
            (30, [1e-200, 2e-200], 1),
            (31, [1e200, 2.1e200], 1),
            (31, [1e200, 2.1e200], 1),
        ],
    ]
    groups_df = embedding_duplicate_groups(
        create_df(spark, rows, VECTOR_SCHEMA).selectExpr(
            "*", "'mine' unit", "'mine' row"
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, 23, None)
    ]
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        [*singletons, (30, 2, 30, True), *[(31, 2, 30, False)] * 2]
    )


@pytest.mark.parametrize("query", [near_duplicate_documents, near_duplicate_embeddings])
def test_queries_match_reference_sql(spark, medium_dir, query):
    with connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_query_sql(query)).fetchall()
    assert sorted(map(tuple, query(spark, medium_dir).collect())) == sorted(expected)
