"""Shared data fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.made_up import EDGE_CASE_ROWS, create_df


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Return `EDGE_CASE_ROWS` with extra columns whose names collide with those the operators use."""
    colliding_columns = (
        "row",
        "kept",
        "score",
        "words",
        "level",
        "spans",
        "start",
        "piece",
        "leader",
        "n_words",
        "text_hash",
    )
    return create_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*",
        "CAST(NULL AS string) lang",
        *(f"'mine' {name}" for name in colliding_columns),
    )


@pytest.fixture(scope="session")
def sample_docs(medium_dir) -> dict[int, str]:
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_quality(medium_dir) -> dict[int, int]:
    table = pq.read_table(f"{medium_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))
