"""Synthetic test data, reference implementations and test helpers."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickyard.sources.tables import create_local_dataframe

_SYLLABLES = "an be co di en fa go hi lo mu na or pe ra si tu ve".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two  words and more  x \u0085y\x1cz",
    "ÉTÉ été İ ΟΔΟΣ. 你好 🙂 é ́ \x00 it's I'll ''ve ...,. <|endoftext|> 12.5,7\n\n\n end \n",
    "a" * 30_000,
    "1" * 30_000,
    "again and " * 300,
    generate_text(30_000, 1),
    generate_text(60, 2),
]
# Includes an exact duplicate row, a duplicate ID with different texts, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, generate_text(40, 3)),
    (50, generate_text(40, 3)),
    (51, "left"),
    (51, "right"),
    (None, "no id"),
]


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_local_dataframe(spark, StructType.fromDDL(schema), rows).repartition(
        2
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
