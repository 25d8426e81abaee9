"""Detect PII by bootstrapping from seeds (after Agichtein and Gravano, 2000), using only Spark SQL functions.

Seeds are entities identifiable by format alone, such as a card number that passes the Luhn check. Patterns
are the context words around each mention of a seed or candidate identifier. In the bipartite graph of patterns
and distinct instances, a pattern's confidence for a kind is based on the fraction of its instances known to be
of that kind. That confidence propagates to its unlabeled instances, which then support further patterns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    sha2,
    sort_array,
    sqrt,
    struct,
)

from wickyard.llm.pii_spans import (
    SPANS_TYPE,
    find_all_mentions,
    may_contain_identifier,
    redact,
    seed_spans,
    span,
)
from wickyard.llm.tables import (
    broadcast_if_small,
    aggregate_by_key,
    text_or_empty,
    unique_column_name,
)
from wickyard.scratch import materialize

_WORDS_BEFORE = r"(?<!\p{L})(?:\p{L}++\P{L}{0,4}){%d}\z"
_WORD_AFTER = r"^\P{L}{0,4}\p{L}+"


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.6, max_rounds: int = 4
) -> DataFrame:
    """Scan each text in full and add `seed_spans` and `spans` (seed and discovered spans, sorted by position).

    Null or empty text has no spans. Spans depend only on the text, so duplicate rows get the same spans and other
    columns may be null. Duplicate texts do not increase confidence. Existing columns with either name are replaced.
    """
    return _with_spans(
        docs.drop("seed_spans", "spans"),
        "seed_spans",
        "spans",
        min_confidence,
        max_rounds,
    )


def redact_personal_data(
    docs: DataFrame, min_confidence: float = 0.6, max_rounds: int = 4
) -> DataFrame:
    """Replace each span of `text` detected by `find_personal_data` with a tag. Null text stays null."""
    seeds_col = unique_column_name(docs, "seed_spans")
    spans_col = unique_column_name(docs, "spans")
    annotated = _with_spans(docs, seeds_col, spans_col, min_confidence, max_rounds)
    return annotated.withColumn("text", redact(col("text"), col(spans_col))).drop(
        seeds_col, spans_col
    )


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate mention, with `text_hash`, the span, its `value` and its `patterns`."""
    text = col("text")
    texts = docs.select(text_or_empty().alias("text")).filter(
        may_contain_identifier(text)
    )
    mentions = texts.withColumn("text_hash", _text_hash()).select(
        "text_hash", inline(find_all_mentions(text))
    )
    before, after = (
        regexp_replace(lower(context), r"\s+", " ") for context in ("before", "after")
    )
    prev_word, prev_bigram, next_word = (
        regexp_substr(context, lit(regex))
        for context, regex in (
            (before, _WORDS_BEFORE % 1),
            (before, _WORDS_BEFORE % 2),
            (after, _WORD_AFTER),
        )
    )
    slot = lit("{}")
    patterns = array_compact(
        array(
            concat(prev_word, slot),
            concat(prev_bigram, slot),
            concat(prev_word, slot, next_word),
        )
    )
    return mentions.withColumn("patterns", patterns).drop("before", "after")


def bootstrap_identifiers(
    mentions: DataFrame, min_confidence: float, max_rounds: int
) -> DataFrame:
    """Return each identifier's `value`, `kind` and `confidence`, with the `pattern` and `round` that found it.

    Seeds have round 0. Each instance uses its highest-confidence pattern; ties go to the alphabetically last kind.
    """
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    instance_counts = edges.groupBy("pattern").agg(count("*").alias("reach"))
    seeds = (
        mentions.filter(col("kind").isNotNull())
        .groupBy("value")
        .agg(F.max("kind").alias("kind"))
    )
    labeled = materialize(
        seeds.withColumns(
            {
                "confidence": lit(1.0),
                "pattern": lit(None).cast("string"),
                "round": lit(0),
            }
        )
    )
    for round_number in range(1, max_rounds + 1):
        matches = edges.join(labeled.drop("pattern"), "value").groupBy(
            "pattern", "kind"
        )
        support = matches.agg(F.sum("confidence").alias("n")).join(
            instance_counts, "pattern"
        )
        scored = support.withColumn(
            "confidence", _wilson_lower_bound(col("n"), col("reach"))
        )
        best_label = F.max(struct("confidence", "kind", "pattern")).alias("verdict")
        accepted_patterns = aggregate_by_key(
            scored.filter(col("confidence") >= min_confidence), "pattern", best_label
        )
        predictions = (
            edges.join(accepted_patterns, "pattern")
            .groupBy("value")
            .agg(F.max("verdict").alias("verdict"))
        )
        newly_labeled = materialize(
            predictions.join(labeled, "value", "left_anti").select("value", "verdict.*")
        )
        if newly_labeled.isEmpty():
            break
        labeled = labeled.unionByName(
            newly_labeled.withColumn("round", lit(round_number))
        )
    return labeled


def _with_spans(
    docs: DataFrame,
    seeds_col: str,
    spans_col: str,
    min_confidence: float,
    max_rounds: int,
) -> DataFrame:
    mentions = materialize(extract_mentions(docs))
    join_key = unique_column_name(docs, "text_hash")
    candidates = mentions.filter(col("kind").isNull()).select(
        "text_hash", "start", "end", "value"
    )
    discovered = (
        candidates.join(
            bootstrap_identifiers(mentions, min_confidence, max_rounds), "value"
        )
        .groupBy(col("text_hash").alias(join_key))
        .agg(collect_set(span(col("start"), col("end"), col("kind"))).alias(spans_col))
    )
    joined = docs.join(
        broadcast_if_small(discovered), _text_hash() == col(join_key), "left"
    ).drop(join_key)
    # Wrap the seed search in a generator so it is evaluated once, however often the column is referenced.
    with_seeds = joined.withColumn(
        seeds_col, explode(array(seed_spans(text_or_empty())))
    )
    return with_seeds.withColumn(
        spans_col,
        sort_array(concat(seeds_col, coalesce(spans_col, array().cast(SPANS_TYPE)))),
    )


def _text_hash() -> Column:
    return sha2(text_or_empty(), 256)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2), which penalizes small samples."""
    return (successes + 2 - 2 * sqrt(successes * (1 - successes / trials) + 1)) / (
        trials + 4
    )
