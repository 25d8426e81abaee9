"""Tests for the weakly supervised quality classifier and the calibrated quality rules."""

import random
import re
from collections import Counter
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_df,
    get_physical_plan,
    generate_text,
    split_words,
)
from wickyard.llm.quality_classifier import classify_quality, fit_quality_model
from wickyard.llm.quality_rules import (
    SIGNALS,
    apply_rules,
    binomial_cdf,
    calibrate_thresholds,
    with_text_signals,
)
from wickyard.llm.queries import quality_rule_verdicts, quality_scores
from wickyard.llm.weak_labels import fit_label_model

LABEL_SCHEMA = "doc_id bigint, quality int"
DOC_SCHEMA = "doc_id bigint, text string, lang string"


def reference_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.99, 0.8])
    specificity = np.array([0.6, 0.9, 0.8, 0.4, 0.75])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.hstack(model) == pytest.approx(
        [0.7, *sensitivity, *specificity], abs=0.02
    )


def test_classifier_matches_held_out_labels(spark, medium_dir, sample_quality):
    predictions = {
        row.doc_id: row.kept for row in quality_scores(spark, medium_dir).collect()
    }
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id, label in sample_quality.items()
                    if label == quality
                ]
            )
            > 0.95
        )


def test_classifier_is_partition_invariant_and_keeps_clean_corpus(spark):
    docs = create_df(
        spark, [(doc_id, generate_text(5 + doc_id, doc_id)) for doc_id in range(150)]
    )
    model, repartitioned_model = (
        fit_quality_model(df, max_training_docs=60)
        for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    kept_df = classify_quality(docs, model).where("kept")
    assert (
        get_physical_plan(kept_df).count("ArrowEvalPython") == 1
        and kept_df.count() == 150
    )


def test_classifier_handles_edge_case_rows(spark, odd_docs):
    rows = classify_quality(odd_docs).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(0 <= row.quality_score <= 1 and row.score == "mine" for row in rows)
    assert {
        (row.quality_score, row.kept) for row in rows if not split_words(row.text)
    } == {(0, False)}
    assert all(row.kept for row in rows if row.doc_id in (10, 11, 50))
    assert classify_quality(create_df(spark, [])).collect() == []
    assert not classify_quality(create_df(spark, [(1, None)])).first().kept


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "🙂|\r\n"]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)),
    ]
    actual = (
        with_text_signals(create_df(spark, rows))
        .select("doc_id", *SIGNALS[:5], "base_failed")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *reference_quality_signals(text)) for doc_id, text in rows
    )


def test_binomial_cdf_is_accurate_for_small_and_large_counts(spark):
    def reference_cdf(k: int, n: int) -> float:
        log_coeffs = (
            lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) for i in range(k + 1)
        )
        return sum(
            exp(log_coeff + i * log(0.05) + (n - i) * log(0.95))
            for i, log_coeff in enumerate(log_coeffs)
        )

    cases = create_df(
        spark,
        [(0, 0), (0, 59), (3, 200), (7, 7), (24_700, 500_000)],
        "k bigint, n bigint",
    )
    for k, n, actual in cases.withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        assert actual == pytest.approx(reference_cdf(k, n), rel=1e-6)


def test_thresholds_are_calibrated_per_stratum(spark):
    def make_text(n_symbols: int, seed: int) -> str:
        return generate_text(100, seed) + "#" * n_symbols

    # Good code has as many symbols as low-quality prose. 70 clean documents are enough to certify a threshold
    # for a single stratum, but not when three strata are tested.
    groups = [
        ("code", 1, 30, 150),
        ("code", 0, 70, 20),
        (None, 1, 0, 150),
        (None, 0, 30, 20),
        ("rare", 1, 0, 70),
    ]
    specs = [
        (lang, label, n_symbols)
        for lang, label, n_symbols, count in [*groups, ("rare", 0, 70, 20)]
        for _ in range(count)
    ]
    docs = create_df(
        spark,
        [
            (n, make_text(n_symbols, n), lang)
            for n, (lang, _, n_symbols) in enumerate(specs)
        ],
        DOC_SCHEMA,
    )
    labels = create_df(
        spark,
        [*((n, label) for n, (_, label, _) in enumerate(specs)), (0, None), (None, 1)]
        * 2,
        LABEL_SCHEMA,
    )
    thresholds = calibrate_thresholds(docs.union(docs), labels)
    by_stratum = {row.stratum: row for row in thresholds.collect()}
    assert by_stratum["code"].max_symbols == pytest.approx(0.3) and by_stratum[
        None
    ].max_symbols == pytest.approx(0.1)
    assert (by_stratum["rare"].level, by_stratum["rare"].n_good) == (0, 70)
    kept_flags = [
        row.kept for row in apply_rules(docs, thresholds).orderBy("doc_id").collect()
    ]
    assert kept_flags == [label == 1 or lang == "rare" for lang, label, _ in specs]


def test_only_base_rules_apply_to_edge_case_rows_without_labels(spark, odd_docs):
    thresholds = calibrate_thresholds(odd_docs, create_df(spark, [], LABEL_SCHEMA))
    rows = apply_rules(odd_docs, thresholds).collect()
    assert Counter(
        (row.doc_id, row.kept, row.level, row.words) for row in rows
    ) == Counter(
        (doc_id, not reference_quality_signals(text)[-1], 0, "mine")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert apply_rules(create_df(spark, [], DOC_SCHEMA), thresholds).collect() == []


def test_rules_query_is_native_matches_reference_and_keeps_good_docs(
    spark, medium_dir, sample_docs, sample_quality
):
    result = quality_rule_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Pandas|Arrow|hashpartitioning", get_physical_plan(result)
    )
    rows = result.collect()
    assert {row[0]: row[1:7] for row in rows} == {
        doc_id: reference_quality_signals(text) for doc_id, text in sample_docs.items()
    }
    confusion_matrix = Counter(
        (sample_quality.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 0
    )
    assert not any(row.kept and row.base_failed for row in rows)
