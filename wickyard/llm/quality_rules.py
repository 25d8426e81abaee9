"""Quality rules with statistically guaranteed thresholds, using only Spark SQL functions.

Two fixed rules reject texts that are too short or too repetitive. The thresholds of the other rules tighten
together through numbered levels, and each stratum's level is calibrated on labelled documents. A level is
certified if an exact binomial test shows that its false rejection rate is within a given limit.
Levels use fixed-sequence testing, which needs no multiple-testing correction, and the error probability is
split across strata by Bonferroni correction (Angelopoulos et al., "Learn then Test", 2021).
"""

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    log1p,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wickyard.llm.expressions import let
from wickyard.llm.tables import broadcast_if_small, text_or_empty, unique_column_name
from wickyard.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
LEVELS = 20

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_distinct",
)

_WORD = r"[^\x20\x09-\x0D]+"
_TERMS_PER_CHUNK = 10_000


class Rule(NamedTuple):
    """Rejects a text whose `measure` (SQL over `SIGNALS`) exceeds a threshold between `loosest` and `strictest`."""

    name: str
    measure: str
    loosest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Return the threshold at `level`, or null at level 0, where the rule is disabled."""
        return when(
            level > 0, self.loosest + (self.strictest - self.loosest) * level / LEVELS
        )

    def rejects(self, level: Column) -> Column:
        return coalesce(expr(self.measure) > self.cutoff(level), lit(False))


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.6, 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.7, 0.25),
    Rule("long_words", "try_divide(word_chars, n_words)", 30, 12),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("narrow_vocabulary", "1 - try_divide(ln(n_distinct), ln(n_words))", 0.5, 0.25),
)


def apply_rules(
    docs: DataFrame, thresholds: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add the `with_text_signals` columns, the stratum's `level`, `failed_rules` and `kept` to `docs`.

    `thresholds` comes from `calibrate_thresholds`. Missing strata default to level 0, where only the fixed rules
    apply; null is treated as its own stratum. A measure equal to its threshold passes. Rows are evaluated
    independently, so duplicates get the same result. Existing columns with the output names are replaced.
    """
    left_key = unique_column_name(docs, "own_stratum")
    right_key = unique_column_name(docs, "stratum")
    levels = broadcast_if_small(
        thresholds.select(col("stratum").alias(right_key), "level")
    )
    signals_df = with_text_signals(
        docs.withColumn(left_key, col(stratum)).drop("level")
    )
    joined = signals_df.join(
        levels, col(left_key).eqNullSafe(col(right_key)), "left"
    ).drop(right_key, left_key)
    failed_rules = array_compact(
        array(*(when(rule.rejects(col("level")), rule.name) for rule in RULES))
    )
    evaluated = joined.fillna(0, "level").withColumn("failed_rules", failed_rules)
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return the calibrated `level` of each labelled `stratum`, with its thresholds, counts and `p_value`.

    With confidence 1 - `error_probability`, no stratum rejects more than `max_false_rejection` of the good
    documents that pass the fixed rules. The certified level with the fewest errors is chosen, with ties going
    to the strictest. With too few good documents, only level 0 is certified.

    `labels` has `doc_id` and `quality` (1 for good, 0 for junk). Other values are ignored, duplicates count
    once, and a document with conflicting labels is treated as good.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    labelled = docs.select("doc_id", "text", col(stratum).alias("stratum")).join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    all_levels = sequence(lit(0), lit(LEVELS))
    n_levels_passed = size(
        F.filter(
            all_levels,
            lambda level: ~greatest(*(rule.rejects(level) for rule in RULES)),
        )
    )
    holdout = with_text_signals(labelled).filter("NOT base_failed")
    evaluated = holdout.select(
        "doc_id", "stratum", "good", n_levels_passed.alias("passed")
    ).distinct()
    histogram = materialize(evaluated.groupBy("stratum", "good", "passed").count())
    n_strata = max(histogram.select("stratum").distinct().count(), 1)

    is_good = col("good") == 1
    is_rejected = col("level") >= col("passed")
    conditions = {
        "n_good": is_good,
        "good_rejected": is_good & is_rejected,
        "n_junk": ~is_good,
        "junk_rejected": ~is_good & is_rejected,
    }
    level_stats = (
        histogram.withColumn("level", explode(all_levels))
        .groupBy("stratum", "level")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "p_value",
            binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection),
        )
    )
    by_fewest_errors = Window.partitionBy("stratum").orderBy(
        expr("good_rejected - junk_rejected"), desc("level")
    )
    return (
        level_stats.filter(
            (col("level") == 0) | (col("p_value") <= error_probability / n_strata)
        )
        .withColumn("choice", row_number().over(by_fewest_errors))
        .filter("choice = 1")
        .drop("choice")
        .withColumns({f"max_{rule.name}": rule.cutoff(col("level")) for rule in RULES})
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability P(X <= `successes`), summed in log space to avoid underflow."""

    def make_accumulator(term: Column, total: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        term = (
            acc["term"]
            + ln((trials - k) / (k + 1))
            + log(probability / (1 - probability))
        )
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return when(k < successes, make_accumulator(term, total)).otherwise(acc)

    def add_chunk(acc: Column, start: Column) -> Column:
        return aggregate(
            sequence(start, least(start + _TERMS_PER_CHUNK - 1, successes)),
            acc,
            add_term,
        )

    first_term = trials * log(1 - probability)
    chunk_starts = sequence(lit(0), successes, lit(_TERMS_PER_CHUNK))
    return exp(
        aggregate(chunk_starts, make_accumulator(first_term, first_term), add_chunk)[
            "total"
        ]
    )


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the `SIGNALS` counts for the full text, and `base_failed` to flag texts that fail a fixed rule.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts the words in
    any 8-gram that occurs more than once. All counts are 0 for a null or empty text, so it fails.
    """
    text = text_or_empty()

    def compute_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_distinct": size(array_distinct(words)),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in SIGNALS))

    words = regexp_extract_all(text, lit(_WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    # Emit the counts from a generator so they are computed once, however many filters use them.
    signals_df = docs.drop(*SIGNALS).select(
        "*", inline(zip_with(array(words), array(lines), compute_signals))
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether two word windows share a hash. Most texts have no duplicates and can skip the window sort."""

    def double_window(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda h: zip_with(
                h, F.slice(h, width + 1, size(h)), lambda a, b: xxhash64(a, b)
            ),
        )

    window_hashes = double_window(double_window(double_window(words, 1), 2), 4)
    return (size(words) > WINDOW_WORDS) & (
        size(array_distinct(window_hashes)) < size(words)
    )


def _count_repeated_words(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["phrase"].isin(
                get(windows, i - 1)["phrase"], get(windows, i + 1)["phrase"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    sorted_windows = sort_array(
        transform(sequence(lit(0), size(words) - WINDOW_WORDS), build_window)
    )
    return let(let(sorted_windows, find_duplicate_starts), count_covered_words)
