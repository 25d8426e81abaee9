"""Spark SQL expressions for finding and redacting PII spans within a single text.

A span is a struct of `start`, `end` and `kind`. Offsets are zero-based code points, and `end` is exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from wickyard.llm.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<start:bigint,end:bigint,kind:string>>"

# Formats that identify an entity without context. Lookbehinds and possessive quantifiers do not change the
# matches; they keep matching linear and avoid stack overflows on very long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": (
        r"\b(?:AKIA[0-9A-Z]{16}\b|gh[pousr]_[0-9A-Za-z]{36}\b"
        r"""|(?=[^\s"']{0,64}[0-9])(?<=(?i:password|secret|token|api_key)["']? ?[=:] ?["']?)[^\s"']{8,})"""
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    ),
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9][A-Z0-9]{0,2})?\b",
    "ssn": r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
}
KINDS = tuple(SEED_PATTERNS)

# Possible identifiers that need context to confirm: grouped digits, or a word of 6+ characters with a digit or @.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9_@.+/-])(?:\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,39}+(?![\p{L}0-9_@])"
    r"|(?=[\p{L}_.+/-]*+[0-9@])[\p{L}0-9_@][\p{L}0-9_@.+/-]{4,}[\p{L}0-9])"
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_CONTEXT_CHARS = 60


def may_contain_identifier(text: Column) -> Column:
    """Cheaply rule out most texts: every seed and candidate contains a digit, an @ or a fixed credential marker."""
    return text.rlike("[0-9@_]") | text.contains("AKIA") | text.contains("PRIVATE KEY")


def find_seed_mentions(text: Column) -> Column:
    """Return the validated spans matching `SEED_PATTERNS`, with their `value` and `before` and `after` context.

    Each kind is matched independently, leftmost first and without overlap. Parts of an invalid match are not retried.
    """
    validators = {
        "ip": lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": lambda value: let(
            _digits(value),
            lambda digits: length(digits).between(16, 19) & _passes_luhn(digits),
        ),
        "phone": lambda value: length(_digits(value)).between(8, 15),
        "iban": lambda value: let(replace(value, lit(" ")), _is_iban),
    }
    return concat(
        *(
            _match_mentions(text, pattern, kind, validators.get(kind))
            for kind, pattern in SEED_PATTERNS.items()
        )
    )


def seed_spans(text: Column) -> Column:
    spans = transform(
        find_seed_mentions(text),
        lambda seed: span(seed["start"], seed["end"], seed["kind"]),
    )
    return when(may_contain_identifier(text), spans).otherwise(array().cast(SPANS_TYPE))


def find_all_mentions(text: Column) -> Column:
    """Return the seed mentions plus the candidates that do not overlap a seed. Candidates have a null `kind`."""

    def drop_overlapping_candidates(mentions: Column, max_ends: Column) -> Column:
        def is_disjoint(mention: Column, i: Column) -> Column:
            next_start = coalesce(get(mentions, i + 1)["start"], mention["end"])
            return (max_ends[i] <= mention["start"]) & (mention["end"] <= next_start)

        return F.filter(
            mentions,
            lambda mention, i: mention["kind"].isNotNull() | is_disjoint(mention, i),
        )

    return _with_running_max_end(
        concat(find_seed_mentions(text), _match_mentions(text, CANDIDATE_PATTERN)),
        drop_overlapping_candidates,
    )


def span(start: Column, end: Column, kind: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted in `KINDS` order and then by position."""
    kind_order = array(*map(lit, KINDS))
    ranked = transform(
        spans, lambda s: struct(array_position(kind_order, s["kind"]), s.alias("span"))
    )
    sorted_spans = sort_array(ranked)["span"]
    return array_join(
        transform(
            sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a tag such as `[EMAIL]`. Overlapping spans merge under the first one's tag."""

    def replace_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def render_segment(s: Column, i: Column) -> Column:
            gap = substring(text, max_ends[i] + 1, s["start"] - max_ends[i])
            return when(
                s["start"] >= max_ends[i],
                concat(gap, lit("["), upper(s["kind"]), lit("]")),
            )

        suffix = substring(text, element_at(max_ends, -1) + 1, length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    return when(size(spans) > 0, _with_running_max_end(spans, replace_spans)).otherwise(
        text
    )


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call `func` with the sorted spans and the running maximum `end` before each span, followed by the overall one."""
    return let(
        sort_array(spans),
        lambda s: let(
            prefix_scan(s["end"], greatest), lambda max_ends: func(s, max_ends)
        ),
    )


def _match_mentions(
    text: Column,
    pattern: str,
    kind: str | None = None,
    validator: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the mentions matching `pattern`. Offsets are cumulative lengths of the alternating gaps and matches."""

    def build_mentions(values: Column, gaps: Column) -> Column:
        def build_mention(value: Column, i: Column, end: Column) -> Column:
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(kind).cast("string").alias("kind"),
                value.alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        prefix_sums = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return let(
            prefix_sums,
            lambda ends: transform(
                values, lambda value, i: build_mention(value, i, ends[i + 1])
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_mentions(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    mentions = let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return (
        F.filter(mentions, lambda mention: validator(mention["value"]))
        if validator
        else mentions
    )


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        aggregate(
            weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
        )
        % 10
        == 0
    )


def _is_iban(signs: Column) -> Column:
    """Check an IBAN's minimum length and mod-97 checksum (first four characters moved to the end, A-Z as 10-35)."""
    rotated = concat(substr(signs, lit(5)), left(signs, lit(4)))
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )
    return (length(signs) >= 15) & (remainder == 1)
