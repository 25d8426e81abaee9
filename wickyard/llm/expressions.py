"""Array column expressions that run in near-linear time, even on the longest texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. A lambda would otherwise re-evaluate it for every element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 running aggregates of n numbers: element i combines the first i values, starting from 0.

    Appending to an array copies it, so the result is built in blocks.
    """

    def scan_block(numbers: Column, offset: Column) -> Column:
        initial = aggregate(
            F.slice(numbers, 1, offset),
            lit(0).cast("long"),
            lambda acc, x: combine(acc, x),
        )
        return aggregate(
            F.slice(numbers, offset + 1, _BLOCK - 1),
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def scan_all_blocks(numbers: Column) -> Column:
        offsets = sequence(lit(0), size(numbers), lit(_BLOCK))
        return flatten(transform(offsets, lambda offset: scan_block(numbers, offset)))

    return let(values, scan_all_blocks)
