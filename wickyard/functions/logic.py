"""Helpers for building and combining column predicates."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, explode, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null."""
    return all_of(to_column(value).isNotNull() for value in values)


def all_positive(*values: ColumnOrName) -> Column:
    """Check whether all values are greater than zero. Filtering on this also drops nulls."""
    return all_of(to_column(value) > 0 for value in values)


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check null-safe inequality: null equals null and differs from any other value, including within structs."""
    return ~to_column(left).eqNullSafe(to_column(right))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in input order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def pushdown_barrier(expensive_expr: Column) -> Column:
    """Wrap an expression in a generator so predicate pushdown cannot duplicate it. The value is unchanged."""
    return explode(array(expensive_expr))
