"""Helpers for composing column expressions from lists and mappings."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Build a select list from a name-to-column mapping."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_matching_label(conditions: Mapping[str, Column], otherwise: str) -> Column:
    """Return the first label whose condition is true. Null conditions are treated as false."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise)
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def lookup_by_code(code: Column, mapping: Mapping[str, Column | str | float]) -> Column:
    """Look up ``code`` in ``mapping`` by exact match. Return null if it is not found."""
    return F.coalesce(*(F.when(code == key, value) for key, value in mapping.items()))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that yields one row per record. All records must have the same fields."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to prevent re-evaluation.

    Predicate pushdown inlines a projected column's expression once for each field the filter
    references. Filters on a generator's output are not pushed down.
    """
    return F.explode_outer(F.array(expr))
