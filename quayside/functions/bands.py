"""CASE WHEN helpers for threshold banding and value mapping. Conditions are evaluated in order."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import when

from quayside.functions.arithmetic import as_column


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs."""
    (condition, result), *rest = cases
    expression = when(condition, result)
    for condition, result in rest:
        expression = expression.when(condition, result)
    return expression.otherwise(otherwise)


def label_at_least(
    value: Column | str, lower_bounds: Mapping[str, float], otherwise: str | None = None
) -> Column:
    """Return the first label for which ``value >= bound``."""
    return case_when(
        ((as_column(value) >= bound, label) for label, bound in lower_bounds.items()),
        otherwise,
    )


def label_above(
    value: Column | str, lower_bounds: Mapping[str, float], otherwise: str | None = None
) -> Column:
    """Return the first label for which ``value > bound``."""
    return case_when(
        ((as_column(value) > bound, label) for label, bound in lower_bounds.items()),
        otherwise,
    )


def label_at_most(
    value: Column | str, upper_bounds: Mapping[str, float], otherwise: str | None = None
) -> Column:
    """Return the first label for which ``value <= bound``."""
    return case_when(
        ((as_column(value) <= bound, label) for label, bound in upper_bounds.items()),
        otherwise,
    )


def map_values(value: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up values in a small static mapping. Unmapped values become null."""
    return case_when(
        (as_column(value) == key, result) for key, result in mapping.items()
    )
