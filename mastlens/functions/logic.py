"""Column helpers for conditional logic, ratios and sums."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    lit,
    try_divide,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching ``(condition, value)`` pair."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the mapping's order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a ``sum`` aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def sum_skipping_nulls(left: Column, right: Column) -> Column:
    """Add two partial sums, ignoring nulls like SQL ``sum``: the result is null only if both are null."""
    return coalesce(left + right, left, right)
