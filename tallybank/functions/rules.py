"""Field-level validation rules as column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, lit, rtrim, when

from tallybank.schema import Field

# Maps each rule to the Field attribute that configures it and a predicate that is true on
# violation. The setting may be a Python value or a Column; a null setting makes the predicate null.
RULES = {
    "not_null": ("required", lambda value, required: value.isNull() & required),
    "width": ("width", lambda value, width: F.length(value) > width),
    "domain": ("listed", lambda value, allowed: ~_is_in(value, allowed)),
    "pattern": ("prefix", lambda value, prefix: ~value.startswith(prefix)),
    "length": ("length", lambda value, length: F.length(rtrim(value)) != length),
    "range": ("bounds", lambda value, bounds: ~value.between(bounds[0], bounds[1])),
}
VALUE_RULES = tuple(RULES)


def _is_in(value: Column, allowed: Column | tuple[str, ...]) -> Column:
    return (
        array_contains(allowed, value)
        if isinstance(allowed, Column)
        else value.isin(*allowed)
    )


def rule_violations(
    field: Field, column: str, rules: Iterable[str] = VALUE_RULES
) -> dict[str, Column]:
    """Return a violation predicate on ``column`` for each of ``rules`` that ``field`` declares."""
    violations = {}
    for rule in rules:
        attribute, predicate = RULES[rule]
        if setting := getattr(field, attribute):
            violations[rule] = predicate(col(column), setting)
    return violations


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, following SQL null semantics."""
    return reduce(operator.or_, conditions, lit(False))


def violates_constraints(field: Field, column: str) -> Column:
    """Check whether ``column`` violates any validation rule declared on ``field``."""
    return any_of(rule_violations(field, column).values())


def first_failure_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )
