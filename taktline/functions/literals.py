"""Render configuration values as SQL literals and predicates."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

Value = str | int | float | date | datetime


def literal(value: Value) -> str:
    """Render a value as a SQL literal, escaping strings to prevent SQL injection."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, int | float):
        return repr(value)
    raise TypeError(f"no SQL literal for {value!r}")


def any_of(predicates: Iterable[str]) -> str:
    """Combine the predicates with OR; false if there are none."""
    return "(" + (" OR ".join(predicates) or "false") + ")"


def is_in(column: str, values: Iterable[Value]) -> str:
    """Check whether the column equals any of the values; false if there are none."""
    return any_of(f"{column} = {literal(value)}" for value in values)


def starts_with(column: str, *prefixes: str) -> str:
    """Check whether the column starts with any of the prefixes (case-sensitive); false if there are none."""
    return any_of(f"startswith({column}, {literal(prefix)})" for prefix in prefixes)


def recode(column: str, mapping: Mapping[Value, Value]) -> str:
    """Map column values through a small lookup table. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {column} {branches} END"


def first_matching_label(predicates: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Return the label of the first matching predicate, falling back to the expression ``otherwise``."""
    branches = " ".join(
        f"WHEN {predicate} THEN {literal(label)}"
        for label, predicate in predicates.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"
