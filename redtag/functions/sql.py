"""Helpers for building Spark SQL identifiers, literals and expressions from Python values."""

import math
import re
from collections.abc import Iterable, Mapping
from typing import Any

# Escape single quotes, backslashes, ``$`` (Spark's ``${...}`` substitution) and whitespace other than plain spaces.
_UNSAFE = re.compile(r"['\\$]|[^\S ]")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Convert None, a boolean, a number or a string to a SQL literal. Sequences of these become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + _UNSAFE.sub(lambda match: f"\\u{ord(match[0]):04x}", value) + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    return array(literal(element) for element in value)


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def inline(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into the given output rows."""
    return f"inline({array(struct(row) for row in rows)})"


def total(terms: Iterable[str]) -> str:
    """Sum the given expressions from left to right."""
    return f"({' + '.join(terms)})"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    cases = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {cases} ELSE {otherwise} END"


def map_lookup(key: str, mapping: Mapping[Any, Any]) -> str:
    """Look up ``key`` in a map literal built from ``mapping``. Missing keys yield null."""
    pairs = ", ".join(
        f"{literal(source)}, {literal(target)}" for source, target in mapping.items()
    )
    return f"try_element_at(map({pairs}), {key})"


def with_pushdown_barrier(expression: str) -> str:
    """Block predicate pushdown so that downstream filters do not recompute an expression.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot
    do that through a generator, so an expensive parse wrapped here is evaluated once per row.
    """
    return f"explode(array({expression}))"
