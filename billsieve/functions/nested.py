"""Helpers for building array and map columns and reusing subexpressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, create_map, from_json, get, lit, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def number_array(numbers: Iterable, element_type: str) -> Column:
    """Build a constant array from a single JSON literal to avoid one Spark call per element."""
    return from_json(lit(json.dumps(list(numbers))), f"array<{element_type}>")


def text_map(values: dict[str, Column | str]) -> Column:
    """Build a map from literal keys to columns or string literals."""
    return create_map(*[lit(part) for entry in values.items() for part in entry])
