"""Helpers for naming and binding column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct, transform


def quote(name: str) -> str:
    """Quote a data-derived column name that may contain dots, backticks or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending the values to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its mapping key."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one output row per mapping of column names to values."""
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))
