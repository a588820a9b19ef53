"""Typed access to parsed JSON (``VARIANT`` columns). Values of the wrong JSON type become null."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

_NUMERIC_TYPES = "BIGINT|DECIMAL|DOUBLE"

# Variant types, as reported by ``schema_of_variant``, that each target column type accepts.
_ACCEPTED_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": _NUMERIC_TYPES,
}


def get_nested_field(value: Column, *names: str | Column) -> Column:
    """Return the field at the path given by ``names``, or null if a field is missing or its parent is not an object."""
    template = "$" + "['%s']" * len(names)
    if all(isinstance(name, str) for name in names):
        return try_variant_get(value, template % names, "variant")
    return try_variant_get(value, format_string(template, *map(lit, names)), "variant")


def members(value: Column) -> Column:
    """Cast a JSON object to a map of field names to variants. Other types become null."""
    return value.try_cast("map<string,variant>")


def elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Other types become null."""
    return value.try_cast("array<variant>")


def scalar(value: Column, type_name: str) -> Column:
    """Extract a string, boolean, bigint or double without coercing ``"1"`` to a number or ``1`` to a string."""
    return _cast_if_type_matches(value, _ACCEPTED_TYPES[type_name], type_name)


def cast_variant(
    value: Column, data_type: DataType, numeric_string_fields: Collection[str] = ()
) -> Column:
    """Recursively cast a variant to ``data_type``. Mismatched values become null, and unknown fields are ignored.

    The string fields named in ``numeric_string_fields`` also accept JSON numbers, which are cast to strings.
    """
    if isinstance(data_type, ArrayType):
        return transform(
            elements(value),
            lambda x: cast_variant(x, data_type.elementType, numeric_string_fields),
        )
    if isinstance(data_type, StructType):
        return when(
            members(value).isNotNull(),
            struct(*cast_variant_fields(value, data_type, numeric_string_fields)),
        )
    return scalar(value, data_type.simpleString())


def cast_variant_fields(
    value: Column, schema: StructType, numeric_string_fields: Collection[str] = ()
) -> list[Column]:
    """Extract one column per ``schema`` field from a JSON object, following the rules of :func:`cast_variant`."""

    def cast_field(field: StructField) -> Column:
        field_value = get_nested_field(value, field.name)
        if field.name in numeric_string_fields:
            return _cast_if_type_matches(
                field_value, f"STRING|{_NUMERIC_TYPES}", "string"
            )
        return cast_variant(field_value, field.dataType, numeric_string_fields)

    return [cast_field(field).alias(field.name) for field in schema]


def _cast_if_type_matches(value: Column, type_pattern: str, type_name: str) -> Column:
    return when(
        schema_of_variant(value).rlike(rf"\A(?:{type_pattern})"),
        value.try_cast(type_name),
    )
