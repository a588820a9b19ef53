"""Lenient parsing of numbers, ranges, prices and flags. Unparseable values become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
MAGNITUDE_LIMIT = 1e15

# String values that are parsed as true.
TRUE_STRINGS = ("true", "1", "yes")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal string as a double. A plain cast would also accept ``1d``, ``NaN`` and hexadecimal."""
    value = text.try_cast("double")
    return when(
        text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z") & (F.abs(value) < MAGNITUDE_LIMIT),
        value,
    )


def parse_count(text: Column) -> Column:
    """Parse a decimal string and truncate toward zero, so ``17.9`` becomes 17."""
    return parse_number(text).cast("long")


def cents_to_dollars(text: Column) -> Column:
    """Parse a price string in cents and convert it to dollars."""
    return parse_number(text) / 100


def list_price(is_free: Column, cents: Column) -> Column:
    """Return the list price in dollars, or 0 for a free game regardless of its price field."""
    return when(is_free, 0.0).otherwise(finite_or_null(cents) / 100)


def parse_range(text: Column) -> tuple[Column, Column, Column]:
    """Low end, high end and midpoint of text like ``20,000 .. 50,000``.

    The ends are the first two runs of digits and commas. Unless both hold 1 to 18 digits, both are null and the
    midpoint is 0.
    """
    raw_bounds = regexp_replace(
        text, r"(?s)\A[^0-9,]*+([0-9,]*+)[^0-9,]*+([0-9,]*+).*+", "$1 $2"
    )
    digits = replace(raw_bounds, lit(","))
    low, high = (
        regexp_extract(digits, r"\A([0-9]{1,18}) ([0-9]{1,18})\z", idx).try_cast("long")
        for idx in (1, 2)
    )
    return low, high, null_to_zero((low + high) / 2)


def null_to_zero(value: Column) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return null_to_zero(try_divide(numerator, denominator))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def text_flag(text: Column) -> Column:
    """Return 1 if the trimmed text is in ``TRUE_STRINGS`` (case-insensitive), otherwise 0."""
    return indicator(
        text.rlike(
            rf"(?i)\A\p{{IsWhite_Space}}*+(?:{'|'.join(TRUE_STRINGS)})\p{{IsWhite_Space}}*+\z"
        )
    )


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bin index ``i`` such that ``edges[i - 1] < value <= edges[i]``, or null if out of range."""
    bin_index = when(value <= edges[0], None)
    for i, edge in enumerate(edges[1:], start=1):
        bin_index = bin_index.when(value <= edge, i)
    return bin_index


def percent(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Compute a percentage from two counts, rounding half to even. Decimal arithmetic keeps ties exact."""
    return bround(
        numerator.cast("decimal(19,0)") * 100 / denominator.cast("decimal(19,0)"),
        decimals,
    ).cast("double")


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a value with exactly ``decimals`` decimal places, using ``.`` as the separator regardless of locale."""
    return value.try_cast(f"decimal(38,{decimals})").cast("string")
