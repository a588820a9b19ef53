"""Parse votes per tag, which the statistics feed stores as a dictionary literal like ``{'Puzzle': 40, "It's": 7}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    format_string,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    rpad,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    try_parse_json,
    when,
    zip_with,
)

from launchcast.functions.columns import evaluate_once
from launchcast.functions.numbers import DECIMAL_PATTERN

VOTE_MAP_TYPE = "map<string,bigint>"

# Possessive quantifiers keep regex matching iterative, which avoids a stack overflow on long dictionaries.
_KEY_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+["]"""
_VALUE_PATTERN = rf"""{DECIMAL_PATTERN}|'[+-]?[0-9]++'|"[+-]?[0-9]++["]"""
_PAIR_PATTERN = rf"(?s:({_KEY_PATTERN})\s*+:\s*+({_VALUE_PATTERN}))"
_DICT_PATTERN = rf"\A\s*+\{{\s*+(?:{_PAIR_PATTERN}\s*+(?:,\s*+|(?=\}})))*+\}}\s*+\z"
_NUMBER_PARTS_PATTERN = r"([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)"
_OVERFLOW_DIGITS = 20

# Fast path: nearly all dictionaries have integer values and no escapes, and parse several times faster as JSON.
_SIMPLE_DICT_PATTERN = (
    r"""\A\{(?:(?:'[^'\\]*+'|"[^"\\]*+"): ?[0-9]{1,18}+(?:, ?(?=['"])|\}\z))++\z"""
)
_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowNumericLeadingZeros": "true",
}

# Single-character escapes and their decoded values. Unrecognized escapes keep their backslash.
_ESCAPED = "\\'\"abfnrtv"
_UNESCAPED = "\\'\"\a\b\f\n\r\t\v"
_HEX_ESCAPE = r"\\(?:x\p{XDigit}{2}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
_UTF16_ESCAPES = r"(?:\\u\p{XDigit}{4})++"
_OCTAL_ESCAPE = r"\\[0-7]{1,3}"


def parse_vote_map(text: Column) -> Column:
    """Parse a dictionary literal into a map of tags to integer vote counts. Duplicate tags keep their last value.

    Return an empty map unless the text is exactly one dictionary whose values are numbers or quoted integers.
    """
    keys, values = (
        regexp_extract_all(text, lit(_PAIR_PATTERN), group) for group in (1, 2)
    )
    entries = (
        when(
            text.rlike(_SIMPLE_DICT_PATTERN),
            map_entries(from_json(text, VOTE_MAP_TYPE, _LENIENT_JSON_OPTIONS)),
        )
        .when(text.rlike(_DICT_PATTERN), zip_with(keys, values, _parse_entry))
        .otherwise(array())
    )
    return evaluate_once(entries, _deduplicate_to_map)


def _parse_entry(quoted_tag: Column, votes: Column) -> Column:
    vote_count = evaluate_once(
        btrim(votes, lit("'\"")),
        lambda number: coalesce(number.try_cast("long"), _truncate_to_bigint(number)),
    )
    return struct(_parse_tag(quoted_tag).alias("key"), vote_count.alias("value"))


def _truncate_to_bigint(number: Column) -> Column:
    """Return the integer part after applying the exponent, or null on 64-bit overflow. A cast would round."""
    sign, integer, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    n_integer_digits = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    width = greatest(least(n_integer_digits, lit(_OVERFLOW_DIGITS)), lit(0)).cast("int")
    return concat(sign, lit("0"), rpad(digits, width, "0")).try_cast("long")


def _parse_tag(quoted: Column) -> Column:
    unquoted = quoted.substr(lit(2), length(quoted) - 2)
    tokens = regexp_extract_all(
        unquoted,
        lit(rf"(?s){_HEX_ESCAPE}|{_UTF16_ESCAPES}|{_OCTAL_ESCAPE}|\\.|[^\\]++"),
        0,
    )
    return when(
        quoted.contains("\\"), array_join(transform(tokens, _unescape), "")
    ).otherwise(unquoted)


def _unescape(piece: Column) -> Column:
    def decode_code_point(start_pos: int, base: int) -> Column:
        return format_string(
            "%c", conv(substring(piece, start_pos, 8), base, 10).cast("int")
        )

    return (
        when(
            piece.isin(*["\\" + c for c in _ESCAPED]),
            translate(substring(piece, 2, 1), _ESCAPED, _UNESCAPED),
        )
        .when(piece.rlike(_HEX_ESCAPE), decode_code_point(3, 16))
        .when(piece.rlike(_OCTAL_ESCAPE), decode_code_point(2, 8))
        .when(
            piece.rlike(_UTF16_ESCAPES),
            try_parse_json(format_string('"%s"', piece)).cast("string"),
        )
        .otherwise(piece)
    )


def _deduplicate_to_map(entries: Column) -> Column:
    def keep_last_per_key(sorted_entries: Column) -> Column:
        last_entries = F.filter(
            sorted_entries,
            lambda x, i: ~x["key"].eqNullSafe(get(sorted_entries, i + 1)["key"]),
        )
        return transform(last_entries, lambda x: x.dropFields("position"))

    def with_position(entry: Column, position: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            position.alias("position"),
            entry["value"].alias("value"),
        )

    indexed = transform(entries, with_position)
    has_duplicates = size(array_distinct(entries["key"])) < size(entries)
    return map_from_entries(
        when(
            has_duplicates, evaluate_once(sort_array(indexed), keep_last_per_key)
        ).otherwise(entries)
    )
