"""Text cleaning and metrics. Whitespace always means Unicode whitespace."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    when,
)

# The footnote that the store appends to a language list.
AUDIO_FOOTNOTE = "languages with full audio support"

_ASCII_WHITESPACE_SEQUENCES = ("  ", "\t", "\n", "\v", "\f", "\r")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or all whitespace. Null input returns null."""
    return ~text.rlike(r"(?U)\S")


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes plain spaces only."""
    return regexp_extract(text, r"(?Us)\A\s*+(.*\S)", 1)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def strip_markup(html: Column) -> Column:
    """Replace HTML tags with spaces and collapse whitespace. Entities are not decoded, and null becomes ``''``."""
    html = coalesce(html, lit(""))
    # No tag starts after the last '>'. Skipping that suffix keeps the regex linear on text with many unclosed '<'.
    tail = substring_index(html, ">", -1)
    head = left(html, length(html) - length(tail))
    stripped = concat(regexp_replace(head, "<[^>]++>", " "), tail)
    return trim(regexp_replace(stripped, r"(?U)\s++", " "))


def char_count(text: Column) -> Column:
    """Return the number of code points, or 0 for null."""
    return coalesce(length(text), lit(0)).cast("long")


def word_count(text: Column) -> Column:
    """Return the number of whitespace-delimited words, or 0 for null."""
    trimmed = trim(coalesce(text, lit("")))
    n_bytes = octet_length(trimmed)
    # Fast path: in single-spaced ASCII text, counting spaces is several times faster than matching words with a regex.
    needs_regex = reduce(
        or_,
        [trimmed.contains(sep) for sep in _ASCII_WHITESPACE_SEQUENCES],
        (n_bytes == 0) | (n_bytes > length(trimmed)),
    )
    n_spaces = n_bytes - octet_length(replace(trimmed, lit(" ")))
    return (
        when(needs_regex, regexp_count(trimmed, lit(r"(?U)\S++")))
        .otherwise(n_spaces + 1)
        .cast("long")
    )


def language_list(html: Column) -> Column:
    """Extract language names from the store's HTML language list, removing asterisks and the audio footnote."""
    plain_text = regexp_replace(
        replace(strip_markup(html), lit("*")), f"(?i){AUDIO_FOOTNOTE}", ""
    )
    return regexp_extract_all(plain_text, lit("[^, ](?:[^,]*[^, ])?"), 0)


def letter_words(text: Column) -> Column:
    """Lowercase the text and extract tokens of two or more letters from ``a`` to ``z``."""
    return regexp_extract_all(lower(text), lit("[a-z]{2,}+"), 0)


def slug(text: Column) -> Column:
    """Slugify text for a feature name: lowercase, replace spaces, ``-`` and ``/`` with ``_``, drop ``.`` and ``,``."""
    return translate(lower(text), " -/.,", "___")
