"""Array column expressions that treat null arrays as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_prepend,
    coalesce,
    concat_ws,
    greatest,
    lit,
    replace,
    sequence,
    size,
    transform,
)

from launchcast.functions.numbers import ratio_or_zero
from launchcast.functions.text import char_count


def null_to_empty_array(values: Column) -> Column:
    """Replace a null array with ``[]``."""
    return coalesce(values, array())


def size_or_zero(collection: Column) -> Column:
    """Return the size of an array or map, or 0 for null, regardless of ANSI mode."""
    return greatest(size(collection), lit(0)).cast("long")


def extract_field(structs: Column, field: str) -> Column:
    """Extract a string field from each struct. Null elements are dropped, and null fields become ``''``."""
    return transform(
        array_compact(null_to_empty_array(structs)),
        lambda element: coalesce(element[field], lit("")),
    )


def mean_length(texts: Column) -> Column:
    """Return the mean string length in code points, or 0 for a null or empty array."""
    total = aggregate(
        texts, lit(0).cast("long"), lambda acc, text: acc + char_count(text)
    )
    return ratio_or_zero(total, size_or_zero(texts))


def tag_terms(tags: Column) -> Column:
    """Convert each non-null tag to a single term by replacing spaces with ``_``. Case is preserved."""
    return transform(
        array_compact(null_to_empty_array(tags)),
        lambda tag: replace(tag, lit(" "), lit("_")),
    )


def make_unique(names: Column) -> Column:
    """Append the first unused suffix (``_2``, ``_3``, ...) to each duplicate name. Intended for short arrays."""

    def append_unique_name(used_names: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(used_names) + 2)
        candidates = array_prepend(
            transform(suffixes, lambda n: concat_ws("_", name, n)), name
        )
        return array_append(used_names, array_except(candidates, used_names)[0])

    return aggregate(names, array().cast("array<string>"), append_unique_name)
