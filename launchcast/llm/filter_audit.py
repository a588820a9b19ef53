"""Audit the overlap between document filters by measuring what each removes under every filter ordering.

Each filter is evaluated once per document, and the failures are stored as a bitmask. With five filters, a corpus
subset has at most 32 distinct bitmasks, and the metrics for all 120 orderings are derived from their counts.
"""

import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    size,
    split,
    try_divide,
    when,
)

from launchcast.functions.columns import array_literal, alias_columns, quote
from launchcast.llm.corpus import (
    IDENTITY_COLUMNS,
    checkpoint,
    fits_broadcast,
    identity,
    store,
    text_or_empty,
)
from launchcast.llm.skew import salt_hot_keys, salted_join

type Rule = Callable[[Column, Column], Column]

# Failure predicates over a text and its words: too short, too repetitive, too much uppercase, markup symbols.
RULES: Mapping[str, Rule] = {
    "A": lambda text, words: size(words) < 100,
    "B": lambda text, words: _multiply_as_bigint(100, size(array_distinct(words)))
    < _multiply_as_bigint(80, size(words)),
    "C": lambda text, words: _multiply_as_bigint(100, regexp_count(text, lit("[A-Z]")))
    > _multiply_as_bigint(10, length(text)),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}

# A document fails this filter if another with a smaller id has the same text. Its bit comes after the rule bits.
DUPLICATE_FILTER = "E"


def failure_combinations(
    docs: DataFrame,
    labels: DataFrame,
    part: str = "lang",
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Count ``n_documents`` per ``part`` and ``failed`` bitmask, plus ``n_good`` and ``n_toxic`` for non-zero masks.

    Null texts and parts are treated as ``''``, and texts are never truncated. Every row is counted, but rows sharing an
    id are not duplicates of each other, and null ids sort last. A document is good or toxic if any of its ``labels``
    has ``quality`` or ``toxic`` set to 1. Other columns are ignored, and empty input returns no rows.
    """
    part_name = coalesce(col(quote(part)).cast("string"), lit(""))
    texts = docs.select(
        *identity(), part_name.alias("part"), text_or_empty().alias("text")
    )
    tokenized = texts.withColumn(
        "words", array_remove(split("text", r"[\x20\x09-\x0D]"), "")
    )
    predicates = [rule(col("text"), col("words")) for rule in rules.values()]
    failure_mask = sum(
        (
            when(predicate, 1 << bit).otherwise(0)
            for bit, predicate in enumerate(predicates)
        ),
        lit(0),
    )
    evaluated = checkpoint(
        tokenized.select(*IDENTITY_COLUMNS, "part", failure_mask.alias("failed"))
    )

    dup_bit = 1 << len(rules)
    duplicates = _find_duplicates(texts, evaluated).select(
        *IDENTITY_COLUMNS, "part", lit(dup_bit).alias("failed")
    )
    # Each failing row appears once as a rule failure, once as a duplicate, or both.
    is_dup = col("failed") == dup_bit
    failures = (
        evaluated.filter(col("failed") != 0)
        .unionByName(duplicates)
        .groupBy(*IDENTITY_COLUMNS, "part")
        .agg(
            bit_or("failed").alias("failed"),
            greatest(count_if(is_dup), count_if(~is_dup)).alias("n"),
        )
    )
    flags = labels.groupBy(col("doc_id").alias("_doc")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    aggs = {
        "n_documents": F.sum("n"),
        "n_good": _sum_if("n", col("good")),
        "n_toxic": _sum_if("n", col("toxic")),
    }
    fail_counts = checkpoint(
        failures.join(flags, "_doc", "left")
        .groupBy("part", "failed")
        .agg(*alias_columns(aggs))
    )

    deltas = evaluated.select("part", lit(1).alias("n")).union(
        fail_counts.select("part", -col("n_documents"))
    )
    pass_counts = deltas.groupBy("part").agg(
        lit(0).alias("failed"), F.sum("n").alias("n_documents")
    )
    return fail_counts.unionByName(pass_counts, allowMissingColumns=True)


def audit_filter_orders(
    combinations: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Compute metrics per ``part``, ``filter_order`` and ``step`` from the output of :func:`failure_combinations`.

    Both calls must use the same rules. ``kept`` counts the documents remaining after the step, and ``removed`` those
    dropped by its ``filter``, of which ``good_lost`` are good and ``toxic_lost`` are toxic. ``redundant`` counts
    documents that fail the filter but were already removed, and ``unique_fails`` those that fail only this filter.
    ``shapley`` is the filter's removal count summed over all orderings.
    """
    bits = {name: 1 << bit for bit, name in enumerate([*rules, DUPLICATE_FILTER])}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "filter": name,
            "bits": [bits[key] for key in order[: i + 1]],
        }
        for order in permutations(bits)
        for i, name in enumerate(order)
    ]
    step_array = array_literal(
        steps,
        "struct<filter_order: string, step: int, filter: string, bits: array<int>>",
    )

    failure_mask = col("failed")
    current_bit = element_at("bits", -1)
    cumulative_failures = failure_mask.bitwiseAND(
        aggregate("bits", lit(0), lambda acc, bit: acc + bit)
    )
    fails_current = failure_mask.bitwiseAND(current_bit) != 0
    is_removed = cumulative_failures == current_bit
    # Among the filters a document fails, each runs first in the same number of orderings.
    shapley_weight = try_divide(
        lit(math.factorial(len(bits))), bit_count(failure_mask)
    ).cast("bigint")
    metrics = {
        "kept": _sum_if("n_documents", cumulative_failures == 0),
        "removed": _sum_if("n_documents", is_removed),
        "redundant": _sum_if("n_documents", fails_current & ~is_removed),
        "unique_fails": _sum_if("n_documents", failure_mask == current_bit),
        "good_lost": _sum_if("n_good", is_removed),
        "toxic_lost": _sum_if("n_toxic", is_removed),
        "shapley": _sum_if("credit", fails_current),
    }
    weighted = combinations.withColumn("credit", col("n_documents") * shapley_weight)
    return (
        weighted.select("*", inline(step_array))
        .groupBy("part", "filter_order", "step", "filter")
        .agg(*alias_columns(metrics))
    )


def _find_duplicates(texts: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Return the rows that have the same hash and text as a row with a smaller id.

    Only texts with a duplicate hash enter the self-join. The right side is reduced to the minimum id per text and hot
    keys are salted, so a large duplicate group causes neither a quadratic join nor a skewed task.
    """
    hash_counts = checkpoint(
        stored_hashes.groupBy("_version").count().filter(col("count") > 1)
    )
    duplicate_hashes = hash_counts.select("_version")
    if fits_broadcast(hash_counts):
        candidates = texts.join(broadcast(duplicate_hashes), "_version", "left_semi")
    else:
        candidates = salted_join(
            texts, duplicate_hashes, "_version", spread_by="_doc", counts=hash_counts
        )
    candidates = store(candidates, "repeated_texts")

    originals = candidates.groupBy("_version", "text").agg(F.min("_doc").alias("_doc"))
    later, earlier = salt_hot_keys(
        candidates, originals, "_version", spread_by="_doc", counts=hash_counts
    )
    key_conditions = [
        col(f"later.{name}") == col(f"earlier.{name}")
        for name in ("_version", "_slice", "text")
    ]
    is_earlier = col("earlier._doc") < col("later._doc")
    return later.alias("later").join(
        earlier.hint("merge").alias("earlier"),
        [*key_conditions, is_earlier],
        "left_semi",
    )


def _multiply_as_bigint(factor: int, count: Column) -> Column:
    return factor * count.cast("bigint")


def _sum_if(name: str, condition: Column) -> Column:
    return F.sum(when(condition, col(name)).otherwise(0))
