"""Build model features from the data available before a game's launch."""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    nanvl,
    sort_array,
    struct,
    transform,
    when,
)

from launchcast.functions import numbers
from launchcast.functions.arrays import make_unique
from launchcast.functions.columns import (
    explode_rows,
    array_literal,
    alias_columns,
    quote,
)
from launchcast.functions.text import slug
from launchcast.operators.preprocessing import fit_medians
from launchcast.operators.records import join_games, top_per_key

# Numeric, boolean and date-part catalog columns available before launch, in feature order.
NUMERIC_FEATURES = (
    "price_usd",
    "required_age",
    "n_supported_languages",
    "n_achievements",
    "n_screenshots_api",
    "n_movies",
    "n_dlc",
    "description_len_chars",
    "description_len_words",
    "n_tags",
)
FLAG_FEATURES = ("is_free", "supports_windows", "supports_mac", "supports_linux")
DATE_FEATURES = ("release_year", "release_month", "release_quarter", "release_dow")
BASE_FEATURES = NUMERIC_FEATURES + FLAG_FEATURES + DATE_FEATURES

# Column name substrings that indicate post-release data (target leakage).
LEAKAGE_KEYWORDS = (
    "positive",
    "negative",
    "userscore",
    "owners",
    "average",
    "median",
    "ccu",
    "recommendations",
    "metacritic",
    "review",
    "is_successful",
)

NON_FEATURE_COLUMNS = ("appid", "is_successful", "split", "fold")
NO_CLUSTER = -1

log = logging.getLogger(__name__)


class MultiHotBlock(NamedTuple):
    """An array column of the catalog and how many of its most common values to multi-hot encode."""

    column: str
    size: int


# Multi-hot feature blocks, keyed by feature name prefix.
MULTI_HOT_BLOCKS = {
    "genre": MultiHotBlock("genres", 12),
    "cat": MultiHotBlock("categories", 15),
    "tag": MultiHotBlock("store_user_tags", 30),
}
SOURCE_COLUMNS = (
    *BASE_FEATURES,
    *(block.column for block in MULTI_HOT_BLOCKS.values()),
)


@dataclass(frozen=True)
class FeatureBlocks:
    """Which optional feature blocks to build."""

    tags: bool = True
    cluster: bool = True
    map: bool = True
    topics: bool = True

    @property
    def need_structure(self) -> bool:
        """Whether any enabled block requires the structure table."""
        return self.cluster or self.map or self.topics


ALL_BLOCKS = FeatureBlocks()


def get_most_common_values(
    games: DataFrame, blocks: Mapping[str, MultiHotBlock] = MULTI_HOT_BLOCKS
) -> DataFrame:
    """Return each block's most common values with their rank, count and a unique feature name."""
    block_arrays = games.select(
        explode_rows(
            {"block": name, "size": block.size, "values": col(block.column)}
            for name, block in blocks.items()
        )
    )
    counts = (
        block_arrays.select("block", "size", explode("values").alias("value"))
        .filter(col("value").isNotNull())
        .groupBy("block", "size", "value")
        .agg(count("*").alias("n_occurrences"))
    )
    max_size = max(block.size for block in blocks.values())
    top_values = top_per_key(
        counts, ["block"], [desc("n_occurrences"), "value"], max_size
    ).filter("rank <= size")

    entry = struct(
        "rank",
        "value",
        "n_occurrences",
        concat_ws("_", "block", slug(col("value"))).alias("name"),
    )
    ranked = top_values.groupBy("block").agg(
        sort_array(collect_list(entry)).alias("entry")
    )
    with_names = ranked.withColumn("feature", make_unique(col("entry.name")))
    return with_names.select("block", inline(arrays_zip("entry", "feature"))).select(
        "block", "entry.rank", "entry.value", "entry.n_occurrences", "feature"
    )


class MultiHotFlag(NamedTuple):
    """A binary feature indicating whether a game's array for ``block`` contains ``value``."""

    block: str
    value: str
    feature: str


@dataclass(frozen=True)
class Vocabulary:
    """The values to multi-hot encode, in feature order. ``MULTI_HOT_BLOCKS`` limits the vocabulary size."""

    flags: tuple[MultiHotFlag, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Build a vocabulary from the computed or stored output of :func:`get_most_common_values`."""
        rows = sorted(
            table.collect(),
            key=lambda row: (list(MULTI_HOT_BLOCKS).index(row.block), row.rank),
        )
        return cls(
            tuple(MultiHotFlag(row.block, row.value, row.feature) for row in rows)
        )

    @classmethod
    def fit(cls, games: DataFrame) -> Self:
        """Fit a vocabulary on the most common values in ``games``."""
        return cls.from_table(get_most_common_values(games))

    def flag_lists(
        self, blocks: Iterable[str] = tuple(MULTI_HOT_BLOCKS)
    ) -> dict[str, Column]:
        """Return a multi-hot ``<block>_flags`` array per block: 1 for each vocabulary value the game has, else 0."""

        def encode_block(block: str) -> Column:
            values = array_literal(
                (flag.value for flag in self.flags if flag.block == block), "string"
            )
            source_col = col(MULTI_HOT_BLOCKS[block].column)
            return transform(
                values,
                lambda value: numbers.indicator(array_contains(source_col, value)),
            )

        return {f"{block}_flags": encode_block(block) for block in blocks}

    def columns(self, blocks: Iterable[str]) -> dict[str, Column]:
        """Return the elements of :meth:`flag_lists` as double columns, keyed by feature name."""
        return {
            flag.feature: expr(f"CAST(get({block}_flags, {position}) AS double)")
            for block in blocks
            for position, flag in enumerate(
                flag for flag in self.flags if flag.block == block
            )
        }


def build_base_columns(games: DataFrame) -> dict[str, Column]:
    """Cast the base features present in ``games`` to double, parsing strings and filling null and NaN with 0."""
    dtypes = dict(games.dtypes)

    def parse_column(name: str) -> Column:
        if dtypes[name] != "string":
            return col(name)
        return (
            numbers.text_flag(col(name))
            if name in FLAG_FEATURES
            else numbers.parse_number(col(name))
        )

    zero = lit(0.0)
    return {
        name: nanvl(coalesce(parse_column(name).cast("double"), zero), zero)
        for name in BASE_FEATURES
        if name in dtypes
    }


def get_cluster_levels(games: DataFrame, structure: DataFrame) -> list[int]:
    """Return the sorted cluster ids of ``games``. If any game has none, include ``NO_CLUSTER`` and log a warning."""
    level = coalesce("cluster_id", lit(NO_CLUSTER))
    cluster_sizes = dict(
        join_games(games.select("appid"), structure, "left")
        .groupBy(level)
        .count()
        .collect()
    )
    if NO_CLUSTER in cluster_sizes:
        log.warning(
            "%d games have no cluster; their structure features are defaults.",
            cluster_sizes[NO_CLUSTER],
        )
    return sorted(cluster_sizes)


def build_structure_columns(
    games: DataFrame, structure: DataFrame, blocks: FeatureBlocks = ALL_BLOCKS
) -> dict[str, Column]:
    """Build the map, topic and cluster features for ``games`` left-joined to ``structure``.

    The last topic and the lowest cluster level are dropped because they are collinear with the others.
    """
    topics = [name for name in structure.columns if name.startswith("topic_")]
    levels = get_cluster_levels(games, structure)
    columns = {}
    if blocks.map:
        columns |= {
            name: numbers.null_to_zero(col(name)) for name in ("map_x", "map_y")
        }
    if blocks.topics:
        columns |= {name: coalesce(name, lit(1 / len(topics))) for name in topics[:-1]}
    if blocks.cluster:
        columns |= {
            f"cluster_{level}": numbers.indicator(col("cluster_id") == level).cast(
                "double"
            )
            for level in levels[1:]
        }
    return columns


def find_leakage_keyword(name: Column) -> Column:
    """Return the first of ``LEAKAGE_KEYWORDS`` that the lower-cased name contains, or null."""
    lowercase_name = lower(name)
    return coalesce(
        *[
            when(lowercase_name.contains(keyword), keyword)
            for keyword in LEAKAGE_KEYWORDS
        ]
    )


def drop_leakage(
    columns: Mapping[str, Column], allowed: Collection[str] = ()
) -> dict[str, Column]:
    """Drop and log features whose names suggest target leakage.

    Keywords match as substrings, so ``tag_occult`` is dropped for containing ``ccu`` unless it is in ``allowed``.
    """
    matches = [
        name
        for name in columns
        if any(keyword in name.lower() for keyword in LEAKAGE_KEYWORDS)
    ]
    dropped = [name for name in matches if name not in allowed]
    if dropped:
        log.warning(
            "Dropped features named like post-release outcomes: %s", ", ".join(dropped)
        )
    return {name: column for name, column in columns.items() if name not in dropped}


def build_feature_table(
    games: DataFrame,
    vocabulary: Vocabulary,
    structure: DataFrame | None = None,
    blocks: FeatureBlocks = ALL_BLOCKS,
    keep: Iterable[str] = ("appid", "is_successful"),
    allowed: Collection[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns of ``games`` and one non-null double column per feature."""
    multi_hot_blocks = list(
        dict.fromkeys(
            flag.block
            for flag in vocabulary.flags
            if flag.block != "tag" or blocks.tags
        )
    )
    columns = build_base_columns(games) | vocabulary.columns(multi_hot_blocks)
    if structure is not None and blocks.need_structure:
        columns |= build_structure_columns(games, structure, blocks)
        games = join_games(games, structure, "left")
    return games.withColumns(vocabulary.flag_lists(multi_hot_blocks)).select(
        *keep, *alias_columns(drop_leakage(columns, allowed))
    )


def get_feature_names(table: DataFrame) -> list[str]:
    """Return the feature column names in order, excluding the key, label, split and fold columns."""
    return [name for name in table.columns if name not in NON_FEATURE_COLUMNS]


def typical_values(table: DataFrame) -> dict[str, float]:
    """Return each feature's median in column order, with the cluster flags one-hot encoding the most common cluster.

    Using medians for the cluster flags could leave them all at 0. An empty table returns an empty dict.
    """
    values = {
        name: value
        for name, value in fit_medians(table, get_feature_names(table)).items()
        if value is not None
    }
    cluster_cols = [name for name in values if name.startswith("cluster_")]
    if cluster_cols:
        cluster_sizes = dict(
            zip(
                cluster_cols,
                table.select(*[F.sum(quote(name)) for name in cluster_cols]).first(),
                strict=True,
            )
        )
        largest_cluster = max(cluster_cols, key=cluster_sizes.get)
        values |= {name: float(name == largest_cluster) for name in cluster_cols}
    return values
