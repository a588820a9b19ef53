"""Build feature rows from what-if form scenarios. Features are plain projections, so they also work on streams."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    count,
    lit,
    size,
    when,
)

from launchcast.functions.columns import alias_columns
from launchcast.functions.labels import lift_points, verdict
from launchcast.functions.numbers import finite_or_null, indicator

# Options available in the what-if form.
FORM_GENRES = (
    "Action",
    "Adventure",
    "Indie",
    "RPG",
    "Strategy",
    "Simulation",
    "Free To Play",
    "Casual",
    "Massively Multiplayer",
    "Sports",
    "Early Access",
    "Racing",
)
FORM_TAGS = (
    "Story Rich",
    "Atmospheric",
    "Open World",
    "Survival",
    "Sandbox",
    "Difficult",
    "First Person",
    "Shooter",
    "Funny",
    "Sci-Fi",
    "Fantasy",
    "Exploration",
)

# Maps each play mode feature to the modes that enable it.
PLAY_MODE_FLAGS = {
    "cat_single_player": ("Single-player", "Mixed"),
    "cat_multi_player": ("Multi-player", "Mixed"),
    "cat_co_op": ("Co-op",),
    "tag_singleplayer": ("Single-player", "Mixed"),
    "tag_multiplayer": ("Multi-player", "Mixed"),
    "tag_co_op": ("Co-op",),
}

PASSTHROUGH_INPUTS = (
    "n_supported_languages",
    "n_achievements",
    "supports_windows",
    "supports_mac",
    "supports_linux",
)


def build_form_features() -> dict[str, Column]:
    """Return expressions for the features a scenario can set, keyed by name. Missing or invalid inputs yield null."""
    price = finite_or_null(col("price_usd"))
    month = when(col("release_month").between(1, 12), col("release_month"))
    features = {
        "price_usd": price,
        "is_free": price == 0,
        "release_month": month,
        "release_quarter": ceil(month / 3),
        **{name: col(name) for name in PASSTHROUGH_INPUTS},
    }
    for genre in FORM_GENRES:
        has_genre = (col("primary_genre") == genre) | array_contains(
            "secondary_genres", genre
        )
        features[_to_feature_name("genre", genre)] = indicator(has_genre)
    for tag in FORM_TAGS:
        features[_to_feature_name("tag", tag)] = indicator(array_contains("tags", tag))
    for name, modes in PLAY_MODE_FLAGS.items():
        features[name] = indicator(col("play_mode").isin(*modes))
    return {name: value.cast("double") for name, value in features.items()}


def fill_scenario_defaults(
    scenarios: DataFrame,
    defaults: Mapping[str, float],
    keep_columns: Iterable[str] = ("scenario_id",),
) -> DataFrame:
    """Select ``keep_columns`` and one column per feature in ``defaults``, filling unset values with the default."""
    return scenarios.select(
        *keep_columns,
        *alias_columns(_coalesce_with_defaults(build_form_features(), defaults)),
    )


def build_feature_rows(
    scenarios: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Build a default-filled feature array per scenario, with counts of overridden features and ignored inputs."""
    features = build_form_features()

    def count_non_null(names: Iterable[str]) -> Column:
        return size(array_compact(array(*[features[name] for name in names])))

    return scenarios.select(
        "scenario_id",
        array(*_coalesce_with_defaults(features, defaults).values())
        .cast("array<double>")
        .alias("features"),
        count_non_null(name for name in features if name in defaults).alias(
            "n_overridden"
        ),
        count_non_null(name for name in features if name not in defaults).alias(
            "n_ignored"
        ),
    )


def with_verdict(scored: DataFrame, probability_col: str = "probability") -> DataFrame:
    """Add the funding ``verdict`` and the ``lift_points`` over the base rate."""
    return scored.withColumns(
        {
            "verdict": verdict(col(probability_col)),
            "lift_points": lift_points(col(probability_col)),
        }
    )


def summarize_verdict_changes(
    scored: DataFrame, earlier_col: str, later_col: str
) -> DataFrame:
    """Aggregate scenario counts and probability shifts by the pair of verdicts from two probability columns."""
    verdicts = {
        "earlier_verdict": verdict(col(earlier_col)),
        "later_verdict": verdict(col(later_col)),
    }
    shift = col(later_col) - col(earlier_col)
    aggregations = {
        "n_scenarios": count("*"),
        "mean_shift": avg(shift),
        "largest_shift": F.max(F.abs(shift)),
    }
    return scored.groupBy(*alias_columns(verdicts)).agg(*alias_columns(aggregations))


def _coalesce_with_defaults(
    features: Mapping[str, Column], defaults: Mapping[str, float]
) -> dict[str, Column]:
    return {
        name: (
            coalesce(features[name], lit(default)) if name in features else lit(default)
        )
        for name, default in defaults.items()
    }


def _to_feature_name(prefix: str, choice: str) -> str:
    return f"{prefix}_{choice.lower().replace(' ', '_').replace('-', '_')}"
