"""Success criteria and display labels for results."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_divide, when

from launchcast.functions.numbers import indicator

# A game is successful if it meets both the minimum positive review ratio and the minimum review count.
MIN_POSITIVE_RATIO = 0.80
MIN_TOTAL_REVIEWS = 500

# Probability thresholds for funding or reviewing a planned game, and the baseline for measuring lift.
GREENLIGHT_THRESHOLD = 0.80
REVIEW_THRESHOLD = 0.65
BASE_RATE = 0.7337


def review_label_columns(
    positive: Column,
    negative: Column,
    min_ratio: float = MIN_POSITIVE_RATIO,
    min_total: int = MIN_TOTAL_REVIEWS,
) -> dict[str, Column]:
    """Return the review count, positive ratio and success label (null without reviews), keyed by column name."""
    total = positive + negative
    ratio = when(total > 0, try_divide(positive, total))
    return {
        "total_reviews": total,
        "positive_review_ratio": ratio,
        "is_successful": when(
            total != 0, indicator((ratio >= min_ratio) & (total >= min_total))
        ),
    }


def format_success_label(label: Column) -> Column:
    """Format the success label for display on the game map."""
    return (
        when(label == 1, "Successful (Very Positive)")
        .when(label == 0, "Below threshold")
        .otherwise("Unknown")
    )


def cluster_name(cluster_id: Column) -> Column:
    """Return the display name of a cluster."""
    return concat(lit("Cluster "), cluster_id.cast("string"))


def verdict(
    probability: Column,
    greenlight_from: float = GREENLIGHT_THRESHOLD,
    review_from: float = REVIEW_THRESHOLD,
) -> Column:
    """Map a success probability to a funding verdict."""
    return (
        when(probability >= greenlight_from, "greenlight")
        .when(probability >= review_from, "review")
        .otherwise("reconsider")
    )


def lift_points(probability: Column, base_rate: float = BASE_RATE) -> Column:
    """Return the lift over the base rate in percentage points."""
    return (probability - base_rate) * 100
