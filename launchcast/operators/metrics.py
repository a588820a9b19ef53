"""Compute classifier metrics from a scores table with grouping columns, ``y_true`` (0 or 1) and ``probability``.

Threshold metrics are plain aggregates. Ranking metrics and curves first count the games at each distinct probability
and then compute range-partitioned running totals, which avoids moving all of a model's scores into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from launchcast.functions.columns import explode_rows, alias_columns
from launchcast.functions.numbers import null_to_zero, ratio_or_zero
from launchcast.operators.ordering import add_running_totals
from launchcast.operators.records import filter_by_keys
from launchcast.sources.storage import materialize

THRESHOLD = 0.5
CONFUSION_COLUMNS = (
    "true_negative",
    "false_positive",
    "false_negative",
    "true_positive",
)
POINT_METRICS = ("accuracy", "precision", "recall", "f1")

AUC_BINS = 4096
AUC_MAX_WIDTH = 0.004
_ROUNDING_MARGIN = 1e-12


def compute_confusion_matrix(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute ``n_games`` and the confusion matrix per group. A probability equal to the threshold predicts 1."""
    label = col("y_true")
    return scores.groupBy(*group_cols).agg(
        *_confusion_counts(col("probability") >= threshold, label, 1 - label)
    )


def compute_point_metrics(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Add accuracy, precision, recall and F1 to :func:`compute_confusion_matrix`. A zero denominator gives 0."""
    return _with_point_metrics(compute_confusion_matrix(scores, group_cols, threshold))


def build_classification_report(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Return five rows per group: per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    n_games = col("n_games")
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    null_value = lit(None).cast("double")
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in neg_metrics}
    weighted = {
        name: (neg_metrics[name] * (tn + fp) + pos_metrics[name] * (tp + fn)) / n_games
        for name in neg_metrics
    }
    entries = [
        {"entry": "0", **neg_metrics, "support": tn + fp},
        {"entry": "1", **pos_metrics, "support": tp + fn},
        {
            "entry": "accuracy",
            "precision": null_value,
            "recall": null_value,
            "f1": (tp + tn) / n_games,
            "support": n_games,
        },
        {"entry": "macro avg", **macro, "support": n_games},
        {"entry": "weighted avg", **weighted, "support": n_games},
    ]
    return compute_confusion_matrix(scores, group_cols, threshold).select(
        *group_cols, explode_rows(entries)
    )


def compute_threshold_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count labels per group and distinct probability, as the shared input to the ranking metrics and curves.

    ``point`` ranks ``threshold`` in descending order. ``positives`` and ``negatives`` count the games at exactly that
    threshold; ``true_positive`` and ``false_positive`` count those at or above it. Each running count also has a
    ``total_`` column with the group total.
    """
    counts = scores.groupBy(*group_cols, col("probability").alias("threshold")).agg(
        *_label_counts()
    )
    return _with_running_counts(counts, group_cols)


def compute_auc_metrics(
    threshold_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact ROC-AUC (ties count as 0.5) and average precision from :func:`compute_threshold_counts`."""
    return threshold_counts.groupBy(*group_cols).agg(*_auc_columns())


def compute_all_metrics(
    threshold_counts: DataFrame,
    group_cols: Sequence[str],
    threshold: float = THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Compute the AUC and point metrics in one aggregation. If ``strict``, a score at the threshold predicts 0."""
    predicted = (
        col("threshold") > threshold if strict else col("threshold") >= threshold
    )
    counts = _confusion_counts(predicted, col("positives"), col("negatives"))
    return _with_point_metrics(
        threshold_counts.groupBy(*group_cols).agg(*_auc_columns(), *counts)
    )


def compute_auc_metrics_from_scores(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact ROC-AUC and average precision directly from scores."""
    return compute_auc_metrics(compute_threshold_counts(scores, group_cols), group_cols)


def roc_curve(threshold_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve from the origin, dropping intermediate points between two equal steps."""
    step = struct("positives", "negatives")
    next_steps = threshold_counts.select(
        *group_cols, (col("point") - 1).alias("point"), step.alias("next_step")
    )
    vertices = (
        threshold_counts.join(next_steps, [*group_cols, "point"], "left")
        .filter((col("point") == 1) | ~step.eqNullSafe(col("next_step")))
        .select(
            *group_cols,
            "threshold",
            "false_positive",
            "true_positive",
            "total_false_positive",
            "total_true_positive",
        )
    )
    numbered = add_running_totals(
        vertices, group_cols, [desc("threshold")], {"point": lit(1)}
    )
    return _with_origin(numbered).select(
        *group_cols,
        "point",
        "threshold",
        "false_positive",
        "true_positive",
        try_divide("false_positive", "total_false_positive").alias("fpr"),
        try_divide("true_positive", "total_true_positive").alias("tpr"),
    )


def precision_recall_curve(
    threshold_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision and recall per threshold, from precision 1 at recall 0, with prevalence as the baseline."""
    at_origin = col("point") == 0
    n_positive = col("total_true_positive")
    n_negative = col("total_false_positive")
    return _with_origin(threshold_counts).select(
        *group_cols,
        "point",
        "threshold",
        when(at_origin, 1.0).otherwise(_cumulative_precision()).alias("precision"),
        when(at_origin, 0.0)
        .otherwise(try_divide("true_positive", n_positive))
        .alias("recall"),
        (n_positive / (n_positive + n_negative)).alias("baseline"),
    )


def approx_roc_auc(
    scores: DataFrame,
    group_cols: Sequence[str],
    bins: int = AUC_BINS,
    max_width: float = AUC_MAX_WIDTH,
) -> DataFrame:
    """Estimate each group's ROC-AUC, with bounds ``auc_low`` and ``auc_high`` at most ``max_width`` apart.

    Scores are counted in equal-width bins, so only the order of pairs within a bin is unknown. If that uncertainty
    exceeds a group's error budget, only the scores in its dense bins are ranked exactly.
    """
    binned = scores.withColumn("bin", floor(col("probability") * bins))
    histogram = binned.groupBy(*group_cols, "bin").agg(
        F.max("probability").alias("threshold"),
        (F.min("probability") < F.max("probability")).alias("mixed"),
        *_label_counts(),
    )
    group_window = Window.partitionBy(*group_cols)
    positive_share, negative_share = (
        try_divide(name, F.sum(name).over(group_window))
        for name in ("positives", "negatives")
    )
    weighted_bins = histogram.withColumns(
        {
            "unknown": null_to_zero(
                when(col("mixed"), positive_share * negative_share)
            ),
            "mass": (positive_share + negative_share) / 2,
        }
    )
    # Bin masses sum to 1 per group, so if each bin is within its share of the error budget, the group is within budget.
    error_budget = max_width - 4 * _ROUNDING_MARGIN
    is_dense = (F.sum("unknown").over(group_window) > error_budget) & (
        col("unknown") > error_budget * col("mass")
    )
    bin_stats = materialize(
        weighted_bins.withColumn("crowded", is_dense.eqNullSafe(True))
    )

    threshold_counts = bin_stats.filter("NOT crowded").select(
        *group_cols, "threshold", "positives", "negatives"
    )
    if not bin_stats.filter("crowded").isEmpty():
        dense_bin_scores = filter_by_keys(
            binned, bin_stats.filter("crowded").select(*group_cols, "bin")
        )
        exact_counts = dense_bin_scores.groupBy(
            *group_cols, col("probability").alias("threshold")
        ).agg(*_label_counts())
        threshold_counts = threshold_counts.unionByName(exact_counts)

    widths = bin_stats.groupBy(*group_cols).agg(
        F.sum(when(col("crowded"), 0).otherwise(col("unknown"))).alias("width")
    )
    estimate = col("roc_auc")
    margin = col("width") / 2 + _ROUNDING_MARGIN
    bounds = {
        "auc_low": when(estimate < margin, 0.0).otherwise(estimate - margin),
        "auc_high": when(estimate + margin > 1, 1.0).otherwise(estimate + margin),
    }
    estimates = compute_auc_metrics(
        _with_running_counts(threshold_counts, group_cols), group_cols
    ).join(widths, list(group_cols))
    return estimates.select(
        *group_cols, "n_positive", "n_negative", "roc_auc", *alias_columns(bounds)
    )


def _auc_columns() -> list[Column]:
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    u_statistic = F.sum(
        col("negatives") * (col("true_positive") - col("positives") / 2)
    )
    return [
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(u_statistic, n_positive.cast("double") * n_negative).alias(
            "roc_auc"
        ),
        try_divide(F.sum(col("positives") * _cumulative_precision()), n_positive).alias(
            "pr_auc"
        ),
    ]


def _confusion_counts(
    predicted: Column, positives: Column, negatives: Column
) -> list[Column]:
    cases = (
        (negatives, ~predicted),
        (negatives, predicted),
        (positives, ~predicted),
        (positives, predicted),
    )
    counts = [F.sum(when(condition, count).otherwise(0)) for count, condition in cases]
    return alias_columns(
        {
            "n_games": F.sum(positives + negatives),
            **dict(zip(CONFUSION_COLUMNS, counts, strict=True)),
        }
    )


def _with_point_metrics(counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {"accuracy": (tp + tn) / col("n_games"), **_class_metrics(tp, fp, fn)}
    )


def _label_counts() -> list[Column]:
    return [
        count_if(col("y_true") == 1).alias("positives"),
        count_if(col("y_true") == 0).alias("negatives"),
    ]


def _with_running_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sum_exprs = {
        "point": lit(1),
        "true_positive": col("positives"),
        "false_positive": col("negatives"),
    }
    return add_running_totals(counts, group_cols, [desc("threshold")], sum_exprs)


def _cumulative_precision() -> Column:
    return try_divide("true_positive", col("true_positive") + col("false_positive"))


def _with_origin(points: DataFrame) -> DataFrame:
    """Add an origin row (point 0, null threshold, zero counts) before each group's point 1."""
    is_origin = explode(
        when(col("point") == 1, lit([True, False])).otherwise(lit([False]))
    )
    origin_values = {
        "point": 0,
        "threshold": None,
        "true_positive": 0,
        "false_positive": 0,
    }
    return points.withColumn("is_origin", is_origin).withColumns(
        {
            name: when(col("is_origin"), value).otherwise(col(name))
            for name, value in origin_values.items()
        }
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
