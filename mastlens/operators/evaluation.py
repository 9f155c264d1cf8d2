"""Binary classification metrics for scores and predictions. Label 1 is positive; 0 and null are negative.

Curves and AUC are exact: rows are counted per distinct score, and cumulative counts are computed over score ranges.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from mastlens.operators.running import add_running_totals

# A row is predicted positive if its probability is above this threshold.
CLASSIFICATION_THRESHOLD = 0.5


def predicted(probability_col: str) -> Column:
    """Convert a probability column to a predicted label of 0 or 1."""
    return (col(probability_col) > CLASSIFICATION_THRESHOLD).cast("int")


def _cumulative_label_counts(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str],
    weight_expr: str,
    max_group_size: float = math.inf,
) -> DataFrame:
    counts_df = (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, col(score_col).alias("threshold"))
        .agg(
            expr(f"sum(if({label_col} = 1, {weight_expr}, 0)) AS positives"),
            expr(f"sum(if({label_col} = 1, 0, {weight_expr})) AS negatives"),
        )
    )
    return add_running_totals(
        counts_df,
        [desc("threshold")],
        ["positives", "negatives"],
        group_cols,
        max_group_size,
    )


def roc_points(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return confusion counts and rates using each distinct score as an inclusive ``threshold``."""
    counts_df = _cumulative_label_counts(df, score_col, label_col, (), "1").selectExpr(
        "threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "total_negatives - running_negatives AS tn",
        "total_positives - running_positives AS fn",
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
        "tp / (tp + fp) AS precision_score",
        "(tp + tn) / (tp + fp + tn + fn) AS accuracy",
    )


def auc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str],
    weight_expr: str = "1",
    max_group_size: float = math.inf,
) -> DataFrame:
    """Compute ROC AUC per group: the probability that a positive row outscores a negative one, with ties counting half.

    Returns ``group_cols``, ``positives``, ``negatives`` and ``auc``, which is null if a class is absent. Rows with a
    null score are excluded. Pass ``max_group_size`` if an upper bound on the rows per group is known.
    """
    u_statistic = (
        "sum(positives * (total_negatives - running_negatives + negatives / 2))"
    )
    return (
        _cumulative_label_counts(
            df, score_col, label_col, group_cols, weight_expr, max_group_size
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            expr(
                f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def confusion(
    df: DataFrame, prediction_col: str, label_col: str, weight_expr: str = "1"
) -> DataFrame:
    """Return the confusion matrix as a single row with the counts ``tp``, ``fp``, ``tn`` and ``fn``."""
    grouped = df.groupBy(
        col(prediction_col).alias("said"), expr(f"int({label_col} <=> 1) AS truth")
    )
    cells = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    return grouped.agg(expr(f"sum({weight_expr}) AS count")).selectExpr(
        *[
            f"zeroifnull(sum(count) FILTER (WHERE said = {prediction} AND truth = {label})) AS {name}"
            for name, (prediction, label) in cells.items()
        ]
    )


def _metric_expressions(
    correct_count: str, predicted_count: str, support: str
) -> list[str]:
    return [
        f"zeroifnull(try_divide({correct_count}, {predicted_count})) AS precision_score",
        f"zeroifnull(try_divide({correct_count}, {support})) AS recall_score",
        f"zeroifnull(try_divide(2 * {correct_count}, {predicted_count} + {support})) AS f1_score",
    ]


def add_binary_metrics(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add totals, accuracy, and the positive class's precision, recall and F1 to confusion counts."""
    return counts_df.selectExpr(
        *group_cols,
        "tp + fp + tn + fn AS row_count",
        "tp + fn AS positives",
        *["tp", "fp", "tn", "fn"],
        "zeroifnull(try_divide(tp + tn, tp + fp + tn + fn)) AS accuracy",
        *_metric_expressions("tp", "tp + fp", "tp + fn"),
    )


def classification_report(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1 from confusion counts, with macro and weighted averages."""
    per_class_df = counts_df.selectExpr(
        *group_cols,
        "stack(2, '0', tn + fp, tn + fn, tn, '1', tp + fn, tp + fp, tp) AS (class, support, predicted, correct)",
        "zeroifnull(try_divide(tp + tn, tp + fp + tn + fn)) AS accuracy",
    ).selectExpr("*", *_metric_expressions("correct", "predicted", "support"))
    # Each class contributes to three report rows: its own, the macro average and the weighted average.
    stacked_df = per_class_df.selectExpr(
        "*",
        "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', support) AS (class_name, weight)",
    )
    return stacked_df.groupBy(*group_cols, "class_name").agg(
        *[
            F.sum(count_col).alias(count_col)
            for count_col in ("support", "predicted", "correct")
        ],
        *[
            expr(
                f"zeroifnull(try_divide(sum(weight * {metric}), sum(weight))) AS {metric}"
            )
            for metric in ("precision_score", "recall_score", "f1_score")
        ],
        F.max("accuracy").alias("accuracy"),
    )
