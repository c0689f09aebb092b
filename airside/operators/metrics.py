"""Exact binary classification metrics over ``actual`` and ``predicted`` columns with labels 0 and 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from airside.functions.numbers import safe_divide
from airside.operators.rows import with_running_total
from airside.sources.scratch import materialize

_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, overall or per group, with 1 as the positive class."""
    return predictions_df.groupBy(*by).agg(
        *[
            count_if((col("actual") == actual) & (col("predicted") == predicted)).alias(
                outcome
            )
            for outcome, (actual, predicted) in _OUTCOMES.items()
        ]
    )


def accuracy() -> Column:
    """Return an accuracy expression over the output of ``confusion_counts``."""
    return safe_divide(
        col("tp") + col("tn"), col("tp") + col("fp") + col("fn") + col("tn")
    )


def class_metrics(label: int) -> dict[str, Column]:
    """Return precision, recall and F1 expressions for one class over the output of ``confusion_counts``."""
    tp, fp, fn = map(col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp"))
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot ``confusion_counts`` into four rows of ``actual``, ``predicted`` and ``n_flights``."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(name).alias("n_flights"),
        )
        for name, (actual, predicted) in _OUTCOMES.items()
    ]
    return counts_df.select(inline(sort_array(array(*cells))))


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Compute per-class metrics, their macro and weighted averages, and accuracy from ``confusion_counts``."""
    negative = class_metrics(0)
    positive = class_metrics(1)
    n_negative = col("tn") + col("fp")
    n_positive = col("tp") + col("fn")
    total = n_negative + n_positive
    macro_avg = {name: (negative[name] + positive[name]) / 2 for name in negative}
    weighted_avg = {
        name: safe_divide(
            negative[name] * n_negative + positive[name] * n_positive, total
        )
        for name in negative
    }

    def build_row(label: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return struct(
            lit(label).alias("label"),
            *metric_cols,
            support.alias("support"),
            accuracy().alias("accuracy"),
        )

    report_rows = array(
        build_row("0", negative, n_negative),
        build_row("1", positive, n_positive),
        build_row("macro avg", macro_avg, total),
        build_row("weighted avg", weighted_avg, total),
    )
    return counts_df.select(inline(report_rows))


def roc_auc(scored_df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group. AUC is null if a class is absent.

    Rows are first aggregated to counts per distinct score. The positives at a score outrank all negatives
    with a lower score and tie with those at the same score, so no pairwise join is needed.
    """
    score_counts_df = scored_df.groupBy(*by, score_col).agg(
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
    )
    cumulative_df = with_running_total(
        materialize(score_counts_df, "scores"),
        by,
        score_col,
        "negatives",
        "negatives_so_far",
    )
    doubled_u_term = col("positives").cast("decimal(18,0)") * (
        2 * col("negatives_so_far") - col("negatives")
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_df.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        try_divide(F.sum(doubled_u_term).cast("double"), 2 * n_pairs).alias("auc"),
    )
