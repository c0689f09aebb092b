"""Evaluate late departure as a predictor of late arrival, the baseline for any delay model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, lit

from airside.functions.numbers import flag
from airside.operators import metrics
from airside.operators.flights import DELAY_THRESHOLD_MINUTES
from airside.operators.rows import union_by_name
from airside.sources.tables import create_local_table, read_table

__all__ = ["delay_confusion_matrix", "delay_classification_report", "delay_roc_auc"]

_OVERALL = "all"


def delay_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by whether they arrived late and whether they departed late."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_predict_late_arrivals(spark, data_dir))
    )


def delay_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy of a late departure as a predictor of a late arrival."""
    return metrics.classification_report(
        metrics.confusion_counts(_predict_late_arrivals(spark, data_dir))
    )


def delay_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of departure delay as a predictor of late arrival, overall and per carrier."""
    scopes = array(lit(_OVERALL), concat(lit("carrier:"), "op_carrier"))
    predictions = _predict_late_arrivals(spark, data_dir).select(
        explode(scopes).alias("scope"), "dep_delay", "actual"
    )
    # An unlabeled row does not affect the metric, but ensures the overall row is reported even with no flights.
    placeholder = create_local_table(
        spark, [(_OVERALL, 0.0)], "scope string, dep_delay double"
    )
    return metrics.roc_auc(
        union_by_name([predictions.dropna(), placeholder]), "dep_delay", by=["scope"]
    )


def _predict_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    dep_delay = col("dep_delay")
    arr_delay = col("arr_delay")
    flights = read_table(spark, data_dir, "flights_middle").filter(
        dep_delay.isNotNull() & arr_delay.isNotNull()
    )
    return flights.withColumns(
        {
            "actual": flag(arr_delay > DELAY_THRESHOLD_MINUTES),
            "predicted": flag(dep_delay > DELAY_THRESHOLD_MINUTES),
        }
    )
