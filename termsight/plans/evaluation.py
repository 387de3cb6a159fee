"""Evaluation jobs over a scored table.

Without a model, the contacts themselves give a scored table with many tied
scores: label 1 for 'yes', score (5 - euribor3m) / 5 and prediction
score > 0.5.  The same metric operators evaluate model scores elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.operators import metrics
from termsight.plans.contacts import distinct_contacts


def rate_scored_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, score, prediction) of the distinct contacts scored by the interest rate."""
    d = distinct_contacts(spark, data_dir).where(F.col("y").isin("yes", "no") & F.col("euribor3m").isNotNull())
    score = (F.lit(5.0) - F.col("euribor3m")) / F.lit(5.0)
    return d.select(F.when(F.col("y") == "yes", 1).otherwise(0).alias("label"), score.alias("score"),
                    F.when(score > 0.5, 1).otherwise(0).alias("prediction"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the rate-scored contacts, ties counted half."""
    return metrics.roc_auc(rate_scored_contacts(spark, data_dir))


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the positive class of the rate-scored contacts."""
    return metrics.recall(rate_scored_contacts(spark, data_dir))


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the positive class of the rate-scored contacts."""
    return metrics.precision(rate_scored_contacts(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the rate-scored contacts."""
    return metrics.accuracy(rate_scored_contacts(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of the rate-scored contacts."""
    return metrics.pr_curve(rate_scored_contacts(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve of the rate-scored contacts."""
    return metrics.pr_auc(rate_scored_contacts(spark, data_dir))


def f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 score of the positive class of the rate-scored contacts (0 when undefined)."""
    return metrics.f1(rate_scored_contacts(spark, data_dir))
