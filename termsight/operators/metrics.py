"""Exact classification metrics over a scored table (label, score, prediction).

Curves are built from one aggregate per distinct score followed by running
totals over the scores in descending order.  The running totals use the
bucketed ranking of ``ranking.running_totals``, so no task ever holds the
whole score table; nothing is binned or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.operators import ranking
from termsight.session import cut_lineage


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of tp, fp, fn, tn counts."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
                      F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
                      F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
                      F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"))


def _ratio(num, den, empty=0.0):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(empty))


def recall(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    c = confusion(scored, label, prediction)
    return c.select(_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def precision(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    c = confusion(scored, label, prediction)
    return c.select(_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    c = confusion(scored, label, prediction)
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select(F.when(total > 0, (F.col("tp") + F.col("tn")) / total).alias("accuracy"))


def f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    c = confusion(scored, label, prediction)
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return c.select(_ratio(2 * F.col("tp"), den).alias("f1"))


def per_score(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score, checkpointed: several passes read it."""
    per = (scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
           .groupBy(F.col(score).alias("score"))
           .agg(F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
                F.count_if(F.col(label) == 0).cast("bigint").alias("neg")))
    return cut_lineage(per)


def score_table(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score: positives, negatives, and their running totals from the top score down."""
    return ranking.running_totals(per_score(scored, label, score), "score", ["pos", "neg"], descending=True)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC, ties counted half: sum of pos * (negatives below + half the tied) / (P N)."""
    t = score_table(scored, label, score)
    # With running totals from the top, the negatives below a score are N - cum_neg.
    d = "decimal(38,0)"
    agg = t.agg(F.sum(F.col("pos").cast(d)).alias("P"), F.sum(F.col("neg").cast(d)).alias("N"),
                F.sum(F.col("pos").cast(d) * F.col("cum_neg").cast(d)).alias("pc"),
                F.sum(F.col("pos").cast(d) * F.col("neg").cast(d)).alias("pn"))
    num = (F.lit(2) * F.col("P") * F.col("N") - F.lit(2) * F.col("pc") + F.col("pn")).cast("double")
    den = (F.lit(2) * F.col("P") * F.col("N")).cast("double")
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0), num / den).alias("roc_auc"))


def pr_points(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision-recall points per distinct score down to where recall first reaches 1.

    Each point also carries the previous (higher-threshold) point, taken from
    the running totals before it, so the area needs no ordered window.
    """
    per = per_score(scored, label, score)
    total_pos = per.agg(F.sum("pos")).first()[0] or 0
    t = ranking.running_totals(per, "score", ["pos", "neg"], descending=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    return (t.where(prev_tp < F.lit(total_pos))
            .select(F.col("score").alias("threshold"),
                    (tp / (tp + fp)).alias("precision"),
                    (tp / F.lit(float(total_pos))).alias("recall"),
                    F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(F.lit(1.0)).alias("prev_precision"),
                    (prev_tp / F.lit(float(total_pos))).alias("prev_recall")))


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, precision, recall) per distinct score, plus the end point (null, 1, 0)."""
    pts = pr_points(scored, label, score)
    curve = pts.select("threshold", "precision", "recall")
    if pts.limit(1).count() == 0:
        return curve
    end = pts.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return curve.unionByName(end)


def pr_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the precision-recall curve (not average precision)."""
    pts = pr_points(scored, label, score)
    area = (F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / 2
    return pts.agg(F.sum(area).alias("pr_auc"))
