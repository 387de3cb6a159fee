"""Compare distributions of many columns at once, from counts of their distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECIMALS = 9


def value_counts(rows: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """``(by, feature, value, n)`` for every distinct non-null value, rounded so that noise in the last bits does not count."""
    by = list(by or [])
    long = rows.select(*by, *[F.round(F.col(c).cast("double"), DECIMALS).alias(c) for c in columns]).unpivot(
        by, columns, "feature", "value")
    return long.where(F.col("value").isNotNull()).groupBy(*by, "feature", "value").agg(F.count("*").alias("n"))


def distribution_distances(groups: DataFrame, known: DataFrame, columns: list[str], by: str) -> DataFrame:
    """Per group of ``by`` and column: ``n``, both means and ``ks``, the largest distance between the two distributions.

    ``ks`` compares the shares of values up to any point.  A group's share only
    changes at the group's own values, so the largest distance lies at or just
    before one of them.  The known rows are therefore totalled once for all
    groups, and never repeated per group.  Only distinct values are sorted.
    A column without a known value has neither ``known_mean`` nor ``ks``.
    """
    counts, base = value_counts(groups, columns, [by]), value_counts(known, columns)
    points = (base.select("feature", "value", F.col("n").alias("m"))
              .unionByName(counts.select("feature", "value", F.lit(0).cast("long").alias("m")))
              .groupBy("feature", "value").agg(F.sum("m").alias("m")))
    per_column, upwards = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("value")
    total = F.sum("m").over(per_column)
    totalled = points.select(
        "feature", "value", F.when(total > 0, F.sum("m").over(upwards) / total).alias("known_share"),
        F.when(total > 0, F.col("m") / total).alias("known_here"),
        F.when(total > 0, F.sum(F.col("m") * F.col("value")).over(per_column) / total).alias("known_mean"))
    in_group = Window.partitionBy(by, "feature")
    n = F.sum("n").over(in_group)
    shares = counts.select(by, "feature", "value", "n", (F.sum("n").over(in_group.orderBy("value")) / n).alias("share"),
                           (F.col("n") / n).alias("here"))
    at_value = F.abs(F.col("share") - F.col("known_share"))
    before = F.abs((F.col("share") - F.col("here")) - (F.col("known_share") - F.col("known_here")))
    # Sums of shares may miss equality by some last bits.
    distance = F.round(F.max(F.greatest(at_value, before)), 12)
    return shares.join(totalled, ["feature", "value"]).groupBy(by, "feature").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
        F.first("known_mean").alias("known_mean"), distance.alias("ks"))
