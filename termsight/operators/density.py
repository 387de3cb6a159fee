"""Two-dimensional class counts on equal-width grids, the table behind a scatter plot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.operators.histogram import bin_index


def class_density(df: DataFrame, pairs: list[tuple[str, str]], label: str = "y", bins: int = 20) -> DataFrame:
    """(x_feature, y_feature, x_bin, y_bin, label, n) for every occupied cell of every pair.

    Each pair's axes are binned over the rows where both values are present,
    by the histogram rule.  The ranges table has one row per pair.
    """
    entries = [F.struct(F.lit(x).alias("x_feature"), F.lit(y).alias("y_feature"),
                        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
               for x, y in pairs]
    long = (df.select(F.col(label).alias("label"), F.inline(F.array(*entries)))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    raw = long.groupBy("x_feature", "y_feature").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                                     F.min("y").alias("y0"), F.max("y").alias("y1"))

    def widen(lo, hi):
        same = F.col(lo) == F.col(hi)
        return (F.when(same, F.col(lo) - 0.5).otherwise(F.col(lo)), F.when(same, F.col(hi) + 0.5).otherwise(F.col(hi)))

    xlo, xhi = widen("x0", "x1")
    ylo, yhi = widen("y0", "y1")
    ranges = raw.select("x_feature", "y_feature", xlo.alias("xlo"), xhi.alias("xhi"), ylo.alias("ylo"), yhi.alias("yhi"))
    # At most one row per requested pair.
    cells = long.join(F.broadcast(ranges), ["x_feature", "y_feature"]).select(
        "x_feature", "y_feature",
        bin_index(F.col("x"), F.col("xlo"), F.col("xhi"), bins).alias("x_bin"),
        bin_index(F.col("y"), F.col("ylo"), F.col("yhi"), bins).alias("y_bin"),
        F.col("label").cast("int").alias("label"))
    return cells.groupBy("x_feature", "y_feature", "x_bin", "y_bin", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
