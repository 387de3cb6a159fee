"""Equal-width histograms of many series in one pass.

Input is long: (series, x).  Each series' range comes from one small
aggregate; every value is binned with the same expression the bin edges use,
counted per (series, bin), and the full grid of bins is filled in so that
empty bins appear with a zero count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bin_index(x, lo, hi, bins: int):
    """least(floor((x - lo) * B / (hi - lo)), B - 1): the last bin includes the maximum."""
    return F.least(F.floor((x - lo) * F.lit(float(bins)) / (hi - lo)), F.lit(bins - 1)).cast("int")


def histogram(long: DataFrame, series: str, value: str, bins: int,
              series_bound: int | None = None) -> DataFrame:
    """(series, bin, bin_lo, bin_hi, n) for every bin of every series with a non-null value.

    A constant series is widened by 0.5 on each side.  The ranges table has
    one row per series.  It is broadcast where the caller knows a bound on the
    number of series, ``series_bound`` (such as the number of unpivoted
    columns); otherwise the planner chooses the join.
    """
    vals = long.where(F.col(value).isNotNull()).select(series, F.col(value).cast("double").alias("_x"))
    raw = vals.groupBy(series).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    equal = F.col("_min") == F.col("_max")
    ranges = raw.select(series,
                        F.when(equal, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
                        F.when(equal, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    small = F.broadcast(ranges) if series_bound is not None else ranges
    counts = (vals.join(small, series)
              .select(series, bin_index(F.col("_x"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
              .groupBy(series, "bin").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    width = F.col("_hi") - F.col("_lo")
    grid = (ranges.select(series, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .select(series, "bin",
                    (F.col("_lo") + F.col("bin") * width / F.lit(float(bins))).alias("bin_lo"),
                    (F.col("_lo") + (F.col("bin") + 1) * width / F.lit(float(bins))).alias("bin_hi")))
    return (grid.join(counts, [series, "bin"], "left")
            .select(series, F.col("bin").cast("int").alias("bin"), "bin_lo", "bin_hi",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def wide_histogram(df: DataFrame, columns: list[str], bins: int, name: str = "column_name") -> DataFrame:
    """Histograms of several numeric columns, unpivoted into one long input first."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, name, "_value")
    return histogram(long, name, "_value", bins, series_bound=len(columns))
