"""Pearson correlations and least-squares lines from co-moment aggregates.

Every pair uses only the rows where both columns are present.  Correlation
matrices fold rows into co-moment sums per task; regression lines use
Spark's ``regr_*`` aggregates, which see exactly those rows.  A constant column or fewer than two rows gives a null
coefficient, never a division error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.operators import comoments


def correlation_matrix(df: DataFrame, columns: list[str], x_name: str = "x_column",
                       y_name: str = "y_column") -> DataFrame:
    """One row per ordered pair (x, y, n, r); symmetric, with 1 on a non-constant diagonal.

    The co-moments come from ``comoments.pairwise_moments``: one scan and
    k * k partial rows per task, so many columns cost no more aggregates.
    """
    sums, _ = comoments.pairwise_moments(df, columns)
    m = comoments.centred(sums)
    ok = (F.col("n") >= 2) & F.col("varies") & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))))
    names = F.array(*[F.lit(c) for c in columns])
    return m.select(F.element_at(names, F.col("i") + 1).alias(x_name),
                    F.element_at(names, F.col("j") + 1).alias(y_name),
                    "n", F.when(ok, r).alias("r"))


def regression_lines(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Least-squares line y = intercept + slope x per (x, y) pair, with n and r squared."""
    aggs = []
    for k, (xc, yc) in enumerate(pairs):
        x, y = F.col(xc).cast("double"), F.col(yc).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{k}"), F.regr_sxx(y, x).alias(f"xx{k}"),
                 F.regr_syy(y, x).alias(f"yy{k}"), F.regr_sxy(y, x).alias(f"xy{k}"),
                 F.regr_avgx(y, x).alias(f"mx{k}"), F.regr_avgy(y, x).alias(f"my{k}")]
    moments = df.agg(*aggs)
    entries = []
    for k, (xc, yc) in enumerate(pairs):
        n, sxx, syy, sxy = F.col(f"n{k}"), F.col(f"xx{k}"), F.col(f"yy{k}"), F.col(f"xy{k}")
        ok = (n >= 2) & (sxx > 0)
        slope = F.when(ok, sxy / sxx)
        intercept = F.when(ok, F.col(f"my{k}") - sxy / sxx * F.col(f"mx{k}"))
        r2 = F.when(ok & (syy > 0), (sxy * sxy) / (sxx * syy))
        entries.append(F.struct(F.lit(xc).alias("x_column"), F.lit(yc).alias("y_column"),
                                n.cast("bigint").alias("n"), slope.alias("slope"),
                                intercept.alias("intercept"), r2.alias("r2")))
    return moments.select(F.inline(F.array(*entries)))
