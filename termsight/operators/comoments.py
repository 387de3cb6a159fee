"""Pairwise co-moments of many numeric columns in one pass.

For every pair of columns (i, j), sums over the rows where both are present:
n, sum x_i, sum x_j, sum x_i^2, sum x_j^2, sum x_i x_j.  Each task folds its
rows into these 6 x k x k sums with a few NumPy matrix products, and Spark
adds the per-task sums by pair, so the cost is one scan plus k*k rows per
task, however many pairs there are.  Values are shifted by each column's
minimum first, which keeps the sums well conditioned and makes a constant
column exactly zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.session import ship_package

MOMENT_SCHEMA = ("i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double, "
                 "lox double, hix double, loy double, hiy double")


def _fold(columns: list[str], shifts: list[float], complete_rows: bool):
    k = len(columns)
    shift = np.array([0.0 if s is None else s for s in shifts])

    def fold(batches):
        acc = np.zeros((6, k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=np.float64, na_value=np.nan) - shift
            m = ~np.isnan(x)
            if complete_rows:  # all pairs share the same rows, so each column is summed once
                x = x[m.all(axis=1)]
                for at, column in ((1, x.sum(axis=0)), (3, (x * x).sum(axis=0))):
                    acc[at] += column[:, None]
                    acc[at + 1] += column
                acc[0] += len(x)
                acc[5] += x.T @ x
                low = np.minimum(low, x.min(axis=0, initial=np.inf)[:, None])
                high = np.maximum(high, x.max(axis=0, initial=-np.inf)[:, None])
                continue
            mf = m.astype(np.float64)
            x0 = np.where(m, x, 0.0)
            acc[0] += mf.T @ mf
            sx = x0.T @ mf
            sxx = (x0 * x0).T @ mf
            acc[1] += sx
            acc[2] += sx.T
            acc[3] += sxx
            acc[4] += sxx.T
            acc[5] += x0.T @ x0
            for i in range(k):
                both = m & m[:, i:i + 1]
                low[i] = np.minimum(low[i], np.where(both, x[:, i:i + 1], np.inf).min(axis=0, initial=np.inf))
                high[i] = np.maximum(high[i], np.where(both, x[:, i:i + 1], -np.inf).max(axis=0, initial=-np.inf))
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype(np.int32), "j": jj.ravel().astype(np.int32),
                            "n": acc[0].ravel(), "sx": acc[1].ravel(), "sy": acc[2].ravel(),
                            "sxx": acc[3].ravel(), "syy": acc[4].ravel(), "sxy": acc[5].ravel(),
                            "lox": low.ravel(), "hix": high.ravel(), "loy": low.T.ravel(), "hiy": high.T.ravel()})
    return fold


def pairwise_moments(df: DataFrame, columns: list[str], complete_rows: bool = False) -> tuple[DataFrame, list]:
    """Long table (i, j, n, sx, sy, sxx, syy, sxy) of shifted sums, and the shifts used.

    With ``complete_rows`` only rows where every column is present count.
    """
    ship_package(df.sparkSession)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    mins = values.agg(*[F.min(c).alias(c) for c in columns]).first()
    shifts = [mins[c] for c in columns]
    sums = (values.mapInPandas(_fold(columns, shifts, complete_rows), MOMENT_SCHEMA)
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]],
                                    *[F.min(c).alias(c) for c in ["lox", "loy"]], *[F.max(c).alias(c) for c in ["hix", "hiy"]]))
    return sums, shifts


def centred(sums: DataFrame) -> DataFrame:
    """Add n-scaled central moments: vx = n sxx - sx^2, vy likewise, cxy = n sxy - sx sy.

    ``varies`` tells whether both columns take more than one value over the
    pair's rows; rounding can leave a constant column a tiny variance.
    """
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    return sums.select("i", "j", n.cast("bigint").alias("n"),
                       (n * F.col("sxx") - sx * sx).alias("vx"),
                       (n * F.col("syy") - sy * sy).alias("vy"),
                       (n * F.col("sxy") - sx * sy).alias("cxy"),
                       ((F.col("lox") < F.col("hix")) & (F.col("loy") < F.col("hiy"))).alias("varies"))
