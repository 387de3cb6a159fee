"""Bootstrap confidence bands of least-squares lines, drawn per distinct pair of values.

Each replicate resamples the rows with replacement.  At scale this is done as a
Poisson bootstrap: a row enters a replicate with a Poisson(1) weight.  Rows with
equal values enter a line's sums alike, and their weights add up to one
Poisson(count) draw.  So rows are counted per combination of values first, and
each combination draws once per replicate, however many rows it stands for.  The
draws depend on the values and the seed alone.  Each task folds its combinations
into five weighted sums per replicate; Spark adds these up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.session import ship_package

from termsight.operators import correlation

_CHUNK = 2048


def poisson_weights(keys: np.ndarray, counts: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Poisson(count) weights, one row per key and one column per replicate."""
    return np.stack([np.random.Generator(np.random.Philox(key=[seed, key])).poisson(n, replicates)
                     for key, n in zip(keys.astype(np.uint64), counts)]).astype(np.float64)


def _replicate_sums(pairs: int, replicates: int, seed: int):
    def fold(batches):
        for pdf in batches:
            keys = pdf["key"].to_numpy(dtype=np.int64)
            acc = np.zeros((pairs, 5, replicates))
            for start in range(0, len(pdf), _CHUNK):
                sl = slice(start, start + _CHUNK)
                w = poisson_weights(keys[sl], pdf["n"].to_numpy()[sl], replicates, seed)
                for p in range(pairs):
                    x = pdf[f"x{p}"].to_numpy(dtype=np.float64, na_value=np.nan)[sl]
                    y = pdf[f"y{p}"].to_numpy(dtype=np.float64, na_value=np.nan)[sl]
                    ok = ~(np.isnan(x) | np.isnan(y))
                    x0, y0 = np.where(ok, x, 0.0), np.where(ok, y, 0.0)
                    acc[p, 0] += ok.astype(np.float64) @ w
                    acc[p, 1] += x0 @ w
                    acc[p, 2] += y0 @ w
                    acc[p, 3] += (x0 * x0) @ w
                    acc[p, 4] += (x0 * y0) @ w
            rows = [(p, r, *acc[p, :, r]) for p in range(pairs) for r in range(replicates)]
            yield pd.DataFrame(rows, columns=["pair", "rep", "sw", "sx", "sy", "sxx", "sxy"])
    return fold


def regression_band(df: DataFrame, pairs: list[tuple[str, str]], points: int,
                    replicates: int, seed: int, level: float = 0.95) -> DataFrame:
    """(x_column, y_column, point, x, fit, lower, upper) for each line and grid point.

    ``x`` runs evenly from the minimum to the maximum of x over the line's
    rows; ``fit`` is the full-data line; ``lower``/``upper`` are percentiles
    of the replicate lines' values at x.
    """
    ship_package(df.sparkSession)
    names = sorted({c for pair in pairs for c in pair})
    counted = df.groupBy(*names).agg(F.count("*").alias("n"))
    cols = [F.xxhash64(*names).alias("key"), "n"]
    for p, (xc, yc) in enumerate(pairs):
        cols += [F.col(xc).cast("double").alias(f"x{p}"), F.col(yc).cast("double").alias(f"y{p}")]
    rows = counted.select(*cols)
    lines = correlation.regression_lines(df, pairs)
    ranges = df.agg(*[F.min(F.when(F.col(yc).isNotNull(), F.col(xc))).cast("double").alias(f"lo{p}")
                      for p, (xc, yc) in enumerate(pairs)],
                    *[F.max(F.when(F.col(yc).isNotNull(), F.col(xc))).cast("double").alias(f"hi{p}")
                      for p, (xc, yc) in enumerate(pairs)])
    sums = (rows.mapInPandas(_replicate_sums(len(pairs), replicates, seed),
                             "pair int, rep int, sw double, sx double, sy double, sxx double, sxy double")
            .groupBy("pair", "rep").agg(*[F.sum(c).alias(c) for c in ["sw", "sx", "sy", "sxx", "sxy"]]))
    mx, my = F.col("sx") / F.col("sw"), F.col("sy") / F.col("sw")
    vxx = F.col("sxx") / F.col("sw") - mx * mx
    cxy = F.col("sxy") / F.col("sw") - mx * my
    reps = sums.where((F.col("sw") > 0) & (vxx > 0)).select(
        "pair", (cxy / vxx).alias("b"), (my - cxy / vxx * mx).alias("a"))
    # One row per line with its x range; each replicate line is evaluated at
    # every grid point from that row (a many-to-one lookup, not a pairing).
    line_rows = []
    for p, (xc, yc) in enumerate(pairs):
        line_rows.append(F.struct(F.lit(p).alias("pair"), F.lit(xc).alias("x_column"), F.lit(yc).alias("y_column"),
                                  F.col(f"lo{p}").alias("lo"), F.col(f"hi{p}").alias("hi")))
    spans = ranges.select(F.inline(F.array(*line_rows))).where(F.col("lo").isNotNull())

    def grid_x(i):
        step = F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
        return F.when(i == points - 1, F.col("hi")).otherwise(step)

    idx = F.sequence(F.lit(0), F.lit(points - 1))
    grid = spans.select("pair", "x_column", "y_column",
                        F.posexplode(F.transform(idx, grid_x)).alias("point", "x"))
    tail = (1.0 - level) / 2.0
    rep_fits = (reps.join(F.broadcast(spans.select("pair", "lo", "hi")), "pair")
                .select("pair", F.posexplode(F.transform(idx, lambda i: F.col("a") + F.col("b") * grid_x(i)))
                        .alias("point", "value")))
    band = (rep_fits.groupBy("pair", "point")
            .agg(F.percentile("value", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("q")))
    fitted = grid.join(lines, ["x_column", "y_column"]).select(
        "pair", "x_column", "y_column", "point", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"))
    out = fitted.join(band, ["pair", "point"], "left")
    lower = F.least(F.col("q")[0], F.col("fit"))
    upper = F.greatest(F.col("q")[1], F.col("fit"))
    return out.select("x_column", "y_column", F.col("point").cast("int").alias("point"), "x", "fit",
                      lower.alias("lower"), upper.alias("upper"))
