"""Principal components of many numeric columns from one co-moment pass.

The covariance matrix comes from ``comoments.pairwise_moments`` over the
complete rows (k * k sums, whatever the row count); its eigen-decomposition
is a k x k problem solved on the Spark driver.  Projections are plain column
expressions, so scoring rows stays inside generated code.  Components are
centred, unit length and signed so that their largest-magnitude weight is
positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsight.operators import comoments


@dataclass
class PCAFit:
    columns: list[str]
    means: np.ndarray
    components: np.ndarray  # one row per component
    explained_variance_ratio: np.ndarray
    n_rows: int

    def projection(self, i: int) -> Column:
        expr = None
        for j, c in enumerate(self.columns):
            term = F.lit(float(self.components[i, j])) * (F.col(c).cast("double") - F.lit(float(self.means[j])))
            expr = term if expr is None else expr + term
        return expr


def fit_pca(df: DataFrame, columns: list[str], n_components: int = 2) -> PCAFit:
    """Fit on the rows where every column is present."""
    sums, shifts = comoments.pairwise_moments(df, columns, complete_rows=True)
    k = len(columns)
    n = np.zeros((k, k))
    sx = np.zeros((k, k))
    sy = np.zeros((k, k))
    sxy = np.zeros((k, k))
    for r in sums.collect():
        n[r.i, r.j], sx[r.i, r.j], sy[r.i, r.j], sxy[r.i, r.j] = r.n, r.sx, r.sy, r.sxy
    rows = n[0, 0]
    if rows < 1:
        raise ValueError("PCA needs at least one complete row")
    mean_shifted = np.diag(sx) / rows
    cov = sxy / rows - np.outer(mean_shifted, mean_shifted)
    cov = (cov + cov.T) / 2.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = vectors[:, :n_components].T.copy()
    for i in range(n_components):
        j = int(np.argmax(np.abs(comps[i])))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    total = float(np.clip(values, 0.0, None).sum())
    ratio = np.clip(values[:n_components], 0.0, None) / total if total > 0 else np.zeros(n_components)
    means = np.array([0.0 if s is None else s for s in shifts]) + mean_shifted
    return PCAFit(columns, means, comps, ratio, int(rows))


def complete(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
