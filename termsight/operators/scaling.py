"""Standardization fitted on training rows and applied to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_standard_scaler(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """(mean, population deviation) of each column's non-null values; a deviation of 0 becomes 1.

    One aggregate over the training rows; only 2 numbers per column reach the Spark driver.
    """
    row = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                    *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        mean, sd = row[f"m_{i}"], row[f"s_{i}"]
        out[c] = (mean, 1.0 if (sd is None or sd == 0.0) else sd)
    return out


def apply_standard_scaler(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each fitted column by (x - mean) / deviation as a double; null stays null."""
    cols = []
    for c in df.columns:
        if c in params:
            mean, sd = params[c]
            if mean is None:
                cols.append(F.lit(None).cast("double").alias(c))
            else:
                cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
