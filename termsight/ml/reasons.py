"""Explain a forest's scores: how far each feature moves a row's score from the forest's average.

On its way from the root of a tree to a leaf, a row meets nodes with different
shares of positive training rows.  Each change is credited to the feature that
the split looked at, so the root's share and all credits add up to the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.ml.trees import packed_trees
from termsight.session import ship_package


def feature_credits(trees: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """Mean credit per row and feature over all trees; a missing value (NaN) goes right, as in scoring."""
    total = np.zeros(values.shape)
    for root in trees["roots"]:
        rows, at = np.arange(len(values)), np.full(len(values), root)
        while True:
            inner = trees["feature"][at] >= 0
            rows, at = rows[inner], at[inner]
            if not len(rows):
                break
            feature = trees["feature"][at]
            below = np.where(values[rows, feature] <= trees["threshold"][at], trees["left"][at], trees["right"][at])
            total[rows, feature] += trees["share"][below] - trees["share"][at]
            at = below
    return total / len(trees["roots"])


def explain_scores(rows: DataFrame, nodes: DataFrame, features: list[str], key: str) -> DataFrame:
    """``(key, score, base, features)``: the score, the forest's average, and each feature's part in the difference."""
    spark = rows.sparkSession
    ship_package(spark)
    trees = packed_trees(nodes)
    base = float(trees["share"][trees["roots"]].mean())
    shared = spark.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])
            found = feature_credits(shared.value, values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(base + found.sum(axis=1)), pa.array(np.full(len(found), base)),
                 *map(pa.array, found.T.copy())], names=[key, "score", "base", *features])

    key_type = rows.schema[key].dataType.simpleString()
    return rows.select(key, *[F.col(f).cast("double").alias(f) for f in features]).mapInArrow(
        run, f"{key} {key_type}, score double, base double, " + ", ".join(f"{f} double" for f in features))
