import numpy as np
import pandas as pd
import pytest

from termsight import schema
from termsight.ml import reasons
from termsight.plans import features


def fitted(scores, y):
    """Isotonic fit by repeatedly merging neighbours that are out of order; equal scores count as one."""
    blocks = []
    for score, group in pd.Series(y, dtype=float).groupby(np.asarray(scores)):
        blocks.append([group.sum(), len(group), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, members = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + members]
    return [s for b in blocks for s in b[2]], [b[0] / b[1] for b in blocks for _ in b[2]]


def test_credits_follow_the_path(spark):
    """Two small trees: one splits on a, then b; the other has no split."""
    nodes = spark.createDataFrame(
        [(0, 0, 1, 2, 0, 5.0, 0.5), (0, 1, -1, -1, -1, 0.0, 0.25), (0, 2, 3, 4, 1, 1.0, 0.75), (0, 3, -1, -1, -1, 0.0, 0.625),
         (0, 4, -1, -1, -1, 0.0, 1.0), (1, 0, -1, -1, -1, 0.0, 0.5)],
        "tree int, node int, left int, right int, feature int, threshold double, share double")
    rows = spark.createDataFrame([(1, 5.0, 9.0), (2, 6.0, 1.0), (3, None, None)], "id long, a double, b double")
    found = {r.id: tuple(r)[1:] for r in reasons.explain_scores(rows, nodes, ["a", "b"], "id").collect()}
    assert found == {1: (0.375, 0.5, -0.125, 0.0), 2: (0.5625, 0.5, 0.125, -0.0625), 3: (0.75, 0.5, 0.125, 0.125)}
    assert reasons.explain_scores(rows.where("id > 3"), nodes, ["a", "b"], "id").collect() == []
