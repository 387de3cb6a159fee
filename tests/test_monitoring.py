import numpy as np
import pandas as pd
import pytest

from termsight import schema
from termsight.operators import drift
from termsight.plans import features


def largest_distance(a, b):
    points = np.union1d(a, b)
    share = lambda x: np.searchsorted(np.sort(x), points, side="right") / len(x)
    return np.abs(share(a) - share(b)).max()


def test_equal_and_missing_distributions(spark):
    rows = spark.createDataFrame([(1, 0.1 + 0.2, 3.0), (1, 5.0, None), (1, 5.0, 1.0)], "g int, a double, b double")
    known = spark.createDataFrame([(0.3, None), (5.0, None), (5.0, None), (None, None)], "a double, b double")
    found = {r.feature: r for r in drift.distribution_distances(rows, known, ["a", "b"], "g").collect()}
    assert found["a"].ks == 0 and found["a"].n == 3
    assert found["b"].ks is None and found["b"].known_mean is None and found["b"].n == 2
