import numpy as np
import pytest
from pyspark.sql import functions as F

from termsight import schema
from termsight.plans import balance
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["nearest_neighbours", "knn_classifier"])
def test_matches_reference_sql_on_tiny_scale(spark, tiny_dir, name):
    job = {"nearest_neighbours": balance.nearest_neighbours, "knn_classifier": balance.knn_classifier}[name]
    assert_matches(job(spark, tiny_dir), tiny_dir, name)


def _brute_force(q, c, k, exclude_self=False):
    out = {}
    for i, qv in enumerate(q):
        d = np.sqrt(((c - qv) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(len(c)) if not (exclude_self and j == i))
        out[i] = [j for _, j in order[:k]]
    return out


def test_scale_and_balance_laws(spark, tiny_dir):
    t = balance.scale_and_balance(spark, tiny_dir)
    train = t.where(F.col("split") == "train").groupBy("y").count().collect()
    assert len({r["count"] for r in train}) == 1
    assert t.where(F.col("split") == "test").where("is_synthetic").count() == 0
    syn = t.where("is_synthetic").toPandas()
    assert syn.contact_id.isna().all()
    for f in schema.FLAG_FEATURES:
        assert set(syn[f].unique()) <= {0, 1}
