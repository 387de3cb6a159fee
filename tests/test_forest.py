import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from termsight import schema
from termsight.ml import classifiers, forest, trees


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up contacts: the first feature decides the outcome, the others are noise."""
    noise = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(50)).cast("double").alias(f) for i, f in enumerate(schema.FEATURES)]
    table = spark.range(0, 6000, 1, 3).select("id", *noise)
    return table.withColumn("y", (F.col(schema.FEATURES[0]) > 39).cast("int")).cache()


def fitted(rows):
    return classifiers.fit_family("random_forest", rows, classifiers.Candidate("random_forest", 0, "", {"n_estimators": 8}))


@pytest.mark.parametrize("most", [1_000_000, 1500])
def test_forest_keeps_its_laws_however_it_is_dealt_out(rows, monkeypatch, most):
    """With a small limit the upper nodes are split over the whole table, and the parts below them by single tasks."""
    monkeypatch.setattr(forest, "SUBTREE_ROWS", most)
    model = fitted(rows)
    nodes = model.stages[-1]._call_java("toDebugString")
    assert model.stages[-1].getNumTrees == 8 and model.stages[-1].getMaxDepth() == 25 and "feature 0" in nodes
    assert dict(classifiers.importances(model))[schema.FEATURES[0]] == max(v for _, v in classifiers.importances(model))
    scored = classifiers.score(model, rows, "id").join(rows.select("id", "y"), "id").toPandas()
    assert scored.score.between(0, 1).all() and (scored.prediction == scored.y).mean() > 0.95
    again = classifiers.score(fitted(rows), rows, "id").toPandas().set_index("id").score.sort_index()
    assert np.array_equal(again, scored.set_index("id").score.sort_index())


def test_scores_and_importances_are_those_of_the_mllib_model(rows, tmp_path):
    """Neither needs that model, which holds every node in each task; one row in ten lacks the feature that decides."""
    first = schema.FEATURES[0]
    gaps = rows.withColumn(first, F.when(F.col("id") % 10 > 0, F.col(first)))
    fitted(rows).write().save(f"{tmp_path}/saved")
    stored = classifiers.load_family("random_forest", f"{tmp_path}/saved")
    found, importances = classifiers.score(stored, gaps, "id", carry=["y"]).toPandas(), dict(classifiers.importances(stored))
    assert stored.stages[-1]._model is None
    plain = PipelineModel.load(f"{tmp_path}/saved")
    assert isinstance(plain.stages[-1], RandomForestClassificationModel)
    wanted = classifiers.score(plain, gaps, "id", carry=["y"]).toPandas()
    assert found.sort_values("id", ignore_index=True).equals(wanted.sort_values("id", ignore_index=True))
    assert importances == pytest.approx(dict(classifiers.importances(plain)))


def test_subtrees_split_every_node_as_far_as_their_leaves_allow():
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, 8, (4000, 3)), rng.integers(0, 2, 4000)
    rows = np.column_stack([bins, y, np.ones(4000)]).astype(np.uint8)
    s = trees.Settings([np.arange(7) + 0.5] * 3, np.ones(2), 3, 100, 25, 1)
    tree = trees.grow(rows, s, rng)
    inner = np.flatnonzero(tree["feature"] >= 0)
    assert tree["classes"].sum(axis=1).min() >= 100 and (tree["gain"][inner] > 0).all()
    assert np.allclose(tree["classes"][tree["left"][inner]] + tree["classes"][tree["right"][inner]], tree["classes"][inner])
    # The root's cut is the best of all, by trying each.
    def entropy(part):
        p = part.mean()
        return 0.0 if p in (0, 1) else -len(part) * (p * np.log2(p) + (1 - p) * np.log2(1 - p))
    gains = {(f, c): (entropy(y) - entropy(y[bins[:, f] <= c]) - entropy(y[bins[:, f] > c])) / 4000 for f in range(3) for c in range(7)}
    assert tree["gain"][0] == pytest.approx(max(gains.values())) and gains[tree["feature"][0], tree["cut"][0]] == pytest.approx(tree["gain"][0])
