import json

import numpy as np
from pyspark.sql import functions as F

from termsight import schema
from termsight.ml import classifiers
from termsight.operators import metrics, scaling
from termsight.plans import models
from termsight.plans.features import prepared_table


def test_logistic_regression_reaches_the_penalized_optimum(spark, tiny_dir):
    coef = {r.term: r.coefficient for r in models.logistic_regression(spark, tiny_dir).collect()}
    assert list(coef)[:21] == schema.FEATURES and "intercept" in coef
    train = classifiers.complete_rows(prepared_table(spark, tiny_dir).where("split = 'train'")).toPandas()
    x = train[schema.FEATURES].to_numpy(float)
    y = train["y"].to_numpy(float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    b = np.array([coef[f] for f in schema.FEATURES])
    p = 1 / (1 + np.exp(-(x @ b + coef["intercept"])))
    # Gradient of 0.5 |b|^2 + C sum w logloss, intercept unpenalized.
    grad_b = b + 0.3 * (x.T @ (w * (p - y)))
    grad_c = 0.3 * np.sum(w * (p - y))
    scale = max(1.0, np.abs(b).max())
    assert np.abs(grad_b).max() < 1e-3 * scale * 0.3 * n and abs(grad_c) < 1e-3 * 0.3 * n


def test_forest_scores_reload_and_rank(spark, small_dir):
    fitted = models.train_and_save_model(spark, small_dir)
    again = models.random_forest(spark, small_dir)
    a = fitted.toPandas().set_index("contact_id").sort_index()
    b = again.toPandas().set_index("contact_id").sort_index()
    assert (a.index == b.index).all() and np.allclose(a.score, b.score)
    assert a.score.between(0, 1).all() and ((a.score > 0.5).astype(int) == a.prediction).all()
    test = prepared_table(spark, small_dir).where("split = 'test'").select("contact_id", F.col("y").alias("label"))
    auc = metrics.roc_auc(fitted.join(test, "contact_id")).first()[0]
    assert auc >= 0.65
    imp = models.feature_importance(spark, small_dir).toPandas()
    assert len(imp) == 20 and (imp.importance >= 0).all() and imp.importance.sum() <= 1 + 1e-9
    assert list(imp["rank"]) == list(range(1, 21)) or sorted(imp["rank"]) == list(range(1, 21))


def test_trees_predict_alike_on_raw_and_standardized_features(spark, tiny_dir):
    rows = classifiers.complete_rows(prepared_table(spark, tiny_dir)).select("contact_id", *schema.FEATURES, "y")
    scaled = scaling.apply_standard_scaler(rows, scaling.fit_standard_scaler(rows, schema.NUMERIC_FEATURES))
    for family in classifiers.SCALE_FREE:
        raw, standardized = (
            classifiers.score(classifiers.fit_family(family, t), t, "contact_id").toPandas()
            .set_index("contact_id").score.sort_index() for t in (rows, scaled))
        assert np.mean(np.abs(raw - standardized) < 1e-6) > 0.99, family


def test_boosted_trees_rank_test_rows(spark, small_dir):
    scored = models.boosted_trees(spark, small_dir)
    truth = prepared_table(spark, small_dir).select("contact_id", F.col("y").alias("label"))
    assert metrics.roc_auc(scored.join(truth, "contact_id")).first()[0] >= 0.65


def test_fits_deal_out_many_training_rows(spark, monkeypatch):
    rows = spark.range(100).select(F.col("id").alias("contact_id"), F.lit("train").alias("split")).coalesce(1)
    monkeypatch.setattr(models, "prepared_table", lambda *_: rows)
    assert models.training_rows(spark, "").rdd.getNumPartitions() == 1
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 10)
    dealt = models.training_rows(spark, "")
    assert dealt.rdd.getNumPartitions() == 10 and dealt.count() == 100
