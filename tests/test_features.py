import pytest
from pyspark.sql import functions as F

from termsight.plans import features

FEATURE_QUERIES = {
    "engineer_features": features.engineer_features,
    "prepare_features": features.prepare_features,
    "train_test_split": features.train_test_split,
    "stratified_folds": features.stratified_folds,
    "target_encode_mean": features.target_encode_mean,
    "target_encode_median": features.target_encode_median,
    "target_encode_std": features.target_encode_std,
    "target_encode_train_only": features.target_encode_train_only,
    "standard_scale": features.standard_scale,
    "balanced_class_weights": features.balanced_class_weights,
}


def test_split_sizes_and_fold_balance(spark, tiny_dir):
    prepared = features.prepare_features(spark, tiny_dir)
    n = prepared.count()
    n_test = prepared.where(F.col("split") == "test").count()
    assert n_test == (n + 4) // 5
    folds = features.stratified_folds(spark, tiny_dir).join(prepared.select("contact_id", "y"), "contact_id")
    sizes = folds.groupBy("y", "fold").count().toPandas()
    for _, grp in sizes.groupby("y"):
        assert grp["count"].max() - grp["count"].min() <= 1
        assert len(grp) == 5
