"""Model jobs: the logistic coefficients, the forest and boosted trees on the test rows,
the saved forest bundle, its importances and its held-out evaluation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsight import schema
from termsight.ml import classifiers
from termsight.operators import metrics
from termsight.plans.backtest import ROWS_PER_PARTITION
from termsight.plans.features import feature_store_dir, prepared_table, target_means
from termsight.sources import model_store

TOP_FEATURES = 20


def _split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return prepared_table(spark, data_dir).where(F.col("split") == split)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows, dealt out so that no task of a fit holds many more than ``ROWS_PER_PARTITION``.

    A fit keeps its rows in memory as vectors, many times the size of the stored
    files, by whose size Spark deals them otherwise.  Tables with less than that
    for each core stay as they are stored.
    """
    train = _split(spark, data_dir, "train")
    parts = math.ceil(train.count() / ROWS_PER_PARTITION)
    return train.repartition(parts, "contact_id") if parts > spark.sparkContext.defaultParallelism else train


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced-weight L2 logistic regression (C = 0.3) on raw training features."""
    model = classifiers.fit_family("logistic", training_rows(spark, data_dir))
    return spark.createDataFrame(classifiers.coefficients(model), "term string, coefficient double")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, step 0.3, depth 8) fitted on raw training features, scoring test rows."""
    model = classifiers.fit_family("boosted_trees", training_rows(spark, data_dir))
    return classifiers.score(model, _split(spark, data_dir, "test"), "contact_id")


def model_path(spark: SparkSession, data_dir: str) -> str:
    return f"{feature_store_dir(spark, data_dir)}/random_forest-{classifiers.settings_version()}"


def fit_and_save_forest(spark: SparkSession, data_dir: str) -> str:
    """Fit the balanced random forest on the training rows and save it with encoders and feature order."""
    path = model_path(spark, data_dir)
    model = classifiers.fit_family("random_forest", _split(spark, data_dir, "train"))
    model_store.save_bundle(spark, path, model, target_means(spark, data_dir), schema.FEATURES)
    return path


def saved_forest(spark: SparkSession, data_dir: str) -> model_store.ModelBundle:
    """The saved forest bundle for this input, trained and saved first if there is none."""
    path = model_path(spark, data_dir)
    if not model_store.bundle_exists(spark, path):
        fit_and_save_forest(spark, data_dir)
    return model_store.load_bundle(spark, path)


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest bundle, reload it, and score every test row with the reloaded model."""
    path = fit_and_save_forest(spark, data_dir)
    bundle = model_store.load_bundle(spark, path)
    return classifiers.score(bundle.model, _split(spark, data_dir, "test"), "contact_id", bundle.features)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced random forest's score and class for every test row."""
    bundle = saved_forest(spark, data_dir)
    return classifiers.score(bundle.model, _split(spark, data_dir, "test"), "contact_id", bundle.features)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most important features of the forest by impurity importance, ranked."""
    bundle = saved_forest(spark, data_dir)
    imp = spark.createDataFrame(classifiers.importances(bundle.model), "feature string, importance double")
    # 21 rows: the order is over the feature list, not the data.
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (imp.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= TOP_FEATURES))


def chosen_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and trapezoid PR AUC of the saved forest on the test rows."""
    bundle = saved_forest(spark, data_dir)
    test = _split(spark, data_dir, "test")
    scored = (classifiers.score(bundle.model, test, "contact_id", bundle.features)
              .join(test.select("contact_id", F.col("y").alias("label")), "contact_id"))
    f1 = metrics.f1(scored).first()[0]
    pr = metrics.pr_auc(scored).first()[0]
    return spark.createDataFrame([(float(f1), None if pr is None else float(pr))], "f1 double, pr_auc double")
