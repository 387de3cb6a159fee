"""Scaled and balanced training data, neighbours of test rows, and the k-NN vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators import neighbours, smote
from termsight.plans.features import feature_store_dir, scaled_table
from termsight.session import read_stored, write_and_read

SMOTE_K = 5
SMOTE_SEED = 0
KNN_K = 15
BALANCED_COLUMNS = ["contact_id", "split", "is_synthetic", *schema.FEATURES, "y"]
STORED_COLUMNS = [*BALANCED_COLUMNS, "row_key"]


def stored_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with scaled features (and ``row_key``), partitioned by split and written once per input version."""
    path = f"{feature_store_dir(spark, data_dir)}/balanced/scaled"
    stored = read_stored(spark, path)
    if stored is not None:
        return stored.select(*STORED_COLUMNS)
    scaled = (scaled_table(spark, data_dir).withColumn("is_synthetic", F.lit(False))
              .withColumn("row_key", F.col("contact_id")).select(*STORED_COLUMNS))
    return write_and_read(scaled, path, partition_by=["split"])


def build_balanced(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the balanced training table beside the scaled rows."""
    scaled = stored_scaled(spark, data_dir)
    train = scaled.where(F.col("split") == "train")
    synthetic = smote.smote(train, schema.FEATURES, "y", SMOTE_K, SMOTE_SEED, "contact_id",
                            integer_features=schema.FLAG_FEATURES)
    synthetic = synthetic.select("contact_id", F.lit("train").alias("split"), F.lit(True).alias("is_synthetic"),
                                 *schema.FEATURES, F.col("y").cast("int").alias("y"), "row_key")
    balanced = write_and_read(train.unionByName(synthetic), f"{out_dir}/balanced_train")
    return scaled.where(F.col("split") == "test").unionByName(balanced)


def stored_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scaled rows plus the synthetic training rows (with ``row_key``), built once per input version."""
    out_dir = f"{feature_store_dir(spark, data_dir)}/balanced"
    train = read_stored(spark, f"{out_dir}/balanced_train")
    if train is not None:
        test = stored_scaled(spark, data_dir).where(F.col("split") == "test")
        return test.unionByName(train.select(*STORED_COLUMNS))
    return build_balanced(spark, data_dir, out_dir)


def balanced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scaled rows plus the synthetic training rows."""
    return stored_balanced(spark, data_dir).select(*BALANCED_COLUMNS)


def scale_and_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled train and test rows plus synthetic minority training rows."""
    return balanced_table(spark, data_dir)


def smote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-synthetic scaled training rows and the synthetic minority rows added to them."""
    t = balanced_table(spark, data_dir).where(F.col("split") == "train")
    return t.select("contact_id", "is_synthetic", *schema.FEATURES, "y")


def scaled_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """The scaled contacts of a split; synthetic rows are no part of them, so none are made for this."""
    return stored_scaled(spark, data_dir).select(*BALANCED_COLUMNS).where(F.col("split") == split)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 nearest scaled training rows of every scaled test row."""
    return neighbours.knn_join(scaled_rows(spark, data_dir, "test"), scaled_rows(spark, data_dir, "train"),
                               schema.FEATURES, KNN_K)


def knn_vote(nn: DataFrame, labelled: DataFrame, key: str = "contact_id") -> DataFrame:
    """Share of y = 1 among each query's listed neighbours, and the majority prediction."""
    labels = labelled.select(F.col(key).alias("neighbour_id"), F.col("y").alias("_ny"))
    score = F.avg(F.col("_ny").cast("double"))
    return (nn.join(labels, "neighbour_id").groupBy(key).agg(score.alias("score"))
            .select(key, "score", F.when(F.col("score") > 0.5, 1).otherwise(0).alias("prediction")))


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-nearest-neighbour vote for every scaled test row."""
    nn = nearest_neighbours(spark, data_dir)
    return knn_vote(nn, scaled_rows(spark, data_dir, "train"))


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 15 nearest scaled training rows of every scaled test row (cell-probing search)."""
    return neighbours.approx_knn_join(scaled_rows(spark, data_dir, "test"), scaled_rows(spark, data_dir, "train"),
                                      schema.FEATURES, KNN_K)
