"""Feature jobs: engineered features, target encodings, the split, folds, scaling and weights.

``prepared_table`` writes the 21-feature table once per version of the input,
partitioned by split, under the shared storage root; later jobs in the same
deployment read it back (and prune to the split they need) instead of
repeating the de-duplication shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators import features, ranking, scaling
from termsight.plans.contacts import distinct_contacts
from termsight.session import job_dir, read_stored, storage_root, write_and_read
from termsight.sources import tables

FEATURE_VERSION = "features-v1"
SPLIT_SEED = 11
TEST_SHARE = 0.2
FOLD_SEED = 11
N_FOLDS = 5

PREPARED_COLUMNS = ["contact_id", *schema.FEATURES, "y", "split"]
ENGINEERED_COLUMNS = ["contact_id", *features.ENGINEERED_ORDER, "y"]


def engineered(spark: SparkSession, data_dir: str) -> features.Split:
    """Engineered features of the distinct contacts, carrying job, marital and education."""
    return features.engineer_features(distinct_contacts(spark, data_dir), keep=schema.TARGET_ENCODED)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct contacts recoded into the model's numeric features (target means aside).

    All rows are written once, partitioned by status: the quarantined ones stay
    there with their reason.
    """
    out = job_dir(spark, "engineered_contacts")
    flagged = write_and_read(features.engineer_with_status(distinct_contacts(spark, data_dir)), out, partition_by=["status"])
    return flagged.where("status = 'accepted'").select(*ENGINEERED_COLUMNS)


def _input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Changes when a file of the tables is added, removed or replaced, on any storage that Spark reads."""
    h = hashlib.sha1(FEATURE_VERSION.encode())
    for name in names:
        path = tables.table_path(data_dir, name)
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
        h.update(f"{path}:{files.agg(F.count('*'), F.sum('file')).first()}".encode())
    return h.hexdigest()[:16]


def build_prepared(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the 21-feature table with its split (partitioned by split) and the quarantine table.

    The de-duplicated, recoded rows are written once, partitioned by status;
    the quarantine is that table's other partition.  The split is drawn on the
    engineered rows, and the target means (a table of category values) are
    broadcast into the final projection.
    """
    flagged = features.engineer_with_status(distinct_contacts(spark, data_dir), keep=schema.TARGET_ENCODED)
    flagged.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/engineered")
    base = (spark.read.parquet(f"{out_dir}/engineered").where(F.col("status") == "accepted")
            .select("contact_id", *features.ENGINEERED_ORDER, "y", *schema.TARGET_ENCODED))
    n = base.count()
    stats = write_and_read(features.target_statistics(base, schema.TARGET_ENCODED, method="mean"),
                           f"{out_dir}/encoders")
    split = ranking.train_test_split(base, "contact_id", TEST_SHARE, SPLIT_SEED, n_rows=n)
    encoded = features.attach_target_encodings(split, stats, schema.TARGET_ENCODED)
    table = encoded.select(*PREPARED_COLUMNS, *schema.TARGET_ENCODED)
    return write_and_read(table, f"{out_dir}/prepared", partition_by=["split"])


def quarantined_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts the feature table left out, with the reason."""
    prepared_table(spark, data_dir)
    return (spark.read.parquet(f"{feature_store_dir(spark, data_dir)}/engineered")
            .where(F.col("status") == "quarantined").select("contact_id", "reason"))


def feature_store_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored tables derived from this version of the contact table."""
    return f"{storage_root(spark)}/feature_store/{_input_fingerprint(spark, data_dir, [tables.CONTACTS])}"


def prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table for this input, built on first use (extra raw category columns kept)."""
    out_dir = feature_store_dir(spark, data_dir)
    stored = read_stored(spark, f"{out_dir}/prepared")
    if stored is not None:
        return stored.select(*PREPARED_COLUMNS, *schema.TARGET_ENCODED)
    return build_prepared(spark, data_dir, out_dir)


def target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (column_name, value, n, te) target means the stored feature table was encoded with."""
    prepared_table(spark, data_dir)
    return spark.read.parquet(f"{feature_store_dir(spark, data_dir)}/encoders")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-feature training table with target means over all rows and an 80/20 split."""
    return prepared_table(spark, data_dir).select(*PREPARED_COLUMNS)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_table(spark, data_dir).where(F.col("split") == "train")


def _target_encoding(method: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        base = engineered(spark, data_dir).accepted
        return features.target_statistics(base, schema.TARGET_ENCODED, method=method).select(
            "column_name", "value", F.col("n").cast("bigint").alias("n"), F.col("te").cast("double").alias("te"))
    return job


def target_encode_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed mean outcome per value of job, marital and education."""
    return _target_encoding("mean")(spark, data_dir)


def target_encode_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median outcome per value of job, marital and education."""
    return _target_encoding("median")(spark, data_dir)


def target_encode_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the outcome per value of job, marital and education."""
    return _target_encoding("std")(spark, data_dir)


def target_encode_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target means fitted on the training rows only and applied to every row."""
    table = prepared_table(spark, data_dir)
    stats = features.target_statistics(table.where(F.col("split") == "train"), schema.TARGET_ENCODED, method="mean")
    base = table.select("contact_id", "split", *schema.TARGET_ENCODED)
    encoded = features.attach_target_encodings(base, stats, schema.TARGET_ENCODED)
    return encoded.select("contact_id", "split", "job_te", "marital_te", "education_te")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the valid distinct contacts: exactly ceil(0.2 n) test rows."""
    return prepared_table(spark, data_dir).select("contact_id", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded cross-validation folds of the training rows, balanced within each class."""
    train = train_rows(spark, data_dir).select("contact_id", "y")
    return ranking.stratified_folds(train, "contact_id", "y", N_FOLDS, FOLD_SEED).select("contact_id", "fold")


def scaled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with the eight numeric features standardized by training statistics."""
    table = prepared_table(spark, data_dir)
    params = scaling.fit_standard_scaler(table.where(F.col("split") == "train"), schema.NUMERIC_FEATURES)
    return scaling.apply_standard_scaler(table, params)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numeric features of every row, standardized with the training mean and deviation."""
    return scaled_table(spark, data_dir).select("contact_id", "split", *schema.NUMERIC_FEATURES)


def class_weights(train: DataFrame, label: str = "y") -> DataFrame:
    """Per-class weight n / (2 n_class) of a binary training table, from one aggregate."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    # A window over the aggregated table: one row per class.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(label, "n_rows", (total / (F.lit(2) * F.col("n_rows"))).alias("weight"))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weight per class that gives both classes equal total weight in training."""
    train = train_rows(spark, data_dir)
    return class_weights(train, "y").select(F.col("y").cast("int").alias("y"), "n_rows", "weight")
