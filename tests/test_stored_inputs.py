"""Stored tables follow their input, and storage errors are not taken for missing tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from termsight.operators import correlation
from termsight.plans import features
from termsight.session import read_stored


@pytest.mark.parametrize("as_folder", [True, False])
def test_features_follow_a_changed_table(spark, tiny_dir, tmp_path, as_folder):
    contacts = spark.read.parquet(f"{tiny_dir}/campaign_contacts.parquet")
    path = tmp_path / "campaign_contacts.parquet"

    def store(rows):
        if as_folder:
            rows.write.mode("overwrite").parquet(str(path))
        else:
            rows.toPandas().to_parquet(path, coerce_timestamps="us")

    store(contacts.where("contact_id % 2 = 0"))
    first = features.prepare_features(spark, str(tmp_path)).count()
    store(contacts)
    assert features.prepare_features(spark, str(tmp_path)).count() > first > 0


def test_only_a_missing_table_counts_as_not_stored(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "empty").mkdir()
    assert read_stored(spark, str(tmp_path / "empty")) is None
    with pytest.raises(Exception) as raised:
        read_stored(spark, "nosuchstore://folder/table")
    assert not isinstance(raised.value, AnalysisException) or raised.value.getCondition() != "PATH_NOT_FOUND"


def test_correlation_with_a_constant_column_is_null(spark):
    rows = spark.range(1_000).select((F.col("id") * 0.1).alias("x"), F.lit(0.1).alias("c"),
                                     F.when(F.col("id") % 2 == 0, 93.918).otherwise(None).alias("half"),
                                     F.when(F.col("id") % 2 == 0, 93.918).otherwise(F.col("id") * 1.0).alias("y"))
    found = {(r.x_column, r.y_column): r.r for r in correlation.correlation_matrix(rows, ["x", "c", "half", "y"]).collect()}
    assert found["x", "x"] == 1.0 and found["x", "y"] is not None
    assert all(r is None for pair, r in found.items() if {"c", "half"} & set(pair))
