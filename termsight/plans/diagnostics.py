"""Diagnostics of the scaled training rows: principal components and class density grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators import density, pca
from termsight.plans.balance import scaled_rows

DENSITY_PAIRS = [("pc1", "pc2")] + [("nr_employed", f) for f in
                                    ["euribor3m", "age", "pdays", "emp_var_rate", "education_te", "job_te",
                                     "poutcome", "month_sin", "campaign"]]


def _pca_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return pca.complete(scaled_rows(spark, data_dir, "train"), schema.FEATURES)


def fitted_pca(spark: SparkSession, data_dir: str) -> pca.PCAFit:
    return pca.fit_pca(_pca_input(spark, data_dir), schema.FEATURES, 2)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred projections of the complete scaled training rows on the first two components."""
    fit = fitted_pca(spark, data_dir)
    rows = _pca_input(spark, data_dir)
    return rows.select("contact_id", fit.projection(0).alias("pc1"), fit.projection(1).alias("pc2"),
                       F.col("y").cast("int").alias("y"))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance explained by each of the first two components."""
    fit = fitted_pca(spark, data_dir)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(fit.explained_variance_ratio)],
                                 "component int, explained_variance_ratio double")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each of the 21 features in the first two components."""
    fit = fitted_pca(spark, data_dir)
    rows = [(f, float(fit.components[0, j]), float(fit.components[1, j])) for j, f in enumerate(schema.FEATURES)]
    return spark.createDataFrame(rows, "feature string, pc1 double, pc2 double")


def class_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts on a 20 x 20 grid for ten feature pairs of the complete scaled training rows."""
    fit = fitted_pca(spark, data_dir)
    rows = _pca_input(spark, data_dir).select(
        "*", fit.projection(0).alias("pc1"), fit.projection(1).alias("pc2"))
    return density.class_density(rows, DENSITY_PAIRS, "y", 20)
