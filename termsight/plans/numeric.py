"""Numeric profiles of the distinct contacts: histograms, correlations, regression lines and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight import schema
from termsight.functions import recode
from termsight.operators import bootstrap, correlation, histogram
from termsight.plans.contacts import distinct_contacts
from termsight.plans.features import scaled_table

HISTOGRAM_COLUMNS = ["age", "duration", "campaign", "previous", "emp_var_rate", "cons_price_idx",
                     "cons_conf_idx", "euribor3m", "nr_employed", "y"]
CORRELATION_COLUMNS = ["age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
                       "cons_conf_idx", "euribor3m", "nr_employed", "y"]
INDICATOR_LINES = [("euribor3m", "nr_employed"), ("euribor3m", "emp_var_rate"), ("nr_employed", "emp_var_rate")]
BINS = 20
LOG_DURATION_BINS = 10
BAND_POINTS = 100
BAND_REPLICATES = 1000
BAND_SEED = 11


def _with_numeric_label(df: DataFrame) -> DataFrame:
    return df.withColumn("y", recode.label("y"))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin equal-width histograms of the numeric contact columns and the label, pdays excluded."""
    d = _with_numeric_label(distinct_contacts(spark, data_dir))
    return histogram.wide_histogram(d, HISTOGRAM_COLUMNS, BINS)


def sentinel_histograms_of(distinct: DataFrame) -> DataFrame:
    """pdays histograms ('all' and 'contacted', 999 excluded) of a distinct-contact table."""
    pdays = distinct.select(F.col("pdays").cast("double").alias("x"))
    subsets = F.array(F.struct(F.lit("all").alias("subset"), F.col("x").alias("x")),
                      F.struct(F.lit("contacted").alias("subset"),
                               F.when(F.col("x") != 999, F.col("x")).alias("x")))
    long = pdays.select(F.inline(subsets))
    return histogram.histogram(long, "subset", "x", BINS, series_bound=2)


def sentinel_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of pdays over all values and over contacted clients only (999 excluded)."""
    return sentinel_histograms_of(distinct_contacts(spark, data_dir))


def log_duration_histogram_of(distinct: DataFrame) -> DataFrame:
    """Ten-bin histogram of ln(duration + 1) of a distinct-contact table."""
    x = F.when(F.col("duration") >= 0, F.log(F.col("duration").cast("double") + 1.0))
    long = distinct.select(F.lit("log_duration").alias("s"), x.alias("x"))
    return histogram.histogram(long, "s", "x", LOG_DURATION_BINS, series_bound=1).drop("s")


def log_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of ln(duration + 1)."""
    return log_duration_histogram_of(distinct_contacts(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric contact columns and the label."""
    d = _with_numeric_label(distinct_contacts(spark, data_dir))
    return correlation.correlation_matrix(d, CORRELATION_COLUMNS)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 21 features on the scaled training rows."""
    train = scaled_table(spark, data_dir).where(F.col("split") == "train")
    return correlation.correlation_matrix(train, schema.FEATURES, "x_feature", "y_feature")


def pairwise_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines between the economic indicators."""
    return correlation.regression_lines(distinct_contacts(spark, data_dir), INDICATOR_LINES)


def regression_band(spark: SparkSession, data_dir: str, replicates: int = BAND_REPLICATES) -> DataFrame:
    """95% bootstrap band of each indicator line at 100 evenly spaced points."""
    d = distinct_contacts(spark, data_dir)
    return bootstrap.regression_band(d, INDICATOR_LINES, BAND_POINTS, replicates, BAND_SEED)
