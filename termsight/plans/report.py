"""The whole exploratory profile of the contact table, written as one report folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.functions import recode
from termsight.operators import correlation, dedup, histogram, profile
from termsight.plans.numeric import (BINS, CORRELATION_COLUMNS, HISTOGRAM_COLUMNS, INDICATOR_LINES,
                                     log_duration_histogram_of, sentinel_histograms_of)
from termsight.session import job_dir
from termsight.sources import tables


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape, nulls, duplicates, class balance, segment conversion, histograms, correlations and lines.

    The distinct contacts are written once and every section reads them; each
    section is written under ``out_dir`` and the result lists the sections
    with their row counts and locations.
    """
    out = out_dir or job_dir(spark, "eda_report")
    raw = tables.contacts(spark, data_dir)
    distinct = dedup.deduplicate(raw)
    distinct.write.mode("overwrite").parquet(f"{out}/distinct_contacts")
    d = spark.read.parquet(f"{out}/distinct_contacts")
    numeric = d.withColumn("y", recode.label("y"))
    sections = {
        "column_profile": profile.column_profile(raw),
        "duplicate_summary": dedup.duplicate_summary(raw),
        "table_shape": d.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                        .select("rows", F.lit(len(d.columns)).alias("columns")),
        "class_balance": profile.class_balance(d),
        "segment_profile": profile.segment_profile(d),
        "numeric_histograms": histogram.wide_histogram(numeric, HISTOGRAM_COLUMNS, BINS),
        "sentinel_histograms": sentinel_histograms_of(d),
        "log_duration_histogram": log_duration_histogram_of(d),
        "correlation_matrix": correlation.correlation_matrix(numeric, CORRELATION_COLUMNS),
        "pairwise_regression": correlation.regression_lines(d, INDICATOR_LINES),
    }
    rows = []
    for name, df in sections.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, rows bigint, location string")
