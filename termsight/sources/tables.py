"""Access to the campaign tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTACTS = "campaign_contacts"
PROSPECTS = "prospect_contacts"
SCORING_REQUESTS = "scoring_requests"
CSV_LINES = "contact_csv_lines"
CAMPAIGNS = "campaigns"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONTACTS)


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAMPAIGNS)
