"""Streaming jobs over the stored tables: each runs its stream until the input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsight.plans.models import saved_forest
from termsight.session import job_dir
from termsight.sources import tables
from termsight.streaming import contacts, progress, scoring


def contact_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the contact table into a de-duplicated contact table and return that table."""
    out = out_dir or job_dir(spark, "contact_stream_ingest")
    source = tables.table_path(data_dir, tables.CONTACTS)
    schema = spark.read.parquet(source).schema
    query = contacts.start_contact_ingest(spark, source, f"{out}/contacts", f"{out}/checkpoint", schema)
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{out}/contacts")


def stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the scoring requests through the saved forest and return the predictions."""
    out = out_dir or job_dir(spark, "stream_scoring")
    bundle = saved_forest(spark, data_dir)
    source = tables.table_path(data_dir, tables.SCORING_REQUESTS)
    schema = spark.read.parquet(source).schema
    query = scoring.start_request_scoring(spark, source, bundle, out, f"{out}/checkpoint", schema)
    query.awaitTermination()
    return scoring.read_predictions(spark, out)


def live_campaign_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the contacts into per-day progress of each campaign against its planned calls, and return the final state."""
    out = out_dir or job_dir(spark, "live_campaign_progress")
    source = tables.table_path(data_dir, tables.CONTACTS)
    schema = spark.read.parquet(source).schema
    progress.start_campaign_progress(spark, source, f"{out}/additions", f"{out}/checkpoint", schema).awaitTermination()
    return progress.read_progress(spark, f"{out}/additions", tables.campaigns(spark, data_dir))
