"""Conversion profiles: which customer segments subscribe, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight import schema
from termsight.functions import recode
from termsight.operators import calls, combinations, profile
from termsight.plans.contacts import clean_contacts, distinct_contacts, distinct_contacts_with_campaign
from termsight.sources import tables


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts, conversion rate and rank for each value of the eleven segment features."""
    return profile.segment_profile(distinct_contacts(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts per outcome label, with each label's share."""
    return profile.class_balance(distinct_contacts(spark, data_dir))


def class_counts_by_category(spark: SparkSession, data_dir: str, column: str = "job") -> DataFrame:
    """Subscribers and non-subscribers per value of ``column``."""
    return profile.class_counts_by_category(distinct_contacts(spark, data_dir), column)


def group_sizes(spark: SparkSession, data_dir: str, column: str = "job") -> DataFrame:
    """Counts per (value, label) and per value of ``column`` in one result."""
    return profile.group_sizes(distinct_contacts(spark, data_dir), column)


def conversion_rate(spark: SparkSession, data_dir: str, column: str = "job") -> DataFrame:
    """Share of subscribers per value of ``column``."""
    return profile.conversion_rate(distinct_contacts(spark, data_dir), column)


def aligned_counts(spark: SparkSession, data_dir: str, column: str = "job") -> DataFrame:
    """Subscriber counts aligned to the values seen among non-subscribers."""
    return profile.aligned_counts(distinct_contacts(spark, data_dir), column)


def conversion_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts, subscribers and conversion rate per campaign, ranked."""
    return profile.conversion_by_campaign(distinct_contacts_with_campaign(spark, data_dir),
                                          tables.campaigns(spark, data_dir))


def repeat_client_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of distinct contacts by how many campaigns their client has been called in.

    Each distinct contact carries the client of its kept contact_id; a client's
    campaign count is the number of distinct campaigns among its contacts.
    Both group-bys combine map-side, so a client called very often is no hot spot.
    """
    raw = tables.contacts(spark, data_dir)
    distinct = (raw.groupBy(*schema.SOURCE_COLUMNS)
                .agg(F.min_by("client_id", "contact_id").alias("client_id"),
                     F.min_by("campaign_id", "contact_id").alias("campaign_id")))
    per_client = (distinct.groupBy("client_id")
                  .agg(F.count_distinct("campaign_id").cast("int").alias("campaigns_seen"),
                       F.count(F.lit(1)).alias("_contacts"),
                       F.count_if(F.col("y") == "yes").alias("_yes")))
    return (per_client.groupBy("campaigns_seen")
            .agg(F.count(F.lit(1)).cast("bigint").alias("clients"),
                 F.sum("_contacts").cast("bigint").alias("contacts"),
                 F.sum("_yes").cast("bigint").alias("n_yes"))
            .withColumn("conversion_rate", F.col("n_yes") / F.col("contacts")))


def target_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of two or three client attributes, and whether they convert clearly better than their parts."""
    rows = clean_contacts(spark, data_dir).where("y is not null").withColumn(
        "age_grp", recode.right_closed_bins("age", schema.AGE_EDGES))
    return combinations.outstanding_segments(combinations.attribute_segments(rows, combinations.ATTRIBUTES))


def call_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each further call to the same client brought, and what stopping earlier would have saved and lost."""
    return calls.call_effort(clean_contacts(spark, data_dir))
