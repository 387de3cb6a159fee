"""Contact-table jobs: de-duplication, duplicates, previews, bins and row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators import calls, completion, dedup, profile, ranking, rules
from termsight.session import cut_lineage, job_dir, write_and_read
from termsight.sources import tables


def distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct contacts: one row per distinct 21-attribute tuple with its smallest contact_id."""
    return dedup.deduplicate(tables.contacts(spark, data_dir))


def distinct_contacts_with_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts carrying the campaign_id of their kept contact_id, in the same aggregate."""
    raw = tables.contacts(spark, data_dir)
    return (raw.groupBy(*schema.SOURCE_COLUMNS)
            .agg(F.min("contact_id").alias("contact_id"),
                 F.min_by("campaign_id", "contact_id").alias("campaign_id"))
            .select("contact_id", "campaign_id", *schema.SOURCE_COLUMNS))


def deduplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts: rows equal in all 21 attributes count once, keeping the smallest contact_id."""
    return distinct_contacts(spark, data_dir)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct contacts, surplus copies and repeated deliveries of the raw contact table."""
    return dedup.duplicate_summary(tables.contacts(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that has an attribute-equal twin, with its group size and first contact_id."""
    return dedup.duplicate_groups(tables.contacts(spark, data_dir))


def preview_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five distinct contacts with the smallest contact_id."""
    return profile.preview(distinct_contacts(spark, data_dir))


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts numbered 0..n-1 in ascending contact_id order."""
    # The ids are counted, sampled for bucket edges and ranked: materialize them once.
    ids = cut_lineage(distinct_contacts(spark, data_dir).select("contact_id"))
    return ranking.dense_row_ids(ids, "contact_id").select("contact_id", "row_id")


def contact_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age group and call-count group of every distinct contact."""
    return profile.contact_bins(distinct_contacts(spark, data_dir))


def duration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five call-duration bands of every distinct contact."""
    return profile.duration_bins(distinct_contacts(spark, data_dir))


def age_gated_duration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal age-gated duration recode of every distinct contact."""
    return profile.age_gated_duration_bins(distinct_contacts(spark, data_dir))


def one_hot_categories(spark: SparkSession, data_dir: str, column: str = "job") -> DataFrame:
    """Distinct contacts with one 0/1 indicator column per level of ``column``."""
    return profile.one_hot(distinct_contacts(spark, data_dir), column)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and null count of every column of the raw contact table."""
    return profile.column_profile(tables.contacts(spark, data_dir))


LATE_DAYS = 10


def late_load_profile(spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per campaign: delivered contacts, how many arrived more than ``late_days`` after the call, and the worst delay.

    Repeated deliveries of a contact_id count once.  This sizes how late a
    streaming ingest must still accept rows.
    """
    raw = tables.contacts(spark, data_dir)
    once = raw.groupBy("contact_id").agg(F.first("campaign_id").alias("campaign_id"),
                                         F.first("contacted_at").alias("contacted_at"),
                                         F.first("loaded_at").alias("loaded_at"))
    delay_days = (F.unix_micros("loaded_at") - F.unix_micros("contacted_at")) / F.lit(86_400_000_000.0)
    return (once.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("contacts"),
                 F.count_if(delay_days > late_days).cast("bigint").alias("late_contacts"),
                 F.max(delay_days).alias("max_delay_days"))
            .withColumn("late_share", F.col("late_contacts") / F.col("contacts")))


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call with standard category spelling; records of the same call are merged."""
    return calls.merge_calls(tables.contacts(spark, data_dir))


def client_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since, number and outcome of each client's earlier calls in other campaigns, rebuilt from the calls themselves."""
    return calls.client_history(clean_contacts(spark, data_dir))


def complete_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned calls with gaps filled from the client's earlier calls and the indicators of the planned time."""
    return completion.complete_prospects(tables.read_table(spark, data_dir, tables.PROSPECTS), clean_contacts(spark, data_dir))


def contact_rule_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Values and broken values per load month and column.

    Every broken value is written to ``<out_dir>/broken`` with its contact_id and column name.
    """
    out = out_dir or job_dir(spark, "contact_rule_check")
    checked = write_and_read(rules.check_contacts(tables.contacts(spark, data_dir)), f"{out}/checked")
    checked.select("contact_id", "load_month", F.inline("broken")).write.mode("overwrite").parquet(f"{out}/broken")
    return rules.count_broken(checked)
