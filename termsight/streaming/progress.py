"""Campaign progress while contacts arrive: a streaming aggregate that corrects what it reported before.

Repeated deliveries are dropped in streaming state.  Each micro-batch then adds
its new contacts to the days of their calls, however long ago these were, and
is stored as one small table of additions under its batch id.  A batch that
runs again after a restart replaces its own additions, so nothing is lost or
counted twice.  Progress at any moment is the sum of the additions so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termsight.streaming.contacts import contact_stream

DAY = ["campaign_id", "call_date"]
ADDITIONS = "campaign_id long, call_date date, contacts long, subscribers long, batch_id long"


def daily_counts(contacts: DataFrame) -> DataFrame:
    """Contacts and subscribers per campaign and UTC day of the call."""
    return contacts.groupBy("campaign_id", F.to_date("contacted_at").alias("call_date")).agg(
        F.count("*").alias("contacts"), F.count_if(F.coalesce(F.col("y") == "yes", F.lit(False))).alias("subscribers"))


def start_campaign_progress(spark: SparkSession, source: str, out_dir: str, checkpoint: str, schema,
                            files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start counting the contact files under ``source``; the progress so far can be read from ``out_dir`` at any time."""
    contacts = contact_stream(spark, source, schema, files_per_trigger).select("contact_id", "campaign_id", "contacted_at", "y")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        daily_counts(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (contacts.dropDuplicates(["contact_id"]).writeStream.foreachBatch(add_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_progress(spark: SparkSession, out_dir: str, campaigns: DataFrame) -> DataFrame:
    """Per campaign and day: contacts, subscribers, contacts up to that day and their share of the planned number.

    The share is null for a campaign that is not listed or has no planned calls.
    """
    days = (spark.read.schema(ADDITIONS).parquet(out_dir).groupBy(*DAY)
            .agg(F.sum("contacts").alias("contacts"), F.sum("subscribers").alias("subscribers")))
    # One row per campaign and day: the calendar bounds what a campaign's window holds.
    so_far = Window.partitionBy("campaign_id").orderBy("call_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    planned = campaigns.where("planned_contacts > 0").select("campaign_id", "planned_contacts")
    return (days.withColumn("contacts_to_date", F.sum("contacts").over(so_far)).join(planned, "campaign_id", "left")
            .select(*DAY, "contacts", "subscribers", "contacts_to_date",
                    (F.col("contacts_to_date") / F.col("planned_contacts")).alias("planned_share")))
