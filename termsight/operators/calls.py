"""Clean contact records, and look up what came before each call of a client.

Records that the source logged twice are merged column by column.  Category
texts travel through that aggregate as positions in their lists of known values:
such buffers have a fixed width, so Spark aggregates them by hash and without
a sort, and combines copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsight import schema
from termsight.functions import recode

CALL_KEYS = ["client_id", "campaign_id", "contacted_at"]
NEVER_CALLED = 999


def category_position(name: str) -> Column:
    """Position of the value in the column's list of known values, spelling and surrounding white space aside; else null."""
    text = F.lower(F.btrim(F.col(name), F.lit(" \t\n\r\f\v")))
    return recode.lookup(text, {value: i for i, value in enumerate(schema.CATEGORIES[name])})


def merge_calls(contacts: DataFrame, key: str = "contact_id") -> DataFrame:
    """One row per call: its smallest ``key``, its number of distinct keys ``n_ids`` and the cleaned attributes.

    Rows with equal client, campaign and time are the same call.  Where they
    differ, each attribute takes the usable value with the smallest key, so a
    gap or a misspelling in one record is filled from the next.
    """
    cleaned = contacts.select(key, *CALL_KEYS, *[
        (category_position(c) if c in schema.CATEGORIES else F.col(c)).alias(c) for c in schema.SOURCE_COLUMNS])
    merged = cleaned.groupBy(*CALL_KEYS).agg(
        F.min(key).alias(key), F.count_distinct(key).alias("n_ids"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(key))).alias(c) for c in schema.SOURCE_COLUMNS])
    named = [F.get(F.array(*map(F.lit, schema.CATEGORIES[c])), F.col(c)).alias(c) if c in schema.CATEGORIES else F.col(c)
             for c in schema.SOURCE_COLUMNS]
    return merged.select(key, "campaign_id", "client_id", "contacted_at", "n_ids", *named)


def client_history(calls: DataFrame, key: str = "contact_id") -> DataFrame:
    """``(key, pdays, previous, poutcome)`` of each call from the client's earlier calls in other campaigns.

    ``previous`` adds up the calls made in each other campaign, which is the
    largest call number seen there so far (a missing number counts as 1).
    ``pdays`` and ``poutcome`` describe the latest such call: the days since
    then, and how it ended.  Of calls at the same time the one with the largest
    key counts, and none of them is earlier than the others.

    The work grows with the number of calls.  A call raises its campaign's
    largest number by some amount; the sum of these amounts over all earlier
    calls, less the own campaign's part, is ``previous``.
    """
    moment = F.unix_micros("contacted_at")
    rows = calls.select(key, "client_id", "campaign_id", moment.alias("at"), F.to_date("contacted_at").alias("day"), "y",
                        F.coalesce("campaign", F.lit(1)).cast("long").alias("number"))
    first, before, here = Window.unboundedPreceding, -1, Window.currentRow
    client = Window.partitionBy("client_id")
    in_order, by_time = client.orderBy("at", key), client.orderBy("at").rangeBetween(first, before)
    in_campaign = Window.partitionBy("client_id", "campaign_id")
    up_to_here = F.max("number").over(in_campaign.orderBy("at", key).rowsBetween(first, here))
    up_to_previous = F.max("number").over(in_campaign.orderBy("at", key).rowsBetween(first, before))
    raised = (rows.withColumn("raised", up_to_here - F.coalesce(up_to_previous, F.lit(0)))
              .withColumn("own", F.coalesce(F.max("number").over(in_campaign.orderBy("at").rangeBetween(first, before)), F.lit(0))))
    # The call before a change of campaign is the latest one of another campaign until the next change.
    call = F.struct("at", key, "campaign_id", "day", "y")
    changes = F.lag("campaign_id").over(in_order) != F.col("campaign_id")
    linked = (raised.withColumn("left", F.when(changes, F.lag(call).over(in_order)))
              .withColumn("other", F.last("left", ignorenulls=True).over(in_order.rowsBetween(first, here))))
    latest = F.max(F.struct("at", key, "campaign_id", "day", "y", "other")).over(by_time)
    seen = linked.withColumn("latest", latest).withColumn("total", F.coalesce(F.sum("raised").over(by_time), F.lit(0)))
    same = F.col("latest.campaign_id") == F.col("campaign_id")
    day, outcome = (F.when(same, F.col(f"latest.other.{c}")).otherwise(F.col(f"latest.{c}")) for c in ("day", "y"))
    return (seen.withColumn("last_day", day).withColumn("last_y", outcome)
            .select(key, F.when(F.col("last_day").isNull(), NEVER_CALLED).otherwise(F.datediff("day", "last_day")).alias("pdays"),
                    (F.col("total") - F.col("own")).alias("previous"),
                    F.when(F.col("last_day").isNull(), "nonexistent").when(F.col("last_y") == "yes", "success")
                    .when(F.col("last_y") == "no", "failure").alias("poutcome")))


def call_effort(calls: DataFrame) -> DataFrame:
    """What each further call to a client brought, and what stopping after it would have saved and lost.

    The latest record of a client in a campaign says how many calls were made
    and what the last one brought.  It takes no part if either is missing.
    """
    last = calls.groupBy("client_id", "campaign_id").agg(
        F.max_by("campaign", "contacted_at").alias("call_no"), F.max_by(F.col("y") == "yes", "contacted_at").alias("yes"))
    ended = (last.where("call_no >= 1 and yes is not null")
             .groupBy("call_no").agg(F.count("*").alias("n"), F.count_if("yes").alias("n_yes")))
    # One row per number of calls from here on.
    order = Window.orderBy(F.desc("call_no"))
    up_to_here, later = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    n_calls = F.sum("n").over(up_to_here)
    later_calls = F.sum(F.col("n") * F.col("call_no")).over(later) - F.sum("n").over(later) * F.col("call_no")
    return ended.select("call_no", n_calls.alias("n_calls"), "n_yes", (F.col("n_yes") / n_calls).alias("yes_rate"),
                        F.coalesce(later_calls, F.lit(0)).alias("calls_saved"),
                        F.coalesce(F.sum("n_yes").over(later), F.lit(0)).alias("yes_lost"))
