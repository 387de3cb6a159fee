"""Fill gaps in planned calls from what is known about the client and the time of the call."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators import periods
from termsight.operators.calls import category_position

CLIENT_ATTRIBUTES = ["age", "job", "marital", "education", "credit_default", "housing", "loan"]


def latest_known(moments: DataFrame, calls: DataFrame, attributes: list[str], key: str = "prospect_id",
                 at: str = "listed_at") -> DataFrame:
    """``(key, attributes)``: each attribute's latest non-null value among the client's calls before ``at``.

    Of calls at the same time the one with the largest contact_id counts.  Calls
    and moments are put in order per client and day; what was known at the end
    of earlier days comes from a table of one row per client and day.  So a
    client with a large share of all calls is still split over many tasks.
    """
    nothing = F.lit(None)
    events = calls.select(nothing.cast("long").alias("_key"), "client_id", F.col("contacted_at").alias("_at"),
                          F.col("contact_id").alias("_order"), *attributes).unionByName(
        moments.select(F.col(key).alias("_key"), "client_id", F.col(at).alias("_at"), nothing.cast("long").alias("_order"), *[
            nothing.cast(calls.schema[a].dataType).alias(a) for a in attributes]))
    # A moment has no order number and so sorts before the calls of the same time.
    day = Window.partitionBy("client_id", "_day").orderBy(F.asc("_at"), F.asc_nulls_first("_order"))
    known = events.withColumn("_day", F.to_date("_at")).select(
        "_key", "client_id", "_day", F.lead(F.lit(1)).over(day).isNull().alias("_last"),
        *[F.last(a, ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0)).alias(a) for a in attributes])
    earlier = Window.partitionBy("client_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = known.where("_last").select("client_id", "_day", *[
        F.last(a, ignorenulls=True).over(earlier).alias(f"_{a}") for a in attributes])
    return known.where("_key is not null").join(before, ["client_id", "_day"]).select(
        F.col("_key").alias(key), *[F.coalesce(a, f"_{a}").alias(a) for a in attributes])


def complete_prospects(prospects: DataFrame, calls: DataFrame) -> DataFrame:
    """The planned calls with standard category spelling and filled gaps; ``n_filled`` counts the filled columns.

    Client attributes come from the client's calls before the prospect was
    listed, month and weekday from the planned time, and the economic indicators
    from the calls of that day or month.  Values that are there never change.
    """
    cleaned = prospects.select(*[
        F.get(F.array(*map(F.lit, schema.CATEGORIES[c])), category_position(c)).alias(c) if c in schema.CATEGORIES else F.col(c)
        for c in prospects.columns])
    known = latest_known(cleaned, calls, CLIENT_ATTRIBUTES).select(
        "prospect_id", *[F.col(a).alias(f"usual_{a}") for a in CLIENT_ATTRIBUTES])
    found = (periods.attach_usual_indicators(cleaned, "planned_call_at", calls).join(known, "prospect_id", "left")
             .withColumn("usual_month", periods.month_name("planned_call_at"))
             .withColumn("usual_day_of_week", periods.weekday_name("planned_call_at")))
    fillable = [c for c in prospects.columns if f"usual_{c}" in found.columns]
    filled = [(F.col(c).isNull() & F.col(f"usual_{c}").isNotNull()).cast("int") for c in fillable]
    return found.select(*[F.coalesce(c, f"usual_{c}").alias(c) if c in fillable else F.col(c) for c in prospects.columns],
                        sum(filled, F.lit(0)).alias("n_filled"))
