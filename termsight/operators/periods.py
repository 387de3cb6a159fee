"""What the calendar tells about a call: its month and weekday, and the economic indicators published for that time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsight import schema

#: How long each indicator keeps one value.
INDICATOR_PERIODS = {"euribor3m": "day", "emp_var_rate": "month", "cons_price_idx": "month", "cons_conf_idx": "month",
                     "nr_employed": "month"}


def month_name(moment: str) -> Column:
    """'jan' to 'dec'."""
    return F.get(F.array(*map(F.lit, schema.MONTHS)), F.month(moment) - 1)


def weekday_name(moment: str) -> Column:
    """'mon' to 'sun'."""
    return F.get(F.array(*map(F.lit, schema.WEEKDAYS)), F.weekday(moment))


def attach_usual_indicators(rows: DataFrame, moment: str, calls: DataFrame, prefix: str = "usual_") -> DataFrame:
    """Add ``<prefix><indicator>``: its most frequent value among ``calls`` in the same day or month as ``moment``.

    Of equally frequent values the smaller counts.  A period without calls that
    hold a value gives null.
    """
    combinations = calls.groupBy(F.to_date("contacted_at").alias("day"), *INDICATOR_PERIODS).agg(F.count("*").alias("n"))
    values = combinations.select("n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.date_trunc(period, "day").cast("date").alias("period"), F.col(name).alias("value"))
        for name, period in INDICATOR_PERIODS.items()]))).where("value is not null")
    usual = (values.groupBy("name", "period", "value").agg(F.sum("n").alias("n"))
             .groupBy("name", "period").agg(F.min(F.struct(-F.col("n"), "value")).alias("first")))

    def attach(found: DataFrame, period: str) -> DataFrame:
        names = [name for name, length in INDICATOR_PERIODS.items() if length == period]
        table = (usual.where(F.col("name").isin(names)).groupBy(F.col("period").alias("_period"))
                 .agg(*[F.max(F.when(F.col("name") == name, F.col("first.value"))).alias(prefix + name) for name in names]))
        # One row per day or month of the calendar, however many calls there are.
        return (found.join(F.broadcast(table), F.date_trunc(period, moment).cast("date") == F.col("_period"), "left")
                .drop("_period"))

    return reduce(attach, sorted(set(INDICATOR_PERIODS.values())), rows)
