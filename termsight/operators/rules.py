"""Check contact records against the definitions of their fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators import periods


def broken_rules() -> dict[str, Column]:
    """Per column, whether a value that is not null breaks the column's rule.

    The indicators are compared with ``usual_<indicator>``, the value that most
    contacts of the same day or month carry.
    """
    listed = {c: ~F.col(c).isin(values) for c, values in schema.CATEGORIES.items()}
    calendar = {"month": periods.month_name("contacted_at"), "day_of_week": periods.weekday_name("contacted_at")}
    numbers = {
        "duration": (F.col("duration") < 0) | ((F.col("duration") == 0) & (F.col("y") == "yes")),
        "campaign": F.col("campaign") < 1,
        "pdays": (F.col("pdays") < 0) | ((F.col("pdays") == 999) & (F.col("previous") > 0)),
    }
    return {**listed, **{c: F.col(c) != expected for c, expected in calendar.items()}, **numbers,
            **{c: F.col(c) != F.col(f"usual_{c}") for c in periods.INDICATOR_PERIODS}}


def check_contacts(contacts: DataFrame, key: str = "contact_id") -> DataFrame:
    """``(key, load_month, has_<column> boolean, broken)`` of each distinct key.

    ``broken`` lists ``(column_name, value)`` of every value that breaks its rule.
    """
    once = contacts.dropDuplicates([key])
    rules = broken_rules()
    entries = F.array(*[F.when(F.col(c).isNotNull() & F.coalesce(broken, F.lit(False)),
                               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
                        for c, broken in rules.items()])
    return periods.attach_usual_indicators(once, "contacted_at", once).select(
        key, F.date_trunc("month", "loaded_at").cast("date").alias("load_month"),
        *[F.col(c).isNotNull().alias(f"has_{c}") for c in rules], F.array_compact(entries).alias("broken"))


def count_broken(checked: DataFrame) -> DataFrame:
    """``(load_month, column_name, n_values, n_broken)`` of a table that ``check_contacts`` made."""
    columns = [c.removeprefix("has_") for c in checked.columns if c.startswith("has_")]
    monthly = checked.groupBy("load_month").agg(
        *[F.count_if(f"has_{c}").alias(f"n_{c}") for c in columns],
        *[F.count_if(F.array_contains("broken.column_name", c)).alias(f"b_{c}") for c in columns])
    return monthly.select("load_month", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_values"), F.col(f"b_{c}").alias("n_broken"))
        for c in columns])))
