"""Segment and table profiles: conversion by category, class balance, column nulls.

Each profile is one aggregate over the distinct contacts.  Several features
are profiled together by unpivoting them into (feature, value) pairs first,
so the table is scanned once however many features are asked for.  Only the
aggregated tables (one row per category value) are ever ranked or joined.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsight import schema
from termsight.functions import recode


def contact_bins(distinct: DataFrame, key: str = "contact_id") -> DataFrame:
    """Age group and call-count group of every contact, as right-closed interval labels."""
    return distinct.select(
        key,
        recode.right_closed_bins("age", schema.AGE_EDGES).alias("age_grp"),
        recode.right_closed_bins("campaign", schema.CALL_EDGES).alias("no_calls"),
    )


def _bin_grid(spark) -> DataFrame:
    rows = [("age_grp", v) for v in recode.bin_labels(schema.AGE_EDGES)]
    rows += [("no_calls", v) for v in recode.bin_labels(schema.CALL_EDGES)]
    return spark.createDataFrame(rows, "feature string, value string")


def segment_profile(distinct: DataFrame, label: str = "y") -> DataFrame:
    """Outcome counts, conversion rate and rank per value of the eleven segment features.

    Category values compare as exact text.  The two interval features list
    every bin, empty ones with zero counts and a null rate.
    """
    y = F.col(label)
    feats = distinct.select(
        y,
        recode.right_closed_bins("age", schema.AGE_EDGES).alias("age_grp"),
        recode.right_closed_bins("campaign", schema.CALL_EDGES).alias("no_calls"),
        *[F.col(c).cast("string").alias(c) for c in schema.SEGMENT_FEATURES[2:]],
    )
    rows = (feats.unpivot([label], schema.SEGMENT_FEATURES, "feature", "value")
            .where(F.col("value").isNotNull())
            .withColumn("_is_row", F.lit(1)))
    # The bin grid enters the same aggregate as rows that count nothing, so
    # every bin appears without a second pass over the contacts.
    grid = _bin_grid(distinct.sparkSession).select(
        F.lit(None).cast("string").alias(label), "feature", "value", F.lit(0).alias("_is_row"))
    is_row = F.col("_is_row") == 1
    full = (rows.unionByName(grid)
            .groupBy("feature", "value")
            .agg(F.count_if(is_row & (y == "no")).cast("bigint").alias("n_no"),
                 F.count_if(is_row & (y == "yes")).cast("bigint").alias("n_yes"),
                 F.sum("_is_row").cast("bigint").alias("n_total")))
    rate = F.try_divide(F.col("n_yes").cast("double"), F.col("n_total").cast("double"))
    order = Window.partitionBy("feature").orderBy(F.desc_nulls_last("conversion_rate"), F.asc("value"))
    return (full.withColumn("conversion_rate", rate)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select("feature", "value", "n_no", "n_yes", "n_total", "conversion_rate", "rank"))


def class_counts_by_category(distinct: DataFrame, column: str = "job", label: str = "y") -> DataFrame:
    """Rows with y = 'no' and y = 'yes' per non-null value of ``column``, zeros included."""
    y = F.col(label)
    return (distinct.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count_if(y == "no").cast("bigint").alias("no_deposit"),
                 F.count_if(y == "yes").cast("bigint").alias("yes_deposit")))


def group_sizes(distinct: DataFrame, column: str = "job", label: str = "y") -> DataFrame:
    """Counts per (value, label) and per value alone (label null), from one rollup."""
    rolled = (distinct.where(F.col(column).isNotNull())
              .rollup(F.col(column).cast("string").alias("value"), F.col(label).alias("y"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.grouping_id().alias("_gid")))
    # grouping id 0: (value, y); 1: value alone; 3: the grand total, dropped.
    keep = ((F.col("_gid") == 0) & F.col("y").isNotNull()) | (F.col("_gid") == 1)
    return rolled.where(keep).select("value", F.col("y").cast("string").alias("y"), "n")


def conversion_rate(distinct: DataFrame, column: str = "job", label: str = "y") -> DataFrame:
    """Share of 'yes' rows among all rows of each non-null value (0 when none)."""
    return (distinct.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_total"),
                 (F.count_if(F.col(label) == "yes") / F.count(F.lit(1))).alias("conversion_rate")))


def aligned_counts(distinct: DataFrame, column: str = "job", label: str = "y") -> DataFrame:
    """Counts keyed by the values seen among 'no' rows; a value without 'yes' rows has null counts.

    This is the literal alignment of 'yes' counts to the 'no' count table, kept
    for comparisons with existing reports; ``conversion_rate`` is the complete one.
    """
    y = F.col(label)
    agg = (distinct.where(F.col(column).isNotNull())
           .groupBy(F.col(column).cast("string").alias("value"))
           .agg(F.count_if(y == "no").cast("bigint").alias("no_deposit"),
                F.count_if(y == "yes").cast("bigint").alias("_yes"),
                F.count(F.lit(1)).cast("bigint").alias("_all")))
    yes = F.when(F.col("_yes") > 0, F.col("_yes"))
    return (agg.where(F.col("no_deposit") > 0)
            .select("value", "no_deposit", yes.alias("yes_deposit"),
                    (yes.cast("double") / F.col("_all")).alias("rate")))


def class_balance(distinct: DataFrame, label: str = "y") -> DataFrame:
    """Rows per label value and each value's share of the labelled rows."""
    counts = (distinct.where(F.col(label).isNotNull())
              .groupBy(F.col(label).alias("y")).agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    # The window runs over the aggregated table: one row per label value.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("y", "n", (F.col("n") / total).alias("share"))


def conversion_by_campaign(distinct_with_campaign: DataFrame, campaigns: DataFrame,
                           label: str = "y") -> DataFrame:
    """Distinct contacts, subscribers and conversion per campaign, ranked by conversion.

    The per-campaign aggregate combines map-side, so a campaign holding a large
    share of the contacts costs one partial row per task.  Campaigns without
    contacts still appear, with zero counts and a null rate.
    """
    per = (distinct_with_campaign.groupBy("campaign_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("contacts"),
                F.count_if(F.col(label) == "yes").cast("bigint").alias("n_yes")))
    joined = (campaigns.select("campaign_id", "campaign_code", "product")
              .join(per, "campaign_id", "left")
              .select("campaign_id", "campaign_code", "product",
                      F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"),
                      F.coalesce("n_yes", F.lit(0)).cast("bigint").alias("n_yes")))
    rate = F.try_divide(F.col("n_yes").cast("double"), F.col("contacts").cast("double"))
    # One row per campaign (a dimension table), so a single ordered window is small.
    order = Window.orderBy(F.desc_nulls_last("conversion_rate"), F.asc("campaign_id"))
    return (joined.withColumn("conversion_rate", rate)
            .withColumn("rank", F.row_number().over(order).cast("int")))


def column_profile(table: DataFrame) -> DataFrame:
    """Per column of ``table``: position, SQL type name, row count and null count, in one scan."""
    fields = table.schema.fields
    stats = table.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null_{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_rows").cast("bigint").alias("row_count"),
                        F.col(f"_null_{i}").cast("bigint").alias("null_count"))
               for i, f in enumerate(fields)]
    return stats.select(F.inline(F.array(*entries)))


def preview(distinct: DataFrame, key: str = "contact_id", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k, planned as TakeOrderedAndProject)."""
    return distinct.orderBy(key).limit(n)


def duration_bins(distinct: DataFrame, key: str = "contact_id") -> DataFrame:
    return distinct.select(key, recode.duration_band("duration").alias("duration_bin"))


def age_gated_duration_bins(distinct: DataFrame, key: str = "contact_id") -> DataFrame:
    return distinct.select(key, recode.age_gated_duration_code("age", "duration").alias("duration_code"))


def one_hot(df: DataFrame, column: str = "job") -> DataFrame:
    """Append a 0/1 column for every distinct non-null value of ``column``, in sorted order.

    Each value names its column (see ``indicator_names``), so the values are
    collected: the result is as wide as the column has values.
    """
    levels = [r[0] for r in (df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("v"))
                             .distinct().orderBy("v").collect())]
    src = F.col(column).cast("string")
    return df.select("*", *[F.coalesce((src == F.lit(v)).cast("int"), F.lit(0)).alias(name)
                            for v, name in zip(levels, indicator_names(column, levels, df.columns))])


def indicator_names(column: str, levels: list[str], taken: list[str]) -> list[str]:
    """``<column>_<value>`` with only letters, digits and underscores, so that every column can be selected by name.

    Values that would share a name, letter case aside, are numbered from 2 in their order.
    """
    used = {name.lower() for name in taken}
    names = []
    for level in levels:
        base = name = f"{column}_{re.sub('[^0-9A-Za-z_]', '_', level)}"
        number = 1
        while name.lower() in used:
            number += 1
            name = f"{base}_{number}"
        used.add(name.lower())
        names.append(name)
    return names
