"""Feature engineering: recode distinct contacts into the model's numeric features.

Rows whose flags or label fall outside their domains, or that lack a value the
model cannot do without, are quarantined with a reason instead of failing the
job or silently becoming zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsight import schema
from termsight.functions import recode

# Columns that must be present for a row to be engineered.
REQUIRED = ["campaign", "pdays", "euribor3m"]


@dataclass
class Split:
    """Rows accepted by a step and rows it quarantined (with a ``reason`` column)."""
    accepted: DataFrame
    rejected: DataFrame


def rejection_reason(with_label: bool = True) -> Column:
    """First failed check of a contact row, or null when the row is valid."""
    checks = []
    for name in ["credit_default", "housing", "loan", "contact", "poutcome"] + (["y"] if with_label else []):
        checks.append((recode.flag(name).isNull(), f"unmapped {name}"))
    for name in REQUIRED:
        checks.append((F.col(name).isNull(), f"missing {name}"))
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def engineered_columns(with_label: bool = True) -> list[Column]:
    """The 18 engineered feature columns (plus y), in feature order, target means excluded."""
    month_sin, month_cos = recode.cyclical(recode.month_number("month"), 12)
    day_sin, day_cos = recode.cyclical(recode.weekday_number("day_of_week"), 7)
    cols = [
        recode.natural_log("age").alias("age"),
        F.col("emp_var_rate").cast("double").alias("emp_var_rate"),
        (-F.col("cons_conf_idx").cast("double")).alias("cons_conf_idx"),
        recode.wrap_byte("euribor3m").alias("euribor3m"),
        recode.natural_log("nr_employed").alias("nr_employed"),
        recode.wrap_byte("campaign").alias("campaign"),
        recode.wrap_byte(recode.sentinel_to_zero("pdays")).alias("pdays"),
        recode.natural_log("cons_price_idx").alias("cons_price_idx"),
    ]
    cols += [recode.flag(name).alias(name) for name in ["credit_default", "housing", "loan", "contact"]]
    cols += [recode.positive_indicator("previous").alias("previous"),
             recode.flag("poutcome").alias("poutcome")]
    cols += [month_sin.alias("month_sin"), month_cos.alias("month_cos"),
             day_sin.alias("day_sin"), day_cos.alias("day_cos")]
    if with_label:
        cols.append(recode.label("y").alias("y"))
    return cols


ENGINEERED_ORDER = [c for c in schema.FEATURES if not c.endswith("_te")]


def engineer_features(distinct: DataFrame, key: str = "contact_id", keep: list[str] | None = None,
                      with_label: bool = True) -> Split:
    """Recode contacts; ``keep`` carries raw columns (such as job) along for later steps."""
    keep = list(keep or [])
    flagged = distinct.withColumn("_reason", rejection_reason(with_label))
    accepted = (flagged.where(F.col("_reason").isNull())
                .select(key, *engineered_columns(with_label), *keep))
    rejected = (flagged.where(F.col("_reason").isNotNull())
                .select(key, F.col("_reason").alias("reason")))
    return Split(accepted, rejected)


def engineer_with_status(distinct: DataFrame, key: str = "contact_id", keep: list[str] | None = None,
                         with_label: bool = True) -> DataFrame:
    """Every row recoded, with ``reason`` (null when valid) and ``status`` ('accepted' or 'quarantined').

    Writing this one table partitioned by status yields both outputs from a
    single pass over the input.
    """
    keep = list(keep or [])
    flagged = distinct.withColumn("reason", rejection_reason(with_label))
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    return flagged.select(key, *engineered_columns(with_label), *keep, "reason", status.alias("status"))


TARGET_METHODS = ("mean", "median", "std")


def target_statistic(method: str, label: str = "y") -> Column:
    """Per-group statistic of a 0/1 label, from its count n and positive count k.

    Written in terms of k and n so it aggregates map-side: mean k/n; median 1,
    0 or 0.5 by whether k is above, below or at n/2; sample deviation
    sqrt(k (n - k) / (n (n - 1))), null for a single row.
    """
    n = F.count(F.col(label))
    k = F.sum(F.col(label))
    if method == "mean":
        return k / n
    if method == "median":
        return F.when(2 * k > n, 1.0).when(2 * k < n, 0.0).when(n > 0, 0.5)
    if method == "std":
        return F.when(n > 1, F.sqrt((k * (n - k)).cast("double") / (n * (n - 1)).cast("double")))
    raise ValueError(f"unknown target statistic {method!r}; choose from {', '.join(TARGET_METHODS)}")


def target_statistics(df: DataFrame, columns: list[str] | None = None, label: str = "y",
                      method: str = "mean") -> DataFrame:
    """(column_name, value, n, te) for every non-null value of each column, in one aggregate."""
    if method not in TARGET_METHODS:
        target_statistic(method)
    cols = columns or schema.TARGET_ENCODED
    long = df.select(label, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [label], cols, "column_name", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"), target_statistic(method, label).alias("te")))


def attach_target_encodings(df: DataFrame, stats: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``<column>_te`` from a (column_name, value, te) table; unseen or null values give null.

    The statistics are joined without a hint: the planner knows or measures
    their size and broadcasts them where that pays.
    """
    cols = columns or schema.TARGET_ENCODED
    table = stats.select("column_name", "value", F.col("te").cast("double").alias("te"))
    out = df
    for c in cols:
        enc = table.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("te").alias(f"{c}_te"))
        out = (out.join(enc, out[c] == enc[f"_{c}_value"], "left").drop(f"_{c}_value"))
    return out
