"""Native column recodes used by feature engineering and profiling.

Everything here returns a ``Column`` built from Spark SQL functions, so the
work stays inside whole-stage code generation; there is no Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termsight import schema


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: str | Column, mapping: Mapping, value_type: str = "int") -> Column:
    """Map exact values through a literal table; unlisted values and null give null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value).cast(value_type)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def binary_flag(c: str | Column, positive: str, domain: Sequence[str]) -> Column:
    """1 for ``positive``, 0 for the other listed values, null for anything else."""
    return lookup(c, {v: int(v == positive) for v in domain})


def flag(name: str, c: str | Column | None = None) -> Column:
    """The campaign flag recode of column ``name`` (credit_default is 1 for 'no')."""
    return binary_flag(name if c is None else c, schema.FLAG_POSITIVE[name], schema.FLAG_DOMAINS[name])


def label(c: str | Column = "y") -> Column:
    """'yes' to 1, 'no' to 0, anything else null."""
    return flag("y", c)


def positive_indicator(c: str | Column) -> Column:
    """1 when the value is above 0, else 0 (null included)."""
    return F.when(_col(c) > 0, 1).otherwise(0)


def natural_log(c: str | Column) -> Column:
    """ln(x); null for x <= 0 or null."""
    x = _col(c)
    return F.when(x > 0, F.log(x.cast("double")))


def sentinel_to_zero(c: str | Column, sentinel: int = 999) -> Column:
    """Replace the never-contacted marker with 0."""
    x = _col(c)
    return F.when(x == sentinel, F.lit(0)).otherwise(x)


def wrap_byte(c: str | Column) -> Column:
    """Truncate toward zero, then wrap into 0..255 as an unsigned byte does."""
    return F.pmod(_col(c).try_cast("long"), F.lit(256)).cast("int")


def month_number(c: str | Column) -> Column:
    return lookup(c, {m: i + 1 for i, m in enumerate(schema.MONTHS)})


def weekday_number(c: str | Column) -> Column:
    return lookup(c, {d: i + 1 for i, d in enumerate(schema.WEEKDAYS)})


def cyclical(ordinal: Column, period: int) -> tuple[Column, Column]:
    """(sin, cos) of ordinal / period * 2 * pi for ordinals 1 to ``period``, else null.

    The few values are computed once and looked up, because the last bit of a
    sine can differ between the machines of a cluster.
    """
    angles = {i: i / period * 2 * math.pi for i in range(1, period + 1)}
    return tuple(lookup(ordinal, {i: f(angle) for i, angle in angles.items()}, "double") for f in (math.sin, math.cos))


def interval_label(lo: float, hi: float) -> str:
    return f"({lo:g}, {hi:g}]"


def right_closed_bins(c: str | Column, edges: Sequence[float]) -> Column:
    """Label of the bin (lo, hi] holding the value; null outside every bin or for null."""
    x = _col(c)
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (x > lo) & (x <= hi)
        expr = F.when(cond, interval_label(lo, hi)) if expr is None else expr.when(cond, interval_label(lo, hi))
    return expr


def bin_labels(edges: Sequence[float]) -> list[str]:
    return [interval_label(lo, hi) for lo, hi in zip(edges[:-1], edges[1:])]


def duration_band(c: str | Column) -> Column:
    """Five call-duration bands: <=102, <=180, <=319, <=645, above."""
    x = _col(c)
    e = schema.DURATION_EDGES
    return (F.when(x <= e[0], 1).when(x <= e[1], 2).when(x <= e[2], 3)
            .when(x <= e[3], 4).when(x.isNotNull(), 5))


def age_gated_duration_code(age: str | Column, duration: str | Column) -> Column:
    """Duration becomes 1 when age <= 102; otherwise durations above 102 are banded 2..5.

    This keeps the literal effect of a recode that was meant to band ages but
    overwrote durations: any realistic age yields 1, and a duration of 102 or
    less for an older (or unknown-age) contact is kept as it is.
    """
    a, d = _col(age), _col(duration)
    e = schema.DURATION_EDGES
    return (F.when(a.isNotNull() & (a <= 102), 1)
            .when((d > e[0]) & (d <= e[1]), 2).when((d > e[1]) & (d <= e[2]), 3)
            .when((d > e[2]) & (d <= e[3]), 4).when(d > e[3], 5)
            .otherwise(d))


def round_half_even(c: str | Column, digits: int = 3) -> Column:
    """Round half to even on the scaled value, as NumPy's round does."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale
