"""Find combinations of client attributes that convert better than each of their parts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["age_grp", "job", "marital", "education", "credit_default", "housing", "loan", "poutcome"]
#: Standard errors between a segment's rate and the lower bound that has to beat its parts.
Z = 3.0


def attribute_segments(rows: DataFrame, attributes: list[str], most: int = 3) -> DataFrame:
    """``(parts, n, n_yes)`` of every segment that fixes up to ``most`` attributes; ``parts`` lists 'attribute=value'.

    Rows with equal attributes are counted together first, so the grouping sets
    expand one row per combination of values and not one per contact.
    """
    counted = rows.groupBy(*attributes).agg(F.count("*").alias("n"), F.count_if(F.col("y") == "yes").alias("n_yes"))
    sets = [[F.col(a) for a in chosen] for k in range(most + 1) for chosen in combinations(attributes, k)]
    grouped = counted.groupingSets(sets, *attributes).agg(
        F.sum("n").alias("n"), F.sum("n_yes").alias("n_yes"), *[F.grouping(a).alias(f"_free_{a}") for a in attributes])
    fixed = [F.when(F.col(f"_free_{a}") == 0, F.concat(F.lit(f"{a}="), F.col(a))) for a in attributes]
    known = [(F.col(f"_free_{a}") == 1) | F.col(a).isNotNull() for a in attributes]
    for condition in known:
        grouped = grouped.where(condition)
    return grouped.select(F.array_compact(F.array(*fixed)).alias("parts"), "n", "n_yes")


def outstanding_segments(segments: DataFrame) -> DataFrame:
    """Segments of two or more attributes with their rate, its lower bound and the best rate among their parts.

    A part is the same segment with one or more attributes left free.  ``lower``
    is the Wilson bound, so few contacts cannot make a segment stand out.
    """
    rated = segments.where("n > 0").withColumn("rate", F.col("n_yes") / F.col("n"))
    name = F.array_join("parts", " & ")
    larger = rated.where(F.size("parts") >= 2).withColumn("segment", name)
    # Bit i of the mask says whether part i stays fixed; the mask with all bits set is the segment itself.
    masks = F.sequence(F.lit(0), F.pow(F.lit(2), F.size("parts")).cast("int") - 2)
    freed = (larger.select("segment", "parts", F.explode(masks).alias("mask"))
             .select("segment", F.expr("array_join(filter(parts, (p, i) -> shiftright(mask, i) & 1 = 1), ' & ')").alias("part")))
    best = (freed.join(rated.select(name.alias("part"), "rate"), "part")
            .groupBy("segment").agg(F.max("rate").alias("parts_rate")))
    n, rate = F.col("n"), F.col("rate")
    lower = ((rate + Z * Z / (2 * n) - Z * F.sqrt(rate * (1 - rate) / n + Z * Z / (4 * n * n))) / (1 + Z * Z / n))
    return larger.join(best, "segment").select("segment", "n", "n_yes", "rate", "parts_rate", lower.alias("lower"),
                                               (lower > F.col("parts_rate")).alias("stands_out"))
