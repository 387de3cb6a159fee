"""Duplicate detection over the 21 source attributes of a contact.

Two rows are the same contact when all 21 attributes are equal, nulls equal
to nulls and text compared exactly.  Grouping by all attributes lets Spark
combine copies map-side before the shuffle, so even a group of copies that
holds a large share of the table costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight import schema


def deduplicate(contacts: DataFrame, key: str = "contact_id",
                attributes: list[str] | None = None) -> DataFrame:
    """One row per distinct attribute tuple: its smallest ``key`` and the attributes."""
    attrs = attributes or schema.SOURCE_COLUMNS
    return (contacts.groupBy(*attrs)
            .agg(F.min(key).alias(key))
            .select(key, *attrs))


def duplicate_groups(contacts: DataFrame, key: str = "contact_id",
                     attributes: list[str] | None = None) -> DataFrame:
    """Every row whose attributes equal another row's, with its group size and first key.

    Group sizes come from one aggregate; members are found by a null-safe
    equi-join back to the rows.  Unlike a window over the attributes, the join
    lets adaptive execution split a very large group across tasks.
    """
    attrs = attributes or schema.SOURCE_COLUMNS
    groups = (contacts.groupBy(*attrs)
              .agg(F.count(F.lit(1)).alias("group_size"), F.min(key).alias("first_" + key))
              .where(F.col("group_size") > 1))
    rows = contacts.select(key, *attrs)
    cond = [rows[c].eqNullSafe(groups[c]) for c in attrs]
    return rows.join(groups, cond, "inner").select(rows[key], "group_size", "first_" + key)


def duplicate_summary(contacts: DataFrame, key: str = "contact_id",
                      attributes: list[str] | None = None) -> DataFrame:
    """Rows, distinct contacts, surplus copies and repeated deliveries of ``key``, as one row.

    Only counts are wanted, so contacts are told apart by 128 bits of hashes:
    a task then holds two numbers for each contact instead of all its attributes.
    """
    attrs = attributes or schema.SOURCE_COLUMNS
    # Hashes pass over nulls, so which attributes are null is hashed as well.
    nulls = F.concat(*[F.col(a).isNull().cast("int").cast("string") for a in attrs])
    groups = (contacts.groupBy(*[F.xxhash64(F.lit(seed), nulls, *attrs) for seed in (1, 2)]).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(1).alias("kind"), "n"))
    keys = (contacts.groupBy(key).agg(F.lit(0).cast("bigint").alias("n"))
            .select(F.lit(2).alias("kind"), "n"))
    both = groups.unionByName(keys)
    kind = F.col("kind")
    out = both.agg(
        F.coalesce(F.sum(F.when(kind == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(kind == 1).cast("bigint").alias("distinct_contacts"),
        F.count_if(kind == 2).cast("bigint").alias("distinct_keys"),
    )
    return out.select(
        "row_count", "distinct_contacts",
        (F.col("row_count") - F.col("distinct_contacts")).alias("surplus"),
        (F.col("row_count") - F.col("distinct_keys")).alias("repeated_deliveries"),
    )
