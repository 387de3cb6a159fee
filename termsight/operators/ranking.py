"""Distributed ranking: dense row numbers, seeded splits and stratified folds.

A rank over all rows is never computed with an unpartitioned window.  Rows are
first cut into buckets whose order agrees with the sort order (a prefix of a
seeded MD5 hash, or quantiles of a key).  A tiny aggregate counts the rows per
bucket, a window over those counts gives each bucket its offset, and a window
partitioned by bucket numbers the rows inside it.  Each bucket holds a bounded
number of rows, so no task ever sees more than its share.

The seeded hash is ``md5('<seed>:<salt>:<key>')``; the same text hashes the
same everywhere, so a split or fold assignment depends only on the seed and
the key, never on partitioning, row order or the data's other columns.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 200_000
MAX_HASH_DIGITS = 5  # at most 16**5 buckets, so the offset table stays small
CUT_DIGITS = 4  # a cut is looked for among 16**4 groups of rows, then among the rows of one group
MAX_QUANTILE_BUCKETS = 65_536  # keeps the quantile sketch (error 1 / (4 buckets)) small
MIN_BUCKETS = 16  # even small inputs are ranked in several partitions, never one


def seeded_hash(key: str | Column, seed: int, salt: str) -> Column:
    """Hex MD5 of '<seed>:<salt>:<key>', a reproducible pseudo-random sort key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), k.cast("string")))


def hash_digits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex digits of hash prefix giving buckets of about ``rows_per_bucket`` rows."""
    buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    return min(MAX_HASH_DIGITS, max(1, math.ceil(math.log(buckets, 16)) if buckets > 1 else 1))


def hash_prefix_bucket(hex_hash: Column, digits: int) -> Column:
    """Integer value of the first ``digits`` hex digits: non-decreasing in hash order."""
    return F.conv(F.substring(hex_hash, 1, digits), 16, 10).cast("int")


def rank_in_buckets(df: DataFrame, bucket: Column, order_cols: list[str | Column],
                    partition_cols: list[str] | None = None, name: str = "rank") -> DataFrame:
    """0-based rank within ``partition_cols`` by ``order_cols``.

    ``bucket`` must never decrease along ``order_cols`` inside a partition.
    ``partition_cols`` must have few distinct values (a class label, not a
    row key): the offset table has one row per partition value and bucket.
    """
    parts = list(partition_cols or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [b[c].eqNullSafe(offsets[c]) for c in parts + ["_bucket"]]
    # One offset row per bucket: bounded by the bucket count, never by the data.
    joined = b.join(F.broadcast(offsets), cond, "inner").select(b["*"], offsets["_offset"])
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    return (joined.withColumn(name, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))


def hash_rank(df: DataFrame, key: str, seed: int, salt: str, n_rows: int,
              partition_cols: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Rank rows by (seeded hash of ``key``, ``key``) within ``partition_cols``."""
    h = seeded_hash(key, seed, salt)
    digits = hash_digits(n_rows)
    # Half as long as the text, in the same order.
    with_hash = df.withColumn("_hash", F.unhex(h))
    ranked = rank_in_buckets(with_hash, hash_prefix_bucket(F.hex("_hash"), digits),
                             ["_hash", key], partition_cols, name)
    return ranked.drop("_hash")


def dense_row_ids(df: DataFrame, key: str, name: str = "row_id",
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number rows 0..n-1 in ascending ``key`` order (``key`` unique and not null).

    Bucket edges are approximate quantiles of ``key``; the numbering itself is
    exact, because the buckets only need to follow the key's order.
    """
    n = df.count()
    buckets = min(MAX_QUANTILE_BUCKETS, max(MIN_BUCKETS, math.ceil(n / rows_per_bucket)))
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * buckets)))) if n > 1 else []
    splits = sorted(set([-math.inf] + [float(e) for e in edges] + [math.inf]))
    if len(splits) < 3:
        return rank_in_buckets(df, F.lit(0), [key], None, name)
    keyed = df.withColumn("_key_d", F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_key_d", outputCol="_kb").transform(keyed)
    ranked = rank_in_buckets(bucketed.drop("_key_d"), F.col("_kb").cast("int"), [key], None, name)
    return ranked.drop("_kb")


def rank_by_score(df: DataFrame, score: str, key: str, n_rows: int, name: str = "rank") -> DataFrame:
    """0-based rank by descending ``score``, then ascending ``key``; rows without a score come last."""
    buckets = min(MAX_QUANTILE_BUCKETS, max(MIN_BUCKETS, math.ceil(n_rows / ROWS_PER_BUCKET)))
    edges = df.approxQuantile(score, [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets)) if n_rows else []
    # How many edges lie above the score: never falls as the score falls.
    bucket = F.size(F.filter(F.array(*map(F.lit, sorted(set(edges)))), lambda e: e > F.col(score))) if edges else F.lit(0)
    return rank_in_buckets(df, F.when(F.col(score).isNull(), MAX_QUANTILE_BUCKETS).otherwise(bucket),
                           [F.desc_nulls_last(score), F.asc(key)], None, name)


def exact_share(n_rows: int, share: float) -> int:
    """ceil(share * n) computed exactly, not in binary floating point."""
    return math.ceil(Fraction(str(share)) * n_rows)


def last_hash(df: DataFrame, hashed: Column, count: int) -> str | None:
    """The hash up to which exactly ``count`` rows lie, or None if there is no such hash.

    Rows are counted per hash prefix, then per hash within the one prefix that holds the cut.
    """
    before, rows = 0, df.select(hashed.alias("_hash"))
    prefix, found = F.substring("_hash", 1, CUT_DIGITS), None
    for group in (prefix, F.col("_hash")):
        counts = sorted(map(tuple, rows.groupBy(group.alias("_g")).count().collect()))
        for found, n in counts:
            if before + n >= count:
                break
            before += n
        else:
            return None
        rows = rows.where(prefix == F.lit(found))
    return found if before + n == count else None


def train_test_split(df: DataFrame, key: str = "contact_id", test_share: float = 0.2,
                     seed: int = 11, n_rows: int | None = None) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(test_share * n) rows chosen by seeded hash, else 'train'.

    The rows stay where they are: each is compared with the hash of the last test row.
    """
    n = df.count() if n_rows is None else n_rows
    n_test = exact_share(n, test_share)
    hashed = F.coalesce(seeded_hash(key, seed, "split"), F.lit(""))
    last = last_hash(df, hashed, n_test)
    if last is not None:
        return df.withColumn("split", F.when(hashed <= F.lit(last), "test").otherwise("train"))
    # Rows with equal keys lie on both sides of the cut, so they have to be counted off.
    ranked = hash_rank(df, key, seed, "split", n, name="_split_rank")
    return (ranked.withColumn("split", F.when(F.col("_split_rank") < n_test, "test").otherwise("train"))
            .drop("_split_rank"))


def stratified_folds(df: DataFrame, key: str = "contact_id", label: str = "y", k: int = 5,
                     seed: int = 11, n_rows: int | None = None) -> DataFrame:
    """Add ``fold`` 0..k-1: within each class, fold sizes differ by at most one."""
    n = df.count() if n_rows is None else n_rows
    ranked = hash_rank(df, key, seed, "fold", n, partition_cols=[label], name="_fold_rank")
    return ranked.withColumn("fold", (F.col("_fold_rank") % k).cast("int")).drop("_fold_rank")


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], descending: bool = False,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``cum_<v>``: the inclusive running sum of each value column along ``order_col``.

    ``order_col`` must be unique (one row per value, as after a group-by).
    Buckets are quantile ranges of ``order_col``; each bucket's offset comes
    from a window over the per-bucket sums, and the running sum inside a
    bucket from a window partitioned by bucket.
    """
    n = df.count()
    buckets = min(MAX_QUANTILE_BUCKETS, max(MIN_BUCKETS, math.ceil(n / rows_per_bucket)))
    edges = []
    if n > 1:
        probs = [i / buckets for i in range(1, buckets)]
        edges = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * buckets))))
    splits = sorted(set([-math.inf] + [float(e) for e in edges] + [math.inf]))
    if len(splits) < 3:
        b = df.withColumn("_rb", F.lit(0))
    else:
        keyed = df.withColumn("_key_d", F.col(order_col).cast("double"))
        b = Bucketizer(splits=splits, inputCol="_key_d", outputCol="_rb").transform(keyed).drop("_key_d")
        b = b.withColumn("_rb", F.col("_rb").cast("int"))
        if descending:
            b = b.withColumn("_rb", F.lit(len(splits)) - F.col("_rb"))
    sums = b.groupBy("_rb").agg(*[F.sum(v).alias(f"_s_{v}") for v in value_cols])
    before = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_rb", *[F.coalesce(F.sum(f"_s_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                   for v in value_cols])
    # One offset row per bucket: bounded by the bucket count.
    joined = b.join(F.broadcast(offsets), "_rb")
    order = F.desc(order_col) if descending else F.asc(order_col)
    within = Window.partitionBy("_rb").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.col(f"_o_{v}") + F.sum(v).over(within))
    return out.drop("_rb", *[f"_o_{v}" for v in value_cols])
