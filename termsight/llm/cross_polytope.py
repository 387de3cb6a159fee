"""Approximate nearest neighbours by cross-polytope hashing with multiprobe tables and exact reranking.

A table rotates every unit vector pseudo-randomly (sign flips and fast Hadamard
transforms) and files it under the signed axis it is nearest to.  A query visits
the axes in the order of its own coordinates; how many it visits is calibrated
against exact search for a bounded sample of queries, so recall holds for
clustered and for shapeless data alike.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsight.session import ship_package, storage_root, write_and_read

SIGN_ROUNDS = 3
#: Pairs of vectors scored at once.
PAIRS = 1 << 14


def rotate(vectors: np.ndarray, table: int, seed: int = 0) -> np.ndarray:
    """Pseudo-random rotation number ``table``: rounds of sign flips and a Hadamard transform, padded to a power of two."""
    size = 1 << max(1, math.ceil(math.log2(vectors.shape[1])))
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice((-1.0, 1.0), (SIGN_ROUNDS, size))
    for flips in signs:
        out *= flips
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
        out /= math.sqrt(size)
    return out


def signed_axes(vectors: np.ndarray, table: int, probes: int, seed: int = 0) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector, nearest first; axis ``i`` is ``i``, its opposite ``i + size``."""
    turned = rotate(vectors, table, seed)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(vec, vector)`` of the rows that can be compared: not null, not zero, all components finite, of the usual length."""
    values = vectors.select(F.col(key).cast("long").alias("vec"), F.col(vector).alias("vector")).where(
        F.col("vec").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = values.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return values.where(F.size("vector") == (usual.n if usual else 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                    tables: int = 4, target_recall: float = 0.96, sample_queries: int = 256, seed: int = 0,
                    block: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every query its ``k`` nearest vectors by inner product, itself excluded.

    ``queries`` are rows of ``vectors``.  Scores are inner products of the
    original vectors in double precision; ties go to the smaller id.  Vectors
    that are null, zero, of another length than most, or hold a null or
    non-finite component take no part; other columns are ignored.  A query gets
    fewer than ``k`` rows only if there are fewer candidates.

    ``target_recall`` is the share of true neighbours that the number of visited
    axes must reach for ``sample_queries`` queries.  Equal vectors are searched
    once, and buckets are dealt into blocks of at most about ``block`` vectors
    and queries, so neither copies nor crowded buckets burden a single task.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    root = f"{storage_root(spark)}/cross_polytope/{uuid.uuid4().hex}"
    usable = usable_vectors(vectors, key, vector)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    among_equals = F.row_number().over(Window.partitionBy("vector").orderBy("vec"))
    index = write_and_read(
        usable.withColumn("n", among_equals).where(F.col("n") <= k + 1).groupBy("vector")
        .agg(F.min("vec").alias("node"), F.collect_set("vec").alias("ids")), f"{root}/index")
    asked = usable.join(queries.select(F.col(key).cast("long").alias("vec")).distinct(), "vec", "left_semi")
    wanted = write_and_read(asked.groupBy("vector").agg(F.min("vec").alias("query")), f"{root}/queries")

    sample = wanted.orderBy(F.xxhash64("query")).limit(sample_queries).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    probes = _calibrated_probes(index, _matrix(sample.column("vector")), k, tables, target_recall, seed)
    found = write_and_read(_search(index, wanted, k, tables, probes, seed, block), f"{root}/found")
    # One table's buckets hold every vector, so visiting all of them is an exact search for queries that found too few.
    short = wanted.join(found.groupBy("query").count().where(F.col("count") > k), "query", "left_anti")
    everywhere = 2 << max(1, math.ceil(math.log2(_matrix(sample.column("vector")).shape[1])))
    exact = _search(index, short, k, 1, everywhere, seed, block)
    best = found.join(short, "query", "left_anti").unionAll(exact)

    nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    listed = (best.join(index.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec"))
              .withColumn("n", F.row_number().over(nearest_first)).where(F.col("n") <= k + 1).drop("n"))
    own_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec").alias("query_id"), "vector").join(wanted, "vector").select("query_id", "query")
            .join(listed.withColumnRenamed("vec", "vec_id"), "query").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(own_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _calibrated_probes(index: DataFrame, sample: np.ndarray, k: int, tables: int, target_recall: float, seed: int) -> int:
    """Axes to visit per table so that the share ``target_recall`` of the sample's true neighbours is found."""
    order = np.stack([np.argsort(signed_axes(sample, t, 1 << 62, seed), axis=1) for t in range(tables)])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            scores = sample @ rows.T
            scores[np.isclose(scores, np.einsum("ij,ij->i", sample, sample)[:, None], rtol=1e-12)] = -np.inf
            n = min(k, len(rows))
            top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
            homes = np.stack([signed_axes(rows, t, 1, seed)[:, 0] for t in range(tables)])
            visits = np.min([np.take_along_axis(order[t], homes[t][top], axis=1) for t in range(tables)], axis=0) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(sample)), n)), pa.array(np.take_along_axis(scores, top, axis=1).ravel()),
                 pa.array(visits.ravel())], names=["sample", "score", "visits"])

    nearest_first = Window.partitionBy("sample").orderBy(F.desc("score"))
    needed = (index.select("vector").mapInArrow(exact, "sample long, score double, visits long")
              .withColumn("n", F.row_number().over(nearest_first)).where(F.col("n") <= k)
              .agg(F.percentile("visits", F.lit(target_recall))).first()[0])
    return math.ceil(needed)


def _best_pairs(asks: np.ndarray, rows: np.ndarray, nodes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ask, node, score)`` of the ``n`` best rows for each ask; equal scores go to the smaller node."""
    rough = asks @ rows.T
    # Every row that could reach the cut once both scores' rounding errors are allowed for.
    slack = 4 * rows.shape[1] * np.finfo(float).eps * np.linalg.norm(asks, axis=1) * np.linalg.norm(rows, axis=1).max()
    cut = np.partition(rough, len(rows) - n, axis=1)[:, len(rows) - n]
    ask, row = np.nonzero(rough >= (cut - slack)[:, None])
    # Summed row by row, a pair has the same score wherever it is found.
    score = np.concatenate([(asks[ask[i:i + PAIRS]] * rows[row[i:i + PAIRS]]).sum(axis=1) for i in range(0, len(ask), PAIRS)])
    order = np.lexsort((nodes[row], -score, ask))
    place = np.arange(len(ask)) - np.searchsorted(ask, ask)
    best = order[place < n]
    return ask[best], nodes[row[best]], score[best]


def _search(index: DataFrame, queries: DataFrame, k: int, tables: int, probes: int, seed: int, block: int) -> DataFrame:
    """``(query, node, score)``: the ``k + 1`` best distinct vectors of the buckets that each query visits."""

    def buckets(per_table: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _matrix(batch.column("vector"))
                axes = np.concatenate([signed_axes(rows, t, per_table, seed) * tables + t for t in range(tables)], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(axes), pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "buckets"])
        return run

    vector_type = index.schema["vector"].dataType.simpleString()
    filed = (index.select("node", "vector").mapInArrow(buckets(1), f"node long, vector {vector_type}, buckets array<long>")
             .withColumn("bucket", F.explode("buckets")).drop("buckets"))
    asking = (queries.select("query", "vector").mapInArrow(buckets(probes), f"query long, vector {vector_type}, buckets array<long>")
              .withColumn("bucket", F.explode("buckets")).drop("buckets"))
    # One row per signed axis and table: a size fixed by the vectors' length, so it is safe to broadcast.
    parts = F.broadcast(filed.groupBy("bucket").agg(F.ceil(F.count("*") / block).alias("rows_in")).join(
        asking.groupBy("bucket").agg(F.ceil(F.count("*") / block).alias("asks_in")), "bucket"))
    unit = ["bucket", "row_part", "ask_part"]
    filed = (filed.join(parts, "bucket").withColumn("row_part", F.pmod(F.xxhash64("node"), "rows_in"))
             .withColumn("ask_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("asks_in") - 1))))
    asking = (asking.join(parts, "bucket").withColumn("ask_part", F.pmod(F.xxhash64("query"), "asks_in"))
              .withColumn("row_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows_in") - 1))))

    def score(rows: pa.Table, asks: pa.Table) -> pa.Table:
        out = {"query": [], "node": [], "score": []}
        if len(rows) and len(asks):
            candidates, wanted = _matrix(rows.column("vector")), _matrix(asks.column("vector"))
            nodes, n = rows.column("node").to_numpy(), min(k + 1, len(rows))
            for start in range(0, len(wanted), 1024):
                ask, node, scores = _best_pairs(wanted[start:start + 1024], candidates, nodes, n)
                out["query"].append(asks.column("query").to_numpy()[start + ask])
                out["node"].append(node)
                out["score"].append(scores)
        return pa.table({name: np.concatenate(parts) if parts else np.empty(0, float if name == "score" else np.int64)
                         for name, parts in out.items()})

    scored = (filed.select(*unit, "node", "vector").groupBy(*unit).cogroup(asking.select(*unit, "query", "vector").groupBy(*unit))
              .applyInArrow(score, "query long, node long, score double"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return (scored.withColumn("n", F.dense_rank().over(best_first)).where(F.col("n") <= k + 1)
            .select("query", "node", "score").distinct())
