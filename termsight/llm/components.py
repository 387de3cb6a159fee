"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.session import storage_root, write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a long, b long)``; a component is named by its smallest node.

    Alternates two local steps until the links no longer change: every node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows.  Each step halves long chains, so the number of steps grows with the
    logarithm of a component's size.  A node of very high degree is an ordinary
    skewed join key: minima are pre-aggregated, and adaptive execution splits
    the join.  Every step is written to the shared folder, so lost executors
    cost at most one step.  Null ends and self-links are ignored; an empty
    table gives an empty result.
    """
    root = f"{storage_root(links.sparkSession)}/components/{uuid.uuid4().hex}"
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
             .where("node > parent").distinct())
    edges = write_and_read(edges, f"{root}/0")
    seen, step = _signature(edges), 0
    while True:
        step += 1
        both = edges.unionAll(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        edges = write_and_read(_to_smallest(both, larger=True), f"{root}/{step}-large")
        edges = write_and_read(_to_smallest(edges, larger=False), f"{root}/{step}-small")
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select("node", F.col("parent").alias("component")).unionAll(roots)


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node among itself and its neighbours."""
    lowest = edges.groupBy("node").agg(F.min("parent").alias("least_parent"))
    joined = edges.join(lowest, "node").withColumn("least", F.least("node", "least_parent"))
    if larger:
        moved = joined.where("parent > node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    else:
        moved = (joined.select(F.col("parent").alias("node"), F.col("least").alias("parent"))
                 .unionAll(joined.select("node", F.col("least").alias("parent"))))
    return moved.where("node > parent").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
