"""Random forests whose training work grows in step with the table.

Rows are cut to bins once and kept in blocks.  Nodes with many rows are split
first, each from histograms that all tasks add up.  As soon as a node has at
most ``SUBTREE_ROWS`` rows, these go to one task, which grows the whole subtree
below it.  So no pass over the table is spent on small nodes, of which a large
table has very many.  The result is saved
as an MLlib forest.

Each split maximizes the entropy decrease of the weighted classes over a random
choice of features, as MLlib does, and sibling leaves that predict the same
class are merged.  Bootstrap counts come from (seed, tree, block), so the same
rows in the same order always grow the same forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from termsight.ml.trees import (Settings, Top, best_cuts, bin_edges, codes_of, draws, forest_scores, grow, histogram, node_table,
                                packed_trees, tried_features)
from termsight.session import cut_lineage, job_dir, ship_package, write_and_read

#: Most rows, bootstrap copies included, whose subtree one task grows.
SUBTREE_ROWS = 4_000_000
#: Most tasks that grow subtrees.
MOST_TASKS = 2000
#: Rows that the bin edges are taken from, about.
SAMPLED_ROWS = 20_000
NODE = ("tree int, part int, node int, left int, right int, feature int, threshold double, no double, yes double, "
        "rows long, gain double")


def _blocks(rows: DataFrame, features: list[str], s: Settings) -> DataFrame:
    """``(block, rows)``: the bins, the class and a free byte of many rows in one value, column after column."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(batches):
            packed = np.zeros((len(features) + 2, batch.num_rows), np.uint8)
            for j, name in enumerate(features):
                packed[j] = np.searchsorted(s.edges[j], batch.column(name).to_numpy(zero_copy_only=False))
            packed[-2] = batch.column("y").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"block": pa.array([(task << 32) + i]), "rows": pa.array([packed.tobytes()], pa.binary())})

    doubles = [F.col(f).cast("double").alias(f) for f in features]
    return cut_lineage(rows.select(*doubles, F.col("y").cast("int").alias("y")).mapInArrow(cut, "block long, rows binary"))


def _each(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("rows").to_pylist()):
            yield block, np.frombuffer(packed, np.uint8).reshape(len(s.edges) + 2, -1)


def _split_large(blocks: DataFrame, tops: list[Top], s: Settings) -> bool:
    """Split every upper node that is too large for a task, once; False if there is none."""
    large = {tree: nodes for tree, top in enumerate(tops) if (nodes := top.large(SUBTREE_ROWS, s))}
    if not large:
        return False

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {(tree, node): np.zeros((s.tried, s.bins, 2)) for tree, nodes in large.items() for node in nodes}
        tried = {key: tried_features(*key, s) for key in total}
        for block, columns in _each(batches, s):
            codes = codes_of(columns)
            for tree in large:
                drawn = draws(block, columns.shape[1], tree, s)
                for node, rows in tops[tree].parts(columns, np.flatnonzero(drawn)):
                    if (tree, node) in total:
                        total[tree, node] += histogram(codes, rows, drawn[rows], tried[tree, node], s)
        trees, nodes = zip(*total)
        yield pa.RecordBatch.from_pydict({"tree": pa.array(trees, pa.int32()), "node": pa.array(nodes, pa.int32()),
                                          "counts": pa.array([counts.tobytes() for counts in total.values()], pa.binary())})

    def choose(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c) for c in parts["counts"]).reshape(s.tried, s.bins, 2)
        gain, cut = best_cuts(counts, s)
        j = int(gain.argmax())
        below, classes = counts[j, :cut[j] + 1].sum(axis=0), counts[j].sum(axis=0)
        return pd.DataFrame([(*key, gain[j], int(tried_features(*key, s)[j]), int(cut[j]), *below, *classes)])

    found = blocks.mapInArrow(count, "tree int, node int, counts binary").groupBy("tree", "node").applyInPandas(
        choose, "tree int, node int, gain double, feature int, cut int, b0 double, b1 double, c0 double, c1 double")
    for r in sorted(found.collect()):  # one row per large node
        tops[r.tree].split(r.node, r.gain, r.feature, r.cut, np.array([r.b0, r.b1]), np.array([r.c0, r.c1]))
    return True


def _subtrees(blocks: DataFrame, tops: list[Top], s: Settings) -> DataFrame:
    """The nodes below each upper node that is not split yet, numbered from 0 in each ``part``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, columns in _each(batches, s):
            for tree, top in enumerate(tops):
                drawn = draws(block, columns.shape[1], tree, s)
                parts = {node: np.vstack([columns[:-1].take(rows, axis=1), drawn[rows]]).tobytes()
                         for node, rows in top.parts(columns, np.flatnonzero(drawn)) if not top.done[node]}
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([tree] * len(parts), pa.int32()), "part": pa.array(list(parts), pa.int32()),
                    "block": pa.array([block] * len(parts), pa.int64()), "rows": pa.array(list(parts.values()), pa.binary())})

    def below(key: tuple, held: pa.Table) -> pa.Table:
        tree, part = (k.as_py() for k in key)
        rows = np.concatenate([columns for _, columns in _each(held.to_batches(), s)], axis=1).T
        nodes = node_table(grow(rows, s, np.random.default_rng((s.seed, tree, part, 2)), tops[tree].level[part]), s)
        n = len(nodes["node"])
        table = {"tree": np.full(n, tree), "part": np.full(n, part), **nodes}
        return pa.table({name: pa.array(values, pa.float64() if values.dtype.kind == "f" else pa.int64() if name == "rows" else pa.int32())
                         for name, values in table.items()})

    parts = sum(f < 0 and not d for top in tops for f, d in zip(top.feature, top.done))
    # More tasks than parts, as few should get two of them.
    tasks = min(2 * parts, MOST_TASKS)
    return (blocks.mapInArrow(deal, "tree int, part int, block long, rows binary").repartition(tasks, "tree", "part")
            .groupBy("tree", "part").applyInArrow(below, NODE))


def _joined(grown: DataFrame, tops: list[Top], s: Settings) -> DataFrame:
    """All nodes numbered from 0 in each tree: the upper ones first, then part after part."""
    spark = grown.sparkSession
    sizes = {(r.tree, r.part): r["count"] for r in grown.groupBy("tree", "part").count().collect()}  # one row per part
    starts, upper = [], []
    for tree, top in enumerate(tops):
        fixed = [i for i in range(len(top.size)) if top.feature[i] >= 0 or top.done[i]]
        number, following = {node: i for i, node in enumerate(fixed)}, len(fixed)
        for part in (i for i in range(len(top.size)) if i not in number):
            number[part] = following
            starts.append((tree, part, following))
            following += sizes[tree, part]
        for i in fixed:
            classes, inner = np.array(top.classes[i]), top.feature[i] >= 0
            upper.append((tree, i, number[i], number[top.left[i]] if inner else -1, number[top.right[i]] if inner else -1, top.feature[i],
                          float(s.edges[top.feature[i]][top.cut[i]]) if inner else 0.0, *map(float, classes * s.weights),
                          int(classes.sum()), float(top.gain[i])))
    moved = grown.join(F.broadcast(spark.createDataFrame(starts, "tree int, part int, start int")), ["tree", "part"])
    for name in ("node", "left", "right"):
        moved = moved.withColumn(name, F.when(F.col(name) >= 0, F.col(name) + F.col("start")).otherwise(-1))
    return moved.drop("start").unionByName(spark.createDataFrame(upper, NODE))


def _save_as_mllib(nodes: DataFrame, estimator: RandomForestClassifier, n_features: int, folder: str) -> None:
    """Write the nodes as an MLlib forest with the estimator's parameters."""
    spark, depth = nodes.sparkSession, estimator.getMaxDepth()
    # MLlib writes the parameters along with trees that have no split yet.
    columns = [("features", VectorUDT()), (estimator.getLabelCol(), IntegerType()), (estimator.getWeightCol(), DoubleType())]
    one_each = spark.createDataFrame([(Vectors.dense([0.0] * n_features), y, 1.0) for y in (0, 1)],
                                     StructType([StructField(*column) for column in columns]))
    stump = estimator.copy({estimator.maxDepth: 0}).fit(one_each.coalesce(1))
    stump._set(maxDepth=depth)
    stump.write().save(folder)
    entropy = sum((-F.col(c) / (F.col("no") + F.col("yes")) * F.log2(F.col(c) / (F.col("no") + F.col("yes"))) for c in ("no", "yes")), F.lit(0.0))
    inner = F.col("feature") >= 0
    threshold = F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    node = F.struct(
        F.col("node").alias("id"), (F.col("yes") > F.col("no")).cast("double").alias("prediction"),
        F.when((F.col("no") > 0) & (F.col("yes") > 0), entropy).otherwise(0.0).alias("impurity"),
        F.array("no", "yes").alias("impurityStats"), F.col("rows").alias("rawCount"), "gain", F.col("left").alias("leftChild"),
        F.col("right").alias("rightChild"),
        F.struct(F.col("feature").alias("featureIndex"), threshold.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"))
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.mode("overwrite").parquet(f"{folder}/data")


def saved_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """``(tree, node, left, right, feature, threshold, no, yes, gain)`` of the MLlib forest saved in ``folder``.

    ``no`` and ``yes`` are the weights of both classes in the node; a leaf has feature -1.
    """
    node, split, weights = "nodeData.", "nodeData.split.", "nodeData.impurityStats"
    return spark.read.parquet(f"{folder}/data").select(
        F.col("treeID").alias("tree"), F.col(f"{node}id").alias("node"), F.col(f"{node}leftChild").alias("left"),
        F.col(f"{node}rightChild").alias("right"), F.col(f"{split}featureIndex").alias("feature"),
        F.coalesce(F.get(f"{split}leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("threshold"),
        F.get(weights, F.lit(0)).alias("no"), F.get(weights, F.lit(1)).alias("yes"), F.col(f"{node}gain").alias("gain"))


class _Copy(MLWriter):
    """Saves a stored forest by copying its tables."""

    def __init__(self, folder: str):
        super().__init__()
        self.folder = folder

    def saveImpl(self, path: str) -> None:
        read = self.sparkSession.read
        read.text(f"{self.folder}/metadata").coalesce(1).write.text(f"{path}/metadata")
        for part in ("treesMetadata", "data"):
            read.parquet(f"{self.folder}/{part}").write.parquet(f"{path}/{part}")


class StoredForest(Model, MLWritable):
    """A forest in the folder where MLlib's saved form of it lies.

    A large forest has millions of nodes.  Scores and importances are computed
    from the node table, as MLlib would; whatever else MLlib's model offers is
    taken from that model, which is loaded when it is first asked for.
    """

    def __init__(self, folder: str):
        super().__init__()
        self.folder, self._model, self._shared = folder, None, None

    def __getattr__(self, name: str):
        if name.startswith("__") or "folder" not in self.__dict__:
            raise AttributeError(name)
        if self._model is None:
            self._model = RandomForestClassificationModel.load(self.folder)
        return getattr(self._model, name)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.__getattr__("transform")(dataset)

    def write(self) -> MLWriter:
        return _Copy(self.folder)

    def importances(self, spark: SparkSession, n_features: int) -> list[float]:
        """Each feature's share in the weighted entropy decrease, every tree counting alike; they sum to 1."""
        found = (saved_nodes(spark, self.folder).where("feature >= 0").groupBy("tree", "feature")
                 .agg(F.sum(F.col("gain") * (F.col("no") + F.col("yes"))).alias("gain")).toPandas())  # one row per tree and feature
        shares = (found["gain"] / found.groupby("tree")["gain"].transform("sum")).groupby(found["feature"]).sum()
        return (shares / shares.sum()).reindex(range(n_features), fill_value=0.0).tolist()

    def score(self, rows: DataFrame, key: str, features: list[str], carry: Sequence[str] = ()) -> DataFrame:
        """``(key, carry, score)`` of every row; a missing value goes right at each split."""
        spark = rows.sparkSession
        ship_package(spark)
        if self._shared is None:
            self._shared = spark.sparkContext.broadcast(packed_trees(saved_nodes(spark, self.folder)))
        shared, kept = self._shared, [key, *carry]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = np.stack([batch.column(f"_{j}").to_numpy(zero_copy_only=False) for j in range(len(features))])
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(forest_scores(shared.value, values))], [*kept, "score"])

        chosen = rows.select(*kept, *[F.col(f).cast("double").alias(f"_{j}") for j, f in enumerate(features)])
        return chosen.mapInArrow(run, StructType([*chosen.schema.fields[:len(kept)], StructField("score", DoubleType())]))


def fit_forest(rows: DataFrame, estimator: RandomForestClassifier, assembler: VectorAssembler) -> StoredForest:
    """Fit the estimator's forest on complete rows with label ``y``, whose weight is the same throughout a class."""
    spark, features = rows.sparkSession, assembler.getInputCols()
    ship_package(spark)
    classes = {r.y: r for r in rows.groupBy("y").agg(F.count("*").alias("n"), F.first(estimator.getWeightCol()).alias("weight")).collect()}
    n = sum(r.n for r in classes.values())
    sample = rows.sample(min(1.0, SAMPLED_ROWS / max(1, n)), seed=estimator.getSeed())
    values = sample.select(*[F.col(f).cast("double").alias(f) for f in features]).toPandas().to_numpy(np.float64)
    s = Settings(bin_edges(values, estimator.getMaxBins() - 1), np.array([classes[y].weight if y in classes else 0.0 for y in (0, 1)]),
                 math.ceil(math.sqrt(len(features))), estimator.getMinInstancesPerNode(), estimator.getMaxDepth(), estimator.getSeed())
    blocks = _blocks(rows, features, s)
    tops = [Top(n) for _ in range(estimator.getNumTrees())]
    while _split_large(blocks, tops, s):
        pass
    folder = job_dir(spark, "forest")
    grown = write_and_read(_subtrees(blocks, tops, s), f"{folder}/grown")
    _save_as_mllib(_joined(grown, tops, s), estimator, len(features), f"{folder}/model")
    return StoredForest(f"{folder}/model")
