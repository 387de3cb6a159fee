"""The four classifier families, as MLlib pipelines over the 21 features.

* logistic: L2 logistic regression minimizing 0.5 |b|^2 + C sum w_i logloss_i.
  MLlib minimizes sum(w_i logloss_i) / sum(w_i) + regParam / 2 |b|^2, so
  regParam = 1 / (C sum w_i), with standardization off so the penalty falls
  on the raw coefficients; the intercept is not penalized.
* random_forest: entropy trees, bootstrap rows, sqrt(21) features per split.
* boosted_trees: first-order gradient boosting on logistic loss.
* knn: the exact neighbour join of ``operators.neighbours`` and a vote.

Balanced class weights (n / (2 n_class)) enter through ``weightCol``.
Training rows with a null feature are skipped; scoring keeps every row,
passing a missing value to the trees as NaN.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight import schema
from termsight.ml import forest
from termsight.session import storage_root

WEIGHT = "_weight"
FAMILIES = ["logistic", "random_forest", "knn", "boosted_trees"]
# Trees split on the order of values, which standardizing a feature keeps.
SCALE_FREE = ["random_forest", "boosted_trees"]


@dataclass
class Candidate:
    """One grid point of a family: its number, parameter text and settings."""
    model: str
    candidate: int
    params: str
    settings: dict = field(default_factory=dict)


# The grids searched for each family, in candidate order.
GRIDS = {
    "logistic": [Candidate("logistic", 0, "C=0.3", {"C": 0.3})],
    "random_forest": [Candidate("random_forest", 0, "min_samples_split=3", {"min_samples_split": 3}),
                      Candidate("random_forest", 1, "min_samples_split=5", {"min_samples_split": 5})],
    "knn": [Candidate("knn", 0, "n_neighbors=15", {"n_neighbors": 15})],
    "boosted_trees": [Candidate("boosted_trees", 0, "max_depth=8", {"max_depth": 8})],
}

FOREST = dict(numTrees=100, maxDepth=25, minInstancesPerNode=80, impurity="entropy",
              featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, maxBins=64, maxMemoryInMB=1024,
              seed=11)
# Of the least gains 3e-4, 1e-3, 3e-3, 1e-2 and 3e-2, this one ranked held-out training rows best.
BOOSTING = dict(maxIter=100, stepSize=0.3, maxDepth=8, minInfoGain=3e-3, lossType="logistic",
                subsamplingRate=1.0, featureSubsetStrategy="all", maxBins=64, seed=11)


def assembler(features: list[str] | None = None, handle_invalid: str = "skip") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features or schema.FEATURES), outputCol="features",
                           handleInvalid=handle_invalid)


def complete_rows(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    cond = F.lit(True)
    for f in features or schema.FEATURES:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def with_balanced_weights(train: DataFrame, label: str = "y") -> tuple[DataFrame, int]:
    """Add the row weight n / (2 n_class); returns the weighted rows and n.

    Only the per-class counts reach the Spark driver; the weight is a literal map.
    """
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    weights = {k: n / (2.0 * v) for k, v in counts.items()}
    pairs = []
    for k, w in weights.items():
        pairs += [F.lit(k), F.lit(w)]
    return train.withColumn(WEIGHT, F.element_at(F.create_map(*pairs), F.col(label))), n


def logistic(n_weight: float, c: float = 0.3) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="y", weightCol=WEIGHT,
                              regParam=1.0 / (c * n_weight), elasticNetParam=0.0, standardization=False,
                              fitIntercept=True, maxIter=1000, tol=1e-10, family="binomial")


#: What a grid may set for the tree families, and the MLlib parameter that takes it.
TREE_SETTINGS = {
    "random_forest": {"min_samples_leaf": "minInstancesPerNode", "max_depth": "maxDepth", "n_estimators": "numTrees"},
    "boosted_trees": {"min_samples_leaf": "minInstancesPerNode", "max_depth": "maxDepth", "n_estimators": "maxIter",
                      "learning_rate": "stepSize"},
}


def tree_parameters(family: str, settings: dict) -> dict:
    """The family's parameters with ``settings`` in place of the defaults; a setting that cannot take effect is an error."""
    params = dict(FOREST if family == "random_forest" else BOOSTING)
    for name, value in settings.items():
        if name in TREE_SETTINGS[family]:
            params[TREE_SETTINGS[family][name]] = value
        elif name != "min_samples_split":
            raise ValueError(f"{family} has no setting {name!r}; choose from {', '.join(TREE_SETTINGS[family])}")
    # Two leaves hold at least twice the least leaf, so smaller nodes are never split anyway.
    if settings.get("min_samples_split", 0) > 2 * params.get("minInstancesPerNode", 1):
        raise ValueError("min_samples_split above twice min_samples_leaf is not supported; raise min_samples_leaf instead")
    return params


def random_forest(settings: dict | None = None) -> RandomForestClassifier:
    rf = RandomForestClassifier(featuresCol="features", labelCol="y", weightCol=WEIGHT,
                                **tree_parameters("random_forest", settings or {}))
    return rf.setCacheNodeIds(True).setCheckpointInterval(10)


def boosted_trees(settings: dict | None = None) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="y", cacheNodeIds=False,
                         **tree_parameters("boosted_trees", settings or {}))


def settings_version() -> str:
    """Changes with any setting of the families, so that stored models and results are made again."""
    return hashlib.sha1(repr((GRIDS, FOREST, BOOSTING)).encode()).hexdigest()[:12]


def fit_pipeline(train: DataFrame, estimator, features: list[str] | None = None) -> PipelineModel:
    """Fit assembler + estimator on the rows with every feature present."""
    storage_root(train.sparkSession)
    return Pipeline(stages=[assembler(features, "skip"), estimator]).fit(train)


def score(model: PipelineModel, rows: DataFrame, key: str, features: list[str] | None = None,
          carry: Sequence[str] = ()) -> DataFrame:
    """(key, carry, score, prediction) for every row; a missing feature reaches the model as NaN."""
    stages = list(model.stages)
    if isinstance(stages[-1], forest.StoredForest):
        found = stages[-1].score(rows, key, features or stages[0].getInputCols(), carry)
        return found.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))
    scoring_assembler = assembler(features or stages[0].getInputCols(), "keep")
    vec = scoring_assembler.transform(rows.select(key, *carry, *scoring_assembler.getInputCols()))
    out = stages[-1].transform(vec)
    p1 = vector_to_array("probability")[1]
    p1 = F.when(~F.isnan(p1), p1)
    return out.select(key, *carry, p1.alias("score"), F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"))


def load_family(family: str, path: str) -> PipelineModel:
    """The saved pipeline at ``path``; a forest's nodes stay there until rows are scored."""
    if family != "random_forest":
        return PipelineModel.load(path)
    return PipelineModel([assembler(), forest.StoredForest(f"{path}/stages/1_*")])


def fit_family(family: str, train: DataFrame, candidate: Candidate | None = None) -> PipelineModel:
    """Fit one family on weighted, complete training rows with all settings of the candidate."""
    rows = complete_rows(train)
    settings = dict(candidate.settings) if candidate else {}
    if family == "boosted_trees":
        return fit_pipeline(rows, boosted_trees(settings))
    if family == "random_forest":
        weighted, _ = with_balanced_weights(rows)
        vectors = assembler()
        return PipelineModel([vectors, forest.fit_forest(weighted, random_forest(settings), vectors)])
    weighted, n = with_balanced_weights(rows)
    if family != "logistic":
        raise ValueError(f"unknown family {family}")
    if set(settings) - {"C"}:
        raise ValueError(f"logistic has no setting {', '.join(set(settings) - {'C'})}; choose C")
    return fit_pipeline(weighted, logistic(n, **{"c": v for v in settings.values()}))


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(term, coefficient) of a fitted logistic pipeline: each feature, then 'intercept'."""
    lr = model.stages[-1]
    names = model.stages[0].getInputCols()
    return [(n, float(v)) for n, v in zip(names, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, impurity importance) of a fitted tree-ensemble pipeline; they sum to 1."""
    names, last = model.stages[0].getInputCols(), model.stages[-1]
    if isinstance(last, forest.StoredForest):
        return list(zip(names, last.importances(SparkSession.active(), len(names))))
    return [(n, float(v)) for n, v in zip(names, last.featureImportances.toArray())]
