"""Cross-validated grid search over the classifier families, and held-out evaluation.

Folds are the seeded stratified folds of ``operators.ranking``.  For every
family, candidate and fold, the model is fitted on the other folds (class
weights and the logistic penalty recomputed from those rows) and scored on
the held-out fold.  Fits of one family run in parallel threads, as MLlib's
CrossValidator does with ``parallelism``: each fit is a sequence of small
Spark jobs, so concurrent fits keep the cluster busy.  The random forest's
two candidates differ only in min_samples_split, which cannot change a
forest whose leaves hold at least 80 rows; they are fitted once and
reported twice.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsight import schema
from termsight.functions.recode import round_half_even
from termsight.ml import classifiers
from termsight.operators import metrics, neighbours, ranking

log = logging.getLogger(__name__)

PARALLELISM = 8
N_FOLDS = 5
FOLD_SEED = 11
CV_SCHEMA = "model string, candidate int, params string, fold int, accuracy double"
SCORE_SCHEMA = "model string, contact_id long, probability double"


def with_folds(train: DataFrame, key: str = "row_key", label: str = "y") -> DataFrame:
    """Attach stratified folds (by seeded hash of ``key`` within each class)."""
    return ranking.stratified_folds(train, key, label, N_FOLDS, FOLD_SEED)


def knn_probabilities(train: DataFrame, rows: DataFrame, k: int, key: str = "row_key",
                      features: list[str] | None = None) -> DataFrame:
    """(key, score, prediction) of the unweighted k-nearest-neighbour vote."""
    feats = features or schema.FEATURES
    nn = neighbours.knn_join(rows, train, feats, k, key, key, "neighbour_id")
    labels = train.select(F.col(key).alias("neighbour_id"), F.col("y").alias("_ny"))
    return (nn.join(labels, "neighbour_id").groupBy(key).agg(F.avg(F.col("_ny").cast("double")).alias("score"))
            .select(key, "score", F.when(F.col("score") > 0.5, 1).otherwise(0).alias("prediction")))


def fit_and_score(family: str, candidate: classifiers.Candidate, train: DataFrame, rows: DataFrame,
                  key: str = "row_key") -> DataFrame:
    """Scores of ``rows`` under ``family`` fitted on ``train``: (key, score, prediction)."""
    if family == "knn":
        return knn_probabilities(train, rows, candidate.settings.get("n_neighbors", 15), key)
    model = classifiers.fit_family(family, train, candidate)
    return classifiers.score(model, rows, key)


def accuracy_of(scored: DataFrame, truth: DataFrame, key: str = "row_key") -> float:
    """Share of the rows of ``truth`` predicted right; a row that a model cannot score counts as predicted 0."""
    joined = truth.select(key, F.col("y").alias("label")).join(scored, key, "left")
    right = F.col("label") == F.coalesce("prediction", F.lit(0))
    return joined.agg(F.avg(right.cast("double"))).first()[0]


def cross_validate(spark: SparkSession, folded: DataFrame, families: list[str] | None = None,
                   key: str = "row_key") -> DataFrame:
    """One row per (model, candidate, fold) with the held-out accuracy.

    All fits of all families share one pool of ``PARALLELISM`` threads.  The
    long boosting runs start first, so quick fits fill the gaps they leave.
    """
    folded = folded.persist()
    tasks = []
    for family in families or classifiers.FAMILIES:
        grid = classifiers.GRIDS[family]
        distinct = grid[:1] if family == "random_forest" else grid
        tasks += [(family, c, f) for c in distinct for f in range(N_FOLDS)]
    tasks.sort(key=lambda task: task[0] != "boosted_trees")

    def run(task):
        family, cand, fold = task
        start = time.perf_counter()
        train = folded.where(F.col("fold") != fold)
        held = folded.where(F.col("fold") == fold)
        acc = accuracy_of(fit_and_score(family, cand, train, held, key), held, key)
        log.info("fold %d of %s fitted and scored in %.1f s", fold, family, time.perf_counter() - start)
        return family, cand, fold, acc

    rows = []
    try:
        with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
            results = list(pool.map(run, tasks))
        for family, cand, fold, acc in results:
            targets = classifiers.GRIDS[family] if family == "random_forest" else [cand]
            for c in targets:
                rows.append((family, c.candidate, c.params, fold, float(acc)))
    finally:
        folded.unpersist()
    return spark.createDataFrame(sorted(rows), CV_SCHEMA)


def best_candidates(cv: DataFrame) -> DataFrame:
    """Per model: the candidate with the highest mean fold accuracy (lowest number on ties)."""
    means = cv.groupBy("model", "candidate", "params").agg(F.avg("accuracy").alias("cv_accuracy"))
    # One row per model and candidate: a handful of rows.
    w = Window.partitionBy("model").orderBy(F.desc("cv_accuracy"), F.asc("candidate"))
    return (means.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
            .select("model", "candidate", "params", "cv_accuracy"))


def chosen_candidates(best: DataFrame) -> dict[str, classifiers.Candidate]:
    chosen = {r.model: r.candidate for r in best.collect()}
    return {family: next(c for c in classifiers.GRIDS[family] if c.candidate == number) for family, number in chosen.items()}


def refit(best: DataFrame, train: DataFrame, folder: str) -> None:
    """Fit each listed family's candidate on all of ``train`` and save it under ``folder``; k-NN needs only the rows."""
    chosen = {family: c for family, c in chosen_candidates(best).items() if family != "knn"}
    with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
        list(pool.map(lambda f: classifiers.fit_family(f, train, chosen[f]).write().overwrite().save(f"{folder}/{f}"), chosen))


def refit_scores(best: DataFrame, train: DataFrame, test: DataFrame, folder: str, key: str = "row_key") -> DataFrame:
    """Probability of y = 1 for every test row under the models that ``refit`` saved.

    A row that a model cannot score, because a feature is missing, gets the
    share of positives among the training rows.
    """
    chosen = chosen_candidates(best)
    share = train.agg(F.avg(F.col("y").cast("double"))).first()[0]

    def run(family):
        if family == "knn":
            scored = knn_probabilities(train, test, chosen[family].settings.get("n_neighbors", 15), key)
        else:
            scored = classifiers.score(classifiers.load_family(family, f"{folder}/{family}"), test, key)
        return test.select(key).join(scored, key, "left").select(
            F.lit(family).alias("model"), F.col(key).alias("contact_id"),
            F.coalesce("score", F.lit(share)).alias("probability"))

    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        parts = list(pool.map(run, [f for f in classifiers.FAMILIES if f in chosen]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Evaluation:
    cv: DataFrame
    best: DataFrame
    test_scores: DataFrame
    summary: DataFrame


def held_out_metrics(test_scores: DataFrame, test: DataFrame, key: str = "row_key") -> DataFrame:
    """Per model: ROC AUC, recall, precision and accuracy on the test rows, rounded half-even to 3 places."""
    truth = test.select(F.col(key).alias("contact_id"), F.col("y").alias("label"))
    scored = (test_scores.join(truth, "contact_id")
              .withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))
              .withColumnRenamed("probability", "score"))
    rows = []
    for model in [r[0] for r in test_scores.select("model").distinct().collect()]:
        part = scored.where(F.col("model") == model)
        auc = metrics.roc_auc(part).first()[0]
        c = metrics.confusion(part).first()
        tp, fp, fn, tn = c.tp, c.fp, c.fn, c.tn
        rec = tp / (tp + fn) if tp + fn else 0.0
        prec = tp / (tp + fp) if tp + fp else 0.0
        acc = (tp + tn) / (tp + fp + fn + tn) if tp + fp + fn + tn else None
        rows.append((model, auc, rec, prec, acc))
    raw = test.sparkSession.createDataFrame(
        rows, "model string, auc double, rec double, prec double, acc double")
    return raw.select("model", *[round_half_even(F.col(c), 3).alias(n) for c, n in
                                 [("auc", "test_auc"), ("rec", "test_recall"), ("prec", "test_precision"),
                                  ("acc", "test_accuracy")]])
