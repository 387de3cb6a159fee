"""Toxicity scores by weak supervision.

Many weak voters (lexicons and writing patterns) judge a bounded sample of
labelled texts.  A generative model with a hidden true label estimates how
often each voter is right and how voters depend on each other, treating the
given labels as one more fallible voter.  Its posterior labels train a linear
classifier over word stems, which then scores every text.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.arrow_columns import append_columns, texts_of
from termsight.session import ship_package, storage_root, write_and_read

#: Common English insults, the starting lexicon.
INSULTS = ("bastard clown crap creep disgusting dumb fool freak garbage hate idiot imbecile jerk kill loser lunatic moron "
           "pathetic pig scum shut stupid trash ugly vermin worthless").split()
#: Ways of writing that often come with abuse.
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}\b(?:\W+[A-Z]{4,}\b){2}"),
    "exclaiming": re.compile(r"!{3,}|(?:!\s*\S+\s*){3}!"),
    "addressing": re.compile(r"\b[Yy]ou(?:'re| are)? (?:an? |all |such )?(?:" + "|".join(INSULTS) + r")\b"),
}
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
LEXICONS = 8


def terms_of(word: str) -> list[str]:
    """The word's stems, and the whole word marked by ``$``."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + "$"]


def terms_in(text: str) -> set[str]:
    return {term for word in set(WORD.findall(text.lower())) for term in terms_of(word)}


@dataclass(frozen=True)
class Voter:
    """What the label model learned about one voter."""

    name: str
    hit_rate: float
    false_alarm_rate: float
    leans_on: str | None
    correlation: float


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier: the logit is ``bias`` plus the weights of the distinct terms and patterns in a text."""

    bias: float
    weights: dict[str, float]
    voters: tuple[Voter, ...] = ()

    def score(self, text: str) -> float:
        weights = self.weights
        logit = self.bias + sum(weights[t] for t in _matches(text, weights))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, logit))))


def _matches(text: str, known) -> set[str]:
    found = {name for name, pattern in PATTERNS.items() if name in known and pattern.search(text)}
    for word in set(WORD.findall(text.lower())):
        if word[:4] in known or word[:5] in known or word[:6] in known or word + "$" in known:
            found.update(t for t in terms_of(word) if t in known)
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score double``, the probability that a text is toxic.

    Whole texts are read.  Null and empty texts get the score of a text without
    any known term.  An input column ``score`` is replaced.
    """
    return append_columns(docs, "score double",
                          lambda batch: [pa.array([model.score(t) for t in texts_of(batch, text)], pa.float64())], keep)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample_per_class: int = 4000) -> ToxicityModel:
    """Fit the voters, the label model and the classifier on at most about ``sample_per_class`` texts of each label.

    ``labels`` holds ``key`` and a 0/1 ``label``; other values, nulls and labels
    of missing documents are ignored.  The sample is chosen by a hash of the
    key.  Without texts of both labels the model knows no terms and returns the
    share of toxic labels (one half without any) as every score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    root = f"{storage_root(spark)}/toxicity/{uuid.uuid4().hex}"
    usable = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("toxic")).where(
        "_key is not null and toxic in (0, 1)")
    counts = {row.toxic: row["count"] for row in usable.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(_logit(0.5 if not counts else 0.99 if 1 in counts else 0.01), {})
    rate = {value: min(1.0, sample_per_class / n) for value, n in counts.items()}
    draw = F.pmod(F.xxhash64("_key", F.lit("toxicity")), F.lit(1 << 20)) / float(1 << 20)
    chosen = usable.where(draw < F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0]))
    # The sample's size is bounded by sample_per_class, so its ids may be broadcast to the texts.
    sample = write_and_read(docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
                            .join(F.broadcast(chosen), "_key").select("text", "toxic"), f"{root}/sample")

    terms = _telling_terms(sample)
    lexicons = {f"lexicon {i + 1}": terms[i::LEXICONS] for i in range(min(LEXICONS, len(terms)))}
    lexicons["insults"] = [word + "$" for word in INSULTS]
    columns = list(dict.fromkeys([*terms, *lexicons["insults"], *PATTERNS]))
    known = {name: i for i, name in enumerate(columns)}

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(known[t] for t in _matches(body, known)) for body in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))],
                                             names=["toxic", "found"])

    rows = sample.mapInArrow(matched, "toxic int, found array<int>").groupBy("toxic", "found").count().toArrow()
    given = rows.column("toxic").to_numpy().astype(int)
    weight = rows.column("count").to_numpy() / np.where(given == 1, rate[1], rate[0])
    found = rows.column("found").to_pylist()
    voters = [*lexicons, *PATTERNS]
    members = [{known[t] for t in lexicons.get(name, [name])} for name in voters]
    votes = np.array([[bool(own.intersection(f)) for own in members] for f in found], dtype=int).reshape(-1, len(voters))
    posterior, learned = label_model(votes, given, weight, voters)
    scale = len(weight) and rows.column("count").to_numpy().sum() / weight.sum()
    bias, weights = fit_linear(found, posterior, weight * scale, len(columns))
    return ToxicityModel(bias, {name: w for name, w in zip(columns, weights.tolist()) if w}, learned)


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def _telling_terms(sample: DataFrame) -> list[str]:
    """Shortest terms that are far commoner in toxic texts than chance allows, the commonest first.

    A term's texts count only as often as its neighbouring words differ, so a
    group of copies or near-copies is one piece of evidence and not many.
    """

    def surroundings(only: frozenset[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[tuple[str, str]] = set()
            for batch in batches:
                for body in texts_of(batch, "text"):
                    words = ["", *WORD.findall(body.lower()), ""]
                    for before, word, after in zip(words, words[1:], words[2:]):
                        seen.update((term, f"{before} {word} {after}") for term in terms_of(word) if term in only)
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in seen], pa.string()), pa.array([c for _, c in seen], pa.string())],
                                             names=["term", "context"])
        return run

    def counted(only: frozenset[str] | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for body in texts_of(batch, "text"):
                    counts.update(terms_in(body) if only is None else only.intersection(terms_in(body)))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["term", "n"])
        return run

    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    in_toxic = (sample.where("toxic = 1").mapInArrow(counted(None), "term string, n long")
                .groupBy("term").agg(F.sum("n").alias("n")))
    tested = in_toxic.agg(F.count("*")).first()[0]
    # With this many terms tested, a log-likelihood ratio below the limit can be chance.
    limit = 2 * math.log(max(tested, 2))
    least = math.ceil(limit / (2 * math.log((toxic + clean) / toxic)))
    hits = {row.term: row.n for row in in_toxic.where(F.col("n") >= least).collect()}
    misses = {row.term: row.n for row in sample.where("toxic = 0").mapInArrow(counted(frozenset(hits)), "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}

    def telling(term: str, most: int) -> bool:
        a, b = min(hits[term], most), misses.get(term, 0)
        share = (a + b) / (toxic + clean)
        ratio = 2 * (a * math.log(a / (toxic * share)) + (b * math.log(b / (clean * share)) if b else 0))
        return ratio > limit and a / toxic > 10 * b / clean

    frequent = frozenset(term for term in hits if telling(term, toxic))
    varied = {row.term: row.n for row in sample.where("toxic = 1").mapInArrow(surroundings(frequent), "term string, context string")
              .groupBy("term").agg(F.countDistinct("context").alias("n")).collect()}
    chosen = {term for term in frequent if telling(term, varied[term])}
    shortest = [t for t in chosen if not any(t[:n] in chosen for n in STEMS if n < len(t.rstrip("$")) + t.endswith("$"))]
    return sorted(shortest, key=lambda t: (-hits[t], t))


def label_model(votes: np.ndarray, given: np.ndarray, weight: np.ndarray, names: list[str],
                rounds: int = 50) -> tuple[np.ndarray, tuple[Voter, ...]]:
    """Posterior probability of the hidden label for each row of votes, and what was learned about the voters.

    Every voter's rate of positive votes depends on the hidden label and on the
    one other voter it is most correlated with (a tree of greatest mutual
    information given the label).  The given label is a voter of its own.  Rates
    are estimated by expectation maximization, starting from the given labels.
    """
    posterior = np.where(given == 1, 0.95, 0.05)
    leans_on = _dependence_tree(votes, posterior, weight)
    n = votes.shape[1]
    for _ in range(rounds):
        log_odds = np.zeros(len(votes))
        for sign, belief in ((1, posterior), (-1, 1 - posterior)):
            mass = weight * belief
            log_odds += sign * np.log(mass.sum() + 1)
            right = (mass[given == 1].sum() + 0.5) / (mass.sum() + 1)
            log_odds += sign * np.log(np.where(given == 1, right, 1 - right))
            for j in range(n):
                base = votes[:, leans_on[j]] if leans_on[j] >= 0 else np.zeros(len(votes), int)
                total = np.bincount(base, mass, 2)
                rate = (np.bincount(base, mass * votes[:, j], 2) + 0.1) / (total + 0.2)
                log_odds += sign * np.log(np.where(votes[:, j] == 1, rate[base], 1 - rate[base]))
        updated = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
        moved, posterior = np.abs(updated - posterior).max(initial=0), updated
        if moved < 1e-6:
            break
    toxic, clean = weight * posterior, weight * (1 - posterior)
    learned = tuple(Voter(
        names[j], float(toxic @ votes[:, j] / max(toxic.sum(), 1e-9)), float(clean @ votes[:, j] / max(clean.sum(), 1e-9)),
        names[leans_on[j]] if leans_on[j] >= 0 else None,
        _correlation(votes[:, j], votes[:, leans_on[j]], toxic) if leans_on[j] >= 0 else 0.0) for j in range(n))
    return posterior, learned


def _correlation(a: np.ndarray, b: np.ndarray, mass: np.ndarray) -> float:
    mass = mass / max(mass.sum(), 1e-9)
    mean_a, mean_b = mass @ a, mass @ b
    spread = math.sqrt(max(mean_a * (1 - mean_a) * mean_b * (1 - mean_b), 0))
    return float((mass @ (a * b) - mean_a * mean_b) / spread) if spread > 1e-12 else 0.0


def _dependence_tree(votes: np.ndarray, posterior: np.ndarray, weight: np.ndarray) -> list[int]:
    """For each voter the voter it leans on, or -1 for the root: a maximum spanning tree of mutual information."""
    n = votes.shape[1]
    shared = np.zeros((n, n))
    for belief in (posterior, 1 - posterior):
        mass = weight * belief / weight.sum()
        sides = np.stack([1 - votes, votes])
        joint = np.einsum("air,bjr->abij", sides.transpose(0, 2, 1) * mass, sides.transpose(0, 2, 1)) + 1e-12
        alone = np.einsum("air,r->ai", sides.transpose(0, 2, 1), mass) + 1e-12
        shared += (joint * np.log(joint * mass.sum() / (alone[:, None, :, None] * alone[None, :, None, :]))).sum(axis=(0, 1))
    leans_on, best, parent = [-1] * n, np.full(n, -np.inf), np.full(n, -1)
    rest = set(range(n))
    while rest:
        j = max(rest, key=lambda i: (best[i], -i))
        rest.remove(j)
        leans_on[j] = int(parent[j])
        for i in rest:
            if shared[j, i] > best[i]:
                best[i], parent[i] = shared[j, i], j
    return leans_on


def fit_linear(found: list[list[int]], target: np.ndarray, weight: np.ndarray, n_columns: int, penalty: float = 0.1,
               rounds: int = 1000) -> tuple[float, np.ndarray]:
    """Logistic regression on sets of columns with soft targets, by gradient steps within each column's curvature bound."""
    sizes = np.array([len(f) for f in found], dtype=np.int64)
    row, column = np.repeat(np.arange(len(found)), sizes), np.array([c for f in found for c in f], dtype=np.int64)
    bound = 0.25 * np.bincount(column, (weight * (sizes + 1))[row], n_columns) + penalty
    bias_bound = 0.25 * (weight * (sizes + 1)).sum() + 1e-9
    bias, weights = 0.0, np.zeros(n_columns)
    ahead_bias, ahead, pace = bias, weights, 1.0
    for _ in range(rounds):  # accelerated: each step starts a little ahead of the last result
        score = ahead_bias + np.bincount(row, ahead[column], len(found))
        miss = weight * (target - 1 / (1 + np.exp(-np.clip(score, -50, 50))))
        new_bias = ahead_bias + miss.sum() / bias_bound
        new = ahead + (np.bincount(column, miss[row], n_columns) - penalty * ahead) / bound
        next_pace = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        push = (pace - 1) / next_pace
        ahead_bias, ahead = new_bias + push * (new_bias - bias), new + push * (new - weights)
        bias, weights, pace = new_bias, new, next_pace
    return float(bias), weights
