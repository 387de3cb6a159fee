import random

import numpy as np

from termsight.llm.toxicity import fit_linear, fit_toxicity, label_model, score_toxicity

WORDS = [a + b + c for a in ("ba", "do", "ki", "lu") for b in ("ra", "ne", "to", "shi") for c in ("m", "nu", "ve", "x")]


def invented_texts(n, seed):
    """Made-up texts; toxic ones hold words of an invented stem, in many forms."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(5, 60))]
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), "grumpf" + rng.choice(WORDS)[:3])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = invented_texts(900, 1)
    copied = "kirim " + " ".join(f"unique{chr(97 + i)}word" for i in range(20))
    rows += [(1000 + i, copied + " grumpfex", 1) for i in range(60)]
    labels = spark.createDataFrame([(i, t if i % 50 else 1 - t) for i, _, t in rows if i % 3] + [(5000, 1), (None, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(2000, None, 0.5), (2001, "", 0.5), (2002, copied, 0.5)],
                                 "doc_id long, text string, score double")
    model = fit_toxicity(docs, labels)
    found = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    held = [(found[i] >= 0.5) == bool(t) for i, _, t in rows if i % 3 == 0]
    assert np.mean(held) > 0.99
    assert found[2000] == found[2001] < 0.5, "empty texts score like texts without known terms"
    assert found[2002] < 0.5, "words that only copies of one text share are no evidence"
    assert model.voters and all(0 <= v.hit_rate <= 1 for v in model.voters)


def test_missing_classes_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, none)).first().score == 0.5
    clean = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, clean)).first().score < 0.5
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, clean)).collect() == []


def test_label_model_recovers_voter_rates_and_corrects_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.2
    vote = lambda hit, alarm: (rng.random(len(truth)) < np.where(truth, hit, alarm)).astype(int)
    first = vote(0.8, 0.05)
    votes = np.stack([first, np.where(rng.random(len(truth)) < 0.7, first, vote(0.5, 0.1)), vote(0.7, 0.02), vote(0.6, 0.04)], axis=1)
    given = np.where(rng.random(len(truth)) < 0.1, ~truth, truth).astype(int)
    posterior, voters = label_model(votes, given, np.ones(len(truth)), ["a", "like a", "c", "d"])
    assert abs(voters[0].hit_rate - 0.8) < 0.05 and abs(voters[2].false_alarm_rate - 0.02) < 0.02
    assert "a" in (voters[1].leans_on, *(v.leans_on for v in voters if v.name == "like a")) or voters[0].leans_on == "like a"
    assert np.mean((posterior > 0.5) == truth) > np.mean(given == truth) + 0.04


def test_linear_fit_reaches_the_optimum():
    found = [[0], [0], [1], [0, 1], [], [], []]
    target, weight = np.array([1, 0.8, 0.3, 1, 0, 0.1, 0]), np.ones(7)
    bias, weights = fit_linear(found, target, weight, 2)
    x = np.array([[float(j in f) for j in range(2)] for f in found])
    miss = target - 1 / (1 + np.exp(-(bias + x @ weights)))
    assert abs(miss.sum()) < 1e-3 and np.abs(x.T @ miss - 0.1 * weights).max() < 1e-3
