import math
import random
from collections import Counter, defaultdict

import pytest

from termsight.llm.ngram_model import USUAL_DISCOUNTS, fit_ngram_model, score_texts


def tokens(text, order):
    return ["<begin>"] * (order - 1) + (text or "").lower().split() + ["<end>"]


class PlainModel:
    """The same model from dictionaries, by its definition."""

    def __init__(self, texts, order):
        self.order, self.counts = order, {order: Counter()}
        for t in (tokens(t, order) for t in texts):
            self.counts[order].update(tuple(t[i - order + 1:i + 1]) for i in range(order - 1, len(t)))
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(gram[1:] for gram in self.counts[n + 1])
        self.words = Counter(w for t in texts for w in tokens(t, 1))
        self.discounts, self.followers = {}, {}
        for n, counts in self.counts.items():
            c = [sum(v == k for v in counts.values()) for k in range(5)]
            found = USUAL_DISCOUNTS
            if all(c[1:]):
                y = c[1] / (c[1] + 2 * c[2])
                tried = [k - (k + 1) * y * c[k + 1] / c[k] for k in (1, 2, 3)]
                found = tried if all(0 < d < k for k, d in enumerate(tried, 1)) else found
            self.discounts[n] = found
            self.followers[n] = defaultdict(list)
            for gram, count in counts.items():
                self.followers[n][gram[:-1]].append(count)

    def chance(self, gram):
        if not gram:
            return 1 / (len(self.words) + 1)
        n = len(gram)
        lower, after, cut = self.chance(gram[1:]), self.followers[n].get(gram[:-1]), self.discounts[n]
        if not after:
            return lower
        count = self.counts[n][gram]
        kept = count - cut[min(count, 3) - 1] if count else 0
        return (kept + lower * sum(cut[min(c, 3) - 1] for c in after)) / sum(after)

    def score(self, text):
        t = tokens(text, self.order)
        return sum(math.log10(self.chance(tuple(t[i - self.order + 1:i + 1]))) for i in range(self.order - 1, len(t)))


def corpus(seed, n):
    rng = random.Random(seed)
    phrases = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 6))) for _ in range(30)]
    return [" ".join(rng.choices(phrases, k=rng.randint(0, 9))) for _ in range(n)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_the_definition(spark, tmp_path, order):
    texts = corpus(1, 300) + [None, "", " \n", "A B a b", "same text", "same text", "often " * 3_000]
    unseen = ["a new word", "b c d e", "", None, "often often b", "ÄÖ äö"] + corpus(2, 20)
    train = spark.createDataFrame([(t, 1) for t in texts], "text string, score int").repartition(5)
    model = fit_ngram_model(train, str(tmp_path), order=order, shard_grams=200)
    plain = PlainModel(texts, order)
    assert (model.tokens, model.distinct) == (sum(plain.words.values()), len(plain.words))
    docs = spark.createDataFrame([(None if i % 4 == 0 else i, t, "clash") for i, t in enumerate(unseen + texts)],
                                 "doc_id long, text string, score string")
    for r in score_texts(docs, model).collect():
        words = tokens(r.text, 1)
        assert r.n_tokens == len(words) and r.n_known == sum(w in plain.words for w in words)
        base = sum(math.log10((plain.words[w] + 1) / (model.tokens + model.distinct + 1)) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(plain.score(r.text), rel=1e-9)


def test_probabilities_add_up_to_one():
    plain = PlainModel(corpus(3, 200), 3)
    for context in [("a", "b"), ("<begin>", "<begin>"), ("new", "a"), ("new", "word")]:
        assert sum(plain.chance((*context, w)) for w in [*plain.words, "never seen"]) == pytest.approx(1)


def test_a_corpus_without_rows_knows_no_word(spark, tmp_path):
    empty = spark.createDataFrame([], "text string")
    model = fit_ngram_model(empty, f"file://{tmp_path}")
    assert model.tokens == model.distinct == 0 and score_texts(empty, model).collect() == []
    assert [tuple(r) for r in score_texts(spark.createDataFrame([("a b",)], "text string"), model).collect()] == [("a b", 3, 0, 0.0, 0.0)]


def test_folders_that_cannot_be_mapped_are_refused(spark):
    with pytest.raises(ValueError, match="mounted"):
        fit_ngram_model(spark.createDataFrame([], "text string"), "hdfs://cluster/model")
