import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from termsight.llm.periodic_runs import Grammar, collapse_runs, find_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_definition(words, least_words=24, least_repeats=3):
    """Every longest stretch per period, kept if no smaller period has the same stretch."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least_words, least_repeats * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_extensions_equal_word_by_word_comparison():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 3, 50):
        words = rng.integers(0, letters, 300)
        words[100:200] = np.resize(words[100:107], 100)
        grammar = Grammar(words)
        a, b = np.triu_indices(300, 1)
        same = [words[i:300 - (j - i)] == words[j:] for i, j in zip(a, b)]
        ahead = [len(s) if s.all() else int(s.argmin()) for s in same]
        assert grammar.extension(a, b, grammar.forward).tolist() == ahead
        same = [words[:i + 1][::-1] == words[j - i:j + 1][::-1] for i, j in zip(a, b)]
        behind = [len(s) if s.all() else int(s.argmin()) for s in same]
        assert grammar.extension(a, b, grammar.backward).tolist() == behind


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)), max_size=8),
       st.sampled_from([(24, 3), (4, 2), (6, 3)]))
def test_runs_match_their_definition(pieces, limits):
    texts = [np.array([w for block, times in pieces[k:] for w in block * times], int) for k in range(3)]
    found = find_runs(texts, *limits)
    assert [[tuple(r) for r in runs.tolist()] for runs in found] == [runs_by_definition(t.tolist(), *limits) for t in texts]


def test_texts_are_collapsed_whole(spark):
    rng = random.Random(5)
    plain = " ".join(str(rng.random()) for _ in range(300))
    texts = [None, "", " \n\t", plain, "na " * 30, "na " * 23, f"{plain}\n" * 4, "a b c d e f g h\t" * 3, "x " * 100_000,
             "é x " * 24, "tail " + "one two " * 50 + "one end", plain, plain] + [
             " ".join(rng.choices("ab", k=400)) for _ in range(20)]
    rows = [(None if i % 5 == 0 else i % 3, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.text, r.doc_id): r for r in collapse_runs(docs).collect()}
    for _, text, _ in rows:
        words = WORDS.findall(text or "")
        expected = runs_by_definition(words) if len(words) < 5_000 else [(0, 100_000, 1)]
        dropped = {i for s, length, period in expected for i in range(s + period, s + length)}
        for r in (r for (t, _), r in found.items() if t == text):
            assert r.n_words == len(words) and [tuple(x) for x in r.runs] == expected
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_runs(docs).count() == len(rows)
    assert collapse_runs(docs.limit(0)).collect() == []
