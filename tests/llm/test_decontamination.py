import random
from itertools import combinations

import pytest

from termsight.llm.decontamination import leaked_passages, word_hashes

ITEMS = [(i, " ".join(f"w{i}x{j}" for j in range(n))) for i, n in enumerate([40, 25, 15, 12, 5])]


def plain_leaks(text, window=15, least=0.8):
    """Slide every item along the text and count equal words."""
    beyond = [None] * window
    words, found = [*beyond, *(text or "").lower().split(), *beyond], set()
    for item, passage in ITEMS:
        own = passage.lower().split()
        n = min(window, len(own))
        share = least if n >= 9 else 1
        for a in range(len(own) - n + 1):
            for b in range(len(words) - n + 1):
                if sum(x == y for x, y in zip(own[a:a + n], words[b:b + n])) >= share * n:
                    found.add(item)
    return found


def test_equals_sliding_every_item_along_every_text(spark):
    rng = random.Random(4)
    noise = lambda n: [f"noise{rng.randrange(99)}" for _ in range(n)]
    rows = [(0, None), (1, ""), (2, " ".join(noise(300)))]
    for i in range(60):
        words = rng.choice(ITEMS)[1].split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "other"
        start = rng.randrange(max(1, len(words) - 8))
        rows.append((10 + i, " ".join(noise(rng.randrange(40)) + words[start:start + rng.randint(8, 40)] + noise(rng.randrange(40)))))
    rows += [(100, ITEMS[0][1].upper()), (None, ITEMS[1][1]), (101, " ".join(noise(200_000)) + " " + ITEMS[2][1])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*ITEMS, (9, ITEMS[0][1]), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_passages(docs, benchmark).collect()}
    expected = {(i, item) for i, t in rows[:-1] for item in plain_leaks(t)} | {(101, 2)}
    assert found == expected and len(expected) > 20
    assert leaked_passages(docs.limit(0), benchmark).collect() == []
    assert leaked_passages(docs, benchmark.limit(0)).collect() == []


@pytest.mark.parametrize("n_words, n_replaced", [(15, 3), (13, 2), (12, 2), (10, 2), (9, 1)])
def test_finds_copies_wherever_words_are_replaced(spark, n_words, n_replaced):
    item = [f"w{j}" for j in range(n_words)]
    placements = list(combinations(range(n_words), n_replaced))
    docs = spark.createDataFrame(
        [(i, " ".join(["before"] * 20 + ["other" if j in gone else w for j, w in enumerate(item)] + ["after"] * 20))
         for i, gone in enumerate(placements)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.n_equal for r in leaked_passages(docs, benchmark).collect()}
    assert found == dict.fromkeys(range(len(placements)), n_words - n_replaced)


def test_finds_pieces_at_the_ends_of_a_text(spark):
    item, noise = ITEMS[0][1].split(), ["noise"] * 30
    texts = [item[9:21], item[-12:] + noise, noise + item[:12], item[9:21] + noise, noise + item[9:21], item[9:20], noise + item[:11]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_equal) for r in leaked_passages(docs, benchmark).collect()}
    assert found.keys() == set(range(5)) and {n for _, n in found.values()} == {12}
    assert [found[i][0] for i in range(4)] == [0, 0, 30, 0]


def test_words_hash_alike_wherever_they_stand():
    long = "x" * 3000
    one, two = word_hashes(f"Alpha, beta-{long}"), word_hashes(f"beta {long} (alpha)")
    assert len(one) == len(two) == 3 and set(one.tolist()) == set(two.tolist())
    assert len(word_hashes("ab " * 500_000)) == 500_000 and len(set(word_hashes("ab " * 500_000).tolist())) == 1


def test_short_items_are_found_unchanged_only(spark):
    items = ["one two three four five six", "Alone", "", " - ", "six seven"]
    texts = ["zero One, two three four FIVE six seven", "one two three x five six", "so alone here", "alone", "one two three four five", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_equal) for r in leaked_passages(docs, benchmark).collect()}
    assert found == {(0, 0, 1, 6), (0, 4, 6, 2), (2, 1, 1, 1), (3, 1, 0, 1)}
