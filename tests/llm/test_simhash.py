import numpy as np
import pytest
import xxhash

from termsight.llm.components import connected_components
from termsight.llm.simhash import fingerprint, fingerprint_links, link_tiles, near_duplicate_groups


def plain_fingerprint(text, words=3):
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not tokens:
        return 0
    grams = [b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, radius):
    """Component of each key in ``[(key, fingerprint)]`` by comparing all pairs."""
    component = {key: key for key, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if bin(x ^ y).count("1") <= radius and component[a] < component[b]:
                    component[b], changed = component[a], True
    return component


@pytest.mark.parametrize("text", ["", " \n\t", "one", "Two WORDS", "a b c", "É é É é É é", "the same the same the same the same",
                                  "word " * 100_000])
def test_fingerprint_equals_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_all_pairs_comparison(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{rng.integers(50)}" for _ in range(120)) for _ in range(12)]
    texts = [*base, *base[:4], None, "", "  "]
    for text in base:
        for _ in range(4):
            words = text.split()
            words[rng.integers(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(1000 - i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = [(key, plain_fingerprint(text)) for key, text, _ in rows]
    expected = plain_components(prints, 3)
    assert found == {key: (value, expected[key]) for key, value in prints}
    assert len(set(expected.values())) < len(rows) - 20


def test_null_and_repeated_keys_and_empty_tables(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "quite another text with more words in it"),
            (9, "quite another text with more words in it")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (5, 5), (5, 5), (9, 5)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).collect() == []


@pytest.mark.parametrize("slice_rows", [1 << 16, 16])
def test_links_span_all_near_pairs_also_in_sliced_groups(spark, slice_rows):
    rng = np.random.default_rng(8)
    centre = int(rng.integers(2**62))
    values = {centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False)) for _ in range(150)}
    prints = [(i, v) for i, v in enumerate(sorted(values))]
    nodes = spark.createDataFrame([(v - 2**64 if v >> 63 else v, i) for i, v in prints], "fingerprint long, node long")
    groups = {r.node: r.component for r in connected_components(fingerprint_links(nodes, 3, slice_rows)).collect()}
    assert {i: groups.get(i, i) for i, _ in prints} == plain_components(prints, 3)


def test_tiles_beyond_the_radius_are_skipped_without_losing_links():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 2**12, 600).astype(np.uint64))
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    nodes = np.arange(len(prints))
    a, b = link_tiles(np.zeros(len(prints), int), np.bitwise_count(prints).astype(int), prints, nodes, 1, tile=32)
    found = dict(zip(a.tolist(), b.tolist()))
    expected = plain_components(list(zip(nodes.tolist(), prints.tolist())), 1)
    assert {n: found.get(n, n) for n in nodes.tolist()} == expected


def test_components_of_chains_stars_and_self_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}}
