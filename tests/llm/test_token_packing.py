import os
import random

import pytest

from termsight.llm.token_packing import best_fit_decreasing, load_encoding, pack_tokens, unpack_tokens


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def plain_best_fit(lengths, capacity):
    free, bins = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [(f, b) for b, f in enumerate(free) if f >= lengths[i]]
        if fitting:
            b = min(fitting)[1]
        else:
            b = len(free)
            free.append(capacity)
            bins.append([])
        free[b] -= lengths[i]
        bins[b].append(i)
    return sorted(free), bins


def test_bins_are_as_full_as_with_a_search_of_all_bins():
    rng = random.Random(1)
    for capacity in (1, 7, 8, 100):
        lengths = [rng.randint(1, capacity) for _ in range(300)]
        bins = best_fit_decreasing(lengths, capacity)
        assert sorted(i for b in bins for i in b) == list(range(300))
        assert sorted(capacity - sum(lengths[i] for i in b) for b in bins) == plain_best_fit(lengths, capacity)[0]


def test_documents_are_restored_from_packed_rows(spark, ranks_path):
    texts = [None, "", "short", "short", "word " * 700, "é\U0001f600 \n" * 50, "end"]
    docs = spark.createDataFrame([(i if i != 6 else None, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    packed = pack_tokens(docs, ranks_path, capacity=64, block_tokens=500)
    encoding, found = load_encoding(ranks_path), {}
    for row in packed.collect():
        assert (len(row.ids), len(row.positions)) == (128, 256)
        positions = memoryview(row.positions).cast("I").tolist()
        begins = [0, *row.segment_ends]
        assert all(positions[b:e] == list(range(e - b)) for b, e in zip(begins, row.segment_ends))
    for row in unpack_tokens(packed).collect():
        found.setdefault(row.doc, []).append((row.start, memoryview(row.ids).cast("H").tolist()))
    for doc, text, _ in docs.collect():
        ids = [i for _, part in sorted(found[doc]) for i in part]
        assert ids[-1] == encoding.n_vocab and encoding.decode(ids[:-1]) == (text or "")
    assert pack_tokens(docs.limit(0), ranks_path).collect() == []


def test_very_long_white_space_is_restored(spark, ranks_path):
    texts = [" " * 2_000_000, "a" + " \n" * 600_000 + "b" + " " * 100_000 + "c", "\t" * 99_999 + "d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoding, found = load_encoding(ranks_path), {}
    for row in unpack_tokens(pack_tokens(docs, ranks_path)).collect():
        found.setdefault(row.doc, []).append((row.start, memoryview(row.ids).cast("H").tolist()))
    for doc, text in enumerate(texts):
        assert encoding.decode([i for _, part in sorted(found[doc]) for i in part][:-1]) == text
