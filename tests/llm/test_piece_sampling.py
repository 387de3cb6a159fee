import math
import os
from collections import Counter

import pytest

from termsight.llm import piece_sampling
from termsight.llm.piece_sampling import PieceLattices, decode_pieces, sample_pieces


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def all_segmentations(lattices, word):
    """Every segmentation of a word with its weight, by trying each first piece."""
    if not word:
        return {(): 1.0}
    out = {}
    for end in range(1, len(word) + 1):
        piece = lattices.pieces.get(word[:end])
        if piece is not None:
            for rest, weight in all_segmentations(lattices, word[end:]).items():
                out[(piece, *rest)] = lattices.weights[piece] * weight
    return out


def test_segmentations_are_drawn_with_their_probability(model_path):
    lattices = PieceLattices(model_path, sharpness=0.3)
    draws = 20_000
    ids, sizes = lattices.sample([" then"] * draws, list(range(draws)))
    ends = sizes.cumsum()
    found = Counter(tuple(ids[end - n:end].tolist()) for end, n in zip(ends, sizes))
    weights = all_segmentations(lattices, " then")
    total = sum(weights.values())
    assert set(found) <= set(weights) and len(found) > 5
    for pieces, weight in weights.items():
        share = weight / total
        assert abs(found[pieces] / draws - share) < 5 * math.sqrt(share / draws) + 1e-4


def test_round_trip_is_lossless_and_reproducible(spark, model_path):
    texts = [None, "", " ", "  two  spaces ", "line\n\nbreak\r\n\ttab", "▁ mark ▁▁", "<0x0A> </s> <unk>", "\U0001f9ff 龘 \u0000 é",
             "x" * 20_000, "long " * 20_000, "same", "same"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no key", ""), (10, "same", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    encoded = sample_pieces(docs, model_path, seed=4)
    decoded = decode_pieces(encoded, model_path).collect()
    assert len(decoded) == len(rows) and all(r.decoded == (r.text or "") for r in decoded)
    again = sample_pieces(docs.repartition(5), model_path, seed=4).collect()
    key = lambda r: (r.doc_id is None, r.doc_id, r.text or "", r.piece_ids)
    assert sorted(map(key, decoded), key=str) == sorted(map(key, again), key=str)
    assert sample_pieces(docs.limit(0), model_path).collect() == []


def test_groups_of_words_change_no_draw(model_path, monkeypatch):
    lattices = PieceLattices(model_path)
    texts, seeds = ["", " ".join(f"word{i}\U0001f9ff" for i in range(300)), "\n\n", "the end " * 50], [1, 2, 3, 4]
    ids, sizes = lattices.sample(texts, seeds)
    for characters in (1, 40, 1000):
        monkeypatch.setattr(piece_sampling, "GROUP_CHARACTERS", characters)
        again, again_sizes = lattices.sample(texts, seeds)
        assert again.tolist() == ids.tolist() and again_sizes.tolist() == sizes.tolist()


def test_null_and_empty_arrays_spell_the_empty_text(spark, model_path):
    ids = PieceLattices(model_path).sample(["two words"], [0])[0].tolist()
    encoded = spark.createDataFrame([(1, None), (2, []), (3, ids), (4, None)], "doc_id long, piece_ids array<int>").coalesce(1)
    assert {r.doc_id: r.decoded for r in decode_pieces(encoded, model_path).collect()} == {1: "", 2: "", 3: "two words", 4: ""}


def test_characters_without_a_piece_are_spelled_in_bytes(model_path):
    lattices = PieceLattices(model_path)
    texts = ["\U0001f9ff\U0001f9ff \U0001f9fe", "", "a\U0001f9ff", "\n"]
    ids, sizes = lattices.sample(texts, [1, 2, 3, 4])
    ends = sizes.cumsum()
    assert [lattices.decode(ids[end - n:end].tolist()) for end, n in zip(ends, sizes)] == texts
