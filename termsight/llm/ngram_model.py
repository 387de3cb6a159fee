"""An n-gram language model with interpolated modified Kneser-Ney smoothing, for scoring texts.

Every task counts the n-grams of its texts and deals them out by their hash.
One task per range of hashes then adds the counts up, stores them as sorted
arrays in a shared folder and passes on what the next lower order needs: which
contexts an n-gram was seen in, and what followed each context.  So no word,
however common, gathers in one task.  Scoring tasks map the arrays into memory
and read only the parts that they look up, so the model may exceed their memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.arrow_columns import append_columns, texts_of
from termsight.session import ship_package

#: These marks contain white space, so no word equals them.
BEGIN, END = b"begin of text", b"end of text"
#: What is stored per n-gram: in how many contexts it was seen (for the highest order: how often), the sum of this
#: number over the n-grams that it begins, how many of those have 1, 2 or more, and how often it occurs in all texts.
VALUES = ("count", "total", "ones", "twos", "more", "occurrences")
SHARD_GRAMS = 1 << 22
COUNTED_AT_ONCE = 1 << 22
SLICE_BYTES = 1 << 22
ROWS_PER_BATCH = 1 << 18
CACHED_WORDS = 1 << 20
#: Used where a corpus has too few n-grams of some count to estimate discounts.
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)


class _Hashes(dict):
    """Remembers the hashes of words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _Hashes()


def word_windows(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each token, as ``order`` rows of word hashes, and the number of tokens per text.

    ``A`` to ``Z`` are lower-cased; words are separated by ASCII white space, and
    an end mark closes each text.
    """
    if len(_HASHES) > CACHED_WORDS:
        _HASHES.clear()
    flat, sizes = [], []
    for text in texts:
        words = text.encode().lower().split()
        flat += [BEGIN] * (order - 1)
        flat += words
        flat.append(END)
        sizes.append(len(words) + 1)
    hashes = np.fromiter(map(_HASHES.__getitem__, flat), np.uint64, len(flat)).view(np.int64)
    sizes = np.array(sizes, np.int64)
    ends = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1) * (order - 1), sizes)
    return np.stack([hashes[ends - back] for back in range(order - 1, -1, -1)]), sizes


def gram_keys(words: np.ndarray) -> np.ndarray:
    """One hash per column of ``words``."""
    total = np.zeros(words.shape[1], np.uint64)
    for row in words.view(np.uint64):
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + row
    total = (total ^ (total >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (total ^ (total >> np.uint64(27))).view(np.int64)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each distinct key starts in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])


def _summed(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, words and added values of the distinct n-grams, sorted by key."""
    keys = gram_keys(words)
    if not len(keys):
        return keys, words, values
    order, first = _groups(keys)
    one_each = order[first]
    return keys[one_each], words[:, one_each], np.stack([np.add.reduceat(row[order], first) for row in values])


def _shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Cuts the sorted keys into ``2 ** bits`` ranges."""
    return (keys >> np.int64(64 - bits)) + (1 << (bits - 1))


def _columns(order: int, values: int) -> list[str]:
    return [f"w{i}" for i in range(order)] + list(VALUES[:values])


def _row_schema(order: int, values: int) -> str:
    return ", ".join(["shard int", *(f"{c} long" for c in _columns(order, values))])


def _batches(keys: np.ndarray, words: np.ndarray, values: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Rows for the tasks that add up each range of keys, sorted so that neighbours have most bytes in common and compress well."""
    names = ["shard", *_columns(len(words), len(values))]
    shards = _shard_of(keys, bits).astype(np.int32)
    order = np.lexsort((words[0], shards) if len(words) > 1 else (*values, shards))
    shards, words, values = shards[order], words[:, order], values[:, order]
    for start in range(0, len(keys), ROWS_PER_BATCH):
        part = slice(start, start + ROWS_PER_BATCH)
        arrays = [shards[part], *words[:, part], *values[:, part]]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=names)


def _count_grams(text: str, order: int, bits: int):
    """Counts the n-grams of the highest order, a few million tokens at a time."""

    def flush(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate(waiting, axis=1)
        waiting.clear()
        order, first = _groups(gram_keys(words))
        words, counts = words[:, order[first]], np.diff(first, append=len(order))[None]
        yield from _batches(gram_keys(words), words, counts, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, len(batch), rows):
                words, _ = word_windows(texts_of(batch.slice(start, rows), text), order)
                waiting.append(words)
                size += words.shape[1]
                if size >= COUNTED_AT_ONCE:
                    yield from flush(waiting)
                    size = 0
        if waiting:
            yield from flush(waiting)

    return run


def _store_grams(folder: str, order: int, highest: bool, bits: int):
    """Adds up one range of n-grams, stores it and returns the counts of the next lower order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy() for c in batch.columns[1:]]) for batch in batches if len(batch)]
        if not parts:
            return
        rows = np.concatenate(parts, axis=1)
        del parts
        keys, words, values = _summed(rows[:order], rows[order:])
        shards = _shard_of(keys, bits)
        for shard in np.unique(shards):
            here = slice(*np.searchsorted(shards, [shard, shard + 1]))
            _save(f"{folder}/{order}-{shard}.keys.npy", keys[here])
            # Most n-grams share their values with many others, so each distinct combination is stored once.
            by_values, first = _groups(gram_keys(values[:, here]))
            codes = np.empty(len(by_values), np.min_scalar_type(len(first)))
            codes[by_values] = np.repeat(np.arange(len(first)), np.diff(first, append=len(codes)))
            _save(f"{folder}/{order}-{shard}.codes.npy", codes)
            _save(f"{folder}/{order}-{shard}.values.npy", values[:, here][:, by_values[first]].T)
        seen = values[0] > 0
        count, occurrences = values[0, seen], values[0 if highest else 5, seen]
        if order == 1:
            totals = [len(count), *_followed(count, [0])[1:5, 0], occurrences.sum()] if len(count) else [0] * 6
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in [np.int32(0), *totals]], names=["shard", *VALUES])
            return
        words = words[:, seen]
        if not len(count):
            return
        by_context, first = _groups(gram_keys(words[:-1]))
        contexts, followed = words[:-1, by_context[first]], _followed(count[by_context], first)
        by_ending, first = _groups(gram_keys(words[1:]))
        endings, ended = words[1:, by_ending[first]], np.zeros((6, len(first)), np.int64)
        ended[0], ended[5] = np.diff(first, append=len(count)), np.add.reduceat(occurrences[by_ending], first)
        yield from _batches(*_summed(np.concatenate([contexts, endings], axis=1), np.concatenate([followed, ended], axis=1)), bits)

    return run


def _followed(counts: np.ndarray, first: np.ndarray | list[int]) -> np.ndarray:
    """The values of contexts: of each group of counts the sum, and how many are 1, 2 or more."""
    values = np.zeros((6, len(first)), np.int64)
    for row, numbers in enumerate((counts, counts == 1, counts == 2, counts > 2), 1):
        values[row] = np.add.reduceat(numbers.astype(np.int64), first)
    return values


def _save(path: str, array: np.ndarray) -> None:
    """Write a whole file or none, also when a task runs twice."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    partial = f"{path}.{uuid.uuid4().hex}"
    with open(partial, "wb") as out:
        np.save(out, array)
    os.replace(partial, path)


def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


@lru_cache(maxsize=1 << 12)
def _shard(path: str) -> list[np.ndarray | None]:
    """The sorted keys of a range, the number of each one's values, and the values; all None for an empty range."""
    return [_mapped(f"{path}.{part}.npy") for part in ("keys", "codes", "values")]


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays are, and the few numbers that hold for the whole corpus."""
    folder: str
    order: int
    bits: int
    #: The values of the empty context: distinct tokens, then as in ``VALUES``; the last one is the number of tokens.
    totals: tuple[int, ...]
    #: Per order: what is taken off counts of 1, 2 and more.
    discounts: tuple[tuple[float, float, float], ...]

    @property
    def distinct(self) -> int:
        return self.totals[0]

    @property
    def tokens(self) -> int:
        return self.totals[5]

    def stored(self, words: np.ndarray) -> np.ndarray:
        """The values of each n-gram (a column of ``words``), as columns; zeros for one that was never seen."""
        keys = gram_keys(words)
        order, first = _groups(keys)
        keys = keys[order[first]]
        values = np.zeros((len(keys), 1 if len(words) == self.order > 1 else len(VALUES)), np.int64)
        shards = _shard_of(keys, self.bits)
        cuts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])[:len(keys)]).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(keys)]):
            known, codes, rows = _shard(f"{self.folder}/{len(words)}-{shards[start]}")
            if known is not None:
                at = np.minimum(np.searchsorted(known, keys[start:end]), len(known) - 1)
                hit = np.flatnonzero(known[at] == keys[start:end])
                values[start + hit, :rows.shape[1]] = rows[codes[at[hit]]]
        out = np.empty((values.shape[1], len(order)), np.int64)
        out[:, order] = np.repeat(values.T, np.diff(first, append=len(order)), axis=1)
        return out

    def probabilities(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the last word of each n-gram: its probability after the others, and how often it occurs in the corpus."""
        chance = np.full(words.shape[1], 1 / (self.distinct + 1))
        for n in range(1, self.order + 1):
            gram = words[self.order - n:]
            values = self.stored(gram)
            if n == 1:
                occurrences = values[5 if self.order > 1 else 0]
            total, ones, twos, more = (self.stored(gram[:-1]) if n > 1 else np.array(self.totals)[:, None])[1:5]
            taken = np.array([0, *self.discounts[n - 1]])
            kept = values[0] - taken[np.minimum(values[0], 3)]
            left = ones * taken[1] + twos * taken[2] + more * taken[3]
            chance = np.where(total > 0, (kept + left * chance) / np.maximum(total, 1), chance)
        return chance, occurrences


def _discounts(counts: list[int]) -> tuple[float, float, float]:
    """The modified Kneser-Ney discounts from how many n-grams have the counts 1, 2, 3 and 4."""
    if not all(counts):
        return USUAL_DISCOUNTS
    y = counts[0] / (counts[0] + 2 * counts[1])
    found = tuple(k - (k + 1) * y * counts[k] / counts[k - 1] for k in (1, 2, 3))
    return found if all(0 < d < k for k, d in enumerate(found, 1)) else USUAL_DISCOUNTS


def fit_ngram_model(docs: DataFrame, folder: str, text: str = "text", order: int = 3, shard_grams: int = SHARD_GRAMS) -> NgramModel:
    """Count all n-grams of ``docs`` and store the model in ``folder``.

    Every worker must reach ``folder`` under the same path, since it maps the
    files into memory: a mounted file system, not an object store.  Null texts
    count as empty; an empty text still has its end mark.  Repeated rows count
    each time.  A table without rows gives a model under which every token is
    unknown.  ``shard_grams`` is the rough number of n-grams per file, which one
    task sorts at once.
    """
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers cannot map files in {folder} into memory; name a folder that is mounted on all of them")
    folder, spark = url.path, docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(text) / 6 + 1)).first()[0] or 0
    bits = max(3, int(np.ceil(np.log2(max(1, size / shard_grams)))))
    rows = docs.select(text).mapInArrow(_count_grams(text, order, bits), _row_schema(order, 1))
    for n in range(order, 0, -1):
        rows = rows.repartitionById(1 << bits, F.col("shard")).mapInArrow(
            _store_grams(folder, n, n == order, bits), _row_schema(n - 1, len(VALUES)))
    totals = rows.agg(*(F.coalesce(F.sum(v), F.lit(0)) for v in VALUES)).first()
    return NgramModel(folder, order, bits, tuple(totals), _stored_discounts(spark, folder, order, bits))


def _stored_discounts(spark, folder: str, order: int, bits: int) -> tuple[tuple[float, float, float], ...]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                n, shard = number % order + 1, number // order
                _, codes, values = _shard(f"{folder}/{n}-{shard}")
                if values is not None:
                    found = np.bincount(np.minimum(values[:, 0], 5), np.bincount(codes, minlength=len(values)), 6)[1:5].astype(int)
                    yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (n, *found)], names=["n", "c1", "c2", "c3", "c4"])

    found = (spark.range(order << bits).mapInArrow(count, "n long, c1 long, c2 long, c3 long, c4 long")
             .groupBy("n").agg(*(F.sum(f"c{k}") for k in range(1, 5))).collect())
    by_order = {row[0]: list(row[1:]) for row in found}
    return tuple(_discounts(by_order.get(n, [0])) for n in range(1, order + 1))


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``, both the log10 probability of the whole text.

    ``score`` is the model's; ``base_score`` that of single words with one added
    to each count.  The end of the text counts as a token, so an empty or null
    text has one.  The perplexity is ``pow(10, -score / n_tokens)``.  Input
    columns that share a name with an added one are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words, sizes = word_windows(texts_of(batch, text), model.order)
        if not len(sizes):
            return [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        order, first = _groups(gram_keys(words))
        chance, occurrences = model.probabilities(words[:, order[first]])
        base = np.log10((occurrences + 1) / (model.tokens + model.distinct + 1))
        per_gram = np.stack([occurrences > 0, base, np.log10(chance)])
        per_token = np.empty((3, len(order)))
        per_token[:, order] = np.repeat(per_gram, np.diff(first, append=len(order)), axis=1)
        known, base, score = np.add.reduceat(per_token, np.cumsum(sizes) - sizes, axis=1)
        return [pa.array(sizes), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)]

    return append_columns(docs, "n_tokens long, n_known long, base_score double, score double", compute, keep, SLICE_BYTES)
