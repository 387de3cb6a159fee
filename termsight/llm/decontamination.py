"""Find benchmark passages in training texts with spaced-seed hashes that tolerate substituted words.

A mask such as ``1101111`` hashes six of seven neighbouring words and
ignores the third, so a passage with a replaced word still shares hashes with
its source.  Masks slide over the benchmark and over every training text; equal
hashes are joined, and each hit is verified word by word along its alignment.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.arrow_columns import texts_of
from termsight.session import ship_package, storage_root, write_and_read

#: 1 marks a word that counts, 0 one that is ignored.  Wherever 3 of 15 (or 2 of 13) words are replaced, one of these still fits.
MASKS = ("1101111", "11100010011", "11000110101")
#: The same for 2 of 10 words; more chance hits, so only items of fewer than ``LONG_ITEM`` words use them.
SHORT_MASKS = ("1011011", "11100101", "110010011")
LONG_ITEM, LEAST_ITEM = 13, 9
FILTER_BITS = 26
SLICE_BYTES = 1 << 20

_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_POWERS = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, dtype=np.uint64))
_FACTORS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, dtype=np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the lower-cased text; words are runs of ASCII letters, digits and non-ASCII characters."""
    data = text.lower().encode()
    found, start = [], 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        while end < len(data) and _IS_WORD[data[end]]:
            end += 1
        found.append(_slice_hashes(np.frombuffer(data, np.uint8, end - start, start)))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _slice_hashes(data: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(_IS_WORD[data])
    if not len(at):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.r_[True, np.diff(at) > 1])
    inside = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    return _mixed(np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * _POWERS[inside & 1023], first))


def seed_hashes(words: np.ndarray, masks: Sequence[str] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """``(position, hash)`` of every mask at every position where it fits."""
    at, hashes = [], []
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n > 0:
            total = np.full(n, int(mask, 2), dtype=np.uint64)
            for k, flag in enumerate(mask):
                if flag == "1":
                    total += words[k:k + n] * _FACTORS[k]
            at.append(np.arange(n, dtype=np.int32))
            hashes.append(_mixed(total))
    return (np.concatenate(at), np.concatenate(hashes)) if at else (np.empty(0, np.int32), np.empty(0, np.uint64))


def _item_seeds(words: np.ndarray, masks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    if len(words) >= LEAST_ITEM:
        return seed_hashes(words, masks if len(words) >= LONG_ITEM else SHORT_MASKS)
    return seed_hashes(words, ("1" * len(words),) if len(words) else ())


def leaked_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item_key: str = "item_id", item_text: str = "text", masks: Sequence[str] = MASKS,
                    window: int = 15, min_equal: float = 0.8) -> DataFrame:
    """``(key, item_key, first_word int, n_equal int)``: one row per document and benchmark item that overlap.

    An overlap is a stretch of ``window`` aligned words around a seed hit (the
    whole item if it is shorter) of which at least the share ``min_equal`` is
    equal; words of the item beyond either end of the text count as unequal.
    ``n_equal`` is the largest number of equal words in such a stretch and
    ``first_word`` the first word of the document in it.  The default masks miss
    no overlap at the default ``window`` and ``min_equal``.  Items of fewer than
    ``LEAST_ITEM`` words are too short to tell a changed copy from chance, so
    they are found by one hash of the whole item, wherever it occurs unchanged.
    This holds for items of a word or two as well; leave these out of
    ``benchmark`` if their occurrence says nothing.
    Null and empty texts match nothing; rows with a null key take part and
    return that null.  Items with equal texts are reported under the smallest id.

    Training hashes are first checked against a bit filter of fixed size
    (``2 ** FILTER_BITS`` bits) built from the benchmark, then joined exactly,
    so a benchmark of any size works and nothing that grows is broadcast.
    """
    spark = docs.sparkSession
    ship_package(spark)
    masks = tuple(masks)
    root = f"{storage_root(spark)}/decontamination/{uuid.uuid4().hex}"

    def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t) for t in texts_of(batch, "item_text")]
            seeds = [_item_seeds(w, masks) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), pa.array([w.tobytes() for w in words], pa.binary()),
                 pa.array([at for at, _ in seeds], pa.list_(pa.int32())),
                 pa.array([h.view(np.int64) for _, h in seeds], pa.list_(pa.int64()))],
                names=["item", "item_words", "item_at", "seed"])

    items = (benchmark.where(F.col(item_text).isNotNull()).groupBy(F.col(item_text).alias("item_text"))
             .agg(F.min(item_key).alias("item")))
    item_type = items.schema["item"].dataType.simpleString()
    items = write_and_read(items.mapInArrow(
        item_rows, f"item {item_type}, item_words binary, item_at array<int>, seed array<long>"), f"{root}/items")
    seeds = items.select("item", F.explode(F.arrays_zip("item_at", "seed")).alias("s")).select("item", "s.item_at", "s.seed")
    present = spark.sparkContext.broadcast(_bit_filter(seeds))
    short = [row[0] for row in items.where(F.length("item_words").between(8, 8 * LONG_ITEM - 1))
             .select((F.length("item_words") / 8).cast("int")).distinct().collect()]
    masks += tuple("1" * n for n in short if n < LEAST_ITEM) + (SHORT_MASKS if max(short, default=0) >= LEAST_ITEM else ())

    regions = write_and_read(_suspect_regions(docs.select(F.col(key).alias("doc"), F.col(text).alias("body")),
                                              present, masks, window)
                             .withColumn("region", F.monotonically_increasing_id()), f"{root}/regions")
    hits = regions.select("region", F.explode(F.arrays_zip("hit_at", "hit")).alias("h")).select("region", "h.hit_at", "h.hit")
    aligned = (hits.join(seeds, hits.hit == seeds.seed)
               .select("region", "item", (F.col("hit_at") - F.col("item_at")).alias("shift")).distinct())
    pairs = (aligned.join(regions.select("region", "doc", "start", "words"), "region")
             .join(items.select("item", "item_words"), "item"))
    doc_type = regions.schema["doc"].dataType.simpleString()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_best_window(np.frombuffer(w, np.uint64), np.frombuffer(i, np.uint64), shift, window, min_equal)
                     for w, i, shift in zip(batch.column("words").to_pylist(), batch.column("item_words").to_pylist(),
                                            batch.column("shift").to_pylist())]
            hit = pa.array([f is not None for f in found], pa.bool_())
            first = pa.array([f and f[0] for f in found], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("item"), pa.compute.add(batch.column("start"), first),
                 pa.array([f and f[1] for f in found], pa.int32())],
                names=["doc", "item", "first_word", "n_equal"]).filter(hit)

    found = pairs.select("doc", "item", "start", "shift", "words", "item_words").mapInArrow(
        verify, f"doc {doc_type}, item {item_type}, first_word int, n_equal int")
    best = F.max(F.struct("n_equal", (-F.col("first_word")).alias("earlier"))).alias("best")
    return found.groupBy(F.col("doc").alias(key), F.col("item").alias(item_key)).agg(best).select(
        key, item_key, F.greatest(F.lit(0), -F.col("best.earlier")).alias("first_word"), "best.n_equal")


def _bit_filter(seeds: DataFrame) -> np.ndarray:
    """One bit per leading ``FILTER_BITS`` bits of a seed; its size does not depend on the benchmark."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = (seeds.select(F.shiftright(slot, 6).alias("word"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint64)


def _suspect_regions(docs: DataFrame, present, masks: Sequence[str], window: int) -> DataFrame:
    """Stretches of each text around hashes that pass the filter: their words, and the hits with positions inside."""
    reach = max(map(len, masks)) + window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = present.value
        for batch in batches:
            rows: list[tuple] = []
            for number, body in enumerate(texts_of(batch, "body")):
                words = word_hashes(body)
                at, hashes = seed_hashes(words, masks)
                slot = hashes >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
                if not len(hit):
                    continue
                hit = hit[np.argsort(at[hit], kind="stable")]
                for part in np.split(hit, np.flatnonzero(np.diff(at[hit]) > 2 * reach) + 1):
                    start = max(0, int(at[part[0]]) - window)
                    rows.append((number, start, words[start:int(at[part[-1]]) + reach].tobytes(),
                                 at[part] - np.int32(start), hashes[part].view(np.int64)))
            number, start, body, hit_at, hit = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(number, pa.int64())), pa.array(start, pa.int32()),
                 pa.array(body, pa.binary()), pa.array(hit_at, pa.list_(pa.int32())), pa.array(hit, pa.list_(pa.int64()))],
                names=["doc", "start", "words", "hit_at", "hit"])

    doc_type = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {doc_type}, start int, words binary, hit_at array<int>, hit array<long>")


def _best_window(words: np.ndarray, item: np.ndarray, shift: int, window: int,
                 min_equal: float) -> tuple[int, int] | None:
    """``(first word, equal words)`` of the best stretch of ``words`` aligned with ``item``, or None below the threshold.

    The stretch may reach beyond ``words``, so its first word may be negative.
    """
    window = min(window, len(item))
    start, end = max(0, shift), min(len(words), shift + len(item))
    same = np.zeros(len(item) + 1, dtype=np.int64)
    same[start - shift + 1:end - shift + 1] = words[start:end] == item[start - shift:end - shift]
    equal = np.cumsum(same)
    counts = equal[window:] - equal[:-window]
    best = int(np.argmax(counts))
    return (shift + best, int(counts[best])) if counts[best] >= min_equal * window else None
