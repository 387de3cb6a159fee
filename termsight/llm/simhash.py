"""Near-duplicate texts by SimHash: word-shingle fingerprints and exact tiled comparison of their bits.

Fingerprints are compared exactly: any two within the radius are linked.  A
table of fingerprints is first cut into groups that share the bits of a few
blocks (two fingerprints within the radius always agree on some such choice of
blocks), so the work grows with the number of fingerprints and not with its
square.  Each group is then compared tile by tile in NumPy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.arrow_columns import append_columns, texts_of
from termsight.llm.components import connected_components
from termsight.session import ship_package, storage_root, write_and_read

SHINGLE_SEED = 42
TILE = 512
FLUSH_ROWS = 1 << 18


def fingerprint(text: str, words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles as an unsigned integer; a text without words has fingerprint 0.

    ``A`` to ``Z`` are lower-cased and words are runs of characters other than
    ASCII white space.  Repeated shingles count each time.  A text of fewer
    words is one shingle.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    grams = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(gram), SHINGLE_SEED) for gram in grams], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = ones * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``(key, fingerprint long)`` per row of ``docs``; a null text counts as empty, other columns are ignored."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = np.array([fingerprint(t, words) for t in texts_of(batch, text)], dtype=np.uint64)
        return [pa.array(found.view(np.int64))]

    return append_columns(docs.select(key, text), "fingerprint long", compute, keep=[key])


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3,
                          slice_rows: int = 1 << 16) -> DataFrame:
    """``(key, fingerprint long, component_id)`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest key reachable over links, the row's own
    included.  Keys are integers.  Rows with a null key get a fingerprint and a
    null ``component_id``; rows that share a key are linked.  Null and empty
    texts share fingerprint 0 and link like any other.  Copies meet in one
    fingerprint before anything is compared, so a large group of copies costs
    no more than one text.
    """
    spark = docs.sparkSession
    root = f"{storage_root(spark)}/simhash/{uuid.uuid4().hex}"
    hashed = write_and_read(fingerprints(docs, key, text, words).withColumnRenamed(key, "doc_key"), f"{root}/hashed")
    nodes = write_and_read(
        hashed.where("doc_key is not null").groupBy("fingerprint").agg(F.min("doc_key").cast("long").alias("node")),
        f"{root}/nodes")
    repeated = hashed.groupBy("doc_key").count().where("count > 1 and doc_key is not null").select("doc_key")
    by_key = (hashed.join(repeated, "doc_key").join(nodes, "fingerprint")
              .select(F.col("doc_key").cast("long").alias("a"), F.col("node").alias("b")))
    groups = connected_components(fingerprint_links(nodes, radius, slice_rows).unionAll(by_key))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (hashed.join(named, "fingerprint", "left")
            .select(F.col("doc_key").alias(key), "fingerprint",
                    F.when(F.col("doc_key").isNotNull(), F.col("component_id")).alias("component_id")))


def fingerprint_links(nodes: DataFrame, radius: int = 3, slice_rows: int = 1 << 16) -> DataFrame:
    """Links ``(a, b)`` that connect every pair of ``nodes(fingerprint, node)`` within ``radius`` bits.

    Fingerprints are distinct.  The result spans the same components as all
    such pairs but never lists them all.  ``radius + 2`` blocks of bits are cut;
    two fingerprints within the radius agree on at least two of them, so groups
    that share two blocks hold every pair.  A group of more than ``slice_rows``
    fingerprints is dealt into slices whose pairs are compared in different
    tasks.
    """
    ship_package(nodes.sparkSession)
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) | ((1 << cuts[j + 1]) - (1 << cuts[j]))
             for i, j in combinations(range(blocks), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = nodes.select("fingerprint", "node", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in signed))).alias("choice", "shared")
    ).select("fingerprint", "node", F.xxhash64("choice", "shared").alias("group"))
    sizes = keyed.groupBy("group").count().where("count > 1")
    dealt = (keyed.join(sizes, "group")
             .withColumn("slices", F.ceil(F.col("count") / slice_rows).cast("int"))
             .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select(F.xxhash64("group", F.least("slice", "other"), F.greatest("slice", "other")).alias("unit"),
                     F.bit_count("fingerprint").alias("ones"), "fingerprint", "node"))
    return (dealt.repartition("unit").sortWithinPartitions("unit", "ones")
            .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long"))


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare sorted units as they stream in, holding back the last one until it is complete."""
    held: list[pa.RecordBatch] = []

    def links(rows: pa.Table) -> pa.RecordBatch:
        unit, ones, prints, nodes = (rows.column(i).to_numpy() for i in range(4))
        a, b = link_tiles(unit, ones, prints.view(np.uint64), nodes, radius)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= FLUSH_ROWS:
            rows = pa.Table.from_batches(held)
            unit = rows.column(0).to_numpy()
            complete = int(np.argmax(unit == unit[-1]))
            held = rows.slice(complete).to_batches()
            yield links(rows.slice(0, complete))
    if held:
        yield links(pa.Table.from_batches(held))


def link_tiles(unit: np.ndarray, ones: np.ndarray, prints: np.ndarray, nodes: np.ndarray, radius: int,
               tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest one it is connected with, over exact comparisons of tile pairs.

    Rows are sorted by ``(unit, ones)``.  A tile is compared with itself and
    with later tiles of its last unit, up to the first whose bit counts all
    exceed its own by more than ``radius``: no pair in there can be near.
    """
    label = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        left = slice(i, min(i + tile, len(prints)))
        for j in range(i, len(prints), tile):
            right = slice(j, min(j + tile, len(prints)))
            if j > i:
                if unit[j] != unit[left.stop - 1] or ones[j] > ones[left.stop - 1] + radius:
                    break
            near = np.bitwise_count(prints[left, None] ^ prints[None, right]) <= radius
            rows, columns = np.nonzero(near & (label[left, None] != label[None, right]))
            while len(rows):
                _union(label, label[left][rows], label[right][columns])
                rows, columns = np.nonzero(near & (label[left, None] != label[None, right]))
    order = np.lexsort((nodes, label))
    first = np.r_[True, label[order][1:] != label[order][:-1]] if len(order) else np.empty(0, bool)
    smallest = nodes[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))] if len(order) else nodes
    moved = smallest != nodes[order]
    return nodes[order][moved], smallest[moved]


def _union(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes that the label pairs ``(a, b)`` connect, in place."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = x = parent.get(parent[x], parent[x])
        return x

    for x, y in np.unique(np.stack([a, b], axis=1), axis=0).tolist():
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    old = np.array(sorted(parent), dtype=label.dtype)
    new = np.array([root(x) for x in old.tolist()], dtype=label.dtype)
    at = np.searchsorted(old, label)
    at[at == len(old)] = 0
    hit = old[at] == label
    label[hit] = new[at[hit]]
