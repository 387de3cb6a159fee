"""Tokenize texts and pack them into rows of fixed length, with little padding and no truncation.

Every task packs the documents it reads, block by block, so token ids are never
shuffled and memory is bounded by the block.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.arrow_columns import texts_of
from termsight.session import ship_package

#: How the byte-pair ranks expect text to be split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The tokenizer looks back over a run of white space as a whole and fails on very long ones.
LONGEST_SPACE = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONGEST_SPACE}}}")


class CapacityTree:
    """Open bins by free capacity, with a segment tree that finds the tightest fit in O(log capacity)."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, free: int, number: int) -> None:
        self.bins[free].append(number)
        node = free + self.size
        while node and not self.tree[node]:
            self.tree[node] = True
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return ``(free, bin)`` with the least free capacity of at least ``needed``, or None."""
        node = needed + self.size
        while not self.tree[node]:
            while node & 1:  # a right child, or the root: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free = node - self.size
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.tree[node] = False
            node >>= 1
            while node and not (self.tree[2 * node] or self.tree[2 * node + 1]):
                self.tree[node] = False
                node >>= 1
        return free, number


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put items of the given lengths (at most ``capacity``) into bins; returns the item numbers of each bin."""
    open_bins, bins = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, number = open_bins.take(lengths[item]) or (capacity, len(bins))
        if number == len(bins):
            bins.append([])
        bins[number].append(item)
        if free > lengths[item]:
            open_bins.add(free - lengths[item], number)
    return bins


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """Byte-pair encoding from a local file of ranks; one more id than it has ranks serves as the end of a text."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``; white space of more than ``LONGEST_SPACE`` characters in a row is encoded piece by piece."""
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= LONGEST_SPACE else ():
        ids += encoding.encode_ordinary(text[start:run.end()])
        start = run.end()
    return ids + encoding.encode_ordinary(text[start:])


def pack_tokens(docs: DataFrame, ranks_path: str, capacity: int = 4096, key: str = "doc_id", text: str = "text",
                block_tokens: int = 1 << 23) -> DataFrame:
    """Rows of ``capacity`` token ids packed from the texts of ``docs``, by best-fit decreasing.

    Every text is followed by one end id (the number of ranks), so null and
    empty texts are one token.  Texts longer than a row are split into full rows
    and a rest, without loss.  Columns:

    * ``ids`` binary: ``capacity`` little-endian ids (uint16 if the vocabulary
      fits, else uint32), padded with the end id; the column is an id matrix
    * ``positions`` binary: uint32 position of every token, restarting at 0 in every segment
    * ``segment_ends`` array<int>: cumulative segment lengths; the last is the number of tokens before padding
    * ``segment_docs``, ``segment_starts``: each segment's document and its first token there

    ``ranks_path`` is a file of base64 tokens and ranks on the driver; Spark
    ships it to the executors.  Each task packs blocks of about
    ``block_tokens`` tokens.  Rows with a null key are packed like others, and
    rows that share a key stay separate segments.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rsplit("/", 1)[-1]
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        end = encoding.n_vocab
        dtype = np.dtype("<u2" if end < 1 << 16 else "<u4")
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, body in zip(batch.column(key).to_pylist(), texts_of(batch, text)):
                ids = np.array(token_ids(encoding, body) + [end], dtype=dtype)
                pieces += [(doc, at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
                held += len(ids)
                if held >= block_tokens:
                    yield from _packed(pieces, capacity, end, dtype, batch.column(key).type)
                    pieces, held = [], 0
            key_arrow = batch.column(key).type
        if pieces:
            yield from _packed(pieces, capacity, end, dtype, key_arrow)

    return docs.select(key, text).mapInArrow(
        run, f"ids binary, positions binary, segment_ends array<int>, segment_docs array<{key_type}>, segment_starts array<int>")


def _packed(pieces: list[tuple], capacity: int, end: int, dtype: np.dtype, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    bins = best_fit_decreasing([len(ids) for _, _, ids in pieces], capacity)
    count_up = np.arange(capacity, dtype="<u4")
    for first in range(0, len(bins), 512):
        ids, positions, ends, owners, starts = [], [], [], [], []
        for members in bins[first:first + 512]:
            parts = [pieces[i] for i in members]
            sizes = [len(part) for _, _, part in parts]
            rest = capacity - sum(sizes)
            ids.append(np.concatenate([part for _, _, part in parts] + [np.full(rest, end, dtype)]).tobytes())
            positions.append(b"".join(count_up[:n].tobytes() for n in [*sizes, rest]))
            ends.append(np.cumsum(sizes))
            owners.append([doc for doc, _, _ in parts])
            starts.append([at for _, at, _ in parts])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(positions, pa.binary()), pa.array(ends, pa.list_(pa.int32())),
             pa.array(owners, pa.list_(key_type)), pa.array(starts, pa.list_(pa.int32()))],
            names=["ids", "positions", "segment_ends", "segment_docs", "segment_starts"])


def unpack_tokens(packed: DataFrame) -> DataFrame:
    """``(doc, start, ids binary)`` per segment of ``pack_tokens``' output, for restoring or checking documents."""
    width = F.octet_length("ids") / (F.octet_length("positions") / 4)
    segments = packed.select("ids", width.cast("int").alias("width"), F.explode(F.arrays_zip(
        "segment_docs", "segment_starts", "segment_ends",
        F.concat(F.array(F.lit(0)), "segment_ends").alias("segment_begins"))).alias("s")).where("s.segment_docs is not null or s.segment_starts is not null")
    return segments.select(
        F.col("s.segment_docs").alias("doc"), F.col("s.segment_starts").alias("start"),
        F.substring("ids", F.col("s.segment_begins") * F.col("width") + 1,
                    (F.col("s.segment_ends") - F.col("s.segment_begins")) * F.col("width")).alias("ids"))
