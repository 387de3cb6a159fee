"""Rearrange texts for fill-in-the-middle training, and put them back together exactly.

A text is cut at two line ends into prefix, middle and suffix.  Three sentinels
go in front of the parts, which then change places inside one bytearray: a
rotation by three reversals swaps two neighbouring segments without a copy of
the text per part.  Restoring runs the same rotation backwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termsight.llm.arrow_columns import append_columns, texts_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of the parts in the output: prefix, suffix, middle; or suffix, prefix, middle.
PREFIX_FIRST, SUFFIX_FIRST, PLAIN = "psm", "spm", "plain"
_NEWLINE = 10


def rotate(data: bytearray, start: int, cut: int, end: int) -> None:
    """Swap the neighbouring segments ``start:cut`` and ``cut:end`` of ``data`` in place, by three reversals."""
    for low, high in ((start, cut), (cut, end), (start, end)):
        data[low:high] = data[low:high][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line of ``text`` ends; a line includes its newline, and the last one may lack it."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == _NEWLINE) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def draws(key: int | str | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at bytes ``first`` and ``second``, with sentinels and in the order of ``form``."""
    data = bytearray(text)
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(data, middle if form == PREFIX_FIRST else 0, suffix, len(data))
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given; a plain output is the text itself."""
    if form == PLAIN or not output:
        return output
    data = bytearray(output)
    # The last part in the output is the one that stood before the suffix.
    start = data.index(SUFFIX) if form == PREFIX_FIRST else 0
    back = data.index(MIDDLE if form == PREFIX_FIRST else PREFIX)
    rotate(data, start, back, len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at:at + len(sentinel)]
    return bytes(data)


def _chars(text: bytes) -> int:
    """Code points of UTF-8 text: all bytes but those that continue a character."""
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))


def to_infilling(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                 suffix_first_percent: int = 50, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``output``, ``form``, ``n_lines``, ``prefix_chars`` and ``middle_chars``.

    The cuts fall between lines and depend on the seed and the row's key alone,
    so every run gives the same output; rows with equal keys and texts are
    treated alike, and a null key counts as an empty one.  ``percent`` of all
    texts are rearranged, ``suffix_first_percent`` of these with the suffix in
    front.  The others keep the form ``plain``, as do empty and null texts and
    those that contain a sentinel; their part lengths are null.  Input columns
    that share a name with an added one are replaced.
    """

    def one(doc_key, content: bytes):
        ends = line_ends(content)
        n = len(ends)
        first, second, chosen, order = draws(doc_key, seed)
        if not content or chosen % 100 >= percent or any(mark in content for mark in (PREFIX, SUFFIX, MIDDLE)):
            return content, PLAIN, n, None, None
        low, high = sorted((first % (n + 1), second % (n + 1)))
        start, end = (int(ends[i - 1]) if i else 0 for i in (low, high))
        form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
        return rearrange(content, start, end, form), form, n, _chars(content[:start]), _chars(content[start:end])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [one(k, t.encode()) for k, t in zip(batch.column(key).to_pylist(), texts_of(batch, text))]
        output, form, n, prefix, middle = zip(*rows) if rows else [()] * 5
        return [pa.array(output, pa.binary()).cast(pa.string()), pa.array(form, pa.string()),
                *(pa.array(numbers, pa.int64()) for numbers in (n, prefix, middle))]

    return append_columns(docs, "output string, form string, n_lines long, prefix_chars long, middle_chars long", compute, keep)


def from_infilling(rows: DataFrame, output: str = "output", form: str = "form", keep: list[str] | None = None) -> DataFrame:
    """``rows`` with ``restored``: the exact text behind each output, from the output and its form alone.

    A null output gives an empty text; a null form counts as plain.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        forms = batch.column(form).to_pylist()
        texts = [restore(t.encode(), f or PLAIN) for t, f in zip(texts_of(batch, output), forms)]
        return [pa.array(texts, pa.binary()).cast(pa.string())]

    return append_columns(rows, "restored string", compute, keep)
