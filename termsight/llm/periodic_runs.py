"""Find and collapse stretches of text that repeat with a fixed period, such as looping menus or stuck generators.

The words of a batch of texts become one sequence of numbers.  Recompression
turns it into a grammar: blocks of equal symbols and then pairs of symbols are
replaced by new symbols, over and over, until little is left.  Where symbols are
replaced depends on their neighbours alone, so equal stretches get equal
symbols.  Two positions are then compared by whole symbols instead of words,
which tells how far a period extends in a few steps, however long the stretch.

A run of period ``q`` covers a multiple of a step that grows with ``q``.  Testing
only those grid points takes ``n / q`` comparisons per period, and ``n log n``
in all; there is no suffix array.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termsight.llm.arrow_columns import append_columns, texts_of

LEAST_WORDS, LEAST_REPEATS = 24, 3
SLICE_BYTES = 1 << 21
#: The grammar stops at so many symbols; comparing them one by one is quicker than further levels.
TOP_SYMBOLS = 32
CANDIDATES_AT_ONCE = 1 << 20
_END = -1
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Direction:
    """How to walk the grammar one way: neighbours, children and the equal symbols that follow."""
    step: int
    at_edge: np.ndarray
    child: np.ndarray
    equal_ahead: np.ndarray


def _named(keys: np.ndarray, first_free: int) -> tuple[np.ndarray, int]:
    """New symbols for ``keys``, equal ones for equal keys, and the next free symbol."""
    if not len(keys):
        return keys.astype(np.int32), first_free
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=keys[order[0]]) != 0
    names = np.empty(len(keys), np.int32)
    names[order] = first_free + np.cumsum(new)
    return names, first_free + int(new.sum()) + 1


class Grammar:
    """The run-length grammar of a sequence of numbers from 0, for comparing any two of its positions.

    All levels lie behind each other in flat arrays.  Every level starts and ends
    with a mark that equals no symbol.
    """

    def __init__(self, words: np.ndarray):
        level = np.concatenate([[_END], words, [_END]]).astype(np.int32)
        size = np.ones(len(level), np.int32)
        free, blocks = int(level.max()) + 1, True
        symbols, sizes, ups, firsts, lasts, lows, highs, aheads, behinds = ([] for _ in range(9))
        offset, starts = 0, None
        self.words = len(level)
        low = high = np.zeros(len(level), np.int32)
        salt = 0
        while True:
            n = len(level)
            symbols.append(level)
            sizes.append(size)
            lows.append(low)
            highs.append(high)
            if n <= TOP_SYMBOLS + 2:
                aheads.append(np.ones(n, np.int32))
                behinds.append(aheads[-1])
                firsts.append(np.zeros(n, bool))
                lasts.append(firsts[-1])
                ups.append(np.zeros(n, np.int32))
                break
            start = np.ones(n, bool)
            if blocks:
                start[1:] = level[1:] != level[:-1]
                blocks = not start.all()
            if blocks:
                starts = np.flatnonzero(start)
                count = np.diff(starts, append=n)
                upper, several = level[starts], np.flatnonzero(count > 1)
                upper[several], free = _named(upper[several].astype(np.int64) << 32 | count[several], free)
            else:
                left = self._left_side(level, salt)
                salt += 1
                start[1:] = ~left[:-1]
                starts = np.flatnonzero(start)
                upper, paired = level[starts], np.flatnonzero(left[starts])
                at = starts[paired]
                upper[paired], free = _named(level[at].astype(np.int64) << 32 | level[at + 1], free)
            group = (np.cumsum(start) - 1).astype(np.int32)
            ends = np.append(starts[1:], n)
            here = np.arange(n, dtype=np.int32)
            aheads.append((ends[group] - here if blocks else np.ones(n)).astype(np.int32))
            behinds.append((here - starts[group] + 1 if blocks else np.ones(n)).astype(np.int32))
            firsts.append(start)
            lasts.append(np.append(start[1:], True))
            ups.append(group + (offset + n))
            low, high = (starts + offset).astype(np.int32), (ends - 1 + offset).astype(np.int32)
            size = np.add.reduceat(size, starts).astype(np.int32)
            offset, level, blocks = offset + n, upper, not blocks
        self.symbol, self.size, self.up = map(np.concatenate, (symbols, sizes, ups))
        self.forward = Direction(1, *map(np.concatenate, (firsts, lows, aheads)))
        self.backward = Direction(-1, *map(np.concatenate, (lasts, highs, behinds)))

    @staticmethod
    def _left_side(level: np.ndarray, salt: int) -> np.ndarray:
        """Where a pair begins.  The alphabet falls into two halves; a pair is a symbol of one before one of the other."""
        mixed = (level.astype(np.uint64) + np.uint64(salt * 0x51ED27 + 1)) * _MIX
        half = (mixed ^ (mixed >> np.uint64(29))) * _MIX >> np.uint64(63) == 1
        real = level[1:] != _END
        real[0] = False
        one, other = half[:-1] & ~half[1:] & real, ~half[:-1] & half[1:] & real
        return np.append(one if one.sum() > other.sum() else other, False)

    def extension(self, a: np.ndarray, b: np.ndarray, way: Direction) -> np.ndarray:
        """For each pair of positions ``a < b``: how many words from there on are equal, in the direction ``way``."""
        a, b = a + 1, b + 1  # the first level starts with a mark
        matched = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        while len(active):
            equal = self.symbol[a] == self.symbol[b]
            count = np.where(equal, np.minimum(way.equal_ahead[a], way.equal_ahead[b]), 0)
            matched[active] += count * self.size[a].astype(np.int64)
            next_a, next_b = a + way.step * count, b + way.step * count
            climbs = equal & way.at_edge[next_a] & way.at_edge[next_b]
            a = np.where(equal, np.where(climbs, self.up[next_a], next_a), way.child[a])
            b_done = ~equal & (b < self.words)
            b = np.where(equal, np.where(climbs, self.up[next_b], next_b), way.child[b])
            if b_done.any():
                going = ~b_done
                active, a, b = active[going], a[going], b[going]
        return matched


def find_runs(texts: list[np.ndarray], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[np.ndarray]:
    """The runs of each sequence of numbers: rows of ``start, length, period``, by start and period.

    A run is a longest stretch with smallest period ``q`` that holds at least
    ``least_words`` numbers and ``least_repeats`` (2 or more) periods.
    """
    found = [np.empty((0, 3), np.int64)] * len(texts)
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    if not len(texts) or lengths[0] < least_words:
        return found
    order = order[:np.searchsorted(-lengths, -least_words, side="right")]
    lengths = lengths[:len(order)]
    ends = np.cumsum(lengths)
    words = np.concatenate([texts[i] for i in order])
    grammar, runs, waiting, n_waiting = None, [], [], 0
    last = int(lengths[0]) // least_repeats
    for period in range(1, last + 1):
        need = max(least_words, least_repeats * period)
        # Texts are sorted by length, so those long enough come first.
        total = int(ends[np.searchsorted(-lengths, -need, side="right") - 1]) if need <= lengths[0] else 0
        step = need - period
        hits = np.flatnonzero(words[:max(0, total - period):step] == words[period:total:step]) * step
        waiting.append((hits, np.full(len(hits), period)))
        n_waiting += len(hits)
        if n_waiting and (n_waiting >= CANDIDATES_AT_ONCE or period == last):
            grammar = grammar or Grammar(words)
            at, periods = (np.concatenate(x) for x in zip(*waiting))
            runs.append(_exact_runs(grammar, at, periods, ends, least_words, least_repeats))
            waiting, n_waiting = [], 0
    if runs:
        start, end, period = np.concatenate(runs, axis=1)
        # A stretch also has every multiple of its period; the smallest one comes first.
        sort = np.lexsort((period, end, start))
        start, end, period = start[sort], end[sort], period[sort]
        keep = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
        start, end, period = start[keep], end[keep], period[keep]
        text = np.searchsorted(ends, start, side="right")
        rows = np.stack([start - (ends - lengths)[text], end - start, period], axis=1)
        rows = rows[np.lexsort((rows[:, 2], rows[:, 0], text))]
        for i, part in zip(*_split(text, rows)):
            found[order[i]] = part
    return found


def _split(groups: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of the sorted ``groups`` and the rows of each."""
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    return groups[first], np.split(rows, first[1:])


def _exact_runs(grammar: Grammar, at: np.ndarray, period: np.ndarray, ends: np.ndarray, least_words: int,
                least_repeats: int) -> np.ndarray:
    """Start, end and period of the longest stretch around each candidate, within its text, if it is long enough."""
    text = np.searchsorted(ends, at, side="right")
    inside = at + period < ends[text]
    at, period, text = at[inside], period[inside], text[inside]
    ahead = grammar.extension(at, at + period, grammar.forward)
    behind = grammar.extension(at - 1, at + period - 1, grammar.backward)
    start = np.maximum(at - behind, np.append(0, ends)[text])
    end = np.minimum(at + period + ahead, ends[text])
    long = end - start >= np.maximum(least_words, least_repeats * period)
    return np.stack([start, end, period])[:, long]


class _Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by spaces."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period:start + length] = False
        words = compress(words, keep.tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (an array of start, length and period) and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0.  ``collapsed``
    keeps one period of each run and joins the remaining words by one space.  A
    null or empty text has no words, no runs and an empty collapsed text.  Rows
    are treated one by one, so keys may be null or repeated.  Input columns that
    share a name with an added one are replaced.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        numbers = _Numbers()
        words = [t.encode().split() for t in texts_of(batch, text)]
        runs = find_runs([np.fromiter(map(numbers.__getitem__, w), np.int32, len(w)) for w in words], least_words, least_repeats)
        columns = np.concatenate([*runs, np.empty((0, 3), np.int64)]).T
        offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
        structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], fields=list(run))
        return [pa.array([len(w) for w in words], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), structs),
                pa.array([_collapsed(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())]

    return append_columns(docs, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
                          compute, keep, SLICE_BYTES)
