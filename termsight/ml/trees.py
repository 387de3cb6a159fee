"""Trees grown from binned rows with NumPy: the part of a forest's fit that runs inside tasks.

A row has a byte for each feature's bin, one for its class, and one for how often
the tree draws it.  Histograms are counted over ``codes``: twice the bin, plus the
class, which fits a byte for up to 128 bins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

#: Rows that are worked on at a time, so that they stay in the processor's cache.
CHUNK = 1 << 15
#: How often a row is drawn, by a random 16-bit number: Poisson with mean 1.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(8)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Settings:
    """What a tree is grown by; ``edges`` are the upper bounds of each feature's bins but the last."""
    edges: list[np.ndarray]
    weights: np.ndarray
    tried: int
    least: int
    depth: int
    seed: int

    @property
    def bins(self) -> int:
        return max(map(len, self.edges)) + 1


def bin_edges(sample: np.ndarray, most: int) -> list[np.ndarray]:
    """Midpoints between neighbouring values of each column, at most ``most``, with about equally many rows between them."""
    edges = []
    for column in sample.T:
        values, counts = np.unique(column, return_counts=True)
        middle = (values[1:] + values[:-1]) / 2
        if len(middle) > most:
            wanted = np.arange(1, most + 1) * len(column) / (most + 1)
            middle = middle[np.unique(np.minimum(np.searchsorted(np.cumsum(counts), wanted), len(middle) - 1))]
        edges.append(middle)
    return edges


def _entropy(classes: np.ndarray) -> np.ndarray:
    """Entropy in bits times weight, for weights per class in the last axis."""
    total = classes.sum(axis=-1)
    parts = classes * np.log2(np.where(classes > 0, classes, 1.0))
    return total * np.log2(np.where(total > 0, total, 1.0)) - parts.sum(axis=-1)


def best_cuts(histogram: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Entropy decrease (0 if there is none) and last left bin of the best cut of each ``(bins, 2)`` histogram."""
    below = histogram.cumsum(axis=1)
    whole, below = below[:, -1], below[:, :-1]
    n_below = below.sum(axis=2)
    allowed = (n_below >= s.least) & (whole.sum(axis=1)[:, None] - n_below >= s.least)
    # A cut after an empty bin is the same as the one before it.
    allowed[:, 1:] &= n_below[:, 1:] > n_below[:, :-1]
    which, cut = np.nonzero(allowed)
    left = below[which, cut] * s.weights
    parent = whole * s.weights
    gain = np.zeros(allowed.shape)
    gain[which, cut] = _entropy(parent)[which] - _entropy(left) - _entropy(parent[which] - left)
    if not gain.shape[1]:
        return np.zeros(len(gain)), np.zeros(len(gain), np.int64)
    best = gain.argmax(axis=1)
    gain = gain[np.arange(len(gain)), best] / np.maximum(parent.sum(axis=1), 1e-300)
    return np.where(gain > 1e-12, gain, 0.0), best


def codes_of(columns: np.ndarray) -> np.ndarray:
    """The codes of rows given column by column: bins, class, draws."""
    return columns[:-2] * np.uint8(2) + columns[-2]


def histogram(codes: np.ndarray, rows: np.ndarray, drawn: np.ndarray, tried: np.ndarray, s: Settings) -> np.ndarray:
    """Draws of the listed rows per tried feature, bin and class."""
    return np.stack([np.bincount(codes[f].take(rows), drawn, 2 * s.bins) for f in tried]).reshape(len(tried), s.bins, 2)


def _chunks(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Runs of neighbouring nodes with up to ``CHUNK`` rows, or one larger node: their numbers and their rows."""
    ends, first, start = np.cumsum(sizes), 0, 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, start + CHUNK, "right")))
        end = int(ends[last - 1])
        yield slice(first, last), slice(start, end)
        first, start = last, end


def _histograms(codes: np.ndarray, rows: np.ndarray, drawn: np.ndarray, sizes: np.ndarray, tried: np.ndarray, s: Settings) -> np.ndarray:
    """For each column of ``tried`` (node, choice): draws per node, bin of the node's chosen feature, and class."""
    total, flat = np.empty((tried.shape[1], len(sizes), s.bins, 2)), codes.ravel()
    for nodes, held in _chunks(sizes):
        part, weight, n = rows[held], drawn[held].astype(np.float64), nodes.stop - nodes.start
        if n == 1:
            total[:, nodes.start] = histogram(codes, part, weight, tried[nodes.start], s)
            continue
        cell = np.repeat(np.arange(n) * 2 * s.bins, sizes[nodes])
        for j, feature in enumerate(tried[nodes].T):
            code = flat.take(np.repeat(feature * codes.shape[1], sizes[nodes]) + part)
            total[j, nodes] = np.bincount(cell + code, weight, n * 2 * s.bins).reshape(n, s.bins, 2)
    return total


def _divided(codes: np.ndarray, rows: np.ndarray, drawn: np.ndarray, sizes: np.ndarray, feature: np.ndarray,
             cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, draws and sizes of the children, node after node; rows of nodes without a feature are left out."""
    found, flat = [(rows[:0], drawn[:0], sizes[:0])], codes.ravel()
    for nodes, held in _chunks(sizes):
        inner = feature[nodes] >= 0
        if not inner.any():
            continue
        part, weight, size = rows[held], drawn[held], sizes[nodes]
        if not inner.all():
            kept = np.repeat(inner, size)
            part, weight, size = part[kept], weight[kept], size[inner]
        f, last = feature[nodes][inner], (2 * cut[nodes][inner] + 1).astype(np.uint8)
        if len(size) == 1:
            right = codes[f[0]].take(part) > last[0]
            order, n_right = np.concatenate([np.flatnonzero(~right), np.flatnonzero(right)]), np.count_nonzero(right)
            children = np.array([len(part) - n_right, n_right])
        else:
            right = flat.take(np.repeat(f * codes.shape[1], size) + part) > np.repeat(last, size)
            # Numbers of 16 bits are sorted in linear time.
            child = np.repeat(np.arange(0, 2 * len(size), 2, np.uint16), size) + right
            order, children = child.argsort(kind="stable"), np.bincount(child, minlength=2 * len(size))
        found.append((part.take(order), weight.take(order), children))
    return tuple(map(np.concatenate, zip(*found)))


def grow(table: np.ndarray, s: Settings, rng: np.random.Generator, level: int = 0) -> dict[str, np.ndarray]:
    """The nodes of a tree over the rows of ``table`` (bins, class, draws), level by level; children follow their parents.

    Rows stay sorted by node.  Those of nodes that cannot be split any more are let go.
    """
    codes, drawn = np.ascontiguousarray(codes_of(table.T)), table[:, -1]
    rows, sizes, levels, first = np.arange(len(table)), np.array([len(table)]), [], 0
    classes = np.bincount(table[:, -2], drawn, 2).reshape(1, 2)
    while len(classes):
        n = len(classes)
        gain, feature, cut = np.zeros(n), np.full(n, -1), np.zeros(n, np.int64)
        below = np.zeros((n, 2))
        if level < s.depth:
            tried = rng.random((n, len(s.edges))).argsort(axis=1)[:, :s.tried]
            able = (classes.sum(axis=1) >= 2 * s.least) & (classes > 0).all(axis=1)
            kept, nodes = np.repeat(able, sizes), np.flatnonzero(able)
            rows, drawn, sizes = rows[kept], drawn[kept], np.where(able, sizes, 0)
            for choice, found in zip(tried[nodes].T, _histograms(codes, rows, drawn, sizes[nodes], tried[nodes], s)):
                decrease, at = best_cuts(found, s)
                better = np.flatnonzero(decrease > gain[nodes])
                to = nodes[better]
                gain[to], feature[to], cut[to] = decrease[better], choice[better], at[better]
                below[to] = found.cumsum(axis=1)[better, at[better]]
        split = feature >= 0
        child = first + n + 2 * (np.cumsum(split) - 1)
        levels.append({"left": np.where(split, child, -1), "right": np.where(split, child + 1, -1), "feature": feature,
                       "cut": cut, "classes": classes, "gain": np.where(split, gain, -1.0)})
        rows, drawn, sizes = _divided(codes, rows, drawn, sizes, feature, cut)
        classes = np.stack([below[split], classes[split] - below[split]], axis=1).reshape(-1, 2)
        first, level = first + n, level + 1
    return _merged(levels, s)


def _merged(levels: list[dict[str, np.ndarray]], s: Settings) -> dict[str, np.ndarray]:
    """All levels in one, without sibling leaves that predict the same class."""
    starts = np.cumsum([0, *(len(part["left"]) for part in levels)])
    tree = {name: np.concatenate([part[name] for part in levels]) for name in levels[0]}
    says = tree["classes"][:, 1] * s.weights[1] > tree["classes"][:, 0] * s.weights[0]
    kept = np.ones(len(says), bool)
    for start, end in zip(starts[-2::-1], starts[:0:-1]):
        inner = start + np.flatnonzero(tree["feature"][start:end] >= 0)
        left, right = tree["left"][inner], tree["right"][inner]
        alike = (tree["feature"][left] < 0) & (tree["feature"][right] < 0) & (says[left] == says[right])
        kept[left[alike]] = kept[right[alike]] = False
        leaf = inner[alike]
        tree["feature"][leaf], tree["left"][leaf], tree["right"][leaf], tree["gain"][leaf] = -1, -1, -1, -1.0
    number = np.cumsum(kept) - 1
    tree = {name: values[kept] for name, values in tree.items()}
    for side in ("left", "right"):
        tree[side] = np.where(tree[side] >= 0, number[tree[side]], -1)
    return tree


def node_table(tree: dict[str, np.ndarray], s: Settings) -> dict[str, np.ndarray]:
    """Nodes with thresholds and weighted classes in place of bins and counts."""
    threshold = np.array([s.edges[f][c] if f >= 0 else 0.0 for f, c in zip(tree["feature"], tree["cut"])], float)
    weighted = tree["classes"] * s.weights
    return {"node": np.arange(len(threshold)), "left": tree["left"], "right": tree["right"], "feature": tree["feature"],
            "threshold": threshold, "no": weighted[:, 0], "yes": weighted[:, 1],
            "rows": tree["classes"].sum(axis=1).astype(np.int64), "gain": tree["gain"]}


class Top:
    """The upper nodes of one tree: those split over the whole table, and below them the parts still to be grown."""

    def __init__(self, rows: float):
        self.feature, self.cut, self.left, self.right, self.level = [-1], [0], [-1], [-1], [0]
        self.classes, self.gain, self.size, self.done = [(0.0, 0.0)], [-1.0], [rows], [False]

    def large(self, most: int, s: Settings) -> list[int]:
        return [i for i, size in enumerate(self.size)
                if self.feature[i] < 0 and not self.done[i] and size > most and self.level[i] < s.depth]

    def split(self, node: int, gain: float, feature: int, cut: int, below: np.ndarray, classes: np.ndarray) -> None:
        self.classes[node] = tuple(classes)
        if gain <= 0:
            self.done[node] = True
            return
        self.feature[node], self.cut[node], self.gain[node] = feature, cut, gain
        self.left[node], self.right[node] = len(self.size), len(self.size) + 1
        for side in (below, classes - below):
            for values, value in ((self.feature, -1), (self.cut, 0), (self.left, -1), (self.right, -1), (self.done, False),
                                  (self.level, self.level[node] + 1), (self.classes, tuple(side)), (self.gain, -1.0), (self.size, side.sum())):
                values.append(value)

    def parts(self, columns: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The lowest upper nodes that hold any of the listed rows, each with its rows."""
        waiting = [(0, rows)]
        while waiting:
            node, rows = waiting.pop()
            if self.feature[node] >= 0:
                right = columns[self.feature[node]].take(rows) > self.cut[node]
                waiting += [(self.right[node], rows[right]), (self.left[node], rows[~right])]
            elif len(rows):
                yield node, rows


def draws(block: int, n: int, tree: int, s: Settings) -> np.ndarray:
    """How often a tree draws each of the ``n`` rows of a block."""
    return DRAWS[np.random.default_rng((s.seed, tree, block)).integers(0, 1 << 16, n, np.uint16)]


def tried_features(tree: int, node: int, s: Settings) -> np.ndarray:
    return np.random.default_rng((s.seed, tree, node, 1)).permutation(len(s.edges))[:s.tried]


def packed_trees(nodes: DataFrame) -> dict[str, np.ndarray]:
    """The nodes of all trees in flat arrays; children are positions in these arrays and ``roots`` starts each tree.

    Node numbers run from 0 without gaps within each tree.
    """
    table = nodes.orderBy("tree", "node").toArrow()
    column = {name: table.column(name).to_numpy() for name in table.column_names}
    roots = np.flatnonzero(column["node"] == 0)
    start = np.repeat(roots, np.diff(np.append(roots, len(table)))).astype(np.int32)
    kept = {name: column[name] for name in ("threshold", "no", "yes", "share") if name in column}
    return {"roots": roots, "left": column["left"] + start, "right": column["right"] + start,
            "feature": column["feature"].astype(np.int16), **kept}


def forest_scores(trees: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """Mean share of the positive class in the leaves that each row reaches; ``values`` has a line per feature, with NaN where missing."""
    n, flat, votes = values.shape[1], values.ravel(), np.zeros((2, values.shape[1]))
    for root in trees["roots"]:
        leaf = np.full(n, root)
        rows, at = np.arange(n), leaf
        while True:
            feature = trees["feature"].take(at)
            inner = np.flatnonzero(feature >= 0)
            if len(inner) < len(at):
                leaf[rows] = at
                rows, at, feature = rows.take(inner), at.take(inner), feature.take(inner)
            if not len(rows):
                break
            below = flat.take(feature * np.int64(n) + rows) <= trees["threshold"].take(at)
            at = np.where(below, trees["left"].take(at), trees["right"].take(at))
        no, yes = trees["no"].take(leaf), trees["yes"].take(leaf)
        votes += np.stack([no, yes]) / (no + yes)
    return votes[1] / votes.sum(axis=0)
