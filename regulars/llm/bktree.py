"""Burkhard-Keller trees over 64-bit fingerprints, many at a time.

A tree's node keeps its children by their integer Hamming distance to it. All
fingerprints below the child at distance e lie e bits from the parent; whatever
lies within r bits of a query that is d bits from the parent is therefore below a
child with d - r <= e <= d + r, and a search follows only those edges. Building and
searching go level by level for all trees of a forest together, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: A search takes queries together whose trees have about this many nodes in sum.
TOGETHER = 2_000_000


class Forest(NamedTuple):
    prints: np.ndarray
    root: np.ndarray  # by tree
    edge: np.ndarray  # bits between a node and its parent
    child: np.ndarray  # nodes in the order of their parents
    first: np.ndarray  # a node's children are child[first[node]:first[node + 1]]
    size: np.ndarray  # by tree


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def plant(prints: np.ndarray, tree: np.ndarray, trees: int) -> Forest:
    """Trees 0 to ``trees`` - 1 over ``prints`` (uint64); ``tree`` has the tree of each."""
    n = len(prints)
    parent, edge, root = np.full(n, -1), np.zeros(n, np.int64), np.full(trees, -1)
    left, group, above, bits = np.arange(n), tree, parent, edge
    while len(left):
        order = np.argsort(group, kind="stable")
        left, group, above, bits = left[order], group[order], above[order], bits[order]
        new = np.r_[True, group[1:] != group[:-1]]
        heads, node = left[new], left[new][np.cumsum(new) - 1]
        if above[0] < 0:
            root[group[new]] = heads
        parent[heads], edge[heads] = above[new], bits[new]
        left, above = left[~new], node[~new]
        bits = distance(prints[left], prints[above])
        group = above * 65 + bits
    child = np.argsort(parent, kind="stable")
    return Forest(prints, root, edge, child, np.searchsorted(parent[child], np.arange(n + 1)),
                  np.bincount(tree, minlength=trees))


def search(forest: Forest, queries: np.ndarray, tree: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) at most ``radius`` bits apart, each query in its own ``tree``, in blocks."""
    block = np.cumsum(forest.size[tree]) // TOGETHER
    for part in np.split(np.arange(len(queries)), np.flatnonzero(np.diff(block)) + 1):
        query, node = part, forest.root[tree[part]]
        query, node = query[node >= 0], node[node >= 0]
        while len(query):
            bits = distance(queries[query], forest.prints[node])
            near = bits <= radius
            if near.any():
                yield query[near], node[near]
            start, count = forest.first[node], forest.first[node + 1] - forest.first[node]
            begin = np.cumsum(count) - count
            node = forest.child[np.repeat(start - begin, count) + np.arange(count.sum())]
            query, bits = np.repeat(query, count), np.repeat(bits, count)
            follow = np.abs(forest.edge[node] - bits) <= radius
            query, node = query[follow], node[follow]


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest item of its set) after the sets of ``a`` and ``b`` are joined pair by pair."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
