"""Links between 64-bit fingerprints that differ in few bits, by a self-join of binary tries.

Fingerprints in ascending order are a trie: those that agree in their first bits stand side by side, and a node
is a range of them. The join walks down pairs of nodes together. A pair of children on different sides adds one
differing bit, and a pair with too many is dropped with all that lies below. Many pairs take each step at once.
"""

from __future__ import annotations

import numpy as np

BITS = 64
#: Node pairs with so many pairs of fingerprints below them are compared one by one.
LEAF_PAIRS = 100
#: Node pairs that are walked down at a time, which bounds memory.
FRONT = 1 << 15


class _Forest:
    """Sets of linked numbers, each known by its smallest member."""

    def __init__(self, n: int) -> None:
        self.roots = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.roots[a], self.roots[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (self.roots != (above := self.roots[self.roots])).any():
                self.roots = above


def _pairs_below(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places below the node pairs, whose rows are begin and end of one node and of the other."""
    a, a_end, b, b_end = nodes[:4]
    width, n = b_end - b, (a_end - a) * (b_end - b)
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    width = np.repeat(width, n)
    return np.repeat(a, n) + k // width, np.repeat(b, n) + k % width


def _children(nodes: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The pairs of children of node pairs; ones counts the places before each one that have the next bit set."""
    a, a_end, b, b_end, differing = nodes
    a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
    apart = a != b  # a node paired with itself has its two children as a pair once
    return np.concatenate(
        [
            np.stack([a, a_cut, b, b_cut, differing]),
            np.stack([a_cut, a_end, b_cut, b_end, differing]),
            np.stack([a, a_cut, b_cut, b_end, differing + 1]),
            np.stack([a_cut, a_end, b, b_cut, differing + 1])[:, apart],
        ],
        axis=1,
    )


def first_linked(buckets: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints in ascending order, and for each the place of the first one that it reaches.

    Fingerprints (unsigned) of a bucket are linked if they differ in at most ``most`` bits. One may be in several
    buckets, but only once in each.
    """
    order = np.lexsort((prints, buckets))
    buckets, prints = buckets[order], prints[order]
    known, number = np.unique(prints, return_inverse=True)
    forest = _Forest(len(known))
    begin = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(buckets) else np.zeros(0, np.int64)
    end = np.r_[begin[1:], len(buckets)] if len(buckets) else begin
    top = np.stack([begin, end, begin, end, np.zeros_like(begin)])
    ones: dict[int, np.ndarray] = {}
    # Close fingerprints first: they join most of a large group, and a pair of nodes that are one group already
    # has nothing to add.
    for budget in sorted({min(1, most), most}):
        waiting = [(BITS, top)]
        while waiting:
            bit, nodes = waiting.pop()
            if nodes.shape[1] > FRONT:
                waiting += [(bit, nodes[:, FRONT:]), (bit, nodes[:, :FRONT])]
                continue
            a, a_end, b, b_end, differing = nodes
            left = (a < a_end) & (b < b_end) & (differing <= budget) & ((a != b) | (a_end - a > 1))
            nodes = nodes[:, left]
            if not nodes.shape[1]:
                continue
            groups = forest.roots[number]
            changes = np.r_[0, np.cumsum(groups[1:] != groups[:-1])]
            a, a_end, b, b_end, _ = nodes
            joined = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (groups[a] == groups[b])
            nodes = nodes[:, ~joined]
            few = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= LEAF_PAIRS
            x, y = _pairs_below(nodes[:, few])
            near = np.bitwise_count(prints[x] ^ prints[y]) <= budget
            forest.link(number[x[near]], number[y[near]])
            nodes = nodes[:, ~few]
            if nodes.shape[1]:
                if bit - 1 not in ones:
                    ones[bit - 1] = np.r_[0, np.cumsum((prints >> np.uint64(bit - 1)) & np.uint64(1))].astype(np.int64)
                waiting.append((bit - 1, _children(nodes, ones[bit - 1])))
    return known, forest.roots
