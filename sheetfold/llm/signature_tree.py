"""Signature trees over token sets, joined by a dual traversal that prunes by possible overlap.

A leaf holds one set. Every node holds the OR of the bitmaps below it, the smallest and largest
set size, and the most tokens that any set below hides behind shared bits. Two nodes can only
contain a linked pair if the largest overlap these allow reaches the overlap that the threshold
asks for. Node pairs whose sets are all connected already are skipped too, so a large group of
near copies costs about one comparison per set rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8


def linked(shared: int, a: int, b: int, percent: int) -> bool:
    """Whether sets of sizes a and b with ``shared`` common tokens reach the Jaccard threshold."""
    return 100 * shared >= percent * (a + b - shared)


class _Groups:
    """Disjoint groups of positions (union-find)."""

    def __init__(self, labels: np.ndarray):
        _, first, group = np.unique(labels, return_index=True, return_inverse=True)
        self.up = first[group].tolist()

    def root(self, k: int) -> int:
        while self.up[k] != k:
            self.up[k] = self.up[self.up[k]]
            k = self.up[k]
        return k

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)


class _Node:
    __slots__ = ("bits", "low", "high", "hidden", "children", "position", "single")

    def __init__(self, bits, low, high, hidden, children=(), position=-1):
        self.bits, self.low, self.high, self.hidden = bits, low, high, hidden
        self.children, self.position, self.single = children, position, not children


def _leaf(tokens: np.ndarray, position: int, n_bits: int) -> _Node:
    bits = np.zeros(n_bits, dtype=bool)
    bits[tokens & np.uint64(n_bits - 1)] = True
    packed = np.packbits(bits).view(np.uint64)
    n = len(tokens)
    return _Node(packed, n, n, n - int(np.bitwise_count(packed).sum()), position=position)


def _build(sets: list[np.ndarray]) -> _Node:
    n_bits = max(64, 1 << int(2 * max(map(len, sets))).bit_length())
    # Sets with the same smallest token tend to be similar; neighbours share a parent.
    order = sorted(range(len(sets)), key=lambda k: (int(sets[k][0]), len(sets[k])))
    level = [_leaf(sets[k], k, n_bits) for k in order]
    while len(level) > 1:
        level = [_Node(np.bitwise_or.reduce([x.bits for x in part]), min(x.low for x in part),
                       max(x.high for x in part), max(x.hidden for x in part), part)
                 for part in (level[k:k + FANOUT] for k in range(0, len(level), FANOUT))]
    return level[0]


def spanning_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect every two sets which a chain of Jaccard links connects.

    ``sets`` are sorted arrays of distinct tokens, none empty. Sets with equal ``labels`` are
    known to be connected. Yields pairs of positions.

    There is a tree for each range of sizes in which links are possible, so that bitmaps suit their sets. Any
    two linked sets are in one of these ranges, and a set is in two of them at most.
    """
    groups = _Groups(labels)
    sizes = np.array([len(s) for s in sets], np.int64)
    by_size = np.argsort(sizes, kind="stable")
    ordered, at = sizes[by_size], 0
    while at < len(sets):
        # Sets of up to the size that the smallest one can link with, and those that these can link with.
        reach = ordered[at] * 100 // percent
        middle = np.searchsorted(ordered, reach, "right")
        above = np.searchsorted(ordered, (reach + 1) * 100 // percent, "right") if middle < len(sets) else middle
        positions = by_size[at:above]
        for a, b in _range_links([sets[k] for k in positions], [groups.root(k) for k in positions], percent):
            low, high = int(positions[a]), int(positions[b])
            groups.join(low, high)
            yield low, high
        at = middle


def _range_links(sets: list[np.ndarray], labels: list[int], percent: int) -> Iterator[tuple[int, int]]:
    if len(sets) < 2:
        return
    groups = _Groups(np.array(labels))

    def group_of(node: _Node) -> int:
        """The group that holds every set below the node, or -1; one group stays one."""
        if not node.children:
            return groups.root(node.position)
        if not node.single:
            roots = {group_of(x) for x in node.children}
            node.single = len(roots) == 1 and -1 not in roots
            if not node.single:
                return -1
        while node.children:
            node = node.children[0]
        return groups.root(node.position)

    pending = [(root := _build(sets), root)]
    while pending:
        x, y = pending.pop()
        if (one := group_of(x)) >= 0 and one == group_of(y):
            continue
        if x is not y:
            most = min(x.high, y.high, int(np.bitwise_count(x.bits & y.bits).sum()) + min(x.hidden, y.hidden))
            if not linked(most, max(x.low, most), max(y.low, most), percent):
                continue
        if not x.children and not y.children:
            a, b = sets[x.position], sets[y.position]
            shared = len(a) + len(b) - len(np.union1d(a, b))
            if linked(shared, len(a), len(b), percent):
                groups.join(x.position, y.position)
                yield x.position, y.position
        elif x is y:
            n = len(x.children)
            # The last pushed is taken first: each child with itself, then neighbours.
            pending += [(x.children[i], x.children[i + d]) for d in range(n - 1, -1, -1) for i in range(n - d)]
        elif not y.children or x.children and x.high - x.low >= y.high - y.low:
            pending += [(child, y) for child in x.children]
        else:
            pending += [(x, child) for child in y.children]
