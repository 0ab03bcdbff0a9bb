"""Suffix trees of sequences of numbers, and how far two of their suffixes agree.

Built by Ukkonen's algorithm in one pass from left to right.  A tour of the tree
then lists the suffixes in order, with the depth of the branching between each two
neighbours.  The lowest common ancestor of any two suffixes is the shallowest
branching between them, which a table of range minima gives in constant time.
"""

from __future__ import annotations

import numpy as np

_END = -1  # ends the sequence, and sorts before all of it


class SuffixTree:
    """The suffixes of ``sequence``, a list of numbers from 0."""

    def __init__(self, sequence: list[int]):
        self.size = len(sequence)
        self.text = [*sequence, _END]
        self.start, self.end = [0], [0]  # the edge that leads to each node
        self.children: list[dict[int, int] | None] = [{}]  # None: a leaf
        self._build()
        order, depths = self._tour(1)
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[order] = np.arange(self.size + 1)
        self._minima = [np.array(depths, np.int32)]
        while 2 << (len(self._minima) - 1) <= self.size + 1:
            last, step = self._minima[-1], 1 << (len(self._minima) - 1)
            self._minima.append(np.minimum(last[:-step], last[step:]))

    def _node(self, start: int, end: int, children: dict[int, int] | None) -> int:
        self.start.append(start)
        self.end.append(end)
        self.children.append(children)
        return len(self.start) - 1

    def _build(self) -> None:
        text, start, end, children = self.text, self.start, self.end, self.children
        links: dict[int, int] = {}
        # the longest suffix not yet in the tree ends ``length`` numbers below node ``at``, on the edge of text[edge]
        at = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                below = children[at].get(text[edge])
                if below is None:
                    children[at][text[edge]] = self._node(i, len(text), None)
                    if unlinked:
                        links[unlinked] = at
                        unlinked = 0
                else:
                    span = end[below] - start[below]
                    if length >= span:
                        at, edge, length = below, edge + span, length - span
                        continue
                    middle = start[below] + length
                    if text[middle] == symbol:
                        if unlinked:
                            links[unlinked] = at
                        length += 1
                        break
                    branching = self._node(start[below], middle, {text[middle]: below})
                    children[at][text[edge]] = branching
                    start[below] = middle
                    children[branching][symbol] = self._node(i, len(text), None)
                    if unlinked:
                        links[unlinked] = branching
                    unlinked = branching
                waiting -= 1
                if at:
                    at = links.get(at, 0)
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def _tour(self, sign: int) -> tuple[list[int], list[int]]:
        """The suffixes from left to right, and the depth of the branching before each.

        With ``sign`` -1, larger numbers come first; a suffix always comes before its extensions.
        """
        order, depths, size = [], [], len(self.text)
        start, end, children = self.start, self.end, self.children
        stack = [(0, 0, 0)]
        while stack:
            node, depth, branching = stack.pop()
            below = children[node]
            if below is None:
                order.append(size - depth)
                depths.append(branching)
                continue
            symbols = sorted(below, reverse=sign > 0)
            if sign < 0 and _END in below:  # sorted upwards, it stands first but must be popped first
                symbols.append(symbols.pop(0))
            first = symbols.pop()
            for symbol in symbols:
                child = below[symbol]
                stack.append((child, depth + end[child] - start[child], depth))
            child = below[first]
            stack.append((child, depth + end[child] - start[child], branching))
        return order, depths

    def downward_rank(self) -> np.ndarray:
        """Each suffix's rank where larger numbers sort first."""
        rank = np.empty(self.size + 1, np.int64)
        rank[self._tour(-1)[0]] = np.arange(self.size + 1)
        return rank

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at two different places share, for each pair of places."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self._minima[k][low[here]], self._minima[k][high[here] - (1 << int(k))])
        return found
