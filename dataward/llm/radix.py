"""An adaptive radix tree over byte strings.

A node keeps the bytes that all keys below it share, and its children by their next
byte.  Few children stand in a short sorted row, up to 48 behind an index of 256
small numbers, more in a row of 256; a node moves to the next layout when it is full.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from typing import Any

_SMALL, _INDEXED = 16, 48


class RadixNode:
    __slots__ = ("children", "index", "path", "value")

    def __init__(self, path: bytes, value: Any = None):
        self.path, self.value = path, value
        self.index: bytearray | None = bytearray()  # sorted first bytes; places from 1 on; None: a child per byte
        self.children: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            place = self.index[byte]
            return self.children[place - 1] if place else None
        place = self.index.find(byte)
        return self.children[place] if place >= 0 else None

    def put(self, node: RadixNode) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte, index = node.path[0], self.index
        if index is None:
            self.children[byte] = node
        elif len(index) == 256:
            if index[byte]:
                self.children[index[byte] - 1] = node
            elif len(self.children) < _INDEXED:
                self.children.append(node)
                index[byte] = len(self.children)
            else:
                self.children = [self.children[place - 1] if place else None for place in index]
                self.index = None
                self.children[byte] = node
        elif (place := index.find(byte)) >= 0:
            self.children[place] = node
        elif len(index) < _SMALL:
            place = bisect(index, byte)
            index.insert(place, byte)
            self.children.insert(place, node)
        else:
            self.index = bytearray(256)
            for place, known in enumerate(index, 1):
                self.index[known] = place
            self.put(node)

    def __iter__(self) -> Iterator[RadixNode]:
        """The children by their first byte."""
        if self.index is not None and len(self.index) == 256:
            return (self.children[place - 1] for place in self.index if place)
        return (node for node in self.children if node)


class RadixTree:
    def __init__(self):
        self.root = RadixNode(b"")

    def insert(self, key: bytes, value: Any) -> None:
        node, parent, at = self.root, None, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                shared = _shared(path, key, at)
                upper = RadixNode(path[:shared])
                node.path = path[shared:]
                upper.put(node)
                parent.put(upper)  # the root has an empty path and is never split
                node, path = upper, upper.path
            at += len(path)
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.put(RadixNode(key[at:], value))
                return
            node, parent = below, node


def _shared(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``path`` agree with ``key`` from ``at`` on."""
    low, high = 0, min(len(path), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(path[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low
