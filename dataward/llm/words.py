"""Words and word shingles of whole texts as 64-bit hashes, computed batch-wise with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts come as Arrow string columns and are worked on
in slices of bounded size, so one very long text costs memory for itself alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random value per byte; A-Z share those of a-z, and white space counts nothing."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACE] = 0
    return values


_VALUES = _byte_values()


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` holding about ``limit`` bytes each, one row at least."""
    ends = np.cumsum(byte_lengths(texts))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and each text's number of words (a null text has none).

    The letters A-Z hash like a-z.
    """
    counts = np.zeros(len(texts), np.int64)
    lengths = byte_lengths(texts)
    if not lengths.sum():
        return np.empty(0, np.uint64), counts
    data = np.frombuffer(b"\n".join(x or b"" for x in texts.cast(pa.binary()).to_pylist()) + b"\n", np.uint8)
    first = np.concatenate([[0], np.cumsum(lengths + 1)])  # a line feed ends each text
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    spans = np.diff(np.concatenate([starts, [len(data)]]))
    place = np.arange(starts[0], len(data), dtype=np.int64) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(int(spans.max()), _BASE | np.uint64(1)))
    hashes = np.add.reduceat(_VALUES[data[starts[0]:]] * powers[place], starts - starts[0])
    counts = np.diff(np.searchsorted(starts, first))
    return mix(hashes), counts


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, as sorted hashes.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    hashes, counts = word_hashes(texts)
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    factor = _BASE
    for k in range(words):
        factor = np.uint64(int(factor) * 0xD1342543DE82EF95 % 2**64)
        rolled[:max(0, n - k)] += hashes[k:] * factor
    rolled = mix(rolled)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= words:
            found = np.sort(rolled[at:at + count - words + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif count:
            order = mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(count << 32))
            sets.append(mix((hashes[at:at + count] * order).sum(keepdims=True)))
        else:
            sets.append(np.empty(0, np.uint64))
        at += count
    return sets
