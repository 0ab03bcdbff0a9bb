"""Packing of documents into training sequences of lexically related text.

Documents are dealt into shards of related vocabulary.  Each shard holds a BM25
inverted index of its documents' token ids, weighted by document frequencies over
the whole corpus: one matrix of weights for the terms that many of them have, lists of
holders for the others.  A seed document's window is filled with its best neighbours
that are still unused; the last one is cut where the window ends, and its rest
is the next seed.  So only a shard's last tokens do not fill a window; they go to
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataward.llm.staging import staged
from dataward.llm.tokens import encoder
from dataward.llm.words import mix

WINDOW = 2048
SHARD_TOKENS = 4_000_000
SEEDS = 32  # windows whose neighbours are searched at once

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, its ids' checksum, and its place in a sequence.

    A null or empty text is one end id.  Repeated rows are packed repeatedly, rows
    without an id like all others.  Each id lies in exactly one piece.
    """
    draws = [(mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(k << 32)) >> np.uint64(1)).astype(np.int64)
             for k in (1, 2)]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(tokenizer).encode(batch["text"])
            every = np.frombuffer(b"".join(ids), np.uint32)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            firsts = np.cumsum(sizes) - sizes
            # texts with much the same vocabulary mostly have the same smallest hashes
            kin = [np.minimum.reduceat(draw[every], firsts) if len(ids) else firsts for draw in draws]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x.astype(np.uint16).tobytes() for x in np.split(every, firsts[1:])]
                                           if len(ids) else [], pa.binary()), *map(pa.array, kin)],
                ["doc_id", "ids", "kin_a", "kin_b"])

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = np.zeros(1 << 16, np.int64), 0
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                found[np.unique(np.frombuffer(ids, np.uint16))] += 1
                size += len(ids) // 2
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used.tolist()]), pa.array([size, *found[used].tolist()])],
                                         ["id", "count"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ids = staged(texts.mapInArrow(tokens, "doc_id long, ids binary, kin_a long, kin_b long"), "packing-ids")
    counts = dict(ids.select("ids").mapInArrow(holders, "id long, count long").groupBy("id").agg(F.sum("count"))
                  .collect())  # as long as the vocabulary
    total = counts.pop(-1, 0)
    n_docs = counts.get(1, 0)  # every document has an end id
    rarity = np.zeros(1 << 16, np.float32)
    for symbol, n in counts.items():
        rarity[symbol] = np.log1p((n_docs - n + 0.5) / (n + 0.5))
    mean_length = total / max(1, n_docs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, data in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                held.append((doc, np.frombuffer(data, np.uint16)))
                size += len(data) // 2
                if size >= 2 * shard_tokens:  # a task that got more than its share makes several shards
                    shard = _Shard(held, rarity, mean_length, window, sequence)
                    yield shard.pack()
                    sequence, held, size = shard.sequence, [], 0
        if held:
            yield _Shard(held, rarity, mean_length, window, sequence).pack()

    order = ["kin_a", "kin_b", "doc_id"]
    return (ids.repartitionByRange(max(1, -(-total // shard_tokens)), *order).sortWithinPartitions(*order)
            .select("doc_id", "ids").mapInArrow(pack, PIECES))


class _Shard:
    """Related documents, their index, and the sequences made of them so far."""

    def __init__(self, docs: list[tuple[int, np.ndarray]], rarity: np.ndarray, mean_length: float, window: int,
                 sequence: int):
        self.docs, self.window, self.sequence = docs, window, sequence
        self.rows: list[tuple] = []
        self.at = np.array([len(x) // window * window for _, x in docs])  # whole windows stand alone
        self.left = np.array([len(x) for _, x in docs]) - self.at
        terms, holders, weights = [], [], []
        for k, (_, ids) in enumerate(docs):
            found, times = np.unique(ids, return_counts=True)
            terms.append(found)
            holders.append(np.full(len(found), k, np.int32))
            weights.append(times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(ids) / mean_length)))
        self.terms = terms
        every = np.concatenate(terms)
        order = np.argsort(every, kind="stable")
        self.holders = np.concatenate(holders)[order]
        self.weights = (np.concatenate(weights) * rarity[every])[order].astype(np.float32)
        self.first = np.searchsorted(every[order], np.arange((1 << 16) + 1))
        common = np.flatnonzero(8 * np.diff(self.first) > len(docs))
        self.row = np.full(1 << 16, -1)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(docs)), np.float32)
        for row, term in enumerate(common.tolist()):
            span = slice(self.first[term], self.first[term + 1])
            self.matrix[row, self.holders[span]] = self.weights[span]

    def scores(self, seeds: list[int]) -> np.ndarray:
        """The BM25 score of every document for all terms of each seed."""
        asked = np.zeros((len(seeds), len(self.matrix)), np.float32)
        for k, seed in enumerate(seeds):
            rows = self.row[self.terms[seed]]
            asked[k, rows[rows >= 0]] = 1
        found = asked @ self.matrix
        for k, seed in enumerate(seeds):
            rare = self.terms[seed][self.row[self.terms[seed]] < 0].astype(np.int64)
            spans = self.first[rare + 1] - self.first[rare]
            ends = np.cumsum(spans)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[rare] - ends + spans, spans)
            found[k] += np.bincount(self.holders[at], self.weights[at], len(self.docs)).astype(np.float32)
        return found

    def best_first(self, scores: np.ndarray) -> Iterator[int]:
        """Documents with a score and tokens left, the best first; few are asked for, so few are sorted at first."""
        found = np.flatnonzero((self.left > 0) & (scores > 0))
        least = np.partition(scores[found], -SEEDS)[-SEEDS] if len(found) > SEEDS else 0
        for some in (found[scores[found] >= least], found[scores[found] < least]):
            yield from some[np.argsort(-scores[some], kind="stable")].tolist()

    def put(self, k: int, start: int, length: int, offset: int) -> None:
        doc, ids = self.docs[k]
        crc = zlib.crc32(ids[start:start + length].astype("<u4").tobytes())
        self.rows.append((doc, start, length, crc, len(ids), self.sequence, offset))

    def _next(self, docs: Iterator[int]) -> int | None:
        return next((k for k in docs if self.left[k]), None)

    def pack(self) -> pa.RecordBatch:
        for k, whole in enumerate(self.at.tolist()):
            for start in range(0, whole, self.window):
                self.put(k, start, self.window, 0)
                self.sequence += 1
        rest = int(self.left.sum())
        seeds: deque[int] = deque()  # cut documents, whose rests begin windows, then whole ones
        fresh = iter(range(len(self.docs)))
        while rest:
            seeds = deque(k for k in seeds if self.left[k])
            while len(seeds) < min(SEEDS, -(-rest // self.window)) and (k := self._next(fresh)) is not None:
                seeds.append(k)
            wave = [seeds.popleft() for _ in range(min(SEEDS, len(seeds)))]
            for place, scores in enumerate(self.scores(wave)):
                if not self.left[wave[place]]:  # went into an earlier window
                    continue
                # the last tokens of a shard fill sequences of falling powers of two
                room = self.window if rest >= self.window else 1 << (rest.bit_length() - 1)
                rest -= room
                near, others, offset, k = self.best_first(scores), [*wave[place + 1:], *seeds], 0, wave[place]
                while room:
                    length = min(room, int(self.left[k]))
                    self.put(k, int(self.at[k]), length, offset)
                    self.at[k] += length
                    self.left[k] -= length
                    offset, room = offset + length, room - length
                    if self.left[k]:
                        seeds.append(k)
                    elif room:
                        k = next(near, None)
                        if k is None:  # nothing related is left
                            k = self._next(chain(others, fresh))
                self.sequence += 1
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                          [x.split()[0] for x in PIECES.split(", ")])
