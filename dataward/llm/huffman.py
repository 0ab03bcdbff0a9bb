"""Token files coded with one canonical, length-limited Huffman code.

A token file set is a folder with two Parquet tables:

``codes``   one row per token id in use with its code length; lengths alone fix
            the canonical code.
``blocks``  rows of about ``BLOCK_IDS`` ids in ascending document order: the bits,
            the documents' ids and lengths, and the bit offset of every
            ``CHECKPOINT``-th id.

Every block decodes by itself, and all its checkpoints decode side by side, one
table look-up for each id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.llm.staging import staged
from dataward.llm.tokens import encoder

BLOCK_IDS = 1 << 20
CHECKPOINT = 256
CODE_BITS = 16

_BLOCKS = ("file int, first_in_file long, doc_ids array<long>, n_tokens array<long>, "
           "checkpoints binary, bits binary")


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """The best code length of each symbol with a positive count, none over ``limit`` bits (package-merge)."""
    used = np.flatnonzero(counts > 0)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need more than {limit} bits")
    rising = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[rising].astype(np.float64)
    items, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        every = np.concatenate([leaves, pairs])
        order = np.argsort(every, kind="stable")
        items = every[order]
        is_leaf.append(order < len(leaves))
    take = 2 * len(leaves) - 2
    for level in reversed(is_leaf):
        n = int(level[:take].sum())
        lengths[rising[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that the lengths fix: by length, then by symbol, each one more than the last."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    if len(order):
        longest = int(lengths.max())
        spans = np.uint64(1) << (longest - lengths[order]).astype(np.uint64)
        firsts = np.cumsum(spans) - spans
        codes[order] = firsts >> (longest - lengths[order]).astype(np.uint64)
    return codes


def pack_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` end to end, most significant bit first, and each id's bit offset."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    word = starts >> 6
    free = 64 - (starts & 63) - size
    code = codes[ids]
    packed = np.zeros((int(ends[-1]) >> 6) + 2, np.uint64)
    whole = np.where(free >= 0, code << np.maximum(free, 0).astype(np.uint64),
                     code >> np.maximum(-free, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    packed[word[first]] = np.add.reduceat(whole, first)
    over = np.flatnonzero(free < 0)
    packed[word[over] + 1] += code[over] << (64 + free[over]).astype(np.uint64)
    return packed.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], starts


class Decoder:
    """Looks up the next ``CODE_BITS`` bits to find an id and its length."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(int(lengths.max(initial=1)), 1)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (self.bits - lengths[order])
        self.ids = np.zeros(1 << self.bits, np.uint32)
        self.sizes = np.ones(1 << self.bits, np.int64)
        self.ids[:spans.sum()] = np.repeat(order, spans)
        self.sizes[:spans.sum()] = np.repeat(lengths[order], spans)

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = checkpoints.astype(np.int64)
        found = np.empty((CHECKPOINT, len(at)), np.uint32)
        last, mask = len(window) - 1, (1 << self.bits) - 1
        for row in found:  # one id further from every checkpoint at once
            key = (window[np.minimum(at >> 3, last)] >> (32 - self.bits - (at & 7)).astype(np.uint32)) & mask
            row[:] = self.ids[key]
            at += self.sizes[key]
        return found.T.ravel()[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text with the vocabulary file ``tokenizer`` and write the file set to ``path``.

    A null or empty text holds the end id alone.  Repeated rows are written
    repeatedly; rows without an id come first.
    """
    spark = docs.sparkSession

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_narrow(x) for x in encoder(tokenizer).encode(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            got = np.bincount(_wide(b"".join(batch["ids"].to_pylist())), minlength=len(total))
            got[:len(total)] += total
            total = got
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "count"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ids = staged(texts.mapInArrow(tokens, "doc_id long, ids binary"), "token-ids")
    counted = ids.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count")).collect()
    counts = np.zeros(1 + max((r[0] for r in counted), default=0), np.int64)  # as long as the vocabulary
    for symbol, n in counted:
        counts[symbol] = n
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                held.append(row)
                size += len(row[1]) // 2
                if size >= BLOCK_IDS:
                    yield block(file, done, held)
                    done, held, size = done + size, [], 0
        if held:
            yield block(file, done, held)

    def block(file: int, done: int, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        bits, starts = pack_bits(_wide(b"".join(x for _, x in rows)), lengths, codes)
        return pa.RecordBatch.from_arrays(
            [pa.array([file], pa.int32()), pa.array([done], pa.int64()),
             pa.array([[doc for doc, _ in rows]], pa.list_(pa.int64())),
             pa.array([[len(x) // 2 for _, x in rows]], pa.list_(pa.int64())),
             pa.array([starts[::CHECKPOINT].astype(np.uint32).tobytes()], pa.binary()),
             pa.array([bits], pa.binary())],
            ["file", "first_in_file", "doc_ids", "n_tokens", "checkpoints", "bits"])

    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, bits int") \
        .coalesce(1).write.parquet(f"{path}/codes")
    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(code, _BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def _narrow(ids: bytes) -> bytes:
    """Ids as 16-bit integers; the vocabulary has to fit."""
    wide = np.frombuffer(ids, np.uint32)
    if len(wide) and wide.max() >= 1 << 16:
        raise ValueError("a token id needs more than 16 bits")
    return wide.astype(np.uint16).tobytes()


def _wide(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, np.uint16)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian 32-bit integers)."""
    pairs = spark.read.schema("id long, bits int").parquet(f"{path}/codes").collect()  # as long as the vocabulary
    lengths = np.zeros(1 + max((r.id for r in pairs), default=0), np.int64)
    for r in pairs:
        lengths[r.id] = r.bits

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["n_tokens"], np.int64)
                ids = decoder.decode(row["bits"], np.frombuffer(row["checkpoints"], np.uint32), int(sizes.sum()))
                data, ends = ids.tobytes(), np.cumsum(sizes)
                firsts = ends - sizes
                for a in range(0, len(sizes), 2000):
                    part = slice(a, a + 2000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][part], pa.int64()),
                         pa.array(np.full(len(sizes[part]), row["file"], np.int32)),
                         pa.array(firsts[part] + row["first_in_file"]), pa.array(sizes[part]),
                         pa.array([data[4 * i:4 * j] for i, j in zip(firsts[part].tolist(), ends[part].tolist())],
                                  pa.binary())],
                        ["doc_id", "file", "in_file", "n_tokens", "ids"])

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    files = blocks.groupBy("file").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                                       .alias("size"))
    # a running total over one row per file
    before = files.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"))
    return (blocks.mapInArrow(decode, "doc_id long, file int, in_file long, n_tokens long, ids binary")
            .join(F.broadcast(before), "file")
            .select("doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids"))
