"""Exact near-duplicate classes by Jaccard similarity of word shingles, through a token-group matrix.

Two texts link when their shingle sets are at least ``similarity`` alike; linked
texts form a class.  Nothing is approximate:

1. Copies with equal sets become one representative.
2. Shingles are put into one global order, rare ones first (a fixed-size sketch
   of all shingles tells rare from frequent).  Two linked sets must then share
   ``_SHARED`` shingles among the first few of each, its *leading* shingles.
3. Similar representatives are put into groups by their smallest shingle hash.
   The matrix holds each group's union of leading shingles.
4. A set's overlap with that union bounds its overlap with any member, so it is
   compared only with groups where the bound allows a link.
5. Linked representatives are joined to classes by repeated hooking to the
   smallest neighbour.

A smallest shingle that very many sets have is split by a salt.  All its sets are
first held against one of them; those that link form a class and need not look for
one another again, only for groups that hold another class.  A group task emits links
that connect its classes rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.llm.staging import staged
from dataward.llm.words import shingle_sets, text_slices

SKETCH_CELLS = 1 << 21
SKETCH_PIECES = 64
GROUP_SHINGLES = 300_000
BROADCAST_ROWS = 500_000
_SHARED = 4


def near_duplicate_classes(docs: DataFrame, words: int = 5, similarity: str = "0.8",
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.  A null or empty text, or one of white space, has no shingles and
    links with nothing; a text with fewer than ``words`` words is one shingle.
    Rows repeated under one id fall into one class; a row without an id keeps a
    null ``component_id``.  ``similarity`` is a decimal text, compared exactly.
    """
    spark = docs.sparkSession
    least = Fraction(similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = staged(_leading(texts, _frequencies(texts, words), words, least), "shingle-sets")
    keys = ["set_a", "set_b", "n_shingles"]
    firsts = staged(sets.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*keys)
                    .agg(F.min(F.struct("id", "smallest", "leading")).alias("first"))
                    .select("first.*", *keys), "distinct-sets")
    links = staged(_links(texts, _grouped(firsts), words, least), "similar-sets")
    classes = connected(spark, links)
    found = (firsts.select(*keys, F.col("id").alias("first_id"))
             .join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select(*keys, F.coalesce("component", "first_id").alias("component")))
    return (sets.select("id", *keys).join(found, keys, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How often shingles fall into each cell of a fixed-size sketch, over all texts."""
    width = SKETCH_CELLS // SKETCH_PIECES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_CELLS, np.uint32)
        for batch in batches:
            for start, stop in text_slices(batch["text"], 8 << 20):
                part = batch["text"].slice(start, stop - start)
                found = [x for a, b in text_slices(part) for x in shingle_sets(part.slice(a, b - a), words)]
                cells = np.concatenate([np.empty(0, np.uint64), *found]) % np.uint64(SKETCH_CELLS)
                total += np.bincount(cells.astype(np.int64), minlength=SKETCH_CELLS).astype(np.uint32)
        yield from _pieces({k: total[k * width:(k + 1) * width] for k in range(SKETCH_PIECES)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                got = np.frombuffer(pa.decompress(counts, 4 * width, "zstd"), np.uint32)
                totals[piece] = totals[piece] + got if piece in totals else got
        yield from _pieces(totals)

    schema = "piece int, counts binary"
    sums = (texts.select("text").mapInArrow(count, schema)
            .repartition(SKETCH_PIECES // 4, "piece").mapInArrow(add, schema))
    result = np.zeros(SKETCH_CELLS, np.uint32)
    for row in sums.collect():  # SKETCH_PIECES rows at any size of the input
        got = np.frombuffer(pa.decompress(bytes(row.counts), 4 * width, "zstd"), np.uint32)
        result[row.piece * width:(row.piece + 1) * width] = got
    return result


def _pieces(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(packed, pa.binary())],
                                     ["piece", "counts"])


def _leading(texts: DataFrame, frequencies: np.ndarray, words: int, least: Fraction) -> DataFrame:
    """Per text, the key and size of its shingle set and its leading shingles in the global order."""
    usual = max(1.0, float(frequencies.mean()))
    # 0 for cells that hold no more than chance puts there, then one level per doubling
    levels = np.log2(np.maximum(frequencies / (1.5 * usual + 32), 0.5)) + 1
    shared = texts.sparkSession.sparkContext.broadcast(levels.astype(np.uint8))  # SKETCH_CELLS bytes
    need = _need_shared(least)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = shared.value
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                rows = []
                for found in shingle_sets(batch["text"].slice(start, stop - start), words):
                    n = len(found)
                    if not n:
                        rows.append((0, 0, 0, 0, []))
                        continue
                    ranks = level[found % np.uint64(SKETCH_CELLS)].astype(np.uint64) << np.uint64(56)
                    ranks |= found >> np.uint64(8)
                    k = min(n, n - _least_overlap(n, least) + need)
                    first = np.partition(ranks, k - 1)[:k] if k < n else ranks
                    swirl = found * (found | np.uint64(1))
                    rows.append((n, found.sum().astype(np.int64), np.bitwise_xor.reduce(swirl).astype(np.int64),
                                 found[0].astype(np.int64), first.astype(np.int64)))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, stop - start), *(pa.array(x, pa.int64()) for x in columns[:4]),
                     pa.array(columns[4], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_a", "set_b", "smallest", "leading"])

    return texts.mapInArrow(lead, "id long, n_shingles long, set_a long, set_b long, smallest long, "
                                  "leading array<long>")


def _least_overlap(n: int, least: Fraction) -> int:
    """The fewest shingles that a set of ``n`` shares with any set linked to it."""
    return -(-n * least.numerator // least.denominator)


def _need_shared(least: Fraction) -> int:
    """How many leading shingles two different linked sets always share.

    The smallest set with a linked set other than itself has s / (1 - s)
    shingles, so no more than that can be asked for.
    """
    return max(1, min(_SHARED, int(least / (1 - least)))) if least < 1 else 1


def _grouped(firsts: DataFrame) -> DataFrame:
    """Representatives with their groups of about ``GROUP_SHINGLES``, and the ``pivot`` of a split smallest shingle."""
    crowded = staged(firsts.groupBy("smallest").agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("salts"), F.min("id").alias("pivot"))
        .where("salts > 1"), "crowded-shingles")
    if crowded.count() <= BROADCAST_ROWS:  # so that no task gets all sets of one shingle
        crowded = F.broadcast(crowded)
    salt = F.coalesce(F.pmod(F.xxhash64("id"), "salts"), F.lit(0))
    return staged(firsts.join(crowded, "smallest", "left")
                  .select("id", "n_shingles", "leading", F.xxhash64("smallest", salt).alias("group"), "pivot"), "set-groups")


def _links(texts: DataFrame, sets: DataFrame, words: int, least: Fraction) -> DataFrame:
    """Links (id, other) that connect all linked representatives."""
    near = staged(_pivot_links(texts, sets, words, least), "pivot-links")
    classes = connected(texts.sparkSession, near).withColumnRenamed("component", "class")
    sets = staged(sets.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id")), "set-classes")
    return near.unionByName(_compared(_open_groups(sets, least), texts, words, least))


def _pivot_links(texts: DataFrame, sets: DataFrame, words: int, least: Fraction) -> DataFrame:
    """Links of the sets under a split smallest shingle with one of them; each group task holds that one."""
    split = sets.where("pivot IS NOT NULL")
    pivots = split.select(F.col("pivot").alias("id"), "group", F.lit(0).alias("asks")).distinct()
    asking = split.where("id != pivot").select("id", "group", F.lit(1).alias("asks"))
    return _compared(pivots.unionByName(asking), texts, words, least)


def _open_groups(sets: DataFrame, least: Fraction) -> DataFrame:
    """(id, group, asks): the members of groups that may hold links, and the sets that ask them."""
    need = _need_shared(least)
    tokens = sets.select("id", "group", "class", "n_shingles", F.explode("leading").alias("token")).repartition("token")
    in_two = tokens.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")) \
        .where("low < high").select("token")
    common = staged(tokens.join(in_two, "token", "left_semi"), "common-shingles")
    matrix = common.groupBy("token", F.col("group").alias("other_group")).agg(
        F.min("class").alias("low"), F.max("class").alias("high"),
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"))
    sizes = (F.col("largest") * least.denominator >= F.col("n_shingles") * least.numerator) & \
        (F.col("n_shingles") * least.denominator >= F.col("smallest") * least.numerator)
    # a link is found from either end, so each set asks only its own and later groups
    others = (F.col("group") <= F.col("other_group")) & ((F.col("low") != F.col("class")) |
                                                         (F.col("high") != F.col("class")))
    open_groups = (common.join(matrix, "token").where(sizes & others)
                   .groupBy("id", "group", "other_group").count().where(F.col("count") >= need))
    open_groups = staged(open_groups.select("id", "group", "other_group"), "open-groups")
    members = (sets.select("id", "group").join(open_groups.select(F.col("other_group").alias("group")).distinct(),
                                               "group", "left_semi")
               .select("id", "group", F.lit(0).alias("asks")))
    asking = open_groups.where(F.col("group") != F.col("other_group")).select(
        "id", F.col("other_group").alias("group"), F.lit(1).alias("asks"))
    return members.unionByName(asking)


def _compared(rows: DataFrame, texts: DataFrame, words: int, least: Fraction) -> DataFrame:
    """Links within each group, and from the sets that ask it to its classes."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, None
        for batch in batches:
            out: list[tuple[int, int]] = []
            ids, groups, asks = (batch[c].to_pylist() for c in ("id", "group", "asks"))
            for start, stop in text_slices(batch["text"]):
                found = shingle_sets(batch["text"].slice(start, stop - start), words)
                for i, shingles in zip(range(start, stop), found, strict=True):
                    if groups[i] != group:
                        if members:
                            out += members.close()
                        group, members = groups[i], _Members(least)
                    if asks[i]:
                        out += members.close()
                        out += members.links(ids[i], shingles)
                    else:
                        members.add(ids[i], shingles)
            yield _pairs(out)
        if members:
            yield _pairs(members.close())

    return (rows.join(texts, "id").repartition("group").sortWithinPartitions("group", "asks", "id")
            .select("id", "group", "asks", "text").mapInArrow(compare, "id long, other long"))


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["id", "other"])


class _Members:
    """The sets of one group, and which of them are already linked."""

    def __init__(self, least: Fraction):
        self.least, self.ids, self.sets, self.closed = least, [], [], False

    def add(self, doc: int, shingles: np.ndarray) -> None:
        if not (self.ids and self.ids[-1] == doc and np.array_equal(self.sets[-1], shingles)):  # a repeated row
            self.ids.append(doc)
            self.sets.append(shingles)

    def close(self) -> list[tuple[int, int]]:
        """Link the members among themselves; each class gets a chain of links."""
        if self.closed:
            return []
        self.closed = True
        self.sizes = np.array([len(x) for x in self.sets], np.int64)
        every = np.concatenate([np.empty(0, np.uint64), *self.sets])
        order = np.argsort(every, kind="stable")
        self.tokens, self.first = np.unique(every[order], return_index=True)
        self.first = np.append(self.first, len(every))
        self.holder = np.repeat(np.arange(len(self.sets)), self.sizes)[order]
        self.label = np.arange(len(self.sets))
        links = []
        for i, shingles in enumerate(self.sets):
            for j in self._apart(shingles, self.label[i]):
                if self.label[i] != self.label[j]:
                    links.append((self.ids[i], self.ids[j]))
                    self.label[self.label == self.label[j]] = self.label[i]
        return links

    def links(self, doc: int, shingles: np.ndarray) -> list[tuple[int, int]]:
        """Links of another set, one for each class among the members."""
        linked = self._apart(shingles, -1)
        return [(doc, self.ids[linked[k]]) for k in np.unique(self.label[linked], return_index=True)[1]]

    def _apart(self, shingles: np.ndarray, own: int) -> np.ndarray:
        """The members linked to a set, without those of class ``own``."""
        if (self.label == own).all():
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.tokens, shingles), len(self.tokens) - 1)
        at = at[self.tokens[at] == shingles]
        spans = self.first[at + 1] - self.first[at]
        ends = np.cumsum(spans)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[at] - ends + spans, spans)
        both = np.bincount(self.holder[where], minlength=len(self.ids))
        either = self.sizes + len(shingles) - both
        similar = both * self.least.denominator >= either * self.least.numerator
        return np.flatnonzero(similar & (self.label != own))


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id on a link of ``links``.

    Each round hooks every id to its smallest neighbour, and the neighbours to
    one another's smallest; a component of any shape shrinks to a star around
    its smallest id.  Each round reads the last one's written table.
    """
    edges = links.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")) \
        .where("id != other").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("id"), F.col("id").alias("other")))
        least = both.groupBy("id").agg(F.min("other").alias("low"))
        # every larger neighbour of an id is hooked to the smallest id around it
        large = both.join(least, "id").where("other > id").select(
            F.col("other").alias("id"), F.least("low", "id").alias("other")).distinct()
        low = large.groupBy("id").agg(F.min("other").alias("low"))
        small = large.join(low, "id").select(
            F.explode(F.array(F.struct("id", F.col("low").alias("other")),
                              F.struct(F.col("other").alias("id"), F.col("low").alias("other")))).alias("e")) \
            .select("e.*").where("id != other").distinct()
        edges = staged(small, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy("id").agg(F.min("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct())
        before = state
