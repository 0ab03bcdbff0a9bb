"""Approximate nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector goes to one of its leaves.  A
query visits leaves best bin first: a priority queue holds the branches seen so
far, and the one whose centre is nearest to the query opens next.  How many leaves
a query visits is calibrated: for a sample of vectors the exact neighbours are
found among all rows, and visits widen until the asked share of them is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataward.llm.staging import staged

FIT_ROWS = 20_000
LEAF_ROWS = 64  # of the sample
BRANCHES = 8
CALIBRATION_QUERIES = 200
RECALL = 0.97
CHUNK_ROWS = 4096


class KMeansTree:
    """Nodes in one table: the children of node i are rows ``first[i]`` to ``first[i] + BRANCHES``."""

    def __init__(self, sample: np.ndarray, leaf_rows: int = LEAF_ROWS, seed: int = 5):
        self.centres, self.first = [sample.mean(axis=0)], [-1]
        draw = np.random.default_rng(seed)
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= leaf_rows:
                continue
            centres, nearest = _k_means(rows, draw)
            if (np.bincount(nearest, minlength=BRANCHES) == len(rows)).any():
                continue  # copies of one vector
            self.first[node] = len(self.centres)
            for k in range(BRANCHES):
                waiting.append((len(self.centres), rows[nearest == k]))
                self.centres.append(centres[k])
                self.first.append(-1)
        self.centres, self.first = np.array(self.centres), np.array(self.first)
        self.leaves = int((self.first < 0).sum())

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre at every branching."""
        at = np.zeros(len(rows), np.int64)
        while True:
            inner = np.flatnonzero(self.first[at] >= 0)
            if not len(inner):
                return at
            for node in np.unique(at[inner]):
                here = inner[at[inner] == node]
                start = self.first[node]
                at[here] = start + _nearest(rows[here], self.centres[start:start + BRANCHES])

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        closeness = self.centres @ query
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            start = self.first[node]
            if start < 0:
                found.append(int(node))
                continue
            for child in range(start, start + BRANCHES):
                heapq.heappush(queue, (-closeness[child], child))
        return found


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _k_means(rows: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = rows[draw.choice(len(rows), BRANCHES, replace=len(rows) < BRANCHES)]
    for _ in range(12):
        nearest = _nearest(rows, centres)
        centres = np.array([rows[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                            for k in range(BRANCHES)])
    return centres, _nearest(rows, centres)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product in double precision) of each query's ``k`` best.

    Queries are the rows where ``is_query`` holds; a row is no candidate for its
    own id.  Ties go to the smaller id.  Of several rows under one id, the smallest vector
    counts, and the id is a query if one of them is.  Vectors without a direction, null ids and
    vectors of another length than most take no part.
    """
    spark = vectors.sparkSession
    every = (vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
             .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                     F.coalesce(is_query, F.lit(False)).alias("asks"))
             .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    length = every.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    every = every.where(F.size("v") == length.n)
    sample = every.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("id", "v").toPandas()
    ids, rows = sample.id.to_numpy(), np.array(sample.v.tolist())
    tree = KMeansTree(rows)

    @F.pandas_udf("long")
    def leaf(v: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(np.array(v.tolist())) if len(v) else [], dtype="int64")

    placed = staged(every.select("id", "v", "asks", leaf("v").alias("leaf")), "vector-leaves")
    widest = _calibrated(placed, tree, ids[:CALIBRATION_QUERIES], rows[:CALIBRATION_QUERIES], k, recall)
    # a crowded leaf is dealt out in chunks, and its queries go to each
    sizes = {r.leaf: -(-r["count"] // CHUNK_ROWS) for r in placed.groupBy("leaf").count().collect()}

    @F.pandas_udf("array<struct<leaf:long,chunk:long>>")
    def places(v: pd.Series) -> pd.Series:
        return pd.Series([[{"leaf": x, "chunk": c} for x in tree.visits(np.array(q), widest)
                           for c in range(sizes.get(x, 0))] for q in v])

    chunks = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair if pair[1] > 1]) if max(
        sizes.values()) > 1 else F.lit(None).cast("map<int,int>")
    held = placed.select("id", "v", F.lit(False).alias("asks"), "leaf",
                         F.pmod(F.xxhash64("id"), F.coalesce(chunks[F.col("leaf")], F.lit(1))).alias("chunk"))
    asked = placed.where("asks").select("id", "v", "asks", F.explode(places("v")).alias("p")) \
        .select("id", "v", "asks", "p.leaf", "p.chunk")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, members, own = None, [], None
        for batch in batches:
            found = []
            columns = [batch[c].to_pylist() for c in ("leaf", "chunk", "asks", "id")]
            data = batch["v"].flatten().to_numpy().reshape(-1, length.n)
            for i, (leaf_id, chunk, asks, doc) in enumerate(zip(*columns, strict=True)):
                if (leaf_id, chunk) != place:
                    place, members, own = (leaf_id, chunk), [], None
                if not asks:
                    members.append((doc, data[i].copy()))
                elif members:
                    own = own or (np.array([x for x, _ in members]), np.array([x for _, x in members]))
                    found += [(doc, *x) for x in _best(own[0], own[1], doc, data[i], k)]
            yield _scored(found)

    best = (held.unionByName(asked).repartition("leaf", "chunk").sortWithinPartitions("leaf", "chunk", "asks", "id")
            .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _scored(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    ids, others, scores = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(others, pa.int64()),
                                       pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])


def _best(ids: np.ndarray, rows: np.ndarray, own: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
    """The best ``k`` rows of one chunk.

    The fast product picks them with a margin; equal vectors then get equal
    scores from a sum in fixed order.
    """
    rough = np.where(ids == own, -np.inf, rows @ query)
    if len(ids) > k:
        kth = np.partition(rough, len(ids) - k)[len(ids) - k]
        near = np.flatnonzero(rough >= kth - 1e-9 * max(1.0, abs(kth)))
    else:
        near = np.arange(len(ids))
    near = near[ids[near] != own]
    scores = (rows[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -scores))[:k]
    return list(zip(ids[near][order].tolist(), scores[order].tolist(), strict=True))


def _calibrated(placed: DataFrame, tree: KMeansTree, ids: np.ndarray, queries: np.ndarray, k: int,
                recall: float) -> int:
    """How many leaves to visit so that ``recall`` of the exact neighbours of the sampled queries are found."""
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            there = batch["id"].to_numpy()
            data = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield _scored([(q, *x) for q, row in enumerate(queries) for x in _best(there, data, ids[q], row, k)])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = (placed.select("id", "v").mapInArrow(exact, "query_id long, vec_id long, score double")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
             .join(placed.select(F.col("id").alias("vec_id"), "leaf"), "vec_id").select("query_id", "leaf").toPandas())
    if not len(truth):
        return tree.leaves
    turn = [{leaf: n for n, leaf in enumerate(tree.visits(q, tree.leaves), 1)} for q in queries]
    needed = np.sort([turn[q][leaf] for q, leaf in zip(truth.query_id, truth.leaf, strict=True)])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])
