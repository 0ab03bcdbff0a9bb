"""Periodic runs of words in whole texts, and the texts without their repetitions.

A run is a stretch of words that repeats with a smallest period and cannot be
extended.  Every run contains a Lyndon word as long as its period, the longest that
starts at its place in the usual or the reversed order of words.  So each place
gives two candidates, and each is extended in both directions as far as the words
agree one period apart: forwards by a suffix tree of the text, backwards by one of
its reversal.

Most text lies in no run.  As runs repeat at least four times, three words in a row
inside a run stand there three times or more; trees are built only for the
stretches where all words are covered by such triples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataward.llm.suffixes import SuffixTree

LEAST_LENGTH = 6
LEAST_PERIODS = 4

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and ``collapsed``.

    Words are stretches without white space, compared exactly and numbered from 0.
    ``runs`` lists (start, length, period) of every run of at least six words and four
    periods, by start, then period.  ``collapsed`` holds the words that no run repeats,
    joined by one space.  A null or empty text has no runs and collapses to nothing;
    repeated rows and rows without an id are treated like all others.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"].cast(pa.binary()):
                words = (text.as_py() or b"").split()
                found = word_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(_collapse(words, found)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(runs, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(find, "id long, runs array<struct<start: long, length: long, period: long>>, "
                                  "collapsed string").withColumnRenamed("id", id_col)


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a list of words, by start, then period."""
    if len(words) < LEAST_LENGTH:
        return []
    found = []
    for low, high in _repetitive(np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)):
        numbers: dict[bytes, int] = {}
        stretch = [numbers.setdefault(w, len(numbers)) for w in words[low:high]]
        found += [(low + s, n, p) for s, n, p in _runs(stretch)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside which no run lies: within each, any three words in a row occur three times."""
    triples = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + (hashes[1:-1] ^ (hashes[2:] >> np.uint64(7))) \
        * np.uint64(0xD1342543DE82EF95) + hashes[2:]
    found, open_ = [], [(0, len(triples))]
    while open_:
        low, high = open_.pop()
        part = triples[low:high]
        order = np.argsort(part)
        new = np.flatnonzero(np.concatenate([[True], np.diff(part[order]) != 0, [True]]))
        times = np.diff(new)
        if times.max() < 3:
            continue
        often = np.zeros(len(part) + 2, bool)
        often[1:-1][order] = np.repeat(times >= 3, times)
        edges = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)
        for a, b in edges[edges[:, 1] - edges[:, 0] >= LEAST_LENGTH - 2].tolist():
            if b - a == len(part):
                found.append((low, high + 2))
            else:
                open_.append((low + a, low + b))
    return found


def _runs(stretch: list[int]) -> set[tuple[int, int, int]]:
    size = len(stretch)
    tree, backwards = SuffixTree(stretch), SuffixTree(stretch[::-1])
    found: set[tuple[int, int, int]] = set()
    for rank in (tree.rank, tree.downward_rank()):
        # the longest Lyndon word from a place ends where the next smaller suffix starts
        at = np.arange(size)
        next_ = _next_smaller(rank.tolist())
        period = next_ - at
        forwards = tree.common(at, next_)
        before = backwards.common(size - at, size - next_)
        length = before + period + forwards
        keep = length >= np.maximum(LEAST_LENGTH, LEAST_PERIODS * period)
        found.update(zip((at - before)[keep].tolist(), length[keep].tolist(), period[keep].tolist(), strict=True))
    return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each place but the last, the next one with a smaller rank."""
    found = [0] * (len(rank) - 1)
    open_: list[int] = []
    for i, value in enumerate(rank):
        while open_ and rank[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found, np.int64)


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    kept, done = [], 0
    for low, high in sorted((s + p, s + n) for s, n, p in runs):
        kept += words[done:low]
        done = max(done, high)
    return kept + words[done:]


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of runs, the longest run, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period; without runs
    its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("frequency"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    found = periodic_runs(docs, id_col, text_col).withColumn("longest", longest)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.frequency")).alias("period"),
        F.expr("1000 * longest.length div -longest.frequency").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
