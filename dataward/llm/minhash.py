"""Near-duplicate classes through MinHash signatures, pruned in sequence by Bayesian bounds and confirmed exactly.

1. Each set of word shingles gets a signature of 128 minima.  Sets with four equal
   minima in a row at one place, a band, share a bucket and are candidates.
2. The signatures of two candidates are compared batch by batch.  After each batch, the
   pair goes if its minima so far leave less than a chosen chance that it is similar enough.
3. What remains is compared on the full shingle sets.

So that large groups of near copies do not meet in all pairs, every set is first held
against the first one of each of its buckets, and linked to the most similar.  This
joins most copies to classes.  Buckets that still hold several classes are searched for
alike sets in different ones.  No pairs leave that search: it tells which classes may
belong together, and each such field of classes is then compared in full where its
texts are, which yields no more links than it has sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataward.llm.jaccard import connected
from dataward.llm.staging import staged
from dataward.llm.words import mix, shingle_sets, text_slices

HASHES = 128
BATCH = 16
MISS_PROBABILITY = 1e-6
BLOCK = 2048  # members of a bucket that one task compares with as many others
SENT = 8192  # sets that one task compares with the first one of their bucket
FIELD_SHINGLES = 3_000_000  # shingles that one task holds to compare classes in full
BROADCAST_ROWS = 500_000

_SET = ["n_shingles", "set_a", "set_b"]
_WORDS = HASHES // 4


def near_duplicate_classes(docs: DataFrame, words: int = 5, similarity: str = "0.8",
                           miss: float = MISS_PROBABILITY, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    A null or empty text, or one of white space, has no shingles and links with nothing; a
    text with fewer than ``words`` words is one shingle.  Texts under one id count as linked; a
    row without an id keeps a null ``component_id``.  ``similarity`` is a decimal text, compared
    exactly: each link is one, and a link is missed with a chance of about ``miss`` a batch.
    """
    spark, least = docs.sparkSession, Fraction(similarity)
    floors = agreement_floors(float(least), miss)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = staged(_signatures(texts, words), "signatures")
    known = sets.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = staged(known.groupBy(*_SET).agg(F.min(F.struct("id", "signature")).alias("f"))
                    .select("f.*", *_SET), "distinct-signatures")

    buckets = staged(_buckets(firsts), "minhash-buckets")
    pairs = staged(buckets.where("id != first").select("id", F.col("first").alias("other")).distinct(), "first-pairs")
    nearest = _alike(pairs, firsts, floors).groupBy("id").agg(
        F.max_by("other", F.struct("agreeing", "other")).alias("other"))
    links = staged(_confirmed(staged(nearest, "nearest"), texts, words, least), "first-links")

    classes = connected(spark, links)
    alike = staged(_alike_classes(buckets, classes, firsts, floors), "alike-classes")
    more = _links_between(alike, firsts, texts, words, least).unionByName(_texts_of_one_id(known, firsts))
    classes = connected(spark, staged(links.unionByName(more), "links"))

    found = firsts.join(classes, "id", "left").select(*_SET, F.coalesce("component", "id").alias("component"))
    return sets.select("id", *_SET).join(found, _SET, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def agreement_floors(least: float, miss: float) -> list[int]:
    """After each batch, the fewest equal minima that leave a chance of ``miss`` for a similarity of ``least``.

    With any similarity equally likely before, that chance is the one of at most as many
    successes in one more trial than minima were compared.
    """
    floors = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, equal = (1 - least) ** (n + 1), 0
        while chance < miss:
            equal += 1
            chance += comb(n + 1, equal) * least ** equal * (1 - least) ** (n + 1 - equal)
        floors.append(equal)
    return floors


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    """Per text the size and key of its shingle set, and its minima, four 16-bit ones in each number."""
    factors = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(31)).astype(np.uint32) | np.uint32(1)
    shifts = (mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"], 1 << 18):
                found = shingle_sets(batch["text"].slice(start, stop - start), words)
                sizes = np.array([len(x) for x in found])
                minima = np.zeros((len(found), HASHES), np.uint16)
                some = np.flatnonzero(sizes)
                keys = np.zeros((2, len(found)), np.int64)
                if len(some):
                    every = np.concatenate(found)
                    firsts = (np.cumsum(sizes) - sizes)[some]
                    short = every.astype(np.uint32)
                    for k in range(HASHES):
                        minima[some, k] = np.minimum.reduceat(short * factors[k] + shifts[k], firsts)
                    keys[0, some] = np.add.reduceat(every, firsts).astype(np.int64)
                    keys[1, some] = np.bitwise_xor.reduceat(every * (every | np.uint64(1)), firsts).astype(np.int64)
                signature = pa.FixedSizeListArray.from_arrays(pa.array(minima.view(np.int64).reshape(-1)), _WORDS)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, stop - start), pa.array(sizes, pa.int64()), pa.array(keys[0]),
                     pa.array(keys[1]), signature.cast(pa.list_(pa.int64()))], ["id", *_SET, "signature"])

    return texts.mapInArrow(sign, "id long, n_shingles long, set_a long, set_b long, signature array<long>")


def _minima(signatures: pa.Array) -> np.ndarray:
    return signatures.flatten().to_numpy().view(np.uint16).reshape(-1, HASHES)


def _buckets(firsts: DataFrame) -> DataFrame:
    """(band, minima, id, first) for each bucket of two sets or more."""
    bands = firsts.select("id", F.posexplode("signature").alias("band", "minima")).repartition("band", "minima")
    shared = bands.groupBy("band", "minima").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return bands.join(shared.where("first < last").drop("last"), ["band", "minima"])


def _alike(pairs: DataFrame, firsts: DataFrame, floors: list[int]) -> DataFrame:
    """The pairs (id, other) that the bounds leave, with their number of equal minima."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, equal = _pruned(_minima(batch["signature"]), _minima(batch["other_signature"]), floors)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(left)), batch["other"].take(pa.array(left)),
                                              pa.array(equal, pa.int64())], ["id", "other", "agreeing"])

    others = firsts.select(F.col("id").alias("other"), F.col("signature").alias("other_signature"))
    return (pairs.join(firsts.select("id", "signature"), "id").join(others, "other")
            .mapInArrow(compare, "id long, other long, agreeing long"))


def _pruned(one: np.ndarray, other: np.ndarray, floors: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The rows that pass every batch, and how many minima agree there; ``one`` may be a single row."""
    left = np.arange(len(other))
    equal = np.zeros(len(other), np.int64)
    for k, floor in enumerate(floors):
        batch = slice(k * BATCH, (k + 1) * BATCH)
        mine = one[left, batch] if len(one) > 1 else one[:, batch]
        equal = equal + np.count_nonzero(mine == other[left, batch], axis=1)
        left, equal = left[equal >= floor], equal[equal >= floor]
    return left, equal


def _confirmed(nearest: DataFrame, texts: DataFrame, words: int, least: Fraction) -> DataFrame:
    """The pairs (id, other), one for each id, whose full shingle sets are similar enough."""
    parts = nearest.groupBy("other").agg(F.ceil(F.count("*") / SENT).alias("parts"))
    part = lambda number: F.xxhash64("other", number)
    sent = nearest.join(parts, "other").select(part(F.pmod(F.xxhash64("id"), "parts")).alias("task"), "id", "other")
    first = parts.select("other", F.explode(F.expr("sequence(0, parts - 1)")).alias("number")).select(
        part(F.col("number")).alias("task"), F.col("other").alias("id"), F.lit(None).cast("long").alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, {}
        for batch in batches:
            found = []
            tasks, ids, others = (batch[c].to_pylist() for c in ("task", "id", "other"))
            for start, stop in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(start, stop - start), words)
                for i, shingles in zip(range(start, stop), sets, strict=True):
                    if tasks[i] != task:
                        task, held = tasks[i], {}
                    if others[i] is None:
                        held.setdefault(ids[i], []).append(shingles)
                    elif any(_similar(shingles, x, least) for x in held[others[i]]):
                        found.append((ids[i], others[i]))
            yield _pairs(found)

    return (_with_texts(sent.unionByName(first), texts, nearest).repartition("task")
            .sortWithinPartitions("task", F.col("other").isNotNull())
            .select("task", "id", "other", "text").mapInArrow(compare, "id long, other long"))


def _with_texts(rows: DataFrame, texts: DataFrame, counted: DataFrame) -> DataFrame:
    """``rows`` with the texts of their ids; few rows travel to the texts, many meet them halfway."""
    return texts.join(F.broadcast(rows) if counted.count() <= BROADCAST_ROWS else rows, "id")


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["id", "other"])


def _alike_classes(buckets: DataFrame, classes: DataFrame, firsts: DataFrame, floors: list[int]) -> DataFrame:
    """(id, class, with): sets alike to some of another class, and a class that theirs may belong with.

    A bucket with more than ``BLOCK`` sets is cut into blocks, and each two blocks meet in a task.
    """
    labelled = buckets.join(classes, "id", "left").select(
        "band", "minima", "id", F.coalesce("component", "id").alias("class"))
    several = labelled.groupBy("band", "minima").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")) \
        .where("low < high").select("band", "minima", "blocks")
    met = labelled.join(several, ["band", "minima"]).select("*", F.pmod(F.xxhash64("id"), "blocks").alias("block")) \
        .select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("with")).select(
        F.xxhash64("band", "minima", F.least("block", "with"), F.greatest("block", "with")).alias("task"), "id", "class")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []
        for batch in batches:
            tasks = batch["task"].to_numpy()
            columns = (batch["id"].to_numpy(), batch["class"].to_numpy(), _minima(batch["signature"]))
            edges = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
            found = []
            for a, b in zip(edges, edges[1:], strict=False):
                if a < b and tasks[a] != task:
                    found += _alike_members(held, floors)
                    task, held = tasks[a], []
                held.append([c[a:b] for c in columns])
            yield _members(found)
        yield _members(_alike_members(held, floors))

    return (met.join(firsts.select("id", "signature"), "id").repartition("task").sortWithinPartitions("task")
            .select("task", "id", "class", "signature")
            .mapInArrow(compare, "id long, class long, with long").distinct())


def _members(found: list[np.ndarray]) -> pa.RecordBatch:
    columns = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "class", "with"])


def _alike_members(held: list[list[np.ndarray]], floors: list[int]) -> list[np.ndarray]:
    """Members of a bucket alike to some of another class, and the smallest of the classes joined by such pairs."""
    if not held:
        return []
    ids, classes, minima = (np.concatenate(x) for x in zip(*held, strict=True))
    field, alike = classes.copy(), np.zeros(len(ids), bool)
    for i in range(len(ids) - 1):
        # two members already known to be alike to others of one field tell nothing new
        open_ = classes[i + 1:] != classes[i]
        if alike[i]:
            open_ &= ~alike[i + 1:] | (field[i + 1:] != field[i])
        others = i + 1 + np.flatnonzero(open_)
        if len(others):
            left, _ = _pruned(minima[i:i + 1], minima[others], floors)
            if len(left):
                together = np.append(others[left], i)
                alike[together] = True
                joined = np.isin(field, field[together])
                field[joined] = field[joined].min()
    return [np.stack([ids[alike], classes[alike], field[alike]])]


def _links_between(alike: DataFrame, firsts: DataFrame, texts: DataFrame, words: int, least: Fraction) -> DataFrame:
    """Links (id, other) that connect the classes with linked members, found on full shingle sets.

    The classes that may belong together form a field.  A field with more than ``FIELD_SHINGLES``
    is cut into blocks, and each two blocks meet in a task.
    """
    fields = connected(alike.sparkSession, alike.select(F.col("class").alias("id"), F.col("with").alias("other")))
    placed = staged(alike.select("id", "class").distinct()
                    .join(fields.select(F.col("id").alias("class"), F.col("component").alias("field")), "class")
                    .join(firsts.select("id", "n_shingles"), "id"), "class-fields")
    blocks = placed.groupBy("field").agg(F.ceil(F.sum("n_shingles") / FIELD_SHINGLES).alias("blocks"))
    rows = placed.join(blocks, "field").select("*", F.pmod(F.xxhash64("id"), "blocks").alias("block")).select(
        "*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("with")).select(
        F.xxhash64("field", F.least("block", "with"), F.greatest("block", "with")).alias("task"), "id", "class").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []
        for batch in batches:
            found = []
            tasks, ids, classes = (batch[c].to_pylist() for c in ("task", "id", "class"))
            for start, stop in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(start, stop - start), words)
                for i, shingles in zip(range(start, stop), sets, strict=True):
                    if tasks[i] != task:
                        found += _class_links(held, least)
                        task, held = tasks[i], []
                    held.append((ids[i], classes[i], shingles))
            yield _pairs(found)
        yield _pairs(_class_links(held, least))

    return (_with_texts(rows, texts, placed).repartition("task").sortWithinPartitions("task")
            .select("task", "id", "class", "text").mapInArrow(compare, "id long, other long"))


def _class_links(held: list[tuple[int, int, np.ndarray]], least: Fraction) -> list[tuple[int, int]]:
    """Links between sets of different classes, one for each two classes that they join."""
    if len(held) < 2:
        return []
    ids, classes, sets = zip(*held, strict=True)
    label, sizes = np.array(classes), np.array([len(x) for x in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    new = np.concatenate([[True], np.diff(every[order]) != 0])
    starts = np.append(np.flatnonzero(new), len(every))
    shingle = np.empty(len(every), np.int64)
    shingle[order] = np.cumsum(new) - 1
    links = []
    for i, end in enumerate(np.cumsum(sizes).tolist()):
        if (label == label[i]).all():
            break
        mine = shingle[end - sizes[i]:end]
        spans = starts[mine + 1] - starts[mine]
        ends = np.cumsum(spans)
        both = np.bincount(holders[np.arange(ends[-1]) + np.repeat(starts[mine] - ends + spans, spans)],
                           minlength=len(sets)) if len(mine) else np.zeros(len(sets), np.int64)
        similar = both * least.denominator >= (sizes + sizes[i] - both) * least.numerator
        for j in np.flatnonzero(similar & (label != label[i])).tolist():
            if label[j] != label[i]:
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    return links


def _similar(one: np.ndarray, other: np.ndarray, least: Fraction) -> bool:
    low, high = sorted((len(one), len(other)))
    if low * least.denominator < high * least.numerator:
        return False
    every = np.sort(np.concatenate([one, other]), kind="stable")
    both = int(np.count_nonzero(every[1:] == every[:-1]))
    return both * least.denominator >= (low + high - both) * least.numerator


def _texts_of_one_id(known: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links between the different texts that stand under one id."""
    rows = known.select("id", *_SET).distinct()
    repeated = rows.groupBy("id").count().where("count > 1").select("id")
    return rows.join(repeated, "id").join(firsts.select(*_SET, F.col("id").alias("other")), _SET).select("id", "other")
