"""The prefix trie of conversations: which ones begin alike, and how much text that saves.

Each turn gets a fixed-width id, a digest of its role and text, and each conversation
the key of its ids in order.  Conversations are sorted by key and dealt into ranges.
A task puts the keys of its range into an adaptive radix tree and reads trie nodes off
it, one at each depth that is a whole number of turns.

A range boundary may cut through a node.  A task knows how many turns its first and
last key share with the keys beyond the boundary, and counts what is counted once per
node only where the node begins or ends.  So the parts of a cut node add up, also for
an opening or a whole conversation that a large share of all conversations have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataward.llm.radix import RadixNode, RadixTree
from dataward.llm.staging import staged

TURN_BYTES = 16
RANGE_TURNS = 250_000
BROADCAST_NODES = 500_000

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, node binary, parent binary, range long, ends string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per node: a distinct sequence of first turns that conversations begin with.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``, null first, ties by
    role and a digest; a null role or text is empty; turns without conv_id are left out.
    ``conversations`` may list further conv_ids, which have no turns.  The root, at depth 0, holds all
    conversations; without any there is no row.

    ``conv_id`` is a node's smallest member, ``n_convs`` its members, ``n_leaves`` the childless nodes
    below it or itself, ``saved_tokens`` the words that need not be repeated there and below, and
    ``ends_sha256`` the digest of the members that end there, in ascending order, joined by commas.
    One conversation's ids (16 bytes a turn) must fit into memory, its texts need not.
    """
    keys = _keys(turns, conversations)
    n_turns = keys.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    n_ranges = max(1, -(-n_turns // range_turns))
    order = ["turn_ids", "conv_id"]
    ranged = staged(keys.repartitionByRange(n_ranges, *order).withColumn("range", F.spark_partition_id()),
                    "turn-ranges")
    shared = _shared_turns(ranged)
    parts = staged(ranged.repartition(n_ranges, "range").sortWithinPartitions("range", *order)
                   .mapInArrow(_range_nodes(shared), _PARTS), "turn-nodes")
    whole = parts.where("node IS NULL")
    cut = (parts.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in _SUMS]).join(_joined_ends(parts), "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))
    parents = cut.select(F.col("node").alias("parent"), F.col("conv_id").alias("cut_parent"))
    if sum(shared.values()) + 1 <= BROADCAST_NODES:  # cut nodes lie on boundaries only
        parents = F.broadcast(parents)
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    nodes = whole.unionByName(cut, allowMissingColumns=True).join(parents, "parent", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("cut_parent", "parent_conv_id")).select(*columns)


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, its turns' ids in one key, and the number of words of each turn."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    words = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    # the role's length keeps ("a", "bc") and ("ab", "c") apart
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"),
                    F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("id"),
                    words.alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
                                .distinct(), allowMissingColumns=True)
    sorted_ = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return staged(sorted_.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("turn_ids"),
                                 F.col("t.words").alias("words")), "turn-keys")


def _shared_turns(ranged: DataFrame) -> dict[int, int]:
    """For each range, how many turns its first key shares with the last key of the range before."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for first, next_ in zip(batch["first"].to_pylist(), batch["last"].to_pylist(), strict=True):
                found.append(-1 if last is None else _common_turns(last, first))
                last = next_
            yield pa.RecordBatch.from_arrays([batch["range"], pa.array(found, pa.int64())], ["range", "shared"])

    ends = ranged.groupBy("range").agg(F.min("turn_ids").alias("first"), F.max("turn_ids").alias("last"))
    rows = ends.select(F.col("range").cast("long"), "first", "last").coalesce(1).sortWithinPartitions("range") \
        .mapInArrow(compare, "range long, shared long").collect()  # a row for each range
    return {r["range"]: r["shared"] for r in rows}


def _common_turns(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other)) // TURN_BYTES
    return next((d for d in range(length)
                 if one[d * TURN_BYTES:(d + 1) * TURN_BYTES] != other[d * TURN_BYTES:(d + 1) * TURN_BYTES]), length)


def _range_nodes(shared: dict[int, int]):
    numbers = sorted(shared)
    after = dict.fromkeys(numbers, -1) | {r: shared[n] for r, n in zip(numbers, numbers[1:], strict=False)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("range", "turn_ids", "conv_id", "words")), strict=True):
                if row[0] != current:
                    if rows:
                        yield _Range(rows, shared[current], after[current]).nodes(current)
                    current, rows = row[0], []
                rows.append(row[1:])
        if rows:
            yield _Range(rows, shared[current], after[current]).nodes(current)

    return build


def _names(turn_ids: bytes, depth: int) -> list[bytes]:
    """A digest of each of the first ``depth`` sequences of turns, from none on."""
    digest, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(digest.digest())
        digest.update(turn_ids[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return names


def _joined_ends(parts: DataFrame) -> DataFrame:
    """The digest of the members that end at each cut node, read piece by piece in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, None
        for batch in batches:
            done = []
            for name, ends in zip(batch["node"].to_pylist(), batch["ends"], strict=True):
                if name == node:
                    found.update(b"," + ends.as_py().encode())
                else:
                    if found:
                        done.append((node, found.hexdigest()))
                    node, found = name, hashlib.sha256(ends.as_py().encode())
            yield _digests(done)
        if found:
            yield _digests([(node, found.hexdigest())])

    return (parts.where("ends IS NOT NULL").select("node", "range", "ends").repartition("node")
            .sortWithinPartitions("node", "range").select("node", "ends")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                       pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


class _Key:
    """A distinct key of a range: the conversations with it, and the words of their turns."""

    __slots__ = ("convs", "place", "words")

    def __init__(self, place: int, words: list[int]):
        self.place, self.words, self.convs = place, words, []


class _Below:
    """What a radix node and all below it add up to."""

    __slots__ = ("first", "heads", "last", "leaves", "low", "n_convs", "saved")

    def __init__(self, key: _Key | None, below: list[_Below]):
        self.n_convs = sum(b.n_convs for b in below) + (len(key.convs) if key else 0)
        self.low = min([b.low for b in below] + (key.convs[:1] if key else []))
        self.first = key or below[0].first
        self.last = below[-1].last if below else key
        self.leaves, self.saved = sum(b.leaves for b in below), sum(b.saved for b in below)
        self.heads = below[0].heads if len(below) == 1 else [h for b in below for h in b.heads]


class _Range:
    """The trie nodes of one range of sorted keys."""

    def __init__(self, rows: list[tuple[bytes, int, list[int]]], before: int, after: int):
        self.before, self.after = before, after
        self.tree, self.size, last = RadixTree(), 0, None
        for turn_ids, conv, words in rows:
            if turn_ids != last:
                key, last = _Key(self.size, words), turn_ids
                self.tree.insert(turn_ids, key)
                self.size += 1
            key.convs.append(conv)
        # names of the nodes cut at the range's start and at its end
        self.openings = (_names(rows[0][0], before), _names(last, after))
        self.begun: list[bool] = []
        self.columns: list[list] = [[] for _ in _PARTS.split(", ")]

    def nodes(self, number: int) -> pa.RecordBatch:
        done: dict[int, list[_Below]] = {}
        stack: list[tuple[RadixNode, int, int | None]] = [(self.tree.root, 0, None)]
        while stack:
            node, start, parent = stack.pop()
            if id(node) not in done:  # all children before their parent
                done[id(node)] = []
                stack.append((node, start, parent))
                end = start + len(node.path)
                stack += [(child, end, id(node)) for child in node][::-1]
                continue
            below = self._emit(node, start, done.pop(id(node)), number)
            if parent is not None:
                done[parent].append(below)
        kinds = [field.split()[1] for field in _PARTS.split(", ")]
        types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(x, types[k]) for x, k in zip(self.columns, kinds, strict=True)],
                                          [field.split()[0] for field in _PARTS.split(", ")])

    def _emit(self, node: RadixNode, start: int, children: list[_Below], number: int) -> _Below:
        """Write the trie nodes on a radix node's path, from the deepest up."""
        key, below = node.value, _Below(node.value, children)
        above = start // TURN_BYTES if node.path else -1  # the root has no path, and depth 0 to itself
        for depth in range((start + len(node.path)) // TURN_BYTES, above, -1):
            begins = below.first.place > 0 or depth > self.before
            closes = below.last.place < self.size - 1 or depth > self.after
            words = below.first.words[depth - 1] if depth else 0
            if closes and key is below.last:  # extensions would have come later
                below.leaves += 1
            below.saved += words * (below.n_convs - begins)
            name = None if begins and closes else self.openings[begins][depth]
            for head in below.heads:
                self.columns[2][head], self.columns[9][head] = (below.low, None) if name is None else (None, name)
            ends = ",".join(map(str, key.convs)) if key else ""
            n_children = sum(self.begun[head] for head in below.heads)
            row = (below.low, depth, None, below.n_convs, n_children, below.leaves,
                   below.saved, None if name else hashlib.sha256(ends.encode()).hexdigest(), name, None,
                   number, ends if name and ends else None)
            for column, value in zip(self.columns, row, strict=True):
                column.append(value)
            below.heads, key = [len(self.begun)], None
            self.begun.append(begins)
        return below
