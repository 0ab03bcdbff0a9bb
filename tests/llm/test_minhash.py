"""Near-duplicate classes by signatures against a comparison of all pairs, on made-up texts."""

import random

import pytest

from dataward.llm import minhash


def plain_classes(rows, words, percent):
    sets = []
    for _, text in rows:
        said = (text or "").lower().split()
        shingles = {tuple(said[i:i + words]) for i in range(len(said) - words + 1)}
        sets.append(shingles or ({tuple(said)} if said else set()))
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            same_id = rows[i][0] is not None and rows[i][0] == rows[j][0] and a and b
            if (a and b and 100 * len(a & b) >= percent * len(a | b) and None not in (rows[i][0], rows[j][0])) or same_id:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {}
    for (doc, _), x in zip(rows, label, strict=True):
        if doc is not None:
            smallest[x] = min(doc, smallest.get(x, doc))
    return sorted(((doc, len(s), None if doc is None else smallest[x])
                   for (doc, _), s, x in zip(rows, sets, label, strict=True)), key=str)


@pytest.mark.parametrize(("block", "sent", "shingles"), [(2048, 8192, 3_000_000), (8, 5, 400)])
def test_equals_all_pairs(spark, monkeypatch, block, sent, shingles):
    """Families of near copies of every degree, one of them large; small limits split its buckets and tasks."""
    for name, value in (("BLOCK", block), ("SENT", sent), ("FIELD_SHINGLES", shingles)):
        monkeypatch.setattr(minhash, name, value)
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO"), (None, "one two"),
            (1005, word()), (1005, word()), (1006, "x " * 9000), (1007, "x " * 5)]
    for family in range(12):
        text = [word() for _ in range(100 if family == 0 else draw.choice((6, 40, 200)))]
        for _ in range(60 if family == 0 else 6):
            copy = list(text)
            for _ in range(draw.randrange(1 + len(text) // (12 if family == 0 else 25))):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    rows += rows[10:20]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component long")
    got = minhash.near_duplicate_classes(docs, words=4).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_classes(rows, 4, 80)


def test_no_documents(spark):
    assert minhash.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_floors_keep_similar_pairs():
    """A pair just similar enough passes all batches but for a chance near the chosen one."""
    floors = minhash.agreement_floors(0.8, 1e-3)
    assert floors == sorted(floors) and floors[-1] > 80
    import numpy as np
    draw = np.random.default_rng(1)
    equal = (draw.random((20000, minhash.HASHES)) < 0.8).astype(np.uint16)
    left, _ = minhash._pruned(np.ones((1, minhash.HASHES), np.uint16), equal, floors)
    assert 0.98 < len(left) / 20000 < 1
    left, _ = minhash._pruned(np.ones((1, minhash.HASHES), np.uint16), 1 - equal, floors)
    assert not len(left)
