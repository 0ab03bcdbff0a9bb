"""Periodic runs against a plain search for every period, on made-up words."""

import hashlib
import random

from dataward.llm.periodic import periodic_runs, run_summary, word_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(draw):
    few = draw.choice((1, 2, 3, 4))
    words = [b"%d" % draw.randint(0, few) for _ in range(draw.randint(0, 50))]
    unit = [b"%d" % draw.randint(0, few) for _ in range(draw.randint(1, 7))]
    return words[:20] + (unit * draw.randint(0, 8))[:draw.randint(0, 50)] + words[20:]


def test_equals_plain_search():
    draw = random.Random(1)
    for _ in range(2000):
        words = made_up_words(draw)
        assert word_runs(words) == plain_runs(words)


def test_runs_and_collapsed_texts(spark):
    draw = random.Random(2)
    texts = [None, "", " \t", "A a A a A a A a", "no no no no no  no", "no no no no no", "ha " * 20000,
             *[" \n".join(w.decode() for w in made_up_words(draw)) for _ in range(50)]]
    docs = spark.createDataFrame([(i // 2 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    want = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 20000, 1)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((i // 2 or None, runs, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "x a a a a a a b c b c b c b c y y y y y y z"
    row = run_summary(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")).orderBy("doc_id").collect()
    lines = "1,6,1\n7,8,2\n15,6,1\n"
    assert tuple(row[0]) == (1, 3, 7, 8, 2, 4000, hashlib.sha256(lines.encode()).hexdigest(),
                             hashlib.sha256(b"x a b c y z").hexdigest())
    assert row[1][1:6] == (0, None, None, None, None)
