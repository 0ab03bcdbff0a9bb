"""Operations on a whole corpus: token files, packing, mixing, vectors, URLs, and the pipeline.

All rows here are made up for the tests.
"""

import collections
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dataward.llm import huffman, mixing, neighbours, packing, urls
from dataward.llm.tokens import TokenEncoder, tokenizer_file

TEXTS = [None, "", " ", "Hello, World!", "It's <|endoftext|> Å İ ΣΑΣ 3.14 ...", "naïve café" * 9, "a b c " * 3000, "x" * 5000,
         "Hello, World!"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(9 - i, x) for i, x in enumerate(TEXTS)], "doc_id long, text string")


@pytest.fixture(scope="module")
def ids():
    whole = TokenEncoder(tokenizer_file())._whole
    return {9 - i: [*whole.encode(x or "", add_special_tokens=False).ids, 1] for i, x in enumerate(TEXTS)}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, docs, ids, tmp_path):
    path = str(tmp_path / "tokens")
    huffman.write_token_files(docs, path, tokenizer_file())
    got = sorted(tuple(r) for r in huffman.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids")).collect())
    want, start = [], 0
    for doc in sorted(ids):
        want.append((doc, start, len(ids[doc]), crc(ids[doc])))
        start += len(ids[doc])
    assert got == want
    huffman.write_token_files(docs.limit(0), path + "0", tokenizer_file())
    assert huffman.read_token_files(spark, path + "0").count() == 0


@pytest.mark.parametrize("limit", [4, 6, 16])
def test_code_lengths_are_limited_and_complete(limit):
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    lengths = huffman.code_lengths(counts, limit)
    assert lengths.max() <= limit and lengths[0] == 0
    assert sum(2.0 ** -x for x in lengths[1:]) == 1
    ids = np.repeat(np.arange(13), counts)
    bits, starts = huffman.pack_bits(ids, lengths, huffman.canonical_codes(lengths))
    assert (huffman.Decoder(lengths).decode(bits, starts[::huffman.CHECKPOINT], len(ids)) == ids).all()


def test_packing_places_every_token_once(docs, ids):
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file(), shard_tokens=5000).collect():
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in [*pieces.values(), *sequences.values()]:
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
    assert {k: sum(n for _, n in v) for k, v in pieces.items()} == {k: len(v) for k, v in ids.items()}
    sizes = [sum(n for _, n in v) for v in sequences.values()]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_neighbours_fill_a_window_together(spark):
    """Texts on two subjects: each full window keeps to one."""
    one, two = "river water fish boat stream", "engine wheel motor brake gear"
    rows = [(i, f"{(one, two)[i % 2]} " * 60) for i in range(40)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file()).collect()
    mixed = collections.defaultdict(set)
    for r in got:
        mixed[r.sequence_id].add(r.doc_id % 2)
    assert sum(len(x) > 1 for x in mixed.values()) <= 1


def test_all_terms_of_a_seed_count():
    """One text shares the 30 rarest terms of the first, another its 100 more common ones."""
    rarity = np.zeros(1 << 16, np.float32)
    rarity[:30], rarity[30:130] = 2, 1
    texts = [np.arange(130), np.arange(30), np.arange(30, 130)]
    shard = packing._Shard([(i, x.astype(np.uint16)) for i, x in enumerate(texts)], rarity, 100, 2048, 0)
    shard.left[0] = 0
    assert list(shard.best_first(shard.scores([0])[0])) == [2, 1]


def test_scores_equal_plain_bm25():
    """Common terms go through the matrix, rare ones through lists; both add up to the plain formula."""
    draw = np.random.default_rng(4)
    texts = [draw.choice(400, draw.integers(1, 60), p=np.arange(400, 0, -1) / 80200).astype(np.uint16) for _ in range(90)]
    rarity = draw.random(1 << 16).astype(np.float32)
    shard = packing._Shard(list(enumerate(texts)), rarity, 30.0, 2048, 0)
    got = shard.scores(list(range(90)))
    for a, seed in enumerate(texts):
        for b, text in enumerate(texts):
            want = sum(rarity[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(text) / 30))
                       for t in set(seed.tolist()) if (n := int((text == t).sum())))
            assert abs(got[a, b] - want) < 1e-3
    assert 0 < len(shard.matrix) < 400


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), [None, "a", "b", "é", ""][i % 5] if i % 11 else "a") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, None, "a"), (5001, "w", "lone"), (None, "w w", "b")],
                                 "doc_id long, text string, source string")
    first = mixing.mix_sources(docs).collect()
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    assert len(first) == 3003 and all(0 <= r.taken <= 2 * r["size"] for r in first)
    taken, size, target = collections.Counter(), collections.Counter(), {}
    for r in first:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    # brute force: share by weight, cut at twice the size, share the rest again
    order = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    want, open_, left = {}, set(order), 1.5 * sum(size.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * size[s]}
        if not full:
            break
        want |= {s: 2 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
        open_ -= full
    want |= share
    assert {s: round(x, 3) for s, x in target.items()} == {s: round(x, 3) for s, x in want.items()}
    assert all(abs(taken[s] - want[s]) <= 90 for s in order)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16),
                                                               (4003, [None] * 16), (None, [1.0] * 16), (4004, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert len(found) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in found)
        if 100 <= q < 400:
            equal = [i for i, _ in found if 100 <= i < 400]
            assert equal == [i for i in range(100, 400) if i != q][:len(equal)]
        hits += len({i for i, _ in found} & set(np.lexsort((np.arange(3000), -scores.round(12)))[:20].tolist()))
    assert len(got) == 150 and hits / 20 / 150 >= 0.9
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_url_verdicts(spark):
    pages = ["https://WWW.Example.com/en/a?x#y", "http://m.example.com/en/", "http://shop.com", "https://a.net/es/1.html",
             "https://bad.org/p/?utm=1", "http://www.bad.org/p.html", "https://bad.org/q", None, "no scheme", "https://x.net/fr?"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.org/p",), (None,), ("https://shop.com/",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(rows, listed).collect()}
    assert got == {
        0: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 1: ("m.example.com", "/en/", "example.com/en/", "block"),
        2: ("shop.com", "", None, "block"), 3: ("a.net", "/es/1.html", "net/es/", "block"), 4: ("bad.org", "/p/", None, "block"),
        5: ("www.bad.org", "/p.html", None, "block"), 6: ("bad.org", "/q", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("x.net", "/fr", None, "allow")}
    assert urls.judge_urls(rows.limit(0), listed.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    odd = docs.unionByName(docs.limit(5)).unionByName(spark.createDataFrame([(None, None, None, None, None)], docs.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        odd = spark.createDataFrame(stage(spark, odd, sf_tiny).collect(), docs.schema)
        assert odd.count() > 50
    packed = corpus_pipeline.STAGES[-1][1](spark, odd, sf_tiny)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in odd.collect()}


def test_repeated_vectors_count_once(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=4).tolist()) for i in range(60)]
    find = lambda some: neighbours.nearest_neighbours(
        spark.createDataFrame(some, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=20).collect()
    assert sorted(find(rows * 2)) == sorted(find(rows)) and len(find(rows)) == 20


def test_mix_of_documents_without_id(spark):
    """Rows without id, and a column named like one the stage needs."""
    rows = [(None, f"w{i} " * 9, None, "a", 1) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copy int")
    got = corpus_pipeline.mix(spark, docs, "").collect()
    assert 140 <= len(got) <= 160 and got[0].copy == 1
