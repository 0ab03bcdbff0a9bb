"""The operations applied to whole tables of an export folder, with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.llm import huffman, jaccard, minhash, mixing, neighbours, packing, ranking, rules, secrets, surrogates
from dataward.llm.tokens import tokenizer_file
from dataward.session import shared_work_dir

SURROGATE_KEY_SETTING = "spark.dataward.surrogateKey"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on.  Set it to get the same ones in every session; else each draws its own."""
    if not spark.conf.get(SURROGATE_KEY_SETTING, ""):
        spark.conf.set(SURROGATE_KEY_SETTING, uuid.uuid4().hex)
    return spark.conf.get(SURROGATE_KEY_SETTING)


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.replace_entities(_table(spark, root, "documents"), surrogate_key(spark))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it passes: first basic limits, then the threshold table."""
    measured = rules.text_measures(_table(spark, root, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & rules.passes()})


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and report from those files where each one lies, with a checksum."""
    path = shared_work_dir(spark, "token-files")
    huffman.write_token_files(_table(spark, root, "documents"), path, tokenizer_file())
    return huffman.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans with the linked parts of credentials."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(secrets.by_place(F.concat("base", "linked"))).alias("spans"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.pmod("vec_id", F.lit(20)) == 0)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard.near_duplicate_classes(_table(spark, root, "documents"), words=3, similarity="0.9")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, whose labels are kept for judging a model."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from labels that are not held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = ranking.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         ranking.quality_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ranking.THRESHOLD).cast("int"))


def first_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share four fifths of their four-word shingles, and the first one of each to keep."""
    classes = minhash.near_duplicate_classes(_table(spark, root, "documents"), words=4)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))
