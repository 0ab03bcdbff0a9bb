"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
input tables, and works on all that its predecessor kept.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.llm import jaccard, mixing, packing, ranking, surrogates
from dataward.llm.queries import surrogate_key
from dataward.llm.staging import staged
from dataward.llm.tokens import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, null and blank texts among them."""
    model = ranking.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(ranking.quality_score(model)(F.col("text")) >= ranking.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Of several rows under one id any one stays, whatever their texts; rows without id all stay.
    """
    classes = jaccard.near_duplicate_classes(docs)
    firsts = classes.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def replace_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put surrogates in place of personal data, and count the characters anew."""
    private = surrogates.replace_entities(docs, surrogate_key(spark))
    return private.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else private


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights; equal rows are repeated alike."""
    copies = mixing.mix_sources(docs).groupBy("row_key").agg(F.max("copies").alias("copies")).where("copies > 0")
    drawn = docs.alias("d").join(copies.alias("c"), mixing.row_key() == F.col("c.row_key"))
    number = "_".join(["copy", *docs.columns])  # a name that no column has
    return drawn.select("d.*", F.explode(F.expr("sequence(1, c.copies)")).alias(number)).drop(number)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_private_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``, each one's result written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
