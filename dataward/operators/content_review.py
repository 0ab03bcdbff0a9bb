"""Content reviews: free slices of the inventory, labels that are too low, and sites of people who left."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.functions.text import blank_to_null, norm
from dataward.functions.timeparse import parse_event_time
from dataward.operators.content import ORDER, SIT_TAG, ContentModel, content_sit_detections, file_key, with_doc_id
from dataward.operators.reference import map_org_fields
from dataward.operators.report_slice import is_any

# Attributes that files and the count ledger share, and those that only files have.
SHARED = ("location", "workload", "tag_name", "category", "risk_band")
OF_FILES = ("area", "sensitivity_label")

MARKING_LEVELS = {"official": 1, "official sensitive": 2, "protected": 3}


def content_slice(model: ContentModel, by: Sequence[str] = ("workload", "risk_band"),
                  include: Mapping[str, Sequence] | None = None,
                  exclude: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Files, tags, matches, risk and ledger items per group, null being a value of its own.

    ``by`` names any of ``SHARED``.  ``include`` and ``exclude`` list values of those and of a file's
    ``area`` and ``sensitivity_label``; ``include`` also takes ``person``, who created or changed the file.
    A condition on a file, its label or its people leaves the ledger's items alone, all others reach both.
    By default, only files without a sensitivity label count.
    """
    include = {"sensitivity_label": [None]} if include is None else dict(include)
    exclude = exclude or {}
    people = include.pop("person", None)
    unknown = ({*by} - {*SHARED}) | ({*include, *exclude} - {*SHARED, *OF_FILES})
    if unknown:
        raise ValueError("unknown attributes: " + ", ".join(sorted(unknown)))

    area = F.regexp_extract("file_url", r"^(.*)/[^/]*$", 1)
    first = model.content.groupBy("doc_id").agg(F.min_by(
        F.struct("location", "workload", F.when(area != "", area).alias("area")), F.struct(*ORDER)).alias("first"))
    tags = (model.file_sit_tags().join(first.select("doc_id", "first.*"), "doc_id")
            .join(model.labels().select("doc_id", "sensitivity_label"), "doc_id", "left"))
    if people is not None:
        theirs = is_any("user_created", people) | is_any("user_modified", people)
        tags = tags.join(model.content.where(theirs).select("doc_id").distinct(), "doc_id", "left_semi")
    counts = model.ordinary_counts().where((F.col("tag_type") == SIT_TAG) & (F.col("item_count") > 0))
    items = counts.join(model.tag_register(counts).select("tag_name", "category", "risk_band"), "tag_name", "left")
    for attribute in {*include, *exclude}:
        wanted = F.lit(True)
        if attribute in include:
            wanted &= is_any(attribute, include[attribute])
        if attribute in exclude:
            wanted &= ~is_any(attribute, exclude[attribute])
        tags = tags.where(wanted)
        items = items.where(wanted) if attribute in SHARED else items

    rows = tags.select(*by, "doc_id", F.lit(1).alias("tags"), "high", "risk_rating", F.lit(0).alias("item_count")) \
        .unionByName(items.select(*by, "item_count"), allowMissingColumns=True)
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name)
    return rows.groupBy(*by).agg(
        F.count_distinct("doc_id").alias("files"), total("tags", "tags"), total("high", "high_confidence_matches"),
        total("risk_rating", "risk_pressure"), total("item_count", "items"))


def marking_level(text: Column) -> Column:
    """The level of a protective marking or label by its part before a slash; null for any other text."""
    name = norm(F.replace(F.substring_index(text, "/", 1), F.lit(":"), F.lit("")))
    return F.coalesce(*[F.when(name == marking, level) for marking, level in MARKING_LEVELS.items()])


def under_labelled_files(content: DataFrame, register: DataFrame) -> DataFrame:
    """Files whose label is lower than the highest marking that their sensitive information requires.

    A file without a label is at level 0; one with a label that is no marking is left out.
    """
    rows = with_doc_id(content).withColumn("dedup_key", file_key(content.columns))
    label = blank_to_null(F.col("sensitivity_label"))
    files = rows.groupBy("dedup_key").agg(
        F.min_by(F.struct("file_url", "location"), F.struct(*ORDER)).alias("first"),
        F.min_by("sensitivity_label", F.when(label.isNotNull(), F.struct(*ORDER))).alias("label"))
    level = F.when(F.col("label").isNull(), 0).otherwise(marking_level(F.col("label")))
    markings = register.where("sit_id IS NOT NULL").select("sit_id", marking_level(F.col("protective_marking")).alias("level")) \
        .where("level IS NOT NULL")
    required = (rows.select("dedup_key", "doc_id").distinct()
                .join(content_sit_detections(content).select("doc_id", "sit_id"), "doc_id").join(markings, "sit_id"))
    return (required.join(files.withColumn("label_level", level), "dedup_key").where("level > label_level")
            .groupBy("dedup_key", "first", "label", "label_level")
            .agg(F.max("level").alias("required_level"), F.count_distinct("sit_id").alias("sits"))
            .select("dedup_key", "first.file_url", "first.location", "label", "label_level", "required_level", "sits"))


def leaver_sites(model: ContentModel) -> DataFrame:
    """Personal sites whose owner left, is unknown or ambiguous, with the sensitive files that they still hold.

    A site's name is its owner's address up to the @, with all but letters and digits written as underscores.
    """
    name = lambda address: F.regexp_replace(F.lower(F.substring_index(address, "@", 1)), "[^a-z0-9]", "_")
    owners = map_org_fields(model.directory).groupBy(name(F.col("address")).alias("slug")).agg(
        F.count(F.lit(1)).alias("owners"), F.min("address").alias("address"), F.max("is_leaver").alias("left"))
    critical = model.file_sit_tags().where("risk_band = 'Critical'").select("doc_id", F.lit(True).alias("critical")).distinct()
    rows = model.content.where(F.col("location").contains("/personal/")) \
        .withColumn("dedup_key", file_key([c for c in model.content.columns if c != "doc_id"]))
    sites = rows.join(critical, "doc_id", "left").groupBy("location").agg(
        F.count_distinct("dedup_key").alias("files"),
        F.count_distinct(F.when(F.col("tag_type") == SIT_TAG, F.col("dedup_key"))).alias("sensitive_files"),
        F.count_distinct(F.when(F.col("critical"), F.col("dedup_key"))).alias("critical_files"),
        F.max(parse_event_time(F.col("last_modified"))).alias("last_modified_at"))
    status = (F.when(F.col("owners").isNull(), "unknown").when(F.col("owners") > 1, "ambiguous")
              .when(F.col("left"), "leaver"))
    return (sites.withColumn("slug", F.lower(F.regexp_extract("location", "/personal/([^/]*)", 1)))
            .join(owners, "slug", "left").withColumn("status", status).where("status IS NOT NULL")
            .select("location", "status", F.when(F.col("status") == "leaver", F.col("address")).alias("owner"),
                    "files", "sensitive_files", "critical_files", "last_modified_at"))
