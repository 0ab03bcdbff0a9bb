"""Content model dimensions and facts: files, locations, location x SIT and area tables.

All are derived from the content model with hash aggregations keyed by file,
location or area; "latest wins" rules use ``max_by`` over the parsed
modification time (then page order), never an unordered ``first``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataward.functions.text import blank_to_null, host_of
from dataward.functions.timeparse import parse_event_time
from dataward.operators.content import SIT_TAG


def _latest(cols: list[str]):
    order = F.struct(parse_event_time(F.col("last_modified")).alias("t"), F.col("page_path"), F.col("page_offset"))
    return F.max_by(F.struct(*cols), order)


def content_files(m) -> DataFrame:
    """The file dimension: one row per document, from its most recently modified record.

    Relative path is the URL after its location; depth counts its folders.
    """
    cols = ["file_url", "file_name", "location", "workload", "sensitivity_label", "retention_label",
            "user_created", "user_modified", "last_modified"]
    f = m.content.groupBy("doc_id").agg(_latest(cols).alias("r")).select("doc_id", "r.*")
    rel = F.when(F.col("file_url").startswith(F.col("location")),
                 F.expr("ltrim('/', substring(file_url, length(location) + 1))"))
    ext = F.lower(F.regexp_extract("file_name", r"\.([^./\\]+)$", 1))
    return f.select("doc_id", "file_url", "file_name", F.when(ext != "", ext).alias("extension"), "location",
                    "workload", rel.alias("relative_path"),
                    (F.size(F.split(F.coalesce(rel, F.lit("")), "/")) - 1).cast("int").alias("depth"),
                    blank_to_null(F.col("sensitivity_label")).alias("sensitivity_label"),
                    blank_to_null(F.col("retention_label")).alias("retention_label"),
                    F.col("user_created").alias("created_by"), F.col("user_modified").alias("modified_by"),
                    "last_modified")


def content_locations(m) -> DataFrame:
    """The location dimension: host, site path and (for personal sites) owner, with file counts."""
    loc = m.content.groupBy("location", "workload").agg(F.count_distinct("doc_id").alias("files"))
    path = F.regexp_extract("location", r"^[a-zA-Z]+://[^/]+(/.*)?$", 1)
    owner = F.regexp_extract("location", r"/personal/([^/]+)", 1)
    return loc.select("location", "workload", host_of(F.col("location")).alias("host"),
                      F.when(path != "", path).alias("site_path"), F.when(owner != "", owner).alias("owner"),
                      "files")


def location_sit_facts(m) -> DataFrame:
    """Per location and SIT: aggregate items of the count ledger and, for detected SITs,
    files detected, matches and high-confidence matches (full join of both)."""
    ledger = (m.ordinary_counts().where((F.col("tag_type") == SIT_TAG) & (F.col("item_count") > 0))
              .groupBy("location", "workload", "tag_name")
              .agg(F.sum("item_count").cast("bigint").alias("aggregate_items")))
    loc = m.content.select("doc_id", "location", "workload").dropDuplicates(["doc_id", "location", "workload"])
    tags = (m.file_sit_tags().where(F.col("low") + F.col("medium") + F.col("high") > 0).join(loc, "doc_id")
            .groupBy("location", "workload", "tag_name")
            .agg(F.count_distinct("doc_id").alias("detected_files"),
                 F.sum(F.col("low") + F.col("medium") + F.col("high")).cast("bigint").alias("matches"),
                 F.sum("high").cast("bigint").alias("high_confidence_matches")))
    j = ledger.join(tags, ["location", "workload", "tag_name"], "full")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return j.select("location", "workload", "tag_name", zero("aggregate_items"), zero("detected_files"),
                    zero("matches"), zero("high_confidence_matches"))


def area_sit_facts(m) -> DataFrame:
    """Per area and SIT: files, file-SIT pairs, matches, high-confidence matches and risk score."""
    t = m.area_tags()
    return t.groupBy("area", "tag_name").agg(
        F.max("risk_band").alias("risk_band"),
        F.count_distinct("doc_id").alias("files"), F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("low") + F.col("medium") + F.col("high")).cast("bigint").alias("matches"),
        F.sum("high").cast("bigint").alias("high_confidence_matches"),
        F.coalesce(F.sum("risk_rating"), F.lit(0)).cast("bigint").alias("risk_score"))


def area_facts(m) -> DataFrame:
    """Per area: tagged files, labelled files, pairs, pairs per band and the risk score over pairs."""
    t = m.area_tags()
    band = F.col("risk_band")
    return t.groupBy("area").agg(
        F.count_distinct("doc_id").alias("tagged_files"),
        F.count_distinct(F.when(F.col("sensitivity_label").isNotNull(), F.col("doc_id"))).alias("labelled_files"),
        F.count(F.lit(1)).alias("pairs"),
        *[F.count_if(band == b).alias(f"{b.lower()}_pairs") for b in ("Critical", "High", "Medium", "Low", "Unrated")],
        F.coalesce(F.sum("risk_rating"), F.lit(0)).cast("bigint").alias("risk_score"))
