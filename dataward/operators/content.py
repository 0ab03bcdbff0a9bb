"""Content inventory: flat content tables, per-file classifier tags and the
content exposure model (locations, areas, users, graph, flows, findings).

Input is ``content_records``: one row per (file, exported tag) hit, in page
order ``(page_path, page_offset)``.  A file is identified by ``doc_id``, the
SHA-1 of its URL.  Register lookups use the cleaned risk register, a small
bounded table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.functions.jsontext import object_items
from dataward.functions.ranking import global_row_number, row_number_within
from dataward.functions.text import blank_to_null, norm, strip
from dataward.operators.detections import to_bigint

SIT_TAG = "SensitiveInformationType"
ORDER = ("page_path", "page_offset")
SPECIAL_LOCATIONS = ("ERROR", "NONE", "_FILECOUNT")


def doc_id_col() -> Column:
    """SHA-1 (lower hex) of the file URL; of ``source_url|file_name`` when the URL is empty."""
    url_empty = F.coalesce(F.col("file_url"), F.lit("")) == ""
    fallback = F.concat(F.coalesce(F.col("file_source_url"), F.lit("")), F.lit("|"),
                        F.coalesce(F.col("file_name"), F.lit("")))
    return F.sha1(F.when(url_empty, fallback).otherwise(F.col("file_url")).cast("binary"))


def with_doc_id(content: DataFrame) -> DataFrame:
    return content.withColumn("doc_id", doc_id_col())


def normalize_content(content: DataFrame) -> DataFrame:
    """The flat ``content_files`` table, one row per record (no dedup)."""
    return with_doc_id(content).select(
        *ORDER, "doc_id", "file_url", F.col("file_source_url").alias("source_url"), "file_name", "location",
        "workload", "tag_type", "tag_name", "sensitivity_label", "retention_label",
        F.col("user_created").alias("created_by"), F.col("user_modified").alias("modified_by"), "last_modified")


def content_record_index(content: DataFrame, *more: Column) -> DataFrame:
    """Pointer per record: document, URL, tag, workload, location, page file and offset, then columns ``more``."""
    src = F.when(F.coalesce(F.col("file_source_url"), F.lit("")) != "", F.col("file_source_url")) \
        .otherwise(F.col("file_url"))
    return with_doc_id(content).select(
        "doc_id", "file_url", src.alias("location"), "tag_type", "tag_name", "workload",
        F.col("page_path").alias("page_file"), "page_offset", *more)


def write_record_index(index: DataFrame, path: str, files: int = 64) -> None:
    """Write the index so that a lookup opens few of its files.

    Each file holds one range of locations and URLs, and a Bloom filter that tells which documents it lacks.
    """
    order = ("location", "file_url")
    (index.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("errorifexists")
     .option("parquet.bloom.filter.enabled#doc_id", "true").parquet(path))


def file_key(columns: list[str]) -> Column:
    """What tells files apart, ignoring case: the URL, else name and location, else all of the record's ``columns``."""
    name_loc = F.concat(F.coalesce(F.col("file_name"), F.lit("")), F.lit("|"),
                        F.coalesce(F.col("location"), F.lit("")))
    has_name_loc = (F.coalesce(strip(F.col("file_name")), F.lit("")) != "") | \
        (F.coalesce(strip(F.col("location")), F.lit("")) != "")
    all_fields = F.concat_ws("|", *[F.when(F.col(c).isNotNull(), F.concat(F.lit(c + "="), F.col(c).cast("string")))
                                    for c in columns])
    return F.lower(F.when(F.coalesce(F.col("file_url"), F.lit("")) != "", F.col("file_url"))
                   .when(has_name_loc, name_loc).otherwise(all_fields))


def dedup_content(content: DataFrame) -> DataFrame:
    """One row per file (case-insensitive key) from its first record, with every tag it matched."""
    c = content.withColumn("dedup_key", file_key(content.columns)) \
        .withColumn("_label", F.concat(F.col("tag_type"), F.lit(":"), F.col("tag_name"))) \
        .withColumn("_ord", F.struct(*ORDER))
    # pre-aggregate to one row per (file, label) so a file's label list stays catalogue-sized
    labels = (c.groupBy("dedup_key", "_label").agg(F.min("_ord").alias("_first"))
              .groupBy("dedup_key")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("_first"), F.col("_label")))).alias("_l")))
    first = c.groupBy("dedup_key").agg(F.min_by(F.struct(*ORDER, "file_url"), "_ord").alias("r"))
    return (first.join(labels, "dedup_key")
            .select("dedup_key", "r.page_path", "r.page_offset", "r.file_url",
                    F.transform("_l", lambda x: x["_label"]).alias("labels"))
            .withColumn("multi_match", F.size("labels") > 1))


def tag_catalog(content: DataFrame) -> DataFrame:
    name = strip(F.col("tag_name"))
    c = content.withColumn("tag_name", name).withColumn("tag_type", strip(F.col("tag_type"))) \
        .where(F.col("tag_name").isNotNull() & (F.col("tag_name") != ""))
    parent = F.when((F.col("tag_type") == "Sensitivity") & (F.instr(F.col("tag_name"), "/") > 0),
                    F.substring_index(F.col("tag_name"), "/", 1))
    return c.groupBy("tag_type", "tag_name").agg(F.count(F.lit(1)).alias("n_records")) \
        .select("tag_type", "tag_name", parent.alias("parent_label"), "n_records")


def skip_classifiers(counts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Ledger rows minus blank tag names and skip-listed SIT names (ignoring case)."""
    skip = excluded.select(F.lower(strip(F.col("sit_name"))).alias("_skip")).distinct()
    c = counts.withColumn("_name", strip(F.col("tag_name"))) \
        .where(F.col("_name").isNotNull() & (F.col("_name") != "")) \
        .withColumn("_k", F.when(F.col("tag_type") == SIT_TAG, F.lower(F.col("_name"))))
    return (c.join(skip, F.col("_k") == F.col("_skip"), "left_anti")
            .select(*counts.columns))


def _first_present(m: Column, keys) -> Column:
    return F.coalesce(*[blank_to_null(m[k]) for k in keys])


def content_sit_detections(content: DataFrame) -> DataFrame:
    """Per file and SIT: the maximum low, medium and high counts and their total."""
    c = with_doc_id(content).withColumn("_items", F.when(
        F.col("sit_data").isNotNull() & F.coalesce(strip(F.col("sit_data")).startswith("["), F.lit(False))
        & F.from_json(F.col("sit_data"), "array<string>").isNotNull(),
        object_items(F.col("sit_data"), decode_strings=False)))
    parsed = c.where(F.col("_items").isNotNull()).select("doc_id", F.explode("_items").alias("_x"))
    m = F.from_json(F.col("_x"), "map<string,string>")
    count_of = lambda keys: F.coalesce(to_bigint(_first_present(m, keys)), F.lit(0))
    from_payload = parsed.select(
        "doc_id", F.lower(_first_present(m, ("Id", "SensitiveInfoTypeId", "SensitiveType", "sit_id"))).alias("sit_id"),
        count_of(("LowConfidenceMatch", "LowCount", "Low", "low_count")).alias("low"),
        count_of(("MediumConfidenceMatch", "MediumCount", "Medium", "medium_count")).alias("medium"),
        count_of(("HighConfidenceMatch", "HighCount", "High", "high_count")).alias("high")
    ).where(F.col("sit_id").isNotNull())
    ids = F.filter(F.transform(F.split(F.coalesce(F.col("sensitive_info_types"), F.lit("")), "[,;]"),
                               lambda x: F.lower(strip(x))), lambda x: x != "")
    from_list = c.where(F.col("_items").isNull()).select("doc_id", F.explode(ids).alias("sit_id")) \
        .select("doc_id", "sit_id", *[F.lit(0).cast("bigint").alias(x) for x in ("low", "medium", "high")])
    both = from_payload.unionByName(from_list)
    return (both.groupBy("doc_id", "sit_id").agg(*[F.max(x).cast("bigint").alias(x) for x in ("low", "medium", "high")])
            .withColumn("total", F.col("low") + F.col("medium") + F.col("high")))


# -- register lookups of content tags ------------------------------------------------

def tag_register(tags: DataFrame, register_full: DataFrame) -> DataFrame:
    """Attach to each distinct ``tag_name`` its register row: by id, else by normalised name."""
    names = tags.select("tag_name").distinct()
    by_id = register_full.where(F.col("sit_id").isNotNull()).select(
        F.col("sit_id").alias("_id"), F.struct("sit_key", "sit_id", "category", "risk_rating", "risk_band").alias("_r1"))
    by_name = (register_full.withColumn("_n", norm(F.col("sit_name"))).groupBy("_n")
               .agg(F.min_by(F.struct("sit_key", "sit_id", "category", "risk_rating", "risk_band"), "ord").alias("_r2")))
    j = (names.join(by_id, F.lower(strip(F.col("tag_name"))) == F.col("_id"), "left")
         .join(by_name, norm(F.col("tag_name")) == F.col("_n"), "left"))
    r = F.coalesce(F.col("_r1"), F.col("_r2"))
    return j.select("tag_name", r["sit_key"].alias("sit_key"), r["sit_id"].alias("reg_sit_id"),
                    r["category"].alias("category"), r["risk_rating"].alias("risk_rating"),
                    F.coalesce(r["risk_band"], F.lit("Unrated")).alias("risk_band"))


def file_labels(content: DataFrame) -> DataFrame:
    """Per file: first non-empty sensitivity and retention labels in page order."""
    c = with_doc_id(content).withColumn("_ord", F.struct(*ORDER))
    sens = blank_to_null(F.col("sensitivity_label"))
    ret = blank_to_null(F.col("retention_label"))
    return c.groupBy("doc_id").agg(
        F.min_by(sens, F.when(sens.isNotNull(), F.col("_ord"))).alias("sensitivity_label"),
        F.min_by(ret, F.when(ret.isNotNull(), F.col("_ord"))).alias("retention_label"))


class ContentModel:
    """Lazily built content exposure tables over one export."""

    def __init__(self, content: DataFrame, register_full: DataFrame, counts: DataFrame | None = None,
                 directory: DataFrame | None = None):
        self.content = with_doc_id(content)
        self.register_full = register_full
        self.counts = counts
        self.directory = directory

    # Intermediates every report table derives from; ``materialize`` stages them.
    STAGED = ("file_sit_tags", "labels", "file_areas", "file_user_bridge", "exposure_edges")

    def materialize(self, folder: str) -> None:
        """Write the shared intermediates once and read every later table from them.

        Staging them as Parquet in the run folder cuts the lineage, so the 18
        content tables do not each recompute the file tags, areas and edges,
        and a lost executor recomputes from the staged files.
        """
        spark = self.content.sparkSession
        for name in self.STAGED:
            getattr(self, name)().write.mode("errorifexists").parquet(f"{folder}/{name}")
            staged = spark.read.parquet(f"{folder}/{name}")
            setattr(self, name, lambda staged=staged: staged)

    def detections(self) -> DataFrame:
        return content_sit_detections(self.content.drop("doc_id"))

    def tag_register(self, tags: DataFrame) -> DataFrame:
        return tag_register(tags, self.register_full)

    def file_sit_tags(self) -> DataFrame:
        sit = self.content.where(F.col("tag_type") == SIT_TAG)
        rows = sit.groupBy("doc_id", "tag_name").agg(F.count(F.lit(1)).alias("observed_count"))
        reg = self.tag_register(rows)
        dets = self.detections().select("doc_id", F.col("sit_id").alias("reg_sit_id"), "low", "medium", "high")
        j = rows.join(reg, "tag_name", "left").join(dets, ["doc_id", "reg_sit_id"], "left")
        return j.select("doc_id", "tag_name", "observed_count",
                        *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in ("low", "medium", "high")],
                        "risk_rating", "risk_band", "sit_key", "category")

    def labels(self) -> DataFrame:
        return file_labels(self.content.drop("doc_id"))

    def label_coverage(self) -> DataFrame:
        files = self.content.select("workload", "doc_id").distinct()
        tags = self.file_sit_tags().groupBy("doc_id").agg(
            F.max((F.col("risk_band") == "Critical").cast("int")).alias("_crit"))
        j = files.join(tags.withColumn("_sit", F.lit(1)), "doc_id", "left").join(self.labels(), "doc_id", "left")
        has_sit = F.col("_sit").isNotNull()
        labelled = F.col("sensitivity_label").isNotNull()
        g = j.groupBy("workload").agg(
            F.count_if(has_sit).alias("files_with_sit"),
            F.count_if(has_sit & ~labelled).alias("unlabelled_files_with_sit"),
            F.count_if(has_sit & ~labelled & (F.col("_crit") == 1)).alias("critical_unlabelled_files"),
            F.count_if(labelled).alias("files_with_sensitivity_label"),
            F.count_if(F.col("retention_label").isNotNull()).alias("files_with_retention_label"),
            F.count_if(has_sit & labelled).alias("_lab_sit"))
        return g.select("workload", "files_with_sit", "unlabelled_files_with_sit", "critical_unlabelled_files",
                        "files_with_sensitivity_label", "files_with_retention_label",
                        F.when(F.col("files_with_sit") > 0, F.col("_lab_sit") * 100.0 / F.col("files_with_sit"))
                        .alias("coverage_pct"))

    def ordinary_counts(self) -> DataFrame:
        c = self.counts
        return c.where(~F.col("location").isin(*SPECIAL_LOCATIONS))

    def sit_exposure(self) -> DataFrame:
        # every SIT of the ledger, with the items of its ordinary rows
        counted = F.when(~F.col("location").isin(*SPECIAL_LOCATIONS) & (F.col("item_count") > 0), F.col("item_count"))
        items = (self.counts.where(F.col("tag_type") == SIT_TAG)
                 .groupBy("tag_name").agg(F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("items")))
        tags = self.file_sit_tags().groupBy("tag_name").agg(
            F.count_distinct("doc_id").alias("tagged_files"),
            F.count_distinct(F.when(F.col("low") + F.col("medium") + F.col("high") > 0, F.col("doc_id")))
            .alias("detected_files"),
            F.sum("high").cast("bigint").alias("high_confidence_matches"))
        j = items.join(tags, "tag_name", "full")
        reg = self.tag_register(j)
        return (j.join(reg, "tag_name", "left")
                .select("tag_name", "category", "risk_band",
                        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                        F.coalesce("tagged_files", F.lit(0)).cast("bigint").alias("tagged_files"),
                        F.coalesce("detected_files", F.lit(0)).cast("bigint").alias("detected_files"),
                        F.coalesce("high_confidence_matches", F.lit(0)).cast("bigint").alias("high_confidence_matches"))
                .orderBy(F.col("items").desc(), "tag_name"))

    def location_exposure(self) -> DataFrame:
        c = self.ordinary_counts()
        reg = self.tag_register(c.where(F.col("tag_type") == SIT_TAG))
        c = c.join(reg.select("tag_name", F.col("risk_band").alias("_band")), "tag_name", "left")
        pos = F.when(F.col("item_count") > 0, F.col("item_count"))
        hc = (F.col("tag_type") == SIT_TAG) & F.col("_band").isin("High", "Critical")
        items = c.groupBy("location", "workload").agg(
            F.coalesce(F.sum(pos), F.lit(0)).cast("bigint").alias("items"),
            F.coalesce(F.sum(F.when(hc, pos)), F.lit(0)).cast("bigint").alias("high_critical_items"))
        tagged = self.content.groupBy("location", "workload").agg(
            F.count_distinct(F.when(F.col("tag_type") == SIT_TAG, F.col("doc_id"))).alias("tagged_files"))
        j = items.join(tagged, ["location", "workload"], "full")
        return j.select("location", "workload", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                        F.coalesce("high_critical_items", F.lit(0)).cast("bigint").alias("high_critical_items"),
                        F.coalesce("tagged_files", F.lit(0)).cast("bigint").alias("tagged_files"))

    def file_areas(self) -> DataFrame:
        """Per file: its area (URL up to the last '/') and the first location seen for it."""
        area = F.regexp_extract(F.col("file_url"), r"^(.*)/[^/]*$", 1)
        return self.content.where(area != "").select("doc_id", area.alias("area"), "location", "workload",
                                                     F.struct(*ORDER).alias("_ord"))

    def file_locations(self) -> DataFrame:
        """Per file with an area: its first location in page order."""
        return self.file_areas().groupBy("doc_id").agg(F.min_by("location", "_ord").alias("location"))

    def file_users(self) -> DataFrame:
        """Each person on a file once, whether they created it, changed it or both."""
        return self.file_user_bridge().select(
            "doc_id", F.coalesce("address", "display_name").alias("user"), "department").distinct()

    def content_areas(self) -> DataFrame:
        fa = self.file_areas()
        per = fa.groupBy("area").agg(F.min_by("location", "_ord").alias("location"),
                                     F.count_distinct("doc_id").alias("files"))
        rest = F.when(F.col("area").startswith(F.col("location")),
                      F.expr("substring(area, length(location) + 1)"))
        segs = F.filter(F.split(F.coalesce(rest, F.lit("")), "/"), lambda x: x != "")
        return per.select("area", "location", F.size(segs).cast("int").alias("depth"), "files",
                          (F.size(segs) > 6).alias("is_deep"),
                          *[F.try_element_at(segs, F.lit(i)).alias(f"level_{i}") for i in (1, 2, 3)])

    def area_tags(self) -> DataFrame:
        """file_sit_tags rows with their file's area and sensitivity label."""
        areas = self.file_areas().select("doc_id", "area").distinct()
        return self.file_sit_tags().join(areas, "doc_id").join(self.labels(), "doc_id", "left")

    def area_hotspots(self) -> DataFrame:
        t = self.area_tags()
        g = t.groupBy("area").agg(
            F.count(F.lit(1)).alias("pairs"), F.count_distinct("tag_name").alias("distinct_sits"),
            F.coalesce(F.sum("risk_rating"), F.lit(0)).cast("bigint").alias("risk_pressure"),
            F.count_distinct("doc_id").alias("tagged_files"),
            F.count_distinct(F.when(F.col("sensitivity_label").isNotNull(), F.col("doc_id"))).alias("_lab"))
        return (g.select("area", "pairs", "distinct_sits", "risk_pressure", "tagged_files",
                         (F.col("risk_pressure") / F.col("tagged_files")).alias("risk_density"),
                         (F.col("_lab") * 100.0 / F.col("tagged_files")).alias("label_coverage_pct"))
                .orderBy(F.col("risk_density").desc(), "area"))

    # -- users, graph, flows, findings (this library's own model) --------------------
    def file_user_bridge(self) -> DataFrame:
        """Every creator and modifier of each file, matched to the directory by normalised display name."""
        roles = self.content.select("doc_id", F.explode(F.array(
            F.struct(F.lit("creator").alias("role"), F.col("user_created").alias("display_name")),
            F.struct(F.lit("modifier").alias("role"), F.col("user_modified").alias("display_name")))).alias("x")) \
            .select("doc_id", "x.role", "x.display_name").where(blank_to_null(F.col("display_name")).isNotNull()) \
            .distinct()
        if self.directory is None:
            return roles.select("doc_id", "role", "display_name", F.lit(None).cast("string").alias("address"),
                                F.lit("Unmapped").alias("department"))
        from dataward.operators.reference import directory_primaries, map_org_fields
        prim = directory_primaries(self.directory)
        people = (prim.withColumn("_n", norm(F.col("display_name"))).groupBy("_n")
                  .agg(F.min_by("primary_address", "row_no").alias("address")))
        org = map_org_fields(self.directory).select("address", "department", "division")
        return (roles.join(people, norm(F.col("display_name")) == F.col("_n"), "left").drop("_n")
                .join(org, "address", "left")
                .select("doc_id", "role", "display_name", "address",
                        F.coalesce("department", F.lit("Unmapped")).alias("department"),
                        F.coalesce("division", F.lit("Unknown")).alias("division")))

    def exposure_edges(self) -> DataFrame:
        """Weighted edges location->area, area->SIT and user->area; weight = risk pressure."""
        t = self.area_tags()
        loc = self.file_locations()
        tl = t.join(loc, "doc_id", "left")
        rating = F.coalesce(F.col("risk_rating"), F.lit(0))
        metrics = [F.count_distinct("doc_id").alias("files"), F.count(F.lit(1)).alias("sit_pairs"),
                   F.sum(rating).cast("bigint").alias("risk_pressure"),
                   F.sum("high").cast("bigint").alias("high_confidence_matches")]
        la = tl.groupBy(F.concat(F.lit("location:"), F.col("location")).alias("source"),
                        F.concat(F.lit("area:"), F.col("area")).alias("target")).agg(*metrics) \
            .withColumn("edge_type", F.lit("location_area"))
        asit = tl.groupBy(F.concat(F.lit("area:"), F.col("area")).alias("source"),
                          F.concat(F.lit("sit:"), F.col("tag_name")).alias("target")).agg(*metrics) \
            .withColumn("edge_type", F.lit("area_sit"))
        users = self.file_users().select("doc_id", "user")
        ua = tl.join(users, "doc_id").groupBy(F.concat(F.lit("user:"), F.col("user")).alias("source"),
                                              F.concat(F.lit("area:"), F.col("area")).alias("target")).agg(*metrics) \
            .withColumn("edge_type", F.lit("user_area"))
        return la.unionByName(asit).unionByName(ua).withColumn("weight", F.col("risk_pressure"))

    def exposure_graph(self, top_k: int = 25) -> DataFrame:
        """Edges with both directions' adjacency rank and a focus flag for the top ``top_k`` per type."""
        e = self.exposure_edges()
        order = [F.col("weight").desc(), F.col("source"), F.col("target")]
        return row_number_within(e, ["edge_type"], order, "rank_in_type") \
            .withColumn("is_focus", F.col("rank_in_type") <= top_k)

    def graph_nodes(self) -> DataFrame:
        e = self.exposure_edges()
        ends = e.select(F.col("source").alias("node"), "weight", "files").unionByName(
            e.select(F.col("target").alias("node"), "weight", "files"))
        return ends.groupBy("node").agg(F.sum("weight").cast("bigint").alias("node_size"),
                                        F.count(F.lit(1)).alias("degree")) \
            .withColumn("node_type", F.substring_index(F.col("node"), ":", 1))

    def graph_adjacency(self) -> DataFrame:
        e = self.exposure_edges()
        fwd = e.select(F.col("source").alias("node"), F.col("target").alias("neighbour"), "edge_type", "weight",
                       "files", "sit_pairs", "risk_pressure", "high_confidence_matches")
        back = e.select(F.col("target").alias("node"), F.col("source").alias("neighbour"), "edge_type", "weight",
                        "files", "sit_pairs", "risk_pressure", "high_confidence_matches")
        return fwd.unionByName(back)

    def area_clusters(self) -> DataFrame:
        """One cluster per (workload, location, top folder), ranked by risk pressure."""
        areas = self.content_areas()
        wl = self.file_areas().groupBy("area").agg(F.min_by("workload", "_ord").alias("workload"))
        tags = self.area_tags().groupBy("area").agg(
            F.count_distinct("doc_id").alias("files_with_sit"),
            F.coalesce(F.sum("risk_rating"), F.lit(0)).cast("bigint").alias("risk_pressure"),
            F.sum("high").cast("bigint").alias("high_confidence_matches"))
        a = areas.join(wl, "area", "left").join(tags, "area", "left")
        g = a.groupBy("workload", "location", F.coalesce("level_1", F.lit("")).alias("top_folder")).agg(
            F.count(F.lit(1)).alias("areas"), F.sum("files").cast("bigint").alias("files"),
            F.coalesce(F.sum("files_with_sit"), F.lit(0)).cast("bigint").alias("files_with_sit"),
            F.coalesce(F.sum("risk_pressure"), F.lit(0)).cast("bigint").alias("risk_pressure"),
            F.coalesce(F.sum("high_confidence_matches"), F.lit(0)).cast("bigint").alias("high_confidence_matches"))
        g = g.withColumn("risk_density", F.when(F.col("files_with_sit") > 0,
                                                F.col("risk_pressure") / F.col("files_with_sit")))
        order = [F.col("risk_pressure").desc(), F.col("workload"), F.col("location"), F.col("top_folder")]
        return global_row_number(g, order, "cluster_rank")

    def exposure_flows(self) -> DataFrame:
        """Staged flows department->user->location and location->SIT->band, weighted by risk."""
        t = self.area_tags()
        loc = self.file_locations()
        tagged = t.join(loc, "doc_id", "left").withColumn("_risk", F.coalesce(F.col("risk_rating"), F.lit(0)))
        by_user = tagged.join(self.file_users(), "doc_id")

        def stage(flow, name, src, dst):
            rows = by_user if flow == "user_location" else tagged
            return (rows.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
                    .groupBy(F.col(src).cast("string").alias("source"), F.col(dst).cast("string").alias("target"))
                    .agg(F.sum("_risk").cast("bigint").alias("weight"), F.count_distinct("doc_id").alias("files"))
                    .withColumn("flow", F.lit(flow)).withColumn("stage", F.lit(name)))
        out = (stage("user_location", "department_user", "department", "user")
               .unionByName(stage("user_location", "user_location", "user", "location"))
               .unionByName(stage("sensitivity", "location_sit", "location", "tag_name"))
               .unionByName(stage("sensitivity", "sit_band", "tag_name", "risk_band")))
        order = [F.col("weight").desc(), F.col("source"), F.col("target")]
        return row_number_within(out, ["flow", "stage"], order, "rank_in_stage")

    def executive_findings(self, k: int = 10) -> DataFrame:
        """Top ``k`` riskiest areas, locations with unlabelled critical files, unrated SITs by volume."""
        sev_rank = {"Critical": 4, "High": 3, "Medium": 2, "Low": 1, "Unrated": 0}
        t = self.area_tags()
        band_num = F.create_map(*[x for kv in sev_rank.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        back = F.create_map(*[x for kv in sev_rank.items() for x in (F.lit(kv[1]), F.lit(kv[0]))])
        areas = t.groupBy("area").agg(F.coalesce(F.sum("risk_rating"), F.lit(0)).cast("double").alias("metric"),
                                      F.max(band_num[F.col("risk_band")]).alias("_sev"))
        areas = areas.select(F.lit("risky_area").alias("finding_type"), F.col("area").alias("subject"), "metric",
                             back[F.col("_sev")].alias("severity"))
        loc = self.file_locations()
        crit = (t.where((F.col("risk_band") == "Critical") & F.col("sensitivity_label").isNull())
                .join(loc, "doc_id").groupBy("location")
                .agg(F.count_distinct("doc_id").cast("double").alias("metric"))
                .select(F.lit("unlabelled_critical_location").alias("finding_type"), F.col("location").alias("subject"),
                        "metric", F.lit("Critical").alias("severity")))
        unrated = (self.sit_exposure().where(F.col("risk_band") == "Unrated")
                   .select(F.lit("unrated_sit").alias("finding_type"), F.col("tag_name").alias("subject"),
                           F.col("items").cast("double").alias("metric"), F.lit("Unrated").alias("severity")))
        allf = areas.unionByName(crit).unionByName(unrated)
        w = Window.partitionBy("finding_type").orderBy(F.col("metric").desc(), "subject")
        return allf.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _looked_up(index: DataFrame, limit: int, url=None, url_like=None, doc_id=None, site_prefix=None,
               page_file=None, tag=None, workload=None) -> DataFrame:
    """The first ``limit`` index rows (0: all) that match every given filter, in page order.

    One of the first five filters is required, so that a lookup never returns the whole index.
    """
    if all(v is None for v in (url, url_like, doc_id, site_prefix, page_file)):
        raise ValueError("give at least one of url, url_like, doc_id, site_prefix, page_file")
    hits = index
    for column, value in (("file_url", url), ("doc_id", doc_id), ("page_file", page_file), ("tag_name", tag),
                          ("workload", workload)):
        if value is not None:
            hits = hits.where(F.col(column) == value)
    if url_like is not None:
        hits = hits.where(F.col("file_url").like(url_like))
    if site_prefix is not None:
        hits = hits.where(F.col("location").startswith(F.lit(site_prefix)))
    hits = hits.orderBy("page_file", "page_offset", "file_url")
    return hits.limit(limit) if limit else hits


def lookup_index(content: DataFrame, limit: int = 50, **filters) -> DataFrame:
    """Index rows of the content records that match all given filters, in page order."""
    return _looked_up(content_record_index(content), limit, **filters)


def lookup_written(spark: SparkSession, path: str, limit: int = 50, **filters) -> DataFrame:
    """The same from an index written by ``write_record_index``, of which only matching parts are read."""
    return _looked_up(spark.read.parquet(path), limit, **filters)


def record_lookup(content: DataFrame, limit: int = 50, **filters) -> DataFrame:
    """Content records that match all given filters, in page order, with their raw record as JSON."""
    raw = F.to_json(F.struct(*content.columns)).alias("raw_record")
    return _looked_up(content_record_index(content, raw), limit, **filters)


def content_activity_overlap(index: DataFrame, activities: DataFrame, detections: DataFrame) -> DataFrame:
    """Per content location: inventoried files, those seen in activity, their activities and detections.

    ``activities`` holds ``record_identity`` and ``file_path`` of unique activities;
    ``detections`` one row per kept detection with its ``record_identity``.
    """
    files = index.select("location", F.lower(strip(F.col("file_url"))).alias("fkey")).distinct()
    acts = activities.select("record_identity", F.lower(strip(F.col("file_path"))).alias("fkey")) \
        .where(F.col("fkey").isNotNull())
    per_act = detections.groupBy("record_identity").agg(F.count(F.lit(1)).alias("_d"))
    matched = files.join(acts, "fkey").join(per_act, "record_identity", "left")
    inv = files.groupBy("location").agg(F.count(F.lit(1)).alias("files_in_inventory"))
    m = matched.groupBy("location").agg(
        F.count_distinct("fkey").alias("files_with_activity"),
        F.count_distinct("record_identity").alias("activities"))
    # detections of distinct matched activities per location
    d = (matched.select("location", "record_identity", "_d").distinct().groupBy("location")
         .agg(F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("detections")))
    return m.join(inv, "location").join(d, "location").select(
        "location", "files_in_inventory", "files_with_activity", "activities", "detections")
