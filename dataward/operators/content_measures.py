"""Content report measures over the content model.

Each function takes a ``ContentModel``, or the part of one that
``content_filter.narrowed`` selects, and returns one aggregated table: the
measure set of one report area, grouped by the attribute its pages slice by
(workload, SIT, department, stage, finding type, edge type) or by the
attributes given as ``by``.  Every measure is a hash aggregation over a model
table; ratios divide sums (null when the denominator is 0), never average
per-row ratios.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.operators.content import SIT_TAG


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _side_by_side(by: Sequence[str], *parts: DataFrame) -> DataFrame:
    """The counts of all ``parts`` in one row per group, 0 where a part lacks the group; null is a group of its own."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*by).agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in rows.columns if c not in by])


def _ledger_sits(m) -> DataFrame:
    """Ordinary SIT rows of the count ledger with their register band and rating."""
    c = m.ordinary_counts().where(F.col("tag_type") == SIT_TAG)
    reg = m.tag_register(c)
    return c.join(reg.select("tag_name", "risk_rating", "risk_band"), "tag_name", "left")


def inventory_measures(m, by: Sequence[str] = ("workload",)) -> DataFrame:
    """Per workload, location or both: aggregate items and locations of the count ledger, SITs with aggregate
    hits, files with an exported SIT, file-SIT tag rows and unique files of the inventory."""
    counts = m.ordinary_counts().where(F.col("item_count") > 0)
    ledger = counts.groupBy(*by).agg(
        F.sum("item_count").cast("bigint").alias("aggregate_items"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct(F.when(F.col("tag_type") == SIT_TAG, F.col("tag_name"))).alias("sits_with_aggregate_hits"))
    files = m.content.groupBy(*by).agg(
        F.count_distinct("doc_id").alias("unique_files"),
        F.count_distinct(F.when(F.col("tag_type") == SIT_TAG, F.col("doc_id"))).alias("files_with_exported_sit"))
    group_of = m.content.select("doc_id", *by).distinct()
    pairs = m.file_sit_tags().join(group_of, "doc_id").groupBy(*by).agg(F.count(F.lit(1)).alias("file_sit_tag_rows"))
    return _side_by_side(by, ledger, files, pairs).select(
        *by, "aggregate_items", "locations", "sits_with_aggregate_hits", "files_with_exported_sit", "file_sit_tag_rows",
        "unique_files")


def confidence_measures(m) -> DataFrame:
    """Per detected SIT: files detected, low, medium and high confidence matches and their shares."""
    d = m.detections()
    reg = m.register_full.where(F.col("sit_id").isNotNull()).select("sit_id", "sit_name", "risk_band")
    g = d.groupBy("sit_id").agg(
        F.count_distinct(F.when(F.col("total") > 0, F.col("doc_id"))).alias("detected_files"),
        *[F.sum(c).cast("bigint").alias(f"{c}_matches") for c in ("total", "low", "medium", "high")])
    g = g.withColumnRenamed("total_matches", "confidence_matches")
    return (g.join(reg, "sit_id", "left")
            .select("sit_id", "sit_name", F.coalesce("risk_band", F.lit("Unrated")).alias("risk_band"),
                    "detected_files", "confidence_matches", "low_matches", "medium_matches", "high_matches",
                    *[(_ratio(F.col(f"{c}_matches"), F.col("confidence_matches")) * 100).alias(f"{c}_pct")
                      for c in ("low", "medium", "high")]))


def content_risk_measures(m, by: Sequence[str] = ("workload",)) -> DataFrame:
    """Per workload, location or both: risk-weighted aggregate items and detected files, weighted average risk,
    critical / high-or-critical / unrated aggregate items, critical and high-or-critical
    detected files, and unrated SITs."""
    led = _ledger_sits(m).withColumn("_items", F.when(F.col("item_count") > 0, F.col("item_count")).otherwise(0))
    rating = F.coalesce(F.col("risk_rating"), F.lit(0))
    band = F.col("risk_band")
    items = led.groupBy(*by).agg(
        F.sum(F.col("_items") * rating).cast("bigint").alias("risk_weighted_aggregate_items"),
        F.sum("_items").alias("_all_items"),
        F.sum(F.when(band == "Critical", F.col("_items")).otherwise(0)).cast("bigint").alias("critical_aggregate_items"),
        F.sum(F.when(band.isin("High", "Critical"), F.col("_items")).otherwise(0)).cast("bigint")
        .alias("high_or_critical_aggregate_items"),
        F.sum(F.when(band == "Unrated", F.col("_items")).otherwise(0)).cast("bigint").alias("unrated_aggregate_items"),
        F.count_distinct(F.when(band == "Unrated", F.col("tag_name"))).alias("unrated_sits"))
    group_of = m.content.select("doc_id", *by).distinct()
    tags = m.file_sit_tags().where(F.col("low") + F.col("medium") + F.col("high") > 0).join(group_of, "doc_id")
    files = tags.groupBy(*by).agg(
        F.sum(rating).cast("bigint").alias("risk_weighted_detected_files"),
        F.count_distinct(F.when(band == "Critical", F.col("doc_id"))).alias("critical_detected_files"),
        F.count_distinct(F.when(band.isin("High", "Critical"), F.col("doc_id"))).alias("high_or_critical_detected_files"))
    j = _side_by_side(by, items, files)
    return j.select(*by, "risk_weighted_aggregate_items", "risk_weighted_detected_files",
                    _ratio(F.col("risk_weighted_aggregate_items"), F.col("_all_items")).alias("weighted_average_risk"),
                    "critical_aggregate_items", "high_or_critical_aggregate_items", "critical_detected_files",
                    "high_or_critical_detected_files", "unrated_aggregate_items", "unrated_sits")


def user_exposure(m, by: Sequence[str] = ("department",)) -> DataFrame:
    """Per department, or by role, display name, address or division: users on files, files they created or modified, and the tagged files among them."""
    bridge = m.file_user_bridge().withColumn("_user", F.coalesce("address", "display_name"))
    tagged = m.file_sit_tags().select("doc_id").distinct().withColumn("_tagged", F.lit(True))
    j = bridge.join(tagged, "doc_id", "left")
    return j.groupBy(*by).agg(
        F.count_distinct("_user").alias("users_on_files"), F.count_distinct("doc_id").alias("user_files"),
        F.count_distinct(F.when(F.col("_tagged"), F.col("doc_id"))).alias("user_file_sit_tags"))


def area_measures(m, by: Sequence[str] = ("location",)) -> DataFrame:
    """Per content location, or by area, classifier, category, band or label: areas, file-SIT pairs, distinct SITs, matches, risk pressure and
    density, SITs per file, band pair counts and label coverage of the tagged files."""
    loc = m.file_locations()
    t = m.area_tags().join(loc, "doc_id", "left")
    rating = F.coalesce(F.col("risk_rating"), F.lit(0))
    band = F.col("risk_band")
    g = t.groupBy(*by).agg(
        F.count_distinct("area").alias("areas"), F.count(F.lit(1)).alias("area_file_sit_pairs"),
        F.count_distinct("tag_name").alias("area_distinct_sits"),
        F.sum(F.col("low") + F.col("medium") + F.col("high")).cast("bigint").alias("area_total_matches"),
        F.sum("high").cast("bigint").alias("area_high_confidence_matches"),
        F.sum(rating).cast("bigint").alias("area_risk_pressure"),
        F.count_distinct("doc_id").alias("_files"),
        F.count_if(band.isin("High", "Critical")).alias("high_or_critical_pairs"),
        F.count_if(band == "Critical").alias("critical_pairs"),
        F.count_if(band == "Unrated").alias("unrated_pairs"),
        F.count_distinct(F.when(F.col("sensitivity_label").isNotNull(), F.col("doc_id"))).alias("_labelled"))
    return g.select(*by, "areas", "area_file_sit_pairs", "area_distinct_sits", "area_total_matches",
                    "area_high_confidence_matches", "area_risk_pressure",
                    _ratio(F.col("area_risk_pressure"), F.col("_files")).alias("area_risk_density"),
                    _ratio(F.col("area_file_sit_pairs"), F.col("_files")).alias("area_sits_per_file"),
                    "high_or_critical_pairs", "critical_pairs", "unrated_pairs",
                    (_ratio(F.col("_labelled"), F.col("_files")) * 100).alias("area_label_coverage_pct"))


def cluster_measures(m, by: Sequence[str] = ("workload",)) -> DataFrame:
    """Per workload, or by location or top folder: clusters, their files with SITs, risk pressure and density (ratio of sums),
    high-confidence matches and total node size (areas)."""
    c = m.area_clusters()
    g = c.groupBy(*by).agg(
        F.count(F.lit(1)).alias("graph_clusters"),
        F.sum("files_with_sit").cast("bigint").alias("cluster_files_with_sit"),
        F.sum("risk_pressure").cast("bigint").alias("cluster_risk_pressure"),
        F.sum("high_confidence_matches").cast("bigint").alias("cluster_high_confidence_matches"),
        F.sum("areas").cast("bigint").alias("cluster_node_size"))
    return g.select(*by, "graph_clusters", "cluster_files_with_sit", "cluster_risk_pressure",
                    _ratio(F.col("cluster_risk_pressure"), F.col("cluster_files_with_sit")).alias("cluster_risk_density"),
                    "cluster_high_confidence_matches", "cluster_node_size")


def flow_measures(m) -> DataFrame:
    """Per flow and stage: links, total weight (risk) and files."""
    f = m.exposure_flows()
    return f.groupBy("flow", "stage").agg(
        F.count(F.lit(1)).alias("links"), F.sum("weight").cast("bigint").alias("weight"),
        F.sum("files").cast("bigint").alias("files"))


def finding_measures(m, k: int = 10) -> DataFrame:
    """Per finding type: findings, critical and high-or-critical findings, and the summed metric."""
    f = m.executive_findings(k)
    return f.groupBy("finding_type").agg(
        F.count(F.lit(1)).alias("executive_findings"),
        F.count_if(F.col("severity") == "Critical").alias("critical_findings"),
        F.count_if(F.col("severity").isin("High", "Critical")).alias("high_or_critical_findings"),
        F.sum("metric").alias("finding_metric"))


def focus_edge_measures(m, top_k: int = 25) -> DataFrame:
    """Per edge type, over the focus edges (top ``top_k`` by weight): edges, weight, risk, files, matches."""
    e = m.exposure_graph(top_k).where("is_focus")
    return e.groupBy("edge_type").agg(
        F.count(F.lit(1)).alias("focus_edges"), F.sum("weight").cast("bigint").alias("focus_edge_weight"),
        F.sum("risk_pressure").cast("bigint").alias("focus_risk_pressure"),
        F.sum("files").cast("bigint").alias("focus_files"),
        F.sum("high_confidence_matches").cast("bigint").alias("focus_high_confidence_matches"))


def neighbourhood_measures(m, node: str | None = None) -> DataFrame:
    """One-hop neighbourhood of ``node`` (default: the node with the largest size), per edge type."""
    adj = m.graph_adjacency()
    if node is None:
        top = m.graph_nodes().agg(F.max_by("node", F.struct("node_size", "node")).alias("node"))
    else:
        top = adj.sparkSession.createDataFrame([(node,)], "node string")
    n = adj.join(F.broadcast(top), "node")
    return n.groupBy("node", "edge_type").agg(
        F.count_distinct("neighbour").alias("connected_nodes"), F.sum("weight").cast("bigint").alias("edge_weight"),
        F.sum("files").cast("bigint").alias("edge_files"), F.sum("sit_pairs").cast("bigint").alias("edge_sit_pairs"),
        F.sum("risk_pressure").cast("bigint").alias("edge_risk_pressure"),
        F.sum("high_confidence_matches").cast("bigint").alias("edge_high_confidence_matches"))


def file_evidence(m, where: Column | None = None) -> DataFrame:
    """File x SIT evidence rows: location, area, band, labels, confidence counts and last change.

    ``where`` filters on any of these columns (file, extension, SIT, location, area).
    """
    firsts = m.content.groupBy("doc_id").agg(F.min_by(
        F.struct("file_url", "file_name", "location", "workload", "last_modified"),
        F.struct("page_path", "page_offset")).alias("f"))
    areas = m.file_areas().select("doc_id", "area").dropDuplicates(["doc_id"])
    ext = F.lower(F.regexp_extract(F.col("f.file_name"), r"\.([^./\\]+)$", 1))
    out = (m.file_sit_tags().join(firsts, "doc_id").join(areas, "doc_id", "left").join(m.labels(), "doc_id", "left")
           .select("doc_id", F.col("f.file_url").alias("file_url"), F.col("f.file_name").alias("file_name"),
                   F.when(ext != "", ext).alias("extension"), F.col("f.location").alias("location"),
                   F.col("f.workload").alias("workload"), "area", "tag_name", "risk_band", "risk_rating",
                   "sensitivity_label", "retention_label", "low", "medium", "high",
                   F.col("f.last_modified").alias("last_modified")))
    return out if where is None else out.where(where)
