"""Content inventory jobs: each takes ``(spark, root)`` and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dataward.operators import content as C
from dataward.operators import content_review as V
from dataward.operators.content_filter import Values, narrowed
from dataward.plans.context import star, tables


def model(spark: SparkSession, root: str, include: Values | None = None, exclude: Values | None = None) -> C.ContentModel:
    """The content model of ``root``, or the part that meets the conditions, as ``content_filter.narrowed`` tells."""
    t = tables(spark, root)
    whole = C.ContentModel(t.content_records, star(spark, root).register_full, t.location_counts, t.user_directory)
    return narrowed(whole, include, exclude) if include or exclude else whole


def normalize_content(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_content(tables(spark, root).content_records)


def content_record_index(spark: SparkSession, root: str) -> DataFrame:
    return C.content_record_index(tables(spark, root).content_records)


def dedup_content(spark: SparkSession, root: str) -> DataFrame:
    return C.dedup_content(tables(spark, root).content_records)


def tag_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.tag_catalog(tables(spark, root).content_records)


def skip_classifiers(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return C.skip_classifiers(t.location_counts, t.excluded_sits)


def content_sit_detections(spark: SparkSession, root: str) -> DataFrame:
    return C.content_sit_detections(tables(spark, root).content_records)


def file_sit_tags(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).file_sit_tags().select(
        "doc_id", "tag_name", "observed_count", "low", "medium", "high", "risk_rating", "risk_band")


def label_coverage(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).label_coverage()


def sit_exposure(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).sit_exposure()


def location_exposure(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).location_exposure()


def content_areas(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).content_areas()


def area_hotspots(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).area_hotspots()


def file_user_bridge(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).file_user_bridge()


def exposure_graph(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).exposure_graph()


def graph_nodes(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).graph_nodes()


def graph_adjacency(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).graph_adjacency()


def area_clusters(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).area_clusters()


def exposure_flows(spark: SparkSession, root: str, **conditions) -> DataFrame:
    return model(spark, root, **conditions).exposure_flows()


def executive_findings(spark: SparkSession, root: str, k: int = 10, **conditions) -> DataFrame:
    return model(spark, root, **conditions).executive_findings(k)


def record_lookup(spark: SparkSession, root: str, limit: int = 50, **filters) -> DataFrame:
    """The first ``limit`` content records of a URL, URL pattern, document, site or page; one of these is required."""
    return C.record_lookup(tables(spark, root).content_records, limit, **filters)


def lookup_index(spark: SparkSession, root: str, limit: int = 50, **filters) -> DataFrame:
    """As ``record_lookup``, but the index rows only."""
    return C.lookup_index(tables(spark, root).content_records, limit, **filters)


def file_share_index(spark: SparkSession, root: str) -> DataFrame:
    """The first index rows of the agency's file-share sites."""
    return lookup_index(spark, root, site_prefix="https://files.agency.example/sites/")


def web_records(spark: SparkSession, root: str) -> DataFrame:
    """The first content records found at a web address."""
    return record_lookup(spark, root, url_like="http%")


def content_activity_overlap(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    index = C.content_record_index(s.t.content_records)
    return C.content_activity_overlap(index, s.unique.select("record_identity", "file_path"),
                                      s.fact_activity_sit_full.select("record_identity"))


# -- content report measures ----------------------------------------------------------

def _measure(name: str):
    from dataward.operators import content_measures as CM
    measure = getattr(CM, name)

    def job(spark: SparkSession, root: str, include: Values | None = None, exclude: Values | None = None,
            **params) -> DataFrame:
        return measure(model(spark, root, include, exclude), **params)
    job.__name__ = name
    job.__doc__ = measure.__doc__
    return job


inventory_measures = _measure("inventory_measures")
confidence_measures = _measure("confidence_measures")
content_risk_measures = _measure("content_risk_measures")
user_exposure = _measure("user_exposure")
area_measures = _measure("area_measures")
cluster_measures = _measure("cluster_measures")
flow_measures = _measure("flow_measures")
finding_measures = _measure("finding_measures")
focus_edge_measures = _measure("focus_edge_measures")
neighbourhood_measures = _measure("neighbourhood_measures")
file_evidence = _measure("file_evidence")


# -- content dimensions and facts ------------------------------------------------------

def _dim(name: str):
    from dataward.operators import content_dims as CD
    build = getattr(CD, name)

    def job(spark: SparkSession, root: str) -> DataFrame:
        return build(model(spark, root))
    job.__name__ = name
    job.__doc__ = build.__doc__
    return job


content_files = _dim("content_files")
content_locations = _dim("content_locations")
location_sit_facts = _dim("location_sit_facts")
area_sit_facts = _dim("area_sit_facts")
area_facts = _dim("area_facts")


def content_slice(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Files, matches, risk and items by workload and band, or by any other attributes and filters."""
    return V.content_slice(model(spark, root), **filters)


def under_labelled_files(spark: SparkSession, root: str) -> DataFrame:
    return V.under_labelled_files(tables(spark, root).content_records, star(spark, root).register_full)


def leaver_site_review(spark: SparkSession, root: str) -> DataFrame:
    return V.leaver_sites(model(spark, root))
