"""Content measures agree with straightforward pandas computations over the raw tables."""

import hashlib
import os

import pandas as pd
import pytest

from dataward.plans import content


@pytest.fixture(scope="module")
def raw(data_dir):
    root = os.path.join(data_dir, "sf0.01")
    c = pd.read_parquet(os.path.join(root, "content_records.parquet"))

    def doc_id(r):
        key = r.file_url if (r.file_url or "") != "" else f"{r.file_source_url or ''}|{r.file_name or ''}"
        return hashlib.sha1(key.encode("utf-8")).hexdigest()
    c["doc_id"] = [doc_id(r) for r in c.itertuples()]
    counts = pd.read_parquet(os.path.join(root, "location_counts.parquet"))
    return root, c, counts


def test_inventory_measures(spark, raw):
    root, c, counts = raw
    got = content.inventory_measures(spark, root).toPandas().set_index("workload")
    files = c.groupby("workload")["doc_id"].nunique()
    for w, n in files.items():
        assert got.loc[w, "unique_files"] == n
    ordinary = counts[~counts.location.isin(["ERROR", "NONE", "_FILECOUNT"]) & (counts.item_count > 0)]
    for w, n in ordinary.groupby("workload")["item_count"].sum().items():
        assert got.loc[w, "aggregate_items"] == n


def test_file_evidence_has_one_row_per_file_tag(spark, raw):
    root, _, _ = raw
    assert content.file_evidence(spark, root).count() == content.file_sit_tags(spark, root).count()


def test_confidence_matches_sum_detections(spark, raw):
    root, _, _ = raw
    got = content.confidence_measures(spark, root).agg({"confidence_matches": "sum"}).first()[0]
    want = content.content_sit_detections(spark, root).agg({"total": "sum"}).first()[0]
    assert got == want


def test_exposure_graph_ranks_match_partitioned_window(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    m = content.model(spark, os.path.join(data_dir, "odd"))
    g = m.exposure_graph()
    w = Window.partitionBy("edge_type").orderBy(F.col("weight").desc(), "source", "target")
    ref = m.exposure_edges().withColumn("want", F.row_number().over(w))
    joined = g.join(ref.select("edge_type", "source", "target", "want"), ["edge_type", "source", "target"])
    assert joined.count() == g.count()
    assert joined.where("want != rank_in_type").count() == 0


def test_content_files_one_row_per_document(spark, raw):
    root, c, _ = raw
    got = content.content_files(spark, root).toPandas()
    assert got.doc_id.is_unique
    assert set(got.doc_id) == set(c.doc_id)
    ok = got.relative_path.notna()
    assert (got.loc[ok, "depth"] == got.loc[ok, "relative_path"].str.count("/")).all()


def test_content_locations_count_files(spark, raw):
    root, c, _ = raw
    got = content.content_locations(spark, root).toPandas()
    want = c.groupby(["location", "workload"], dropna=False)["doc_id"].nunique()
    assert len(got) == len(want)
    for r in got.itertuples():
        if r.location is not None and r.workload is not None:
            assert want[(r.location, r.workload)] == r.files


def test_location_sit_facts_sum_to_the_ledger(spark, raw):
    root, _, counts = raw
    got = content.location_sit_facts(spark, root).toPandas()
    assert not got.duplicated(["location", "workload", "tag_name"]).any()
    ledger = counts[~counts.location.isin(["ERROR", "NONE", "_FILECOUNT"]) & (counts.item_count > 0)
                    & (counts.tag_type == "SensitiveInformationType")]
    assert got.aggregate_items.sum() == ledger.item_count.sum()


def test_area_facts_agree_with_area_sit_facts(spark, raw):
    root, _, _ = raw
    per_sit = content.area_sit_facts(spark, root).toPandas()
    per_area = content.area_facts(spark, root).toPandas().set_index("area")
    assert per_area.index.is_unique
    sums = per_sit.groupby("area")[["pairs", "risk_score"]].sum()
    assert (per_area.loc[sums.index, "pairs"] == sums.pairs).all()
    assert (per_area.loc[sums.index, "risk_score"] == sums.risk_score).all()
    bands = per_area[[c for c in per_area.columns if c.endswith("_pairs")]].sum(axis=1)
    assert (bands == per_area.pairs).all()


def test_content_build_writes_every_table(spark, data_dir, tmp_path):
    from dataward.plans import builds
    root = os.path.join(data_dir, "odd")
    written = builds.content_model_build(spark, root, str(tmp_path / "content"))
    counts = {r.table_name: r.row_count for r in written.collect()}
    assert set(counts) == set(builds.CONTENT_TABLES + builds.CONTENT_DIMS)
    for name in ("content_files", "location_sit_facts", "area_facts", "sit_exposure"):
        assert counts[name] == getattr(content, name)(spark, root).count()
