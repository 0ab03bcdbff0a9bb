"""Content slices, labels, personal sites and the lasting store, against rules worked out by hand on made-up rows."""

import datetime

import pytest

from dataward.operators import content, content_review
from dataward.operators.reference import risk_register_full
from dataward.sinks.content_store import merge_run, merged_runs, stored_files

SIT = "SensitiveInformationType"
A, B = "11111111-1111-1111-1111-111111111111", "22222222-2222-2222-2222-222222222222"
COLUMNS = ("page_path string, page_offset long, tag_type string, tag_name string, workload string, file_url string, "
           "file_source_url string, location string, file_name string, sensitive_info_types string, sit_data string, "
           "sensitivity_label string, retention_label string, user_created string, user_modified string, last_modified string")


def record(n, url, location, tag="Card", label=None, ids=A, person="Ann", tag_type=SIT, modified="2024-01-01T00:00:00Z"):
    return ("p1.json", n, tag_type, tag, "SPO", url, None, location, "f", ids, None, label, None, person, None, modified)


@pytest.fixture(scope="module")
def register(spark):
    rows = [(1, "Card", A, "Money", 9, "PROTECTED"), (2, "Phone", B, "People", 2, "OFFICIAL: Sensitive")]
    return risk_register_full(spark.createDataFrame(
        rows, "row_no long, sit_name string, guid_or_slug string, category string, risk_rating long, protective_marking string"))


@pytest.fixture(scope="module")
def model(spark, register):
    rows = [record(0, "s/a/1", "s"), record(1, "S/a/1", "s", "Phone", " "), record(2, "s/a/2", "s", label="OFFICIAL"),
            record(3, "s/b/3", "s", "Phone", "OFFICIAL Sensitive/Personal", B, "Bob"),
            record(4, "s/b/4", "s", label="Other"),
            record(5, "m/personal/ann_x_org/f/1", "m/personal/Ann_x_org", modified="2024-03-01T10:00:00+10:00"),
            record(6, "m/personal/ann_x_org/f/2", "m/personal/Ann_x_org", "Keep", ids="", tag_type="Retention"),
            record(7, "m/personal/bob/f", "m/personal/bob"), record(8, "m/personal/who/f", "m/personal/who", modified="?")]
    counts = [("SPO", SIT, "Card", "s", 5), ("SPO", SIT, "Card", "NONE", 7), ("SPO", SIT, "New", "t", 3), ("SPO", SIT, "Card", "s", -2)]
    people = [(1, "ann.x.org@d.example", "OU=Leavers,DC=d"), (2, "bob@d.example", "OU=Staff,DC=d")]
    directory = spark.createDataFrame([(n, a, a, a, "IT", "c", "j", dn) for n, a, dn in people],
                                      "row_no long, user_principal_name string, mail string, display_name string, "
                                      "department string, company_name string, job_title string, on_premises_dn string")
    return content.ContentModel(spark.createDataFrame(rows, COLUMNS), register, spark.createDataFrame(
        counts, "workload string, tag_type string, tag_name string, location string, item_count long"), directory)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_files_with_too_low_labels(model, register):
    got = rows_of(content_review.under_labelled_files(model.content.drop("doc_id"), register).select(
        "dedup_key", "label", "label_level", "required_level", "sits"))
    assert [r for r in got if r[0].startswith("s/")] == [("s/a/1", None, 0, 3, 1), ("s/a/2", "OFFICIAL", 1, 3, 1)]


def test_slices_filter_files_and_items(model):
    slice_ = lambda **given: rows_of(content_review.content_slice(model, **given))
    # by band: files, tags, high-confidence matches, risk pressure, items of the ledger
    assert slice_(by=["risk_band"], include={"location": ["s", "t"]}) == [
        ("Critical", 3, 3, 0, 27, 5), ("Low", 2, 2, 0, 4, 0), ("Unrated", 0, 0, 0, 0, 3)]
    assert slice_(by=[], include={"person": ["Bob"]}) == [(1, 1, 0, 2, 8)]
    assert slice_(by=[], include={"sensitivity_label": [None]}, exclude={"area": ["m/personal/bob", None]}) == [(4, 4, 0, 29, 8)]
    assert slice_(by=["category"], exclude={"category": ["Money", None]}, include={}) == [("People", 2, 2, 0, 4, 0)]
    with pytest.raises(ValueError, match="unknown"):
        content_review.content_slice(model, by=["area"])


def test_sites_of_people_who_left(model):
    got = {r.location: tuple(r)[1:] for r in content_review.leaver_sites(model).collect()}
    assert got == {"m/personal/Ann_x_org": ("leaver", "ANN.X.ORG@D.EXAMPLE", 2, 1, 1, datetime.datetime(2024, 3, 1)),
                   "m/personal/who": ("unknown", None, 1, 1, 1, None)}


def test_store_keeps_what_incomplete_exports_lack(spark, model, tmp_path):
    rows = model.content.drop("doc_id").where("location = 's'")
    tasks = lambda *status: spark.createDataFrame([(SIT, "Card", "SPO", "s", s) for s in status] or [(None,) * 5],
                                                  "tag_type string, tag_name string, workload string, location string, status string")
    store = str(tmp_path / "store")
    merge_run(spark, store, 1, rows.where("page_offset < 3"), tasks())
    merge_run(spark, store, 2, rows.where("page_offset = 2"), tasks("Completed", "Failed"))
    see = lambda: {(r.tag_name, r.file_key): (r.first_run, r.last_run, r.is_live) for r in stored_files(spark, store).collect()}
    assert see() == {("Card", "s/a/1"): (1, 1, True), ("Phone", "s/a/1"): (1, 1, True), ("Card", "s/a/2"): (1, 2, True)}
    merge_run(spark, store, 3, rows.where("page_offset = 4"), tasks("Completed"))
    merge_run(spark, store, 3, rows, tasks())  # again: nothing changes
    assert see() == {("Card", "s/a/1"): (1, 1, False), ("Phone", "s/a/1"): (1, 1, True), ("Card", "s/a/2"): (1, 2, False),
                     ("Card", "s/b/4"): (3, 3, True)}
    assert merged_runs(spark, store).count() == 3
    with pytest.raises(ValueError, match="older"):
        merge_run(spark, store, 0, rows, tasks())


def test_written_index_is_read_in_part(spark, model, tmp_path):
    path = str(tmp_path / "index")
    content.write_record_index(content.content_record_index(model.content.drop("doc_id")), path, files=4)
    got = content.lookup_written(spark, path, site_prefix="m/personal/")
    assert [r.page_offset for r in got.collect()] == [5, 6, 7, 8]
    assert "StringStartsWith" in got._jdf.queryExecution().toString()


def test_hand_made_content_tables(model):
    """File tags, catalogue, coverage and hotspots of the made-up rows."""
    files = {r.dedup_key: (r.labels, r.multi_match) for r in content.dedup_content(model.content.drop("doc_id")).collect()}
    assert files["s/a/1"] == ([f"{SIT}:Card", f"{SIT}:Phone"], True) and len(files) == 8
    assert ("Retention", "Keep", None, 1) in rows_of(content.tag_catalog(model.content))
    coverage = model.label_coverage().first()
    assert (coverage.files_with_sit, coverage.unlabelled_files_with_sit, coverage.files_with_sensitivity_label) == (8, 5, 3)
    spots = {r.area: (r.pairs, r.distinct_sits, r.risk_pressure, r.tagged_files) for r in model.area_hotspots().collect()}
    assert spots["s/a"] == (2, 1, 18, 2) and spots["s/b"] == (2, 2, 11, 2)
