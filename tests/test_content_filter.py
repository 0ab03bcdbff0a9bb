"""Conditions reach every table of the content model: worked out by hand on made-up files, and against filtered inputs."""

import pytest

from dataward.operators import content_measures as M
from dataward.operators.content import ContentModel
from dataward.operators.content_filter import narrowed
from dataward.operators.reference import risk_register_full

SIT = "SensitiveInformationType"
CARD, PHONE = "11111111-1111-1111-1111-111111111111", "22222222-2222-2222-2222-222222222222"
RECORDS = "page_path page_offset tag_type tag_name workload location file_url user_created sensitivity_label sit_data".split()
EMPTY = ("file_source_url", "file_name", "sensitive_info_types", "retention_label", "user_modified", "last_modified")


def found(sit, high):
    return '[{"Id": "%s", "HighCount": %d}]' % (sit, high)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(SIT, "Card", "SPO", "s", "s/a/1", "Ann", None, found(CARD, 3)),
            (SIT, "Phone", "SPO", "s", "s/a/1", "Ann", None, found(PHONE, 1)),
            (SIT, "Phone", "SPO", "s", "s/b/2", "Bob", "Secret", found(PHONE, 4)),
            (SIT, "Card", "ODB", "t", "t/c/3", "Bob", None, found(CARD, 5)),
            ("Retention", "Keep", "ODB", "t", "t/c/4", None, None, found(CARD, 2)),
            (SIT, None, None, None, None, None, None, None)]
    content = spark.createDataFrame(
        [("p", n, *r, *[None] * len(EMPTY)) for n, r in enumerate(rows)],
        ", ".join(f"{c} {'long' if c == 'page_offset' else 'string'}" for c in (*RECORDS, *EMPTY)))
    register = risk_register_full(spark.createDataFrame(
        [(1, "Card", CARD, "Money", 9, None), (2, "Phone", PHONE, "People", 2, None)],
        "row_no long, sit_name string, guid_or_slug string, category string, risk_rating long, protective_marking string"))
    counts = spark.createDataFrame(
        [("SPO", SIT, "Card", "s", 5), ("SPO", SIT, "Phone", "s", 7), ("ODB", SIT, "New", "t", 3), ("ODB", "Retention", "Keep", "t", 2)],
        "workload string, tag_type string, tag_name string, location string, item_count long")
    people = spark.createDataFrame(
        [(1, "ann@d.example", None, "Ann", "Law"), (2, "bob@d.example", None, "Bob", "Sales")],
        "row_no long, user_principal_name string, mail string, display_name string, department string") \
        .selectExpr("*", "CAST(NULL AS string) AS company_name", "CAST(NULL AS string) AS job_title",
                    "CAST(NULL AS string) AS on_premises_dn")
    return ContentModel(content, register, counts, people)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# items, places and classifiers of the ledger; files with a classifier, tags and files; high-confidence matches
TOTALS = {
    "all": ({}, {}, (17, 2, 3, 4, 5, 5), 15),
    "place": ({"location": ["t"]}, {}, (5, 1, 1, 1, 1, 2), 7),
    "no place": ({"workload": [None]}, {}, (0, 0, 0, 1, 1, 1), None),
    "person": ({"person": ["Bob"]}, {}, (17, 2, 3, 2, 2, 2), 9),
    "others": ({}, {"person": ["Bob", "Ann"]}, (17, 2, 3, 1, 1, 2), 2),
    "label": ({"sensitivity_label": ["Secret"]}, {}, (17, 2, 3, 1, 1, 1), 4),
    "area": ({}, {"area": ["t/c", None]}, (17, 2, 3, 2, 3, 2), 8),
    "band": ({"risk_band": ["Critical"]}, {}, (5, 1, 1, 2, 2, 3), 10),
    "name": ({"tag_name": ["Phone"]}, {}, (7, 1, 1, 2, 2, 2), 5),
    "other names": ({}, {"tag_name": ["Card"]}, (10, 2, 2, 3, 3, 3), 5),
    "both": ({"category": ["Money"], "person": ["Ann"]}, {}, (5, 1, 1, 1, 1, 1), 3),
}


@pytest.mark.parametrize("name", TOTALS)
def test_conditions_reach_every_table(model, name):
    include, exclude, inventory, high = TOTALS[name]
    part = narrowed(model, include, exclude)
    assert rows(M.inventory_measures(part, by=())) == [inventory]
    assert part.detections().agg({"high": "sum"}).first()[0] == high


@pytest.mark.parametrize("measure", [M.inventory_measures, M.confidence_measures, M.content_risk_measures, M.user_exposure,
                                     M.area_measures, M.cluster_measures, M.flow_measures, M.finding_measures,
                                     M.focus_edge_measures, M.neighbourhood_measures, M.file_evidence,
                                     ContentModel.label_coverage, ContentModel.sit_exposure,
                                     ContentModel.location_exposure, ContentModel.area_hotspots])
def test_measures_equal_those_of_a_filtered_input(model, measure):
    there = "location = 's'"
    alone = ContentModel(model.content.where(there), model.register_full, model.counts.where(there), model.directory)
    got = rows(measure(narrowed(model, {"location": ["s"]})))
    assert got and got == rows(measure(alone))


def test_other_tags_still_tell_a_files_label_and_people(model):
    part = narrowed(model, {"tag_name": ["Phone"]})
    assert rows(part.label_coverage()) == [("SPO", 2, 1, 0, 1, 0, 50.0)]
    assert rows(M.user_exposure(part)) == [("Law", 1, 1, 1), ("Sales", 1, 1, 1)]


def test_measures_group_by_other_attributes(model):
    assert rows(M.area_measures(model, by=("risk_band",)).select("risk_band", "areas", "area_high_confidence_matches")) == [
        ("Critical", 2, 8), ("Low", 2, 5)]
    assert rows(M.inventory_measures(model, by=("location",)).select("location", "aggregate_items", "unique_files")) == [
        ("s", 12, 2), ("t", 5, 2), (None, 0, 1)]
    assert rows(M.content_risk_measures(model, by=()).select("risk_weighted_aggregate_items", "unrated_sits")) == [(59, 1)]


def test_unknown_attributes_are_refused(model):
    with pytest.raises(ValueError, match="colour"):
        narrowed(model, {"colour": ["red"]})
