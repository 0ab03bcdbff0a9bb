"""Small made-up inputs for rules that the regular tables seldom exercise."""

import pytest
from pyspark.sql import functions as F

from dataward.functions.jsontext import object_items
from dataward.operators.content import ContentModel, record_lookup

CONTENT = ("page_path string, page_offset long, tag_type string, tag_name string, workload string, file_url string, "
           "file_source_url string, location string, file_name string, sensitive_info_types string, sit_data string, "
           "sensitivity_label string, retention_label string, user_created string, user_modified string, "
           "last_modified string")
REGISTER = "sit_key string, sit_id string, sit_name string, category string, risk_rating long, risk_band string, ord int"


@pytest.fixture(scope="module")
def content(spark):
    def hit(offset, name, created, modified):
        url = f"https://a.example/docs/{name}"
        return ("p.json", offset, "SensitiveInformationType", "Card", "SPO", url, url, "https://a.example", name, "", None,
                None, None, created, modified, "2024-03-01")
    return spark.createDataFrame([hit(0, "x", "Ann", "Ann"), hit(1, "x", "Ann", "Bea"), hit(2, "y", None, "Cy")], CONTENT)


@pytest.fixture(scope="module")
def model(spark, content):
    register = spark.createDataFrame([("card", None, "Card", "Money", 5, "High", 0)], REGISTER)
    counts = spark.createDataFrame(
        [("SensitiveInformationType", "Card", "SPO", "https://a.example", 4),
         ("SensitiveInformationType", "Lost", "SPO", "ERROR", None)],
        "tag_type string, tag_name string, workload string, location string, item_count long")
    return ContentModel(content, register, counts)


def test_everyone_on_a_file_counts_once(model):
    people = {(r.role, r.display_name) for r in model.file_user_bridge().collect()}
    assert people == {("creator", "Ann"), ("modifier", "Ann"), ("modifier", "Bea"), ("modifier", "Cy")}
    edges = {r.source: r.sit_pairs for r in model.exposure_edges().where("edge_type = 'user_area'").collect()}
    assert edges == {"user:Ann": 1, "user:Bea": 1, "user:Cy": 1}


def test_flows_have_people_who_only_changed_a_file(model):
    flows = {(r.stage, r.source): r.weight for r in model.exposure_flows().collect()}
    assert flows["user_location", "Cy"] == 5 and flows["user_location", "Bea"] == 5
    assert flows["location_sit", "https://a.example"] == 10


def test_exposure_lists_classifiers_that_only_failed(model):
    assert {r.tag_name: r["items"] for r in model.sit_exposure().collect()} == {"Card": 4, "Lost": 0}


def test_lookup_needs_a_filter_and_keeps_page_order(content):
    with pytest.raises(ValueError):
        record_lookup(content, tag="Card")
    found = record_lookup(content, url_like="%/x", limit=1).collect()
    assert [r.page_offset for r in found] == [0] and '"file_name":"x"' in found[0].raw_record


def test_text_items_are_no_objects(spark):
    text = r'[{"Id": 1}, "{\"Id\": 2}", 3, {"Id": {"x": "y"}}]'
    got = spark.createDataFrame([(text,)], "t string").select(object_items(F.col("t"), decode_strings=False)).first()[0]
    assert [x.replace(" ", "") for x in got] == ['{"Id":1}', '{"Id":{"x":"y"}}']
