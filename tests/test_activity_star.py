"""Star tables, measures and reports over a few made-up activities, with results worked out by hand.

Ann uploads a file with two kinds of findings (its record comes twice), Bob, who
has left, mails a card list, and an unknown user asks an assistant at an unknown time.
"""

import json
from datetime import date, datetime

import pytest

from dataward.operators import measures as M
from dataward.operators.detections import mark_excluded
from dataward.operators.report_slice import report_slice
from dataward.operators.star import ActivityStar
from dataward.operators.star_schema import STAR_SCHEMA, conform, key_conformance
from dataward.sources.tables import Tables

CARD, NAME = "11111111-aaaa-4aaa-8aaa-111111111111", "22222222-bbbb-4bbb-8bbb-222222222222"
TEXTS = ("record_identity activity workload happened user_principal file_path item_name file_extension target_url "
         "target_domain sit_data sit_buckets policy_match email_info app_identity app_identity_category ai_app_name "
         "device_name client_ip sha256 extra_json activity_id user_type").split()
FLAGS = ("has_websearch_query", "are_files_referenced", "are_sensitive_files_referenced")
RECORD = ("page_path string, page_offset long, file_size long, " + ", ".join(f"{c} string" for c in TEXTS)
          + ", " + ", ".join(f"{c} boolean" for c in FLAGS))


def finding(sit, count, confidence):
    return {"SensitiveInfoTypeId": sit, "Count": count, "Confidence": confidence}


UPLOAD = dict(record_identity="a1", activity="FileUploaded", workload="Endpoint devices", happened="2024-03-09T10:00:00Z",
              user_principal="ann@a.example", file_path="C:\\Docs\\Plan.docx", file_size=2048, file_extension="docx",
              target_domain="Out.example", device_name="PC-1",
              sit_data=json.dumps([finding(CARD, 3, 90), finding(NAME, 2, 50)]))
MAIL = dict(record_identity="a2", activity="EmailSent", workload="Exchange", happened="2024-03-10T11:00:00Z",
            user_principal="bob@a.example", sit_data=json.dumps([finding(CARD, 20, 80)]),
            email_info=json.dumps({"Sender": "bob@a.example", "Receivers": ["x@out.example", "ann@a.example"],
                                   "Subject": "Big plan, big", "MessageID": "m1"}),
            policy_match=json.dumps({"PolicyId": "p1", "RuleId": "r1", "PolicyName": "Cards", "RuleName": "Many cards",
                                     "PolicyMode": "Enforce"}))
CHAT = dict(record_identity="a3", activity="CopilotInteraction", workload="Copilot", app_identity="Chat",
            are_files_referenced=True, extra_json=json.dumps({"AgentName": "Helper", "Odd": 1}))


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    records = [dict(page_path="p.json", page_offset=n, **r)
               for n, r in enumerate([UPLOAD, {**UPLOAD, "activity": "FileRead"}, MAIL, CHAT])]
    names = [c.split()[0] for c in RECORD.split(", ")]
    register = [c + " string" for c in ("sit_name guid_or_slug category risk_description reference_url protective_marking "
                                        "label_code classifier_type jurisdictions confidence classification_tier "
                                        "generic_classification").split()]
    tables = Tables(spark, "unused", {
        "activity_records": table([tuple(r.get(c) for c in names) for r in records], RECORD),
        "user_directory": table(
            [(1, "ann@a.example", None, "Ann", "Sales", None, None, "CN=Ann,OU=North,OU=Divisions,DC=a"),
             (2, "bob@a.example", None, "Bob", "sales", None, None, "CN=Bob,OU=Leavers,DC=a"),
             (3, "cy@a.example", None, "Cy", "Law", None, None, None)],
            "row_no long, user_principal_name string, mail string, display_name string, department string, "
            "company_name string, job_title string, on_premises_dn string"),
        "risk_register": table([(1, 9, "Card", CARD, "Money", *[None] * 9), (2, 2, "Name", NAME, "People", *[None] * 9)],
                               "row_no long, risk_rating long, " + ", ".join(register)),
        "sit_names": table([], "pair_no long, source string, source_rank int, guid string, name string"),
        "excluded_sits": table([], "sit_name string"),
        "page_manifest": table([("p.json", "2024-03-09", "done")], "page_path string, day_folder string, status string"),
    })
    made = ActivityStar(tables)
    made.materialize(str(tmp_path_factory.mktemp("star") / "staged"))
    return made


TABLES = {
    "fact_activity": ("record_identity date_key file_size has_policy has_email has_sit risk_total max_risk detection_count "
                      "target_domain originating_domain",
                      [("a1", 20240309, 2048, False, False, True, 31, 9, 2, "out.example", "a.example"),
                       ("a2", 20240310, None, True, True, True, 180, 9, 1, "out.example", "a.example"),
                       ("a3", None, None, False, False, False, 0, 0, 0, None, None)]),
    "fact_activity_detail": ("record_identity device_name agent_name extra_json",
                             [("a1", "PC-1", None, None), ("a2", None, None, None), ("a3", None, "Helper", '{"Odd":1}')]),
    "fact_copilot_interaction": ("record_identity app_identity are_files_referenced", [("a3", "Chat", True)]),
    "fact_policy_activity": ("record_identity position policy_id rule_name policy_mode",
                             [("a2", 0, "p1", "Many cards", "Enforce")]),
    "fact_email_recipient": ("record_identity position recipient recipient_domain",
                             [("a2", 0, "x@out.example", "out.example"), ("a2", 1, "ann@a.example", "a.example")]),
    "fact_email_detail": ("record_identity sender subject message_id recipient_count",
                          [("a2", "bob@a.example", "Big plan, big", "m1", 2)]),
    "activity_record_index": ("record_identity page_path page_offset",
                              [("a1", "p.json", 0), ("a2", "p.json", 2), ("a3", "p.json", 3)]),
    "archive_raw": ("record_identity sit_data", [("a1", UPLOAD["sit_data"]), ("a2", MAIL["sit_data"]), ("a3", None)]),
    "dim_user": ("address has_activity department division is_leaver is_generic",
                 [("ANN@A.EXAMPLE", True, "Sales", "North", False, False),
                  ("BOB@A.EXAMPLE", True, "Sales", "Unknown", True, False),
                  ("CY@A.EXAMPLE", False, "Law", "Unknown", False, False)]),
    "dim_department": ("department division", [("Law", "Unknown"), ("Sales", "North"), ("Sales", "Unknown"),
                                               ("Unmapped", "Unknown")]),
    "dim_sit": ("sit_key sit_name risk_rating observed", [(CARD, "Card", 9, True), (NAME, "Name", 2, True)]),
    "dim_date": ("date is_weekend", [(date(2024, 3, 9), True), (date(2024, 3, 10), True)]),
    "dim_workload": ("workload_key workload_name", [("copilot", "Copilot"), ("endpoint devices", "Endpoint devices"),
                                                    ("exchange", "Exchange")]),
    "dim_activity_type": ("activity_name activity_group", [("CopilotInteraction", "Copilot"), ("EmailSent", "DLP"),
                                                           ("FileUploaded", "Egress")]),
    "dim_location": ("folder_path leaf depth", [("C:\\Docs", "Docs", 2)]),
    "dim_file": ("file_path file_name extension", [("C:\\Docs\\Plan.docx", "Plan.docx", "docx")]),
    "dim_policy": ("policy_id rule_id policy_name rule_name", [("p1", "r1", "Cards", "Many cards")]),
    "dim_domain": ("domain tld", [("a.example", "example"), ("out.example", "example")]),
    "dim_email_address": ("address local_part domain", [("ann@a.example", "ann", "a.example"),
                                                        ("bob@a.example", "bob", "a.example"),
                                                        ("x@out.example", "x", "out.example")]),
    "dim_app_identity": ("app_identity app_identity_category", [("Chat", None)]),
    "agg_domain_sit_day": ("date_key sit_key activity_count match_count risk_weighted_count high_confidence_count",
                           [(20240309, CARD, 1, 3, 27, 3), (20240309, NAME, 1, 2, 4, 0), (20240310, CARD, 1, 20, 180, 0)]),
    "name_resolution_audit": ("name_source n_sits", [("bridged", 0), ("payload", 0), ("register", 2), ("tenant", 0),
                                                     ("unresolved", 0)]),
}

REPORTS = {
    "trailing_activity": ({}, "department activities_today last_7_days last_30_days daily_activity_average",
                          [("Sales", 1, 2, 2, 1.0), ("Unmapped", 0, 0, 0, None)]),
    "activity_kpis": ({}, "workload_name total_activities unique_users unique_files dlp_rule_matches avg_file_size_kb happ_count",
                      [("Copilot", 1, 1, 1, 0, None, 0), ("Endpoint devices", 1, 1, 1, 0, 2.0, 1),
                       ("Exchange", 1, 1, 1, 1, None, 1)]),
    "activity_risk_measures": ({}, "division activity_risk_score high_risk_activities avg_activity_risk_score",
                               [("North", 31, 0, 31.0), ("Unknown", 180, 1, 90.0)]),
    "movement_measures": ({}, "department target_domain_activities unique_target_domains",
                          [("Sales", 2, 1), ("Unmapped", 0, 1)]),
    "policy_measures": ({}, "workload_name policy_match_count unique_policies_triggered unique_rules_triggered",
                        [("Copilot", 0, 0, 0), ("Endpoint devices", 0, 0, 0), ("Exchange", 1, 1, 1)]),
    "flagged_accounts": ({}, "address leaver_activities generic_account_activities flagged_account_activities",
                         [("BOB@A.EXAMPLE", 1, 0, 1)]),
    "detection_measures": ({}, "sit_key activities_by_sit total_sit_instance_count high_confidence_detections",
                           [(CARD, 2, 23, 1), (NAME, 1, 2, 0)]),
    "detection_risk_measures": ({}, "department total_sit_risk weighted_risk_score avg_weighted_risk high_risk_detections",
                                [("Sales", 20, 211, 8.44, 2)]),
    "register_measures": ({}, "category avg_risk_rating max_risk_rating high_risk_sits",
                          [("Money", 9.0, 9, 1), ("People", 2.0, 2, 0)]),
    "email_measures": ({}, "department total_email_recipients unique_receiver_domains", [("Sales", 2, 2)]),
    "ai_measures": ({"by": ("agent_name",)}, "agent_name copilot_interactions copilot_file_references",
                    [("Helper", 1, 1)]),
    "department_measures": ({}, "department events matches risk_pressure high_confidence_matches",
                            [("Sales", 1, 20, 180, 0), ("Sales", 2, 5, 31, 3)]),
    "rollup_measures": ({}, "level events matches risk_pressure",
                        [("activity_type", 1, 20, 180), ("activity_type", 2, 5, 31), ("location", 2, 5, 31)]),
    "risk_flows": ({}, "flow source target weight", [("division_domain", "Unknown", "out.example", 1)]),
    "top_categories": ({"attribute": "target_domain"}, "value detections weighted_risk rank", [("out.example", 3, 211, 1)]),
    "detection_timeline": ({"by": ("division",), "where": "band != 'Unrated'"}, "date_key division activities detections",
                           [(20240309, "North", 1, 2), (20240310, "Unknown", 1, 1)]),
    "classifier_inventory": ({}, "sit_name category detections weighted_risk mean_confidence",
                             [("Card", "Money", 2, 207, 85.0), ("Name", "People", 1, 4, 50.0)]),
    "policy_rule_risk": ({}, "policy_name rule_name policy_matches activities detections weighted_risk",
                         [("Cards", "Many cards", 1, 1, 1, 180)]),
    "location_hotspots": ({}, "folder_path matches risk_pressure detections mean_weighted_risk",
                          [("C:\\Docs", 5, 31, 2, 15.5)]),
    "removable_media_activity": ({}, "address activity activities", []),
    "subject_keywords": ({"min_risk": 8}, "word activities", [("big", 1), ("plan", 1)]),
    "device_evidence": ({}, "record_identity device_name file_size happened_at",
                        [("a1", "PC-1", 2048, datetime(2024, 3, 9, 10))]),
    "activity_pivot": ({}, "date_key total endpoint_devices exchange", [(20240309, 1, 1, 0), (20240310, 1, 0, 1)]),
    "drill_evidence": ({"preset": "user", "value": "BOB@A.EXAMPLE"}, "record_identity sit_name match_count",
                       [("a2", "Card", 20)]),
    "user_risk_profile": ({}, "address activities egress_activities detections weighted_risk max_risk is_leaver",
                          [("ANN@A.EXAMPLE", 1, 1, 2, 31, 9, False), ("BOB@A.EXAMPLE", 1, 0, 1, 180, 9, True)]),
    "sensitive_egress_by_domain": ({}, "target_domain activities matches users",
                                   [("out.example", 1, 2, 1), ("out.example", 1, 3, 1)]),
}


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns.split()).collect()), key=repr)


@pytest.mark.parametrize("name", TABLES)
def test_table(star, name):
    columns, expected = TABLES[name]
    assert rows(getattr(star, name)(), columns) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", REPORTS)
def test_report(star, name):
    options, columns, expected = REPORTS[name]
    assert rows(getattr(M, name)(star, **options), columns) == sorted(expected, key=repr)


@pytest.mark.parametrize("by", [(), ("department",), ("workload_name",), ("sit_key",), ("date_key",), ("division", "workload_name")])
def test_measures_by_any_column_add_up(star, by):
    found = M.detection_measures(star, by=by, where="workload_key IN ('exchange', 'endpoint devices')")
    assert found.columns[:len(by)] == list(by)
    assert sum(r.total_sit_instance_count for r in found.collect()) == 25


def test_measures_of_filtered_rows(star):
    assert rows(M.activity_kpis(star, by=("department",), where="workload_key = 'exchange'"),
                "department total_activities") == [("Sales", 1)]
    assert rows(M.policy_measures(star, by=(), where="date_key = 20240309"), "policy_match_count") == [(0,)]


def test_slices_group_and_filter_by_any_attribute(star):
    rows = lambda **kw: sorted(map(tuple, report_slice(star, **kw).collect()), key=str)
    assert rows() == [(20240310, "Many cards", "Critical", 1, 1, 20, 180, 0, 0)]
    by_name = dict(by=("sit_name",), exclude={})
    assert rows(**by_name) == [("Card", 2, 2, 23, 207, 3, 0), ("Name", 1, 1, 2, 4, 0, 0)]
    assert rows(**by_name, min_matches=3) == [("Card", 2, 2, 23, 207, 3, 0)]
    assert rows(by=("activity_group",), include={"rule_name": [None]}, exclude={}) == [("Egress", 1, 2, 5, 31, 3, 0)]
    with pytest.raises(ValueError):
        report_slice(star, by=("colour",))


def test_part_of_a_star_holds_the_facts_of_its_activities(star):
    late = star.where("date_key >= 20240310")
    assert [r.record_identity for r in late.fact_activity().collect()] == ["a2"]
    assert [r.match_count for r in late.fact_activity_sit().collect()] == [20]


def test_keys_without_a_dimension_row_are_reported(star):
    tables = {name: conform(getattr(star, name)(), name) for name in STAR_SCHEMA if not name.startswith("activity_")}
    tables["dim_sit"] = tables["dim_sit"].where("sit_name = 'Name'")
    tables["agg_user_sit_day"] = tables["agg_user_sit_day"].limit(0)
    got = {(r.table_name, r.column_name): (r.dimension, r.row_count, r.null_count, r.orphan_count)
           for r in key_conformance(tables).collect()}
    assert len(got) == 32
    assert got["fact_activity_sit", "sit_key"] == ("dim_sit", 3, 0, 2)
    assert got["fact_activity", "date_key"] == ("dim_date", 3, 1, 0)
    assert got["agg_domain_sit_day", "target_domain_id"] == ("dim_domain", 3, 0, 0)
    assert got["agg_user_sit_day", "user_id"] == ("dim_user", 0, 0, 0)


def test_conformed_tables_fill_missing_columns_with_null(spark):
    got = conform(spark.sql("SELECT 'Law' AS department, 1 AS extra, 7 AS department_id"), "dim_department")
    assert got.columns == ["department_id", "department", "division"] and tuple(got.first()) == (7, "Law", None)


def test_filter_leaves_the_latest_day_alone(star):
    """The upload is a day older than the mail, the latest activity of all."""
    row = M.trailing_activity(star, by=(), where="activity = 'FileUploaded'").first()
    assert (row.activities_today, row.last_7_days) == (0, 1)
    counts = M.workload_counts(star, where="activity = 'FileUploaded'").first()
    assert (counts.endpoint_activities, counts.exchange_activities) == (1, 0)
    levels = {r.level for r in M.rollup_measures(star, levels=("user", "department")).collect()}
    assert levels == {"user", "department"}


def test_audit_counts_records_and_detections(star):
    assert tuple(star.conversion_audit().first()) == (4, 3, 1, 0, 3, 0, 3)


def test_excluded_names_match_only_resolved_detections(spark):
    found = spark.createDataFrame([(1, " CARD ", "register"), (2, "card", "unresolved"), (3, "Name", "payload"), (4, None, "tenant")],
                                  "n int, sit_name string, name_source string")
    marked = mark_excluded(found, spark.createDataFrame([("card",)], "name_norm string"))
    assert rows(marked, "n is_excluded") == [(1, True), (2, False), (3, False), (4, False)]
