"""The declared star schema: columns and types of every table, and the keys that join facts to dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataward.operators.star import AI_FIELDS, AI_FLAGS, DETAIL_COLUMNS

_ROLLUP_KEY = "date_key bigint, sit_key string, workload_id bigint, activity_type_id bigint"
_ROLLUP_SUMS = "activity_count bigint, match_count bigint, risk_weighted_count bigint, high_confidence_count bigint"

STAR_SCHEMA = {
    "dim_date": "date_key bigint, date date, year int, month int, month_name string, day int, day_name string, "
                "quarter int, iso_week int, weekday int, is_weekend boolean",
    "dim_department": "department_id bigint, department string, division string",
    "dim_user": "user_id bigint, address string, has_activity boolean, department string, division string, "
                "is_leaver boolean, is_generic boolean",
    "dim_sit": "sit_key string, sit_name string, risk_rating bigint, risk_band string, is_unrated boolean, "
               "observed boolean, source_sheet string",
    "dim_activity_type": "activity_type_id bigint, activity_name string, activity_group string",
    "dim_workload": "workload_id bigint, workload_key string, workload_name string",
    "dim_location": "location_id bigint, folder_path string, leaf string, depth int",
    "dim_file": "file_id bigint, file_path string, file_name string, extension string",
    "dim_policy": "policy_rule_id bigint, policy_id string, rule_id string, policy_name string, rule_name string, "
                  "policy_mode string",
    "dim_domain": "domain_id bigint, domain string, tld string, parent string",
    "dim_email_address": "email_id bigint, address string, local_part string, domain string",
    "dim_app_identity": "app_identity_id bigint, app_identity string, app_identity_category string, ai_app_name string",
    "dim_source_page": "page_id bigint, page_path string, day_folder string, status string, record_count bigint",
    "fact_activity": "activity_id bigint, record_identity string, happened_at timestamp_ntz, date_key bigint, "
                     "user_id bigint, department_id bigint, workload_id bigint, activity_type_id bigint, "
                     "file_size bigint, has_policy boolean, has_email boolean, has_sit boolean, "
                     "policy_rule_id bigint, risk_total bigint, max_risk bigint, detection_count bigint, "
                     "target_domain string, originating_domain string",
    "fact_activity_sit": "record_identity string, position int, sit_key string, match_count bigint, "
                         "confidence bigint, risk_rating bigint, risk_weighted_count bigint, "
                         "high_confidence_count bigint",
    "fact_policy_activity": "record_identity string, position int, policy_id string, rule_id string, "
                            "policy_name string, rule_name string, policy_mode string",
    "fact_email_recipient": "record_identity string, position int, recipient string, recipient_domain string",
    "fact_email_detail": "record_identity string, sender string, subject string, message_id string, "
                         "recipient_count bigint, attachment_count bigint",
    "fact_copilot_interaction": ", ".join(["record_identity string", *[f"{c} string" for c in AI_FIELDS],
                                           *[f"{c} boolean" for c in AI_FLAGS]]),
    "fact_activity_detail": ", ".join(["record_identity string", "activity_id bigint",
                                       *[f"{c} string" for c in DETAIL_COLUMNS],
                                       "item_name string", "source_file string", "extra_json string"]),
    "agg_department_sit_day": f"{_ROLLUP_KEY}, department_id bigint, {_ROLLUP_SUMS}",
    "agg_user_sit_day": f"{_ROLLUP_KEY}, user_id bigint, department_id bigint, {_ROLLUP_SUMS}",
    "agg_location_sit_day": f"{_ROLLUP_KEY}, location_id bigint, {_ROLLUP_SUMS}",
    "agg_activity_type_sit_day": f"{_ROLLUP_KEY}, {_ROLLUP_SUMS}",
    "agg_domain_sit_day": f"{_ROLLUP_KEY}, target_domain_id bigint, {_ROLLUP_SUMS}",
    "activity_record_index": "record_identity string, activity_id bigint, page_path string, page_offset bigint, "
                             "processed_at timestamp_ntz",
}

# Foreign keys and the dimension and key that each refers to.
DIMENSION_OF = {
    "date_key": ("dim_date", "date_key"), "user_id": ("dim_user", "user_id"),
    "department_id": ("dim_department", "department_id"), "workload_id": ("dim_workload", "workload_id"),
    "activity_type_id": ("dim_activity_type", "activity_type_id"), "policy_rule_id": ("dim_policy", "policy_rule_id"),
    "sit_key": ("dim_sit", "sit_key"), "location_id": ("dim_location", "location_id"),
    "target_domain_id": ("dim_domain", "domain_id"),
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the declared columns of ``table``, in order and type; those it lacks are null."""
    declared = StructType.fromDDL(STAR_SCHEMA[table])
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in declared])


def foreign_keys(table: str) -> list[str]:
    if not table.startswith(("fact_", "agg_")):
        return []
    return [c for c in StructType.fromDDL(STAR_SCHEMA[table]).names if c in DIMENSION_OF]


def key_conformance(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the facts and rollups: rows, nulls, and values that the dimension lacks.

    All keys are counted per value in one shape, so one join checks every key of every table.
    """
    declared = [(t, c, DIMENSION_OF[c][0]) for t in tables for c in foreign_keys(t)]
    used, known = None, None
    for table, df in tables.items():
        keys = foreign_keys(table)
        if keys:
            pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                              for c in keys])
            part = df.select(F.lit(table).alias("table_name"), F.inline(pairs))
            used = part if used is None else used.unionByName(part)
    for dimension, key in sorted(set(DIMENSION_OF.values())):
        part = tables[dimension].select(F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("value"))
        known = part if known is None else known.unionByName(part)
    names = known.sparkSession.createDataFrame(declared, "table_name string, column_name string, dimension string")
    counts = used.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    held = known.distinct().withColumn("held", F.lit(True))
    checked = names.join(counts, ["table_name", "column_name"], "left").join(held, ["dimension", "value"], "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    return checked.groupBy("table_name", "column_name", "dimension").agg(
        total(F.lit(True)).alias("row_count"), total(F.col("value").isNull()).alias("null_count"),
        total(F.col("value").isNotNull() & F.col("held").isNull()).alias("orphan_count"))
