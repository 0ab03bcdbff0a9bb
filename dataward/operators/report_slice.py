"""Detection measures grouped and filtered by any report attribute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report attributes that a detection carries from its activity, and the columns they are in.
CARRIED = {"date_key": "date_key", "workload_id": "workload_id", "target_domain": "target_domain_d",
           "address": "user_address", "department": "department", "division": "division",
           "activity_group": "activity_group"}
ATTRIBUTES = (*CARRIED, "rule_name", "sit_name", "risk_band")


def is_any(attribute: str, values: Sequence) -> Column:
    """Whether the attribute equals one of ``values``, null being equal to null."""
    return reduce(lambda a, b: a | b, [F.col(attribute).eqNullSafe(F.lit(v)) for v in values], F.lit(False))


def report_slice(star, by: Sequence[str] = ("date_key", "rule_name", "risk_band"),
                 include: Mapping[str, Sequence] | None = None, exclude: Mapping[str, Sequence] | None = None,
                 min_matches: int = 0) -> DataFrame:
    """One row per group of detections, null being a value of its own.

    ``include`` and ``exclude`` list values per attribute; by default, detections without a
    policy rule are left out.  Only groups with ``min_matches`` or more stay.
    """
    include = include or {}
    exclude = {"rule_name": [None]} if exclude is None else exclude
    used = {*by, *include, *exclude}
    unknown = used - set(ATTRIBUTES)
    if unknown:
        raise ValueError("unknown attributes: " + ", ".join(sorted(unknown)))
    rows = star.fact_activity_sit_full.withColumnsRenamed({"sit_name": "_own_name"})
    for attribute, column in CARRIED.items():
        rows = rows.withColumn(attribute, F.col(column))
    register = star.register_full.select("sit_key", "risk_band", "protective_marking")
    rows = rows.join(register, "sit_key", "left").withColumn("risk_band", F.coalesce("risk_band", F.lit("Unrated")))
    if "sit_name" in used:
        rows = rows.join(star.dim_sit().select("sit_key", "sit_name"), "sit_key", "left")
    if "rule_name" in used:
        rows = rows.join(star.dim_policy().select("policy_rule_id", "rule_name"), "policy_rule_id", "left")
    for attribute, values in include.items():
        rows = rows.where(is_any(attribute, values))
    for attribute, values in exclude.items():
        rows = rows.where(~is_any(attribute, values))
    total = lambda c: F.sum(c).cast("bigint")
    return rows.groupBy(*by).agg(
        F.count_distinct("record_identity").alias("activities"), F.count(F.lit(1)).alias("detections"),
        total("match_count").alias("matches"), total("risk_weighted_count").alias("weighted_risk"),
        total("high_confidence_count").alias("high_confidence_matches"),
        F.count_if(F.col("protective_marking") == "PROTECTED").alias("protected_detections"),
    ).where(F.col("matches") >= min_matches)
