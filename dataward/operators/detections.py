"""Detections: one row per (activity, classifier hit) and their risk scoring.

A detection comes from one element of an activity's ``sit_data`` payload.  It
is exploded from the activity row itself, carrying the activity's keys
(date, user, department, workload, type, folder, domain) along, so no fact
table ever has to be joined back to the activities.  Classifier names are
resolved against the register and tenant name map, both small bounded tables
that are broadcast behind a measured size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.functions.jsontext import object_items
from dataward.functions.text import blank_to_null, norm, strip


def to_bigint(value: Column) -> Column:
    """Integer value of JSON number text, truncating fractions; bad text gives null."""
    return strip(value).try_cast("double").cast("bigint")


def to_exact_bigint(value: Column) -> Column:
    """Integer value of JSON number text; fractions and bad text give null."""
    return strip(value).try_cast("bigint")


def explode_detections(acts: DataFrame, carry: list[str]) -> DataFrame:
    """One row per detection object of each activity, with its 0-based position.

    ``acts`` must hold ``_sit_items`` (decoded object texts) and ``sit_buckets``.
    """
    exploded = acts.select(*carry, "sit_buckets",
                           F.posexplode("_sit_items").alias("position", "_item"))
    m = F.from_json(F.col("_item"), "map<string,string>")
    sit_id = F.lower(blank_to_null(m["SensitiveInfoTypeId"]))
    return exploded.select(
        *carry, "sit_buckets", F.col("position").cast("int").alias("position"),
        sit_id.alias("sit_id"),
        m["SensitiveInfoTypeId"].alias("sit_id_raw"),
        blank_to_null(m["SensitiveInfoTypeName"]).alias("payload_name"),
        to_bigint(m["Count"]).alias("count"),
        to_bigint(m["Confidence"]).alias("confidence"),
        m["ClassifierType"].alias("classifier_type"),
    )


def resolve_sit_names(dets: DataFrame, by_id: DataFrame, names: DataFrame, by_name: DataFrame) -> DataFrame:
    """Resolve each detection's classifier: register id, payload name, tenant name, bare id.

    Only the first available name is tried against the register by normalised
    name; a hit bridges the detection onto that register row.
    """
    reg = by_id.select(
        F.col("sit_id").alias("_reg_id"), F.col("sit_key").alias("_reg_key"),
        F.col("sit_name").alias("_reg_name"), F.col("risk_rating").alias("_reg_rating"))
    tenant = names.select(F.col("guid").alias("_t_guid"), F.col("name").alias("_t_name"))
    bridge = by_name.select(
        F.col("name_norm").alias("_b_norm"), F.col("sit_key").alias("_b_key"),
        F.col("sit_name").alias("_b_name"), F.col("risk_rating").alias("_b_rating"))
    d = (dets.join(reg, dets["sit_id"] == reg["_reg_id"], "left")
         .join(tenant, F.col("sit_id") == F.col("_t_guid"), "left"))
    in_register = F.col("_reg_key").isNotNull()
    source = (F.when(in_register, "register").when(F.col("payload_name").isNotNull(), "payload")
              .when(F.col("_t_name").isNotNull(), "tenant").otherwise("unresolved"))
    name = (F.when(in_register, F.col("_reg_name")).when(F.col("payload_name").isNotNull(), F.col("payload_name"))
            .when(F.col("_t_name").isNotNull(), F.col("_t_name"))
            .otherwise(F.coalesce(F.col("sit_id"), F.lit("unknown"))))
    d = d.withColumns({"name_source": source, "_name": name})
    d = d.withColumn("_lookup", F.when(F.col("name_source").isin("payload", "tenant"), norm(F.col("_name"))))
    d = d.join(bridge, F.col("_lookup") == F.col("_b_norm"), "left")
    bridged = F.col("_b_key").isNotNull()
    return d.select(
        *[c for c in dets.columns],
        F.when(in_register, F.col("_reg_key")).when(bridged, F.col("_b_key"))
        .otherwise(F.coalesce(F.col("sit_id"), F.concat(F.lit("name:"), norm(F.col("_name"))))).alias("sit_key"),
        F.when(bridged, F.col("_b_name")).otherwise(F.col("_name")).alias("sit_name"),
        "name_source",
        bridged.alias("bridged"),
        F.when(in_register, F.col("_reg_rating")).when(bridged, F.col("_b_rating"))
        .cast("bigint").alias("risk_rating"),
    )


def bucket_high(sit_buckets: Column, sit_id: Column) -> Column:
    """High count of the record's last confidence bucket whose id matches."""
    matching = F.filter(object_items(sit_buckets),
                        lambda b: F.lower(strip(F.get_json_object(b, "$.Id"))) == sit_id)
    last = F.try_element_at(matching, F.lit(-1))
    return to_bigint(F.get_json_object(last, "$.High"))


def score_detections(resolved: DataFrame) -> DataFrame:
    """Match count, weighted risk and high-confidence count per detection."""
    match = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    high = bucket_high(F.col("sit_buckets"), F.col("sit_id"))
    return resolved.withColumns({
        "match_count": match,
        "risk_weighted_count": (F.coalesce(F.col("risk_rating"), F.lit(0)) * match).cast("bigint"),
        "high_confidence_count": F.when(high.isNotNull() & (high != 0), high)
        .when(F.coalesce(F.col("confidence"), F.lit(0)) >= 85, match).otherwise(F.lit(0)).cast("bigint"),
    })


def mark_excluded(scored: DataFrame, excluded: DataFrame) -> DataFrame:
    """Tell in ``is_excluded`` whether a detection's resolved name is on the list of distinct names ``excluded``.

    Unresolved detections never are.
    """
    names = excluded.select(F.col("name_norm").alias("_x_norm"))
    key = F.when(F.col("name_source") != "unresolved", norm(F.col("sit_name")))
    return (scored.join(names, key == F.col("_x_norm"), "left")
            .withColumn("is_excluded", F.col("_x_norm").isNotNull()).drop("_x_norm"))


def activity_risk(resolved: DataFrame) -> DataFrame:
    """Per activity, before exclusions: detection count, weighted risk total, max rating."""
    rating = F.coalesce(F.col("risk_rating"), F.lit(0))
    return resolved.groupBy("record_identity").agg(
        F.count(F.lit(1)).alias("detection_count"),
        F.sum(rating * F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("risk_total"),
        F.max(rating).cast("bigint").alias("max_risk"))
