"""Report measures and report queries over the activity star.

Each function takes an ``ActivityStar`` and returns one row per group.  The
rules follow the report's formula semantics: a distinct count over a column
that holds nulls counts null as one more value, ratios with a zero
denominator are null (unless stated otherwise), and text comparisons of
dimension names ignore case.  Facts are aggregated on their own grain first
and only then joined to dimensions, so a join never multiplies fact rows.

Measures take ``by``, the columns to group by (none gives one total row), and
``where``, a condition on the fact's rows.  Both may name any column that the
fact carries: ``department``, ``division``, ``activity``, ``date_key``,
``user_address``, ``workload_key``, ``target_domain_d`` and, for detections,
``sit_key``, ``sit_name`` and ``band``.  ``by`` may also name ``workload_name``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.functions.ranking import global_row_number
from dataward.functions.text import REMOVABLE_MEDIA_ACTIVITIES, after_first_at, folder_of, strip


def distinct_with_null(col: Column) -> Column:
    """Distinct values, counting null as one more value when present."""
    return (F.count_distinct(col) + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0))).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _measured(s, fact: DataFrame, by: tuple[str, ...], where: Column | str | None, *measures: Column) -> DataFrame:
    """``measures`` over the rows of ``fact`` that meet ``where``, for each combination of the columns ``by``.

    Workload names have one key each, so rows are grouped by the key and the name joins the result.
    """
    rows = fact if where is None else fact.where(where)
    per = rows.groupBy(*["workload_id" if c == "workload_name" else c for c in by]).agg(*measures)
    if "workload_name" in by:
        per = per.join(s.dim_workload().select("workload_id", "workload_name"), "workload_id", "left").drop("workload_id")
    return per.select(*by, *[c for c in per.columns if c not in by])


# -- activity measures ----------------------------------------------------------------

def trailing_activity(s, by: tuple[str, ...] = ("department",), where: Column | str | None = None) -> DataFrame:
    """Activities on the latest day of the data and in the 7 and 30 days ending there, per department.

    The latest day is that of all activities, whatever ``where`` leaves.
    """
    n, day = F.col("n"), F.col("_day")
    daily = _measured(s, s.acts.withColumn("_day", F.to_date("happened_at")), (*by, "_day"), where,
                      F.count(F.lit(1)).alias("n"))
    # asks for the counts too, so that Spark runs the daily aggregate once for both uses
    latest = (daily.select(F.max(F.when(n > 0, day))) if where is None
              else s.acts.select(F.max(F.to_date("happened_at")))).scalar()
    gap = F.datediff(latest, day)
    within = lambda days: F.sum(F.when((gap >= 0) & (gap < days), n).otherwise(0)).cast("bigint")
    return daily.groupBy(*by).agg(
        within(1).alias("activities_today"), within(7).alias("last_7_days"), within(30).alias("last_30_days"),
        (F.sum(F.when(day.isNotNull(), n)) / F.count(day)).alias("daily_activity_average"))


def activity_kpis(s, by: tuple[str, ...] = ("workload_name",), where: Column | str | None = None) -> DataFrame:
    """Headline counts per workload name (null workload as its own row)."""
    size = F.col("file_size").cast("double")
    return _measured(
        s, s.acts, by, where,
        F.count(F.lit(1)).alias("total_activities"),
        distinct_with_null(F.col("user_id")).alias("unique_users"),
        distinct_with_null(F.col("file_id")).alias("unique_files"),
        F.count_if("has_policy").alias("dlp_rule_matches"),
        F.count_if("has_sit").alias("activities_with_sit"),
        F.count_if("has_email").alias("email_activities"),
        (F.sum(size) / (1 << 30)).alias("total_file_size_gb"),
        (F.avg(size) / 1024).alias("avg_file_size_kb"),
        F.count("happened_at").alias("happ_count"))


def workload_counts(s, by: tuple[str, ...] = (), where: Column | str | None = None) -> DataFrame:
    """Activities in the endpoint, mail, document-site and chat workloads."""
    names = {"endpoint": "endpoint devices", "exchange": "exchange", "sharepoint": "sharepoint", "teams": "microsoftteams"}
    return _measured(s, s.fact_activity_full, by, where, *[
        F.count_if(F.col("workload_key") == key).alias(f"{name}_activities") for name, key in names.items()])


def activity_risk_measures(s, by: tuple[str, ...] = ("division",), where: Column | str | None = None) -> DataFrame:
    """Risk of the activities' detections: total, averages, and activities of high risk."""
    return _measured(
        s, s.fact_activity_full, by, where,
        F.sum("risk_total").cast("bigint").alias("activity_risk_score"),
        F.count_if(F.col("risk_total") >= 50).alias("high_risk_activities"),
        F.avg("risk_total").alias("avg_activity_risk_score"),
        F.avg("max_risk").alias("average_activity_risk"))


def movement_measures(s, by: tuple[str, ...] = ("department",), where: Column | str | None = None) -> DataFrame:
    """Activities with a target or an originating domain, and how many targets there are."""
    target = F.col("target_domain_d")
    return _measured(
        s, s.acts, by, where,
        F.count(target).alias("target_domain_activities"),
        F.count("user_domain").alias("originating_domain_activities"),
        F.count(target).alias("external_domain_activities"),
        distinct_with_null(target).alias("unique_target_domains"))


def policy_measures(s, by: tuple[str, ...] = ("workload_name",), where: Column | str | None = None) -> DataFrame:
    """Activities that matched a policy rule, and the distinct policies and rules that they name."""
    g = lambda x, key: F.get_json_object(x, f"$.{key}")
    has_id = lambda x: F.coalesce((strip(g(x, "PolicyId")) != "") | (strip(g(x, "RuleId")) != ""), F.lit(False))
    # an activity without entries keeps one row, with a null place
    entries = s.acts.select("*", F.posexplode_outer(F.filter("_policy_items", has_id)).alias("_place", "_entry"))
    return _measured(
        s, entries, by, where,
        F.count_if(F.col("_place") == 0).alias("policy_match_count"),
        F.count_distinct(g(F.col("_entry"), "PolicyName")).alias("unique_policies_triggered"),
        F.count_distinct(g(F.col("_entry"), "RuleName")).alias("unique_rules_triggered"))


def flagged_accounts(s, where: Column | str | None = None) -> DataFrame:
    """Users whose activities come from leaver or shared accounts, with counts of each."""
    acts = s.fact_activity_full.where(F.col("user_id").isNotNull())
    per_user = (acts if where is None else acts.where(where)).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    users = s.dim_user_full.select("user_id", "address", "is_leaver", "is_generic")
    j = per_user.join(users, "user_id")
    return j.select(
        "user_id", "address",
        F.when(F.col("is_leaver"), F.col("n")).otherwise(0).cast("bigint").alias("leaver_activities"),
        F.when(F.col("is_generic"), F.col("n")).otherwise(0).cast("bigint").alias("generic_account_activities"),
        F.when(F.col("is_leaver") | F.col("is_generic"), F.col("n")).otherwise(0).cast("bigint")
        .alias("flagged_account_activities"),
    ).where(F.col("flagged_account_activities") > 0)


def detection_measures(s, by: tuple[str, ...] = ("sit_key",), where: Column | str | None = None) -> DataFrame:
    """Detections, the activities that hold them, their matches and their confidence."""
    return _measured(
        s, _with_band(s, s.fact_activity_sit_full), by, where,
        F.count_distinct("record_identity").alias("activities_by_sit"),
        F.count(F.lit(1)).alias("total_sit_detections"),
        F.sum("match_count").cast("bigint").alias("total_sit_instance_count"),
        F.avg("confidence").alias("avg_confidence"),
        F.count_if(F.col("confidence") >= 85).alias("high_confidence_detections"),
        ratio(F.sum("high_confidence_count"), F.sum("match_count")).alias("high_confidence_pct"))


def _with_band(s, f: DataFrame) -> DataFrame:
    """``f`` with the register's risk ``band`` of its classifier; what the register lacks is unrated."""
    bands = s.register_full.select("sit_key", F.col("risk_band").alias("_band"))
    return f.join(bands, "sit_key", "left").withColumn("band", F.coalesce("_band", F.lit("Unrated"))).drop("_band")


def detection_risk_measures(s, by: tuple[str, ...] = ("department",), where: Column | str | None = None) -> DataFrame:
    """Risk of detections, and the distinct activities in the upper risk bands."""
    in_band = lambda *bands: F.count_distinct(F.when(F.col("band").isin(*bands), F.col("record_identity")))
    return _measured(
        s, _with_band(s, s.fact_activity_sit_full), by, where,
        F.coalesce(F.sum("risk_rating"), F.lit(0)).cast("bigint").alias("total_sit_risk"),
        F.sum("risk_weighted_count").cast("bigint").alias("weighted_risk_score"),
        F.coalesce(ratio(F.sum("risk_weighted_count"), F.sum("match_count")), F.lit(0.0)).alias("avg_weighted_risk"),
        F.count_if(F.col("risk_rating") >= 8).alias("high_risk_detections"),
        in_band("Critical").alias("critical_sit_events"),
        in_band("High", "Critical").alias("high_critical_sit_events"),
        in_band("Unrated").alias("unrated_sit_events"))


def register_measures(s) -> DataFrame:
    return s.dim_sit_full.groupBy("category").agg(
        F.avg("risk_rating").alias("avg_risk_rating"),
        F.max("risk_rating").cast("bigint").alias("max_risk_rating"),
        F.count_if(F.col("risk_rating") >= 8).alias("high_risk_sits"))


def email_measures(s, by: tuple[str, ...] = ("department",), where: Column | str | None = None) -> DataFrame:
    """Recipients of e-mail activities and their domains."""
    recipients = s.email_acts.select("*", F.explode("_receivers").alias("recipient")) \
        .withColumn("recipient_domain", after_first_at(F.col("recipient")))
    return _measured(
        s, recipients, by, where,
        F.count(F.lit(1)).alias("total_email_recipients"),
        F.count("recipient_domain").alias("external_email_recipients"),
        F.count_distinct("recipient_domain").alias("unique_receiver_domains"))


def ai_measures(s, by: tuple[str, ...] = ("app_identity",), where: Column | str | None = None) -> DataFrame:
    """Interactions with AI assistants and the files they refer to; ``by`` may also name an agent column."""
    return _measured(
        s, s.ai_acts, by, where,
        F.count(F.lit(1)).alias("copilot_interactions"),
        F.count_if(F.col("are_files_referenced")).alias("copilot_file_references"),
        F.count_if(F.col("are_sensitive_files_referenced")).alias("copilot_sensitive_file_references"))


def department_measures(s) -> DataFrame:
    agg = _with_band(s, s.agg_department_sit_day())
    band = F.col("band")
    per = agg.groupBy("department_id").agg(
        F.sum("activity_count").cast("bigint").alias("events"),
        F.sum("match_count").cast("bigint").alias("matches"),
        F.sum("risk_weighted_count").cast("bigint").alias("risk_pressure"),
        F.sum("high_confidence_count").cast("bigint").alias("high_confidence_matches"),
        F.coalesce(F.sum(F.when(band == "Critical", F.col("activity_count"))), F.lit(0)).cast("bigint")
        .alias("critical_events"),
        F.coalesce(F.sum(F.when(band.isin("High", "Critical"), F.col("activity_count"))), F.lit(0)).cast("bigint")
        .alias("high_critical_events"),
        F.coalesce(F.sum(F.when(band == "Unrated", F.col("activity_count"))), F.lit(0)).cast("bigint")
        .alias("unrated_events"))
    return per.join(s.dim_department(), "department_id", "left").select(
        "department_id", "department", "events", "matches", "risk_pressure", "high_confidence_matches",
        ratio(F.col("risk_pressure"), F.col("matches")).alias("avg_risk_per_match"),
        ratio(F.col("high_confidence_matches"), F.col("matches")).alias("high_confidence_pct"),
        "critical_events", "high_critical_events", "unrated_events")


def _rollup_sums(df: DataFrame, level: str, member: str) -> DataFrame:
    return df.groupBy(F.lit(level).alias("level"), F.col(member).alias("member_id")).agg(
        F.sum("activity_count").cast("bigint").alias("events"),
        F.sum("match_count").cast("bigint").alias("matches"),
        F.sum("risk_weighted_count").cast("bigint").alias("risk_pressure"),
        F.sum("high_confidence_count").cast("bigint").alias("high_confidence_matches"))


# the members of each rollup level, and the daily rollup that has them
ROLLUPS = {"activity_type": "agg_activity_type_sit_day", "location": "agg_location_sit_day",
           "user": "agg_user_sit_day", "department": "agg_department_sit_day"}


def rollup_measures(s, levels: tuple[str, ...] = ("activity_type", "location"),
                    where: Column | str | None = None) -> DataFrame:
    """Events, matches and risk of each member of the chosen levels, from the daily rollups.

    ``where`` may name ``date_key``, ``sit_key`` and the level's own columns.
    """
    rollups = [(level, getattr(s, ROLLUPS[level])()) for level in levels]
    return reduce(DataFrame.unionByName, [
        _rollup_sums(r if where is None else r.where(where), level, f"{level}_id") for level, r in rollups])


# -- report queries -----------------------------------------------------------------

def division_risk_summary(s) -> DataFrame:
    """Executive view: matches, weighted risk and high-confidence share per division and band."""
    f = _with_band(s, s.fact_activity_sit_full)
    return (f.groupBy("division", F.col("band").alias("risk_band")).agg(
        F.sum("match_count").cast("bigint").alias("matches"),
        F.sum("risk_weighted_count").cast("bigint").alias("weighted_risk"),
        ratio(F.sum("high_confidence_count"), F.sum("match_count")).alias("high_confidence_share"))
        .orderBy(F.col("weighted_risk").desc(), "division", "risk_band"))


def risk_flows(s, min_risk: int = 100) -> DataFrame:
    """Flow edges for activities whose total risk exceeds ``min_risk`` and that kept detections."""
    with_dets = s.fact_activity_sit_full.select("record_identity").distinct()
    acts = (s.fact_activity_full.where(F.col("risk_total") > min_risk)
            .join(with_dets, "record_identity", "left_semi")
            .select("record_identity", "division", F.col("target_domain_d").alias("domain"), "file_path"))
    acts = acts.withColumn("folder", folder_of(F.col("file_path")))
    edges = F.explode(F.array(
        F.struct(F.lit("division_domain").alias("flow"), F.col("division").alias("source"),
                 F.col("domain").alias("target")),
        F.struct(F.lit("folder_domain").alias("flow"), F.col("folder").alias("source"),
                 F.col("domain").alias("target")),
        F.struct(F.lit("division_folder").alias("flow"), F.col("division").alias("source"),
                 F.col("folder").alias("target"))))
    e = acts.select("record_identity", edges.alias("e")).select("record_identity", "e.*") \
        .where(F.col("source").isNotNull() & F.col("target").isNotNull())
    return e.groupBy("flow", "source", "target").agg(F.count_distinct("record_identity").alias("weight"))


TOP_ATTRIBUTES = ("rule_name", "target_domain", "department", "extension", "folder")


def top_categories(s, attribute: str = "department", min_detections: int = 0) -> DataFrame:
    """Rank one attribute's values by weighted risk, gated by a minimum detection count."""
    if attribute not in TOP_ATTRIBUTES:
        raise ValueError(f"attribute must be one of {TOP_ATTRIBUTES}")
    f = s.fact_activity_sit_full
    if attribute == "rule_name":
        rules = s.fact_policy_activity().select("record_identity", F.col("rule_name").alias("value"))
        f = f.join(rules, "record_identity")
    elif attribute == "target_domain":
        f = f.withColumn("value", F.col("target_domain_d"))
    elif attribute == "department":
        f = f.withColumn("value", F.col("department"))
    elif attribute == "extension":
        ext = s.fact_activity_full.select("record_identity", "file_id").join(
            s.dim_file().select("file_id", F.col("extension").alias("value")), "file_id")
        f = f.join(ext.select("record_identity", "value"), "record_identity")
    else:
        folders = s.dim_location().select("location_id", F.col("folder_path").alias("value"))
        f = f.join(folders, "location_id")
    per = (f.where(F.col("value").isNotNull()).groupBy("value")
           .agg(F.count(F.lit(1)).alias("detections"),
                F.sum("risk_weighted_count").cast("bigint").alias("weighted_risk"))
           .where(F.col("detections") > min_detections))
    # values are unique per row, so the dense rank is the row number in this total order
    return global_row_number(per, [F.col("weighted_risk").desc(), F.col("value")], "rank") \
        .withColumn("rank", F.col("rank").cast("int"))


def detection_timeline(s, by: tuple[str, ...] = ("sit_key",), where: Column | str | None = None) -> DataFrame:
    """Activities and detections per day and classifier, or per day and the columns ``by``."""
    return _measured(
        s, _with_band(s, s.fact_activity_sit_full), ("date_key", *by), where,
        F.count_distinct("record_identity").alias("activities"), F.count(F.lit(1)).alias("detections"))


def classifier_inventory(s) -> DataFrame:
    per = s.fact_activity_sit_full.groupBy("sit_key").agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("risk_weighted_count").cast("bigint").alias("weighted_risk"),
        F.avg("confidence").alias("mean_confidence"))
    dim = s.dim_sit_full.select("sit_key", "sit_name", "category", "risk_band", "source_sheet")
    return (per.join(dim, "sit_key", "left")
            .select("sit_key", "sit_name", "category", "risk_band", "source_sheet", "detections",
                    "weighted_risk", "mean_confidence")
            .orderBy(F.col("detections").desc(), "sit_key"))


def policy_rule_risk(s) -> DataFrame:
    pol = s.fact_policy_activity()
    keys = ["policy_name", "rule_name", "policy_mode"]
    matches = pol.groupBy(*keys).agg(F.count(F.lit(1)).alias("policy_matches"),
                                     F.count_distinct("record_identity").alias("activities"))
    per_act = s.fact_activity_sit_full.groupBy("record_identity").agg(
        F.count(F.lit(1)).alias("_d"), F.sum("risk_weighted_count").alias("_w"))
    acts = pol.select(*keys, "record_identity").distinct().join(per_act, "record_identity", "left")
    risk = acts.groupBy(*keys).agg(F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("detections"),
                                   F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("weighted_risk"))
    cond = [matches[k].eqNullSafe(risk[k]) for k in keys]
    return matches.join(risk, cond, "left").select(
        *[matches[k] for k in keys], "policy_matches", "activities", "detections", "weighted_risk")


def location_hotspots(s) -> DataFrame:
    per = s.fact_activity_sit_full.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.sum("match_count").cast("bigint").alias("matches"),
        F.sum("risk_weighted_count").cast("bigint").alias("risk_pressure"),
        F.sum("high_confidence_count").cast("bigint").alias("high_confidence"),
        F.count(F.lit(1)).alias("detections"))
    return per.join(s.dim_location(), "location_id", "left").select(
        "location_id", "folder_path", "depth", "matches", "risk_pressure", "high_confidence", "detections",
        (F.col("risk_pressure") / F.col("detections")).alias("mean_weighted_risk"))


def removable_media_activity(s) -> DataFrame:
    names = [n.lower() for n in REMOVABLE_MEDIA_ACTIVITIES]
    acts = (s.acts.where(F.lower(F.col("activity")).isin(*names))
            .select("record_identity", F.col("user_address").alias("address"), "activity",
                    folder_of(F.col("file_path")).alias("folder_path")))
    dets = s.fact_activity_sit_full.select("record_identity", "sit_key", "match_count")
    j = acts.join(dets, "record_identity", "left")
    return j.groupBy("address", "activity", "sit_key", "folder_path").agg(
        F.count_distinct("record_identity").alias("activities"),
        F.coalesce(F.sum("match_count"), F.lit(0)).cast("bigint").alias("matches"))


def subject_keywords(s, min_risk: int = 100) -> DataFrame:
    risk = s.fact_activity_sit_full.groupBy("record_identity").agg(
        F.coalesce(F.sum("risk_rating"), F.lit(0)).alias("_r"))
    emails = s.fact_email_detail().join(risk.where(F.col("_r") > min_risk), "record_identity")
    words = emails.select("record_identity",
                          F.explode(F.split(F.lower(F.col("subject")), r"[^\p{L}\p{Nd}]+")).alias("word"))
    return (words.where(F.col("word") != "").distinct()
            .groupBy("word").agg(F.count(F.lit(1)).alias("activities")))


def device_evidence(s) -> DataFrame:
    return (s.acts.where(F.col("workload_key") == "endpoint devices")
            .select("record_identity", "activity", "device_name", "file_path",
                    F.col("file_size").cast("bigint").alias("file_size"), "happened_at", "target_url"))


def activity_pivot(s) -> DataFrame:
    """Distinct SIT-bearing activities per day, one column per workload key."""
    f = s.fact_activity_sit_full.withColumn("_w", F.regexp_replace("workload_key", " ", "_"))
    # Spark finds the pivot values itself: the distinct workloads, a dimension-sized set
    pivoted = (f.where("_w IS NOT NULL").groupBy(F.col("date_key").alias("_dk")).pivot("_w")
               .agg(F.count_distinct("record_identity")))
    total = f.groupBy("date_key").agg(F.count_distinct("record_identity").alias("total"))
    out = total.join(pivoted, total["date_key"].eqNullSafe(pivoted["_dk"]), "left").drop("_dk")
    values = [c for c in out.columns if c not in ("date_key", "total")]
    return out.select("date_key", "total", *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(v)
                                            for v in values])


DRILL_PRESETS = ("user", "day", "classifier", "domain", "folder")


def drill_evidence(s, preset: str = "classifier", value=None) -> DataFrame:
    """Detection-grain evidence for one user, day, classifier, domain or folder.

    ``value`` of None picks every value of the preset's attribute; the rows then
    form the full detection evidence list with the preset attribute attached.
    """
    if preset not in DRILL_PRESETS:
        raise ValueError(f"preset must be one of {DRILL_PRESETS}")
    f = s.fact_activity_sit_full
    attr = {"user": F.col("user_address"), "day": F.col("date_key").cast("string"),
            "classifier": F.col("sit_key"), "domain": F.col("target_domain_d"),
            "folder": F.col("location_id").cast("string")}[preset]
    f = f.withColumn("drill_value", attr)
    if value is not None:
        f = f.where(F.col("drill_value") == F.lit(str(value)))
    return _with_band(s, f).select(
        F.lit(preset).alias("preset"), "drill_value", "record_identity", "position", "date_key",
        F.col("user_address").alias("address"), "department", "division", "activity", "sit_key", "sit_name",
        F.col("band").alias("risk_band"), "match_count", "confidence", "risk_weighted_count",
        "high_confidence_count", F.col("target_domain_d").alias("target_domain"))


def drill_summary(evidence: DataFrame) -> DataFrame:
    """SIT by department summary of a drill-through evidence table."""
    return evidence.groupBy("sit_key", "sit_name", "department").agg(
        F.count(F.lit(1)).alias("detections"), F.sum("match_count").cast("bigint").alias("matches"),
        F.sum("risk_weighted_count").cast("bigint").alias("weighted_risk"))


def user_risk_profile(s) -> DataFrame:
    per_act = s.fact_activity_full.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("activities"), F.count_if("is_egress").alias("egress_activities"),
        F.max("max_risk").cast("bigint").alias("max_risk"))
    per_det = s.fact_activity_sit_full.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("detections"), F.sum("risk_weighted_count").cast("bigint").alias("weighted_risk"))
    users = s.dim_user_full.select("user_id", "address", "department", "division", "is_leaver", "is_generic")
    return (per_act.join(per_det, "user_id", "left").join(users, "user_id", "left")
            .select("user_id", "address", "department", "division", "activities", "egress_activities",
                    F.coalesce("detections", F.lit(0)).cast("bigint").alias("detections"),
                    F.coalesce("weighted_risk", F.lit(0)).cast("bigint").alias("weighted_risk"),
                    "max_risk", "is_leaver", "is_generic"))


def sensitive_egress_by_domain(s) -> DataFrame:
    f = _with_band(s, s.fact_activity_sit_full.where(F.col("is_egress")))
    return f.groupBy(F.col("target_domain_d").alias("target_domain"), F.col("band").alias("risk_band")).agg(
        F.count_distinct("record_identity").alias("activities"),
        F.sum("match_count").cast("bigint").alias("matches"),
        F.count_distinct("user_id").alias("users"))
