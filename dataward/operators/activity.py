"""Activity (audit event) operators: dedup, time, classification, domains.

Input is the ``activity_records`` table: one row per record line of an export
page, identified by ``(page_path, page_offset)``, which is also the input order
that first-wins rules follow.  Every operator here is a narrow projection or a
single keyed shuffle, so it scales with the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataward.functions.jsontext import first_nonempty_object, object_items, text_list
from dataward.functions.keys import surrogate_key
from dataward.functions.text import (
    EGRESS_ACTIVITIES, SERVICE_ACCOUNT_PATTERN, after_first_at, blank_to_null, folder_of,
    host_of, leaf_of, strip,
)
from dataward.functions.timeparse import date_key_of, parse_event_time, written_date_hour

ORDER = ("page_path", "page_offset")


def order_struct() -> Column:
    return F.struct(F.col("page_path"), F.col("page_offset"))


# ---------------------------------------------------------------------------
# Dedup

def identity(col: Column) -> Column:
    """Trimmed record identity, null when blank."""
    return blank_to_null(col)


def dedup_activities(raw: DataFrame) -> DataFrame:
    """Unique activities: the first row (page order) per trimmed, case-sensitive identity.

    Rows without an identity are dropped before the shuffle.  ``row_number() == 1``
    lets Spark insert a per-partition group limit ahead of the exchange, so only
    one candidate per identity and map task is shuffled.
    """
    keyed = raw.withColumn("record_identity", identity(F.col("record_identity"))) \
        .where(F.col("record_identity").isNotNull())
    w = Window.partitionBy("record_identity").orderBy(*ORDER)
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_report(raw: DataFrame) -> DataFrame:
    """One row: scanned, unique, duplicate and missing-identity counts.

    Unique activities are the distinct trimmed identities, so a single
    aggregation over the raw rows gives every count.
    """
    ident = identity(F.col("record_identity"))
    return (raw.agg(F.count(F.lit(1)).alias("scanned"),
                    F.count_distinct(ident).alias("unique"),
                    F.count_if(ident.isNull()).alias("missing_identity"))
            .withColumn("duplicate", F.col("scanned") - F.col("missing_identity") - F.col("unique"))
            .select("scanned", "unique", "duplicate", "missing_identity"))


def merge_activity_pages(raw: DataFrame) -> DataFrame:
    """Merge summary with case-insensitive identities; rows without one are kept."""
    ident = F.lower(identity(F.col("record_identity")))
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        (F.count_distinct(ident) + F.count_if(ident.isNull())).alias("unique_records"),
        F.count_distinct("page_path").alias("page_count"),
    ).select("total_records", "unique_records",
             (F.col("total_records") - F.col("unique_records")).alias("duplicate_records"),
             "page_count")


# ---------------------------------------------------------------------------
# Per-row derivations

def event_time_utc(raw: DataFrame) -> DataFrame:
    ts = parse_event_time(F.col("happened"))
    return raw.select(*ORDER, ts.alias("happened_at"), date_key_of(ts).alias("date_key"))


def has_policy_col() -> Column:
    return F.size(object_items(F.col("policy_match"))) > 0


def email_object_col() -> Column:
    return first_nonempty_object(F.col("email_info"))


def activity_group(activity: Column, workload: Column, has_policy: Column, has_email: Column) -> Column:
    """First matching rule: Copilot, DLP, Email, Egress, File, else Other."""
    a = F.lower(F.coalesce(activity, F.lit("")))
    w = F.lower(F.coalesce(workload, F.lit("")))
    return (F.when(a.contains("copilot") | w.contains("copilot"), "Copilot")
            .when(has_policy, "DLP")
            .when(has_email, "Email")
            .when(F.coalesce(activity.isin(*EGRESS_ACTIVITIES), F.lit(False)), "Egress")
            .when(a.contains("file") | w.contains("file"), "File")
            .otherwise("Other"))


def classify_activities(unique: DataFrame) -> DataFrame:
    return unique.select(
        "record_identity",
        activity_group(F.col("activity"), F.col("workload"), has_policy_col(),
                       email_object_col().isNotNull()).alias("activity_group"))


def flag_columns() -> list[Column]:
    """The flat table's derived flags, as columns of the activity records."""
    d, h = written_date_hour(F.col("happened"))
    path_name = F.when(F.col("file_path").isNotNull() & (F.col("file_path") != ""),
                       leaf_of(F.col("file_path")))
    return [
        d.alias("happened_date"), h.alias("happened_hour"),
        F.coalesce(F.when(path_name != "", path_name), F.col("item_name")).alias("file_name"),
        F.coalesce(F.col("activity").isin(*EGRESS_ACTIVITIES), F.lit(False)).alias("is_egress"),
        F.coalesce(F.col("activity") == "CopilotInteraction", F.lit(False)).alias("is_copilot"),
        F.col("policy_match").isNotNull().alias("is_dlp"),
        F.col("sit_data").isNotNull().alias("has_sensitive_data"),
        F.coalesce(F.col("user_principal").rlike(SERVICE_ACCOUNT_PATTERN), F.lit(False))
        .alias("is_service_account"),
    ]


def activity_flags(raw: DataFrame) -> DataFrame:
    """The flat table's derived flags, one row per record (no dedup)."""
    return raw.select(*ORDER, *flag_columns())


def receivers_of(email_obj: Column) -> Column:
    return text_list(F.get_json_object(email_obj, "$.Receivers"))


def derive_target_domain(target_domain: Column, target_url: Column, file_path: Column,
                         item_name: Column, email_obj: Column, user_domain: Column) -> Column:
    """Explicit domain, else first host of URL/path/name, else a receiver domain."""
    explicit = F.lower(blank_to_null(target_domain))
    explicit = F.when(strip(target_domain) != "None", explicit)
    sender_domain = after_first_at(strip(F.get_json_object(email_obj, "$.Sender")))
    domains = F.filter(F.transform(receivers_of(email_obj), lambda r: after_first_at(r)),
                       lambda d: d.isNotNull())
    foreign = F.filter(domains, lambda d: ~F.coalesce(d == user_domain, F.lit(False))
                       & ~F.coalesce(d == sender_domain, F.lit(False)))
    return F.coalesce(explicit, host_of(target_url), host_of(file_path), host_of(item_name),
                      F.try_element_at(foreign, F.lit(1)), F.try_element_at(domains, F.lit(1)))


def user_domain_col() -> Column:
    return after_first_at(strip(F.col("user_principal")))


def derive_domains(unique: DataFrame) -> DataFrame:
    ud = user_domain_col()
    return unique.select(
        "record_identity",
        derive_target_domain(F.col("target_domain"), F.col("target_url"), F.col("file_path"),
                             F.col("item_name"), email_object_col(), ud).alias("target_domain"),
        ud.alias("originating_domain"))


def select_activities(raw: DataFrame, activities: dict[str, str], workloads: dict[str, str]) -> DataFrame:
    """Rows enabled by both selectors; an all-on or all-off category does not filter."""
    cond = F.lit(True)
    for selector, column in ((activities, "activity"), (workloads, "workload")):
        on = [k for k, v in selector.items() if v == "True"]
        if 0 < len(on) < len(selector):
            cond = cond & F.coalesce(F.col(column).isin(*on), F.lit(False))
    return raw.where(cond).select(*ORDER)


def slice_time_window(unique: DataFrame, as_of, days: int) -> DataFrame:
    """Unique activities in ``[as_of - 5 min - days, as_of - 5 min)`` with their UTC day slice."""
    if days <= 0:
        raise ValueError("days must be positive")
    end = F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 5 MINUTES")
    start = end - F.make_dt_interval(F.lit(days))
    ts = parse_event_time(F.col("happened"))
    day = F.date_trunc("DAY", ts).cast("timestamp_ntz")
    return (unique.select("record_identity", ts.alias("happened_at"), day.alias("_day"))
            .where((F.col("happened_at") >= start) & (F.col("happened_at") < end))
            .select("record_identity", "happened_at",
                    F.greatest(start, F.col("_day")).alias("slice_start"),
                    F.least(end, F.col("_day") + F.expr("INTERVAL 1 DAY")).alias("slice_end")))


def unknown_categories(raw: DataFrame, known_activities, known_workloads) -> DataFrame:
    """Activity and workload values (lower-cased) missing from the known lists."""
    parts = []
    for kind, column, known in (("activity", "activity", known_activities),
                                ("workload", "workload", known_workloads)):
        if not known:
            continue
        lowered = [k.lower() for k in known]
        v = F.lower(F.col(column))
        parts.append(raw.where(v.isNotNull() & ~v.isin(*lowered))
                     .groupBy(F.lit(kind).alias("kind"), v.alias("value"))
                     .agg(F.count(F.lit(1)).alias("n_rows")))
    if not parts:
        return raw.sparkSession.createDataFrame([], "kind string, value string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Keys shared by facts and dimensions

def folder_key_col(path: Column) -> Column:
    return F.lower(folder_of(path))


def file_key_text(file_path: Column, item_name: Column) -> Column:
    return F.coalesce(blank_to_null(file_path), blank_to_null(item_name))


def policy_rule_key(policy_id: Column, rule_id: Column) -> Column:
    return surrogate_key("policy_rule", F.concat(F.coalesce(policy_id, F.lit("")), F.lit("|"),
                                                 F.coalesce(rule_id, F.lit(""))))


def first_policy_rule_id(items: Column) -> Column:
    """Key of the first policy object (of the decoded ``items``) that carries a policy id or a rule id."""
    with_ids = F.filter(items, lambda x: (F.coalesce(strip(F.get_json_object(x, "$.PolicyId")), F.lit("")) != "")
                        | (F.coalesce(strip(F.get_json_object(x, "$.RuleId")), F.lit("")) != ""))
    first = F.try_element_at(with_ids, F.lit(1))
    return F.when(first.isNotNull(), policy_rule_key(strip(F.get_json_object(first, "$.PolicyId")),
                                                     strip(F.get_json_object(first, "$.RuleId"))))


def activity_columns(unique: DataFrame) -> DataFrame:
    """Unique activities with every derived column the star tables need."""
    email = email_object_col()
    ts = parse_event_time(F.col("happened"))
    ud = user_domain_col()
    df = unique.withColumns({
        "happened_at": ts,
        "_email": email,
        "_policy_items": object_items(F.col("policy_match")),
        "_sit_items": object_items(F.col("sit_data")),
        "user_address": F.upper(blank_to_null(F.col("user_principal"))),
        "user_domain": ud,
    })
    df = df.withColumn("has_policy", F.size("_policy_items") > 0)
    df = df.withColumns({
        "date_key": date_key_of(F.col("happened_at")),
        "has_email": F.col("_email").isNotNull(),
        "has_sit": F.size("_sit_items") > 0,
        "activity_group": activity_group(F.col("activity"), F.col("workload"), F.col("has_policy"),
                                         F.col("_email").isNotNull()),
        "target_domain_d": derive_target_domain(F.col("target_domain"), F.col("target_url"),
                                                F.col("file_path"), F.col("item_name"),
                                                F.col("_email"), F.col("user_domain")),
        "workload_key": F.lower(blank_to_null(F.col("workload"))),
        "activity_key": F.lower(blank_to_null(F.col("activity"))),
        "folder_key": folder_key_col(F.col("file_path")),
        "file_key": F.lower(file_key_text(F.col("file_path"), F.col("item_name"))),
        "policy_rule_id": first_policy_rule_id(F.col("_policy_items")),
    })
    return df.withColumns({
        "activity_id": surrogate_key("activity", F.col("record_identity")),
        "user_id": surrogate_key("user", F.col("user_address")),
        "workload_id": surrogate_key("workload", F.col("workload_key")),
        "activity_type_id": surrogate_key(
            "activity_type", F.concat(F.col("activity_key"), F.lit("|"), F.lower(F.col("activity_group")))),
        "location_id": surrogate_key("location", F.col("folder_key")),
        "file_id": surrogate_key("file", F.col("file_key")),
        "target_domain_id": surrogate_key("domain", F.col("target_domain_d")),
        "is_egress": F.coalesce(F.col("activity").isin(*EGRESS_ACTIVITIES), F.lit(False)),
    })
