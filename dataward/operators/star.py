"""The activity star warehouse: facts, dimensions and daily rollups.

``ActivityStar`` wires the operators into lazily built DataFrames.  The plan
shape, end to end:

* one shuffle on the record identity removes duplicate records;
* the directory mapping is joined on the user address (broadcast when its
  measured size allows, otherwise a shuffle join that AQE splits for hot users);
* detections are exploded from the activity rows themselves, carrying every
  activity key, and resolved against broadcast reference tables;
* per-activity risk re-aggregates detections on the identity, which is already
  the partitioning key, and joins back without a further exchange;
* rollups are hash aggregations with map-side partial aggregation.

Every key is a pure hash of its natural key (``surrogate_key``), so facts and
dimensions are built independently and never look keys up.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.functions.jsontext import object_items
from dataward.functions.keys import surrogate_key
from dataward.functions.text import after_first_at, blank_to_null, folder_of, leaf_of, strip
from dataward.operators import activity as A
from dataward.operators import detections as D
from dataward.operators import reference as R
from dataward.functions.jsontext import text_list

# Detail columns of fact_activity_detail and the raw keys each is taken from, in
# order of preference; columns of the activity table are used first when present.
DETAIL_COLUMNS = {
    "target_file_path": ("TargetFilePath",),
    "target_url": ("TargetUrl", "TargetURL"),
    "device_name": ("DeviceName",),
    "client_ip": ("ClientIP",),
    "application": ("Application", "ApplicationName"),
    "platform": ("Platform",),
    "enforcement_mode": ("EnforcementMode",),
    "rms_encrypted": ("RMSEncrypted", "RmsEncrypted"),
    "previous_file_name": ("PreviousFileName",),
    "target_printer_name": ("TargetPrinterName",),
    "mdatp_device_id": ("MDATPDeviceId",),
    "jit_triggered": ("JitTriggered", "JITTriggered"),
    "evidence_file": ("EvidenceFile",),
    "removable_media_device_attributes": ("RemovableMediaDeviceAttributes",),
    "endpoint_operation": ("EndpointOperation",),
    "authorized_group": ("AuthorizedGroup",),
    "matched_policies": ("MatchedPolicies",),
    "dlp_audit_event_metadata": ("DlpAuditEventMetadata",),
    "session_metadata": ("SessionMetadata",),
    "item_metadata": ("ItemMetadata",),
    "parent_archive_hash": ("ParentArchiveHash",),
    "agent_id": ("AgentId",),
    "agent_name": ("AgentName",),
    "target_agent_id": ("TargetAgentId",),
    "target_agent_name": ("TargetAgentName",),
    "platform_target_agent_id": ("PlatformTargetAgentId",),
    "file_path_url": ("FilePathUrl",),
    "source_location_type": ("SourceLocationType",),
    "destination_location_type": ("DestinationLocationType",),
    "sha1": ("Sha1",),
    "sha256": ("Sha256",),
    "cold_scan_policy_id": ("ColdScanPolicyId",),
    "policy_version": ("PolicyVersion",),
    "associated_admin_units": ("AssociatedAdminUnits",),
    "sensitivity_label_ids_referenced": ("SensitivityLabelIdsReferenced",),
}

AI_FIELDS = ("app_identity", "app_identity_category", "ai_app_name")
AI_FLAGS = ("has_websearch_query", "are_files_referenced", "are_sensitive_files_referenced")

BASE_KEY = ("date_key", "sit_key", "workload_id", "activity_type_id")

# Columns of each detection row copied from its activity.
DETECTION_CARRY = (
    "record_identity", "activity_id", "page_path", "page_offset", "date_key", "user_id",
    "user_address", "department_id", "department", "division", "workload_id", "workload_key", "activity_type_id",
    "location_id", "target_domain_id", "target_domain_d", "activity", "activity_group", "policy_rule_id", "is_egress",
)


def department_key(department: Column, division: Column) -> Column:
    return surrogate_key("department", F.concat(F.lower(department), F.lit("|"),
                                                F.lower(division), F.lit("|")))


def _uses_ai() -> Column:
    """Whether any field on AI assistants is set."""
    return F.coalesce(*[F.col(c).cast("string") for c in AI_FIELDS + AI_FLAGS]).isNotNull()


def _detail(acts: DataFrame, name: str) -> Column:
    """A detail column's value: the table's own column if it has one, else the first raw key with text."""
    own = [F.col(name).cast("string")] if name in acts.columns else []
    raw = [F.get_json_object(F.col("extra_json"), f"$.{k}") for k in DETAIL_COLUMNS[name]]
    return F.coalesce(*map(blank_to_null, own + raw))


def rollup(fact: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Daily SIT rollup by the base key plus ``extra`` keys (detection rows, sums)."""
    return fact.groupBy(*BASE_KEY, *extra).agg(
        F.count(F.lit(1)).alias("activity_count"),
        F.sum("match_count").cast("bigint").alias("match_count"),
        F.sum("risk_weighted_count").cast("bigint").alias("risk_weighted_count"),
        F.sum("high_confidence_count").cast("bigint").alias("high_confidence_count"))


def _latest_first_spelling(df: DataFrame, key: str, spelling: Column, out: str) -> DataFrame:
    """Per key, the spelling whose first appearance in page order is latest."""
    firsts = (df.select(F.col(key), spelling.alias("_sp"), A.order_struct().alias("_ord"))
              .groupBy(key, "_sp").agg(F.min("_ord").alias("_first")))
    return firsts.groupBy(key).agg(F.max_by("_sp", "_first").alias(out))


class ActivityStar:
    """Lazily built star tables over one export's tables."""

    def __init__(self, tables, strip_prefixes=(), division_parent: str = "Divisions",
                 reference: "ActivityStar | None" = None):
        self.t = tables
        self.strip_prefixes = tuple(strip_prefixes)
        self.division_parent = division_parent
        if reference is not None:  # reuse lookups already built (e.g. across stream batches)
            for name in ("register_full", "user_map", "name_map"):
                self.__dict__[name] = getattr(reference, name)

    def cache_reference(self) -> "ActivityStar":
        """Build the reference lookups once and keep them cached for repeated use."""
        for name in ("register_full", "user_map", "name_map"):
            self.__dict__[name] = getattr(self, name).persist()
        return self

    # -- inputs -------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return self.t.activity_records

    @cached_property
    def unique(self) -> DataFrame:
        return A.dedup_activities(self.raw)

    @cached_property
    def register_full(self) -> DataFrame:
        return R.risk_register_full(self.t.risk_register)

    @cached_property
    def user_map(self) -> DataFrame:
        return R.user_mapping(self.t.user_directory)

    @cached_property
    def name_map(self) -> DataFrame:
        return R.sit_name_map(self.t.sit_names, self.strip_prefixes)

    # -- activities ------------------------------------------------------------
    @cached_property
    def acts(self) -> DataFrame:
        """Unique activities with derived columns and directory enrichment."""
        acts = A.activity_columns(self.unique)
        users = self.user_map.select(F.col("address").alias("_u_addr"), F.col("department").alias("_u_dept"),
                                     F.col("division").alias("_u_div"))
        acts = acts.join(users, acts["user_address"] == users["_u_addr"], "left")
        acts = acts.withColumns({
            "department": F.coalesce(F.col("_u_dept"), F.lit("Unmapped")),
            "division": F.coalesce(F.col("_u_div"), F.lit("Unknown")),
        }).drop("_u_addr", "_u_dept", "_u_div")
        return acts.withColumn("department_id", department_key(F.col("department"), F.col("division")))

    def materialize(self, folder: str) -> None:
        """Write the shared intermediates once and read every later table from them.

        The enriched unique activities and the scored detections feed all 27
        star tables; staging them as Parquet in the run folder cuts the lineage,
        so a lost executor recomputes from the staged files, not from the raw scan.
        No later table decodes a detection's JSON again.
        """
        spark = self.raw.sparkSession
        self.acts.write.mode("errorifexists").parquet(f"{folder}/activities")
        acts = spark.read.parquet(f"{folder}/activities")
        self.__dict__["acts"] = acts
        self.__dict__["unique"] = acts
        self.scored.drop("sit_buckets").write.mode("errorifexists").parquet(f"{folder}/detections")
        detections = spark.read.parquet(f"{folder}/detections")
        self.__dict__.update(resolved=detections, scored=detections)

    def where(self, condition: Column | str) -> "ActivityStar":
        """The star of those activities alone that meet ``condition``, on columns that detections carry too."""
        part = ActivityStar(self.t, self.strip_prefixes, self.division_parent, reference=self)
        acts = self.acts.where(condition)
        part.__dict__.update(acts=acts, unique=acts, resolved=self.resolved.where(condition),
                             scored=self.scored.where(condition))
        return part

    def enrich_users(self) -> DataFrame:
        return self.acts.select("record_identity", F.col("user_address").alias("address"),
                                "department", "division", "department_id")

    # -- detections ---------------------------------------------------------------
    @cached_property
    def resolved(self) -> DataFrame:
        """Every detection of every unique activity, resolved (exclusions included)."""
        dets = D.explode_detections(self.acts, list(DETECTION_CARRY))
        return D.resolve_sit_names(dets, R.register_by_id(self.register_full), self.name_map,
                                   R.register_by_name(self.register_full))

    @cached_property
    def scored(self) -> DataFrame:
        """The resolved detections with their counts and risk, and whether their classifier is excluded."""
        return D.mark_excluded(D.score_detections(self.resolved), R.excluded_names(self.t.excluded_sits))

    @cached_property
    def fact_activity_sit_full(self) -> DataFrame:
        return self.scored.where("NOT is_excluded").drop("is_excluded")

    def fact_activity_sit(self) -> DataFrame:
        return self.fact_activity_sit_full.select(
            "record_identity", "position", "sit_key", "match_count", "confidence", "risk_rating",
            "risk_weighted_count", "high_confidence_count")

    @cached_property
    def activity_risk(self) -> DataFrame:
        return D.activity_risk(self.resolved)

    # -- facts ------------------------------------------------------------------
    @cached_property
    def fact_activity_full(self) -> DataFrame:
        risk = self.activity_risk
        f = self.acts.join(risk, "record_identity", "left")
        return f.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
                              for c in ("risk_total", "max_risk", "detection_count")})

    def fact_activity(self) -> DataFrame:
        return self.fact_activity_full.select(
            "activity_id", "record_identity", "happened_at", "date_key", "user_id", "department_id",
            "workload_id", "activity_type_id", F.col("file_size").cast("bigint").alias("file_size"),
            "has_policy", "has_email", "has_sit", "policy_rule_id", "risk_total", "max_risk",
            "detection_count", F.col("target_domain_d").alias("target_domain"),
            F.col("user_domain").alias("originating_domain"))

    @cached_property
    def policy_entries(self) -> DataFrame:
        """Policy entries (with a policy or rule id) of unique activities."""
        e = self.unique.select("record_identity", "page_path", "page_offset",
                               F.posexplode(object_items(F.col("policy_match"))).alias("position", "_p"))
        g = lambda k: F.get_json_object(F.col("_p"), f"$.{k}")
        e = e.select("record_identity", "page_path", "page_offset", F.col("position").cast("int"),
                     g("PolicyId").alias("policy_id"), g("RuleId").alias("rule_id"),
                     g("PolicyName").alias("policy_name"), g("RuleName").alias("rule_name"),
                     g("PolicyMode").alias("policy_mode"))
        has_id = ((F.coalesce(strip(F.col("policy_id")), F.lit("")) != "")
                  | (F.coalesce(strip(F.col("rule_id")), F.lit("")) != ""))
        return e.where(has_id)

    def fact_policy_activity(self) -> DataFrame:
        return self.policy_entries.select("record_identity", "position", "policy_id", "rule_id",
                                          "policy_name", "rule_name", "policy_mode")

    @cached_property
    def email_acts(self) -> DataFrame:
        return (self.acts.where(F.col("_email").isNotNull())
                .withColumn("_receivers", text_list(F.get_json_object(F.col("_email"), "$.Receivers"))))

    def fact_email_recipient(self) -> DataFrame:
        r = self.email_acts.select("record_identity", "page_path", "page_offset",
                                   F.posexplode("_receivers").alias("position", "recipient"))
        return r.select("record_identity", F.col("position").cast("int"), "recipient",
                        after_first_at(F.col("recipient")).alias("recipient_domain"))

    def fact_email_detail(self) -> DataFrame:
        g = lambda k: F.get_json_object(F.col("_email"), f"$.{k}")
        return self.email_acts.select(
            "record_identity", g("Sender").alias("sender"), g("Subject").alias("subject"),
            g("MessageID").alias("message_id"), F.size("_receivers").cast("bigint").alias("recipient_count"),
            F.lit(0).cast("bigint").alias("attachment_count"))

    def fact_copilot_interaction(self) -> DataFrame:
        return self.unique.where(_uses_ai()).select("record_identity", *AI_FIELDS, *AI_FLAGS)

    @property
    def ai_acts(self) -> DataFrame:
        """Activities with an AI assistant, with the agents that the record names."""
        return self.acts.where(_uses_ai()).withColumns(
            {c: _detail(self.acts, c) for c in ("agent_id", "agent_name", "target_agent_id", "target_agent_name")})

    def fact_activity_detail(self) -> DataFrame:
        u = self.unique
        cols = [_detail(u, name).alias(name) for name in DETAIL_COLUMNS]
        known = sorted({k for keys in DETAIL_COLUMNS.values() for k in keys})
        rest = F.map_filter(F.from_json("extra_json", "map<string,variant>"), lambda k, _: ~k.isin(*known))
        unknown = F.when(F.size(rest) > 0, F.to_json(rest))
        return u.select("record_identity", surrogate_key("activity", F.col("record_identity")).alias("activity_id"),
                        *cols, "item_name", F.col("page_path").alias("source_file"),
                        unknown.alias("extra_json"))

    def activity_record_index(self, processed_at=None) -> DataFrame:
        ts = F.lit(processed_at).cast("timestamp_ntz") if processed_at is not None \
            else F.current_timestamp().cast("timestamp_ntz")
        return self.unique.select("record_identity",
                                  surrogate_key("activity", F.col("record_identity")).alias("activity_id"),
                                  "page_path", "page_offset", ts.alias("processed_at"))

    def archive_raw(self) -> DataFrame:
        return self.unique.select("record_identity", "sit_data", "sit_buckets", "policy_match",
                                  "email_info", F.col("activity_id").alias("activity_id_raw"))

    # -- rollups --------------------------------------------------------------------
    def agg_department_sit_day(self) -> DataFrame:
        return rollup(self.fact_activity_sit_full, ("department_id",))

    def agg_user_sit_day(self) -> DataFrame:
        return rollup(self.fact_activity_sit_full.where(F.col("user_id").isNotNull()),
                      ("user_id", "department_id"))

    def agg_location_sit_day(self) -> DataFrame:
        return rollup(self.fact_activity_sit_full.where(F.col("location_id").isNotNull()), ("location_id",))

    def agg_activity_type_sit_day(self) -> DataFrame:
        return rollup(self.fact_activity_sit_full)

    def agg_domain_sit_day(self) -> DataFrame:
        return rollup(self.fact_activity_sit_full.where(F.col("target_domain_id").isNotNull()),
                      ("target_domain_id",))

    # -- dimensions -----------------------------------------------------------------
    def dim_date(self) -> DataFrame:
        day = F.to_date(F.col("happened_at"))
        bounds = self.acts.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).where(F.col("lo").isNotNull())
        days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
        d = F.col("date")
        return days.select(
            (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint").alias("date_key"),
            d.alias("date"), F.year(d).alias("year"), F.month(d).alias("month"),
            F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
            F.date_format(d, "EEEE").alias("day_name"), F.quarter(d).alias("quarter"),
            F.weekofyear(d).alias("iso_week"), F.weekday(d).alias("weekday"),
            (F.weekday(d) >= 5).alias("is_weekend"))

    @cached_property
    def dim_user_full(self) -> DataFrame:
        seen = (self.acts.where(F.col("user_address").isNotNull())
                .select(F.col("user_address").alias("address"), F.lit(True).alias("has_activity")))
        directory = (R.directory_aliases(self.t.user_directory).where(~F.col("is_alias"))
                     .select("address", F.lit(False).alias("has_activity")))
        users = seen.unionByName(directory).groupBy("address").agg(F.max("has_activity").alias("has_activity"))
        m = self.user_map.select("address", "department", "division", "is_leaver", "is_generic")
        return users.join(m, "address", "left").select(
            surrogate_key("user", F.col("address")).alias("user_id"), "address", "has_activity",
            F.coalesce("department", F.lit("Unmapped")).alias("department"),
            F.coalesce("division", F.lit("Unknown")).alias("division"),
            F.coalesce("is_leaver", F.lit(False)).alias("is_leaver"),
            F.coalesce("is_generic", F.lit(False)).alias("is_generic"))

    def dim_user(self) -> DataFrame:
        return self.dim_user_full

    def dim_department(self) -> DataFrame:
        a = self.acts.select("department", "division",
                             F.struct(F.lit(0).alias("src"), F.col("page_path").alias("k"),
                                      F.col("page_offset").alias("n")).alias("_ord"))
        u = self.dim_user_full.select("department", "division",
                                      F.struct(F.lit(1).alias("src"), F.col("address").alias("k"),
                                               F.lit(0).cast("bigint").alias("n")).alias("_ord"))
        both = a.unionByName(u)
        first = both.groupBy(F.lower("department").alias("_dl"), F.lower("division").alias("_vl")).agg(
            F.min_by(F.struct("department", "division"), F.col("_ord")).alias("r"))
        return first.select(department_key(F.col("r.department"), F.col("r.division")).alias("department_id"),
                            F.col("r.department").alias("department"), F.col("r.division").alias("division"))

    @cached_property
    def dim_sit_full(self) -> DataFrame:
        observed = self.resolved.select("sit_key").distinct().withColumn("_obs", F.lit(True))
        reg = (self.register_full.join(observed, "sit_key", "left")
               .select("sit_key", "sit_name", "category", "risk_rating", "risk_band", "is_unrated",
                       F.coalesce("_obs", F.lit(False)).alias("observed"),
                       F.lit("register").alias("source_sheet")))
        first_seen = (self.resolved.groupBy("sit_key")
                      .agg(F.min_by("sit_name", F.struct("page_path", "page_offset", "position")).alias("sit_name")))
        unknown = (first_seen.join(self.register_full.select("sit_key"), "sit_key", "left_anti")
                   .select("sit_key", "sit_name", F.lit(None).cast("string").alias("category"),
                           F.lit(None).cast("bigint").alias("risk_rating"), F.lit("Unrated").alias("risk_band"),
                           F.lit(True).alias("is_unrated"), F.lit(True).alias("observed"),
                           F.lit("observed").alias("source_sheet")))
        return reg.unionByName(unknown)

    def dim_sit(self) -> DataFrame:
        return self.dim_sit_full.select("sit_key", "sit_name", "risk_rating", "risk_band", "is_unrated",
                                        "observed", "source_sheet")

    def dim_activity_type(self) -> DataFrame:
        acts = self.acts.where(F.col("activity_key").isNotNull()) \
            .withColumn("_type", F.concat(F.col("activity_key"), F.lit("|"), F.lower("activity_group")))
        names = _latest_first_spelling(acts, "_type", strip(F.col("activity")), "activity_name")
        groups = acts.groupBy("_type").agg(F.first("activity_group").alias("activity_group"))
        return names.join(groups, "_type").select(
            surrogate_key("activity_type", F.col("_type")).alias("activity_type_id"), "activity_name",
            "activity_group")

    def dim_workload(self) -> DataFrame:
        acts = self.acts.where(F.col("workload_key").isNotNull())
        names = _latest_first_spelling(acts, "workload_key", strip(F.col("workload")), "workload_name")
        return names.select(surrogate_key("workload", F.col("workload_key")).alias("workload_id"),
                            "workload_key", "workload_name")

    def dim_location(self) -> DataFrame:
        acts = self.acts.where(F.col("folder_key").isNotNull())
        names = _latest_first_spelling(acts, "folder_key", folder_of(F.col("file_path")), "folder_path")
        segs = F.filter(F.split(F.col("folder_path"), r"[/\\]"), lambda s: s != "")
        return names.select(surrogate_key("location", F.col("folder_key")).alias("location_id"), "folder_path",
                            F.element_at(segs, -1).alias("leaf"), F.size(segs).alias("depth"))

    def dim_file(self) -> DataFrame:
        acts = self.acts.where(F.col("file_key").isNotNull())
        first = acts.groupBy("file_key").agg(
            F.min_by(F.struct("file_path", "item_name", "file_extension"), A.order_struct()).alias("r"))
        path = F.col("r.file_path")
        name = F.coalesce(F.when(blank_to_null(path).isNotNull(), leaf_of(path)), F.col("r.item_name"))
        ext_from_name = F.when(F.instr(F.col("file_name"), ".") > 0,
                               F.lower(F.substring_index(F.col("file_name"), ".", -1)))
        return (first.select("file_key", path.alias("file_path"), name.alias("file_name"),
                             F.col("r.file_extension").alias("_ext"))
                .select(surrogate_key("file", F.col("file_key")).alias("file_id"), "file_path", "file_name",
                        F.coalesce(F.lower(blank_to_null(F.col("_ext"))), ext_from_name).alias("extension")))

    def dim_policy(self) -> DataFrame:
        e = self.policy_entries.withColumns({"_pid": strip(F.col("policy_id")), "_rid": strip(F.col("rule_id"))})
        first = e.groupBy("_pid", "_rid").agg(
            F.min_by(F.struct("policy_name", "rule_name", "policy_mode"),
                     F.struct("page_path", "page_offset", "position")).alias("r"))
        return first.select(A.policy_rule_key(F.col("_pid"), F.col("_rid")).alias("policy_rule_id"),
                            F.col("_pid").alias("policy_id"), F.col("_rid").alias("rule_id"), "r.policy_name",
                            "r.rule_name", "r.policy_mode")

    def dim_domain(self) -> DataFrame:
        vals = (self.acts.select(F.explode(F.array("target_domain_d", "user_domain")).alias("d"))
                .unionByName(self.fact_email_recipient().select(F.col("recipient_domain").alias("d"))))
        v = F.lower(blank_to_null(F.col("d")))
        doms = vals.select(v.alias("domain")).where(F.col("domain").isNotNull()).distinct()
        labels = F.split(F.col("domain"), r"\.")
        return doms.select(surrogate_key("domain", F.col("domain")).alias("domain_id"), "domain",
                           F.element_at(labels, -1).alias("tld"),
                           F.substring_index(F.col("domain"), ".", -3).alias("parent"))

    def dim_email_address(self) -> DataFrame:
        vals = (self.fact_email_detail().select(F.col("sender").alias("a"))
                .unionByName(self.fact_email_recipient().select(F.col("recipient").alias("a"))))
        addr = vals.select(F.lower(blank_to_null(F.col("a"))).alias("address")) \
            .where(F.col("address").isNotNull()).distinct()
        at = F.instr(F.col("address"), "@")
        return addr.select(surrogate_key("email", F.col("address")).alias("email_id"), "address",
                           F.when(at > 0, F.substring_index(F.col("address"), "@", 1)).alias("local_part"),
                           F.when(at > 0, F.expr("substring(address, instr(address, '@') + 1)")).alias("domain"))

    def dim_app_identity(self) -> DataFrame:
        c = self.fact_copilot_interaction().where(
            F.col("app_identity").isNotNull() | F.col("app_identity_category").isNotNull()
            | F.col("ai_app_name").isNotNull()).select(*AI_FIELDS).distinct()
        key = F.concat_ws("|", *[F.coalesce(F.col(x), F.lit("")) for x in AI_FIELDS])
        return c.select(surrogate_key("app_identity", key).alias("app_identity_id"), *AI_FIELDS)

    def dim_source_page(self) -> DataFrame:
        counts = self.raw.groupBy("page_path").agg(F.count(F.lit(1)).alias("record_count"))
        return (self.t.page_manifest.join(counts, "page_path", "left")
                .select(surrogate_key("page", F.lower("page_path")).alias("page_id"), "page_path", "day_folder",
                        "status", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")))

    # -- audits -------------------------------------------------------------------
    def conversion_audit(self) -> DataFrame:
        """Manifest counts: one pass over the records' identities and one over the detections.

        They are counted, not observed while the tables are written, as observed
        counts include the rows of tasks that ran again after an executor was lost.
        """
        detections = self.scored.agg(
            F.count(F.lit(1)).alias("detections_total"), F.count_if("is_excluded").alias("detections_excluded"),
            F.count_if(~F.col("is_excluded")).alias("detections_kept"))
        both = A.dedup_report(self.raw).unionByName(detections, allowMissingColumns=True)
        return both.agg(*[F.max(c).alias(c) for c in both.columns])

    def name_resolution_audit(self) -> DataFrame:
        per_key = self.resolved.groupBy("sit_key").agg(
            F.min_by("name_source", F.struct("page_path", "page_offset", "position")).alias("name_source"),
            F.max(F.col("bridged").cast("int")).alias("_bridged"))
        counts = per_key.groupBy("name_source").agg(F.count(F.lit(1)).alias("n_sits"))
        sources = self.t.spark.createDataFrame(
            [(s,) for s in ("register", "payload", "tenant", "unresolved")], "name_source string")
        main = sources.join(counts, "name_source", "left").select(
            "name_source", F.coalesce("n_sits", F.lit(0)).cast("bigint").alias("n_sits"))
        bridged = per_key.agg(F.count_if(F.col("_bridged") == 1).cast("bigint").alias("n_sits")) \
            .select(F.lit("bridged").alias("name_source"), "n_sits")
        return main.unionByName(bridged)
