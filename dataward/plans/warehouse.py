"""Activity warehouse jobs: each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` is an export folder holding the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.operators import activity as A
from dataward.operators import reference as R
from dataward.plans.context import star, tables


# -- activities -----------------------------------------------------------------

def dedup_activities(spark: SparkSession, root: str) -> DataFrame:
    """First record per trimmed identity; records without one are dropped."""
    return A.dedup_activities(tables(spark, root).activity_records) \
        .select("record_identity", "page_path", "page_offset")


def dedup_activities_report(spark: SparkSession, root: str) -> DataFrame:
    """Scanned, unique, duplicate and missing-identity counts of the dedup."""
    return A.dedup_report(tables(spark, root).activity_records)


def merge_activity_pages(spark: SparkSession, root: str) -> DataFrame:
    return A.merge_activity_pages(tables(spark, root).activity_records)


def event_time_utc(spark: SparkSession, root: str) -> DataFrame:
    return A.event_time_utc(tables(spark, root).activity_records)


def classify_activities(spark: SparkSession, root: str) -> DataFrame:
    return A.classify_activities(A.dedup_activities(tables(spark, root).activity_records))


def activity_flags(spark: SparkSession, root: str) -> DataFrame:
    return A.activity_flags(tables(spark, root).activity_records)


# Example selector: DLP and file-movement activities on endpoint and mail workloads.
EXAMPLE_ACTIVITY_SELECTOR = {
    "DLPRuleMatch": "True", "FileCopiedToRemovableMedia": "True", "FileUploaded": "True",
    "FilePrinted": "True", "EmailSent": "False", "FileRead": "False",
}
EXAMPLE_WORKLOAD_SELECTOR = {"Endpoint devices": "True", "Exchange": "True", "SharePoint": "False"}


def select_activities(spark: SparkSession, root: str, activities=None, workloads=None) -> DataFrame:
    return A.select_activities(tables(spark, root).activity_records,
                               EXAMPLE_ACTIVITY_SELECTOR if activities is None else activities,
                               EXAMPLE_WORKLOAD_SELECTOR if workloads is None else workloads)


def slice_time_window(spark: SparkSession, root: str, as_of="2024-03-31 12:00:00", days: int = 7) -> DataFrame:
    return A.slice_time_window(A.dedup_activities(tables(spark, root).activity_records), as_of, days)


# Activity and workload names the export knows; anything else is reported for review.
KNOWN_ACTIVITIES = (
    "DLPRuleMatch", "EmailSent", "LabelApplied", "FileModified", "FileDownloaded", "FileUploaded",
    "CopilotInteraction", "FileAccessed", "FileUploadedToCloud", "FileCopiedToClipboard", "FileCreated",
    "FileCopiedToNetworkShare", "FileRead", "FilePrinted", "FileCopiedToRemovableMedia", "FileShared",
)
KNOWN_WORKLOADS = ("Endpoint devices", "Exchange", "SharePoint", "OneDrive", "MicrosoftTeams")


def unknown_categories(spark: SparkSession, root: str, known_activities=KNOWN_ACTIVITIES,
                       known_workloads=KNOWN_WORKLOADS) -> DataFrame:
    return A.unknown_categories(tables(spark, root).activity_records, known_activities, known_workloads)


def derive_domains(spark: SparkSession, root: str) -> DataFrame:
    return A.derive_domains(A.dedup_activities(tables(spark, root).activity_records))


# -- reference data -------------------------------------------------------------

def risk_register_clean(spark: SparkSession, root: str) -> DataFrame:
    return R.risk_register_clean(tables(spark, root).risk_register)


def sit_name_map(spark: SparkSession, root: str, strip_prefixes=()) -> DataFrame:
    return R.sit_name_map(tables(spark, root).sit_names, strip_prefixes)


def sit_name_map_report(spark: SparkSession, root: str, strip_prefixes=()) -> DataFrame:
    return R.name_map_report(tables(spark, root).sit_names, strip_prefixes)


def directory_aliases(spark: SparkSession, root: str) -> DataFrame:
    return R.directory_aliases(tables(spark, root).user_directory)


def canonical_casing(spark: SparkSession, root: str) -> DataFrame:
    return R.canonical_casing(R.directory_primaries(tables(spark, root).user_directory))


def map_org_fields(spark: SparkSession, root: str) -> DataFrame:
    return R.map_org_fields(tables(spark, root).user_directory)


def enrich_users(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).enrich_users()


# -- detections -------------------------------------------------------------------

def resolve_sit_names(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).resolved.select(
        "record_identity", "position", "sit_id", "sit_key", "sit_name", "name_source", "bridged", "risk_rating")


def fact_activity_sit(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).fact_activity_sit()


def activity_risk(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return s.unique.select("record_identity").join(s.activity_risk, "record_identity", "left").select(
        "record_identity", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ("detection_count", "risk_total", "max_risk")])


def name_resolution_audit(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).name_resolution_audit()


def conversion_audit(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).conversion_audit()


# -- facts and dimensions -------------------------------------------------------------

def _star_table(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return getattr(star(spark, root), name)()
    job.__name__ = name
    job.__doc__ = f"The star table ``{name}`` over the export at ``root``."
    return job


fact_activity = _star_table("fact_activity")
fact_activity_detail = _star_table("fact_activity_detail")
fact_copilot_interaction = _star_table("fact_copilot_interaction")
fact_policy_activity = _star_table("fact_policy_activity")
fact_email_recipient = _star_table("fact_email_recipient")
fact_email_detail = _star_table("fact_email_detail")
archive_raw = _star_table("archive_raw")
dim_date = _star_table("dim_date")
dim_user = _star_table("dim_user")
dim_workload = _star_table("dim_workload")
dim_activity_type = _star_table("dim_activity_type")
dim_location = _star_table("dim_location")
dim_file = _star_table("dim_file")
dim_policy = _star_table("dim_policy")
dim_domain = _star_table("dim_domain")
dim_email_address = _star_table("dim_email_address")
dim_app_identity = _star_table("dim_app_identity")
dim_source_page = _star_table("dim_source_page")
dim_department = _star_table("dim_department")
dim_sit = _star_table("dim_sit")
agg_department_sit_day = _star_table("agg_department_sit_day")
agg_user_sit_day = _star_table("agg_user_sit_day")
agg_location_sit_day = _star_table("agg_location_sit_day")
agg_activity_type_sit_day = _star_table("agg_activity_type_sit_day")
agg_domain_sit_day = _star_table("agg_domain_sit_day")


def activity_record_index(spark: SparkSession, root: str, processed_at="2024-04-02 00:00:00") -> DataFrame:
    return star(spark, root).activity_record_index(processed_at)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating the results
# of the activity jobs; the test suite compares each job with its statement.

# Trim white space at both ends (tabs and line breaks included).
_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
# yyyy-MM-dd, 'T' or one space, HH:mm:ss, up to 6 fraction digits, optional Z or +-HH:mm.
_ISO = "'^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?)(Z|[+-]\\d{2}:\\d{2})?$'"

DEDUP_ACTIVITIES_SQL = f"""
SELECT ident AS record_identity, page_path, page_offset
FROM (SELECT {_TRIM.format('record_identity')} AS ident, page_path, page_offset FROM activity_records)
WHERE ident <> ''
QUALIFY row_number() OVER (PARTITION BY ident ORDER BY page_path, page_offset) = 1
"""

MERGE_ACTIVITY_PAGES_SQL = f"""
WITH r AS (SELECT lower(nullif({_TRIM.format('record_identity')}, '')) AS ident, page_path FROM activity_records),
c AS (SELECT count(*) AS total_records,
             count(DISTINCT ident) + count(*) FILTER (WHERE ident IS NULL) AS unique_records,
             count(DISTINCT page_path) AS page_count FROM r)
SELECT total_records, unique_records, total_records - unique_records AS duplicate_records, page_count FROM c
"""

# Parsed event time of every record: wall time shifted by its offset to UTC.
_EVENT_TIME = f"""
  SELECT *, CASE WHEN regexp_matches(h, {_ISO}) THEN
              TRY_CAST(regexp_extract(h, {_ISO}, 1) || ' ' || regexp_extract(h, {_ISO}, 2) AS TIMESTAMP)
              - to_minutes(CASE WHEN regexp_extract(h, {_ISO}, 4) IN ('', 'Z') THEN 0
                                ELSE (CASE WHEN starts_with(regexp_extract(h, {_ISO}, 4), '-') THEN -1 ELSE 1 END)
                                     * (substr(regexp_extract(h, {_ISO}, 4), 2, 2)::INTEGER * 60
                                        + substr(regexp_extract(h, {_ISO}, 4), 5, 2)::INTEGER) END)
            END AS ts
  FROM (SELECT *, {_TRIM.format('happened')} AS h FROM activity_records)"""

EVENT_TIME_UTC_SQL = f"""
SELECT page_path, page_offset, ts AS happened_at, (year(ts) * 10000 + month(ts) * 100 + day(ts))::BIGINT AS date_key
FROM ({_EVENT_TIME})
"""

# Object items of a loosely shaped JSON field: a list's objects, an object itself,
# JSON text holding either decoded once; anything else gives none.
_ITEMS = """(CASE WHEN json_valid(inner_{c}) AND json_type(inner_{c}) = 'ARRAY'
                 THEN list_filter(CAST(inner_{c} AS JSON[]), lambda x: json_type(x) = 'OBJECT')
             WHEN json_valid(inner_{c}) AND json_type(inner_{c}) = 'OBJECT' THEN [inner_{c}::JSON]
             ELSE []::JSON[] END)"""
_INNER = """CASE WHEN starts_with({t}, '"') AND json_valid({t}) THEN {trim_decoded} ELSE {t} END AS inner_{c}"""


def _inner(column: str) -> str:
    t = _TRIM.format(column)
    return _INNER.format(t=t, c=column, trim_decoded=_TRIM.format(f"json_extract_string({t}, '$')"))


_EGRESS = ", ".join("'" + a + "'" for a in (
    "FileUploaded", "FileCopiedToRemovableMedia", "FileCopiedToNetworkShare", "FileCopiedToCloud",
    "FileTransferredByAIP", "FilePrinted", "ContentExtractionAllowed", "AccessByUnallowedApp",
    "FileUploadedToCloud", "FileCopiedToClipboard", "BrowserUpload", "File copied to removable media",
    "File created on removable media", "File copied to remote desktop session", "File copied to cloud",
    "File copied to network share", "File uploaded to cloud", "File copied to clipboard", "File printed",
    "File uploaded"))

CLASSIFY_ACTIVITIES_SQL = f"""
WITH u AS ({DEDUP_ACTIVITIES_SQL}),
r AS (SELECT u.record_identity, a.activity, a.workload, {_inner('policy_match')}, {_inner('email_info')}
      FROM u JOIN activity_records a ON a.page_path = u.page_path AND a.page_offset = u.page_offset),
f AS (SELECT record_identity, lower(coalesce(activity, '')) AS la, lower(coalesce(workload, '')) AS lw, activity,
             len({_ITEMS.format(c='policy_match')}) > 0 AS has_policy,
             len(list_filter({_ITEMS.format(c='email_info')}, lambda x: len(json_keys(x)) > 0)) > 0 AS has_email
      FROM r)
SELECT record_identity,
       CASE WHEN contains(la, 'copilot') OR contains(lw, 'copilot') THEN 'Copilot'
            WHEN has_policy THEN 'DLP' WHEN has_email THEN 'Email'
            WHEN coalesce(activity IN ({_EGRESS}), false) THEN 'Egress'
            WHEN contains(la, 'file') OR contains(lw, 'file') THEN 'File'
            ELSE 'Other' END AS activity_group
FROM f
"""

ACTIVITY_FLAGS_SQL = f"""
SELECT page_path, page_offset,
       CASE WHEN ts IS NOT NULL THEN TRY_CAST(regexp_extract(h, {_ISO}, 1) AS DATE) END AS happened_date,
       CASE WHEN ts IS NOT NULL THEN substr(regexp_extract(h, {_ISO}, 2), 1, 2)::INTEGER END AS happened_hour,
       coalesce(nullif(CASE WHEN coalesce(file_path, '') <> '' THEN regexp_extract(file_path, '([^/\\\\]*)$', 1) END, ''),
                item_name) AS file_name,
       coalesce(activity IN ({_EGRESS}), false) AS is_egress,
       coalesce(activity = 'CopilotInteraction', false) AS is_copilot,
       policy_match IS NOT NULL AS is_dlp,
       sit_data IS NOT NULL AS has_sensitive_data,
       coalesce(regexp_matches(user_principal,
         '(?i)(^svc[_.-]|^service[_.-]|@.*\\.onmicrosoft\\.com$|^app@|^s-\\d)'), false) AS is_service_account
FROM ({_EVENT_TIME})
"""

# The example selectors of ``select_activities``: both categories are mixed, so both filter.
SELECT_ACTIVITIES_SQL = """
SELECT page_path, page_offset FROM activity_records
WHERE activity IN ('DLPRuleMatch', 'FileCopiedToRemovableMedia', 'FileUploaded', 'FilePrinted')
  AND workload IN ('Endpoint devices', 'Exchange')
"""

# Window of the job's defaults: as_of 2024-03-31 12:00:00, 7 days.
SLICE_TIME_WINDOW_SQL = f"""
WITH u AS ({DEDUP_ACTIVITIES_SQL}),
t AS (SELECT u.record_identity, e.ts AS happened_at,
             TIMESTAMP '2024-03-31 11:55:00' AS w_end, TIMESTAMP '2024-03-24 11:55:00' AS w_start
      FROM u JOIN ({_EVENT_TIME}) e ON e.page_path = u.page_path AND e.page_offset = u.page_offset)
SELECT record_identity, happened_at, greatest(w_start, date_trunc('day', happened_at)::TIMESTAMP) AS slice_start,
       least(w_end, date_trunc('day', happened_at)::TIMESTAMP + INTERVAL 1 DAY) AS slice_end
FROM t WHERE happened_at >= w_start AND happened_at < w_end
"""

_KNOWN_ACTIVITIES = ", ".join("'" + a.lower() + "'" for a in KNOWN_ACTIVITIES)
_KNOWN_WORKLOADS = ", ".join("'" + w.lower() + "'" for w in KNOWN_WORKLOADS)

UNKNOWN_CATEGORIES_SQL = f"""
SELECT 'activity' AS kind, lower(activity) AS value, count(*) AS n_rows FROM activity_records
WHERE activity IS NOT NULL AND lower(activity) NOT IN ({_KNOWN_ACTIVITIES}) GROUP BY lower(activity)
UNION ALL
SELECT 'workload', lower(workload), count(*) FROM activity_records
WHERE workload IS NOT NULL AND lower(workload) NOT IN ({_KNOWN_WORKLOADS}) GROUP BY lower(workload)
"""

_GUID = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"
# trim, collapse white space, lower-case
_NORM = "lower(regexp_replace(" + _TRIM + ", '\\s+', ' ', 'g'))"
_REGISTER_FIELDS = ("category", "risk_description", "reference_url", "protective_marking", "label_code",
                    "classifier_type", "jurisdictions", "confidence", "classification_tier",
                    "generic_classification")

# Cleaned register rows with their precedence (GUID rows, then slug rows, by row_no).
_REGISTER = f"""
  WITH r AS (
    SELECT *, {_TRIM.format('guid_or_slug')} AS id, {_TRIM.format('sit_name')} AS nm,
           regexp_matches({_TRIM.format('guid_or_slug')}, {_GUID}) AS is_guid
    FROM risk_register WHERE coalesce({_TRIM.format('sit_name')}, '') <> ''),
  fs AS (SELECT * FROM r WHERE NOT is_guid QUALIFY row_number() OVER (PARTITION BY nm ORDER BY row_no) = 1),
  merged AS (
    SELECT g.id, g.nm, g.is_guid, g.row_no,
           CASE WHEN fs.risk_rating IS NOT NULL THEN fs.risk_rating ELSE g.risk_rating END AS risk_rating,
           {", ".join(f"CASE WHEN coalesce({_TRIM.format('fs.' + c)}, '') <> '' THEN fs.{c} ELSE g.{c} END AS {c}"
                      for c in _REGISTER_FIELDS)}
    FROM r g LEFT JOIN fs ON fs.nm = g.nm WHERE g.is_guid),
  rest AS (SELECT id, nm, is_guid, row_no, risk_rating, {", ".join(_REGISTER_FIELDS)} FROM r s
           WHERE NOT is_guid AND NOT EXISTS (SELECT 1 FROM r g WHERE g.is_guid AND g.nm = s.nm)),
  keyed AS (
    SELECT *, CASE WHEN id <> '' THEN lower(id) ELSE 'name:' || {_NORM.format('nm')} END AS sit_key,
           CASE WHEN is_guid THEN 0 ELSE 1 END AS grp
    FROM (SELECT * FROM merged UNION ALL SELECT * FROM rest))
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY sit_key ORDER BY grp, row_no) = 1"""

RISK_REGISTER_CLEAN_SQL = f"""
SELECT sit_key, CASE WHEN is_guid THEN lower(id) END AS sit_id,
       CASE WHEN NOT is_guid AND id <> '' THEN lower(id) END AS sit_slug, nm AS sit_name, category,
       risk_rating::BIGINT AS risk_rating,
       CASE WHEN risk_rating IS NULL THEN 'Unrated' WHEN risk_rating >= 9 THEN 'Critical'
            WHEN risk_rating >= 7 THEN 'High' WHEN risk_rating >= 4 THEN 'Medium' ELSE 'Low' END AS risk_band,
       risk_rating IS NULL AS is_unrated, row_no
FROM ({_REGISTER})
"""

_NAME_MAP = f"""
  SELECT lower({_TRIM.format('guid')}) AS guid, name, source FROM (
    SELECT *, trim(regexp_replace(coalesce(name, ''), '\\s+', ' ', 'g')) AS n FROM sit_names
    WHERE regexp_matches({_TRIM.format('guid')}, {_GUID}))
  WHERE n <> '' AND NOT regexp_matches(n, {_GUID})
  QUALIFY row_number() OVER (PARTITION BY lower({_TRIM.format('guid')}) ORDER BY source_rank, pair_no) = 1"""

SIT_NAME_MAP_SQL = f"""
SELECT guid, trim(regexp_replace(name, '\\s+', ' ', 'g')) AS name, source FROM ({_NAME_MAP})
"""

# Detections of the unique activities: sit_data decoded (twice for JSON text holding JSON
# text), a single object as a one-item list, string items decoded, non-objects skipped.
_DETECTIONS = f"""
  WITH u AS ({DEDUP_ACTIVITIES_SQL}),
  a AS (SELECT u.record_identity, x.sit_buckets, {_inner('sit_data')}
        FROM u JOIN activity_records x ON x.page_path = u.page_path AND x.page_offset = u.page_offset),
  l AS (SELECT record_identity, sit_buckets,
               list_filter(list_transform({_ITEMS.replace("json_type(x) = 'OBJECT'", "true").format(c='sit_data')},
                   lambda x: CASE WHEN json_type(x) = 'VARCHAR' AND json_valid(json_extract_string(x, '$'))
                                  THEN json_extract_string(x, '$')::JSON ELSE x END),
                   lambda x: json_type(x) = 'OBJECT') AS items
        FROM a)
  SELECT record_identity, sit_buckets, unnest(items) AS item, unnest(range(len(items)::BIGINT))::INTEGER AS position
  FROM l"""

_RESOLVED = f"""
  WITH d AS (
    SELECT *, lower(nullif({_TRIM.format("item->>'SensitiveInfoTypeId'")}, '')) AS sit_id,
           nullif({_TRIM.format("item->>'SensitiveInfoTypeName'")}, '') AS payload_name
    FROM ({_DETECTIONS})),
  reg AS ({_REGISTER}),
  by_name AS (SELECT {_NORM.format('nm')} AS nn, sit_key, nm, risk_rating FROM reg
              QUALIFY row_number() OVER (PARTITION BY {_NORM.format('nm')} ORDER BY grp, row_no) = 1),
  named AS (
    SELECT d.*, reg.sit_key AS reg_key, reg.nm AS reg_name, reg.risk_rating AS reg_rating,
           CASE WHEN reg.sit_key IS NOT NULL THEN 'register' WHEN payload_name IS NOT NULL THEN 'payload'
                WHEN t.name IS NOT NULL THEN 'tenant' ELSE 'unresolved' END AS name_source,
           CASE WHEN reg.sit_key IS NOT NULL THEN reg.nm WHEN payload_name IS NOT NULL THEN payload_name
                WHEN t.name IS NOT NULL THEN t.name ELSE coalesce(d.sit_id, 'unknown') END AS name0
    FROM d
    LEFT JOIN (SELECT * FROM reg WHERE is_guid) reg ON lower(reg.id) = d.sit_id
    LEFT JOIN ({_NAME_MAP}) t ON t.guid = d.sit_id)
  SELECT n.*, b.sit_key IS NOT NULL AS bridged,
         CASE WHEN reg_key IS NOT NULL THEN reg_key WHEN b.sit_key IS NOT NULL THEN b.sit_key
              ELSE coalesce(sit_id, 'name:' || {_NORM.format('name0')}) END AS sit_key,
         CASE WHEN b.sit_key IS NOT NULL THEN b.nm ELSE name0 END AS sit_name,
         CASE WHEN reg_key IS NOT NULL THEN reg_rating WHEN b.sit_key IS NOT NULL THEN b.risk_rating END::BIGINT
           AS risk_rating
  FROM named n
  LEFT JOIN by_name b ON n.name_source IN ('payload', 'tenant') AND b.nn = {_NORM.format('n.name0')}"""

RESOLVE_SIT_NAMES_SQL = f"""
SELECT record_identity, position, sit_id, sit_key, sit_name, name_source, bridged, risk_rating FROM ({_RESOLVED})
"""

_INT_TEXT = "trunc(TRY_CAST({} AS DOUBLE))::BIGINT"

_FACT = f"""
  WITH r AS ({_RESOLVED}),
  s AS (
    SELECT r.*, coalesce({_INT_TEXT.format("item->>'Count'")}, 0) AS match_count,
           {_INT_TEXT.format("item->>'Confidence'")} AS confidence,
           (SELECT {_INT_TEXT.format("b->>'High'")} FROM (
              SELECT unnest(CASE WHEN json_valid(sit_buckets) AND json_type(sit_buckets) = 'ARRAY'
                                 THEN CAST(sit_buckets AS JSON[])
                                 WHEN json_valid(sit_buckets) AND json_type(sit_buckets) = 'OBJECT'
                                 THEN [sit_buckets::JSON] END) AS b,
                     unnest(range(CASE WHEN json_valid(sit_buckets) AND json_type(sit_buckets) = 'ARRAY'
                                       THEN json_array_length(sit_buckets)::BIGINT
                                       WHEN json_valid(sit_buckets) AND json_type(sit_buckets) = 'OBJECT' THEN 1
                                       ELSE 0 END)) AS i)
            WHERE lower({_TRIM.format("b->>'Id'")}) = r.sit_id ORDER BY i DESC LIMIT 1) AS bucket_high
    FROM r)
  SELECT *, coalesce(risk_rating, 0) * match_count AS risk_weighted_count,
         CASE WHEN bucket_high IS NOT NULL AND bucket_high <> 0 THEN bucket_high
              WHEN coalesce(confidence, 0) >= 85 THEN match_count ELSE 0 END AS high_confidence_count
  FROM s
  WHERE name_source = 'unresolved'
     OR {_NORM.format('sit_name')} NOT IN (SELECT {_NORM.format('sit_name')} FROM excluded_sits
                                         WHERE sit_name IS NOT NULL)"""

FACT_ACTIVITY_SIT_SQL = f"""
SELECT record_identity, position, sit_key, match_count::BIGINT AS match_count, confidence::BIGINT AS confidence,
       risk_rating, risk_weighted_count::BIGINT AS risk_weighted_count,
       high_confidence_count::BIGINT AS high_confidence_count
FROM ({_FACT})
"""

ACTIVITY_RISK_SQL = f"""
WITH u AS ({DEDUP_ACTIVITIES_SQL}),
r AS ({_RESOLVED}),
g AS (SELECT record_identity, count(*) AS n,
             sum(coalesce(risk_rating, 0) * coalesce({_INT_TEXT.format("item->>'Count'")}, 0)) AS total,
             max(coalesce(risk_rating, 0)) AS mx
      FROM r GROUP BY record_identity)
SELECT u.record_identity, coalesce(g.n, 0)::BIGINT AS detection_count, coalesce(g.total, 0)::BIGINT AS risk_total,
       coalesce(g.mx, 0)::BIGINT AS max_risk
FROM u LEFT JOIN g ON g.record_identity = u.record_identity
"""


def _key(namespace: str, expr: str) -> str:
    """Surrogate key in SQL: first 8 bytes of SHA-1 of 'namespace:value', top bit cleared, 0 -> 1."""
    return (f"CASE WHEN ({expr}) IS NOT NULL THEN greatest((('0x' || substr(sha1('{namespace}:' || ({expr})), 1, 16))"
            f"::UBIGINT & 9223372036854775807)::BIGINT, 1) END")


# Directory rows with their primary key (UPN, else mail), the winning row per key (the
# last), and mail aliases with the fields of the row that claimed them first.
_DIRECTORY = f"""
  WITH d AS (
    SELECT *, coalesce(nullif(upper({_TRIM.format('user_principal_name')}), ''),
                       nullif(upper({_TRIM.format('mail')}), '')) AS pkey,
           nullif(upper({_TRIM.format('mail')}), '') AS m
    FROM user_directory),
  prim AS (SELECT * FROM d WHERE pkey IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY pkey ORDER BY row_no DESC) = 1),
  alias AS (SELECT * FROM d
            WHERE pkey IS NOT NULL AND m IS NOT NULL AND m NOT IN (SELECT pkey FROM prim)
            QUALIFY row_number() OVER (PARTITION BY m ORDER BY row_no) = 1)
  SELECT pkey AS address, pkey AS primary_address, false AS is_alias, department, display_name, on_premises_dn,
         row_no FROM prim
  UNION ALL
  SELECT m, pkey, true, department, display_name, on_premises_dn, row_no FROM alias"""

DIRECTORY_ALIASES_SQL = f"SELECT * FROM ({_DIRECTORY})"

_CANONICAL = f"""
  WITH p AS (SELECT {_TRIM.format('department')} AS dep, row_no FROM ({_DIRECTORY})
             WHERE NOT is_alias AND coalesce({_TRIM.format('department')}, '') <> ''),
  s AS (SELECT lower(dep) AS department_lower, dep, count(*) AS n, min(row_no) AS first_row FROM p GROUP BY ALL)
  SELECT department_lower, dep AS canonical, sum(n) OVER (PARTITION BY department_lower) AS n_rows FROM s
  QUALIFY row_number() OVER (PARTITION BY department_lower ORDER BY n DESC, first_row) = 1"""

CANONICAL_CASING_SQL = f"SELECT department_lower, canonical, n_rows::BIGINT AS n_rows FROM ({_CANONICAL})"

# Organisational fields per primary address: canonical department, division from the OU
# before the first 'Divisions' OU, leaver and shared-account flags.
_ORG = f"""
  WITH p AS (SELECT * FROM ({_DIRECTORY}) WHERE NOT is_alias),
  o AS (SELECT p.*, list_transform(list_filter(
            string_split(replace(coalesce(on_premises_dn, ''), '\\,', chr(1)), ','),
            lambda x: upper(ltrim(x)) LIKE 'OU=%'),
          lambda x: replace(trim(substr(ltrim(x), 4)), chr(1), '\\,')) AS ous FROM p),
  l AS (SELECT o.*, list_transform(ous, lambda x: lower(x)) AS low FROM o)
  SELECT l.address, coalesce(c.canonical, 'Unmapped') AS department,
         coalesce(CASE WHEN list_position(low, 'divisions') > 1 THEN ous[list_position(low, 'divisions') - 1] END,
                  'Unknown') AS division,
         list_contains(low, 'leavers') AS is_leaver,
         list_contains(low, 'shared mailboxes') OR list_contains(low, 'service accounts') AS is_generic
  FROM l LEFT JOIN ({_CANONICAL}) c ON c.department_lower = lower({_TRIM.format('l.department')})"""

MAP_ORG_FIELDS_SQL = f"SELECT * FROM ({_ORG})"

_ENRICH = f"""
  WITH u AS ({DEDUP_ACTIVITIES_SQL}),
  a AS (SELECT u.record_identity, nullif(upper({_TRIM.format('x.user_principal')}), '') AS address
        FROM u JOIN activity_records x ON x.page_path = u.page_path AND x.page_offset = u.page_offset),
  j AS (SELECT a.record_identity, a.address, coalesce(o.department, 'Unmapped') AS department,
               coalesce(o.division, 'Unknown') AS division
        FROM a LEFT JOIN ({_DIRECTORY}) d ON d.address = a.address
        LEFT JOIN ({_ORG}) o ON o.address = d.primary_address)
  SELECT *, {_key('department', "lower(department) || '|' || lower(division) || '|'")} AS department_id FROM j"""

ENRICH_USERS_SQL = f"SELECT record_identity, address, department, division, department_id FROM ({_ENRICH})"

# Each unique activity's keys as the star facts carry them.
_ACTIVITY_KEYS = f"""
  WITH u AS ({DEDUP_ACTIVITIES_SQL}),
  e AS ({_EVENT_TIME}),
  c AS ({CLASSIFY_ACTIVITIES_SQL}),
  en AS ({_ENRICH})
  SELECT u.record_identity, (year(e.ts) * 10000 + month(e.ts) * 100 + day(e.ts))::BIGINT AS date_key,
         {_key('workload', "nullif(lower(" + _TRIM.format('e.workload') + "), '')")} AS workload_id,
         {_key('activity_type', "nullif(lower(" + _TRIM.format('e.activity') + "), '') || '|' || lower(c.activity_group)")}
           AS activity_type_id,
         {_key('user', 'en.address')} AS user_id, en.department_id,
         {_key('location', "lower(nullif(regexp_extract(e.file_path, '^(.*)[/\\\\][^/\\\\]*$', 1), ''))")} AS location_id
  FROM u JOIN e ON e.page_path = u.page_path AND e.page_offset = u.page_offset
  JOIN c ON c.record_identity = u.record_identity JOIN en ON en.record_identity = u.record_identity"""

_ROLLUP_METRICS = """count(*) AS activity_count, sum(f.match_count)::BIGINT AS match_count,
       sum(f.risk_weighted_count)::BIGINT AS risk_weighted_count,
       sum(f.high_confidence_count)::BIGINT AS high_confidence_count"""


def _rollup_sql(extra: str, where: str = "true") -> str:
    keys = "k.date_key, f.sit_key, k.workload_id, k.activity_type_id" + (", " + extra if extra else "")
    return f"""
SELECT {keys}, {_ROLLUP_METRICS}
FROM ({_FACT}) f JOIN ({_ACTIVITY_KEYS}) k ON k.record_identity = f.record_identity
WHERE {where}
GROUP BY {keys}
"""


AGG_DEPARTMENT_SIT_DAY_SQL = _rollup_sql("k.department_id")
AGG_USER_SIT_DAY_SQL = _rollup_sql("k.user_id, k.department_id", "k.user_id IS NOT NULL")
AGG_ACTIVITY_TYPE_SIT_DAY_SQL = _rollup_sql("")
AGG_LOCATION_SIT_DAY_SQL = _rollup_sql("k.location_id", "k.location_id IS NOT NULL")

DIM_DATE_SQL = f"""
WITH u AS ({DEDUP_ACTIVITIES_SQL}),
t AS (SELECT e.ts::DATE AS d FROM u JOIN ({_EVENT_TIME}) e ON e.page_path = u.page_path AND e.page_offset = u.page_offset
      WHERE e.ts IS NOT NULL),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date FROM t)
SELECT (year(date) * 10000 + month(date) * 100 + day(date))::BIGINT AS date_key, date,
       year(date)::INTEGER AS year, month(date)::INTEGER AS month, monthname(date) AS month_name,
       day(date)::INTEGER AS day, dayname(date) AS day_name, quarter(date)::INTEGER AS quarter,
       weekofyear(date)::INTEGER AS iso_week, (isodow(date) - 1)::INTEGER AS weekday,
       isodow(date) >= 6 AS is_weekend
FROM days
"""

DIM_SOURCE_PAGE_SQL = f"""
SELECT {_key('page', 'lower(m.page_path)')} AS page_id, m.page_path, m.day_folder, m.status,
       coalesce(r.n, 0)::BIGINT AS record_count
FROM page_manifest m
LEFT JOIN (SELECT page_path, count(*) AS n FROM activity_records GROUP BY page_path) r ON r.page_path = m.page_path
"""

_FOLDER = "nullif(regexp_extract(x.file_path, '^(.*)[/\\\\][^/\\\\]*$', 1), '')"

DIM_LOCATION_SQL = f"""
WITH u AS ({DEDUP_ACTIVITIES_SQL}),
f AS (SELECT {_FOLDER} AS folder, u.page_path, u.page_offset
      FROM u JOIN activity_records x ON x.page_path = u.page_path AND x.page_offset = u.page_offset),
s AS (SELECT lower(folder) AS k, folder, min((page_path, page_offset)) AS first_seen FROM f
      WHERE folder IS NOT NULL GROUP BY lower(folder), folder),
w AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY k ORDER BY first_seen DESC) = 1),
seg AS (SELECT *, list_filter(regexp_split_to_array(folder, '[/\\\\]'), lambda x: x <> '') AS parts FROM w)
SELECT {_key('location', 'k')} AS location_id, folder AS folder_path, parts[-1] AS leaf,
       len(parts)::INTEGER AS depth
FROM seg
"""

WORKLOAD_COUNTS_SQL = f"""
WITH u AS ({DEDUP_ACTIVITIES_SQL}),
w AS (SELECT lower({_TRIM.format('x.workload')}) AS wk
      FROM u JOIN activity_records x ON x.page_path = u.page_path AND x.page_offset = u.page_offset)
SELECT count(*) FILTER (WHERE wk = 'endpoint devices') AS endpoint_activities,
       count(*) FILTER (WHERE wk = 'exchange') AS exchange_activities,
       count(*) FILTER (WHERE wk = 'sharepoint') AS sharepoint_activities,
       count(*) FILTER (WHERE wk = 'microsoftteams') AS teams_activities
FROM w
"""

# The band of each fact row's SIT: its register row's band, else (observed only) Unrated.
_FACT_BANDS = f"""
  SELECT f.*, coalesce(r.risk_band, 'Unrated') AS band
  FROM ({_FACT}) f
  LEFT JOIN (SELECT sit_key, CASE WHEN risk_rating IS NULL THEN 'Unrated' WHEN risk_rating >= 9 THEN 'Critical'
                                  WHEN risk_rating >= 7 THEN 'High' WHEN risk_rating >= 4 THEN 'Medium'
                                  ELSE 'Low' END AS risk_band
             FROM ({_REGISTER})) r ON r.sit_key = f.sit_key"""

DIVISION_RISK_SUMMARY_SQL = f"""
SELECT e.division, f.band AS risk_band, sum(f.match_count)::BIGINT AS matches,
       sum(f.risk_weighted_count)::BIGINT AS weighted_risk,
       CASE WHEN sum(f.match_count) <> 0 THEN sum(f.high_confidence_count) / sum(f.match_count) END
         AS high_confidence_share
FROM ({_FACT_BANDS}) f JOIN ({_ENRICH}) e ON e.record_identity = f.record_identity
GROUP BY e.division, f.band
"""

DETECTION_MEASURES_SQL = f"""
SELECT sit_key, count(DISTINCT record_identity) AS activities_by_sit, count(*) AS total_sit_detections,
       sum(match_count)::BIGINT AS total_sit_instance_count, avg(confidence) AS avg_confidence,
       count(*) FILTER (WHERE confidence >= 85) AS high_confidence_detections,
       CASE WHEN sum(match_count) <> 0 THEN sum(high_confidence_count) / sum(match_count) END
         AS high_confidence_pct
FROM ({_FACT}) GROUP BY sit_key
"""
