"""Export ledger jobs: inventory totals, reconciliation, snapshots, telemetry, manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.functions.timeparse import parse_event_time
from dataward.operators import ledgers as L
from dataward.plans.context import tables
from dataward.session import shared_work_dir


def inventory_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.inventory_totals(tables(spark, root).location_counts)


def count_discrepancies(spark: SparkSession, root: str, threshold: float = 0.02, min_count: int = 10) -> DataFrame:
    return L.count_discrepancies(tables(spark, root).export_tasks, threshold, min_count)


def coverage_progress(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return L.coverage_progress(t.location_counts, t.export_tasks)


def export_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return L.export_reconciliation(t.location_counts, t.export_tasks)


def snapshot_delta(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return L.snapshot_delta(t.location_counts, t.prior_counts)


def snapshot_delta_summary(spark: SparkSession, root: str) -> DataFrame:
    return L.delta_summary(snapshot_delta(spark, root))


def upsert_count_snapshot(spark: SparkSession, root: str, run_time="2024-04-02 00:00:00",
                          full_run: bool = True) -> DataFrame:
    return write_count_snapshot(spark, root, run_time, full_run)


def write_count_snapshot(spark: SparkSession, root: str, run_time, full_run: bool,
                         path: str | None = None) -> DataFrame:
    """Write the refreshed snapshot to ``path`` (or a fresh shared folder) and return it as read back."""
    t = tables(spark, root)
    path = path or shared_work_dir(spark, "count-snapshot")
    L.upsert_count_snapshot(t.location_counts, t.prior_counts, t.export_tasks, run_time, full_run) \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def snapshot_refresh(spark: SparkSession, root: str, snapshot_path: str | None = None,
                     run_time="2024-04-02 00:00:00") -> DataFrame:
    """Classify this run's counts against the prior snapshot and write the refreshed snapshot.

    The snapshot is written as a new Parquet table (``snapshot_path``, or a fresh
    folder under the shared work folder); the returned rows are the delta.
    """
    t = tables(spark, root)
    delta = L.snapshot_delta(t.location_counts, t.prior_counts)
    write_count_snapshot(spark, root, run_time, True, snapshot_path)
    return delta


def filter_small_locations(spark: SparkSession, root: str, min_items: int = 10) -> DataFrame:
    return L.filter_small_locations(tables(spark, root).location_counts, min_items)


def small_locations_report(spark: SparkSession, root: str, min_items: int = 10) -> DataFrame:
    return L.small_locations_report(tables(spark, root).location_counts, min_items)


def location_size_profile(spark: SparkSession, root: str) -> DataFrame:
    return L.location_size_profile(tables(spark, root).location_counts)


def telemetry_stats(spark: SparkSession, root: str) -> DataFrame:
    return L.telemetry_stats(tables(spark, root).export_telemetry)


def telemetry_skipped(spark: SparkSession, root: str) -> DataFrame:
    return L.telemetry_skipped(tables(spark, root).export_telemetry)


def top_classifier_progress(spark: SparkSession, root: str) -> DataFrame:
    return L.top_classifier_progress(tables(spark, root).export_tasks)


def activity_day_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return L.activity_day_manifest(t.page_manifest, t.activity_records, parse_event_time(F.col("happened")))


def content_manifest(spark: SparkSession, root: str) -> DataFrame:
    return L.content_manifest(tables(spark, root).content_records)


def error_log_triage(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return L.error_log_triage(t.export_tasks, t.location_counts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating the results
# of the ledger jobs; the test suite compares each job with its statement.

_ORDINARY = "location NOT IN ('ERROR', 'NONE', '_FILECOUNT')"
# Ledger rows in ledger order: run time, then position in the table.
_LEDGER = "(SELECT *, row_number() OVER () AS file_pos FROM location_counts)"

INVENTORY_TOTALS_SQL = f"""
WITH k AS (
  SELECT tag_type, tag_name, workload,
         bool_or(location = 'ERROR') AS has_error,
         count(*) FILTER (WHERE {_ORDINARY} AND item_count > 0) AS locations,
         coalesce(sum(item_count) FILTER (WHERE {_ORDINARY} AND item_count > 0), 0) AS location_sum,
         arg_max(item_count, run_timestamp || '|' || lpad(file_pos::VARCHAR, 12, '0'))
           FILTER (WHERE location = '_FILECOUNT' AND item_count > 0) AS filecount
  FROM {_LEDGER} WHERE location <> 'NONE'
  GROUP BY tag_type, tag_name, workload)
SELECT tag_type, tag_name, workload, has_error, locations::BIGINT AS locations,
       location_sum::BIGINT AS location_sum, coalesce(filecount, location_sum)::BIGINT AS total
FROM k
"""

COUNT_DISCREPANCIES_SQL = """
SELECT tag_type, tag_name, workload, location, location_type, original_expected_count,
       coalesce(expected_count, 0)::BIGINT AS actual_count,
       round_even((coalesce(expected_count, 0) - original_expected_count) * 100.0 / original_expected_count, 1)
         AS discrepancy_pct,
       page_size
FROM export_tasks
WHERE status = 'Completed' AND coalesce(trim(error_message), '') = ''
  AND original_expected_count IS NOT NULL AND original_expected_count <> 0 AND original_expected_count >= 10
  AND abs(coalesce(expected_count, 0) - original_expected_count) / original_expected_count > 0.02
"""

_EXPORTED_PER_TAG = """
  SELECT tag_type, tag_name, workload, sum(coalesce(expected_count, 0)) AS exported
  FROM export_tasks WHERE status = 'Completed' GROUP BY tag_type, tag_name, workload"""

COVERAGE_PROGRESS_SQL = f"""
WITH inv AS ({INVENTORY_TOTALS_SQL}),
e AS ({_EXPORTED_PER_TAG}),
j AS (SELECT i.tag_type, i.tag_name, i.workload, i.total AS expected, coalesce(e.exported, 0)::BIGINT AS exported
      FROM inv i LEFT JOIN e ON i.tag_type = e.tag_type AND i.tag_name = e.tag_name AND i.workload = e.workload),
u AS (SELECT * FROM j
      UNION ALL SELECT NULL, NULL, NULL, sum(expected)::BIGINT, sum(exported)::BIGINT FROM j)
SELECT tag_type, tag_name, workload, expected, exported,
       CASE WHEN expected = 0 THEN 100.0 ELSE round(100.0 * exported / expected, 1) END AS pct
FROM u
"""

EXPORT_RECONCILIATION_SQL = f"""
WITH inv AS ({INVENTORY_TOTALS_SQL}),
e AS ({_EXPORTED_PER_TAG}),
d AS (SELECT tag_type, tag_name, workload, count(*) AS n FROM ({COUNT_DISCREPANCIES_SQL}) GROUP BY ALL)
SELECT i.tag_type, i.tag_name, i.workload, i.total AS expected, coalesce(e.exported, 0)::BIGINT AS exported,
       CASE WHEN i.total = 0 THEN 100.0 ELSE round(100.0 * coalesce(e.exported, 0) / i.total, 1) END AS pct,
       i.has_error, coalesce(d.n, 0)::BIGINT AS discrepant_tasks
FROM inv i
LEFT JOIN e ON i.tag_type = e.tag_type AND i.tag_name = e.tag_name AND i.workload = e.workload
LEFT JOIN d ON i.tag_type = d.tag_type AND i.tag_name = d.tag_name AND i.workload = d.workload
"""

_CURRENT_COUNTS = f"""
  SELECT tag_type, tag_name, workload, location, item_count AS current_count
  FROM {_LEDGER} WHERE {_ORDINARY} AND item_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tag_type, tag_name, workload, location
                             ORDER BY run_timestamp DESC, file_pos DESC) = 1"""

_PRIOR = """
  SELECT * EXCLUDE (file_pos) FROM (SELECT *, row_number() OVER () AS file_pos FROM prior_counts)
  QUALIFY row_number() OVER (PARTITION BY tag_type, tag_name, workload, location ORDER BY file_pos DESC) = 1"""

SNAPSHOT_DELTA_SQL = f"""
WITH cur AS ({_CURRENT_COUNTS}), pri AS ({_PRIOR})
SELECT c.tag_type, c.tag_name, c.workload, c.location, p.aggregate_count::BIGINT AS prior_count,
       c.current_count::BIGINT AS current_count,
       CASE WHEN p.aggregate_count IS NULL THEN 'new'
            WHEN (p.aggregate_count = 0 AND c.current_count = 0)
              OR (p.aggregate_count > 0 AND abs(c.current_count - p.aggregate_count) / p.aggregate_count <= 0.01)
              THEN 'unchanged'
            WHEN c.current_count > p.aggregate_count THEN 'grown'
            ELSE 'shrunk' END AS change
FROM cur c LEFT JOIN pri p
  ON c.tag_type = p.tag_type AND c.tag_name = p.tag_name AND c.workload = p.workload AND c.location = p.location
"""

SNAPSHOT_REFRESH_SQL = SNAPSHOT_DELTA_SQL

# The refreshed snapshot of a full run at 2024-04-02 00:00:00 (the job's default run time).
UPSERT_COUNT_SNAPSHOT_SQL = f"""
WITH cur AS ({_CURRENT_COUNTS}), pri AS ({_PRIOR}),
e AS (SELECT tag_type, tag_name, workload, location, sum(expected_count) AS exported_count
      FROM export_tasks WHERE status = 'Completed' GROUP BY ALL)
SELECT c.tag_type, c.tag_name, c.workload, c.location, c.current_count::BIGINT AS aggregate_count,
       e.exported_count::BIGINT AS exported_count, TIMESTAMP '2024-04-02 00:00:00' AS last_run_at
FROM cur c LEFT JOIN e
  ON c.tag_type = e.tag_type AND c.tag_name = e.tag_name AND c.workload = e.workload AND c.location = e.location
UNION ALL
SELECT p.tag_type, p.tag_name, p.workload, p.location, p.aggregate_count::BIGINT, p.exported_count::BIGINT,
       p.last_run_at::TIMESTAMP
FROM pri p
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.tag_type = p.tag_type AND c.tag_name = p.tag_name
                  AND c.workload = p.workload AND c.location = p.location)
"""

FILTER_SMALL_LOCATIONS_SQL = f"""
SELECT tag_type, tag_name, workload, location, item_count
FROM location_counts WHERE {_ORDINARY} AND item_count >= 10
"""

LOCATION_SIZE_PROFILE_SQL = f"""
SELECT tag_type, tag_name, workload, sum(item_count)::BIGINT AS total_items, count(*) AS locations,
       count(*) FILTER (WHERE item_count < 100) / count(*) AS small_share,
       round(quantile_cont(item_count::DOUBLE, 0.5))::BIGINT AS median_items
FROM location_counts WHERE {_ORDINARY} AND item_count > 0
GROUP BY tag_type, tag_name, workload
"""

_TELEMETRY_MEASURES = """count(*) AS entries, coalesce(sum(record_count), 0)::BIGINT AS records,
       coalesce(sum(page_count), 0)::BIGINT AS pages, coalesce(sum(total_time_ms), 0)::BIGINT AS total_ms,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Failed') AS failed"""

TELEMETRY_STATS_SQL = f"""
WITH t AS (SELECT * FROM export_telemetry WHERE status <> 'malformed' AND workload IS NOT NULL),
g AS (SELECT 'workload' AS level, workload AS member, {_TELEMETRY_MEASURES} FROM t GROUP BY workload
      UNION ALL SELECT 'page_size', page_size::VARCHAR, {_TELEMETRY_MEASURES} FROM t GROUP BY page_size
      UNION ALL SELECT 'overall', NULL, {_TELEMETRY_MEASURES} FROM t)
SELECT *, CASE WHEN pages <> 0 THEN total_ms / pages END AS ms_per_page FROM g
"""

TOP_CLASSIFIER_PROGRESS_SQL = """
WITH per AS (
  SELECT tag_name, workload, count(*) AS tasks,
         count(*) FILTER (WHERE status = 'Completed') AS completed,
         count(*) FILTER (WHERE status = 'Failed') AS failed,
         count(*) FILTER (WHERE status <> 'Completed') AS pending,
         coalesce(sum(original_expected_count), 0)::BIGINT AS total_files,
         coalesce(sum(expected_count) FILTER (WHERE status = 'Completed'), 0)::BIGINT AS completed_files
  FROM export_tasks GROUP BY tag_name, workload),
r AS (SELECT *, row_number() OVER (ORDER BY total_files DESC, tag_name, workload) AS pos,
             count(*) OVER () AS n FROM per)
SELECT pos::INTEGER AS rank, tag_name, workload, tasks, completed, failed, pending, total_files, completed_files
FROM r WHERE n <= 10 OR pos < 10
UNION ALL
SELECT 10, '(other)', NULL, sum(tasks)::BIGINT, sum(completed)::BIGINT, sum(failed)::BIGINT, sum(pending)::BIGINT,
       sum(total_files)::BIGINT, sum(completed_files)::BIGINT
FROM r WHERE n > 10 AND pos >= 10 HAVING count(*) > 0
"""

_NETWORK_WORDS = ", ".join(f"'{p}'" for p in L.NETWORK_PATTERNS)
_AUTH_WORDS = ", ".join(f"'{p}'" for p in L.AUTH_PATTERNS)
_THROTTLE_WORDS = ", ".join(f"'{p}'" for p in L.THROTTLE_PATTERNS)
_SERVER_WORDS = ", ".join(f"'{p}'" for p in L.SERVER_PATTERNS)

ERROR_LOG_TRIAGE_SQL = f"""
WITH m AS (SELECT error_message AS message FROM export_tasks UNION ALL SELECT error FROM location_counts),
c AS (
  SELECT message, lower(message) AS low,
         TRY_CAST(nullif(regexp_extract(message, '\\b([45][0-9][0-9])\\b', 1), '') AS INTEGER) AS code
  FROM m WHERE coalesce(trim(message), '') <> ''),
k AS (
  SELECT CASE
    WHEN code = 401 THEN 'AuthError' WHEN code = 429 THEN 'Throttle'
    WHEN code >= 500 THEN 'ServerError' WHEN code >= 400 THEN 'ClientError'
    WHEN list_bool_or([contains(low, p) for p in [{_NETWORK_WORDS}]]) THEN 'Network'
    WHEN list_bool_or([contains(low, p) for p in [{_AUTH_WORDS}]]) THEN 'AuthError'
    WHEN list_bool_or([contains(low, p) for p in [{_THROTTLE_WORDS}]]) THEN 'Throttle'
    WHEN list_bool_or([contains(low, p) for p in [{_SERVER_WORDS}]]) THEN 'ServerError'
    ELSE 'Unknown' END AS error_class
  FROM c)
SELECT error_class, error_class IN ('Network', 'Throttle', 'ServerError') AS transient, count(*) AS messages
FROM k GROUP BY error_class
"""
