"""Reference SQL of the jobs whose result plain SQL can state.

Each statement lives beside the job it describes and is written for DuckDB
over the input tables registered as views under their own names.  This module
pairs every statement with its job, so a test can run both on the same tables
and compare the rows.
"""

from __future__ import annotations

from dataward.plans import ledgers, reports, warehouse

# query name -> (job taking (spark, root), reference SQL)
CHECKS = {
    "inventory_totals": (ledgers.inventory_totals, ledgers.INVENTORY_TOTALS_SQL),
    "count_discrepancies": (ledgers.count_discrepancies, ledgers.COUNT_DISCREPANCIES_SQL),
    "coverage_progress": (ledgers.coverage_progress, ledgers.COVERAGE_PROGRESS_SQL),
    "export_reconciliation": (ledgers.export_reconciliation, ledgers.EXPORT_RECONCILIATION_SQL),
    "snapshot_delta": (ledgers.snapshot_delta, ledgers.SNAPSHOT_DELTA_SQL),
    "snapshot_refresh": (ledgers.snapshot_refresh, ledgers.SNAPSHOT_REFRESH_SQL),
    "upsert_count_snapshot": (ledgers.upsert_count_snapshot, ledgers.UPSERT_COUNT_SNAPSHOT_SQL),
    "filter_small_locations": (ledgers.filter_small_locations, ledgers.FILTER_SMALL_LOCATIONS_SQL),
    "location_size_profile": (ledgers.location_size_profile, ledgers.LOCATION_SIZE_PROFILE_SQL),
    "telemetry_stats": (ledgers.telemetry_stats, ledgers.TELEMETRY_STATS_SQL),
    "top_classifier_progress": (ledgers.top_classifier_progress, ledgers.TOP_CLASSIFIER_PROGRESS_SQL),
    "error_log_triage": (ledgers.error_log_triage, ledgers.ERROR_LOG_TRIAGE_SQL),
    "dedup_activities": (warehouse.dedup_activities, warehouse.DEDUP_ACTIVITIES_SQL),
    "merge_activity_pages": (warehouse.merge_activity_pages, warehouse.MERGE_ACTIVITY_PAGES_SQL),
    "event_time_utc": (warehouse.event_time_utc, warehouse.EVENT_TIME_UTC_SQL),
    "classify_activities": (warehouse.classify_activities, warehouse.CLASSIFY_ACTIVITIES_SQL),
    "activity_flags": (warehouse.activity_flags, warehouse.ACTIVITY_FLAGS_SQL),
    "select_activities": (warehouse.select_activities, warehouse.SELECT_ACTIVITIES_SQL),
    "slice_time_window": (warehouse.slice_time_window, warehouse.SLICE_TIME_WINDOW_SQL),
    "unknown_categories": (warehouse.unknown_categories, warehouse.UNKNOWN_CATEGORIES_SQL),
    "risk_register_clean": (warehouse.risk_register_clean, warehouse.RISK_REGISTER_CLEAN_SQL),
    "sit_name_map": (warehouse.sit_name_map, warehouse.SIT_NAME_MAP_SQL),
    "resolve_sit_names": (warehouse.resolve_sit_names, warehouse.RESOLVE_SIT_NAMES_SQL),
    "fact_activity_sit": (warehouse.fact_activity_sit, warehouse.FACT_ACTIVITY_SIT_SQL),
    "activity_risk": (warehouse.activity_risk, warehouse.ACTIVITY_RISK_SQL),
    "directory_aliases": (warehouse.directory_aliases, warehouse.DIRECTORY_ALIASES_SQL),
    "canonical_casing": (warehouse.canonical_casing, warehouse.CANONICAL_CASING_SQL),
    "map_org_fields": (warehouse.map_org_fields, warehouse.MAP_ORG_FIELDS_SQL),
    "enrich_users": (warehouse.enrich_users, warehouse.ENRICH_USERS_SQL),
    "agg_department_sit_day": (warehouse.agg_department_sit_day, warehouse.AGG_DEPARTMENT_SIT_DAY_SQL),
    "agg_user_sit_day": (warehouse.agg_user_sit_day, warehouse.AGG_USER_SIT_DAY_SQL),
    "agg_activity_type_sit_day": (warehouse.agg_activity_type_sit_day, warehouse.AGG_ACTIVITY_TYPE_SIT_DAY_SQL),
    "agg_location_sit_day": (warehouse.agg_location_sit_day, warehouse.AGG_LOCATION_SIT_DAY_SQL),
    "dim_date": (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    "dim_source_page": (warehouse.dim_source_page, warehouse.DIM_SOURCE_PAGE_SQL),
    "dim_location": (warehouse.dim_location, warehouse.DIM_LOCATION_SQL),
    "workload_counts": (reports.workload_counts, warehouse.WORKLOAD_COUNTS_SQL),
    "division_risk_summary": (reports.division_risk_summary, warehouse.DIVISION_RISK_SUMMARY_SQL),
    "detection_measures": (reports.detection_measures, warehouse.DETECTION_MEASURES_SQL),
}

ORACLES: dict[str, str] = {name: sql for name, (_, sql) in CHECKS.items()}
