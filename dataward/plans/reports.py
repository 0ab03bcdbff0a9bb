"""Report jobs over the activity star: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dataward.operators import measures as M
from dataward.operators import report_slice as R
from dataward.plans.context import star


def _report(name: str):
    measure = getattr(M, name)

    def job(spark: SparkSession, root: str, **params) -> DataFrame:
        return measure(star(spark, root), **params)
    job.__name__ = name
    job.__doc__ = measure.__doc__
    return job


trailing_activity = _report("trailing_activity")
activity_kpis = _report("activity_kpis")
workload_counts = _report("workload_counts")
activity_risk_measures = _report("activity_risk_measures")
movement_measures = _report("movement_measures")
policy_measures = _report("policy_measures")
flagged_accounts = _report("flagged_accounts")
detection_measures = _report("detection_measures")
detection_risk_measures = _report("detection_risk_measures")
register_measures = _report("register_measures")
email_measures = _report("email_measures")
ai_measures = _report("ai_measures")
department_measures = _report("department_measures")
rollup_measures = _report("rollup_measures")
division_risk_summary = _report("division_risk_summary")
risk_flows = _report("risk_flows")
top_categories = _report("top_categories")
detection_timeline = _report("detection_timeline")
classifier_inventory = _report("classifier_inventory")
policy_rule_risk = _report("policy_rule_risk")
location_hotspots = _report("location_hotspots")
removable_media_activity = _report("removable_media_activity")
subject_keywords = _report("subject_keywords")
device_evidence = _report("device_evidence")
activity_pivot = _report("activity_pivot")
drill_evidence = _report("drill_evidence")
user_risk_profile = _report("user_risk_profile")
sensitive_egress_by_domain = _report("sensitive_egress_by_domain")


def drill_summary(spark: SparkSession, root: str, preset: str = "classifier", value=None) -> DataFrame:
    """SIT by department summary of a drill-through."""
    return M.drill_summary(M.drill_evidence(star(spark, root), preset, value))


def report_slice(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Detection measures by day, policy rule and risk band, or by any other attributes."""
    return R.report_slice(star(spark, root), **filters)
