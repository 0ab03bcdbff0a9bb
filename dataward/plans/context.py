"""Shared setup of the job entry points: session settings, table handles and the
reference lookups of each export.

An export folder is immutable once written, so within one session its table
handles (whose Parquet schemas Spark reads with a job of its own), the row
counts that bound every reference lookup, and the small reference lookups
themselves (cleaned register, tenant name map, directory mapping) are built
once and shared by every job on that export.  The large activity data is never
kept: each job plans it afresh, and whole builds stage it as files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from dataward.session import apply_recommended_conf
from dataward.sources.tables import Tables

_TABLES: dict = {}
_REFERENCE: dict = {}


def _export_key(spark: SparkSession, root: str) -> tuple:
    return spark.sparkContext.applicationId, root.rstrip("/")


def tables(spark: SparkSession, root: str) -> Tables:
    """Tables of the export ``root`` with the session prepared for the jobs."""
    apply_recommended_conf(spark)
    key = _export_key(spark, root)
    if key not in _TABLES:
        _TABLES[key] = Tables(spark, root)
    return _TABLES[key]


def _reference(spark: SparkSession, root: str, options: dict):
    from dataward.operators.star import ActivityStar
    key = (*_export_key(spark, root), tuple(sorted((k, repr(v)) for k, v in options.items())))
    if key not in _REFERENCE:
        _REFERENCE[key] = ActivityStar(tables(spark, root), **options).cache_reference()
    return _REFERENCE[key]


def star(spark: SparkSession, root: str, **options):
    """The export's shared star: its lazily planned tables are built once per session.

    The star only holds plans (and the persisted reference lookups), so report
    jobs on the same export reuse the planned activities, detections and facts
    instead of planning them again.
    """
    return _reference(spark, root, options)


def fresh_star(spark: SparkSession, root: str, **options):
    """A private star sharing only the reference lookups, for builds that re-point it at staged files."""
    from dataward.operators.star import ActivityStar
    return ActivityStar(tables(spark, root), reference=_reference(spark, root, options), **options)
