"""Entry points that write whole warehouses: the star conversion, the flat
conversion and the content model.  Each writes a new run folder and returns
one row per written table with its row count, read back from the written files.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataward.functions.timeparse import parse_event_time
from dataward.operators import activity as A
from dataward.operators import content as C
from dataward.operators import content_dims as CD
from dataward.operators import unified as U
from dataward.operators.reference import risk_register_full
from dataward.operators.star_schema import STAR_SCHEMA, conform, key_conformance
from dataward.plans.context import fresh_star, tables
from dataward.session import shared_work_dir

STAR_TABLES = tuple(STAR_SCHEMA)

REQUIRED_INPUTS = ("activity_records", "page_manifest", "risk_register", "sit_names", "excluded_sits",
                   "user_directory")


def _check_inputs(spark: SparkSession, t, names) -> None:
    missing = []
    for name in names:
        try:
            t.read(name).schema
        except Exception:
            missing.append(name)
    if missing:
        raise FileNotFoundError("missing required input tables: " + ", ".join(missing))


def _counts(spark: SparkSession, run: str, names) -> DataFrame:
    rows = []
    for name in names:
        rows.append(spark.read.parquet(f"{run}/{name}").select(F.lit(name).alias("table_name"))
                    .groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    # tables written empty still get a row
    present = out
    names_df = spark.createDataFrame([(n,) for n in names], "table_name string")
    return names_df.join(present, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def _write_schema(spark: SparkSession, run: str, schemas: dict) -> None:
    doc = {name: [{"name": f.name, "type": f.dataType.simpleString()} for f in schema.fields]
           for name, schema in schemas.items()}
    spark.createDataFrame([(json.dumps(doc, indent=1),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(f"{run}/schema.json")


def star_warehouse_build(spark: SparkSession, root: str, out_dir: str | None = None,
                         processed_at="2024-04-02 00:00:00") -> DataFrame:
    """Convert exported activity records into the deduplicated, risk-scored star warehouse.

    Dedup happens once before fan-out; the enriched activities and resolved
    detections are staged in the run folder; every star table is written (even
    when empty), then ``schema.json``, then the conversion manifest last.
    """
    run, s = _staged_star(spark, root, out_dir, "star")
    schemas = _write_tables(run, {
        name: s.activity_record_index(processed_at) if name == "activity_record_index" else getattr(s, name)()
        for name in STAR_TABLES})
    _write_schema(spark, run, schemas)
    s.conversion_audit().write.mode("errorifexists").parquet(f"{run}/conversion_audit")
    return _counts(spark, run, STAR_TABLES + ("conversion_audit",))


def _staged_star(spark: SparkSession, root: str, out_dir: str | None, name: str):
    """A new run folder, and the star of the export with its activities and detections staged there."""
    _check_inputs(spark, tables(spark, root), REQUIRED_INPUTS)
    run = out_dir or shared_work_dir(spark, name)
    s = fresh_star(spark, root)
    s.materialize(f"{run}/staging")
    return run, s


def _write_tables(run: str, tables: dict[str, DataFrame], at_once: int = 4) -> dict[str, StructType]:
    """Write star tables with their declared columns, ``at_once`` at a time; returns their schemas.

    Small tables then fill the cores that the last tasks of a large one leave idle.
    """
    declared = {name: conform(df, name) for name, df in tables.items()}
    with ThreadPoolExecutor(at_once) as pool:
        writes = [pool.submit(df.write.mode("errorifexists").parquet, f"{run}/{name}") for name, df in declared.items()]
        for write in writes:
            write.result()
    return {name: df.schema for name, df in declared.items()}


REPORT_TABLES = tuple(name for name in STAR_TABLES if name.startswith(("dim_", "fact_", "agg_")))


def report_projection(spark: SparkSession, root: str, out_dir: str | None = None, days: int = 7) -> DataFrame:
    """Write the star that a report imports: dimensions and rollups whole, facts of the latest ``days`` days.

    The window ends at the latest day of the data; undated activities are outside it.  The
    manifest, which is the result, is written last.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    run, s = _staged_star(spark, root, out_dir, "report-star")
    latest = s.acts.agg(F.max("date_key")).first()[0]
    first = latest and int((dt.datetime.strptime(str(latest), "%Y%m%d") - dt.timedelta(days - 1)).strftime("%Y%m%d"))
    recent = s.where(F.col("date_key") >= F.lit(first).cast("bigint"))
    _write_tables(run, {name: getattr(recent if name.startswith("fact_") else s, name)() for name in REPORT_TABLES})
    counts = _counts(spark, run, REPORT_TABLES)
    counts.select("table_name", F.col("table_name").startswith("fact_").alias("is_windowed"), "row_count") \
        .write.mode("errorifexists").parquet(f"{run}/manifest")
    return spark.read.parquet(f"{run}/manifest")


def star_conformance(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the star with its declared schema, then count each foreign key's nulls and orphans."""
    run, s = _staged_star(spark, root, out_dir, "star-check")
    schemas = _write_tables(run, {name: getattr(s, name)() for name in REPORT_TABLES})
    _write_schema(spark, run, schemas)
    return key_conformance({name: spark.read.parquet(f"{run}/{name}") for name in REPORT_TABLES})


def unified_tables(spark: SparkSession, root: str) -> dict:
    """The flat tables with the event time that partitions each."""
    t = tables(spark, root)
    raw = t.activity_records
    acts = U.normalize_activities(raw, *A.flag_columns())
    content = t.content_records
    when_act = parse_event_time(F.col("happened"))
    return {
        "activities": ("activity", acts, when_act),
        "activity_sit_matches": ("activity", U.explode_sit_matches(raw, ("happened",)), when_act),
        "activity_policy_matches": ("activity", U.explode_policy_matches(raw, ("happened",)), when_act),
        "activity_email_details": ("activity", U.explode_email_details(raw, ("happened",)), when_act),
        "content_files": ("content", C.normalize_content(content), parse_event_time(F.col("last_modified"))),
        "content_sit_detections": ("content", C.content_sit_detections(content), F.lit(None)),
        "content_record_index": ("content", C.content_record_index(content), F.lit(None)),
        "users": ("users", U.users_table(t.user_directory), F.lit(None)),
    }


def unified_conversion(spark: SparkSession, root: str, out_dir: str | None = None,
                       run_stamp: str = "run-0001") -> DataFrame:
    """Write the flat tables as ``source=/year=/month=/run_stamp=`` partitions; rows per partition."""
    from dataward.sinks.files import write_month_partitioned
    run = out_dir or shared_work_dir(spark, "unified")
    parts = []
    for name, (source, df, when) in unified_tables(spark, root).items():
        counts = write_month_partitioned(df, f"{run}/{name}", source, when, run_stamp)
        parts.append(counts.select(F.lit(name).alias("table_name"), "year", "month", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("row_count") > 0)


CONTENT_TABLES = ("file_sit_tags", "content_areas", "file_user_bridge", "label_coverage", "sit_exposure",
                  "location_exposure", "area_hotspots", "exposure_graph", "graph_nodes", "graph_adjacency",
                  "area_clusters", "exposure_flows", "executive_findings")
CONTENT_DIMS = ("content_files", "content_locations", "location_sit_facts", "area_sit_facts", "area_facts")


def content_model_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Derive and write the content warehouse; one row per table with its row count."""
    t = tables(spark, root)
    _check_inputs(spark, t, ("content_records", "location_counts", "risk_register", "user_directory"))
    run = out_dir or shared_work_dir(spark, "content")
    m = C.ContentModel(t.content_records, risk_register_full(t.risk_register), t.location_counts, t.user_directory)
    m.materialize(f"{run}/staging")
    for name in CONTENT_TABLES:
        getattr(m, name)().write.mode("errorifexists").parquet(f"{run}/{name}")
    for name in CONTENT_DIMS:
        getattr(CD, name)(m).write.mode("errorifexists").parquet(f"{run}/{name}")
    return _counts(spark, run, CONTENT_TABLES + CONTENT_DIMS)
