"""The lasting store of inventoried files, into which each content export is merged.

Every merge writes a new version beside the earlier ones and then logs it; the log's
latest version is the store.  A merge that fails halfway leaves the store as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.operators.content import file_key

CELL = ("tag_type", "tag_name", "workload", "location")
_LOG = "run int, version string, exported bigint, complete_cells bigint"


def merged_runs(spark: SparkSession, store: str) -> DataFrame:
    """The log: each merged run with the version it wrote."""
    try:
        return spark.read.schema(_LOG).parquet(f"{store}/log")
    except AnalysisException:  # nothing was merged yet
        return spark.createDataFrame([], _LOG)


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """Every file per export cell: the first and last run that held it, and whether it is still there."""
    latest = merged_runs(spark, store).orderBy(F.desc("run")).first()
    if latest is None:
        raise ValueError("no run was merged into " + store)
    return spark.read.parquet(f"{store}/{latest.version}")


def merge_run(spark: SparkSession, store: str, run: int, content: DataFrame, tasks: DataFrame) -> None:
    """Merge the content records of export ``run``; a run that was merged before changes nothing.

    A file counts as gone only if the run exported its cell completely: ``tasks`` has tasks for the
    cell and all are completed.  Runs are merged in order.
    """
    log = merged_runs(spark, store).agg(F.max("run").alias("last"), F.count_if(F.col("run") == run).alias("known")).first()
    if log.known:
        return
    if log.last is not None and run < log.last:
        raise ValueError(f"run {run} is older than the merged run {log.last}")
    found = content.select(*CELL, file_key(content.columns).alias("file_key"), F.lit(run).alias("first_run"),
                           F.lit(run).alias("last_run"), F.lit(True).alias("is_live"))
    known = found if log.last is None else found.unionByName(stored_files(spark, store))
    complete = tasks.groupBy(*CELL).agg(F.every(F.coalesce(F.col("status") == "Completed", F.lit(False))).alias("complete")) \
        .where("complete")
    files = known.groupBy(*CELL, "file_key").agg(
        F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"),
        F.max_by("is_live", "last_run").alias("is_live"))
    gone = F.coalesce(F.col("complete"), F.lit(False)) & (F.col("last_run") < run)
    merged = files.join(complete, list(CELL), "left").withColumn("is_live", F.col("is_live") & ~gone).drop("complete")
    version = f"run-{run:06d}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(f"{store}/{version}")
    spark.createDataFrame([(run, version, content.count(), complete.count())], _LOG).write.mode("append").parquet(f"{store}/log")
