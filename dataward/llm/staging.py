"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dataward.session import shared_work_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder and read back.

    Cuts the lineage: every later reader sees the same rows, and after the loss
    of an executor only the reading task runs again.
    """
    path = shared_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
