"""Access to the exported tables of one run folder.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the activity (audit) side.
ACTIVITY_TABLES = ("activity_records", "page_manifest")
# Raw inputs of the content inventory and export ledgers.
CONTENT_TABLES = ("content_records", "location_counts", "export_tasks", "prior_counts",
                  "export_telemetry")
# Reference data: the directory, the classifier risk register, tenant names, exclusions.
REFERENCE_TABLES = ("user_directory", "risk_register", "sit_names", "excluded_sits")


class Tables:
    """Lazy handles on the tables of one export root."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """The same export with ``name`` replaced by ``df`` (e.g. one streamed micro-batch)."""
        return Tables(self.spark, self.root, {**self._cache, name: df})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
