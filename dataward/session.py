"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins at runtime
# (broadcast when a shuffled side turns out small, split skewed partitions
# such as a service account that owns a large share of all events).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(master: str = "local[*]", app_name: str = "dataward",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configured, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the configured checkpoint folder; set ``fallback`` only when unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can
    reach; it must be set.  Only a local-mode session without that setting
    gets a new folder under the machine's temporary directory.
    """
    import tempfile
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running " + job)
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="dataward-"))
    return f"{base.rstrip('/')}/dataward/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return its folder.

    The cluster's ``spark.checkpoint.dir`` (shared storage) is used as it is;
    only a local-mode session without it gets a new folder of its own.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    import tempfile
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="dataward-"))
