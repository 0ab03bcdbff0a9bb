"""Global ranks without a single-partition window.

``Window.orderBy`` with no partitioning moves every row into one task.  Here
rows are range-partitioned by the sort key (Spark samples the key to pick
boundaries), sorted and numbered within each partition, and shifted by the
sizes of the partitions before them; the size table has one row per
partition, so only it is broadcast.

The range boundaries come from a sample, and a shuffled input has no fixed
row order, so two evaluations could split rows differently.  The numbered
rows are therefore checkpointed (written to the session's checkpoint folder)
once, and both the sizes and the final ranks are read from that one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataward.session import ensure_checkpointing

_INDEX_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row index below


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` should be a total order (ties broken by a unique column) so the
    numbering is deterministic.
    """
    ensure_checkpointing(df.sparkSession)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    numbered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_mid", mid)
                .withColumns({"_part": F.shiftright(F.col("_mid"), _INDEX_BITS),
                              "_local": (F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)) + 1)})
                .drop("_mid")
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_size"))
    # running total over one row per partition: a table bounded by the partition count
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size"))
                           .alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")))
            .drop("_part", "_local", "_offset"))


def row_number_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row within its ``groups`` in ``order``.

    For a few large groups (a window partitioned by them would put each group
    in one task): rows are numbered in the total order (groups, order) across
    all partitions, and each group's first position is subtracted.
    """
    numbered = global_row_number(df, [*[F.col(g) for g in groups], *order], "_global", partitions)
    starts = numbered.groupBy(*groups).agg(F.min("_global").alias("_start"))
    cond = [numbered[g].eqNullSafe(starts[g]) for g in groups]
    return (numbered.join(starts, cond).select(numbered["*"], "_start")
            .withColumn(name, (F.col("_global") - F.col("_start") + 1))
            .drop("_global", "_start"))
