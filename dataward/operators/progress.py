"""Export progress: smoothed throughput and time to finish from progress samples.

A sample is ``(key..., ts, completed, remaining)``: units done and still to do
for one export key at one instant.  Per sample the estimator

* looks back over a trailing window (120 s): the oldest sample at most that
  old gives the span and the units done since;
* once the span is at least 20 s and units moved, blends the window rate into
  an exponentially weighted mean (alpha 0.4), seeding it with the first rate;
* on a confirmed stall (span at least 20 s, no progress) decays the mean by
  1 - alpha;
* during warm-up (shorter span, progress) uses the plain rate and re-seeds;
* gives ETA = remaining / rate, capped at 30 days, 0 when nothing remains.

The trailing window is a range frame over time.  The recurrence is sequential
in time, so each key's samples are cut into time chunks processed in
parallel: within a chunk a Pandas UDF composes the updates into an affine map
of the unknown incoming mean (plus the path taken when it is still unset);
a fold over the few chunk summaries of a key (built-in ``aggregate``) gives
every chunk its incoming mean.  No key ever has to fit in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_SECONDS = 120.0
MIN_SPAN_SECONDS = 20.0
EWMA_ALPHA = 0.4
MAX_ETA_SECONDS = 2_592_000.0  # 30 days
CHUNK_SECONDS = 3600

# what a chunk's pass adds to each sample
_STEP_FIELDS = [
    T.StructField("_a", T.DoubleType()), T.StructField("_b", T.DoubleType()), T.StructField("_src_set", T.StringType()),
    T.StructField("_ez", T.DoubleType()), T.StructField("_src_unset", T.StringType()),
]


def _chunk_steps(alpha: float):
    keep = 1.0 - alpha

    def steps(pdf: pd.DataFrame) -> pd.DataFrame:
        """Per sample of one chunk, in time order: the mean as ``a * incoming + b`` when the
        incoming mean is set, and the mean reached when it is unset, with each step's source."""
        pdf = pdf.sort_values(["_t", "_sid"])
        a, b, ez = 1.0, 0.0, None
        rows = []
        for kind, w in zip(pdf["_kind"], pdf["_w"]):
            if kind == "window":
                a, b = keep * a, alpha * w + keep * b
                src_set = "window"
                ez = w if ez is None else alpha * w + keep * ez
                src_unset = "window"
            elif kind == "stall":
                a, b = keep * a, keep * b
                src_set = "window"
                if ez is not None:
                    ez, src_unset = keep * ez, "window"
                else:
                    src_unset = "none"
            elif kind == "warmup":
                a, b, ez = 0.0, w, w
                src_set = src_unset = "cumulative"
            else:
                src_set = src_unset = "none"
            rows.append((a, b, src_set, ez, src_unset))
        return pdf.assign(**pd.DataFrame(rows, columns=[f.name for f in _STEP_FIELDS], index=pdf.index))
    return steps


def throughput_eta(samples: DataFrame, keys: list[str], window_seconds: float = WINDOW_SECONDS,
                   min_span_seconds: float = MIN_SPAN_SECONDS, alpha: float = EWMA_ALPHA,
                   max_eta_seconds: float = MAX_ETA_SECONDS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per sample: rate per second and minute, its source, ETA in seconds and readiness."""
    if chunk_seconds < window_seconds:
        raise ValueError("chunks must be at least as long as the trailing window")
    s = samples.select(*keys, "ts", F.col("completed").cast("double").alias("completed"),
                       F.col("remaining").cast("double").alias("remaining"))
    s = s.withColumn("_us", F.unix_micros(F.col("ts").cast("timestamp")))
    s = s.withColumns({"_t": F.col("_us") / 1e6, "_sid": F.monotonically_increasing_id()})
    s = s.withColumn("_chunk", F.floor(F.col("_t") / chunk_seconds))
    # the samples of a chunk's first window also sit, as look-back only, in the chunk before
    halo = (s.where(F.col("_t") - F.col("_chunk") * chunk_seconds >= chunk_seconds - window_seconds)
            .withColumns({"_chunk": F.col("_chunk") + 1, "_halo": F.lit(True)}))
    both = s.withColumn("_halo", F.lit(False)).unionByName(halo)
    frame = (Window.partitionBy(*keys, "_chunk").orderBy("_us")
             .rangeBetween(-int(window_seconds * 1_000_000), Window.currentRow))
    oldest = F.min_by(F.struct("_t", "completed"), F.struct("_t", "_sid")).over(frame)
    looked = both.withColumn("_old", oldest).where(~F.col("_halo"))
    span = F.col("_t") - F.col("_old._t")
    delta = F.col("completed") - F.col("_old.completed")
    kind = (F.when((span >= min_span_seconds) & (delta > 0), "window")
            .when(span >= min_span_seconds, "stall")
            .when((span > 0) & (delta > 0), "warmup").otherwise("none"))
    looked = looked.withColumns({"_kind": kind, "_w": F.when(span > 0, delta / span)})

    looked = looked.drop("_old", "_halo")
    rows = looked.groupBy(*keys, "_chunk").applyInPandas(
        _chunk_steps(alpha), T.StructType(looked.schema.fields + _STEP_FIELDS))

    # one summary per chunk: the state it hands on, folded in time order per key
    last = F.max_by(F.struct("_a", "_b", "_ez"), F.struct("_t", "_sid"))
    chunks = rows.groupBy(*keys, "_chunk").agg(last.alias("_out"))
    acc0 = F.struct(F.lit(None).cast("double").alias("cur"),
                    F.array().cast("array<struct<chunk:bigint,e_in:double>>").alias("seen"))

    def fold(acc, c):
        o = c["_out"]
        nxt = F.when(acc["cur"].isNull(), o["_ez"]).otherwise(o["_a"] * acc["cur"] + o["_b"])
        return F.struct(nxt.alias("cur"), F.array_append(
            acc["seen"], F.struct(c["_chunk"].cast("bigint").alias("chunk"), acc["cur"].alias("e_in"))))

    incoming = (chunks.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_chunk", "_out"))).alias("_cs"))
                .select(*keys, F.inline(F.aggregate("_cs", acc0, fold)["seen"]))
                .withColumnRenamed("chunk", "_chunk"))
    out = rows.join(incoming, [*keys, "_chunk"])
    unset = F.col("e_in").isNull()
    mean = F.when(unset, F.col("_ez")).otherwise(F.col("_a") * F.col("e_in") + F.col("_b"))
    source = F.when(unset, F.col("_src_unset")).otherwise(F.col("_src_set"))
    rate = F.when(source != "none", mean)
    eta = (F.when(F.col("remaining") <= 0, F.lit(0.0))
           .when(rate > 0, F.least(F.col("remaining") / rate, F.lit(max_eta_seconds))))
    return out.select(*keys, "ts", "completed", "remaining", rate.alias("rate_per_second"),
                      (rate * 60).alias("rate_per_minute"), source.alias("source"), eta.alias("eta_seconds"),
                      eta.isNotNull().alias("ready"))


def latest_eta(estimates: DataFrame, keys: list[str]) -> DataFrame:
    """The latest estimate of every key."""
    cols = [c for c in estimates.columns if c not in keys]
    return (estimates.groupBy(*keys).agg(F.max_by(F.struct(*cols), "ts").alias("_e"))
            .select(*keys, "_e.*"))
