"""Count ledgers of the content export: inventory totals, reconciliation, snapshots,
telemetry and manifests.

Ledgers are keyed by ``(tag_type, tag_name, workload[, location])``.  Rules that
depend on ledger order ("the later row counts") use ``run_timestamp`` and then
the row's position in its file (``_metadata.file_path`` / ``_metadata.row_index``),
never an unordered ``first``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataward.functions.ranking import global_row_number
from dataward.functions.text import strip

TAG_KEY = ("tag_type", "tag_name", "workload")
LOCATION_KEY = ("tag_type", "tag_name", "workload", "location")
SPECIAL_LOCATIONS = ("ERROR", "NONE", "_FILECOUNT")


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file_ord``: the row's file and position in it, as read from Parquet."""
    return df.withColumn("_file_ord", F.struct(F.col("_metadata.file_path").alias("f"),
                                               F.col("_metadata.row_index").alias("i")))


def ledger_order(df: DataFrame) -> DataFrame:
    return with_file_order(df).withColumn("_ord", F.struct(F.col("run_timestamp"), F.col("_file_ord")))


def is_ordinary(location: Column) -> Column:
    return ~location.isin(*SPECIAL_LOCATIONS)


def inventory_totals(counts: DataFrame) -> DataFrame:
    """Per tag and workload: error flag, locations, location sum and total items."""
    c = ledger_order(counts).where(F.col("location") != "NONE")
    loc = F.col("location")
    positive = F.col("item_count") > 0
    ordinary_pos = is_ordinary(loc) & positive
    filecount = (loc == "_FILECOUNT") & positive
    per = c.groupBy(*TAG_KEY).agg(
        F.max((loc == "ERROR").cast("int")).cast("boolean").alias("has_error"),
        F.count_if(ordinary_pos).alias("locations"),
        F.coalesce(F.sum(F.when(ordinary_pos, F.col("item_count"))), F.lit(0)).cast("bigint").alias("location_sum"),
        F.max_by(F.when(filecount, F.col("item_count")), F.when(filecount, F.col("_ord"))).alias("_filecount"))
    return per.select(*TAG_KEY, "has_error", "locations", "location_sum",
                      F.coalesce(F.col("_filecount"), F.col("location_sum")).cast("bigint").alias("total"))


def count_discrepancies(tasks: DataFrame, threshold: float = 0.02, min_count: int = 10) -> DataFrame:
    """Completed, error-free tasks whose exported count is off the plan by more than ``threshold``."""
    original = F.col("original_expected_count")
    actual = F.coalesce(F.col("expected_count"), F.lit(0))
    ok = ((F.col("status") == "Completed") & (F.coalesce(strip(F.col("error_message")), F.lit("")) == "")
          & original.isNotNull() & (original != 0) & (original >= min_count))
    t = tasks.where(ok).withColumn("actual_count", actual.cast("bigint"))
    gap = (F.col("actual_count") - original) / original
    return t.where(F.abs(gap) > threshold).select(
        *TAG_KEY, "location", "location_type", "original_expected_count", "actual_count",
        F.bround(gap * 100, 1).alias("discrepancy_pct"), "page_size")


def _pct(exported: Column, expected: Column) -> Column:
    return F.when(expected == 0, F.lit(100.0)).otherwise(F.round(exported * 100.0 / expected, 1))


def exported_per_tag(tasks: DataFrame) -> DataFrame:
    return (tasks.where(F.col("status") == "Completed").groupBy(*TAG_KEY)
            .agg(F.coalesce(F.sum("expected_count"), F.lit(0)).cast("bigint").alias("exported")))


def coverage_progress(counts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Expected against exported items per tag and workload, plus one overall row."""
    inv = inventory_totals(counts).select(*TAG_KEY, F.col("total").alias("expected"))
    j = inv.join(exported_per_tag(tasks), list(TAG_KEY), "left") \
        .withColumn("exported", F.coalesce("exported", F.lit(0)).cast("bigint"))
    # one grouping-sets aggregate gives the per-key rows and the overall row
    g = j.groupingSets([list(TAG_KEY), []], *TAG_KEY).agg(
        F.sum("expected").cast("bigint").alias("expected"), F.sum("exported").cast("bigint").alias("exported"))
    return g.select(*TAG_KEY, "expected", "exported", _pct(F.col("exported"), F.col("expected")).alias("pct"))


def export_reconciliation(counts: DataFrame, tasks: DataFrame, threshold: float = 0.02,
                          min_count: int = 10) -> DataFrame:
    inv = inventory_totals(counts)
    disc = count_discrepancies(tasks, threshold, min_count).groupBy(*TAG_KEY) \
        .agg(F.count(F.lit(1)).alias("discrepant_tasks"))
    j = (inv.join(exported_per_tag(tasks), list(TAG_KEY), "left").join(disc, list(TAG_KEY), "left"))
    exported = F.coalesce(F.col("exported"), F.lit(0)).cast("bigint")
    return j.select(*TAG_KEY, F.col("total").alias("expected"), exported.alias("exported"),
                    _pct(exported, F.col("total")).alias("pct"), "has_error",
                    F.coalesce("discrepant_tasks", F.lit(0)).cast("bigint").alias("discrepant_tasks"))


def current_counts(counts: DataFrame) -> DataFrame:
    """Per location key, the count of its last ordinary row with a count."""
    c = ledger_order(counts).where(is_ordinary(F.col("location")) & F.col("item_count").isNotNull())
    return c.groupBy(*LOCATION_KEY).agg(F.max_by("item_count", "_ord").cast("bigint").alias("current_count"))


def prior_snapshot(prior: DataFrame) -> DataFrame:
    """The prior snapshot, one row per key (the last row in file order wins)."""
    p = with_file_order(prior)
    cols = [c for c in prior.columns if c not in LOCATION_KEY]
    return (p.groupBy(*LOCATION_KEY).agg(F.max_by(F.struct(*cols), "_file_ord").alias("r"))
            .select(*LOCATION_KEY, "r.*"))


def snapshot_delta(counts: DataFrame, prior: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Classify each current location count against the prior snapshot."""
    cur = current_counts(counts)
    pri = prior_snapshot(prior).select(*LOCATION_KEY, F.col("aggregate_count").cast("bigint").alias("prior_count"))
    j = cur.join(pri, list(LOCATION_KEY), "left")
    p, c = F.col("prior_count"), F.col("current_count")
    change = (F.when(p.isNull(), "new")
              .when(((p == 0) & (c == 0)) | ((p > 0) & (F.abs(c - p) / p <= tolerance)), "unchanged")
              .when(c > p, "grown").otherwise("shrunk"))
    return j.select(*LOCATION_KEY, "prior_count", "current_count", change.alias("change"))


def delta_summary(delta: DataFrame) -> DataFrame:
    return delta.groupBy("change").agg(F.count(F.lit(1)).alias("keys"))


def upsert_count_snapshot(counts: DataFrame, prior: DataFrame, tasks: DataFrame, run_time,
                          full_run: bool = True) -> DataFrame:
    """The refreshed snapshot: current counts overwrite their keys, other prior keys survive."""
    cur = current_counts(counts)
    pri = prior_snapshot(prior)
    exported = (tasks.where(F.col("status") == "Completed").groupBy(*LOCATION_KEY)
                .agg(F.sum("expected_count").cast("bigint").alias("exported_count")))
    run_ts = F.lit(run_time).cast("timestamp_ntz")
    fresh = (cur.join(exported, list(LOCATION_KEY), "left")
             .join(pri.select(*LOCATION_KEY, F.col("last_run_at").alias("_prior_run")), list(LOCATION_KEY), "left")
             .select(*LOCATION_KEY, F.col("current_count").alias("aggregate_count"), "exported_count",
                     (run_ts if full_run else F.col("_prior_run").cast("timestamp_ntz")).alias("last_run_at")))
    kept = pri.join(cur.select(*LOCATION_KEY), list(LOCATION_KEY), "left_anti").select(
        *LOCATION_KEY, F.col("aggregate_count").cast("bigint"), F.col("exported_count").cast("bigint"),
        F.col("last_run_at").cast("timestamp_ntz"))
    return fresh.unionByName(kept)


def ordinary_counts(counts: DataFrame) -> DataFrame:
    return counts.where(is_ordinary(F.col("location")))


def filter_small_locations(counts: DataFrame, min_items: int = 10) -> DataFrame:
    """Ordinary locations with a positive count of at least ``min_items``."""
    c = ordinary_counts(counts).where(F.col("item_count") > 0)
    if min_items > 0:
        c = c.where(F.col("item_count") >= min_items)
    return c.select(*LOCATION_KEY, "item_count")


def small_locations_report(counts: DataFrame, min_items: int = 10) -> DataFrame:
    """Locations and items that the minimum removed."""
    c = ordinary_counts(counts).where(F.col("item_count") > 0)
    small = (F.col("item_count") < min_items) if min_items > 0 else F.lit(False)
    return c.agg(F.count_if(small).alias("locations_removed"),
                 F.coalesce(F.sum(F.when(small, F.col("item_count"))), F.lit(0)).cast("bigint").alias("items_removed"))


def location_size_profile(counts: DataFrame, small_below: int = 100) -> DataFrame:
    c = ordinary_counts(counts).where(F.col("item_count") > 0)
    return c.groupBy(*TAG_KEY).agg(
        F.sum("item_count").cast("bigint").alias("total_items"),
        F.count(F.lit(1)).alias("locations"),
        (F.count_if(F.col("item_count") < small_below) / F.count(F.lit(1))).alias("small_share"),
        F.round(F.median("item_count")).cast("bigint").alias("median_items"))


def telemetry_stats(log: DataFrame) -> DataFrame:
    """Entries, records, pages and time by workload, by page size and overall."""
    ok = (F.col("status") != "malformed") & F.col("workload").isNotNull()
    t = log.where(ok).withColumn("_ps", F.col("page_size").cast("string"))
    g = t.groupingSets([["workload"], ["_ps"], []], "workload", "_ps").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("page_count"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.sum("total_time_ms"), F.lit(0)).cast("bigint").alias("total_ms"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_if(F.col("status") == "Failed").alias("failed"))
    # grouping id: bit 1 = workload rolled up, bit 0 = page size rolled up
    level = F.when(F.col("_gid") == 1, "workload").when(F.col("_gid") == 2, "page_size").otherwise("overall")
    member = F.when(F.col("_gid") == 1, F.col("workload")).when(F.col("_gid") == 2, F.col("_ps"))
    return g.select(level.alias("level"), member.alias("member"), "entries", "records", "pages", "total_ms",
                    "completed", "failed",
                    F.when(F.col("pages") != 0, F.col("total_ms") / F.col("pages")).alias("ms_per_page"))


def telemetry_skipped(log: DataFrame) -> DataFrame:
    ok = (F.col("status") != "malformed") & F.col("workload").isNotNull()
    return log.agg(F.count_if(~F.coalesce(ok, F.lit(False))).alias("malformed_lines"))


def top_classifier_progress(tasks: DataFrame, top: int = 10) -> DataFrame:
    """Task counts and file totals per classifier and workload, largest first, tail folded."""
    done = F.col("status") == "Completed"
    per = tasks.groupBy("tag_name", "workload").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(done).alias("completed"),
        F.count_if(F.col("status") == "Failed").alias("failed"), F.count_if(~done).alias("pending"),
        F.coalesce(F.sum("original_expected_count"), F.lit(0)).cast("bigint").alias("total_files"),
        F.coalesce(F.sum(F.when(done, F.col("expected_count"))), F.lit(0)).cast("bigint").alias("completed_files"))
    # one row per (classifier, workload), ranked without a single-partition window
    ranked = global_row_number(per, [F.col("total_files").desc(), F.col("tag_name"), F.col("workload")], "_pos")
    cols = ["tag_name", "workload", "tasks", "completed", "failed", "pending", "total_files", "completed_files"]
    measures = cols[2:]
    head = ranked.where(F.col("_pos") < top)
    # rows from rank ``top`` on: one row is kept as it is, more are folded into '(other)'
    tail = ranked.where(F.col("_pos") >= top).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(F.struct(*cols), "_pos").alias("_first"),
        *[F.sum(c).cast("bigint").alias(c) for c in measures])
    folded = F.col("_n") > 1
    tail = tail.where(F.col("_n") > 0).select(
        F.lit(top).alias("_pos"),
        F.when(folded, F.lit("(other)")).otherwise(F.col("_first.tag_name")).alias("tag_name"),
        F.when(folded, F.lit(None).cast("string")).otherwise(F.col("_first.workload")).alias("workload"),
        *[F.when(folded, F.col(c)).otherwise(F.col(f"_first.{c}")).cast("bigint").alias(c) for c in measures])
    return (head.select(F.col("_pos").cast("int").alias("rank"), *cols)
            .unionByName(tail.select(F.col("_pos").cast("int").alias("rank"), *cols)))


def activity_day_manifest(pages: DataFrame, records: DataFrame, event_time: Column) -> DataFrame:
    """Pages, records and event-time range per day folder, plus a total row."""
    per_page = records.groupBy("page_path").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(event_time).alias("_lo"), F.max(event_time).alias("_hi"))
    p = pages.join(per_page, "page_path", "left").withColumn(
        "_records", F.coalesce(F.col("declared_count"), F.col("_rows"), F.lit(0)))
    g = p.groupingSets([["day_folder"], []], "day_folder").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("_records").cast("bigint").alias("records"),
        F.min("_lo").alias("earliest"), F.max("_hi").alias("latest"))
    return g.select("day_folder", "pages", "records", "earliest", "latest")


def content_manifest(content: DataFrame) -> DataFrame:
    """Content records and pages per workload, per classifier and overall."""
    c = content.withColumn("_tag", F.concat_ws("/", "tag_type", "tag_name"))
    g = c.groupingSets([["workload"], ["_tag"], []], "workload", "_tag").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("records"),
        F.count_distinct("page_path").alias("pages"))
    level = F.when(F.col("_gid") == 1, "workload").when(F.col("_gid") == 2, "tag").otherwise("overall")
    member = F.when(F.col("_gid") == 1, F.col("workload")).when(F.col("_gid") == 2, F.col("_tag"))
    return g.select(level.alias("level"), member.alias("member"), "records", "pages")


# Message patterns, tried in order on lower-cased text when no HTTP status code is present.
NETWORK_PATTERNS = (
    "webexception", "web exception", "socketexception", "socket exception", "timeout", "timed out",
    "operation was canceled", "connection reset", "connection was reset", "connection closed",
    "connection was closed", "connection refused", "connection was refused", "ssl", "tls", "certificate",
    "secure channel",
)
AUTH_PATTERNS = ("unauthorized", "authentication failed", "token expired", "access token")
THROTTLE_PATTERNS = ("throttl", "rate limit", "too many requests")
SERVER_PATTERNS = (
    "service unavailable", "server busy", "server is busy", "temporarily unavailable",
    "internal server error", "not present in the role definition", "aggregateexception",
    "one or more errors occurred",
)


def classify_error(message: Column) -> Column:
    """AuthError, ClientError, Throttle, ServerError, Network or Unknown."""
    code = F.regexp_extract(message, r"\b([45]\d\d)\b", 1)
    n = F.when(code != "", code.cast("int"))
    low = F.lower(message)

    def any_of(patterns):
        cond = F.lit(False)
        for p in patterns:
            cond = cond | low.contains(p)
        return cond
    by_code = (F.when(n == 401, "AuthError").when(n == 429, "Throttle")
               .when(n >= 500, "ServerError").when(n >= 400, "ClientError"))
    by_text = (F.when(any_of(NETWORK_PATTERNS), "Network").when(any_of(AUTH_PATTERNS), "AuthError")
               .when(any_of(THROTTLE_PATTERNS), "Throttle").when(any_of(SERVER_PATTERNS), "ServerError")
               .otherwise("Unknown"))
    return F.when(n.isNotNull(), by_code).otherwise(by_text)


def error_log_triage(tasks: DataFrame, counts: DataFrame) -> DataFrame:
    msgs = (tasks.select(F.col("error_message").alias("message"))
            .unionByName(counts.select(F.col("error").alias("message")))
            .where(F.coalesce(strip(F.col("message")), F.lit("")) != ""))
    cls = classify_error(F.col("message"))
    return (msgs.groupBy(cls.alias("error_class")).agg(F.count(F.lit(1)).alias("messages"))
            .select("error_class", F.col("error_class").isin("Network", "Throttle", "ServerError").alias("transient"),
                    "messages"))
