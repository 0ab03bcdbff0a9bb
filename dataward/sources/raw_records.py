"""Going back from found records to the page files that they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.sources.pages import page_items

NAMED_PAGES = 10_000


def fetch_raw_records(spark: SparkSession, hits: DataFrame, root: str,
                      fields: tuple[str, ...] = ("file_name", "last_modified")) -> DataFrame:
    """``hits`` (page_file, page_offset, doc_id) with their original records from the pages under ``root``.

    Only the pages that the hits name are read.  ``is_found`` is false and all else null where the page
    is gone or has no object at that place.  ``fields`` of the record become columns.
    """
    named = [r.page_file for r in hits.select("page_file").distinct().limit(NAMED_PAGES + 1).collect()]
    records = page_items(spark, root, named if len(named) <= NAMED_PAGES else None)
    found = records.select(F.col("page_path").alias("page_file"), "page_offset", F.col("record").alias("raw_record"))
    return hits.select("page_file", "page_offset", "doc_id").join(found, ["page_file", "page_offset"], "left").select(
        "page_file", "page_offset", "doc_id", F.col("raw_record").isNotNull().alias("is_found"), "raw_record",
        *[F.get_json_object("raw_record", f"$.{f}").alias(f) for f in fields])
