"""The part of the content model that meets conditions on places, files, people and classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.operators.content import SIT_TAG, ContentModel
from dataward.operators.report_slice import is_any

PLACE = ("location", "workload")
FILE = ("file_url", "area")
CLASSIFIER = ("tag_name", "category", "risk_band")
ATTRIBUTES = (*PLACE, *FILE, "sensitivity_label", "person", *CLASSIFIER)

Values = Mapping[str, Sequence]


def narrowed(model: ContentModel, include: Values | None = None, exclude: Values | None = None) -> ContentModel:
    """The model of what meets every condition; any of its tables and measures then cover that part alone.

    ``include`` and ``exclude`` list values of ``ATTRIBUTES``, null being a value of its own.

    * A location or workload selects files and rows of the count ledger.
    * A URL, area, sensitivity label or person (who created or changed the file) selects files.  The ledger
      knows no files and stays whole.
    * A classifier's name, category or risk band selects tags, detections and ledger rows, and the files
      that have such a tag or detection.
    """
    include, exclude = include or {}, exclude or {}
    unknown = {*include, *exclude} - {*ATTRIBUTES}
    if unknown:
        raise ValueError("unknown attributes: " + ", ".join(sorted(unknown)))

    def meets(*attributes: str) -> Column:
        wanted = F.lit(True)
        for attribute in attributes:
            if attribute in include:
                wanted &= is_any(attribute, include[attribute])
            if attribute in exclude:
                wanted &= ~is_any(attribute, exclude[attribute])
        return wanted

    def semi_join(rows: DataFrame, attribute: str, matches, key: str) -> DataFrame:
        for values, how in ((include.get(attribute), "left_semi"), (exclude.get(attribute), "left_anti")):
            if values is not None:
                rows = rows.join(matches(values).select(key).distinct(), key, how)
        return rows

    area = F.regexp_extract("file_url", r"^(.*)/[^/]*$", 1)
    records = model.content.withColumn("area", F.when(area != "", area)).where(meets(*PLACE, *FILE)).drop("area")
    records = semi_join(records, "sensitivity_label",
                        lambda values: model.labels().where(is_any("sensitivity_label", values)), "doc_id")
    records = semi_join(records, "person", lambda values: model.content.where(
        is_any("user_created", values) | is_any("user_modified", values)), "doc_id")
    counts = model.counts.where(meets(*PLACE))
    part = ContentModel(records, model.register_full, counts, model.directory)
    if not {*include, *exclude} & {*CLASSIFIER}:
        return part

    register = model.register_full.where("sit_id IS NOT NULL").select("sit_id", "category", "risk_band")
    found = part.detections()
    detections = (found.join(register, "sit_id", "left").withColumn("risk_band", F.coalesce("risk_band", F.lit("Unrated")))
                  .where(meets("category", "risk_band")).select(*found.columns))
    names = lambda values: model.tag_register(records.sparkSession.createDataFrame([(v,) for v in values], "tag_name string"))
    detections = semi_join(detections, "tag_name", lambda values: names(values).where("reg_sit_id IS NOT NULL")
                           .withColumnRenamed("reg_sit_id", "sit_id"), "sit_id")

    is_sit = F.col("tag_type") == SIT_TAG
    tags = records.where(is_sit).select("tag_name").union(counts.where(is_sit).select("tag_name"))
    wanted = part.tag_register(tags).where(meets(*CLASSIFIER)).select(F.col("tag_name").alias("wanted_name"))
    same = F.col("tag_name").eqNullSafe(F.col("wanted_name"))
    counts = counts.where(is_sit).join(wanted, same, "left_semi")
    files = (records.where(is_sit).join(wanted, same, "left_semi").select("doc_id")
             .union(detections.select("doc_id")).distinct())
    # the other tags' records still tell their file's labels, people and place
    of_other = is_sit & ~F.col("is_wanted")
    flagged = records.join(wanted.withColumn("is_wanted", F.lit(True)), same, "left") \
        .withColumn("is_wanted", F.coalesce("is_wanted", F.lit(False)))
    records = (flagged.withColumns({c: F.when(~F.coalesce(of_other, F.lit(False)), F.col(c)) for c in ("tag_type", "tag_name")})
               .join(files, "doc_id", "left_semi").select(*records.columns))
    part = ContentModel(records, model.register_full, counts, model.directory)
    part.detections = lambda: detections
    return part
