"""The distributed global row number equals a plain single-window row number."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dataward.functions.ranking import global_row_number


def test_matches_single_window(spark):
    rnd = random.Random(3)
    # invented rows: many ties in score, a unique name breaks them
    rows = [(f"v{i:05d}", rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "value string, score int")
    order = [F.col("score").desc(), F.col("value")]
    got = {r["value"]: r["rank"] for r in global_row_number(df, order, partitions=7).collect()}
    want = {r["value"]: r["rank"] for r in
            df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_empty_input(spark):
    df = spark.createDataFrame([], "value string, score int")
    assert global_row_number(df, [F.col("score")]).count() == 0


def test_within_groups_matches_partitioned_window(spark):
    from dataward.functions.ranking import row_number_within
    rnd = random.Random(5)
    # invented rows in three groups of very different sizes, with tied weights
    rows = [(g, f"n{i:05d}", rnd.randint(0, 9)) for g, n in (("a", 2000), ("b", 30), ("c", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "grp string, name string, weight int")
    order = [F.col("weight").desc(), F.col("name")]
    got = {(r["grp"], r["name"]): r["rank"] for r in row_number_within(df, ["grp"], order, partitions=5).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {(r["grp"], r["name"]): r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_shuffled_input_is_numbered_consistently(spark):
    """Input straight out of an aggregation has no fixed row order; ranks must still be exact."""
    from dataward.functions.ranking import row_number_within
    rnd = random.Random(11)
    # invented rows, aggregated so the ranking reads shuffle output
    rows = [(f"g{rnd.randint(0, 2)}", f"n{rnd.randint(0, 4000):05d}", rnd.randint(0, 20)) for _ in range(20000)]
    df = (spark.createDataFrame(rows, "grp string, name string, weight int")
          .groupBy("grp", "name").agg(F.sum("weight").alias("weight")))
    order = [F.col("weight").desc(), F.col("name")]
    got = {(r["grp"], r["name"]): r["rank"] for r in row_number_within(df, ["grp"], order, partitions=9).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {(r["grp"], r["name"]): r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want
