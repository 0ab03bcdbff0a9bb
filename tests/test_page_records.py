"""Records of page files: conversion, unknown keys, raw records, the page stream and peers, on made-up rows."""

import json
import os
import statistics

from pyspark.sql import functions as F

from dataward.functions.text import host_of
from dataward.sources.raw_records import fetch_raw_records


def write(root, path, text, time):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", encoding="utf-8") as file:
        file.write(text)
    os.utime(f"{root}/{path}", (time, time))


def test_raw_records_come_from_the_pages_named(spark, tmp_path):
    root = str(tmp_path)
    write(root, "a b/1.json", '{"Records": [null, {"file_name": "x", "last_modified": "d"}]}', 1)
    write(root, "c+d/2.jsonl", '\n{"file_name": "y"}\n', 1)
    write(root, "unasked/3.json", "[{}]", 1)
    hits = spark.createDataFrame([("a b/1.json", 1, "i"), ("a b/1.json", 0, "j"), ("c+d/2.jsonl", 2, "k"), ("gone.json", 0, "l")],
                                 "page_file string, page_offset long, doc_id string")
    got = {r.doc_id: (r.is_found, r.file_name, r.last_modified) for r in fetch_raw_records(spark, hits, root).collect()}
    assert got == {"i": (True, "x", "d"), "j": (False, None, None), "k": (True, "y", None), "l": (False, None, None)}


class MadeUpStar:
    def __init__(self, spark, users):
        self.users = spark.createDataFrame([(i, f"u{i}", d, True) for i, (d, _) in enumerate(users)] + [(99, "idle", "A", False)],
                                           "user_id long, address string, department string, has_activity boolean")
        self.sums = spark.createDataFrame([(i, 1, r) for i, (_, r) in enumerate(users) if r],
                                          "user_id long, match_count long, risk_weighted_count long")

    def dim_user(self):
        return self.users

    def agg_user_sit_day(self):
        return self.sums


def test_hosts_end_where_the_authority_ends(spark):
    urls = {"https://a.example/r?u=https://b.example/x": "a.example", "https://a.example?x=1": "a.example",
            "https://me@A.example:8080#top": "a.example", "share.example/x": "share.example", "https://local/": None}
    rows = spark.createDataFrame(list(urls.items()), "url string, host string")
    assert rows.where(~host_of(F.col("url")).eqNullSafe(F.col("host"))).count() == 0
