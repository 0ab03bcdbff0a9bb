"""URL verdicts from host and path rules and a list of blocked pages.

Listed URLs are compared in a canonical form.  A blocked Bloom filter of the list
passes over pages that are surely not on it; an exact join with the list decides
on the others, so a false positive of the filter costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL = 16
MOST_BLOCKS = 1 << 20  # 64 bytes each; a longer list gets a denser filter, and the join more to decide
_PROBES = 6


class UrlRule(NamedTuple):
    """``verdict`` for a host with its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"),
         UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path alone, without ``www.`` or ``m.``, index page, ``.html`` and trailing slash."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.|:(80|443)$|\.$", "")
    return F.concat(host, F.regexp_replace(url_path(url), r"(/index)?(\.html?)?/*$", ""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        applies = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        fits = F.when(applies, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                        F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def bloom_filter(hashes: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the column ``hash``: one row of eight 64-bit words for each block.

    Blocks are filled by Spark; the driver receives ``MOST_BLOCKS`` at most.
    """
    n = hashes.count()
    blocks = min(MOST_BLOCKS, max(1, n * BITS_PER_URL // 512))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((blocks, 8), np.uint64)
        for batch in batches:
            block, words, bits = _places(batch["hash"].to_numpy(), blocks)
            for k in range(_PROBES):
                np.bitwise_or.at(table, (block, words[k]), bits[k])
        block, word = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(block * 8 + word), pa.array(table[block, word].view(np.int64))],
                                         ["word", "bits"])

    table = np.zeros(blocks * 8, np.int64)
    rows = hashes.mapInArrow(fill, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    table[rows.word.to_numpy(np.int64)] = rows.bits
    return table.view(np.uint64).reshape(blocks, 8)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The block of each hash, and the words and bits in it that the hash sets."""
    h = hashes.astype(np.int64).view(np.uint64)
    block = ((h >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    places = [(h * np.uint64(2 * k + 1) >> np.uint64(5 + k)) & np.uint64(511) for k in range(_PROBES)]
    return block, [(p >> np.uint64(6)).astype(np.int64) for p in places], \
        [np.uint64(1) << (p & np.uint64(63)) for p in places]


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[UrlRule, ...] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``on_list``.

    The longest fitting rule decides; without one, a page is blocked if its
    canonical URL is that of a row in ``listed`` (column ``url``).  A null URL or
    one without ``://`` has an empty host and path and is on no list.
    """
    blocked = (listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical != ''").distinct())
    table = pages.sparkSession.sparkContext.broadcast(bloom_filter(blocked.select(F.xxhash64("canonical").alias("hash"))))

    @F.pandas_udf("boolean")
    def maybe(hashes: pd.Series) -> pd.Series:
        block, words, bits = _places(hashes.to_numpy(), len(table.value))
        found = np.ones(len(hashes), bool)
        for word, bit in zip(words, bits, strict=True):
            found &= (table.value[block, word] & bit) != 0
        return pd.Series(found)

    url = F.col(url_col).cast("string")
    seen = (pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"),
                         canonical_url(url).alias("canonical"))
            .withColumn("possible", maybe(F.xxhash64("canonical")) & (F.col("canonical") != "")))
    hits = seen.where("possible").join(blocked.withColumn("on_list", F.lit(True)), "canonical", "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = hits.unionByName(seen.where("NOT possible").withColumn("on_list", F.lit(False))).withColumn(
        "on_list", F.coalesce("on_list", F.lit(False)))
    return judged.select(id_col, "host", "path", rule["rule"].alias("rule"),
                         F.coalesce(rule["verdict"], F.when(F.col("on_list"), "block").otherwise("allow")).alias("verdict"),
                         "on_list")
