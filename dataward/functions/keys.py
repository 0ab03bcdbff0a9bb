"""Stable surrogate keys.

A key is the first 8 bytes of SHA-1 over UTF-8 ``"<namespace>:<value>"``,
read big-endian with the top bit cleared and 0 replaced by 1.  Keys are a pure
function of the natural key, so facts and dimensions are keyed independently
without any lookup join, and keys stay stable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(namespace: str, value: Column) -> Column:
    """Positive 63-bit key of ``value`` in ``namespace``; null stays null."""
    digest = F.sha1(F.concat(F.lit(namespace + ":"), value).cast("binary"))
    high = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    low = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint")
    key = F.shiftleft(high.bitwiseAND(F.lit(0x7FFFFFFF)), 32).bitwiseOR(low)
    return F.when(value.isNotNull(), F.greatest(key, F.lit(1).cast("bigint")))
