"""Secret scans that link the parts of multipart credentials.

Assigned passwords and tokens, cloud access identifiers and long hex runs are
reported wherever they stand.  Other parts are weak evidence alone: a random
looking string may be a secret key, a host name with a port an endpoint.  They are
reported only if complementary parts lie in the same scope, found by an interval
join over positions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.llm.staging import staged

SCOPE = 400  # characters between the parts of one credential

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}(?![A-Za-z0-9+/_=-])")
_USER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,64})""",
                   re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"\b(?:[a-z][a-z0-9+]{1,11}://[^\s\"'<>]{4,200}|(?:[a-z0-9-]{1,40}\.){1,5}[a-z]{2,12}:[0-9]{2,5}\b)")

# which part each weak kind is: an identifier, a secret or an endpoint
_ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "key": "secret", "user": "identifier",
          "endpoint": "endpoint"}
WEAK = ("key", "user", "endpoint")


def strong_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what is reported by itself, in code points."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def weak_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of possible parts of a credential."""
    found = [(m.start(), m.end(), "key") for m in _KEY.finditer(text) if _random(m[0])]
    found += [(m.start(1), m.end(1), "user") for m in _USER.finditer(text)]
    return found + [(m.start(), m.end(), "endpoint") for m in _ENDPOINT.finditer(text)]


def _random(key: str) -> bool:
    """Whether a string has digits, both cases and the mixture of a random key."""
    entropy = -sum(n / len(key) * math.log2(n / len(key)) for n in Counter(key).values())
    return entropy > 4 and any(map(str.isdigit, key)) and any(map(str.isupper, key)) and any(map(str.islower, key))


def find_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, and ``base`` and ``linked``, arrays of spans (start, end, kind).

    ``base`` has what is reported by itself.  ``linked`` has the weak parts with a
    complementary part at most about ``scope`` characters away: a secret for an
    identifier, an identifier for a secret, and both for an endpoint.  A null text
    has no spans; every row is a document of its own, whatever its id.
    """
    spans = "array<struct<start:long,end:long,kind:string>>"
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(strong_spans(x), weak_spans(x)) if x else ([], []) for x in
                     (v.as_py() for v in batch["text"])]
            strong, weak = ([[dict(zip(("start", "end", "kind"), s)) for s in pair[k]] for pair in found] for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(strong, kind), pa.array(weak, kind)],
                                             ["doc_id", "base", "weak"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = staged(texts.mapInArrow(scan, f"doc_id long, base {spans}, weak {spans}")
                   .withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    linked = _linked(found.where(F.size("weak") > 0), scope)
    return (found.join(linked, "row", "left")
            .select(F.col("doc_id").alias(id_col), "base",
                    F.coalesce("linked", F.array().cast(spans)).alias("linked")))


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """The weak parts with complementary parts in scope, as ``linked`` per ``row``."""
    part = F.explode(F.concat("base", "weak")).alias("part")
    role = F.create_map(*[F.lit(x) for pair in _ROLES.items() for x in pair])[F.col("part.kind")]
    parts = found.select("row", part).select("row", "part", role.alias("role"),
                                             F.floor(F.col("part.start") / scope).alias("bin"))
    # all of a role in one bin act as one interval from the first to the last of them
    held = parts.groupBy("row", "role", "bin").agg(F.min("part.start").alias("first"),
                                                   F.max("part.start").alias("last"))
    reach = held.select("row", F.col("role").alias("other"), "first", "last",
                        F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)).alias("bin"))
    near = (F.col("first") <= F.col("part.start") + scope) & (F.col("last") >= F.col("part.start") - scope)
    weak = parts.where(F.col("part.kind").isin(*WEAK))
    others = (weak.join(reach, ["row", "bin"]).where(near & (F.col("role") != F.col("other")))
              .groupBy("row", "part", "role").agg(F.collect_set("other").alias("others")))
    complete = F.when(F.col("role") == "endpoint", F.size("others") == 2).otherwise(
        F.array_contains("others", F.when(F.col("role") == "secret", "identifier").otherwise("secret")))
    return others.where(complete).groupBy("row").agg(F.sort_array(F.collect_list("part")).alias("linked"))


def by_place(spans: Column) -> Column:
    """Spans by their start, then by kind: what is reported by itself first."""
    order = F.array(*map(F.lit, _ROLES))
    placed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("at"),
                                                   s["end"].alias("end"), s["kind"].alias("kind")))
    return F.sort_array(placed)


def spans_text(spans: Column) -> Column:
    """Spans joined as kind:start:end with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
