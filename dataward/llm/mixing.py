"""Mixing sources to target weights by pivotal dependent rounding.

A source's documents should each be taken ``target / source size`` times, which
is seldom a whole number.  The fractions are rounded in pairs: two documents pass
words to and fro at random, as far as one of them reaches a whole number of
copies, with odds that keep every document's expected copies.  The words taken
never change on the way.  Each pair leaves one document with a fraction; groups
of pairs leave one each, and the groups' residuals meet in the next level of a
tree, until one document of the source is left and goes to the nearer side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataward.llm.staging import staged

WEIGHTS = (3.0, 1.0, 2.0)
GROUP = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """Per source its size and target in words.

    The sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words.  No target exceeds ``most_copies`` times its
    source; what that leaves over is shared anew by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # windows over one row per source
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, len(weights)) + 1)
    ranked = sources.select("*", weight.alias("weight"), (F.col("source_size") * most_copies).alias("cap"),
                            (F.sum("source_size").over(every) * total_share).alias("total"))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / \
        F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # sources fill up in the order of cap / weight; the rest share one level of words per weight
    filled = ranked.withColumn("full", F.col("cap") / F.col("weight") <= level)
    rest = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(every), F.lit(0.0))
    return filled.select("source", "source_size",
                         F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * left / rest).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                most_copies: float = 2.0, seed: int = 17) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``row_key`` and ``taken`` words.

    The size is the number of words; a null or blank text has none and is not
    taken.  The choice depends only on ids, texts and ``seed``.  Repeated rows are
    rounded one by one, and a null id is an id like others; ``row_key`` (see the function
    of that name) tells its rows apart.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = staged(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                               row_key().alias("row_key")), "mixing-sizes")
    targets = staged(source_targets(sizes, weights, total_share, most_copies), "mixing-targets")
    joined = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    wanted = joined.select("d.doc_id", "row_key", "d.source", "size", "source_size", "target",
                           F.floor(share).alias("whole"), (share - F.floor(share)).alias("part"))
    fraction = (F.col("size") > 0) & (F.col("part") > 0)
    order = F.xxhash64(F.lit(seed), "row_key")
    doc = F.struct("size", order.alias("draw"), "doc_id", "row_key", "whole", "part")
    groups = F.ceil(F.col("source_size") / F.greatest(F.lit(1), F.col("groups_of")))
    mean = sizes.where("size > 0").groupBy("source").agg((F.avg("size") * GROUP).alias("groups_of"))
    grouped = (wanted.where(fraction).alias("w")
               .join(F.broadcast(mean).alias("m"), F.col("w.source").eqNullSafe(F.col("m.source")))
               .select("w.source", "source_size", "target", F.pmod(order, groups).alias("branch"), doc.alias("doc")))
    settled = [wanted.where(~fraction).select("doc_id", "row_key", "source", "size", "source_size", "target",
                                              F.when(F.col("size") > 0, F.col("whole")).otherwise(0).alias("copies"))]
    source = ["source", "source_size", "target"]
    while True:
        level = staged(grouped.groupBy(*source, "branch").agg(F.collect_list("doc").alias("docs"))
                       .select(*source, "branch", _round(F.col("docs"), seed).alias("r")), "mixing-level")
        settled.append(level.select(*source, F.explode("r.done").alias("x")))
        left = level.where("r.carry IS NOT NULL")
        if not left.where("branch > 0").take(1):
            nearer = F.col("r.carry.whole") + F.when(F.col("r.carry.part") >= 0.5, 1).otherwise(0)
            settled.append(left.select(*source, F.struct(F.col("r.carry.doc_id").alias("doc_id"),
                                                         F.col("r.carry.row_key").alias("row_key"),
                                                         F.col("r.carry.size").alias("size"),
                                                         nearer.alias("copies")).alias("x")))
            break
        grouped = left.select(*source, F.floor(F.col("branch") / GROUP).alias("branch"), F.col("r.carry").alias("doc"))
    flat = [settled[0], *(x.select("x.doc_id", "x.row_key", "source", "x.size", "source_size", "target", "x.copies")
                          for x in settled[1:])]
    return reduce(DataFrame.unionByName, flat).withColumn("taken", (F.col("copies") * F.col("size")).cast("long"))


def row_key() -> Column:
    """What tells the rows of a document table apart: the id and the text."""
    return F.xxhash64("doc_id", "text")


def _bind(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), f), F.lit(0))


def _round(docs: Column, seed: int) -> Column:
    """Round a group's documents, largest first: those ``done``, and the one left with a fraction as ``carry``."""
    kind = "struct<size:bigint,draw:bigint,doc_id:bigint,row_key:bigint,whole:bigint,part:double>"
    start = F.struct(F.lit(None).cast(kind).alias("carry"),
                     F.array().cast("array<struct<doc_id:bigint,row_key:bigint,size:bigint,copies:bigint>>").alias("done"))

    def done(doc: Column, part: Column) -> Column:
        return F.array(F.struct(doc["doc_id"].alias("doc_id"), doc["row_key"].alias("row_key"), doc["size"].alias("size"),
                                (doc["whole"] + F.round(part).cast("long")).alias("copies")))

    def with_part(doc: Column, part: Column) -> Column:
        return F.struct(doc["size"].alias("size"), doc["draw"].alias("draw"), doc["doc_id"].alias("doc_id"),
                        doc["row_key"].alias("row_key"), doc["whole"].alias("whole"), part.alias("part"))

    def step(state: Column, new: Column) -> Column:
        old = state["carry"]
        # words that can pass from the new document to the old one, and back
        gain = F.least((1 - old["part"]) * old["size"], new["part"] * new["size"])
        loss = F.least(old["part"] * old["size"], (1 - new["part"]) * new["size"])
        chance = F.pmod(F.xxhash64(F.lit(seed), old["draw"], new["draw"]), F.lit(1 << 30)) / float(1 << 30)
        moved = F.when(chance * (gain + loss) < loss, gain).otherwise(-loss)

        def settle(words: Column) -> Column:
            a, b = old["part"] + words / old["size"], new["part"] - words / new["size"]
            gap_a, gap_b = F.abs(a - F.round(a)) * old["size"], F.abs(b - F.round(b)) * new["size"]
            return F.when(gap_a <= gap_b, F.struct(with_part(new, b).alias("carry"),
                                                   F.concat(state["done"], done(old, a)).alias("done"))) \
                .otherwise(F.struct(with_part(old, a).alias("carry"),
                                    F.concat(state["done"], done(new, b)).alias("done")))

        first = F.struct(with_part(new, new["part"]).alias("carry"), state["done"].alias("done"))
        return F.when(old.isNull(), first).otherwise(_bind(moved, settle))

    typed = F.sort_array(docs.cast(f"array<{kind}>"), asc=False)
    result = F.aggregate(typed, start, step)
    return result
