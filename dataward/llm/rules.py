"""Quality rules as a table of thresholds, compiled into one Spark projection.

Every measure is an expression of built-in functions over the whole text, so
the rules run inside Spark's own operators and need no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# frequent function words of English, French, German and Spanish
STOP_WORDS = ("the of and to in is that it for was on are as with be by at from or an this "
              "le la les de des du un une et en que qui dans pour par sur au est ne pas "
              "der die das und den von zu mit ist im für auf ein eine nicht dem sich "
              "el los las y del se por con una su para al lo como").split()


class Rule(NamedTuple):
    """A text passes if ``measure`` lies between ``least`` and ``most``; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=10),
    Rule("word_length", least=2, most=14),
    Rule("symbols_per_word", most=0.25),
    Rule("stop_word_share", least=0.02),
    Rule("shouted_share", most=0.5),
    Rule("dup_line_share", most=0.5),
    Rule("repeated_share", most=0.2),
)


def text_measures(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and every measure of the whole text.

    A null, empty or blank text has no words; shares of nothing are 0.
    """
    kept = [F.col(c) for c in keep]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(*kept, F.struct(
        words.alias("words"), lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("symbols"),
    ).alias("_parts"))
    word, line = F.col("_parts.words"), F.col("_parts.lines")
    n = F.size(word)
    # five neighbouring words hashed together, one entry for each window
    shifted = F.arrays_zip(*[F.slice(word, k + 1, F.greatest(n - 4, F.lit(0))) for k in range(5)])
    windows = F.transform(shifted, lambda x: F.xxhash64(x))
    parts = parts.select(*kept, "_parts", windows.alias("_windows"))
    n_words, n_lines = n.cast("long"), F.size(line)
    stop = [F.lit(x) for x in STOP_WORDS]
    counted = parts.select(
        *kept, n_words.alias("n_words"),
        F.length(F.array_join(word, "")).cast("long").alias("word_chars"),
        F.col("_parts.symbols").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_windows")).alias("n_repeat_words"),
        F.size(F.filter(word, lambda x: x.isin(*stop))).alias("_stops"),
        F.size(F.filter(word, lambda x: x.endswith("!"))).alias("_shouts"),
        n_lines.alias("_lines"))
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return counted.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("word_length"), share("n_symbols", "n_words").alias("symbols_per_word"),
        share("_stops", "n_words").alias("stop_word_share"), share("_shouts", "n_words").alias("shouted_share"),
        share("n_dup_lines", "_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_share"))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting the windows with their places puts equal ones side by side; the
    places found then cover five words each, less what neighbours share.
    """
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def places(s: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(s, j)["x"] == x["x"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        gaps = F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))),
                          lambda a, b: F.least(F.coalesce(b - a, F.lit(5)), F.lit(5)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)

    bind = lambda value, f: F.get(F.transform(F.array(value), f), F.lit(0))
    return F.when(F.size(windows) == F.size(F.array_distinct(windows)), F.lit(0).cast("long")) \
        .otherwise(bind(bind(placed, places), covered))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules as one condition on the columns of ``text_measures``."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= F.col(rule.measure) >= rule.least
        if rule.most is not None:
            verdict &= F.col(rule.measure) <= rule.most
    return verdict
