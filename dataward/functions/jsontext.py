"""Decoding of loosely shaped JSON text.

Exported nested fields arrive as a list of objects, a single object, JSON
text that holds either, or null.  ``object_items`` turns all of these into an
``array<string>`` of object texts, which a struct schema then parses once.
Everything stays inside built-in expressions (no Python on executors).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dataward.functions.text import BOM, WHITE_SPACE, strip


def _first_value(text: Column) -> Column:
    """The JSON value in ``text`` as text: strings unquoted, containers as JSON."""
    return F.try_element_at(
        F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), F.lit(1))


def object_items(text: Column, decode_strings: bool = True) -> Column:
    """Array of object texts in ``text``.

    A list gives its object items, an object gives itself.  When
    ``decode_strings`` is true, JSON text holding JSON text is decoded once
    more (the star conversion); otherwise such text gives no items (the flat
    conversion).  Non-object items are skipped; null and bad JSON give [].
    """
    t = strip(text)
    quoted = t.startswith('"')
    inner = F.when(quoted, strip(_first_value(t)) if decode_strings else F.lit(None)).otherwise(t)
    # a text item that looks like an object: only typed values tell it from an object
    typed = F.filter(F.from_json(inner, "array<variant>"), lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    items = (F.when(inner.startswith("[") & inner.rlike(r'[\[,]\s*"\s*\{'), F.transform(typed, lambda x: F.to_json(x)))
             .when(inner.startswith("["), F.from_json(inner, "array<string>"))
             .when(inner.startswith("{") & _first_value(inner).isNotNull(), F.array(inner)))
    items = F.coalesce(items, F.array().cast("array<string>"))
    return F.filter(items, lambda x: F.ltrim(x, F.lit(WHITE_SPACE + BOM)).startswith("{"))


def first_nonempty_object(text: Column) -> Column:
    """The first object text with at least one key, or null."""
    nonempty = F.filter(object_items(text), lambda x: ~strip(x).rlike(r"^\{\s*\}$"))
    return F.try_element_at(nonempty, F.lit(1))


def text_list(value: Column) -> Column:
    """Receivers-style value: JSON list text, else text split on ';' or ','.

    Items are trimmed and blanks dropped; repeats are kept.
    """
    v = strip(value)
    parts = F.when(v.startswith("["), F.from_json(v, "array<string>")) \
        .otherwise(F.split(v, "[;,]"))
    parts = F.transform(F.coalesce(parts, F.array().cast("array<string>")), lambda x: strip(x))
    return F.filter(parts, lambda x: x.isNotNull() & (x != ""))
