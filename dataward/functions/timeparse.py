"""ISO-8601 event-time parsing to naive UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dataward.functions.text import strip

# yyyy-MM-dd, 'T' or one space, HH:mm:ss, up to 6 fraction digits, optional Z or +-HH:mm.
ISO_SHAPE = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def parse_event_time(text: Column) -> Column:
    """UTC ``timestamp_ntz`` of ISO text; naive text is taken as UTC.

    Other shapes, impossible calendar values, blanks and nulls give null.
    Independent of the session time zone.
    """
    t = strip(text)
    ok = t.rlike(ISO_SHAPE)
    wall = F.concat(F.regexp_extract(t, ISO_SHAPE, 1), F.lit(" "),
                    F.regexp_extract(t, ISO_SHAPE, 2)).try_cast("timestamp_ntz")
    zone = F.regexp_extract(t, ISO_SHAPE, 4)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(zone.rlike(r"^[+-]"),
                        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))) \
        .otherwise(F.lit(0))
    utc = F.timestamp_add("MINUTE", -offset_min, wall)
    return F.when(ok, utc)


def date_key_of(ts: Column) -> Column:
    """yyyymmdd as bigint."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("bigint")


def written_date_hour(text: Column) -> tuple[Column, Column]:
    """Date and hour exactly as written (no offset conversion), null if unparseable."""
    t = strip(text)
    ok = t.rlike(ISO_SHAPE)
    d = F.try_to_date(F.regexp_extract(t, ISO_SHAPE, 1), "yyyy-MM-dd")
    h = F.regexp_extract(t, ISO_SHAPE, 2).substr(1, 2).cast("int")
    valid = ok & parse_event_time(text).isNotNull()
    return F.when(valid, d), F.when(valid, h)
