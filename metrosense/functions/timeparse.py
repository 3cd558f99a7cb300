"""Parsing of the feeds' time texts into Spark timestamps.

ANSI mode makes ``to_timestamp_ntz`` raise on bad text, so zoneless texts are
shape-checked with a regular expression and then built with
``try_make_timestamp_ntz``, which also returns null for impossible dates
(month 13, 30 February). Nothing here depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_RE = r"^[0-9]{12}[0-5][0-9]$"  # second 60 is no time of day
ISO_LOCAL_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def _compact_parts(text: Column) -> list[Column]:
    return [_part(text, 1, 4), _part(text, 5, 2), _part(text, 7, 2),
            _part(text, 9, 2), _part(text, 11, 2), _part(text, 13, 2)]


def compact_local(text: Column) -> Column:
    """``yyyyMMddHHmmss`` wall-clock text -> TIMESTAMP_NTZ, null if unparseable."""
    return F.when(text.rlike(COMPACT_RE),
                  F.call_function("try_make_timestamp_ntz", *_compact_parts(text)))


def compact_utc(text: Column) -> Column:
    """``yyyyMMddHHmmss`` UTC text -> TIMESTAMP (instant), null if unparseable."""
    return F.when(text.rlike(COMPACT_RE),
                  F.call_function("try_make_timestamp", *_compact_parts(text), F.lit("UTC")))


def iso_local(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` wall-clock text -> TIMESTAMP_NTZ, null if unparseable."""
    parts = [_part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
             _part(text, 12, 2), _part(text, 15, 2), _part(text, 18, 2)]
    return F.when(text.rlike(ISO_LOCAL_RE), F.call_function("try_make_timestamp_ntz", *parts))


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with a zone designator (``Z`` or ``+hh:mm``) -> TIMESTAMP."""
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT))
