"""Parsing and cleaning of the text values found in feed objects and risk summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closepass.functions._col import as_col, ColumnOrName

# English month abbreviations, January first; the feed writes times like 2024-Sep-14 21:36.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_NUMBER = r"^\s*[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\s*$"
_APPROACH_TIME = r"^(\d{4})-([A-Za-z]{3})-(\d{1,2}) (\d{1,2}):(\d{1,2})$"
_SUMMARY_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?$"


def remove_parentheses(c: ColumnOrName) -> Column:
    """Delete every '(' and ')' and change nothing else: '523630 (2009 OG)' -> '523630 2009 OG'."""
    return F.translate(as_col(c), "()", "")


def parse_number(c: ColumnOrName) -> Column:
    """Read a number given as quoted or bare JSON text; text that is no decimal number is null.

    A cast alone would also take `1.5d`, `0x1p3` and `Infinity`."""
    text = as_col(c)
    d = text.cast("string").try_cast("double")
    return F.when(text.cast("string").rlike(_NUMBER) & (F.abs(d) < float("inf")), d)


def parse_int(c: ColumnOrName) -> Column:
    """Read an integer count; integral decimal text such as '12.0' also counts."""
    text = as_col(c)
    d = parse_number(text)
    return F.coalesce(
        text.try_cast("int"),
        F.when((d == F.floor(d)) & (F.abs(d) < 2**31), d.cast("int")),
    )


def parse_flag(c: ColumnOrName) -> Column:
    """Read a JSON boolean (bare or quoted); anything else is null."""
    return F.lower(F.trim(as_col(c))).try_cast("boolean")


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def approach_time(c: ColumnOrName) -> Column:
    """Read `yyyy-MMM-d H:m` (month name in any case, padding optional) as a zone-less
    timestamp to the minute. Unreadable text, impossible dates and nulls give null.

    The parts are assembled with `try_make_timestamp_ntz`, so the result never depends on
    the session time zone or its daylight-saving gaps.
    """
    text = as_col(c)
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.regexp_extract(text, _APPROACH_TIME, 2))
    ).cast("int")
    made = F.try_make_timestamp_ntz(
        _part(text, _APPROACH_TIME, 1),
        month,
        _part(text, _APPROACH_TIME, 3),
        _part(text, _APPROACH_TIME, 4),
        _part(text, _APPROACH_TIME, 5),
        F.lit(0),
    )
    return F.when(text.rlike(_APPROACH_TIME), made)


def summary_time(c: ColumnOrName) -> Column:
    """Read the risk summary's `yyyy-MM-dd HH:mm:ss` text as a zone-less timestamp."""
    text = as_col(c)
    made = F.try_make_timestamp_ntz(
        _part(text, _SUMMARY_TIME, 1),
        _part(text, _SUMMARY_TIME, 2),
        _part(text, _SUMMARY_TIME, 3),
        _part(text, _SUMMARY_TIME, 4),
        _part(text, _SUMMARY_TIME, 5),
        F.coalesce(_part(text, _SUMMARY_TIME, 6), F.lit(0)),
    )
    return F.when(text.rlike(_SUMMARY_TIME), made)


def observation_date(c: ColumnOrName) -> Column:
    """Keep the text before the first '.' and read it as a date: '2020-01-03.51' -> 2020-01-03."""
    return F.try_to_date(F.substring_index(as_col(c), ".", 1), "yyyy-MM-dd")


def is_dangerous(flag: ColumnOrName) -> Column:
    """'False' only for an explicit false hazard flag; true and null both give 'True'."""
    f = as_col(flag)
    return F.when(f == F.lit(False), F.lit("False")).otherwise(F.lit("True"))
