"""Tolerant parsers for the text fields of cycler exports.

All of them are plain Spark SQL expressions, so they run inside whole-stage
code generation and give the same answer whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed plain or scientific decimal, e.g. 2352.1, -1.5167e+03, 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A signed whole number, e.g. 42 or -7.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# Day-first time text: d-m-yyyy H:M:S with one- or two-digit fields.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(_col(c), F.lit(" \t\n\r\x0b\x0c"))


def parse_number_text(c: Column | str) -> Column:
    """Text to double; anything but a finite decimal number becomes null.

    Surrounding white space is ignored. ``NaN``, ``inf``, junk such as ``--``
    or ``12d`` and empty text give null, never NaN. The pattern admits no NaN, so only
    overflow is checked: a filter parses the text anew for each mention of the value.
    """
    t = trim_space(c)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v).cast("double")


def parse_whole_number(c: Column | str) -> Column:
    """Text to bigint; text that is not a whole number (or overflows) becomes null."""
    t = trim_space(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint")).cast("bigint")


def parse_day_first_ts(c: Column | str) -> Column:
    """Day-first ``dd-mm-yyyy HH:MM:SS`` text to a zone-less timestamp.

    Fields may have one or two digits; the year has four. Invalid calendar
    values (31 February, hour 24, second 60), ISO order and junk give null.
    ``try_make_timestamp_ntz`` rejects impossible dates and times; second 60
    (which it would roll into the next minute) and year 0 are pushed out of
    range arithmetically. No part sits under a conditional, so Spark
    evaluates the pattern match and the split once per row.
    """
    t = trim_space(c)
    parts = F.split(F.when(t.rlike(DAY_FIRST_PATTERN), t), "[- :]")
    day, month, year, hour, minute, second = (parts[i].cast("int") for i in range(6))
    month = month + (year < 1).cast("int") * 100
    second = second + (second > 59).cast("int") * 100
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
