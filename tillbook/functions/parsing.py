"""Parsers for the text columns of the delivery feeds.

Every parser is a plain Spark expression: malformed input gives null (or an
empty list), never an error, so one bad row cannot fail a job. Parsing trims
white space and ignores case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.missing import is_missing, strip_space

# The two cancellation reasons in their canonical spelling.
CANCELLATION_REASONS = ("Restaurant Cancellation", "Customer Cancellation")

_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_KM = r"(?i)^([0-9]+(?:\.[0-9]+)?)(?:\s*km)?$"
_MINUTES = r"(?i)^([0-9]+)(?:\s*(?:minutes|minute|mins|min))?$"
_DIGITS = r"^[0-9]+$"
# One digit-only piece of a comma separated list, with the white space around it.
_LIST_ID = r"(?:^|,)\s*([0-9]+)\s*(?=,|$)"
_WELL_FORMED_LIST = r"^\s*[0-9]+\s*(?:,\s*[0-9]+\s*)*$"


def id_list(c: Column) -> Column:
    """Parse a comma separated id list into ``array<bigint>``.

    Pieces are trimmed; a piece made only of the digits 0-9 becomes an id and
    anything else is dropped, so every missing-value spelling gives ``[]``.
    Order and repeats are kept. The result is never null.

    One regular expression extracts the digit-only pieces, so no per-element
    lambda runs; an id too large for ``bigint`` is dropped.
    """
    digits = F.regexp_extract_all(c, F.lit(_LIST_ID), 1)
    ids = F.array_compact(digits.try_cast("array<bigint>"))
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def id_list_well_formed(c: Column) -> Column:
    """True when every comma piece of ``c``, trimmed, is made of digits."""
    return c.rlike(_WELL_FORMED_LIST)


def pickup_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (space or ``T`` before the time) as ``timestamp_ntz``.

    Text of another shape, or naming no real time (such as 30 February), is null.
    """
    t = F.upper(strip_space(c))
    return F.when(t.rlike(_TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def distance_km(c: Column) -> Column:
    """Kilometres with an optional ``km`` unit as ``decimal(9,2)``, rounded half up."""
    number = F.regexp_extract(strip_space(c), _KM, 1)
    exact = number.try_cast("decimal(38,18)")
    return F.when(number != "", F.round(exact, 2).try_cast("decimal(9,2)"))


def duration_min(c: Column) -> Column:
    """Whole minutes with an optional ``min``/``mins``/``minute``/``minutes`` unit as int."""
    number = F.regexp_extract(strip_space(c), _MINUTES, 1)
    return F.when(number != "", number.try_cast("int"))


def cancellation_reason(c: Column) -> Column:
    """Null for a missing value, a canonical reason, or else the trimmed text."""
    text = strip_space(c)
    lowered = F.lower(text)
    out = F.when(is_missing(text), F.lit(None).cast("string"))
    for reason in CANCELLATION_REASONS:
        out = out.when(lowered == reason.lower(), F.lit(reason))
    return out.otherwise(text)


def minutes_between(start: Column, end: Column) -> Column:
    """Elapsed minutes from ``start`` to ``end`` as a double; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
