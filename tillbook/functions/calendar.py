"""Calendar helpers: weekday names and week numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_name(d: Column) -> Column:
    """Full English day name, ``Monday`` to ``Sunday``."""
    return F.date_format(d, "EEEE")


def week_of_year(d: Column, first_day: int = 7) -> Column:
    """Week of the year where week 1 holds 1 January and weeks start on ``first_day``.

    ``first_day`` runs from 1 (Monday) to 7 (Sunday). This is not the ISO week
    that ``weekofyear`` returns: 1 January is always in week 1.
    """
    if not 1 <= first_day <= 7:
        raise ValueError("first_day must be 1 (Monday) to 7 (Sunday)")
    lead = F.pmod(F.weekday(F.trunc(d, "year")) - F.lit(first_day - 1), F.lit(7))
    return (F.floor((F.dayofyear(d) - 1 + lead) / 7) + 1).cast("int")


def seven_day_period(d: Column, anchor: str | dt.date) -> Column:
    """Number of the 7-day period holding ``d``, counted from ``anchor`` (period 1)."""
    return (F.floor(F.datediff(d, F.lit(anchor).cast("date")) / 7) + 1).cast("int")
