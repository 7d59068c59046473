"""Missing-value spellings.

The delivery feeds spell "no value" in many ways: a real null, an empty
string, the text ``null`` in any case, ``NaN``, ``none`` or a dash, often
with stray spaces or tabs around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value, compared after trimming spaces and tabs and lower-casing.
MISSING_TOKENS = ("", "null", "nan", "none", "-")


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_missing(c: Column) -> Column:
    """True when ``c`` is null or one of the missing-value spellings; never null."""
    return c.isNull() | F.lower(strip_blanks(c)).isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """``c`` unchanged, or a real null when it spells a missing value."""
    return F.when(~is_missing(c), c)
