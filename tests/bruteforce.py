"""Plain-Python versions of the cleaning rules, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

MISSING = {"", "null", "nan", "none", "-"}


def is_missing(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or v.strip(" \t").lower() in MISSING


def ids(v) -> list[int]:
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return []
    out = []
    for piece in v.split(","):
        p = piece.strip()
        if re.fullmatch(r"[0-9]+", p):
            out.append(int(p))
    return out


def pickup(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = v.strip().upper()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def distance(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    m = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)(?:\s*km)?", v.strip(), re.IGNORECASE)
    return Decimal(m.group(1)).quantize(Decimal("0.01"), ROUND_HALF_UP) if m else None


def duration(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    m = re.fullmatch(r"([0-9]+)(?:\s*(?:minutes|minute|mins|min))?", v.strip(), re.IGNORECASE)
    return int(m.group(1)) if m else None


def cancellation(v):
    if is_missing(v):
        return None
    t = v.strip()
    for reason in ("Restaurant Cancellation", "Customer Cancellation"):
        if t.lower() == reason.lower():
            return reason
    return t


def table(folder: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)
